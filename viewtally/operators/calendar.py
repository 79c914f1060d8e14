"""Calendar reports: weeks, months, rolling windows, day-over-day change,
peak hours, hour-of-day shares, late arrivals and unparsed visitor ids.

Only rows whose time starts with a real ``yyyy-MM-dd`` date (and, where hours
matter, the exact ``yyyy-MM-dd HH:mm:ss`` form) take part; the date is read
from the text, never shifted by a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions import date_prefix, event_day, has_valid_date_prefix, is_exact_datetime, week_start


def dated(pv: DataFrame) -> DataFrame:
    """Rows with a valid leading date, with ``day`` added."""
    return pv.filter(has_valid_date_prefix(F.col("time"))).withColumn("day", date_prefix(F.col("time")))


def weekly_users(pv: DataFrame) -> DataFrame:
    """Distinct visitors and views per Monday-start week and device,
    recounted over the week's rows (distinct counts do not add up)."""
    d = dated(pv)
    return d.groupBy(week_start(F.col("day")).alias("week_start"), "device").agg(
        F.count_distinct("guid").alias("user"), F.count(F.lit(1)).alias("view")
    )


def monthly_users(pv: DataFrame) -> DataFrame:
    d = dated(pv)
    return d.groupBy(F.substring("day", 1, 7).alias("month"), "device").agg(
        F.count_distinct("guid").alias("user"), F.count(F.lit(1)).alias("view")
    )


def rolling_seven_day_users(pv: DataFrame) -> DataFrame:
    """Distinct visitors and views over the seven days ending each day.

    Rows are first reduced to one per (device, day, guid) with its views;
    each such row then counts towards the seven window-end days it falls in.
    That is a fixed 7x expansion of visitor-days, aggregated in one shuffle,
    instead of a self-join per day.
    """
    d = dated(pv)
    daily = d.groupBy("device", "day", "guid").agg(F.count(F.lit(1)).alias("n"))
    start = F.to_date("day")
    ends = daily.select(
        "device",
        "guid",
        "n",
        F.explode(F.sequence(start, F.date_add(start, 6))).alias("end"),
    )
    windowed = ends.groupBy("device", F.date_format("end", "yyyy-MM-dd").alias("day")).agg(
        F.count_distinct("guid").alias("user_7d"), F.sum("n").alias("view_7d")
    )
    present = d.select("day", "device").distinct()
    return windowed.join(present, ["day", "device"], "left_semi").select("day", "device", "user_7d", "view_7d")


def daily_figures(pv: DataFrame) -> DataFrame:
    d = dated(pv)
    return d.groupBy("day", "device").agg(F.count(F.lit(1)).alias("view"), F.count_distinct("guid").alias("user"))


def day_over_day_change(pv: DataFrame) -> DataFrame:
    """Each day's views and visitors beside the previous calendar day's."""
    cur = daily_figures(pv)
    prev = cur.select(
        F.date_format(F.date_add(F.to_date("day"), 1), "yyyy-MM-dd").alias("day"),
        "device",
        F.col("view").alias("prev_view"),
        F.col("user").alias("prev_user"),
    )
    j = cur.join(prev, ["day", "device"], "left")
    return j.select(
        "day",
        "device",
        "view",
        "user",
        "prev_view",
        "prev_user",
        F.when(F.col("prev_view").isNotNull(), F.col("view") / F.col("prev_view") - 1).alias("view_change"),
    )


def timed(pv: DataFrame) -> DataFrame:
    """Rows with an exact date-time, with ``day`` and integer ``hour``."""
    return pv.filter(is_exact_datetime(F.col("time"))).withColumns(
        {"day": date_prefix(F.col("time")), "hour": F.substring("time", 12, 2).cast("int")}
    )


def peak_hour_per_day(pv: DataFrame) -> DataFrame:
    """The hour with the most views per day and device, ties to the earliest.

    At most 24 candidate rows per group, so the per-group pick is cheap.
    """
    per_hour = timed(pv).groupBy("day", "device", "hour").agg(F.count(F.lit(1)).alias("views"))
    best = F.max_by(F.struct("views", "hour"), F.struct(F.col("views"), -F.col("hour")))
    return (
        per_hour.groupBy("day", "device")
        .agg(best.alias("b"))
        .select("day", "device", F.col("b.hour").alias("peak_hour"), F.col("b.views").alias("views"))
    )


def hourly_traffic_share(pv: DataFrame) -> DataFrame:
    per_hour = timed(pv).groupBy("device", "hour").agg(F.count(F.lit(1)).alias("views"))
    total = F.sum("views").over(Window.partitionBy("device"))
    return per_hour.select("device", "hour", "views", (F.col("views") / total).alias("share"))


def late_rows_by_folder_day(pv: DataFrame) -> DataFrame:
    """Views whose event day (text before the first space) is not the arrival
    folder's day, per device, arrival day and event day."""
    ev = event_day(F.col("time"))
    return (
        pv.filter(~ev.eqNullSafe(F.col("log_date")))
        .groupBy("device", "log_date", ev.alias("event_day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def unparsed_guid_share(pv: DataFrame) -> DataFrame:
    return (
        pv.groupBy("log_date", "device")
        .agg(F.count(F.lit(1)).alias("views"), F.count_if(F.col("guid") == 0).alias("zero_guid_views"))
        .withColumn("share", F.col("zero_guid_views") / F.col("views"))
    )


_VALID_DAY = (
    "regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ') "
    "AND TRY_CAST(substr(time, 1, 10) AS DATE) IS NOT NULL "
    "AND strftime(TRY_CAST(substr(time, 1, 10) AS DATE), '%Y-%m-%d') = substr(time, 1, 10)"
)
_EXACT = (
    "regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "AND strftime(TRY_CAST(substr(time, 1, 10) AS DATE), '%Y-%m-%d') = substr(time, 1, 10)"
)

# Reference SQL (DuckDB) over a ``page_views`` view.
WEEKLY_USERS_SQL = f"""
SELECT strftime(date_trunc('week', CAST(substr(time, 1, 10) AS DATE)), '%Y-%m-%d') AS week_start, device,
       count(DISTINCT guid) AS "user", count(*) AS "view"
FROM page_views WHERE {_VALID_DAY} GROUP BY 1, 2
"""

MONTHLY_USERS_SQL = f"""
SELECT substr(time, 1, 7) AS month, device, count(DISTINCT guid) AS "user", count(*) AS "view"
FROM page_views WHERE {_VALID_DAY} GROUP BY 1, 2
"""

ROLLING_SEVEN_DAY_USERS_SQL = f"""
WITH d AS (SELECT substr(time, 1, 10) AS day, device, guid FROM page_views WHERE {_VALID_DAY}),
days AS (SELECT DISTINCT day, device FROM d)
SELECT days.day, days.device, count(DISTINCT d.guid) AS user_7d, count(*) AS view_7d
FROM days JOIN d ON d.device = days.device
 AND CAST(d.day AS DATE) BETWEEN CAST(days.day AS DATE) - INTERVAL 6 DAY AND CAST(days.day AS DATE)
GROUP BY 1, 2
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS (SELECT substr(time, 1, 10) AS day, device, count(*) AS "view", count(DISTINCT guid) AS "user"
           FROM page_views WHERE {_VALID_DAY} GROUP BY 1, 2)
SELECT d.day, d.device, d.view, d.user, p.view AS prev_view, p.user AS prev_user,
       d.view / p.view - 1 AS view_change
FROM d LEFT JOIN d p ON p.device = d.device
 AND CAST(p.day AS DATE) = CAST(d.day AS DATE) - INTERVAL 1 DAY
"""

PEAK_HOUR_PER_DAY_SQL = f"""
WITH h AS (SELECT substr(time, 1, 10) AS day, device, CAST(substr(time, 12, 2) AS INTEGER) AS hour, count(*) AS views
           FROM page_views WHERE {_EXACT} GROUP BY 1, 2, 3)
SELECT day, device, hour AS peak_hour, views FROM (
  SELECT *, row_number() OVER (PARTITION BY day, device ORDER BY views DESC, hour) AS rn FROM h) t
WHERE rn = 1
"""

HOURLY_TRAFFIC_SHARE_SQL = f"""
WITH h AS (SELECT device, CAST(substr(time, 12, 2) AS INTEGER) AS hour, count(*) AS views
           FROM page_views WHERE {_EXACT} GROUP BY 1, 2)
SELECT device, hour, views, views / sum(views) OVER (PARTITION BY device) AS share FROM h
"""

LATE_ROWS_BY_FOLDER_DAY_SQL = """
SELECT device, log_date, split_part(time, ' ', 1) AS event_day, count(*) AS views
FROM page_views WHERE split_part(time, ' ', 1) IS DISTINCT FROM log_date GROUP BY 1, 2, 3
"""

UNPARSED_GUID_SHARE_SQL = """
SELECT log_date, device, count(*) AS views, count(*) FILTER (WHERE guid = 0) AS zero_guid_views,
       count(*) FILTER (WHERE guid = 0) / count(*) AS share
FROM page_views GROUP BY 1, 2
"""
