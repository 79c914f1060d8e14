"""Checks over published report tables: drift against recomputed figures and
consistency between tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.schema import PUBLISHED_COLUMNS, PUBLISHED_KEY

TRAFFIC_DAY_REPORTS = ("browser", "os", "time_frame", "location")


def overview_long(overview: DataFrame) -> DataFrame:
    """An hourly overview table in the long form (report 'overview')."""
    return overview.select(
        F.lit("overview").alias("report"),
        "time",
        F.lit(None).cast("int").alias("dim_id"),
        "device",
        F.col("user").cast("long").alias("user"),
        F.col("view").cast("long").alias("view"),
    )


def published_traffic(prior_overview: DataFrame, prior_reports: DataFrame, reports=TRAFFIC_DAY_REPORTS) -> DataFrame:
    """The published traffic rows (overview plus day reports) in long form."""
    day_rows = prior_reports.filter(F.col("report").isin(list(reports))).select(*PUBLISHED_COLUMNS)
    return overview_long(prior_overview).unionByName(day_rows)


def published_drift(computed: DataFrame, published: DataFrame) -> DataFrame:
    """Key-by-key comparison of published and recomputed rows.

    A full outer join on the null-safe key (a NULL dim_id or device matches
    NULL): 'missing' when only computed, 'extra' when only published, 'same'
    when figures agree, else 'stale'.
    """
    p = published.select(*[F.col(k).alias(f"p_{k}") for k in PUBLISHED_KEY], F.col("user").alias("published_user"), F.col("view").alias("published_view"), F.lit(True).alias("_p"))
    c = computed.select(*[F.col(k).alias(f"c_{k}") for k in PUBLISHED_KEY], F.col("user").alias("computed_user"), F.col("view").alias("computed_view"), F.lit(True).alias("_c"))
    cond = reduce(lambda a, b: a & b, [F.col(f"p_{k}").eqNullSafe(F.col(f"c_{k}")) for k in PUBLISHED_KEY])
    j = p.join(c, cond, "full_outer")
    status = (
        F.when(F.col("_p").isNull(), "missing")
        .when(F.col("_c").isNull(), "extra")
        .when(
            F.col("published_user").eqNullSafe(F.col("computed_user"))
            & F.col("published_view").eqNullSafe(F.col("computed_view")),
            "same",
        )
        .otherwise("stale")
    )
    return j.select(
        *[F.when(F.col("_p").isNotNull(), F.col(f"p_{k}")).otherwise(F.col(f"c_{k}")).alias(k) for k in PUBLISHED_KEY],
        "published_user",
        "published_view",
        "computed_user",
        "computed_view",
        status.alias("status"),
    )


def report_consistency(prior_overview: DataFrame, prior_reports: DataFrame) -> DataFrame:
    """Per day and device of the browser, OS and time-frame tables, their view
    totals and the overview's hours of that day; consistent only if all four
    are present and equal."""
    day_rows = prior_reports.filter(F.col("report").isin("browser", "os", "time_frame") & F.col("device").isNotNull())
    sums = day_rows.groupBy(F.col("time").alias("day"), "device").agg(
        *[F.sum(F.when(F.col("report") == r, F.col("view"))).alias(f"{n}_views") for r, n in (("browser", "browser"), ("os", "os"), ("time_frame", "frame"))]
    )
    day_part = F.substring_index(F.col("time"), " ", 1)
    hour_part = F.expr("substring(time, length(substring_index(time, ' ', 1)) + 2)")
    ov = (
        prior_overview.filter(F.col("time").contains(" ") & hour_part.rlike(r"\A[0-9]{1,2}\z"))
        .groupBy(day_part.alias("o_day"), F.col("device").alias("o_device"))
        .agg(F.sum("view").alias("overview_views"))
    )
    j = sums.join(ov, (F.col("day") == F.col("o_day")) & (F.col("device") == F.col("o_device")), "left")
    four = ["overview_views", "browser_views", "os_views", "frame_views"]
    consistent = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in four]) & (
        (F.col("overview_views") == F.col("browser_views"))
        & (F.col("browser_views") == F.col("os_views"))
        & (F.col("os_views") == F.col("frame_views"))
    )
    return j.select("day", "device", *four, F.coalesce(consistent, F.lit(False)).alias("consistent"))


# Reference SQL (DuckDB) over prior_overview and prior_reports.
REPORT_CONSISTENCY_SQL = """
WITH d AS (
  SELECT time AS day, device,
         sum(CASE WHEN report = 'browser' THEN view END) AS browser_views,
         sum(CASE WHEN report = 'os' THEN view END) AS os_views,
         sum(CASE WHEN report = 'time_frame' THEN view END) AS frame_views
  FROM prior_reports
  WHERE report IN ('browser', 'os', 'time_frame') AND device IS NOT NULL
  GROUP BY 1, 2),
o AS (
  SELECT split_part(time, ' ', 1) AS day, device, sum(view) AS overview_views
  FROM prior_overview WHERE regexp_full_match(time, '[^ ]* [0-9]{1,2}')
  GROUP BY 1, 2)
SELECT d.day, d.device, o.overview_views, d.browser_views, d.os_views, d.frame_views,
       coalesce(o.overview_views IS NOT NULL AND d.browser_views IS NOT NULL
                AND d.os_views IS NOT NULL AND d.frame_views IS NOT NULL
                AND o.overview_views = d.browser_views AND d.browser_views = d.os_views
                AND d.os_views = d.frame_views, false) AS consistent
FROM d LEFT JOIN o ON d.day = o.day AND d.device = o.device
"""

_FRAME_SQL = (
    "CASE WHEN regexp_full_match(trim(substr(time, 12, 2)), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(substr(time, 12, 2)) AS INTEGER) END"
)

PUBLISHED_DRIFT_SQL = f"""
WITH c AS (
  SELECT 'overview' AS report, substr(time, 1, 13) AS time, NULL::INTEGER AS dim_id, device,
         count(DISTINCT guid) AS u, count(guid) AS v FROM page_views GROUP BY 2, 4
  UNION ALL
  SELECT 'browser', split_part(time, ' ', 1), browser, device, count(DISTINCT guid), count(guid)
  FROM page_views GROUP BY 2, 3, 4
  UNION ALL
  SELECT 'os', split_part(time, ' ', 1), os, device, count(DISTINCT guid), count(guid)
  FROM page_views GROUP BY 2, 3, 4
  UNION ALL
  SELECT 'time_frame', split_part(time, ' ', 1), {_FRAME_SQL}, device, count(DISTINCT guid), count(guid)
  FROM page_views GROUP BY 2, 3, 4
  UNION ALL
  SELECT 'location', split_part(time, ' ', 1), loc, NULL, count(DISTINCT guid), count(guid)
  FROM page_views WHERE loc <> -1 GROUP BY 2, 3),
p AS (
  SELECT 'overview' AS report, time, NULL::INTEGER AS dim_id, device, "user" AS u, "view" AS v FROM prior_overview
  UNION ALL
  SELECT report, time, dim_id, device, "user", "view" FROM prior_reports
  WHERE report IN ('browser', 'os', 'time_frame', 'location'))
SELECT coalesce(p.report, c.report) AS report,
       CASE WHEN p.report IS NOT NULL THEN p.time ELSE c.time END AS time,
       CASE WHEN p.report IS NOT NULL THEN p.dim_id ELSE c.dim_id END AS dim_id,
       CASE WHEN p.report IS NOT NULL THEN p.device ELSE c.device END AS device,
       p.u AS published_user, p.v AS published_view, c.u AS computed_user, c.v AS computed_view,
       CASE WHEN p.report IS NULL THEN 'missing' WHEN c.report IS NULL THEN 'extra'
            WHEN p.u = c.u AND p.v = c.v THEN 'same' ELSE 'stale' END AS status
FROM p FULL OUTER JOIN c
  ON p.report = c.report AND p.time IS NOT DISTINCT FROM c.time
 AND p.dim_id IS NOT DISTINCT FROM c.dim_id AND p.device IS NOT DISTINCT FROM c.device
"""
