"""Visitor-level analyses: devices used, first visits and retention, activity
distribution, profiles, automated visitors, sampling and demographic reach.

Joins keyed by guid never see raw rows: each side is first reduced to one row
per visitor (and day or dimension), so a hot visitor id holding a large share
of all rows is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions import date_prefix, event_day, has_valid_date_prefix, hour_bucket, is_exact_datetime, normalize_category, site_name
from viewtally.operators.traffic import known_location


def _visitor_days(pv: DataFrame) -> DataFrame:
    """Distinct (day, guid) of dated rows, unparsed guid 0 excluded."""
    return (
        pv.filter(has_valid_date_prefix(F.col("time")) & (F.col("guid") != 0))
        .select(date_prefix(F.col("time")).alias("day"), "guid", "device")
    )


def cross_device_users(pv: DataFrame) -> DataFrame:
    per = _visitor_days(pv).groupBy("day", "guid").agg(
        F.max((F.col("device") == "PC").cast("int")).alias("pc"),
        F.max((F.col("device") == "MB").cast("int")).alias("mb"),
    )
    return per.groupBy("day").agg(
        F.sum("pc").cast("long").alias("users_pc"),
        F.sum("mb").cast("long").alias("users_mb"),
        F.count_if((F.col("pc") == 1) & (F.col("mb") == 1)).alias("users_both"),
        F.count(F.lit(1)).alias("users_any"),
    )


def _first_days(days: DataFrame) -> DataFrame:
    return days.groupBy("guid").agg(F.min("day").alias("first_day"))


def new_vs_returning_visitors(pv: DataFrame) -> DataFrame:
    days = _visitor_days(pv).select("day", "guid").distinct()
    j = days.join(_first_days(days), "guid")
    return j.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_users"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_users"),
    )


def retention_cohorts(pv: DataFrame) -> DataFrame:
    """Of visitors first seen on a day, how many are seen n days later."""
    days = _visitor_days(pv).select("day", "guid").distinct()
    j = days.join(_first_days(days), "guid").withColumn(
        "day_offset", F.datediff(F.to_date("day"), F.to_date("first_day")).cast("int")
    )
    retained = j.groupBy(F.col("first_day").alias("cohort_day"), "day_offset").agg(
        F.count(F.lit(1)).alias("retained")
    )
    sizes = retained.filter(F.col("day_offset") == 0).select("cohort_day", F.col("retained").alias("cohort_size"))
    return retained.join(sizes, "cohort_day").select("cohort_day", "day_offset", "cohort_size", "retained")


def views_per_user_histogram(pv: DataFrame) -> DataFrame:
    per = pv.filter(F.col("guid") != 0).groupBy("device", "guid").agg(F.count(F.lit(1)).alias("views_per_user"))
    return per.groupBy("device", "views_per_user").agg(F.count(F.lit(1)).alias("users"))


def visitor_profiles(pv: DataFrame) -> DataFrame:
    """One row per visitor.  The most used browser and section come from
    per-(visitor, value) counts, picked with ordered max/min-by aggregates."""
    rows = pv.filter(F.col("guid") != 0)
    exact = is_exact_datetime(F.col("time"))
    base = rows.groupBy("guid").agg(
        F.count(F.lit(1)).alias("views"),
        F.min(F.when(exact, F.col("time"))).alias("first_seen"),
        F.max(F.when(exact, F.col("time"))).alias("last_seen"),
        F.count_distinct(F.when(exact, date_prefix(F.col("time")))).alias("active_days"),
        F.array_sort(F.collect_set("device")).alias("devices"),
    )
    browsers = rows.groupBy("guid", "browser").agg(F.count(F.lit(1)).alias("n"))
    top_browser = browsers.groupBy("guid").agg(
        F.max_by("browser", F.struct(F.col("n"), -F.col("browser"))).alias("top_browser")
    )
    cats = (
        rows.select("guid", normalize_category(F.col("category")).alias("c"))
        .filter(F.col("c") != "")
        .groupBy("guid", "c")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top_cat = cats.groupBy("guid").agg(F.min_by("c", F.struct(-F.col("n"), F.col("c"))).alias("top_category"))
    return (
        base.join(top_browser, "guid", "left")
        .join(top_cat, "guid", "left")
        .select("guid", "views", "first_seen", "last_seen", "active_days", "devices", "top_browser", "top_category")
    )


def site_audience_overlap(pv: DataFrame) -> DataFrame:
    """Per pair of sites, their distinct visitors, those they share, and the share of the smaller one's.

    A site's desktop and mobile hosts (``m.``) are one.  Each visitor becomes one sorted set of sites, and
    equal sets are counted before they are taken apart into pairs, so visitors never meet each other and a crawler costs as
    much as anybody else.
    """
    site = site_name(F.col("domain"))
    sites = pv.filter((F.col("guid") != 0) & F.col("domain").isNotNull()).groupBy("guid").agg(F.array_sort(F.collect_set(site)).alias("sites"))
    sets = sites.groupBy("sites").agg(F.count(F.lit(1)).alias("n"))
    users = sets.select(F.explode("sites").alias("site"), "n").groupBy("site").agg(F.sum("n").alias("users"))
    first = sets.select("n", "sites", F.posexplode("sites").alias("at", "site_a"))
    pairs = first.select("n", "site_a", F.explode(F.expr("slice(sites, at + 2, size(sites))")).alias("site_b"))
    shared = pairs.groupBy("site_a", "site_b").agg(F.sum("n").alias("shared_users"))
    shared = shared.join(users.select(F.col("site").alias("site_a"), F.col("users").alias("users_a")), "site_a")
    shared = shared.join(users.select(F.col("site").alias("site_b"), F.col("users").alias("users_b")), "site_b")
    share = F.col("shared_users") / F.least("users_a", "users_b")
    return shared.select("site_a", "site_b", "users_a", "users_b", "shared_users", share.alias("share"))


def crawler_guids(pv: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Visitor ids holding at least ``threshold`` of all rows (guid 0 never).

    The table's row count is a scalar subquery, evaluated once; at most
    1/threshold ids can qualify, so the result is small by construction.
    """
    total = pv.select(F.count(F.lit(1))).scalar()
    per = pv.filter(F.col("guid") != 0).groupBy("guid").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct(hour_bucket(F.col("time"))).alias("hours_active"),
        F.array_sort(F.collect_set("device")).alias("devices"),
    )
    return per.filter(F.col("views") >= F.lit(threshold) * total).select(
        "guid", "views", (F.col("views") / total).alias("share"), "hours_active", "devices"
    )


def without_crawlers(pv: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Page views of ids not flagged by crawler_guids.  The flagged set has
    at most 1/threshold ids, so broadcasting it is safe at any scale."""
    flagged = crawler_guids(pv, threshold).select("guid")
    return pv.join(F.broadcast(flagged), "guid", "left_anti")


def sample_by_visitor(pv: DataFrame, fraction: float = 0.1, seed: int = 20251103) -> DataFrame:
    """Every row of a repeatable sample of visitors.

    A visitor is in the sample when a seeded 64-bit hash of its guid falls in
    the lowest ``fraction`` of the hash range: the choice depends only on the
    guid and the seed, never on the partitioning, the day or the device.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("guid")), F.lit(buckets))
    return pv.filter(h < F.lit(int(round(fraction * buckets))))


def known_ages(feed: DataFrame) -> DataFrame:
    """Per guid, its most frequent known age (ties to the smaller)."""
    per = (
        feed.filter(F.col("guid").isNotNull() & F.col("age").isNotNull() & (F.col("age") != -1))
        .groupBy("guid", "age")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per.groupBy("guid").agg(F.min_by("age", F.struct(-F.col("n"), F.col("age"))).alias("age"))


def demographic_coverage(pv: DataFrame, feed: DataFrame) -> DataFrame:
    visitors = pv.filter(F.col("guid") != 0).select("log_date", "device", "guid").distinct()
    aged = known_ages(feed).select("guid", F.lit(True).alias("has_age"))
    j = visitors.join(aged, "guid", "left")
    return (
        j.groupBy("log_date", "device")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("has_age")).alias("users_with_age"))
        .withColumn("share", F.col("users_with_age") / F.col("users"))
    )


def audience_age_by_category(pv: DataFrame, feed: DataFrame) -> DataFrame:
    """Views and visitors per age bracket, section and device.

    Page views are first reduced to one row per (guid, section, device) with
    its views, so the join with the per-guid ages moves one row per visitor
    and section instead of every page view.
    """
    per = (
        pv.filter(F.col("guid") != 0)
        .groupBy("guid", normalize_category(F.col("category")).alias("category"), "device")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    j = per.join(known_ages(feed), "guid")
    return j.groupBy("age", "category", "device").agg(
        F.count(F.lit(1)).alias("user"), F.sum("n").alias("view")
    )


def audience_by_age_location(pv: DataFrame, feed: DataFrame) -> DataFrame:
    """Views and visitors per event day, age bracket and known location, both devices together."""
    per = (
        known_location(pv)
        .filter(F.col("guid") != 0)
        .groupBy("guid", event_day(F.col("time")).alias("time"), F.col("loc").alias("loc_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per.join(known_ages(feed), "guid").groupBy("time", "age", "loc_id").agg(
        F.count(F.lit(1)).alias("user"), F.sum("n").alias("view")
    )


AUDIENCE_BY_AGE_LOCATION_SQL = """
WITH ages AS (
  SELECT guid, age FROM demographic_views WHERE guid IS NOT NULL AND age <> -1
  GROUP BY guid, age QUALIFY row_number() OVER (PARTITION BY guid ORDER BY count(*) DESC, age) = 1)
SELECT split_part(time, ' ', 1) AS time, age, loc AS loc_id, count(DISTINCT guid) AS "user", count(*) AS "view"
FROM page_views JOIN ages USING (guid) WHERE guid <> 0 AND loc <> -1 GROUP BY 1, 2, 3
"""

_VALID_DAY = (
    "regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ') "
    "AND strftime(TRY_CAST(substr(time, 1, 10) AS DATE), '%Y-%m-%d') = substr(time, 1, 10)"
)

# Reference SQL (DuckDB) over ``page_views`` and ``demographic_views``.
CROSS_DEVICE_USERS_SQL = f"""
WITH v AS (SELECT substr(time, 1, 10) AS day, guid, max((device = 'PC')::INT) AS pc, max((device = 'MB')::INT) AS mb
           FROM page_views WHERE {_VALID_DAY} AND guid <> 0 GROUP BY 1, 2)
SELECT day, sum(pc)::BIGINT AS users_pc, sum(mb)::BIGINT AS users_mb,
       count(*) FILTER (WHERE pc = 1 AND mb = 1) AS users_both, count(*) AS users_any
FROM v GROUP BY 1
"""

NEW_VS_RETURNING_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT substr(time, 1, 10) AS day, guid FROM page_views WHERE {_VALID_DAY} AND guid <> 0),
f AS (SELECT guid, min(day) AS first_day FROM v GROUP BY 1)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) FILTER (WHERE day > first_day) AS returning_users
FROM v JOIN f USING (guid) GROUP BY 1
"""

RETENTION_COHORTS_SQL = f"""
WITH v AS (SELECT DISTINCT substr(time, 1, 10) AS day, guid FROM page_views WHERE {_VALID_DAY} AND guid <> 0),
f AS (SELECT guid, min(day) AS first_day FROM v GROUP BY 1),
j AS (SELECT first_day AS cohort_day, CAST(date_diff('day', CAST(first_day AS DATE), CAST(day AS DATE)) AS INTEGER) AS day_offset, guid
      FROM v JOIN f USING (guid)),
s AS (SELECT first_day AS cohort_day, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT j.cohort_day, day_offset, s.cohort_size, count(*) AS retained
FROM j JOIN s USING (cohort_day) GROUP BY 1, 2, 3
"""

VIEWS_PER_USER_HISTOGRAM_SQL = """
SELECT device, n AS views_per_user, count(*) AS users
FROM (SELECT device, guid, count(*) AS n FROM page_views WHERE guid <> 0 GROUP BY 1, 2) t GROUP BY 1, 2
"""

CRAWLER_GUIDS_SQL = """
SELECT guid, count(*) AS views, count(*) / (SELECT count(*) FROM page_views) AS share,
       count(DISTINCT substr(time, 1, 13)) AS hours_active, list_sort(list_distinct(list(device))) AS devices
FROM page_views WHERE guid <> 0 GROUP BY guid
HAVING count(*) >= 0.02 * (SELECT count(*) FROM page_views)
"""

TRAFFIC_OVERVIEW_WITHOUT_CRAWLERS_SQL = """
WITH c AS (SELECT guid FROM page_views WHERE guid <> 0 GROUP BY guid
           HAVING count(*) >= 0.02 * (SELECT count(*) FROM page_views))
SELECT substr(time, 1, 13) AS time, device, count(DISTINCT guid) AS "user", count(guid) AS "view"
FROM page_views WHERE guid NOT IN (SELECT guid FROM c) GROUP BY 1, 2
"""

_KNOWN_AGES = """
SELECT guid, arg_min(age, (-n, age)) AS age FROM (
  SELECT guid, age, count(*) AS n FROM demographic_views
  WHERE guid IS NOT NULL AND age IS NOT NULL AND age <> -1 GROUP BY 1, 2) t GROUP BY 1
"""

DEMOGRAPHIC_COVERAGE_SQL = f"""
WITH a AS ({_KNOWN_AGES}),
v AS (SELECT DISTINCT log_date, device, guid FROM page_views WHERE guid <> 0)
SELECT log_date, device, count(*) AS users, count(a.guid) AS users_with_age, count(a.guid) / count(*) AS share
FROM v LEFT JOIN a USING (guid) GROUP BY 1, 2
"""

AUDIENCE_AGE_BY_CATEGORY_SQL = f"""
WITH a AS ({_KNOWN_AGES})
SELECT a.age, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, device,
       count(DISTINCT guid) AS "user", count(*) AS "view"
FROM page_views JOIN a USING (guid) WHERE guid <> 0 GROUP BY 1, 2, 3
"""

VISITOR_PROFILES_SQL = """
WITH r AS (SELECT *, regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                     AND strftime(TRY_CAST(substr(time, 1, 10) AS DATE), '%Y-%m-%d') = substr(time, 1, 10) AS ok,
                  lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS c
           FROM page_views WHERE guid <> 0),
b AS (SELECT guid, arg_max(browser, (n, -browser)) AS top_browser
      FROM (SELECT guid, browser, count(*) AS n FROM r GROUP BY 1, 2) t GROUP BY 1),
k AS (SELECT guid, arg_min(c, (-n, c)) AS top_category
      FROM (SELECT guid, c, count(*) AS n FROM r WHERE c <> '' GROUP BY 1, 2) t GROUP BY 1),
s AS (SELECT guid, count(*) AS views, min(CASE WHEN ok THEN time END) AS first_seen,
             max(CASE WHEN ok THEN time END) AS last_seen,
             count(DISTINCT CASE WHEN ok THEN substr(time, 1, 10) END) AS active_days,
             list_sort(list_distinct(list(device))) AS devices
      FROM r GROUP BY 1)
SELECT s.guid, views, first_seen, last_seen, active_days, devices, top_browser, top_category
FROM s LEFT JOIN b USING (guid) LEFT JOIN k USING (guid)
"""

SITE_AUDIENCE_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT guid, regexp_replace(lower(domain), '^m\\.', '') AS site FROM page_views WHERE guid <> 0),
     u AS (SELECT site, count(*) AS users FROM s GROUP BY site)
SELECT a.site AS site_a, b.site AS site_b, ua.users AS users_a, ub.users AS users_b,
       count(*) AS shared_users, count(*) / least(ua.users, ub.users) AS share
FROM s a JOIN s b ON a.guid = b.guid AND a.site < b.site
JOIN u ua ON ua.site = a.site JOIN u ub ON ub.site = b.site
GROUP BY 1, 2, 3, 4
"""
