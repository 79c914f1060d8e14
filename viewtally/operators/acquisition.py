"""Which outside sites lead visitors here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions import date_prefix, site_name
from viewtally.operators.parse import parse_with_referrer
from viewtally.operators.sessions import session_rows, session_starts


def visits_by_source(lines: DataFrame) -> DataFrame:
    """Visits, visitors and page views per day and outside site that led to the visit, both devices together.

    A visit is a session.  Its source is the outside host named by its first second's views, the
    smallest if there are several, and NULL for a direct visit.  Hosts that serve pages themselves are not outside.
    Only the hosts named at the start of a visit are compared with our own.
    """
    views = parse_with_referrer(lines)
    own = views.select(site_name(F.col("domain")).alias("site")).distinct()
    rows = session_rows(views)
    seconds = rows.groupBy("guid", "device", "ts", "referrer_domain").agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("time"))
    placed = seconds.join(session_starts(rows), ["guid", "device", "ts"])
    visit = ["guid", "device", "start_ts"]
    named = placed.filter("ts = start_ts AND referrer_domain IS NOT NULL").withColumn("site", site_name(F.col("referrer_domain")))
    sources = named.join(own, "site", "left_anti").groupBy(*visit).agg(F.min("referrer_domain").alias("source"))
    visits = placed.groupBy(*visit).agg(F.min("time").alias("time"), F.sum("n").alias("views")).join(sources, visit, "left")
    return visits.groupBy(date_prefix(F.col("time")).alias("time"), "source").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("guid").alias("user"), F.sum("views").alias("view"))


# Reference SQL (DuckDB) over ``referrer_log_lines``; ids and hosts are read as in the parsing SQL.
VISITS_BY_SOURCE_SQL = """
WITH l AS (SELECT device, string_split(rtrim(regexp_replace(value, '\\r$', ''), chr(9)), chr(9)) AS f FROM referrer_log_lines),
p AS (SELECT device, f[1] AS time, regexp_replace(lower(f[9]), '^m\\.', '') AS site,
             coalesce(TRY_CAST(CASE WHEN device = 'PC' THEN replace(f[14], ']', '') ELSE f[12] END AS BIGINT), 0) AS guid,
             CASE WHEN regexp_matches(f[11], '^[A-Za-z][A-Za-z0-9+.-]*://')
                  THEN nullif(lower(regexp_replace(regexp_replace(
                       regexp_extract(substr(f[11], strpos(f[11], '://') + 3), '^[^/?#]*'), '^.*@', ''), ':[0-9]*$', '')), '') END AS host
      FROM l WHERE len(f) >= CASE WHEN device = 'PC' THEN 24 ELSE 23 END),
r AS (SELECT *, epoch(CAST(time AS TIMESTAMP))::BIGINT AS ts FROM p WHERE guid <> 0
      AND regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND strftime(TRY_CAST(substr(time, 1, 10) AS DATE), '%Y-%m-%d') = substr(time, 1, 10)),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY guid, device ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS new FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY guid, device ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS visit FROM f),
b AS (SELECT *, min(ts) OVER (PARTITION BY guid, device, visit) AS start FROM s),
v AS (SELECT guid, substr(min(time), 1, 10) AS time, count(*) AS views,
             min(host) FILTER (WHERE ts = start AND regexp_replace(host, '^m\\.', '') NOT IN (SELECT site FROM p)) AS source
      FROM b GROUP BY guid, device, visit)
SELECT time, source, count(*) AS visits, count(DISTINCT guid) AS "user", sum(views)::BIGINT AS "view" FROM v GROUP BY 1, 2
"""
