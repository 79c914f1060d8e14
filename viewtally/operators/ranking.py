"""Top-k reports.  A ``row_number() <= k`` filter lets Spark apply a
per-group limit before the window's shuffle, so each group ships at most k
rows per task instead of every candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.operators.calendar import dated
from viewtally.operators.traffic import known_location


def top_paths_per_day(pv: DataFrame, k: int = 10) -> DataFrame:
    per = dated(pv).groupBy("day", "device", "path").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("guid").alias("users")
    )
    w = Window.partitionBy("day", "device").orderBy(F.col("views").desc(), F.col("path").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", "device", F.col("rank").cast("int"), "path", "views", "users")
    )


def top_locations_per_day(pv: DataFrame, k: int = 5) -> DataFrame:
    per = dated(known_location(pv)).groupBy("day", F.col("loc").alias("loc_id")).agg(
        F.count_distinct("guid").alias("users"), F.count(F.lit(1)).alias("views")
    )
    w = Window.partitionBy("day").orderBy(F.col("users").desc(), F.col("views").desc(), F.col("loc_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "loc_id", "users", "views")
    )


_VALID_DAY = (
    "regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ') "
    "AND strftime(TRY_CAST(substr(time, 1, 10) AS DATE), '%Y-%m-%d') = substr(time, 1, 10)"
)

# Reference SQL (DuckDB) over a ``page_views`` view.
TOP_PATHS_PER_DAY_SQL = f"""
WITH p AS (SELECT substr(time, 1, 10) AS day, device, path, count(*) AS views, count(DISTINCT guid) AS users
           FROM page_views WHERE {_VALID_DAY} GROUP BY 1, 2, 3)
SELECT day, device, rank, path, views, users FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, device ORDER BY views DESC, path) AS INTEGER) AS rank
  FROM p) t WHERE rank <= 10
"""

TOP_LOCATIONS_PER_DAY_SQL = f"""
WITH p AS (SELECT substr(time, 1, 10) AS day, loc AS loc_id, count(DISTINCT guid) AS users, count(*) AS views
           FROM page_views WHERE {_VALID_DAY} AND loc <> -1 GROUP BY 1, 2)
SELECT day, rank, loc_id, users, views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY users DESC, views DESC, loc_id) AS INTEGER) AS rank
  FROM p) t WHERE rank <= 5
"""
