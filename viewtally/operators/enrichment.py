"""Page views and whole audiences, described by what the demographic feed knows of some visitors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions import date_prefix, is_exact_datetime
from viewtally.operators.visitors import known_ages

KNOWN = ["age", "gender"]
TRAITS = ["devices", "place", "days"]


def with_audience(pv: DataFrame, feed: DataFrame) -> DataFrame:
    """Every page view with its visitor's ``age`` and ``gender`` as last reported by then.

    Each is looked up on its own; -1 and NULL report nothing, and of equally late reports the smallest
    counts.  Views are first reduced to a visitor's distinct seconds, which are ordered within days,
    and what was known at a day's end is carried on, so a crawler never fills one ordered group.
    """
    reports = feed.filter((F.col("guid") != 0) & is_exact_datetime(F.col("dt"))).select(
        "guid", F.col("dt").alias("time"), *[F.when(F.col(c) != -1, F.col(c)).alias(c) for c in KNOWN])
    seen = pv.filter((F.col("guid") != 0) & is_exact_datetime(F.col("time"))).select("guid", "time", *[F.lit(None).cast("int").alias(c) for c in KNOWN])
    moments = seen.union(reports).groupBy("guid", "time").agg(*[F.min(c).alias(c) for c in KNOWN]).withColumn("day", date_prefix(F.col("time")))
    within = Window.partitionBy("guid", "day").orderBy("time")
    before = Window.partitionBy("guid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("guid", "day").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("time"))).alias(c) for c in KNOWN])
    days = days.select("guid", "day", *[F.last(c, True).over(before).alias(f"{c}_before") for c in KNOWN])
    known = moments.select("guid", "day", "time", *[F.last(c, True).over(within).alias(c) for c in KNOWN]).join(days, ["guid", "day"])
    known = known.select("guid", "time", *[F.coalesce(c, f"{c}_before").alias(c) for c in KNOWN]).filter("age IS NOT NULL OR gender IS NOT NULL")
    return pv.join(known, ["guid", "time"], "left").select(*[pv[c] for c in pv.columns], *KNOWN)


def fitted_weights(cells: pd.DataFrame, rounds: int) -> np.ndarray:
    """The weight of a panel visitor in each cell, after fitting the traits' totals one after another ``rounds`` times.

    ``cells`` has the traits, and in ``visitors`` and ``panel`` how many have them.
    """
    codes = [pd.factorize(cells[trait])[0] for trait in TRAITS]
    wanted = [np.bincount(code, cells["visitors"]) for code in codes]
    panel, weight = cells["panel"].to_numpy(float), np.ones(len(cells))
    for _ in range(rounds):
        for code, total in zip(codes, wanted):
            now = np.bincount(code, weight * panel)
            weight *= np.divide(total, now, out=np.ones(len(total)), where=now > 0)[code]
    return weight


def panel_weights(pv: DataFrame, feed: DataFrame, rounds: int = 50) -> DataFrame:
    """``guid``, ``age`` and ``weight`` of all visitors of known age, weighted until they resemble all visitors.

    They come to match them in the devices used, the most frequent location and the number of days seen.
    Visitors with equal traits have equal weights, so the fit needs one row per combination of traits:
    at most devices x locations x days, however many visitors there are.
    """
    places = pv.filter(F.col("guid") != 0).groupBy("guid", "loc").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("device").alias("devices"), F.collect_set("log_date").alias("days"))
    traits = places.groupBy("guid").agg(
        F.concat_ws(",", F.array_sort(F.array_distinct(F.flatten(F.collect_list("devices"))))).alias("devices"),
        F.min_by("loc", F.struct(-F.col("n"), F.col("loc"))).alias("place"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"),
    ).join(known_ages(feed), "guid", "left")
    cells = traits.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("visitors"), F.count("age").alias("panel")).toPandas()
    weighted = cells[TRAITS].assign(weight=fitted_weights(cells, rounds))
    weights = pv.sparkSession.createDataFrame(weighted, "devices string, place int, days int, weight double")
    return traits.filter("age IS NOT NULL").join(weights, TRAITS).select("guid", "age", "weight")


def audience_estimate(weights: DataFrame) -> DataFrame:
    """Per age, the panel's visitors, the estimate for all visitors, and its share."""
    total = weights.select(F.sum("weight")).scalar()
    ages = weights.groupBy("age").agg(F.count(F.lit(1)).alias("panel_users"), F.sum("weight").alias("estimated_users"))
    return ages.withColumn("share", F.col("estimated_users") / total)


# Reference SQL (DuckDB) over ``page_views`` and ``demographic_views``.
_EXACT = (
    "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "AND strftime(TRY_CAST(substr({0}, 1, 10) AS DATE), '%Y-%m-%d') = substr({0}, 1, 10)"
)
PAGE_VIEWS_WITH_AUDIENCE_SQL = f"""
WITH d AS (SELECT guid, dt::VARCHAR AS dt, age, gender FROM demographic_views),
f AS (SELECT * FROM d WHERE guid <> 0 AND {_EXACT.format('dt')}),
a AS (SELECT guid, dt, min(age) AS age FROM f WHERE age <> -1 GROUP BY 1, 2),
g AS (SELECT guid, dt, min(gender) AS gender FROM f WHERE gender <> -1 GROUP BY 1, 2),
p AS (SELECT *, CASE WHEN {_EXACT.format('time')} THEN time ELSE '' END AS at FROM page_views)
SELECT time, browser, os, loc, domain, path, p.guid, category, device, log_date, a.age, g.gender
FROM p ASOF LEFT JOIN a ON p.guid = a.guid AND p.at >= a.dt ASOF LEFT JOIN g ON p.guid = g.guid AND p.at >= g.dt
"""
