"""Approximate reports for very large data: distinct counts with HyperLogLog,
mergeable daily distinct-count sketches, heavy-hitter paths and quantiles.

Exact view counts stay exact; only distinct visitors and ranks are estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions import event_day, hour_bucket, week_start
from viewtally.operators.calendar import dated

# The pandas functions below run on executors; shipping them by value means
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sketch size (log2 of HLL registers): 2^14 registers give a relative
# standard error of about 0.8%.  The DataSketches HLL keeps small groups as
# exact hash lists before switching to registers, so small groups are not
# thrown off by register collisions.
SKETCH_LG_K = 14


def _approx_users() -> list:
    return [
        F.hll_sketch_estimate(F.hll_sketch_agg("guid", SKETCH_LG_K)).cast("double").alias("approx_user"),
        F.count("guid").alias("view"),
    ]


def approx_hourly_users(pv: DataFrame) -> DataFrame:
    return pv.groupBy(hour_bucket(F.col("time")).alias("time"), "device").agg(*_approx_users())


def approx_daily_users_by_browser(pv: DataFrame) -> DataFrame:
    return pv.groupBy(
        event_day(F.col("time")).alias("time"), F.col("browser").alias("browser_id"), "device"
    ).agg(*_approx_users())


def daily_sketches(pv: DataFrame) -> DataFrame:
    """One mergeable HLL sketch of guids, plus the exact view count, per
    (day, device) of rows with a valid leading date."""
    return dated(pv).groupBy("day", "device").agg(
        F.hll_sketch_agg("guid", SKETCH_LG_K).alias("sketch"), F.count(F.lit(1)).alias("view")
    )


def weekly_from_sketches(sketches: DataFrame) -> DataFrame:
    """Weekly distinct visitors by merging stored daily sketches; the page
    views are never reread."""
    return sketches.groupBy(week_start(F.col("day")).alias("week_start"), "device").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_user"),
        F.sum("view").cast("long").alias("view"),
    )


# Counters kept per device by the heavy-hitter summary: estimates are low by
# at most N/(k+1), 0.1% of the device's rows.  Ranks up to k+1 = 1000 are the most
# that Spark cuts off in each task before the shuffle.
HEAVY_HITTER_COUNTERS = 999


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest from all."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarize(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[str, pd.Series] = {}
        for pdf in batches:
            for device, g in pdf.groupby("device", sort=False):
                counts = g["path"].value_counts()
                prev = summary.get(device)
                merged = counts if prev is None else prev.add(counts, fill_value=0)
                summary[device] = _prune(merged, k)
        for device, s in summary.items():
            yield pd.DataFrame({"device": device, "path": s.index.astype(object), "n": s.values.astype("int64")})

    return run


def heavy_hitter_summary(pv: DataFrame, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """A Misra-Gries summary of paths per device.

    Each task folds its Arrow batches into at most k counters, so task memory
    is bounded by k plus one batch.  Summaries are merged the mergeable way:
    counters are summed per path across tasks, then the (k+1)-th largest sum
    is subtracted per device.  Every estimate is at most the true count and
    at least the true count minus N/(k+1).
    """
    partial = pv.select("device", "path").mapInPandas(_summarize(k), "device string, path string, n long")
    summed = partial.groupBy("device", "path").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("device").orderBy(F.col("n").desc())
    cut = (
        summed.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == k + 1)
        .select("device", F.col("n").alias("_cut"))
    )
    return (
        summed.join(cut, "device", "left")
        .select("device", "path", (F.col("n") - F.coalesce("_cut", F.lit(0))).alias("n"))
        .filter(F.col("n") > 0)
    )


def approx_top_paths(pv: DataFrame, share: float = 0.0075, k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Paths with estimated views of at least ``share`` of their device's rows.

    With k = 999 the estimate is within 0.1% of N of the truth, so every path
    at 1% of N or more is listed and none under 0.75% is.
    """
    totals = pv.groupBy("device").agg(F.count(F.lit(1)).alias("_n"))
    hh = heavy_hitter_summary(pv, k)
    return (
        hh.join(totals, "device")
        .filter(F.col("n") >= F.lit(share) * F.col("_n"))
        .select("device", "path", F.col("n").alias("est_views"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_views_per_user_quantiles(pv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quantiles of views per visitor per device (guid 0 excluded); rank error
    at most n/accuracy."""
    per = pv.filter(F.col("guid") != 0).groupBy("device", "guid").agg(F.count(F.lit(1)).alias("n"))
    q = per.groupBy("device").agg(F.percentile_approx("n", list(QUANTILES), accuracy).alias("v"))
    return q.select(
        "device",
        F.posexplode("v").alias("i", "views_per_user"),
    ).select(
        "device",
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("views_per_user").cast("long"),
    )
