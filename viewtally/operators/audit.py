"""Check stored page views against the raw logs they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.schema import PAGE_VIEW_COLUMNS


def audit_views(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per (device, log_date), rows expected, stored, missing and extra.

    Rows match if all page-view columns are equal, and each stored row accounts for one
    expected row at most, so repeats count.  Both sides are counted per distinct row in one
    shuffle, and repeats are counted before it; nothing is joined.
    """
    sides = expected.select(*PAGE_VIEW_COLUMNS, F.lit(1).alias("e"), F.lit(0).alias("s")).union(
        stored.select(*PAGE_VIEW_COLUMNS, F.lit(0), F.lit(1))
    )
    rows = sides.groupBy(*PAGE_VIEW_COLUMNS).agg(F.sum("e").alias("e"), F.sum("s").alias("s"))
    return rows.groupBy("device", "log_date").agg(
        F.sum("e").alias("expected"),
        F.sum("s").alias("stored"),
        F.sum(F.greatest(F.col("e") - F.col("s"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("s") - F.col("e"), F.lit(0))).alias("extra"),
    )
