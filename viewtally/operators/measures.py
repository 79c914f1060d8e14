"""The two measures every report publishes.

``view`` counts rows with a non-NULL guid and ``user`` counts distinct
non-NULL guids, so an unparsed guid 0 is one visitor and a NULL guid is
neither.  Spark plans the exact distinct count as a partial aggregate on
(keys, guid) before the shuffle, so one hot visitor collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def user_view(guid: str = "guid") -> list[Column]:
    return [F.count_distinct(guid).alias("user"), F.count(guid).alias("view")]


def count_by(df: DataFrame, keys: list[Column | str], guid: str = "guid") -> DataFrame:
    """``keys`` then ``user, view``."""
    return df.groupBy(*keys).agg(*user_view(guid))
