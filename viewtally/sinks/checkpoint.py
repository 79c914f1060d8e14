"""Store a DataFrame in the shared checkpoint folder.

A reliable checkpoint cuts the lineage, so a lost executor never forces a
recomputation from the raw input.  Spark writes checkpoint files in a second
pass over the data; persisting first lets that pass read the cached blocks
instead of computing the plan again.

A stored table is written in one pass, and what was shuffled for it is removed at once.
Spark keeps the shuffles of a cached plan on disk until its driver happens to collect garbage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from viewtally.sources.fs import work_dir

#: Whether Spark removes the shuffle files of a query as soon as it has run.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """DataFrames made inside leave no shuffle files when they have run; each should run once."""
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written as Parquet to a new folder and read again."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    with brief_shuffles(spark):
        df.select("*").write.parquet(path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)
