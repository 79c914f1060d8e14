"""Intermediate tables that operators store."""

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from viewtally.sinks.checkpoint import CLEAN_UP, stored


def shuffle_files(spark):
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir())
    return {x for folder in folders.split(",") for x in glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True)}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    setting, before = spark.conf.get(CLEAN_UP), shuffle_files(spark)
    rows = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).agg(F.sum("id").alias("total"))
    rows.collect()
    assert shuffle_files(spark) - before
    before = shuffle_files(spark)
    found = stored(rows.filter("key < 5"))
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert {tuple(r) for r in found.collect()} == {(k, sum(range(k, 1000, 10))) for k in range(5)}
    assert found.schema == rows.schema and spark.conf.get(CLEAN_UP) == setting
