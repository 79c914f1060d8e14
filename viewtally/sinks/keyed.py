"""A keyed table: immutable Parquet snapshots and numbered commit markers.

Writers produce a whole new snapshot, then create the next commit marker
``_commit-<sequence>`` naming it, with one atomic rename.  Readers follow
the highest marker, so they always see a complete table, and a failed write
leaves the previous snapshot live.  Nothing is ever overwritten or deleted;
one writer per table is assumed.  Keyed replace uses a null-safe anti-join, so a NULL
key column matches NULL.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.sources import fs

COMMIT = "_commit-"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.columns = [f.name for f in schema.fields]

    def _commits(self) -> list[str]:
        return [
            n for n in fs.list_names(self.spark, self.path) if n.startswith(COMMIT) and n[len(COMMIT) :].isdigit()
        ]

    def current(self) -> str | None:
        commits = self._commits()
        if not commits:
            return None
        name = fs.read_text(self.spark, f"{self.path}/{max(commits)}")
        return f"{self.path}/{name.strip()}" if name else None

    def read(self) -> DataFrame:
        snap = self.current()
        if snap is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(snap)

    def replace_all(self, rows: DataFrame) -> str:
        name = f"snapshot-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        snap = f"{self.path}/{name}"
        rows.select(*self.columns).write.mode("errorifexists").parquet(snap, compression="snappy")
        commits = self._commits()
        sequence = int(max(commits)[len(COMMIT) :]) + 1 if commits else 1
        fs.write_text(self.spark, f"{self.path}/{COMMIT}{sequence:012d}", name)
        return snap

    def _without(self, keys_df: DataFrame, on: list[str]) -> DataFrame:
        old = self.read()
        incoming = keys_df.select(*[F.col(k).alias(f"_k_{k}") for k in on])
        cond = reduce(lambda a, b: a & b, [old[k].eqNullSafe(incoming[f"_k_{k}"]) for k in on])
        return old.join(incoming, cond, "left_anti")

    def upsert(self, rows: DataFrame) -> str:
        """Replace rows with equal keys, add new keys, keep the rest."""
        rows = rows.select(*self.columns)
        return self.replace_all(self._without(rows, self.keys).unionByName(rows))

    def replace_groups(self, rows: DataFrame, group_keys: list[str], groups: DataFrame) -> str:
        """Replace every stored row of each group in ``groups`` (by ``group_keys``) with that
        group's rows in ``rows``, which may be none."""
        rows = rows.select(*self.columns)
        return self.replace_all(self._without(groups, group_keys).unionByName(rows))
