"""Published report tables with keyed replace (upsert).

Each of the seven report tables is a KeyedTable: immutable Parquet
snapshots plus numbered commit markers naming the live one.  An upsert reads
the live snapshot, drops the rows whose key arrives again (a null-safe
anti-join), adds the new rows and writes a new snapshot; only then is the
next commit marker created, by an atomic rename.  A failed run leaves the old
snapshot live and readable, and repeating an upsert changes nothing.

Publishing replaces and adds; it never deletes a key the new figures do not
cover, so stale rows for other keys stay.  Groups with a NULL key column are
rejected before any write and returned to the caller.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.schema import ALL_TABLES, PUBLISHED, PUBLISHED_COLUMNS, ReportTable
from viewtally.sinks.keyed import KeyedTable


def own_columns(table: ReportTable) -> list[str]:
    cols = ["time"]
    if table.dim_column:
        cols.append(table.dim_column)
    if table.per_device:
        cols.append("device")
    return cols + ["user", "view"]


def key_columns(table: ReportTable) -> list[str]:
    return [c for c in own_columns(table) if c not in ("user", "view")]


def own_schema(table: ReportTable) -> T.StructType:
    types = {"time": T.StringType(), "device": T.StringType(), "user": T.LongType(), "view": T.LongType()}
    return T.StructType(
        [T.StructField(c, types.get(c, T.IntegerType())) for c in own_columns(table)]
    )


def to_long(table: ReportTable, df: DataFrame, extra: tuple = ()) -> DataFrame:
    """A report in its own shape to the shared long form; ``extra`` columns
    are carried along at the end."""
    dim = F.col(table.dim_column).cast("int") if table.dim_column else F.lit(None).cast("int")
    device = F.col("device") if table.per_device else F.lit(None).cast("string")
    return df.select(
        F.lit(table.report).alias("report"),
        F.col("time").cast("string").alias("time"),
        dim.alias("dim_id"),
        device.alias("device"),
        F.col("user").cast("long").alias("user"),
        F.col("view").cast("long").alias("view"),
        *extra,
    )


def from_long(table: ReportTable, long_df: DataFrame) -> DataFrame:
    """Rows of one report in the long form to the table's own shape."""
    cols = [F.col("time")]
    if table.dim_column:
        cols.append(F.col("dim_id").alias(table.dim_column))
    if table.per_device:
        cols.append(F.col("device"))
    return long_df.filter(F.col("report") == table.report).select(*cols, "user", "view")


def null_key(table: ReportTable) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_columns(table)])


@dataclass
class UpsertOutcome:
    table: ReportTable
    snapshot: str
    rejected: DataFrame


class PublishedStore:
    """The seven published tables under one root folder, each a KeyedTable
    in its own shape."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: ReportTable) -> str:
        return f"{self.root}/{table.table}"

    def table(self, table: ReportTable) -> KeyedTable:
        return KeyedTable(self.spark, self.table_dir(table), own_schema(table), key_columns(table))

    def read(self, table: ReportTable) -> DataFrame:
        """The live rows of a table in its own shape (empty if never written)."""
        return self.table(table).read()

    def read_long(self, tables=ALL_TABLES) -> DataFrame:
        frames = [to_long(t, self.read(t)) for t in tables]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], PUBLISHED)

    def replace_all(self, table: ReportTable, rows: DataFrame) -> str:
        """Make ``rows`` (own shape) the whole table, e.g. to load a copy of
        an existing published table."""
        return self.table(table).replace_all(rows)

    def upsert(self, table: ReportTable, new_rows: DataFrame) -> UpsertOutcome:
        """Keyed replace of ``new_rows`` (own shape) into ``table``.

        Rows with a NULL key are rejected (returned, never written).  The
        published table is an aggregate, far smaller than the page views, so
        Spark's size-based planning broadcasts the smaller side when it is
        small and falls back to a sort-merge anti-join when it is not.
        """
        new_rows = new_rows.select(*own_columns(table))
        rejected = new_rows.filter(null_key(table))
        snapshot = self.table(table).upsert(new_rows.filter(~null_key(table)))
        return UpsertOutcome(table, snapshot, rejected)

    def upsert_long(self, long_rows: DataFrame, tables=ALL_TABLES) -> list[UpsertOutcome]:
        """Upsert long-form rows into each named table, one upsert per table."""
        return [self.upsert(t, from_long(t, long_rows)) for t in tables]


def upsert_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict[str, str],
    dialect: str = "mysql",
) -> None:
    """Keyed replace into a database table in one statement.

    Rows go to a staging table with Spark's batched JDBC writer; one
    statement then replaces matching keys and adds the rest inside the
    database (``REPLACE INTO`` on MySQL, ``MERGE`` elsewhere).  The statement
    runs over a connection opened from the Spark driver's JVM.
    """
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    cols = df.columns
    df.write.mode("overwrite").jdbc(url, staging, properties=properties)
    col_list = ", ".join(cols)
    if dialect == "mysql":
        stmt = f"REPLACE INTO {table} ({col_list}) SELECT {col_list} FROM {staging}"
    else:
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
        vals = ", ".join(f"s.{c}" for c in cols)
        stmt = (
            f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({vals})"
        )
    jprops = spark._jvm.java.util.Properties()
    for k, v in properties.items():
        jprops.setProperty(k, v)
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        st = conn.createStatement()
        st.executeUpdate(stmt)
        st.executeUpdate(f"DROP TABLE {staging}")
        st.close()
    finally:
        conn.close()


__all__ = [
    "PUBLISHED_COLUMNS",
    "PublishedStore",
    "UpsertOutcome",
    "from_long",
    "key_columns",
    "own_columns",
    "to_long",
    "upsert_jdbc",
]
