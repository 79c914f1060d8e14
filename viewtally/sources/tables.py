"""Named Parquet tables and the stored page-view table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewtally.schema import PAGE_VIEW, PAGE_VIEW_COLUMNS
from viewtally.sources import fs


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_page_views(spark: SparkSession, root: str) -> DataFrame:
    """The page-view table of a table folder, columns in stored order."""
    return read_table(spark, root, "page_views").select(*PAGE_VIEW_COLUMNS)


SLICES = "_slices"


def current_slices(spark: SparkSession, store: str) -> dict[tuple[str, str], str | None]:
    """The folder of every (device, log_date) slice of a store; None if the slice has no rows.

    Each rewrite of slices leaves the old files in place and then creates one small marker,
    which lists the current folder of every slice.  The marker with the highest number counts.
    """
    markers = [name for name in fs.list_names(spark, f"{store}/{SLICES}") if name.isdigit()]
    listed = fs.read_text(spark, f"{store}/{SLICES}/{max(markers)}") if markers else None
    found = {}
    for line in (listed or "").splitlines():
        device, day, version = line.split("\t")
        found[device, day] = f"{store.rstrip('/')}/version={version}/device={device}/log_date={day}" if version else None
    return found


def stored_slices(spark: SparkSession, store: str) -> list[tuple[str, str]]:
    """The (device, log_date) slices present in a page-view store."""
    return sorted(current_slices(spark, store))


def read_slices(
    spark: SparkSession,
    store: str,
    schema: T.StructType,
    slices: Iterable[tuple[str, str]] | None = None,
    require: bool = True,
    skip_corrupt: bool = True,
) -> DataFrame:
    """Rows of a sliced store, optionally only of some slices.

    Only the folders of these slices are listed and read.  With ``require`` a missing slice is
    an error.  Whoever replaces what is read must not skip corrupt files.  The files
    that were current when this was called stay readable while slices are rewritten.
    """
    current = current_slices(spark, store)
    wanted = sorted(set(current if slices is None else slices))
    missing = [s for s in wanted if s not in current]
    if require and missing:
        from viewtally.sources.logs import MissingSliceError

        raise MissingSliceError(f"slices missing in {store}: {missing}")
    folders = [current[s] for s in wanted if current.get(s)]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", skip_corrupt).option("basePath", store)
    return reader.parquet(*folders).select(*schema.names)


def read_page_view_store(
    spark: SparkSession,
    store: str,
    slices: Iterable[tuple[str, str]] | None = None,
    require: bool = True,
    skip_corrupt: bool = True,
) -> DataFrame:
    """Page views of a store, see ``read_slices``."""
    return read_slices(spark, store, PAGE_VIEW, slices, require, skip_corrupt)
