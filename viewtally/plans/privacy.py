"""Collect what is held about visitors, and remove them from the stored page views and the raw logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.operators.parse import line_guids
from viewtally.sinks.checkpoint import materialize
from viewtally.sinks.pageview_store import slice_file_count, write_slices
from viewtally.sinks.raw_logs import copy_files
from viewtally.sources.logs import log_files, read_log_lines, stored_log_slices
from viewtally.sources.tables import read_page_view_store

SLICE = ["device", "log_date"]


def erase_visitors(spark: SparkSession, guids: DataFrame, store: str, log_root: str, cleaned_root: str) -> DataFrame:
    """Erase the visitors in column ``guid`` and report rows removed and kept per table and slice.

    Page-view slices that hold one are rewritten without them.  Raw log folders of days that hold one are
    written to ``cleaned_root`` without their lines, every file with content under its old name; so a
    later ingest cannot bring them back.  Other days stay where they are.  NULL and 0, which stands for
    all unreadable ids, are not erased.

    Nothing is deleted here.  To finish, put the cleaned day folders in place of those in ``log_root``
    and delete ``pageview_store.replaced_folders``.
    """
    listed = materialize(guids.filter(F.col("guid") != 0).select("guid").distinct()).withColumn("listed", F.lit(1))

    views = read_page_view_store(spark, store, skip_corrupt=False).join(listed, "guid", "left")
    removed = F.count("listed").alias("rows_removed")
    view_counts = materialize(views.groupBy(*SLICE).agg(removed, F.count_if(F.col("listed").isNull()).alias("rows_kept")))
    hit = [(r.device, r.log_date) for r in view_counts.filter("rows_removed > 0").collect()]
    if hit:
        kept = read_page_view_store(spark, store, hit, skip_corrupt=False).join(listed, "guid", "left_anti")
        write_slices(kept, store, {s: max(1, slice_file_count(spark, store, *s)) for s in hit})

    slices = stored_log_slices(spark, log_root)
    lines = line_guids(read_log_lines(spark, log_root, slices)).join(listed, "guid", "left")
    by_file = materialize(lines.groupBy(*SLICE, "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.collect_list(F.when(F.col("listed") == 1, F.col("line_no"))).alias("dropped")))
    line_counts = materialize(by_file.groupBy(*SLICE).agg(
        F.sum(F.size("dropped")).alias("rows_removed"), F.sum(F.col("lines") - F.size("dropped")).alias("rows_kept")))
    hit = [(r.device, r.log_date) for r in line_counts.filter("rows_removed > 0").collect()]
    files = log_files(spark, log_root, hit).join(by_file.select("file_path", "lines", "dropped"), "file_path", "left")
    written = copy_files(files, cleaned_root).agg(F.sum("kept")).first()[0] or 0
    expected = files.agg(F.sum(F.col("lines") - F.size("dropped"))).first()[0] or 0
    if written != expected:
        raise RuntimeError(f"{cleaned_root} has {written} lines instead of {expected}")
    return view_counts.select(F.lit("page_views").alias("table_name"), "*").union(
        line_counts.select(F.lit("raw_log_lines").alias("table_name"), "*")
    )


def field_text(field: T.StructField):
    """``name=value`` of a column, text as it is and binary as UTF-8; NULL if the value is."""
    column = F.col("`" + field.name.replace("`", "``") + "`")
    nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
    return F.concat(F.lit(f"{field.name}="), F.to_json(column) if nested else column.cast("string"))


def visitor_records(guids: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of ``tables`` about the visitors in column ``guid``, with their values as text, repeats kept.

    Tables without a ``guid`` column hold raw lines, whose visitor is read at its place in the line, on short lines
    too.  NULL and 0, which stands for all unreadable ids, are not looked up.
    """
    listed = guids.filter(F.col("guid") != 0).select("guid").distinct()
    found = []
    for name, rows in tables.items():
        fields = F.array_sort(F.array_compact(F.array(*[field_text(f) for f in rows.schema.fields]))).alias("fields")
        device = (F.col("device") if "device" in rows.columns else F.lit(None).cast("string")).alias("device")
        owned = rows if "guid" in rows.columns else line_guids(rows)
        owned = owned.join(listed, "guid", "left_semi")
        found.append(owned.select(F.col("guid").cast("long").alias("guid"), F.lit(name).alias("table_name"), device, "log_date", fields))
    return reduce(DataFrame.union, found)
