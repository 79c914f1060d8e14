"""The page-view store: Snappy Parquet, one folder per (device, arrival day).

A run writes the slices that it replaces into a new folder beside the old ones
and then creates one marker, which names the current folder of every slice.
Readers follow the newest marker, so they find either the old or the new slices,
each complete, and a stopped run changes nothing.  A repeat run gives the same
table.  One writer at a time is assumed.

Replaced folders stay, for readers that still use them; ``replaced_folders`` lists
them for whoever cleans up.

File sizing keeps at most one output file per ``ratio`` input files in each
slice (at least one): rows get a bucket from a hash of their content, modulo
the slice's file budget, and one shuffle on (device, log_date, bucket) puts
each bucket in a single task.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.schema import PAGE_VIEW, PAGE_VIEW_COLUMNS
from viewtally.sources import fs
from viewtally.sources.tables import SLICES, current_slices, read_page_view_store, stored_slices

COMPLETED = "_completed"


def file_budget(input_files: int, ratio: int = 100) -> int:
    return max(1, math.ceil(input_files / ratio))


def _slice_key():
    return F.concat_ws("/", F.col("device"), F.col("log_date"))


def write_slices(rows: DataFrame, store: str, budgets: Mapping[tuple[str, str], int]) -> None:
    """Replace the slices in ``budgets`` with ``rows`` (page-view shape).

    ``budgets`` gives the maximum number of files for each slice.  A slice
    without rows becomes empty.
    """
    if not budgets:
        raise ValueError("no slices to write")
    replace_slices(dealt_to_files(rows, budgets), store, budgets)


def dealt_to_files(rows: DataFrame, budgets: Mapping[tuple[str, str], int]) -> DataFrame:
    """``rows`` in partitions of which each slice fills at most its number of files."""
    budget_map = F.create_map(
        *[x for (d, day), n in sorted(budgets.items()) for x in (F.lit(f"{d}/{day}"), F.lit(int(n)))]
    )
    bucket = F.pmod(F.xxhash64(*PAGE_VIEW_COLUMNS), F.coalesce(F.element_at(budget_map, _slice_key()), F.lit(1)))
    # Hashing each (slice, bucket) into exactly as many partitions as buckets
    # would leave about a third of the tasks empty and double up others;
    # four times as many partitions evens task sizes.  A bucket still lands in
    # one task, so a slice never exceeds its file budget, and empty tasks
    # write no file.
    partitions = 4 * int(sum(budgets.values()))
    dealt = rows.select(*PAGE_VIEW_COLUMNS, bucket.alias("_bucket")).repartition(partitions, "device", "log_date", "_bucket")
    return dealt.drop("_bucket")


def replace_slices(rows: DataFrame, store: str, slices: Iterable[tuple[str, str]]) -> None:
    """Make ``rows`` the content of ``slices``; those without rows become empty, others stay."""
    new = stage_slices(rows, store)
    switch_slices(rows.sparkSession, store, new, slices)


def stage_slices(rows: DataFrame, store: str) -> str:
    """Write rows into a new folder of the store that no reader uses yet, and return its version."""
    version = uuid.uuid4().hex[:12]
    rows.write.option("compression", "snappy").partitionBy("device", "log_date").parquet(f"{store}/version={version}")
    return version


def switch_slices(spark: SparkSession, store: str, version: str, slices: Iterable[tuple[str, str]]) -> None:
    """Let readers find ``slices`` in a staged version from now on."""
    folder = f"{store}/version={version}"
    filled = {(d, day) for d in fs.list_names(spark, folder) for day in fs.list_names(spark, f"{folder}/{d}") if "=" in d}
    versions = {s: path.split("/version=")[-1].split("/")[0] if path else "" for s, path in current_slices(spark, store).items()}
    for device, day in slices:
        versions[device, day] = version if (f"device={device}", f"log_date={day}") in filled else ""
    numbers = [int(name) for name in fs.list_names(spark, f"{store}/{SLICES}") if name.isdigit()]
    listed = "\n".join("\t".join([*s, v]) for s, v in sorted(versions.items()))
    fs.mkdirs(spark, f"{store}/{SLICES}")
    fs.write_text(spark, f"{store}/{SLICES}/{max(numbers, default=0) + 1:012d}", listed)


def replaced_folders(spark: SparkSession, store: str) -> list[str]:
    """Slice folders that hold files but are not current: replaced, or left by a stopped run."""
    current = set(current_slices(spark, store).values())
    found = []
    for version in fs.list_names(spark, store):
        for device in fs.list_names(spark, f"{store}/{version}") if version.startswith("version=") else []:
            if device.startswith("device="):
                folder = f"{store.rstrip('/')}/{version}/{device}"
                found += [f"{folder}/{day}" for day in fs.list_names(spark, folder)]
    return [folder for folder in found if folder not in current]


def mark_complete(spark: SparkSession, store: str, slices: Iterable[tuple[str, str]], run_id: str) -> None:
    """Record that these slices of run ``run_id`` are committed: one marker
    file per slice and run, created once and never rewritten."""
    done = completed_slices(spark, store, run_id)
    for device, day in slices:
        if (device, day) not in done:
            fs.write_text(spark, f"{store}/{COMPLETED}/{run_id}_{device}_{day}", "")


def completed_slices(spark: SparkSession, store: str, run_id: str) -> set[tuple[str, str]]:
    done = set()
    for name in fs.list_names(spark, f"{store}/{COMPLETED}"):
        if name.endswith(".tmp") or not name.startswith(run_id + "_"):
            continue
        device, day = name[len(run_id) + 1 :].split("_", 1)
        done.add((device, day))
    return done


def slice_file_count(spark: SparkSession, store: str, device: str, day: str) -> int:
    folder = current_slices(spark, store).get((device, day))
    return fs.file_count(spark, folder, ".parquet") if folder else 0


def compact(
    spark: SparkSession, store: str, slices: Iterable[tuple[str, str]] | None = None, ratio: int = 100
) -> dict[tuple[str, str], tuple[int, int]]:
    """Rewrite slices into at most ceil(files / ratio) files each.

    An unreadable file, or a copy with another number of rows, stops the run before readers
    see the copy.  Returns (files before, budget) per slice.
    """
    chosen = sorted(set(slices) if slices is not None else stored_slices(spark, store))
    before = {s: slice_file_count(spark, store, *s) for s in chosen}
    budgets = {s: file_budget(n, ratio) for s, n in before.items()}
    if not budgets:
        return {}
    current = read_page_view_store(spark, store, chosen, skip_corrupt=False)
    version = stage_slices(dealt_to_files(current, budgets), store)
    copy = spark.read.schema(PAGE_VIEW).parquet(f"{store}/version={version}")
    if current.count() != copy.count():
        raise RuntimeError(f"the compacted copy in {store} does not hold all rows")
    switch_slices(spark, store, version, chosen)
    return {s: (before[s], budgets[s]) for s in chosen}
