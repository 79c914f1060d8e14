"""Raw collector logs: ``<root>/<pc|mb>/<yyyy-MM-dd>/...`` text files.

Spark lists the files; tasks then read them by ranges of bytes, so neither a batch job
nor a stream holds a file as one value, and a large file is shared by many tasks.
A line belongs to the range in which it begins, whatever the size of the ranges.  Compressed files cannot be entered midway and are one
range each, unpacked as they are read.

Lines end at ``\n`` only and keep everything else, also a byte-order mark at
the start of a file.  Bytes that are not UTF-8 become U+FFFD instead of failing the task.

Tasks open files through pyarrow, which reaches local and mounted folders, HDFS
(with its native library on the executors), S3, GCS and Azure.
"""

from __future__ import annotations

import datetime as _dt
import logging
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.schema import DEVICES
from viewtally.sources import fs


class MissingSliceError(FileNotFoundError):
    """A requested day folder or stored slice does not exist."""


DEVICE_FOLDERS = {"PC": "pc", "MB": "mb"}


def select_devices(device: str | None) -> list[str]:
    """``pc`` or ``mb`` in any case picks one device; anything else both."""
    if device is not None and device.strip().upper() in DEVICES:
        return [device.strip().upper()]
    return list(DEVICES)


def default_day(today: _dt.date | None = None) -> str:
    """The day a run processes when none is given: yesterday."""
    today = today or _dt.date.today()
    return (today - _dt.timedelta(days=1)).isoformat()


def day_folder(log_root: str, device: str, day: str) -> str:
    return f"{log_root.rstrip('/')}/{DEVICE_FOLDERS[device]}/{day}"


RANGE_BYTES = 128 << 20
READ_BYTES = 4 << 20
COMPRESSED = r"\.(gz|bz2|zst|lz4)\z"

LINES = "device string, log_date string, file_path string, line_no int, value binary"


def locate(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that a task opens ``path`` in, and its name there."""
    scheme, found, rest = path.partition("://")
    if found and scheme != "file":
        host, _, name = rest.partition("/")
        files, base = pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}/")
        return files, f"{base.rstrip('/')}/{name}"
    return pafs.LocalFileSystem(), "/" + re.sub(r"\A(file:)?/*", "", path)


def open_range(path: str, start: int) -> pa.NativeFile:
    """The bytes of a file from ``start`` on; a compressed one is unpacked from its beginning."""
    files, name = locate(path)
    if re.search(COMPRESSED.replace(r"\z", r"\Z"), path):
        return files.open_input_stream(name)
    file = files.open_input_file(name)
    file.seek(start)
    return file


def lines_of_range(path: str, start: int, stop: int | None) -> Iterator[list[bytes]]:
    """The lines that begin from ``start`` up to ``stop`` (None: the end), some at a time.

    What cannot be read ends the file: the lines before it are kept.
    """
    try:
        # The byte before tells whether a line begins at ``start`` itself.
        at = max(start - 1, 0)
        with open_range(path, at) as file:
            inside, rest = start == 0, b""
            while stop is None or at < stop:
                data = file.read(READ_BYTES if stop is None else min(READ_BYTES, stop - at))
                if not data:
                    break
                at += len(data)
                *lines, rest = (rest + data).split(b"\n")
                if lines:
                    yield lines if inside else lines[1:]
                    inside = True
            if rest and inside:
                while b"\n" not in rest[-READ_BYTES:] and (data := file.read(1 << 16)):
                    rest += data
                yield [rest.partition(b"\n")[0]]
    except OSError as error:
        logging.getLogger(__name__).warning("stopped reading %s: %s", path, error)


def _ranges(files: DataFrame, size: int) -> DataFrame:
    """Files (``path``, ``length`` and others) cut into ranges of ``size`` bytes."""
    whole = F.col("path").rlike(COMPRESSED)
    starts = F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(F.expr(f"sequence(0L, greatest(length - 1, 0L), {size}L)"))
    stop = F.when(~whole, F.least(F.col("start") + size, "length"))
    return files.withColumn("start", F.explode(starts)).withColumn("stop", stop)


def _read_lines(ranges: DataFrame) -> DataFrame:
    """All lines of ranges (``device, log_date, file_path, path, start, stop, before``); ``before`` is the number of lines ahead of the range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                line = r["before"] + 1
                for lines in lines_of_range(r["path"], r["start"], r["stop"]):
                    same = [pa.repeat(pa.scalar(r[name], pa.string()), len(lines)) for name in ("device", "log_date", "file_path")]
                    numbers = pa.array(range(line, line + len(lines)), pa.int32())
                    yield pa.RecordBatch.from_arrays([*same, numbers, pa.array(lines, pa.binary())], ["device", "log_date", "file_path", "line_no", "value"])
                    line += len(lines)

    columns = ["device", "log_date", "file_path", "path", "start", "stop", "before"]
    lines = ranges.select(*columns).mapInArrow(run, LINES)
    return lines.withColumn("value", F.make_valid_utf8(F.col("value").cast("string")))


def _lines_before(ranges: DataFrame) -> DataFrame:
    """``path``, ``start`` and how many lines of the file begin before each range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = sum(map(len, lines_of_range(r["path"], r["start"], r["stop"])))
                yield pa.RecordBatch.from_pydict({"path": [r["path"]], "start": [r["start"]], "n": [n]})

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = ranges.select("path", "start", "stop").mapInArrow(run, "path string, start long, n long")
    return counted.select("path", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def with_slice(files: DataFrame, log_root: str) -> DataFrame:
    """Add ``device``, ``log_date`` and ``file_path``, the path below ``log_root``, to files; others are left out."""
    below = r"\A.*?" + path_pattern(log_root) + r"/((pc|mb)/([^/]+)/.+)\z"
    relative, folder, day = (F.regexp_extract("path", below, i) for i in (1, 2, 3))
    return files.filter(relative != "").withColumns({"device": F.upper(folder), "log_date": day, "file_path": relative})


def log_files(spark: SparkSession, log_root: str, slices: Iterable[tuple[str, str]]) -> DataFrame:
    """``device, log_date, file_path, path, length`` of every file in the given day folders, at any depth.

    A day without a folder has none.  Spark lists the folders and reads no file.
    """
    folders = [day_folder(log_root, *s) for s in sorted(set(slices))]
    folders = [folder for folder in folders if fs.is_dir(spark, folder)]
    if not folders:
        return spark.createDataFrame([], "device string, log_date string, file_path string, path string, length long")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("ignoreMissingFiles", True).load(folders)
    return with_slice(files.select("path", "length"), log_root).select("device", "log_date", "file_path", "path", "length")


def stored_log_slices(spark: SparkSession, log_root: str) -> list[tuple[str, str]]:
    """Every (device, day) that has a folder."""
    return [(d, day) for d, name in DEVICE_FOLDERS.items() for day in fs.list_names(spark, f"{log_root.rstrip('/')}/{name}")]


def file_counts(spark: SparkSession, log_root: str, slices: Iterable[tuple[str, str]]) -> dict[tuple[str, str], int]:
    """The number of files with content in each slice that has any."""
    counts = log_files(spark, log_root, slices).filter("length > 0").groupBy("device", "log_date").count()
    return {(r.device, r.log_date): r["count"] for r in counts.collect()}


def read_log_lines(
    spark: SparkSession, log_root: str, slices: Iterable[tuple[str, str]], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """All lines of every file under the requested day folders, at any depth.

    Returns ``device, log_date, file_path, line_no, value`` where file_path is
    relative to ``log_root`` and line_no is 1-based.  Unreadable files are
    skipped, with a warning; a missing day folder is an error.
    """
    slices = sorted(set(slices))
    missing = [day_folder(log_root, *s) for s in slices if not fs.is_dir(spark, day_folder(log_root, *s))]
    if missing or not slices:
        raise MissingSliceError(f"log folders missing: {missing}")
    files = log_files(spark, log_root, slices)
    n, size, largest = files.filter(~F.col("path").rlike(COMPRESSED)).agg(F.count("path"), F.sum("length"), F.max("length")).first()
    tasks = max(spark.sparkContext.defaultParallelism, -(-(size or 0) // range_bytes))
    ranges = _ranges(files, range_bytes).repartition(tasks)
    if (largest or 0) > range_bytes:
        # Lines are numbered within their file, so those of earlier ranges are counted first.
        ranges = ranges.join(_lines_before(ranges.filter(F.col("length") > range_bytes)), ["path", "start"], "left").repartition(tasks)
        return _read_lines(ranges.withColumn("before", F.coalesce("before", F.lit(0))))
    return _read_lines(ranges.withColumn("before", F.lit(0)))


def read_arriving_lines(files: DataFrame, tasks: int) -> DataFrame:
    """The lines of a stream of files, as ``read_log_lines`` gives them but numbered within their range only."""
    return _read_lines(_ranges(files, RANGE_BYTES).repartition(tasks).withColumn("before", F.lit(0)))


def path_pattern(folder: str) -> str:
    """A regular expression for the path of ``folder``, whatever its scheme."""
    return _regex_quote(_strip_scheme(folder.rstrip("/")))


def _strip_scheme(uri: str) -> str:
    if ":" in uri.split("/", 1)[0]:
        rest = uri.split(":", 1)[1]
        return "/" + rest.lstrip("/") if rest.startswith("/") else rest
    return uri


def _regex_quote(s: str) -> str:
    return re.escape(s).replace("\\/", "/")
