"""Write raw log files without some of their lines, each under its old name in another folder."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.sources.logs import READ_BYTES, locate, open_range


def copy_without(source: str, target: str, dropped: set[int]) -> int:
    """Copy a file but for the lines numbered ``dropped``, from 1, and return how many lines are left.

    All other bytes stay, among them line ends and a missing last one.  A compressed file stays compressed.  The
    copy appears under its name once it is complete, so a repeated task does no harm.
    """
    files, name = locate(target)
    files.create_dir(posixpath.dirname(name), recursive=True)
    folder, _, last = name.rpartition("/")
    part = f"{folder}/.{uuid.uuid4().hex[:12]}-{last}"
    line, kept, rest, data = 1, 0, b"", None
    with open_range(source, 0) as old, files.open_output_stream(part) as new:
        while data != b"":
            data = old.read(READ_BYTES)
            *lines, rest = (rest + data).split(b"\n")
            left = [text + b"\n" for number, text in enumerate(lines, line) if number not in dropped]
            new.write(b"".join(left))
            line, kept = line + len(lines), kept + len(left)
        if rest and line not in dropped:
            new.write(rest)
            kept += 1
    files.move(part, name)
    return kept


def copy_files(files: DataFrame, target_root: str) -> DataFrame:
    """Copy files (``path``, ``file_path``, ``dropped``: line numbers) below ``target_root``.

    Returns ``file_path`` and ``kept``, the lines left in each.  A file that cannot be read to its end
    stops the job, as its unread lines would be lost.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                kept = copy_without(r["path"], f"{target_root.rstrip('/')}/{r['file_path']}", set(r["dropped"]))
                yield pa.RecordBatch.from_pydict({"file_path": [r["file_path"]], "kept": [kept]})

    dropped = F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped")
    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "file_path", dropped).repartition(8 * tasks).mapInArrow(run, "file_path string, kept long")
