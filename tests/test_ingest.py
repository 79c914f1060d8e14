"""Ingest from raw log files: reading, slices, re-runs, file budgets, resume."""

import gzip
import os
import threading

import pytest
from pyspark.sql import functions as F

from viewtally.operators.parse import QUARANTINE
from viewtally.plans import jobs
from viewtally.sinks import pageview_store
from viewtally.sources.logs import MissingSliceError, default_day, read_log_lines, select_devices
from viewtally.sources.tables import read_page_view_store, read_slices

T = "\t"


def pc_line(guid, time="2024-01-02 09:00:00", category="news"):
    f = [time, "x", "1", "x", "2", "x", "x", "5", "site.example", "x", "x", "/a", "x", str(guid)]
    return T.join(f + ["x"] * 9 + [category])


def mb_line(guid, time="2024-01-02 09:00:00"):
    f = [time, "x", "3", "x", "4", "x", "x", "0", "m.site.example", "/b", "x", str(guid)]
    return T.join(f + ["x"] * 5 + ["sport"] + ["x"] * 5)


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def logs(scratch):
    root = os.path.join(scratch, "logs")
    day = os.path.join(root, "pc", "2024-01-02")
    write(os.path.join(day, "c1", "log-1.tsv"), (pc_line(1) + "\n" + pc_line(2) + "\n").encode())
    # deeper folder, CRLF endings, a byte-order mark and no final newline
    write(os.path.join(day, "spool", "c2", "log-2.tsv"), ("﻿" + pc_line(3) + "\r\n" + pc_line("4]")).encode())
    # junk bytes made up for the test, not a log: parse to nothing, do not stop the others
    write(os.path.join(day, "c3", "log-3.tsv.gz"), b"\x1f\x8b\x08junk")
    write(os.path.join(root, "mb", "2024-01-02", "c1", "log-1.tsv"), (mb_line(7) + "\n" + mb_line(7) + "\n").encode())
    write(os.path.join(root, "pc", "2024-01-03", "c1", "log-1.tsv"), (pc_line(9) + "\n").encode())
    return root


def test_reads_every_line_once_with_numbers(spark, logs):
    lines = read_log_lines(spark, logs, [("PC", "2024-01-02")]).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_path, []).append((r.line_no, r.value))
    assert sorted(v for _, v in by_file["pc/2024-01-02/c1/log-1.tsv"]) == [pc_line(1), pc_line(2)]
    assert by_file["pc/2024-01-02/spool/c2/log-2.tsv"] == [(1, "﻿" + pc_line(3) + "\r"), (2, pc_line("4]"))]
    assert {r.device for r in lines} == {"PC"} and {r.log_date for r in lines} == {"2024-01-02"}


def test_missing_day_folder_fails(spark, logs):
    with pytest.raises(MissingSliceError):
        read_log_lines(spark, logs, [("PC", "2024-02-01")])


def test_ingest_replaces_only_its_slices_and_repeats_cleanly(spark, logs, scratch):
    store = os.path.join(scratch, "store")
    jobs.ingest(spark, logs, store, [("PC", "2024-01-02"), ("MB", "2024-01-02"), ("PC", "2024-01-03")])
    first = sorted(read_page_view_store(spark, store).collect())
    assert len(first) == 7
    guids = sorted(r.guid for r in first if r.device == "PC" and r.log_date == "2024-01-02")
    assert guids == [1, 2, 3, 4]
    assert [r.time for r in first if r.guid == 3] == ["﻿2024-01-02 09:00:00"]
    assert sorted(r.guid for r in first if r.device == "MB") == [7, 7]
    jobs.ingest(spark, logs, store, [("PC", "2024-01-02")])
    assert sorted(read_page_view_store(spark, store).collect()) == first
    with pytest.raises(MissingSliceError):
        jobs.ingest(spark, logs, store, [("MB", "2024-01-03")])
    assert sorted(read_page_view_store(spark, store).collect()) == first


def test_file_budget_and_compaction(spark, scratch):
    root = os.path.join(scratch, "logs")
    for i in range(250):
        write(os.path.join(root, "pc", "2024-01-05", f"c{i % 3}", f"log-{i}.tsv"), (pc_line(i) + "\n").encode())
    store = os.path.join(scratch, "store")
    jobs.ingest(spark, root, store, [("PC", "2024-01-05")])
    assert 1 <= pageview_store.slice_file_count(spark, store, "PC", "2024-01-05") <= 3
    assert read_page_view_store(spark, store).count() == 250
    rows = read_page_view_store(spark, store).collect()
    pageview_store.write_slices(
        spark.createDataFrame(rows, read_page_view_store(spark, store).schema), store, {("PC", "2024-01-05"): 120}
    )
    before = pageview_store.slice_file_count(spark, store, "PC", "2024-01-05")
    pageview_store.compact(spark, store)
    after = pageview_store.slice_file_count(spark, store, "PC", "2024-01-05")
    assert 1 <= after <= -(-before // 100)
    assert sorted(read_page_view_store(spark, store).collect()) == sorted(rows)


def test_resume_skips_committed_slices(spark, logs, scratch):
    store = os.path.join(scratch, "store")
    slices = [("PC", "2024-01-02"), ("MB", "2024-01-02"), ("PC", "2024-01-03")]
    run_id = jobs.ingest_run_id(logs, slices)
    jobs.ingest(spark, logs, store, slices[:1])
    pageview_store.mark_complete(spark, store, slices[:1], run_id)
    result = jobs.ingest(spark, logs, store, slices, resume=True, slices_per_job=1)
    assert result.skipped == [("PC", "2024-01-02")]
    assert read_page_view_store(spark, store).count() == 7


def test_slice_selection_and_default_day():
    import datetime

    assert select_devices("pc") == ["PC"] and select_devices("Mb") == ["MB"]
    assert select_devices(None) == ["PC", "MB"] and select_devices("tablet") == ["PC", "MB"]
    assert default_day(datetime.date(2024, 3, 1)) == "2024-02-29"


def test_corrupt_parquet_skipped_and_binary_time_read(spark, scratch):
    from viewtally.sources.feed import read_demographic_feed

    folder = os.path.join(scratch, "feed")
    spark.createDataFrame(
        [(bytearray(b"2024-01-02 09:00:00"), 1, 2, 0)], "dt binary, guid long, age int, gender int"
    ).coalesce(1).write.parquet(folder)
    # a corrupt file made up for the test, sorting before the good one
    write(os.path.join(folder, "a-junk.parquet"), b"not parquet at all")
    rows = read_demographic_feed(spark, folder).collect()
    assert [(r.dt, r.guid, r.age) for r in rows] == [("2024-01-02 09:00:00", 1, 2)]


@pytest.mark.parametrize("range_bytes", [1, 7, 100, 3000])
def test_lines_are_the_same_for_ranges_of_every_size(spark, scratch, range_bytes):
    root = os.path.join(scratch, "logs")
    folder = os.path.join(root, "pc", "2024-01-05", "c1")
    texts = ["\ufeffa\r\n\n\nbc\n" + "x" * 250 + "\ny", "\n", "", "\ufeff", "é\n" * 90, "no end"]
    for i, text in enumerate(texts):
        write(os.path.join(folder, f"log {i}%.tsv"), text.encode())
        write(os.path.join(folder, f"log {i}%.tsv.gz"), gzip.compress(text.encode()))
    found = read_log_lines(spark, root, [("PC", "2024-01-05")], range_bytes).collect()
    for i, text in enumerate(texts):
        lines = text.removesuffix("\n").split("\n") if text else []
        for end in ("", ".gz"):
            mine = sorted((r.line_no, r.value) for r in found if r.file_path == f"pc/2024-01-05/c1/log {i}%.tsv{end}")
            assert mine == list(enumerate(lines, 1))


def test_no_task_reads_a_large_file_alone(spark, scratch):
    root = os.path.join(scratch, "logs")
    write(os.path.join(root, "pc", "2024-01-05", "c1", "log-1.tsv"), b"line\n" * 2000)
    lines = read_log_lines(spark, root, [("PC", "2024-01-05")], 500)
    assert lines.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 500


def test_compressed_logs_are_read(spark, logs):
    text = "".join(pc_line(k) + "\n" for k in range(50))
    write(os.path.join(logs, "pc", "2024-01-04", "c1", "log-1.tsv.gz"), gzip.compress(text.encode()))
    # cut short on purpose for the test: the file cannot be unpacked
    write(os.path.join(logs, "pc", "2024-01-04", "c1", "log-2.tsv.gz"), gzip.compress(text.encode())[:12])
    found = read_log_lines(spark, logs, [("PC", "2024-01-04")]).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in found] == [(k + 1, pc_line(k)) for k in range(50)]


def test_slice_and_quarantine_follow_corrected_logs(spark, scratch):
    root, store, bad = (os.path.join(scratch, name) for name in ("logs", "store", "quarantine"))
    file = os.path.join(root, "pc", "2024-01-06", "c1", "log-1.tsv")

    def ingested():
        jobs.ingest(spark, root, store, [("PC", "2024-01-06")], quarantine_store=bad)
        return read_page_view_store(spark, store, [("PC", "2024-01-06")]).count(), read_slices(spark, bad, QUARANTINE).count()

    write(file, (pc_line(1) + "\n").encode())
    assert ingested() == (1, 0)
    # a line cut short on purpose for the test
    write(file, b"too\tshort\n")
    assert ingested() == (0, 1)
    write(file, (pc_line(1) + "\n" + pc_line(2) + "\n").encode())
    assert ingested() == (2, 0)


def test_readers_find_whole_slices_while_they_are_rewritten(spark, logs, scratch):
    store = os.path.join(scratch, "store")
    slices = [("PC", "2024-01-02"), ("PC", "2024-01-03")]
    jobs.ingest(spark, logs, store, slices)
    opened = read_page_view_store(spark, store, slices)
    seen, stop = [], threading.Event()

    def poll():
        while not stop.is_set():
            seen.append(read_page_view_store(spark, store, slices).count())

    reader = threading.Thread(target=poll)
    reader.start()
    try:
        for _ in range(4):
            jobs.ingest(spark, logs, store, slices)
            pageview_store.compact(spark, store)
    finally:
        stop.set()
        reader.join()
    assert len(seen) > 4 and set(seen) == {5}
    assert opened.count() == 5
    assert len(pageview_store.replaced_folders(spark, store)) == 2 * 8


def test_a_stopped_write_changes_nothing(spark, logs, scratch):
    store = os.path.join(scratch, "store")
    jobs.ingest(spark, logs, store, [("PC", "2024-01-02")])
    before = read_page_view_store(spark, store)
    pageview_store.stage_slices(before.limit(1), store)
    assert read_page_view_store(spark, store).count() == before.count() == 4
