"""Erasing visitors, and checking stored views against their logs."""

import gzip
import os

import pytest

from tests.test_ingest import T, pc_line, write
from viewtally.operators.audit import audit_views
from viewtally.plans import jobs, privacy
from viewtally.sinks.pageview_store import replaced_folders
from viewtally.sources.tables import read_page_view_store


@pytest.fixture()
def logs(scratch):
    root = os.path.join(scratch, "logs")
    day = os.path.join(root, "pc", "2024-01-02")
    text = f"﻿{pc_line(1)}\r\n\n\n{pc_line('7]')}\n{pc_line(2)}\n\n{pc_line(7)}"
    write(os.path.join(day, "c1", "log-1.tsv"), text.encode() + b"\xff")
    write(os.path.join(day, "c1", "log-2.tsv.gz"), gzip.compress(text.encode() + b"\n"))
    # a line cut short after the visitor id, made up for the test
    write(os.path.join(day, "c2", "log-3.tsv"), (T.join(pc_line(7).split(T)[:14]) + "\n").encode())
    write(os.path.join(day, "c2", "empty.tsv"), b"")
    write(os.path.join(root, "pc", "2024-01-03", "c1", "log-1.tsv"), (pc_line(0) + "\n" + pc_line(2) + "\n").encode())
    return root


def test_erased_visitors_are_gone_and_all_else_stays(spark, logs, scratch):
    store, cleaned = os.path.join(scratch, "store"), os.path.join(scratch, "cleaned")
    slices = [("PC", "2024-01-02"), ("PC", "2024-01-03")]
    jobs.ingest(spark, logs, store, slices)
    guids = spark.createDataFrame([(7,), (7,), (0,), (None,), (99,)], "guid long")
    counts = {tuple(r)[:3]: tuple(r)[3:] for r in privacy.erase_visitors(spark, guids, store, logs, cleaned).collect()}
    assert counts == {
        ("page_views", "PC", "2024-01-02"): (4, 4),
        ("page_views", "PC", "2024-01-03"): (0, 2),
        ("raw_log_lines", "PC", "2024-01-02"): (5, 10),
        ("raw_log_lines", "PC", "2024-01-03"): (0, 2),
    }
    assert sorted(r.guid for r in read_page_view_store(spark, store).collect()) == [0, 1, 1, 2, 2, 2]
    assert len(replaced_folders(spark, store)) == 1

    day = os.path.join(cleaned, "pc", "2024-01-02")
    left = f"﻿{pc_line(1)}\r\n\n\n{pc_line(2)}\n\n".encode()
    with open(os.path.join(day, "c1", "log-1.tsv"), "rb") as file:
        assert file.read() == left
    with gzip.open(os.path.join(day, "c1", "log-2.tsv.gz")) as file:
        assert file.read() == left
    assert os.listdir(os.path.join(day, "c2")) == ["log-3.tsv"]
    assert os.listdir(os.path.join(cleaned, "pc")) == ["2024-01-02"]

    again = privacy.erase_visitors(spark, guids, store, cleaned, os.path.join(scratch, "again")).collect()
    assert sum(r.rows_removed for r in again) == 0
    assert jobs.audit_ingest(spark, cleaned, store, slices[:1]).filter("missing + extra > 0").count() == 0


def test_audit_counts_repeats(spark):
    def views(*rows):
        full = [(time, 1, 2, 3, "d", "/", guid, None, "PC", day) for time, guid, day in rows]
        names = "time string, browser int, os int, loc int, domain string, path string, guid long, category string, device string, log_date string"
        return spark.createDataFrame(full, names)

    expected = views(*[("a", 1, "d1")] * 3, ("A", 1, "d1"), ("b", 2, "d2"))
    stored = views(("a", 1, "d1"), *[("b", 2, "d2")] * 2, ("a ", 1, "d1"), ("c", 3, "d3"))
    found = sorted(tuple(r)[1:] for r in audit_views(expected, stored).collect())
    assert found == [("d1", 4, 2, 3, 1), ("d2", 1, 2, 0, 1), ("d3", 0, 1, 0, 1)]
