"""Parsing raw collector lines: edge cases and the reference SQL."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from viewtally.operators.parse import (
    DUPLICATE_LOG_LINES_SQL,
    PARSE_RAW_LOGS_SQL,
    ingest_quality,
    parse_lines,
    quarantine_lines,
)
from viewtally.plans import catalog

T = "\t"


def pc_line(**over):
    f = ["2024-01-02 09:00:00", "x", "1", "x", "2", "x", "x", "5", "site.example", "x", "x",
         "/a", "x", "42", "x", "x", "x", "x", "x", "x", "x", "x", "x", "news"]
    for k, v in over.items():
        f[int(k[1:])] = v
    return T.join(f)


def mb_line(**over):
    f = ["2024-01-02 09:00:00", "x", "1", "x", "2", "x", "x", "5", "m.site.example", "/a",
         "x", "42", "x", "x", "x", "x", "x", "news", "x", "x", "x", "x", "y"]
    for k, v in over.items():
        f[int(k[1:])] = v
    return T.join(f)


def parse(spark, device, value):
    df = spark.createDataFrame([(device, "2024-01-02", value)], "device string, log_date string, value string")
    return parse_lines(df).collect()


@pytest.mark.parametrize("device,make,guid_pos", [("PC", pc_line, "f13"), ("MB", mb_line, "f11")])
def test_field_count_and_numbers(spark, device, make, guid_pos):
    ok = make()
    fields = ok.split(T)
    assert len(parse(spark, device, ok)) == 1
    assert parse(spark, device, T.join(fields[:-1])) == []  # one field too few
    assert parse(spark, device, T.join(fields[:-1] + [""])) == []  # last field empty
    assert parse(spark, device, "") == []
    assert parse(spark, device, T * 30) == []
    assert len(parse(spark, device, ok + T + "extra" + T + "more")) == 1
    assert len(parse(spark, device, ok + "\r")) == 1  # CRLF file
    for bad in ["abc", "", "1.5", "1e3", "2147483648", " 12", "12 "]:
        assert parse(spark, device, make(f2=bad))[0]["browser"] == 0, bad
    for good, want in [("+12", 12), ("012", 12), ("-1", -1), ("٣", 3), ("１２", 12)]:
        assert parse(spark, device, make(f2=good))[0]["browser"] == want, good
    assert parse(spark, device, make(**{guid_pos: "9223372036854775807"}))[0]["guid"] == 9223372036854775807
    assert parse(spark, device, make(**{guid_pos: "9223372036854775808"}))[0]["guid"] == 0
    assert parse(spark, device, make(**{guid_pos: "[42]"}))[0]["guid"] == 0
    assert parse(spark, device, make(f7="-1"))[0]["loc"] == -1
    assert parse(spark, device, make(f7=""))[0]["loc"] == 0
    assert parse(spark, device, make(f0="garbage"))[0]["time"] == "garbage"
    assert parse(spark, device, make(f0="﻿2024-01-02 09:00:00"))[0]["time"] == "﻿2024-01-02 09:00:00"


def test_guid_brackets_cleaned_on_desktop_only(spark):
    assert parse(spark, "PC", pc_line(f13="42]"))[0]["guid"] == 42
    assert parse(spark, "PC", pc_line(f13="4]2]"))[0]["guid"] == 42
    assert parse(spark, "MB", mb_line(f11="42]"))[0]["guid"] == 0


def test_empty_category_with_later_field(spark):
    row = parse(spark, "PC", pc_line(f23="") + T + "tail")[0]
    assert row["category"] == ""


def test_quarantine_reasons(spark):
    rows = [
        ("PC", "d", "a", 1, pc_line()),
        ("PC", "d", "a", 2, pc_line(f2="abc")),
        ("PC", "d", "a", 3, pc_line(f13="0")),
        ("PC", "d", "a", 4, "short"),
        ("MB", "d", "b", 1, mb_line(f11="42]")),
    ]
    df = spark.createDataFrame(rows, "device string, log_date string, file_path string, line_no int, value string")
    got = {(r["file_path"], r["line_no"]): r["reason"] for r in quarantine_lines(df).collect()}
    assert got == {("a", 2): "bad_number", ("a", 4): "too_few_fields", ("b", 1): "bad_number"}
    q = ingest_quality(df).orderBy("device").collect()
    assert [(r.device, r.files, r.lines, r.kept, r.dropped, r.bad_number) for r in q] == [
        ("MB", 1, 1, 1, 0, 1),
        ("PC", 1, 4, 3, 1, 1),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(catalog.run_parse_raw_logs(spark, root), root, PARSE_RAW_LOGS_SQL)


def test_duplicates_match_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_same(catalog.run_duplicate_log_lines(spark, root), root, DUPLICATE_LOG_LINES_SQL)


def test_quality_consistent_with_parse(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    q = catalog.run_ingest_quality_summary(spark, root)
    totals = q.agg(F.sum("lines"), F.sum("kept"), F.sum("dropped"), F.sum("bad_number")).first()
    lines = duck(root).execute("SELECT count(*) FROM raw_log_lines").fetchall()[0][0]
    kept = catalog.run_parse_raw_logs(spark, root).count()
    quarantined = catalog.run_quarantine_bad_log_lines(spark, root)
    assert totals[0] == lines and totals[1] == kept and totals[2] == lines - kept
    assert quarantined.filter(F.col("reason") == "too_few_fields").count() == totals[2]
    assert quarantined.filter(F.col("reason") == "bad_number").count() == totals[3]
