"""Keyed upserts, rejected keys, and the daily jobs on small built inputs."""

import os

import pytest

from viewtally.plans import jobs
from viewtally.schema import BROWSER, LOCATION, OVERVIEW, TIME_FRAME
from viewtally.sinks.pageview_store import write_slices
from viewtally.sinks.published import PublishedStore

PV = "time string, browser int, os int, loc int, domain string, path string, guid long, category string, device string, log_date string"


def pv_rows(spark, rows):
    full = [(t, b, o, l, "d", "/p", g, "c", dev, day) for dev, day, t, b, o, l, g in rows]
    return spark.createDataFrame(full, PV)


def test_upsert_replaces_keeps_and_adds(spark, scratch):
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    store.replace_all(OVERVIEW, spark.createDataFrame([("a", "PC", 1, 1), ("b", "PC", 2, 2)], "time string, device string, user long, view long"))
    new = spark.createDataFrame([("a", "PC", 5, 9), ("c", "PC", 3, 3)], "time string, device string, user long, view long")
    store.upsert(OVERVIEW, new)
    store.upsert(OVERVIEW, new)
    got = sorted(tuple(r) for r in store.read(OVERVIEW).collect())
    assert got == [("a", "PC", 5, 9), ("b", "PC", 2, 2), ("c", "PC", 3, 3)]


def test_null_device_key_matches_null(spark, scratch):
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    schema = "time string, loc_id int, user long, view long"
    store.replace_all(LOCATION, spark.createDataFrame([("d", 5, 1, 1)], schema))
    store.upsert(LOCATION, spark.createDataFrame([("d", 5, 2, 2)], schema))
    long = store.read_long([LOCATION]).collect()
    assert [(r.device, r.user) for r in long] == [(None, 2)]


def test_null_keys_rejected_before_any_write(spark, scratch):
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    computed = spark.createDataFrame(
        [("time_frame", "2024-01-02", None, "PC", 1, 1), ("time_frame", "2024-01-02", 9, "PC", 1, 2)],
        "report string, time string, dim_id int, device string, user long, view long",
    )
    result = jobs.publish(spark, store, computed, [TIME_FRAME])
    assert result.rejected == 1 and result.reject_path
    assert [tuple(r) for r in store.read(TIME_FRAME).collect()] == [("2024-01-02", 9, "PC", 1, 2)]


GOLDEN = [
    ("PC", "2024-01-02", "2024-01-02 09:00:00", 1, 1, 5, 100),
    ("PC", "2024-01-02", "2024-01-02 09:59:59", 1, 1, 5, 100),
    ("PC", "2024-01-02", "2024-01-02 10:00:00", -1, 1, -1, 200),
    ("PC", "2024-01-02", "2024-01-01 23:59:59", 1, 2, 5, 100),
    ("MB", "2024-01-02", "2024-01-02 09:30:00", 3, 4, 5, 100),
    ("MB", "2024-01-02", "2024-01-02 09:31:00", 3, 4, 0, 0),
    ("MB", "2024-01-02", "2024-01-02 09:32:00", 3, 4, 0, 0),
]


def test_golden_reports_and_straggler(spark, scratch):
    store_dir = os.path.join(scratch, "store")
    day1 = [("PC", "2024-01-01", f"2024-01-01 23:{m:02d}:00", 1, 2, 5, 100 + m) for m in range(5)]
    day1 += [("MB", "2024-01-01", "2024-01-01 22:00:00", 3, 4, -1, 300)]
    budgets = {("PC", "2024-01-01"): 1, ("MB", "2024-01-01"): 1, ("PC", "2024-01-02"): 1, ("MB", "2024-01-02"): 1}
    write_slices(pv_rows(spark, day1 + GOLDEN), store_dir, budgets)
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    jobs.traffic_job(spark, store_dir, store, ["2024-01-01"])
    # Day 1 published from its own folder: 5 visitors, 5 views on browser 1.
    day1_pc = "time = '2024-01-01' AND device = 'PC'"
    assert [(r.user, r.view) for r in store.read(BROWSER).filter(day1_pc).collect()] == [(5, 5)]
    jobs.traffic_job(spark, store_dir, store, ["2024-01-02"])
    ov = sorted(tuple(r) for r in store.read(OVERVIEW).collect())
    assert ov == [
        ("2024-01-01 22", "MB", 1, 1),
        ("2024-01-01 23", "PC", 1, 1),
        ("2024-01-02 09", "MB", 2, 3),
        ("2024-01-02 09", "PC", 1, 2),
        ("2024-01-02 10", "PC", 1, 1),
    ]
    loc = sorted(tuple(r) for r in store.read(LOCATION).collect())
    assert loc == [("2024-01-01", 5, 1, 1), ("2024-01-02", 0, 1, 2), ("2024-01-02", 5, 1, 3)]
    # The late row in day 2's folder replaced day 1's full figures ...
    assert [(r.user, r.view) for r in store.read(BROWSER).filter(day1_pc).collect()] == [(1, 1)]
    # ... and restating late days repairs them from every folder.
    jobs.restate_late_days(spark, store_dir, store)
    assert spark.read.json(f"{store.root}/_restated/*").count() > 0
    assert [(r.user, r.view) for r in store.read(BROWSER).filter(day1_pc).collect()] == [(5, 6)]


def test_missing_slice_fails_before_publishing(spark, scratch):
    from viewtally.sources.logs import MissingSliceError

    store_dir = os.path.join(scratch, "store")
    write_slices(pv_rows(spark, GOLDEN[:3]), store_dir, {("PC", "2024-01-02"): 1})
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    with pytest.raises(MissingSliceError):
        jobs.traffic_job(spark, store_dir, store, ["2024-01-02"])  # PC needs MB for location
    assert store.read(OVERVIEW).count() == 0


def test_mobile_only_pass_leaves_location_alone(spark, scratch):
    store_dir = os.path.join(scratch, "store")
    budgets = {("PC", "2024-01-02"): 1, ("MB", "2024-01-02"): 1}
    write_slices(pv_rows(spark, GOLDEN), store_dir, budgets)
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    jobs.traffic_job(spark, store_dir, store, ["2024-01-02"], ["MB"])
    assert store.read(LOCATION).count() == 0
    assert {r.device for r in store.read(OVERVIEW).collect()} == {"MB"}
    jobs.traffic_job(spark, store_dir, store, ["2024-01-02"], ["PC"])
    # A desktop pass counts both devices' rows for the location report.
    assert sorted(tuple(r) for r in store.read(LOCATION).collect()) == [
        ("2024-01-01", 5, 1, 1),
        ("2024-01-02", 0, 1, 2),
        ("2024-01-02", 5, 1, 3),
    ]


def test_restate_can_limit_the_late_row_search(spark, scratch):
    store_dir = os.path.join(scratch, "store")
    budgets = {("PC", "2024-01-02"): 1, ("MB", "2024-01-02"): 1}
    write_slices(pv_rows(spark, GOLDEN), store_dir, budgets)
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    result = jobs.restate_late_days(spark, store_dir, store, arrival_days=["2024-01-05"])
    assert result.publish is None and store.read(OVERVIEW).count() == 0
    result = jobs.restate_late_days(spark, store_dir, store, arrival_days=["2024-01-02"])
    assert [r.event_day for r in result.days.collect()] == ["2024-01-01"]
    assert sorted(tuple(r) for r in store.read(OVERVIEW).collect()) == [("2024-01-01 23", "PC", 1, 1)]


def test_restated_day_counts_late_rows_of_every_folder(spark, scratch):
    store_dir = os.path.join(scratch, "store")
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    rows = [("PC", day, "2024-01-01 10:00:00", 1, 1, 1, guid) for guid, day in enumerate(days, 1)]
    write_slices(pv_rows(spark, rows), store_dir, {("PC", day): 1 for day in days})
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    jobs.restate_late_days(spark, store_dir, store, arrival_days=["2024-01-03"])
    assert [(r.user, r.view) for r in store.read(OVERVIEW).collect()] == [(3, 3)]
