"""Visits by source, related and trending articles, safe figures, enriched views, the estimated audience and visitor exports."""

import pytest

from tests.oracle import duck
from viewtally.operators import  enrichment
from viewtally.plans import catalog, privacy
from viewtally.schema import PAGE_VIEW


def test_weights_make_the_panel_resemble_all_visitors(spark, sf001):
    pv = catalog.page_views(spark, sf001)
    weights = {r.guid: r.weight for r in enrichment.panel_weights(pv, catalog.demographic_feed(spark, sf001)).collect()}
    seen = duck(sf001).execute(
        "SELECT guid, list_sort(list(DISTINCT device))::VARCHAR, count(DISTINCT log_date),"
        " (SELECT loc FROM page_views b WHERE b.guid = a.guid GROUP BY loc ORDER BY count(*) DESC, loc LIMIT 1)"
        " FROM page_views a WHERE guid <> 0 GROUP BY guid").fetchall()
    plain = dict.fromkeys(weights, 1.0)
    for _ in range(50):
        for trait in (1, 3, 2):
            total, panel = {}, {}
            for row in seen:
                total[row[trait]] = total.get(row[trait], 0) + 1
                panel[row[trait]] = panel.get(row[trait], 0) + plain.get(row[0], 0)
            for row in seen:
                if row[0] in plain:
                    plain[row[0]] *= total[row[trait]] / panel[row[trait]]
    assert weights == pytest.approx(plain, rel=1e-9)
    report = catalog.run_estimate_audience_by_age(spark, sf001).collect()
    assert sum(r.share for r in report) == pytest.approx(1) and sum(r.panel_users for r in report) == len(weights)


def test_last_report_counts(spark):
    times = ["2024-01-01 10:00:00", "2024-01-02 09:00:00", "2024-01-05 00:00:00", "2024-01-05 00:00:00", "bad"]
    pv = spark.createDataFrame([(t, 1, 2, 3, "d", "/", g, "c", "PC", "x") for t in times for g in (0, 5)], PAGE_VIEW)
    reports = [("2024-01-02 09:00:00", 5, 4, -1), ("2024-01-02 09:00:00", 5, 3, None), ("2024-01-03 10:00:00", 5, -1, 1),
               ("2024-01-05 00:00:01", 5, 6, 0), ("2024-1-1", 5, 1, 1), ("2024-01-01 00:00:00", 0, 1, 1)]
    feed = spark.createDataFrame(reports, "dt string, guid long, age int, gender int")
    found = enrichment.with_audience(pv, feed)
    assert found.columns == [*pv.columns, "age", "gender"] and found.filter("guid = 0 AND age IS NULL AND gender IS NULL").count() == 5
    got = sorted(((r.time, r.age, r.gender) for r in found.filter("guid = 5").collect()), key=repr)
    assert got == [(times[0], None, None), (times[1], 3, None), (times[2], 3, 1), (times[2], 3, 1), ("bad", None, None)]


def test_exports_hold_all_that_erasing_finds(spark, sf001):
    found = catalog.run_export_visitor_records(spark, sf001)
    counts = {r.table_name: r["count"] for r in found.groupBy("table_name").count().collect()}
    listed = "(SELECT guid FROM demographic_views WHERE source = 'survey' AND log_date = '2025-11-16' AND guid <> 0)"
    for name in ("page_views", "demographic_views", "visitor_interests"):
        assert counts.get(name, 0) == duck(sf001).execute(f"SELECT count(*) FROM {name} WHERE guid IN {listed}").fetchone()[0] > 0
    assert counts["raw_log_lines"] > 0 and counts["referrer_log_lines"] > 0


def test_exported_fields_are_text(spark):
    rows = spark.createDataFrame([(7, "d", None, bytearray(b"caf\xc3\xa9"), [1, 2], " x=\t"), (8, "d", 1, None, None, "")],
                                 "guid long, log_date string, B int, dt binary, many array<int>, a string")
    guids = spark.createDataFrame([(7,), (7,), (0,), (None,)], "guid long")
    found = [tuple(r) for r in privacy.visitor_records(guids, {"some": rows}).collect()]
    assert found == [(7, "some", None, "d", ["a= x=\t", "dt=café", "guid=7", "log_date=d", "many=[1,2]"])]
