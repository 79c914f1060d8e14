"""Physical plans: pruning, pushed filters, one split per line, no Python."""

import os

from viewtally.operators import traffic
from viewtally.plans import catalog, jobs
from viewtally.sinks.pageview_store import write_slices
from viewtally.sources.tables import read_page_view_store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filters_prune_partitions(spark, sf001, scratch):
    store = os.path.join(scratch, "store")
    pv = catalog.page_views(spark, sf001)
    write_slices(pv.filter("log_date in ('2025-11-03', '2025-11-04')"), store,
                 {(d, day): 1 for d in ("PC", "MB") for day in ("2025-11-03", "2025-11-04")})
    rows = read_page_view_store(spark, store, [("PC", "2025-11-04"), ("MB", "2025-11-04")])
    p = plan(jobs.traffic_long(rows, ["PC"], True, ("log_date",)))
    files = rows.inputFiles()
    assert files and all("log_date=2025-11-04" in file for file in files)
    assert p.count("FileScan") == 1
    assert "domain" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert not any(n in p for n in PYTHON_NODES)


def test_location_filter_reaches_parquet(spark, sf001):
    p = plan(traffic.traffic_by_location(catalog.page_views(spark, sf001)))
    assert "PushedFilters: [IsNotNull(loc), Not(EqualTo(loc,-1))]" in p
    assert "ReadSchema: struct<time:string,loc:int,guid:bigint>" in p


def test_parse_splits_each_line_once_without_python(spark, sf001):
    for df in (catalog.run_parse_raw_logs(spark, sf001), catalog.run_quarantine_bad_log_lines(spark, sf001)):
        p = plan(df)
        assert p.count("split(") == 1
        assert not any(n in p for n in PYTHON_NODES)
