"""Properties of the reports on generated page views, including odd times."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewtally.operators import traffic
from viewtally.schema import OVERVIEW
from viewtally.sinks.published import PublishedStore

TIMES = st.one_of(
    st.builds(
        lambda d, h, m: f"2024-01-{d:02d} {h:02d}:{m:02d}:00",
        st.integers(1, 3),
        st.integers(0, 23),
        st.integers(0, 59),
    ),
    st.sampled_from(["", "garbage", "2024-01-02T10:00:00", "2024-01-02 7:05:00", " 2024-01-02 10:00:00", "2024-01-02 99:00:00"]),
)
ROW = st.tuples(TIMES, st.integers(-1, 3), st.integers(0, 2), st.integers(-1, 2), st.integers(0, 6), st.sampled_from(["PC", "MB"]))
FEED_ROW = st.tuples(
    st.one_of(st.none(), TIMES), st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(-1, 3)),
    st.one_of(st.none(), st.integers(-1, 1)), st.sampled_from(["PC", "MB"]),
)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def page_views(spark, rows):
    return spark.createDataFrame(rows, "time string, browser int, os int, loc int, guid long, device string")


def totals(df, keys):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*keys).agg(F.sum("view")).collect()}


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_traffic_laws(spark, rows):
    pv = page_views(spark, rows)
    reports = [
        traffic.traffic_overview(pv),
        traffic.traffic_by_browser(pv),
        traffic.traffic_by_os(pv),
        traffic.traffic_by_time_frame(pv),
        traffic.traffic_by_location(pv),
    ]
    for r in reports:
        assert all(row.user <= row.view for row in r.collect())
    per_device = [totals(r, ["device"]) for r in reports[:4]]
    assert all(t == per_device[0] for t in per_device)
    assert sum(per_device[0].values()) == len(rows)
    assert sum(v or 0 for v in totals(reports[4], []).values()) == sum(1 for r in rows if r[3] != -1)


def test_upsert_twice_equals_once(spark, scratch):
    rows = [("2024-01-02 09:00:00", 1, 1, 5, g % 4, "PC" if g % 2 else "MB") for g in range(30)]
    new = traffic.traffic_overview(page_views(spark, rows))
    store = PublishedStore(spark, os.path.join(scratch, "pub"))
    store.replace_all(OVERVIEW, spark.createDataFrame([("x", "PC", 9, 9)], "time string, device string, user long, view long"))
    store.upsert(OVERVIEW, new)
    once = sorted(tuple(r) for r in store.read(OVERVIEW).collect())
    store.upsert(OVERVIEW, new)
    assert sorted(tuple(r) for r in store.read(OVERVIEW).collect()) == once
