"""Approximate reports: error bounds against exact counts."""

import random

import pytest

from tests.oracle import assert_same, duck
from viewtally.operators.sketches import approx_top_paths, heavy_hitter_summary
from viewtally.plans import catalog
from viewtally.sources.feed import VALIDATE_DEMOGRAPHIC_FEED_SQL


def test_distinct_estimates_within_five_percent(spark, sf001):
    con = duck(sf001)
    want = dict(
        ((t, d), u)
        for t, d, u in con.execute(
            "SELECT substr(time, 1, 13), device, count(DISTINCT guid) FROM page_views GROUP BY 1, 2"
        ).fetchall()
    )
    rows = catalog.run_approx_hourly_users(spark, sf001).collect()
    assert {(r.time, r.device) for r in rows} == set(want)
    for r in rows:
        assert abs(r.approx_user - want[(r.time, r.device)]) <= 0.05 * want[(r.time, r.device)]
        assert r.approx_user <= 1.05 * r.view


def test_weekly_sketches_close_to_exact(spark, sf001):
    from viewtally.operators.calendar import WEEKLY_USERS_SQL

    exact = {(w, d): (u, v) for w, d, u, v in duck(sf001).execute(WEEKLY_USERS_SQL).fetchall()}
    got = catalog.run_approx_weekly_users_from_sketches(spark, sf001).collect()
    assert {(r.week_start, r.device) for r in got} == set(exact)
    for r in got:
        u, v = exact[(r.week_start, r.device)]
        assert abs(r.approx_user - u) <= 0.05 * u and r.view == v


def test_heavy_hitters_bounds_with_a_hot_path(spark):
    rnd = random.Random(7)
    rows = [("PC", "/hot")] * 3000 + [("PC", f"/p{rnd.randint(0, 5000)}") for _ in range(20000)]
    rows += [("PC", "/warm")] * 400 + [("MB", "/m")] * 10 + [("MB", "")] * 5
    df = spark.createDataFrame(rows, "device string, path string").repartition(6)
    exact = {}
    for d, p in rows:
        exact[(d, p)] = exact.get((d, p), 0) + 1
    n = {"PC": sum(v for (d, _), v in exact.items() if d == "PC"), "MB": 15}
    summary = {(r.device, r.path): r.n for r in heavy_hitter_summary(df, k=50).collect()}
    for key, est in summary.items():
        assert exact[key] - n[key[0]] / 51 <= est <= exact[key]
    listed = {(r.device, r.path): r.est_views for r in approx_top_paths(df).collect()}
    for key, v in exact.items():
        if v >= 0.01 * n[key[0]]:
            assert key in listed
    for key in listed:
        assert exact[key] >= 0.005 * n[key[0]]
        assert abs(listed[key] - exact[key]) <= 0.0025 * n[key[0]]


def test_quantiles_rank_within_one_percent(spark, sf001):
    counts = {}
    for d, c in duck(sf001).execute(
        "SELECT device, count(*) FROM page_views WHERE guid <> 0 GROUP BY device, guid"
    ).fetchall():
        counts.setdefault(d, []).append(c)
    for r in catalog.run_approx_views_per_user_quantiles(spark, sf001).collect():
        v = sorted(counts[r.device])
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == r.views_per_user]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n for k in ranks)


def test_feed_validation_matches_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        assert_same(catalog.run_validate_demographic_feed(spark, root), root, VALIDATE_DEMOGRAPHIC_FEED_SQL)


def test_feed_schema_rejected(spark, tmp_path):
    from viewtally.sources.feed import FeedSchemaError, read_demographic_feed

    spark.createDataFrame([("2024-01-01 00:00:00", "x", 1)], "dt string, guid string, age int").write.parquet(
        str(tmp_path / "feed")
    )
    with pytest.raises(FeedSchemaError):
        read_demographic_feed(spark, str(tmp_path / "feed"))


def test_visitor_sample_is_repeatable_and_near_ten_percent(spark):
    from viewtally.operators.visitors import sample_by_visitor

    rows = [(g, "PC" if g % 3 else "MB") for g in range(9007199254740993, 9007199254740993 + 20000)]
    rows += [(0, "PC"), (0, "MB"), (9007199254740993, "MB")]
    pv = spark.createDataFrame(rows, "guid long, device string").repartition(5)
    picked = {r.guid for r in sample_by_visitor(pv).collect()}
    again = {r.guid for r in sample_by_visitor(pv.repartition(3)).collect()}
    assert picked == again
    share = len(picked) / 20001
    assert 0.09 <= share <= 0.11
    # every row of a sampled visitor is kept, whatever its device
    kept = sample_by_visitor(pv).groupBy("guid").count().collect()
    total = {}
    for g, _ in rows:
        total[g] = total.get(g, 0) + 1
    assert all(total[r.guid] == r["count"] for r in kept)
