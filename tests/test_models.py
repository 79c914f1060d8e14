"""Learned reports: held-out quality, coverage and shape."""

from pyspark.sql import functions as F

from tests.oracle import duck
from viewtally.plans import catalog


def test_forecast_covers_horizon_and_is_accurate(spark, sf001):
    rows = catalog.run_forecast_hourly_views(spark, sf001).collect()
    assert len(rows) == 2 * 168 and len({(r.device, r.hour) for r in rows}) == 336
    actual = {
        (d, h): v
        for d, h, v in duck(sf001).execute(
            "SELECT device, substr(time, 1, 13), count(*) FROM page_views "
            "WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
            "GROUP BY 1, 2"
        ).fetchall()
    }
    errors = [
        abs(r.predicted_views - actual[(r.device, r.hour)]) / actual[(r.device, r.hour)]
        for r in rows
        if actual.get((r.device, r.hour), 0) >= 50
    ]
    assert errors and sum(errors) / len(errors) <= 0.25


def test_clusters_cover_every_visitor(spark, sf001):
    clusters = catalog.run_visitor_clusters(spark, sf001)
    visitors = catalog.page_views(spark, sf001).filter("guid != 0").select("guid").distinct()
    assert clusters.count() == visitors.count()
    assert clusters.select(F.max("cluster")).first()[0] < 6


def arrived(pv):
    """``pv`` with each view arriving on its own day."""
    return pv.withColumn("log_date", F.substring("time", 1, 10))
