"""Referring hosts, shared audiences and returning visitors."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from viewtally.functions import address_host
from viewtally.operators import parse, visitors
from viewtally.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(catalog.run_traffic_by_referrer_domain(spark, root), root, parse.TRAFFIC_BY_REFERRER_SQL)
    assert_same(catalog.run_site_audience_overlap(spark, root), root, visitors.SITE_AUDIENCE_OVERLAP_SQL)


def test_hosts_of_addresses(spark):
    hosts = {
        "https://News.Example/a?b#c": "news.example",
        "http://me:secret@site.example:8080/x@y": "site.example",
        "http://a@b@c.example": "c.example",
        "http://site.example#me@other.example": "site.example",
        "http://site.example?u=http://other.example/": "site.example",
        "android-app://com.example.reader/": "com.example.reader",
        "http://www.site.example:": "www.site.example",
        "http://[::1]:80:90/": "[::1]:80",
        "http://Ünï.example": "ünï.example",
        "http:///path": None,
        "http://me@:80/": None,
        "1http://site.example": None,
        "site.example/path": None,
        "about:blank": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(a,) for a in hosts], "address string").select("address", address_host(F.col("address")).alias("host"))
    assert {r.address: r.host for r in rows.collect()} == hosts
