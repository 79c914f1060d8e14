"""The traffic and audience reports against their reference SQL."""

import pytest
import viewtally.operators.traffic as traffic
import viewtally.operators.visitors as visitors
from tests.oracle import assert_same
from viewtally.plans import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_and_consistency_match_sql(spark, data_dir, folder):
    from viewtally.operators.publication import PUBLISHED_DRIFT_SQL, REPORT_CONSISTENCY_SQL

    root = f"{data_dir}/{folder}"
    assert_same(catalog.run_published_drift(spark, root), root, PUBLISHED_DRIFT_SQL)
    assert_same(catalog.run_report_consistency_check(spark, root), root, REPORT_CONSISTENCY_SQL)
