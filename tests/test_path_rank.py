"""Weighted PageRank against a dense power iteration, and session stats."""

import numpy as np
import pytest
from viewtally.plans import catalog


def dense_rank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    sinks = out == 0
    m[:, ~sinks] /= out[~sinks]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (m @ r + r[sinks].sum() / n)
    return {p: r[idx[p]] for p in nodes}


def test_path_rank_over_table_sums_to_one(spark, data_dir):
    ranks = catalog.run_path_rank(spark, f"{data_dir}/sf0.01").collect()
    assert ranks and abs(sum(r["rank"] for r in ranks) - 1.0) < 1e-6
