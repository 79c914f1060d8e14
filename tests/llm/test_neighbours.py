"""Near-duplicate embeddings against comparing all pairs."""

import collections
import math

import numpy as np
import pytest

from viewtally.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, copies int"


def made_up_vectors():
    """Random directions, tight and loose groups, chains of neighbours, exact and scaled copies, and unusable vectors."""
    chance = np.random.default_rng(12)
    rows = [(v, int(chance.integers(0, 2))) for v in chance.normal(size=(150, 6))]
    for spread, size in ((0.01, 60), (0.05, 60), (0.12, 80)):
        middle = chance.normal(size=6)
        rows += [(middle / np.linalg.norm(middle) + spread * chance.normal(size=6), 1) for _ in range(size)]
    rows += [(np.array([math.cos(x / 8), math.sin(x / 8)]), 1) for x in range(30)]
    rows += [(rows[200][0] * scale, 1) for scale in (1, 1, 1, 2, 1e-3, 1e30)] + [(rows[200][0], 0), (rows[200][0], None)]
    vectors = [(v.astype(np.float32).tolist(), label) for v, label in rows]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf"), *[1.0] * 5]]
    vectors += [(v, 1) for v in odd * 2]
    order = chance.permutation(len(vectors))
    return [(int(7 * i + 3), *vectors[at], 5) for i, at in enumerate(order)]


def by_all_pairs(rows, cosine):
    usable = collections.defaultdict(list)
    found = {key: [0, key] for key, *_ in rows}
    for key, vector, label, _ in rows:
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            unit = np.array(vector, float)
            usable[label, len(vector)].append((key, unit / np.linalg.norm(unit)))
    for members in usable.values():
        near = collections.defaultdict(list)
        for a, u in members:
            near[a] = [b for b, v in members if a != b and u @ v >= cosine]
            found[a][0] = len(near[a])
        for a in sorted(near):
            todo = [a] if found[a][1] == a else []
            while todo:
                for b in near[todo.pop()]:
                    if found[b][1] == b and b > a:
                        found[b][1] = a
                        todo.append(b)
    return {key: tuple(value) for key, value in found.items()}


@pytest.mark.parametrize(("cosine", "tile"), [(0.98, 4096), (0.98, 25), (0.9, 60), (0.9999, 25)])
def test_links_are_those_of_all_pairs(spark, cosine, tile):
    rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.vec_id: tuple(r)[1:] for r in neighbours.near_duplicates(vectors, cosine, tile=tile).collect()}
    assert found == by_all_pairs(rows, cosine)
    assert len({group for _, group in found.values()}) < len(rows) - 10


def test_balls_settle_most_pairs(monkeypatch):
    """With small balls only, the result is the same as that of one product."""
    monkeypatch.setattr(neighbours, "FEW_PAIRS", 4)
    chance = np.random.default_rng(2)
    points = np.concatenate([chance.normal(size=(300, 3)), [1, 2, 3] + 0.05 * chance.normal(size=(200, 3)), [[1, 2, 3]] * 5])
    points /= np.linalg.norm(points, axis=1)[:, None]
    a, b = points[::2], points[1::2]
    assert (neighbours.close_pairs(a, b, 0.98) == (a @ b.T >= 0.98)).all()


def test_tables_without_usable_vectors(spark):
    assert neighbours.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = spark.createDataFrame([(1, None, None, 1), (2, [0.0], 3, 1)], SCHEMA)
    assert sorted(map(tuple, neighbours.near_duplicates(odd).collect())) == [(1, 0, 1), (2, 0, 2)]
