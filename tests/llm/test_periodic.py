"""Periodic runs against a direct search, on small made-up texts."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pytest

from viewtally.llm import periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct_runs(words):
    """Start, length and smallest period of every run, by comparing all words ``q`` apart."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts():
    chance = np.random.default_rng(11)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "a\n" * 3000, "ab cd " * 2000 + "ab", "é ß " * 5, "日本 " * 7 + "語"]
    for _ in range(150):
        words = chance.choice(list("abcde")[: chance.integers(1, 6)], chance.integers(1, 90)).tolist()
        at, period = chance.integers(0, len(words)), chance.integers(1, 9)
        texts.append(" ".join(words[:at] + (words[at : at + period] * 12)[: chance.integers(1, 70)] + words[:5]))
    return texts + texts[6:9]


def test_runs_are_those_of_a_direct_search(spark):
    texts = made_up_texts()
    # Two columns have the names of results.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    figures = {r.doc_id: r for r in periodic.run_figures(docs).collect()}
    found = {r.doc_id: r for r in periodic.periodic_runs(docs.repartition(3)).collect()}
    assert len(found) == len(texts) and any(len(r.runs) > 1 for r in found.values())
    for key, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = direct_runs(words)
        assert [tuple(r) for r in found[key].runs] == runs
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert found[key].collapsed == left
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0]), default=None)
        listed = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
        exponent = None if most is None else 1000 * most[1] // most[2]
        assert tuple(figures[key])[1:6] == (len(runs), *(most or (None,) * 3), exponent)
        assert tuple(figures[key])[6:] == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (listed, left))


def test_agreement_of_two_places():
    chance = np.random.default_rng(5)
    for size in (2, 30, 300):
        symbols = np.concatenate([[9], chance.integers(0, 2, size), [8]])
        a, b = np.array([(i, j) for i in range(len(symbols)) for j in range(i + 1, len(symbols))]).T
        expected = [next(k for k in range(len(symbols)) if symbols[i + k] != symbols[j + k]) if j < len(symbols) - 1 else 0 for i, j in zip(a, b)]
        assert periodic.common_lengths(periodic.compress(symbols), a, b).tolist() == expected


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_text(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.n_runs) for r in periodic.run_figures(docs).collect()] == [(None, 0)] * len(rows)
