"""Phrases that belong together, against counting in plain Python."""

import collections
import re

import numpy as np
import pytest

from viewtally.llm import collocations
from viewtally.llm.collocations import KEY_BITS, QuotientFilter, scramble, unscramble

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def made_up_texts():
    chance = np.random.default_rng(13)
    common = ["New York", "new york city", "é ß", "of the", "out of the", "日本 語", "a\tb", "x"]
    texts = [None, "", " \t", "...", "New York", "a" * 5000]
    for _ in range(250):
        parts = chance.choice([*common, *"abcdefghijklmnop", "Of", "THE", "rare%d" % chance.integers(0, 99)], chance.integers(1, 60))
        ends = chance.choice([" ", "  ", ", ", ".", "\n", " \t"], len(parts), p=[0.6, 0.1, 0.1, 0.05, 0.1, 0.05])
        texts.append("".join(p + e for p, e in zip(parts, ends)))
    return [(i, t, ["en", "fr", "en", None, "und"][i % 5], 7, "x") for i, t in enumerate(texts + texts[-20:])]


def counted_directly(rows, least, best):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        scored = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if not any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize(("least", "best", "numbered"), [(10, 2000, (1 << 21) - 1), (3, 40, 12), (2, 2000, 0)])
def test_phrases_are_those_counted_directly(spark, least, best, numbered):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(map(tuple, collocations.collocations(docs, least, best, numbered).collect()))
    assert found == counted_directly(rows, least, best)
    assert len(found) > 50


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 20])
def test_filters_lose_nothing(bits):
    chance = np.random.default_rng(bits)
    packed = chance.integers(0, 1 << KEY_BITS, 5000, dtype=np.uint64)
    assert (unscramble(scramble(packed)) == packed).all()
    shards = [chance.choice(packed, size) for size in (1, 300, 20000)] + [np.repeat(packed[:3], [254, 255, 70000])]
    parts = collections.defaultdict(list)
    for shard in shards:
        for part, found in QuotientFilter.of(scramble(shard)).parts(bits):
            parts[part].append(QuotientFilter.unpack(found.pack(bits), part, bits))
    merged = [QuotientFilter.merged(found) for found in parts.values()]
    counts = {int(k): int(n) for f in merged for k, n in zip(unscramble(f.keys), f.counts)}
    assert counts == collections.Counter(np.concatenate(shards).tolist())
