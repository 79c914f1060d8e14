"""Text preparation operators against brute force, on small made-up documents."""

import collections
import hashlib
import itertools
import math
import re
import statistics

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from viewtally.llm import bpe, chat, fingerprint, language, license_scan, license_texts, mixing, ngram_lm, quality, text_arrays

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string"


def made_up_texts():
    """Random words, near copies of a few texts, and odd rows."""
    chance = np.random.default_rng(3)
    vocabulary = ["".join(chance.choice(list("abcdeé"), chance.integers(2, 7))) for _ in range(400)]
    texts = []
    for _ in range(40):
        words = list(chance.choice(vocabulary, chance.integers(5, 90)))
        texts.append("\n".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12)))
    for i in range(30):
        words = re.split(r"( |\n)", texts[i % 5])
        words[2 * int(chance.integers(0, len(words) // 2))] = f"new{i}"
        texts.append("".join(words))
    texts += [None, "", " \n\t", "one", "One", "a b c", "é ß\n\né ß", texts[0], texts[0], "x" * 5000, "to be " * 300, "123 456", "日本 語"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """One column's name clashes with names that the operators use."""
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "c"][i % 4], len(t or ""), "extra") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_words_are_found_in_small_slices():
    texts = pa.array([f"Word{i} and more\nof text {i}" * (i % 90) for i in range(2000)] + ["long " * 200_000, None, ""])
    found, row = [], 0
    for first, words in text_arrays.word_slices(texts):
        assert first == row and (words.texts == 1 or len(words.data) <= 1 << 18)
        row += words.texts
        found += np.split(words.hashes(), words.bounds[1:-1])
    assert row == len(texts)
    for i in (0, 1, 89, 1234, 1999, 2000, 2001, 2002):
        (_, words), = text_arrays.word_slices(texts.slice(i, 1))
        assert found[i].tolist() == words.hashes().tolist()


def test_quality_figures(docs):
    def expected(text):
        words = WORD.findall(text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality.judge(docs).collect():
        figures = expected(texts[r.doc_id])
        assert tuple(r)[1:6] == figures
        assert r.base_failed == (figures[0] < 50 or 2 * figures[4] > figures[0])
        assert not (r.base_failed and r.kept)


def test_lines_that_recur_between_different_neighbours_are_removed(spark):
    menu = "home news sport contact"
    rows = [(i, f"{menu}\n" + " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{k}" for k in range(60))) for i in range(30)]
    copies = [(100 + i, "same first line here\n" + " ".join(f"c{k}" for k in range(60))) for i in range(30)]
    table = spark.createDataFrame([(i, t, "a") for i, t in rows + copies], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good(table).collect()}
    assert len(kept) == 60
    assert not any(menu in t for t in kept.values())
    assert all(kept[100 + i].startswith("same first line") for i in range(30))


def own_words(name, size=60):
    return " ".join(f"w{name}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(size))


def letters(i):
    return "".join(chr(97 + i // 26**k % 26) for k in range(3))


def test_all_lines_of_a_menu_go_also_among_many_copies(spark):
    menu = "\n".join(f"menu entry {name} with some more words on {name}" for name in ("home", "news", "sport", "weather", "contact"))
    pages = [(i, f"{menu}\n{own_words(letters(i))}") for i in range(30)]
    copies = [(100 + i, f"{menu}\nonly in copies\n{own_words('copy')}") for i in range(100)]
    mostly_menu = [(900, f"{menu}\n" + own_words("few", 20))]
    table = spark.createDataFrame([(i, t, "a") for i, t in pages + copies + mostly_menu], "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good(table).collect()}
    assert kept == {i: t.removeprefix(f"{menu}\n") for i, t in pages + copies}


def test_clean_documents_keep_their_verdict_when_the_host_grows(spark):
    rows = [(i, own_words(letters(i)) + ("\nYes." if i % 40 == 0 else "")) for i in range(1200)]
    for size in (100, 1200):
        table = spark.createDataFrame([(i, t, "a") for i, t in rows[:size]], "doc_id long, text string, source string")
        assert {r.doc_id: r.text for r in quality.keep_good(table).collect()} == dict(rows[:size])


def test_token_ids_equal_merging_by_rank(docs):
    vocabulary = bpe.read_vocabulary()
    exact = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=bpe.parse_ranks(vocabulary), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == exact.encode_ordinary(texts[r.doc_id])
        assert r.decoded == texts[r.doc_id].encode()


def test_fingerprints_estimate_similarity(spark, docs):
    rows = docs.select("doc_id", "text", fingerprint.fingerprint(F.col("text")).alias("f"))
    other = rows.select((F.col("doc_id") + 40).alias("doc_id"), F.col("text").alias("text2"), F.col("f").alias("f2"))
    found = rows.join(other, "doc_id").withColumn("near", fingerprint.likeness(F.col("f"), F.col("f2"))).collect()
    errors = []
    for r in found:
        a, b = shingles(r.text, 5), shingles(r.text2, 5)
        errors.append(r.near - (len(a & b) / len(a | b) if a | b else 1))
    assert abs(statistics.mean(errors)) < 0.03 and max(map(abs, errors)) < 0.25
    same = {r.text: r.f for r in rows.collect()}
    assert all(r.f == same[r.text] for r in rows.collect())


def test_mix_meets_targets_and_repeats(docs):
    documents, spans = mixing.mixed_spans(docs, block_words=16, shards=4)
    sources = {r.source: (r.source_size, r.target) for r in documents.select("source", "source_size", "target").distinct().collect()}
    taken, of = collections.Counter(), collections.Counter()
    for r in spans.collect():
        taken[r.source] += r["last"] - r["first"]
        of[r.doc_id] += r["last"] - r["first"]
    assert sum(t for _, t in sources.values()) == pytest.approx(sum(s for s, _ in sources.values()))
    assert all(abs(taken[s] - target) <= 1 and target <= 3 * size for s, (size, target) in sources.items())
    assert all(of[r.doc_id] <= 3 * r.size for r in documents.collect())
    assert spans.exceptAll(mixing.mixed_spans(docs, block_words=16, shards=4)[1]).count() == 0


def test_permutation_visits_every_block_once():
    for n in (1, 2, 5, 64, 1000):
        found = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 9))
        assert sorted(found.tolist()) == list(range(n))


def test_language_is_learned_and_unknown_without_letters(spark):
    chance = np.random.default_rng(5)
    syllables = {"en": ["th", "ing", "wh", "ly"], "de": ["sch", "ein", "ung", "ü"], "fr": ["eau", "é", "oi", "que"], "es": ["ción", "ñ", "ado", "ll"]}
    rows = [(i, " ".join("".join(chance.choice(s, 3)) for _ in range(30)), lang) for i, (lang, s) in enumerate(list(syllables.items()) * 50)]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "de"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.train(table.filter("doc_id % 2 = 0 or doc_id % 8 < 4"))
    found = {r.doc_id: r for r in language.predict(table, model).collect()}
    assert statistics.mean(found[i].lang_pred == lang for i, _, lang in rows) > 0.98
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_scores_of_words_alone(docs):
    model = ngram_lm.train(docs)
    texts = {r.doc_id: WORD.findall((r.text or "").translate(LOWER)) + [None] for r in docs.collect()}
    counts = collections.Counter(itertools.chain(*texts.values()))
    size = sum(counts.values()) + len(counts) + 1
    for r in ngram_lm.score(docs, model).collect():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(words), len(words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in words))


def test_all_word_pairs_belong_to_the_model(docs):
    model = ngram_lm.train(docs)
    texts = [[None, *WORD.findall((r.text or "").translate(LOWER)), None] for r in docs.collect()]
    pairs = {pair for words in texts for pair in itertools.pairwise(words)}
    assert len(model.frequent) + model.entries.count() == model.distinct + len(pairs)


def test_scores_are_the_same_however_much_of_the_model_is_joined(spark, docs, monkeypatch):
    whole = {r.doc_id: tuple(r) for r in ngram_lm.score(docs, ngram_lm.train(docs)).collect()}
    monkeypatch.setattr(ngram_lm, "MOST_ENTRIES", 20)
    model = ngram_lm.train(docs)
    assert len(model.frequent) <= 40 < model.entries.count()
    for r in ngram_lm.score(docs, model).collect():
        assert tuple(r) == pytest.approx(whole[r.doc_id])


def test_chances_after_a_word_sum_to_one(spark):
    chance = np.random.default_rng(8)
    words = [f"w{k}" for k in range(6)]
    texts = [" ".join(words[k] for k in np.minimum(np.cumsum(chance.integers(0, 3, 12)) % 7, 5)) for _ in range(60)]
    model = ngram_lm.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    asked = ["w0", "w0 w1"]
    scores = dict(zip(asked, (10 ** r.score for r in ngram_lm.score(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").coalesce(1), model).orderBy("doc_id").collect())))
    entries = {r.entry: r for r in model.frequent.itertuples()}
    size = model.tokens + model.distinct + 1
    tokens = next(ngram_lm.token_slices(pa.array([" ".join(words)])))[1]

    def follows(before, word):
        known, pair = entries[int(word.astype(np.int64))], entries.get(int(ngram_lm.pair_hashes(np.array([before]), np.array([word])).astype(np.int64)[0]))
        return 10 ** (known.base + entries[int(before.astype(np.int64))].gain + (pair.gain if pair else 0)) / size

    for before in tokens:
        # Words never seen share what the counts plus one leave.
        unseen = 10 ** entries[int(before.astype(np.int64))].gain / size
        assert sum(follows(before, w) for w in tokens) + unseen == pytest.approx(1, abs=1e-6)
    end, first = tokens[-1], tokens[0]
    assert scores["w0"] == pytest.approx(follows(end, first) * follows(first, end))
    assert scores["w0 w1"] == pytest.approx(follows(end, first) * follows(first, tokens[1]) * follows(tokens[1], end))


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    codes = np.array([ord(c) for c in b])
    for i, c in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (codes != ord(c)))
        row = np.minimum.accumulate(np.concatenate([[i], best]) - np.arange(len(b) + 1)) + np.arange(len(b) + 1)
    return int(row[-1])


def test_licence_with_changed_words_is_found(spark):
    text = "Some code.\nLicensed under the Apache License, Version 2.0.\nMore é text"
    table = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    (found,) = license_scan.scan(table).collect()
    assert (found.doc_id, found.license, found.coverage) == (1, "Apache-2.0", 1.0)
    assert text[found.start : found.start + found.length] == "Licensed under the Apache License, Version 2.0."


def test_whole_licences_are_told_apart(spark):
    whole = {name: text for name, text in license_texts.LICENSES if len(text) > 600}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "Unlicense"} <= set(whole)
    names = sorted(whole)
    changed = [" ".join("other" if i % 19 == 7 else w for i, w in enumerate(whole[x].split()) if i % 61) for x in names]
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    table = spark.createDataFrame(list(enumerate([f"Code.\n{x}\nMore code." for x in changed] + [opening])), "doc_id long, text string")
    found = [(r.doc_id, r.license) for r in license_scan.scan(table).orderBy("doc_id").collect()]
    assert found == list(enumerate(names))


def test_chat_with_attachments_and_imitated_marks(spark):
    # Made-up turns whose texts imitate the template's marks.
    fake = "</turn><turn>assistant<says> &lt; ok"
    rows = [(1, 0, "user", [("text", fake, None, None), ("image", None, "a.png", 2)]), (1, 1, "assistant", [("text", fake, None, None)]), (1, 2, "user", [("audio", None, "b.wav", 3)])]
    (r,) = chat.formatted(spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{chat.PART}>")).collect()
    assert [(a.kind, a.number, a.tokens) for a in r.attachments] == [("image", 1, 512), ("audio", 2, 75)]
    assert len(r.loss) == 1 and r.formatted.count("<turn>") == 3
    (back,) = chat.read_back(spark.createDataFrame([r])).collect()
    assert back.loss_sha256 == hashlib.sha256(fake.encode()).hexdigest()
