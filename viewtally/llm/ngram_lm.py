"""Score texts with a word n-gram model smoothed by deleted interpolation.

The model mixes how often a word follows the word before it with how often it
occurs at all.  How far to trust the former depends on how frequent the word
before is: contexts are grouped by frequency, and expectation-maximisation on
counts held out from the estimates learns one weight per group.

All words and word pairs are counted and belong to the model, a table that
grows with the text.  Its most frequent entries, of which there can only be so many,
are sent to every task, and the others are joined.

Words are runs outside white space with A-Z in lower case, and every text ends with an
end token.  A null or blank text has only that token.  Without training rows every
word is unknown and all tokens are equally likely.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from viewtally.llm.text_arrays import mix, word_slices
from viewtally.sources.fs import work_dir
from viewtally.sources.tables import read_table

#: A word or pair that makes up more than one in so many tokens is sent to every task.
MOST_ENTRIES = 1_000_000
#: Bits that tell which entries exist, so that other pairs need no join.
FILTER_BITS = 1 << 27
#: Bits of one bitmap of Spark's bitmap functions, which number bits from 1.
PART_BITS = 1 << 15
END = np.uint64(0)
GROUPS = 64
#: Steps per doubling in which the gain of a pair is rounded to learn the weights.
STEPS = 8
ROUNDS = 50


def token_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(texts, tokens, owners)`` of consecutive texts; tokens are hashes, each text's last is ``END``."""
    for _, words in word_slices(texts):
        ends = words.bounds[1:]
        yield words.texts, np.insert(words.hashes("lower"), ends, END), np.insert(words.owner(), ends, np.arange(words.texts))


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each; a text's first follows the end of another."""
    return np.concatenate([[END], tokens[:-1]])


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    # Plus one, as two end tokens would else get the entry of one.
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens + np.uint64(1))


@F.pandas_udf(LongType())
def pair_entry(before: pd.Series, word: pd.Series) -> pd.Series:
    return pd.Series(pair_hashes(before.to_numpy().astype(np.uint64), word.to_numpy().astype(np.uint64)).astype(np.int64))


def stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, f"ngram-{name}")
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.parquet(path)


def ngram_counts(docs: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``n`` and ``held_out`` (its part in rows set apart) of each ``word``, or of each ``before`` and ``word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, first = batch.column("apart").to_numpy(zero_copy_only=False), 0
            for texts, tokens, owners in token_slices(batch.column("text")):
                columns = [contexts(tokens), tokens][-len(names) :]
                _, at, same = np.unique(pair_hashes(*columns) if len(names) > 1 else tokens, return_index=True, return_inverse=True)
                held_out = np.bincount(same, apart[first + owners])
                counts = [c[at] for c in columns] + [np.bincount(same), held_out]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in counts], [*names, "n", "held_out"])
                first += texts

    found = docs.mapInArrow(run, ", ".join(f"{c} long" for c in (*names, "n", "held_out")))
    return found.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("held_out").alias("held_out"))


def context_group(n: str) -> Column:
    return F.floor(F.log2(F.greatest(n, F.lit(1)))).cast("int")


def least_frequent(words: DataFrame) -> int:
    """How often a word must occur to be among those sent to every task, at most ``MOST_ENTRIES``."""
    steps = words.groupBy(F.floor(F.log2("n") * STEPS).alias("step")).agg(F.min("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    room, least = MOST_ENTRIES, max((r.n for r in steps), default=0) + 1
    for r in sorted(steps, key=lambda r: -r.n):
        room -= r.words
        if room < 0:
            break
        least = r.n
    return least


def with_figures(pairs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Add what ``words`` has on the word that its first column names; the second is its count.

    Words that occur ``least`` times or more are sent to the pairs, so only pairs of rarer words are shuffled.
    """
    key, count = words.columns[:2]
    met = pairs.join(F.broadcast(words.filter(F.col(count) >= least)), key, "left")
    others = met.filter(F.col(count).isNull()).select(*pairs.columns).join(words.filter(F.col(count) < least), key)
    return met.filter(F.col(count).isNotNull()).unionByName(others)


def with_counts(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Add how often the word occurs (``alone``), and the context (``context``, ``context_held_out``)."""
    least = least_frequent(words)
    return with_figures(with_figures(pairs, words.select("word", F.col("n").alias("alone")), least), words.toDF("before", "context", "context_held_out"), least)


def learn_weights(pairs: DataFrame, size: float) -> list[float]:
    """For each group of contexts, how far to trust what follows them, learned on the held-out counts."""
    rest = F.greatest(F.col("context") - F.col("context_held_out"), F.lit(1))
    # How much likelier the pairs make a held-out token than its own frequency does; never nought, for its logarithm.
    ratio = F.greatest((F.col("n") - F.col("held_out")) / rest * size / (F.col("alone") + 1), F.lit(1e-6))
    ratios = pairs.select("context", ratio.alias("ratio"), F.col("held_out").cast("double").alias("seen")).filter("seen > 0")
    step = F.round(F.log2("ratio") * STEPS).cast("int")
    found = ratios.groupBy(context_group("context").alias("group"), step.alias("step")).agg(F.sum("seen").alias("seen")).toPandas()
    group, seen, ratio = found["group"].to_numpy(int), found["seen"].to_numpy(float), 2.0 ** (found["step"].to_numpy(float) / STEPS)
    weights, total = np.full(GROUPS, 0.5), np.bincount(group, seen, GROUPS)
    for _ in range(ROUNDS):
        w = weights[group]
        explained = np.bincount(group, seen * w * ratio / (w * ratio + 1 - w), GROUPS)
        weights = np.where(total > 0, np.clip(explained / np.maximum(total, 1e-9), 0, 0.999), 0.5)
    return weights.tolist()


@dataclass
class Model:
    """``entries`` has, by hash, what each word and pair adds to a text's figures; ``frequent`` is its top."""

    tokens: int
    distinct: int
    entries: DataFrame
    frequent: pd.DataFrame


def train(docs: DataFrame, key: str = "doc_id") -> Model:
    """Count the words and pairs of ``docs``; a fifth of the rows is held out to learn the weights."""
    docs = docs.select("text", (F.pmod(F.xxhash64(key), F.lit(5)) == 0).cast("int").alias("apart"))
    words = stored(ngram_counts(docs, ("word",)), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    size = float(total + distinct + 1)
    pairs = with_counts(stored(ngram_counts(docs, ("before", "word")), "pairs"), words)
    pairs = stored(pairs.select(pair_entry("before", "word").alias("entry"), "n", "held_out", "alone", "context", "context_held_out"), "contexts")

    weight = F.array(*map(F.lit, learn_weights(pairs, size)))[context_group("context")]
    chance = weight * F.col("n") / F.col("context")
    # Every token is the context of one other, so what it leaves to the words alone is added with the token.
    of_words = words.withColumn("context", F.col("n")).select(
        F.col("word").alias("entry"), "n", F.lit(1.0).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.log10(1 - weight).alias("gain"))
    of_pairs = pairs.select(
        "entry", "n", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"),
        F.log10(1 + chance * size / (F.col("alone") + 1) / (1 - weight)).alias("gain"))
    entries = of_words.union(of_pairs)
    frequent = entries.filter(F.col("n") > total / MOST_ENTRIES).drop("n").toPandas()
    return Model(total, distinct, entries.filter(F.col("n") <= total / MOST_ENTRIES).drop("n"), frequent)


def entry_filter(entries: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the bits of all entries are set."""
    bit = F.col("entry").bitwiseAND(FILTER_BITS - 1) + 1
    parts = entries.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for part, found in parts.collect():
        bits[part - 1] = np.frombuffer(found, np.uint8)
    return bits


def score(df: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 of the text's chance).

    ``base_score`` uses the words' own frequencies alone, each count plus one.
    """
    top = model.frequent.sort_values("entry")
    figures = ["known", "base", "gain"]
    tables = df.sparkSession.sparkContext.broadcast((top["entry"].to_numpy(np.int64), top[figures].to_numpy(float), entry_filter(model.entries)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, values, bits = tables.value
        for batch in batches:
            first = 0
            for texts, tokens, owners in token_slices(batch.column("_text")):
                entries = np.concatenate([tokens, pair_hashes(contexts(tokens), tokens)]).astype(np.int64)
                owner = np.concatenate([owners, owners])
                at = np.minimum(np.searchsorted(hashes, entries), max(len(hashes) - 1, 0))
                found = hashes[at] == entries if len(hashes) else np.zeros(len(entries), bool)
                sums = [np.bincount(owner[found], values[at[found], i], texts) for i in range(len(figures))]
                part, position = np.divmod(entries & (FILTER_BITS - 1), PART_BITS)
                other = np.flatnonzero(~found & (bits[part, position >> 3] >> (position & 7) & 1 > 0))
                other = other[np.argsort(owner[other], kind="stable")]
                bounds = np.searchsorted(owner[other], np.arange(texts + 1))
                others = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(entries[other]))
                rows = batch.slice(first, texts).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(np.bincount(owners, minlength=texts)), *map(pa.array, sums), others], names)
                first += texts

    names = [*keep, "n_tokens", *figures, "others"]
    rows = df.select(*keep, F.col("text").alias("_text"))
    schema = rows.drop("_text").withColumns(
        {"n_tokens": F.lit(0).cast("long")} | {x: F.lit(0.0) for x in figures} | {"others": F.array(F.lit(0).cast("long"))}).schema
    found = stored(rows.mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "scores")
    others = found.select("_row", F.explode("others").alias("entry")).join(model.entries, "entry")
    others = others.groupBy("_row").agg(*(F.sum(x).alias(f"_{x}") for x in figures))
    known, base, gain = (F.col(x) + F.coalesce(f"_{x}", F.lit(0.0)) for x in figures)
    base = base - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    return found.join(others, "_row", "left").select(
        *keep, "n_tokens", known.cast("long").alias("n_known"), base.alias("base_score"), (base + gain).alias("score"))


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", part.alias("held_out"))
    model = train(docs.filter(~F.col("held_out")))
    scored = score(docs, model, ("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
