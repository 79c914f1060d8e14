"""Phrases whose words occur together more often than apart, per language.

Frequent words get numbers of 21 bits, so a phrase of up to three words packs into one number.  Each
task counts phrases in a counting quotient filter: packed numbers are scrambled by a
reversible function and sorted; the high bits become a quotient, of which only the number of entries is
stored, and the low bits are kept in full.  Nothing is lost or approximate, and an entry takes a few bytes.
Filters of all tasks are cut at the same quotients and merged part by part.

If the text has more frequent words than there are numbers, phrases with the others are counted as text.

Texts are split at ``.,;:!?`` and line breaks into pieces, and these at spaces and tabs into words, with A-Z in lower
case.  A null text counts as empty, a null language as ``und``.  Repeated rows count
repeatedly, long texts are processed whole, and extra columns do not matter.  An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.llm.text_arrays import Words, encoded_words, word_slices
from viewtally.sinks.checkpoint import materialize
from viewtally.sources.tables import read_table

LONGEST = 3
ID_BITS = 21
KEY_BITS = LONGEST * ID_BITS
LEAST = 10
#: Entries that a task gathers before it counts them, and that a merged part holds on average.
GATHERED = 1 << 22
PART = 1 << 20
#: Texts whose distinct words are looked up together.
ROWS = 1024

FIELDS = ["lang", "phrase", "size", "f"]
SCHEMA = "lang string, phrase string, size int, f long"

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 9, 10, 11, 12, 13, *b".,;:!?"]] = True
_BREAK = _SEPARATOR.copy()
_BREAK[[0x20, 9]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_KEYS = np.uint64((1 << KEY_BITS) - 1)
_HALF = np.uint64(KEY_BITS // 2 + 1)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << KEY_BITS))


def scramble(keys: np.ndarray) -> np.ndarray:
    """Spread keys evenly over all numbers of ``KEY_BITS`` bits, each to its own."""
    keys = (keys * np.uint64(_FACTOR)) & _KEYS
    keys = keys ^ (keys >> _HALF)
    return (keys * np.uint64(_FACTOR)) & _KEYS


def unscramble(keys: np.ndarray) -> np.ndarray:
    keys = (keys * _INVERSE) & _KEYS
    keys = keys ^ (keys >> _HALF)
    return (keys * _INVERSE) & _KEYS


@dataclass
class QuotientFilter:
    """Sorted distinct scrambled keys and how often each occurred."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Count keys that may repeat."""
        if counts is None:
            keys = np.sort(keys)
        else:
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        if counts is None:
            return cls(keys[first], np.diff(np.append(first, len(keys))))
        return cls(keys[first], np.add.reduceat(counts, first) if len(first) else counts)

    def parts(self, bits: int) -> Iterator[tuple[int, QuotientFilter]]:
        """The filter cut by the highest ``bits`` bits of its keys, without empty parts."""
        high = self.keys >> np.uint64(KEY_BITS - bits)
        first = np.flatnonzero(np.append(True, high[1:] != high[:-1])[: len(high)])
        for start, end in zip(first, np.append(first[1:], len(high))):
            yield int(high[start]), QuotientFilter(self.keys[start:end], self.counts[start:end])

    def pack(self, bits: int) -> bytes:
        """A part as bytes: entries per quotient, then remainders, then counts.

        There are about as many quotients as entries.  A count or number of entries
        of 255 or more is marked in its byte and follows in full.
        """
        width = max(1, -(-(KEY_BITS - bits - max(len(self.keys) - 1, 1).bit_length()) // 8))
        rest = np.uint64(min(8 * width, KEY_BITS))
        low = self.keys & np.uint64((1 << (KEY_BITS - bits)) - 1)
        slots = np.bincount((low >> rest).astype(np.int64))
        remainders = low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        head = np.array([width, len(slots), len(self.keys)], "<i8").tobytes()
        return b"".join([head, _small(slots), np.ascontiguousarray(remainders).tobytes(), _small(self.counts)])

    @classmethod
    def unpack(cls, data: bytes, part: int, bits: int) -> QuotientFilter:
        width, slots, entries = np.frombuffer(data, "<i8", 3).tolist()
        per_slot, at = _full(data, 24, slots)
        remainders = np.zeros((entries, 8), np.uint8)
        remainders[:, :width] = np.frombuffer(data, np.uint8, entries * width, at).reshape(-1, width)
        counts, _ = _full(data, at + entries * width, entries)
        quotients = np.repeat(np.arange(slots, dtype=np.uint64), per_slot)
        keys = quotients << np.uint64(8 * width) if width < 8 else np.zeros(entries, np.uint64)
        return cls(keys | remainders.view("<u8")[:, 0] | np.uint64(part << (KEY_BITS - bits)), counts)

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of(np.concatenate([f.keys for f in filters]), np.concatenate([f.counts for f in filters]))


def _small(numbers: np.ndarray) -> bytes:
    large = numbers[numbers >= 255].astype("<i8")
    return np.minimum(numbers, 255).astype(np.uint8).tobytes() + large.tobytes()


def _full(data: bytes, at: int, size: int) -> tuple[np.ndarray, int]:
    """The numbers that ``_small`` wrote at ``at``, and where they end."""
    numbers = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
    large = np.flatnonzero(numbers == 255)
    numbers[large] = np.frombuffer(data, "<i8", len(large), at + size)
    return numbers, at + size + 8 * len(large)


@dataclass
class Slice:
    """Consecutive texts: the language and number of each word, and whether the next one is in its piece."""

    langs: np.ndarray
    words: pa.DictionaryArray
    numbers: np.ndarray
    joined: np.ndarray

    def phrases(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin."""
        whole = np.ones(max(len(self.langs) - size + 1, 0), bool)
        for i in range(size - 1):
            whole &= self.joined[i : i + len(whole)]
        return np.flatnonzero(whole)


def _slices(rows: pa.RecordBatch, numbered: pa.Array | None = None) -> Iterator[Slice]:
    """The slices of rows of languages and texts; words not in ``numbered`` get the number 0."""
    for at in range(0, len(rows), ROWS):
        yield from _some_slices(rows.slice(at, ROWS), numbered)


def _some_slices(batch: pa.RecordBatch, numbered: pa.Array | None) -> Iterator[Slice]:
    names = batch.column(0).to_numpy(zero_copy_only=False)
    found: list[tuple[np.ndarray, pa.DictionaryArray, np.ndarray]] = []
    for first, words in word_slices(batch.column(1), _SEPARATOR):
        breaks = np.zeros(len(words.data) + 1, np.int64)
        np.cumsum(_BREAK[words.data], out=breaks[1:])
        owner = words.owner()
        joined = (owner[1:] == owner[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
        lower = Words(_LOWER[words.data], words.offsets, words.separators, words.starts, words.ends, words.bounds)
        found.append((names[first + owner], encoded_words(lower), joined))
    numbers = np.zeros(sum(len(encoded.dictionary) for _, encoded, _ in found), np.int64)
    if numbered is not None and found:
        distinct = pa.concat_arrays([encoded.dictionary for _, encoded, _ in found])
        numbers = pc.index_in(distinct, value_set=numbered).fill_null(-1).to_numpy().astype(np.int64) + 1
    at = 0
    for langs, encoded, joined in found:
        yield Slice(langs, encoded, numbers[at + encoded.indices.to_numpy()], joined)
        at += len(encoded.dictionary)


def _counted(tables: list[pa.Table]) -> pa.Table:
    """Rows of the same language and phrase made one, with their counts added up."""
    return pa.concat_tables(tables).group_by(FIELDS[:3]).aggregate([("f", "sum")]).rename_columns(FIELDS)


def _as_text(docs: DataFrame, sizes: list[int], numbered: Broadcast | None = None) -> DataFrame:
    """How often each phrase of ``sizes`` words occurs that has a word not in ``numbered``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.Table] = []
        for batch in batches:
            for piece in _slices(batch, numbered and numbered.value):
                for size in sizes:
                    at = piece.phrases(size)
                    at = at[np.any([piece.numbers[at + i] == 0 for i in range(size)], axis=0)]
                    words = [piece.words.dictionary.take(piece.words.indices.take(pa.array(at + i))) for i in range(size)]
                    columns = [pa.array(piece.langs[at], pa.string()), _joined(words), np.full(len(at), size, np.int32), np.ones(len(at), np.int64)]
                    gathered.append(_counted([pa.table(columns, FIELDS)]))
            if sum(map(len, gathered)) > GATHERED // 8:
                gathered = [_counted(gathered)]
                if len(gathered[0]) > GATHERED // 16:
                    yield from gathered.pop().to_batches()
        if gathered:
            yield from _counted(gathered).to_batches()

    return docs.mapInArrow(run, SCHEMA).groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))


def _joined(words: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


def _as_numbers(docs: DataFrame, numbered: Broadcast, bits: int, least: int) -> DataFrame:
    """How often each phrase of numbered words occurs, if at least ``least`` times, through quotient filters in 2**bits parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[np.ndarray]] = {}

        def filters() -> Iterator[pa.RecordBatch]:
            for lang, keys in gathered.items():
                parts = [(lang, part, found.pack(bits)) for part, found in QuotientFilter.of(np.concatenate(keys)).parts(bits)]
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*parts)], ["lang", "part", "filter"])
            gathered.clear()

        for batch in batches:
            for piece in _slices(batch, numbered.value):
                for size in range(2, LONGEST + 1):
                    at = piece.phrases(size)
                    keys, known = np.zeros(len(at), np.uint64), np.ones(len(at), bool)
                    for i in range(size):
                        keys |= piece.numbers[at + i].astype(np.uint64) << np.uint64(ID_BITS * i)
                        known &= piece.numbers[at + i] > 0
                    langs, keys = piece.langs[at[known]], scramble(keys[known])
                    for lang in set(langs):
                        gathered.setdefault(lang, []).append(keys[langs == lang])
                if sum(len(x) for keys in gathered.values() for x in keys) > GATHERED:
                    yield from filters()
        yield from filters()

    def merge(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        found = QuotientFilter.merged([QuotientFilter.unpack(x.as_py(), part, bits) for x in table.column("filter")])
        often = found.counts >= least
        keys, counts = unscramble(found.keys[often]), found.counts[often]
        tables = []
        numbers = [(keys >> np.uint64(ID_BITS * i) & np.uint64((1 << ID_BITS) - 1)).astype(np.int64) for i in range(LONGEST)]
        sizes = np.sum([x > 0 for x in numbers], axis=0)
        for size in range(2, LONGEST + 1):
            here = sizes == size
            words = [numbered.value.take(pa.array(x[here] - 1)) for x in numbers[:size]]
            langs = pa.repeat(table.column("lang")[0], len(words[0]))
            tables.append(pa.table([langs, _joined(words), np.full(len(langs), size, np.int32), counts[here]], FIELDS))
        return pa.concat_tables(tables)

    return docs.mapInArrow(run, "lang string, part long, filter binary").groupBy("lang", "part").applyInArrow(merge, SCHEMA)


def collocations(docs: DataFrame, least: int = LEAST, best: int = 2000, numbered_words: int = (1 << ID_BITS) - 1) -> DataFrame:
    """The ``best`` phrases of two or three words of each language, with their counts and scores.

    A phrase occurs ``a`` times, at least ``least``.  Cut in two, its parts occur ``l`` and ``r`` times;
    its score is the lowest of ``1000000 * a * a / (l * r)`` over all cuts, rounded down, with ties for the shortest first part.  A phrase is
    left out if a longer one of at least ``least`` occurrences contains it and has half of them or more.
    ``n`` counts all words of the language.  Ties rank by ``a``, then by the phrase's bytes.  At most ``numbered_words`` words are sent to every task.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every = materialize(_as_text(texts, [1]))
    totals = every.groupBy("lang").agg(F.sum("f").alias("n"))
    words = every.filter(F.col("f") >= least)
    frequent = words.groupBy("phrase").agg(F.sum("f").alias("f")).orderBy(F.desc("f"), "phrase").limit(numbered_words + 1).select("phrase").toArrow()
    listed = frequent.column(0).combine_chunks().cast(pa.string()).cast(pa.large_string()).cast(pa.large_binary())
    numbered = docs.sparkSession.sparkContext.broadcast(listed[:numbered_words])
    occurrences = totals.agg(F.sum("n")).first()[0] or 0
    bits = max(1, (2 * occurrences // PART).bit_length())
    phrases = _as_numbers(texts, numbered, bits, least)
    if len(listed) > numbered_words:
        phrases = phrases.union(_as_text(texts, list(range(2, LONGEST + 1)), numbered).filter(F.col("f") >= least))
    phrases = materialize(phrases)

    inner = phrases.filter("size > 2").select("lang", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "f")
    inner = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").filter("longer IS NULL OR 100 * longer < 50 * f")

    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substr(phrase, char_length(first) + 2)"))
    known = words.union(phrases).select("lang", "phrase", "f")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    # Products of counts may pass 64 bits.
    exact = {name: F.col(name).cast("decimal(16,0)") for name in "alr"}
    cuts = cuts.withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000)).withColumn("below", exact["l"] * exact["r"])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The first of each share of a language's phrases, then the first of all.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    scored = scored.withColumn("rank", F.row_number().over(shares)).filter(F.col("rank") <= best)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best)
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the documents of a table folder."""
    return collocations(read_table(spark, folder, "documents"))
