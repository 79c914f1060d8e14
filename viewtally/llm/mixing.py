"""Mix sources to target weights from fixed-length blocks of words.

Every source's documents form one stream of words in a fixed pseudorandom
order, cut into blocks of equal length; the last block may be short.  A source's
target says how many of its words the mix takes.  It is reached by passes over
the source: whole ones take every block once, the last takes blocks until the
target is met, cutting the last.  A multinomial draw spreads each source's slots over the
output shards, each pass maps slots to blocks by its own permutation of the
block numbers, and a join by block number brings the documents' words.

Everything follows from the data and a seed, so reruns agree.  A source may
hold a third of all rows: its stream positions come from sums per bucket, and its
slots and blocks spread over tasks.  A null source is a source, sorted last.
Null, empty and blank texts have no words and are never taken.  Repeated rows are
separate documents.  Extra columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from viewtally.llm.names import unused_names
from viewtally.llm.text_arrays import word_slices
from viewtally.sinks.checkpoint import materialize
from viewtally.sources.tables import read_table

BLOCK_WORDS = 512
SHARDS = 64
MOST_PASSES = 3
BUCKET_ROWS = 4096


def source_targets(sources: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and share
    the total.  A target stops at ``most_passes`` times its source's size, and what
    is cut goes to the others by weight.  In order of size by weight the sources
    that stop come first, so one running sum finds where to stop.
    """
    whole = Window.partitionBy()
    weight = (F.row_number().over(whole.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    rows = sources.withColumn("weight", weight).withColumn("limit", most_passes * F.col("source_size"))
    rows = rows.withColumn("rank", F.row_number().over(whole.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())))
    before = whole.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("share", rest / weights)
    fits = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct("rank", "share"))
    rows = rows.withColumn("level", F.min(fits).over(whole)["share"])
    target = F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [words.counts() for _, words in word_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(sizes or [np.zeros(0)]), pa.int64())], ["doc_id", "source", "size"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(run, "doc_id long, source string, size long")


def streamed(sizes: DataFrame) -> DataFrame:
    """Add ``start``, each document's first position in its source's stream of words."""
    rows = sizes.withColumn("order", F.xxhash64("doc_id", F.lit("stream")))
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    rows = rows.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = rows.withColumn("bucket", F.pmod("order", F.ceil(F.col("rows") / BUCKET_ROWS)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("bucket").alias("in"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
    return rows.select("doc_id", "source", "size", (F.col("base") + F.col("inside")).alias("start"))


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)`` for each seed, at ``index``.

    Four Feistel rounds permute the next power of four; what falls outside the
    range is permuted again until it is inside.
    """
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in np.unique(size)], np.uint64)[np.unique(size, return_inverse=True)[1]]
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        x, bits, low, key = out[todo], half[todo], mask[todo], seed[todo].astype(np.uint64)
        left, right = x >> bits, x & low
        for i in range(4):
            z = (right + key + np.uint64(i)) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((z >> np.uint64(32)) & low)
        out[todo] = left << bits | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def drawn_slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of the mix: ``source``, ``shard``, ``slot``, ``block`` and how many of its ``words`` to take."""

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                blocks, wanted = -(-row.source_size // block_words), int(round(row.target))
                slots = wanted // row.source_size * blocks + -(-(wanted % row.source_size) // block_words)
                chance = np.random.default_rng([seed, row.key & 0x7FFFFFFF])
                counts = chance.multinomial(slots, np.full(shards, 1 / shards))
                ends = np.cumsum(counts)
                out = pd.DataFrame({"shard": np.arange(shards), "first": ends - counts, "last": ends}).query("first < last")
                yield out.assign(source=row.source, source_size=row.source_size, wanted=wanted, key=row.key)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            size, slot = frame["source_size"].to_numpy(), frame["slot"].to_numpy()
            blocks, full = -(-size // block_words), size // block_words
            turn, at = slot // blocks, slot % blocks
            block = at.copy()  # a short last block always comes last, so positions in a pass are known
            inner = at < full
            key = (frame["key"].to_numpy() + turn * 7919 + seed).astype(np.int64)
            block[inner] = permuted(at[inner], full[inner], key[inner])
            left = frame["wanted"].to_numpy() - turn * size - at * block_words
            yield frame[["source", "shard", "slot"]].assign(block=block, words=np.minimum(left, block_words))

    rows = targets.filter("source_size > 0 and target >= 0.5").withColumn("key", F.crc32(F.coalesce("source", F.lit("\0"))))
    counts = rows.mapInPandas(draw, "source string, source_size long, wanted long, key long, shard int, first long, last long")
    # Long runs of slots are cut, so that no task holds one source's slots alone.
    runs = counts.withColumn("from", F.explode(F.sequence("first", F.col("last") - 1, F.lit(10_000).cast("long"))))
    runs = runs.repartition(F.col("source"), F.col("from"))
    slots = runs.withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + 9_999, F.col("last") - 1))))
    return slots.mapInPandas(place, "source string, shard int, slot long, block long, words long")


def mixed_spans(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(documents, spans)``: sizes, targets and stream positions; and the words that the mix takes.

    A span says that ``shard`` holds, in ``slot`` of ``source``, the words ``first`` to
    ``last`` (exclusive) of the document ``doc_id`` that starts at ``start``.
    """
    sizes = materialize(document_sizes(docs))
    targets = materialize(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))))
    places = materialize(streamed(sizes))
    pieces = places.filter("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))))
    slots = drawn_slots(targets, block_words, shards, seed).withColumnsRenamed({"source": "of", "block": "at"})
    taken = pieces.join(slots, (F.col("block") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
    opening = F.col("block") * block_words
    spans = taken.select(
        "doc_id", "source", "start", "shard", "slot",
        F.greatest(opening - F.col("start"), F.lit(0)).alias("first"),
        F.least(opening + F.col("words") - F.col("start"), F.col("size")).alias("last"),
    ).filter("first < last")
    documents = places.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return documents, spans


def cut_words(text: str, spans: list[dict]) -> list[str]:
    """The text from each span's first word to its last, white space between them included."""
    (_, words), = word_slices(pa.array([text]))
    data = words.data.tobytes()
    return [data[words.starts[x["first"]] : words.ends[x["last"] - 1]].decode() for x in spans]


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """The mix itself: one row for each run of a document's words in a slot.

    Columns are those of ``docs``, then ``shard``, ``slot`` and ``place``.  The rows of a source, shard and
    slot form one block of ``block_words`` words, in order of ``place``; a source's last block may be short.
    Columns of ``docs`` with these names are replaced.  Of rows with equal ids one is used.
    """
    docs = docs.drop("shard", "slot", "place").dropDuplicates(["doc_id"])
    _, spans = mixed_spans(docs, block_words, shards)
    key, cuts, texts = unused_names([*docs.columns, "shard", "slot", "place"], "id", "cuts", "texts")
    place = (F.col("start") + F.col("first")).alias("place")
    spans = spans.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_list(F.struct("first", "last", "shard", "slot", place))).alias(cuts))
    rows = docs.join(spans, F.col("doc_id") == F.col(key)).drop(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_words(x.as_py(), y.as_py()) for x, y in zip(batch.column("text"), batch.column(cuts))]
            yield batch.drop_columns(["text"]).append_column(texts, pa.array(found, pa.list_(pa.string())))

    schema = rows.drop("text").withColumn(texts, F.array(F.lit(""))).schema
    out = rows.mapInArrow(run, schema).withColumn(texts, F.explode(F.arrays_zip(texts, cuts)))
    out = out.withColumns({"text": F.col(texts)[texts], **{name: F.col(texts)[cuts][name] for name in ("shard", "slot", "place")}})
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns, "shard", "slot", "place")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    documents, spans = mixed_spans(read_table(spark, folder, "documents"))
    taken = spans.groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    found = documents.join(taken, (F.col("start") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")) & (F.col("size") > 0), "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast(T.LongType())).alias("taken"))
