"""Quality rules: figures of each text, and lines that recur across a host's documents.

Lines are compared by their words, letters in lower case and all digits alike.
For every host the documents that hold a line are counted, documents with the same
lines as one, since in a group of copies each line recurs too.  A line in many
documents is page furniture and is removed, and a document that loses most of its
words with such lines is rejected.

A null text has no words, and a text with fewer than 50 words fails.  A null
source is a host of its own.  Repeated rows are judged alike; extra columns do
not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.links import sized_broadcast
from viewtally.llm.names import unused_names
from viewtally.llm.text_arrays import find_lines, mix, per_text, range_hashes, word_slices
from viewtally.sinks.checkpoint import materialize
from viewtally.sources.tables import read_table

LEAST_WORDS = 50
#: Largest share of words in repeated three-word windows, in percent.
MOST_REPEATED = 50
#: Documents of a host that may share a line, whatever their share.
MOST_DOCUMENTS = 20
#: Share of a host's documents that may share a line, in percent: ordinary short lines recur in any large host.
MOST_SHARED = 5
#: Smallest share of words that must be left without recurring lines, in percent.
LEAST_LEFT = 50
#: Texts that a task rewrites at a time.
ROWS = 1000

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an equal hash of the same owner comes earlier, and how often it occurs in all."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[inverse] != np.arange(len(keys)), counts[inverse]


def line_figures(docs: DataFrame, host: str) -> DataFrame:
    """Per row its figures and its distinct lines: key and words.  ``lines`` is a hash of all keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures: list[list[np.ndarray]] = [[] for _ in FIGURES]
            keys, sizes, all_lines, bounds = [], [], [], [np.zeros(1, np.int64)]
            for _, words in word_slices(batch.column("text")):
                exact, owner = words.hashes(), words.owner()
                characters = ((words.data & 0xC0) != 0x80) & ~words.separators
                starts = np.flatnonzero(np.arange(len(words)) + 3 <= words.bounds[1:][owner])
                _, often = seen_before(owner[starts], range_hashes(exact, starts, starts + 3))
                repeated = np.zeros(len(words), bool)
                for i in range(3):
                    repeated[starts[often > 1] + i] = True
                lines = find_lines(words)
                raw = range_hashes(mix(words.data.astype(np.uint64) + np.uint64(1)), lines.starts, lines.ends)
                again, _ = seen_before(lines.owner, raw)
                line_bounds = np.searchsorted(lines.owner, np.arange(words.texts + 1))
                found = (words.counts(), per_text(words.offsets, characters), per_text(words.offsets, _SYMBOL[words.data]),
                         per_text(line_bounds, again), per_text(words.bounds, repeated))
                for known, more in zip(figures, found):
                    known.append(more)

                key = range_hashes(words.hashes("loose"), lines.first, lines.last)
                repeat, _ = seen_before(lines.owner, key)
                keys.append(key[~repeat])
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(repeat, np.uint64(0), mix(key)), dtype=np.uint64)])
                all_lines.append(np.diff(sums[line_bounds]))
                total = np.zeros(0, np.int64)
                if len(key):  # a line that a text repeats counts once, with all its words
                    _, inverse = np.unique(mix(key + lines.owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True)
                    total = np.bincount(inverse, lines.last - lines.first)[inverse][~repeat].astype(np.int64)
                sizes.append(total)
                bounds.append(np.cumsum(per_text(line_bounds, ~repeat)) + bounds[-1][-1])
            offsets = pa.array(np.concatenate(bounds), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x or [np.zeros(0, np.int64)]).astype(np.int64)) for x in (keys, sizes)]
            columns = [pa.array(np.concatenate(x or [np.zeros(0)]).astype(np.int64)) for x in (*figures, all_lines)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *columns, *lists], ["doc_id", "host", *FIGURES, "lines", "keys", "sizes"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), "text")
    kinds = ", ".join(f"{x} long" for x in FIGURES)
    return rows.mapInArrow(run, f"doc_id long, host string, {kinds}, lines long, keys array<long>, sizes array<long>")


def judge(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, host: str = "source") -> DataFrame:
    """Per row its figures, ``base_failed``, ``kept``, and ``removed``: keys of its recurring lines."""
    found = materialize(line_figures(docs, host).withColumn("row", F.monotonically_increasing_id()))
    lines = found.select("row", "host", "lines", F.explode(F.arrays_zip("keys", "sizes")).alias("line")).select("row", "host", "lines", "line.*")
    recurring = lines.select("host", "keys", "lines").distinct().groupBy("host", "keys").agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") > most_documents)
    hosts = found.select(F.col("host").alias("of"), "lines").distinct().groupBy("of").agg(F.count(F.lit(1)).alias("all"))
    recurring = recurring.join(hosts, F.col("host").eqNullSafe(F.col("of"))).filter(100 * F.col("documents") > MOST_SHARED * F.col("all"))
    recurring = materialize(recurring.select("of", "keys"))
    hit = lines.join(sized_broadcast(recurring), (lines["keys"] == recurring["keys"]) & F.col("host").eqNullSafe(F.col("of")))
    lost = hit.groupBy("row").agg(F.sum("sizes").alias("lost"), F.collect_list(lines["keys"]).alias("removed"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = 100 * (F.col("n_words") - F.coalesce("lost", F.lit(0))) >= LEAST_LEFT * F.col("n_words")
    return found.join(lost, "row", "left").select("doc_id", *FIGURES, failed.alias("base_failed"), (~failed & left).alias("kept"), "removed")


def without_lines(text: str | None, removed: list[int]) -> str:
    """``text`` without the lines whose keys are given."""
    gone = set(removed)
    (_, words), = word_slices(pa.array([text]))
    lines = find_lines(words)
    keys = range_hashes(words.hashes("loose"), lines.first, lines.last).astype(np.int64)
    data, at, out = words.data.tobytes(), 0, []
    for key, start, end in zip(keys.tolist(), lines.starts.tolist(), lines.ends.tolist()):
        if key in gone:
            out.append(data[at:start])
            at = end + 1
    return b"".join([*out, data[at:]]).decode()


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without recurring lines, in the columns of ``docs``."""
    key, kept, gone = unused_names(docs.columns, "id", "kept", "gone")
    judged = judge(docs).dropDuplicates(["doc_id"]).filter("not kept or removed is not null")
    judged = materialize(judged.select(F.col("doc_id").alias(key), F.col("kept").alias(kept), F.col("removed").alias(gone)))
    rows = docs.join(sized_broadcast(judged), F.col("doc_id") == F.col(key), "left").filter(F.col(kept).isNull() | F.col(kept))

    def left(texts: pa.Array, removed: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), ROWS):
            pairs = zip(texts.slice(at, ROWS), removed.slice(at, ROWS).to_pylist())
            parts.append(pa.array([without_lines(x.as_py(), keys) if keys else None for x, keys in pairs], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    # Only texts that lose lines are handed to Python: most lose none.
    text = F.arrow_udf(left, "string")(F.when(F.col(gone).isNotNull(), F.col("text")), F.col(gone))
    changed = rows.withColumn("text", F.coalesce(text, "text")).select(*docs.columns)
    return changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of every document of a table folder."""
    return judge(read_table(spark, folder, "documents")).drop("removed")
