"""Periodic runs: stretches of text that repeat the same few words over and over.

Each text's words are compressed into a grammar by turns: repeats of one symbol
become a block, then neighbouring pairs of a left and a right symbol become one
symbol.  Equal stretches are compressed alike except near their ends, so how
far two places of a text agree is found by climbing the grammar from both and
descending where they part, in a number of steps that grows with the logarithm of its length.

A run of period q and exponent 4 or more covers a multiple of 3q together with the word
q further on.  So for each q only these places are looked at, and extended both ways.

A null text counts as empty and has no runs.  Very long texts are processed whole; a
task needs about 200 bytes of memory for each word of its longest text.  Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.text_arrays import Words, encoded_words, mix, word_slices

#: A run repeats its period at least so many times, and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
QUERIES_AT_ONCE = 1 << 20


@dataclass
class Level:
    """One sequence of the grammar and how it is cut into the symbols of the next.

    ``first`` has where each next symbol begins here, and the end.
    """

    symbols: np.ndarray
    first: np.ndarray
    blocks: bool

    def parents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))

    def reversed(self) -> Level:
        return Level(self.symbols[::-1], (len(self.symbols) - self.first)[::-1], self.blocks)


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar of a sequence of non-negative numbers, down to one symbol."""
    levels: list[Level] = []
    unused = int(symbols.max()) + 1
    symbols = symbols.astype(np.int32)

    def add(first: np.ndarray, keys: np.ndarray, long: np.ndarray, blocks: bool) -> None:
        """Cut at ``first``; only ``long`` symbols are new, named by ``keys``."""
        nonlocal symbols, unused
        levels.append(Level(symbols, np.append(first, len(symbols)).astype(np.int32), blocks))
        names, which = np.unique(keys, return_inverse=True)
        symbols = symbols[first]
        symbols[long] = unused + which
        unused += len(names)

    while len(symbols) > 1:
        first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        if len(first) < len(symbols):
            sizes = np.diff(np.append(first, len(symbols)))
            long = np.flatnonzero(sizes > 1)
            add(first, symbols[first[long]].astype(np.int64) << 32 | sizes[long], long, True)
            continue
        left = (mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 32)) & np.uint64(1)).astype(bool)
        pairs = left[:-1] & ~left[1:]
        other = ~left[:-1] & left[1:]
        if np.count_nonzero(other) > np.count_nonzero(pairs):
            pairs = other
        if pairs.any():
            first = np.flatnonzero(np.append(True, ~pairs))
            long = np.flatnonzero(np.append(pairs, False)[first])
            add(first, symbols[first[long]].astype(np.int64) << 32 | symbols[first[long] + 1], long, False)
        else:
            levels.append(Level(symbols, np.arange(len(symbols) + 1, dtype=np.int32), False))
    return levels


def common_lengths(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from places ``a`` and ``b`` on; the last symbol of all must be unique."""
    x, y = a.astype(np.int64), b.astype(np.int64)
    parted = np.full(len(x), -1)
    up = np.arange(len(x))
    for number, level in enumerate(levels):
        if not len(up):
            break
        parent, first, symbols = level.parents(), level.first, level.symbols
        i, j = x[up], y[up]
        inside = (first[parent[i]] != i) | (first[parent[j]] != j)
        same = inside & (symbols[i] == symbols[j])
        step = np.where(same, np.minimum(first[parent[i] + 1] - i, first[parent[j] + 1] - j), 0)
        i, j = i + step, j + step
        aligned = (first[parent[i]] == i) & (first[parent[j]] == j) & (same | ~inside)
        x[up], y[up] = np.where(aligned, parent[i], i), np.where(aligned, parent[j], j)
        parted[up[~aligned]] = number
        up = up[aligned]
    # Where symbols differ, go down to the first of their parts that differ.
    order = np.argsort(-parted, kind="stable")
    depth = -parted[order]
    for number in range(len(levels) - 2, -1, -1):
        level = levels[number]
        down = order[: np.searchsorted(depth, -number, "left")]
        if not len(down):
            continue
        i, j = level.first[x[down]].astype(np.int64), level.first[y[down]].astype(np.int64)
        step = np.int64(1)
        if level.blocks:
            step = np.minimum(level.first[x[down] + 1] - i, level.first[y[down] + 1] - j)
        same = level.symbols[i] == level.symbols[j]
        x[down], y[down] = i + same * step, j + same * step
    return x - a


def find_runs(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in a sequence with a unique symbol at both ends.

    No run has more than ``longest`` symbols.
    """
    places, periods = [], []
    for q in range(1, longest // LEAST_REPEATS + 1):
        step = (LEAST_REPEATS - 1) * q
        found = np.flatnonzero(symbols[:-q:step] == symbols[q::step][: -(-(len(symbols) - q) // step)])
        if len(found):
            places.append(found * step)
            periods.append(np.full(len(found), q))
    if not places:
        return (np.zeros(0, np.int64),) * 3
    place, period = np.concatenate(places), np.concatenate(periods)
    forward = compress(symbols)
    backward = [level.reversed() for level in forward]
    last = len(symbols) - 1
    after, before = np.zeros_like(place), np.zeros_like(place)
    for cut in range(0, len(place), QUERIES_AT_ONCE):
        part = slice(cut, cut + QUERIES_AT_ONCE)
        i, j = place[part], place[part] + period[part]
        after[part] = common_lengths(forward, i, j)
        before[part] = common_lengths(backward, last - j, last - i) - 1
    start, length = place - before, before + after + period
    keep = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, length, period = start[keep], length[keep], period[keep]
    # A multiple of the smallest period gives the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def without_repeats(words: Words, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts of all words but the dropped ones, joined by single spaces."""
    kept = np.flatnonzero(~dropped)
    owner = words.owner()[kept]
    joined = np.append(owner[1:] == owner[:-1], False)[: len(kept)]
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept] + joined] -= 1
    inside = np.cumsum(change[:-2], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.ends[kept[joined]]] = 32
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=sums[1:])
    return data[inside], sums[words.offsets]


def _slice_runs(words: Words) -> tuple[pa.Array, pa.Array]:
    """Runs and remaining text of each text of a slice."""
    numbers, counts = encoded_words(words).indices.to_numpy().astype(np.int64), words.counts()
    unique = int(numbers.max(initial=-1)) + 1
    # A symbol of its own stands before each text and at the end, so nothing reaches across.
    symbols = np.insert(numbers, words.bounds, unique + np.arange(len(words.bounds)))
    start, length, period = find_runs(symbols, int(counts.max(initial=0)))
    owner = np.searchsorted(words.bounds + np.arange(len(words.bounds)), start, "right") - 1
    word = start - owner - 1
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, word + period, 1)
    np.add.at(change, word + length, -1)
    data, offsets = without_repeats(words, np.cumsum(change)[:-1] > 0)
    fields = [pa.array(x.astype(np.int64)) for x in (word - words.bounds[owner], length, period)]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    cuts = np.searchsorted(owner, np.arange(words.texts + 1)).astype(np.int32)
    texts = pa.LargeStringArray.from_buffers(words.texts, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return pa.ListArray.from_arrays(pa.array(cuts), runs), texts.cast(pa.string())


def periodic_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, then ``runs`` and ``collapsed`` for each text.

    ``runs`` has start (a word's number, from 0), length and smallest period of
    each run, by start and then period.  ``collapsed`` is the text with each run cut to its first
    period, words joined by one space.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    schema = f"{fields}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for _, words in word_slices(batch.column(len(keep))):
                found = _slice_runs(words)
                same = [batch.column(i).slice(at, words.texts) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*same, *found], [*keep, "runs", "collapsed"])
                at += words.texts

    return rows.mapInArrow(run, schema)


def run_figures(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    Of equally repeated runs the first counts.  Without runs its columns are null.
    """
    order = "sign(decimal(y.length) * x.period - decimal(x.length) * y.period)"
    order = f"CASE {order} WHEN 0 THEN sign(x.start - y.start) ELSE {order} END"
    most = F.get(F.expr(f"array_sort(runs, (x, y) -> int({order}))"), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
