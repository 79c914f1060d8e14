"""Find licence texts in documents, with the share matched and where.

Every template is fingerprinted by winnowing: of each few neighbouring
three-word shingles the smallest hash enters an inverted index.  A document's
shingles are looked up in it, and each hit says where in the document the
template would lie.  There the template is aligned word by word within a band that
grows with it, so inserted, missing and changed words are allowed for.  Of matches that
overlap, as of two versions of a licence, the one with the most words counts.

Words are compared in lower case, punctuation at their ends left out when aligning.
The index has a fixed size and goes to every task; documents stay where they are.
Null texts match nothing, a document may match several licences or
one several times, and repeated rows are reported alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewtally.llm.license_texts import LICENSES
from viewtally.llm.text_arrays import Words, range_hashes, word_slices
from viewtally.sources.tables import read_table

SHINGLE_WORDS = 3
WINDOW = 4
#: Words that the alignment may drift from the place a hit suggests, at least and as a part of the template.
BAND, BAND_PART = 8, 20
#: Smallest share of a template's words that must match.
LEAST_COVERED = 0.8


def plain_words(data: bytes, words: Words, first: int, last: int) -> list[str]:
    return [data[a:b].decode().lower().strip(".,;:!?\"'()") for a, b in zip(words.starts[first:last], words.ends[first:last])]


def shingle_positions(words: Words, text: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of full shingles within texts."""
    starts = np.flatnonzero(np.arange(len(words)) + SHINGLE_WORDS <= words.bounds[1:][words.owner()])
    return range_hashes(words.hashes("lower"), starts, starts + SHINGLE_WORDS), starts


def winnowed(hashes: np.ndarray) -> set[int]:
    """Positions of the smallest hash in every window, the last one of equals."""
    return {max(range(i, min(i + WINDOW, len(hashes))), key=lambda k: (-int(hashes[k]), k)) for i in range(max(1, len(hashes) - WINDOW + 1))} if len(hashes) else set()


def build_index(templates: list[tuple[str, str]]) -> tuple[dict[int, list[tuple[int, int]]], list[list[str]]]:
    """Templates and positions by fingerprint, and each template's words."""
    index, texts = defaultdict(list), []
    for number, (_, text) in enumerate(templates):
        (_, words), = word_slices(pa.array([text]))
        hashes, _ = shingle_positions(words)
        for at in winnowed(hashes):
            index[int(hashes[at])].append((number, at))
        texts.append(plain_words(words.data.tobytes(), words, 0, len(words)))
    return dict(index), texts


def band(template: np.ndarray) -> int:
    return max(BAND, len(template) // BAND_PART)


def aligned(template: np.ndarray, words: np.ndarray, offset: int) -> tuple[int, int, int]:
    """``(matched words, first, last)`` of the best alignment near ``words[offset:]``.

    A longest common subsequence in which word ``i`` of the template pairs only with
    words at most ``band`` away from ``offset + i``.
    """
    one, width = 1 << 32, band(template)
    best = np.zeros(len(words) + 1, np.int64)  # matched words, then the first of them, in one number
    for i, word in enumerate(template):
        low, high = max(0, offset + i - width), min(len(words), offset + i + width + 1)
        if low >= high:
            continue
        before = best[low:high]
        paired = np.where(words[low:high] == word, np.where(before < one, np.arange(low, high), before) + one, 0)
        row = np.maximum.accumulate(np.maximum(best[low + 1 : high + 1], paired))
        best[low + 1 : high + 1] = row
        best[high + 1 :] = row[-1]
    top = int(best.max())
    return top // one, top % one, int(np.argmax(best // one == top // one)) - 1


def without_overlaps(found: list[tuple]) -> list[tuple]:
    """Of matches ``(text, template, matched, coverage, start, end)`` that share half of the shorter, the one with most words."""
    kept: list[tuple] = []
    for x in sorted(found, key=lambda x: (-x[2], -x[3])):
        if all(x[0] != y[0] or 2 * (min(x[5], y[5]) - max(x[4], y[4])) < min(x[5] - x[4], y[5] - y[4]) for y in kept):
            kept.append(x)
    return sorted(kept, key=lambda x: (x[0], x[4]))


def scan(docs: DataFrame, templates: list[tuple[str, str]] = LICENSES, least_covered: float = LEAST_COVERED) -> DataFrame:
    """One row per match: ``doc_id``, ``license``, ``template`` (number), ``coverage``, and ``start`` and ``length`` in code points."""
    shared = docs.sparkSession.sparkContext.broadcast(build_index(templates))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, plain = shared.value
        numbers: dict[str, int] = {}
        texts = [np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in plain]
        counts = [np.bincount(x, minlength=len(numbers)) for x in texts]
        known = np.sort(np.array(list(index), np.uint64))
        for batch in batches:
            found = []
            for first, words in word_slices(batch.column("text")):
                hashes, starts = shingle_positions(words)
                hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes) if len(known) else []
                owner, data, done, tried, matches = words.owner(), words.data.tobytes() if len(hits) else b"", {}, {}, defaultdict(list)
                numbered: dict[int, np.ndarray] = {}
                for hit in hits:
                    text = int(owner[starts[hit]])
                    low, high = int(words.bounds[text]), int(words.bounds[text + 1])
                    for template, position in index[int(hashes[hit])]:
                        begin = int(starts[hit]) - position
                        if begin - done.get((text, template), -(1 << 60)) <= 0:
                            continue  # inside a match already reported
                        width, least = band(texts[template]), least_covered * len(texts[template])
                        if abs(begin - tried.get((text, template), -(1 << 60))) <= (width - BAND) // 2:
                            continue  # the band around the last try holds this place too
                        tried[text, template] = begin
                        left, right = max(low, begin - width), min(high, begin + len(texts[template]) + width)
                        if right - left < least:
                            continue
                        if text not in numbered:  # words in no template have the last number
                            numbered[text] = np.array([numbers.get(w, len(numbers)) for w in plain_words(data, words, low, high)])
                        near = numbered[text][left - low : right - low]
                        if np.minimum(counts[template], np.bincount(near, minlength=len(numbers))[: len(numbers)]).sum() < least:
                            continue
                        n, a, b = aligned(texts[template], near, begin - left)
                        if n >= least:
                            matches[text].append((text, template, n, n / len(texts[template]), left + a, left + b + 1))
                            done[text, template] = left + b
                for text, template, _, coverage, a, b in (x for text in sorted(matches) for x in without_overlaps(matches[text])):
                    a, b = words.starts[a], words.ends[b - 1]
                    opening = data[words.offsets[text] : a].decode()
                    found.append((first + text, templates[template][0], template, coverage, len(opening), len(data[a:b].decode())))
            rows = pa.array([x[0] for x in found], pa.int64())
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int32())
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), *columns], ["doc_id", "license", "template", "coverage", "start", "length"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, license string, template int, coverage double, start int, length int")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts in every document of a table folder."""
    return scan(read_table(spark, folder, "documents"))
