"""Language identification in two steps: family first, then the language within it.

A text is described by how often each of its byte pairs and triples occurs,
letters in lower case and everything else that is ASCII as one space.  At the
root, linear support vector machines, one for each pair of families, vote on
the family; within the family, one for each pair of its languages votes on the
language.  Each machine is trained in its own Spark task on a bounded sample of
the labelled rows.

A null text, or one without any letter, gets ``und`` and score 0, as does every
text when no labelled row exists.  Languages that the family table does not
list form families of their own.  Texts are read whole; repeated rows and
extra columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.text_arrays import SLICE_BYTES, text_buffers
from viewtally.sources.tables import read_table

UNKNOWN = "und"

#: Languages (ISO 639-1) by family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro", "sc"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd", "gv", "kw"],
    "uralic": ["et", "fi", "hu", "se"],
    "turkic": ["az", "ba", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "indo-aryan": ["as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sa", "sd", "si", "ur"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "semitic": ["am", "ar", "he", "mt", "ti"],
    "austronesian": ["fj", "haw", "id", "jv", "mg", "mi", "ms", "sm", "su", "tl", "to"],
}

#: Labelled rows used per language, on average.
SAMPLE_PER_LANGUAGE = 1000
FEATURES = 4096
ROOT = "*"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(has a letter, features)`` of consecutive texts; feature rows have length 1.

    Long texts are counted in pieces, so memory does not grow with them.
    """
    data, bounds = text_buffers(texts)
    sizes = np.diff(bounds)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, first + 256)
        rows = last - first
        counts = np.zeros((rows + 1) * FEATURES)
        for start in range(int(bounds[first]), int(bounds[last]), SLICE_BYTES):
            end = min(start + SLICE_BYTES, int(bounds[last]))
            codes = _FOLD[data[start : min(end + 2, int(bounds[last]))]]
            ends = bounds[first + 1 : last + 1] - start
            owner = np.repeat(np.arange(rows), np.diff(np.clip(bounds[first : last + 1], start, end)))
            pairs = codes[:-1] | codes[1:] << 8
            triples = pairs[:-1] | codes[2:] << 16
            for reach, grams in enumerate((pairs, triples), 1):
                across = ends - reach  # these grams would run into the next text: count them apart
                owner[across[(across >= 0) & (across < len(owner))]] = rows
                grams = grams[: end - start]
                at = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
                counts += np.bincount(owner[: len(at)] * FEATURES + at, minlength=len(counts))
        x = np.sqrt(counts.reshape(-1, FEATURES)[:rows])
        letters = np.array([has_letter(data[a:b]) for a, b in zip(bounds[first:last], bounds[first + 1 : last + 1])], bool)
        yield letters, x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)
        first = last


def has_letter(text: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold any letter; most texts show one at once."""
    return bool(_LETTER[text[:64]].any() or _LETTER[text].any()) or any(
        map(str.isalpha, text.tobytes().decode(errors="replace"))
    )


def train_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Weights and bias of a linear support vector machine; ``y`` is 1 or -1.

    Dual coordinate descent on the squared hinge loss, classes weighted alike.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.where(y > 0, (y < 0).mean(), (y > 0).mean()) * 2 * cost
    diagonal, alpha, w = (x * x).sum(1) + 0.5 / penalty, np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (w @ x[i]) - 1 + alpha[i] * 0.5 / penalty[i]) / diagonal[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                w += step * y[i] * x[i]
    return w


def labelled_sample(labelled: DataFrame, per_language: int, text: str, language: str, key: str) -> DataFrame:
    """About ``per_language`` rows of every language, chosen by a hash of the key."""
    counts = labelled.groupBy(F.col(language).alias("_language")).agg(F.count(F.lit(1)).alias("_rows"))
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    rows = labelled.select(F.col(language).alias("_language"), F.col(text).alias("_text"), chance.alias("_chance"))
    return rows.join(counts, "_language").filter(F.col("_chance") * F.col("_rows") < per_language).select("_language", "_text")


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, text: str = "text", language: str = "lang", key: str = "doc_id") -> dict[tuple[str, str, str], np.ndarray]:
    """One machine per ``(node, first label, second label)``; nodes are the root and the families."""
    spark = labelled.sparkSession
    labelled = labelled.filter(F.col(language).isNotNull() & F.col(text).isNotNull())
    languages = sorted(r[0] for r in labelled.select(language).distinct().collect())
    families: dict[str, list[str]] = {}
    for x in languages:
        families.setdefault(family_of(x), []).append(x)
    jobs = [(ROOT, a, b) for a, b in combinations(sorted(families), 2)]
    jobs += [(family, a, b) for family, members in families.items() for a, b in combinations(members, 2)]
    model = {(ROOT, x, ""): np.zeros(0) for x in families} | {(family_of(x), x, ""): np.zeros(0) for x in languages}
    if not jobs:
        return model
    roles = []
    for i, (node, a, b) in enumerate(jobs):
        label = family_of if node == ROOT else str
        roles += [(x, i, 1 if label(x) == a else -1) for x in languages if label(x) in (a, b)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for letters, x in text_features(batch.column("_text")):
                rows = [v.tobytes() for v in x.astype(np.float32)]
                yield pa.RecordBatch.from_arrays([batch.column("_language")[at : at + len(rows)], pa.array(rows, pa.binary())], ["_language", "_features"])
                at += len(rows)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.frombuffer(v, np.float32) for v in rows["_features"]]).astype(float)
        order = np.lexsort(x.T[:8])  # rows arrive in any order; the result must not depend on it
        w = train_machine(x[order], rows["_side"].to_numpy(float)[order])
        return pd.DataFrame({"_job": rows["_job"][:1], "_weights": [w.astype(np.float32).tobytes()]})

    sample = labelled_sample(labelled, per_language, text, language, key)
    described = sample.mapInArrow(describe, "_language string, _features binary")
    sides = F.broadcast(spark.createDataFrame(roles, "_language string, _job int, _side int"))
    fitted = described.join(sides, "_language").groupBy("_job").applyInPandas(fit, "_job int, _weights binary")
    for job, weights in fitted.collect():
        model[jobs[job]] = np.frombuffer(weights, np.float32)
    return model


def vote(model: dict[tuple[str, str, str], np.ndarray], node: str, x: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels of a node, the winner of each row among them, and how sure the vote is (0.5 to 1)."""
    labels = sorted({a for n, a, b in model if n == node and not b})
    chances = np.zeros((len(x), len(labels)))
    pairs = [(a, b) for n, a, b in model if n == node and b]
    for a, b in pairs:
        w = model[node, a, b]
        p = 1 / (1 + np.exp(-np.clip(4 * (x @ w[:-1] + w[-1]), -30, 30)))
        chances[:, labels.index(a)] += p
        chances[:, labels.index(b)] += 1 - p
    if not pairs:
        return labels, np.zeros(len(x), int), np.ones(len(x))
    best = chances.argmax(1)
    return labels, best, chances[np.arange(len(x)), best] / max(1, len(labels) - 1)


def predict(df: DataFrame, model: dict[tuple[str, str, str], np.ndarray], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score`` (0 to 1)."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    rows = df.select(*keep, F.col(text).alias("_text"))
    schema = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for letters, x in text_features(batch.column("_text")):
                if not known:
                    names += [UNKNOWN] * len(x)
                    scores += [0.0] * len(x)
                    continue
                families, family, sure = vote(known, ROOT, x)
                name, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
                for i in np.unique(family[letters]):
                    own = np.flatnonzero(letters & (family == i))
                    languages, best, surer = vote(known, families[i], x[own])
                    name[own], score[own] = np.array(languages, object)[best], sure[own] * surer
                names += name.tolist()
                scores += score.tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*keep, "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def is_held_out(key: str, parts: int, part: int) -> F.Column:
    """Whether a row belongs to the held-out part, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", is_held_out("doc_id", 3, 1))
    model = train(docs.filter(~F.col("held_out")))
    return predict(docs, model, keep=("doc_id", "held_out")).select("doc_id", "held_out", "lang_pred", "score")
