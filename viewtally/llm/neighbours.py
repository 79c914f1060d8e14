"""Embeddings that nearly coincide, found exactly by comparing balls of vectors instead of vectors.

Unit vectors with a high cosine lie at a small distance.  The top of a cover tree, a bounded number of
centres, deals the vectors of each key into cells.  A vector visits each cell whose ball it
may reach; no other cell can hold a link.  Visitors and residents meet in tiles of bounded size.  In a
tile both form trees of balls with halving radii, walked together: two balls too far apart are
dropped whole, two that are close enough are linked whole, and the rest is compared by smaller balls.

Vectors are compared only under equal keys and with equally many components.  A null key
and a vector that is null, zero or has a null or non-finite component link with
nothing.  Exact copies are compared once and all counted.  Extra columns are left out.  Every link counts, so work grows with
the square of a key's vectors where they lie too evenly for balls to tell apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.links import connected
from viewtally.sinks.checkpoint import materialize
from viewtally.sources.tables import read_table

MOST_CENTRES = 1024
#: Vectors of a cell, and visitors, that one task compares at a time.
TILE = 4096
#: Two balls with at most so many pairs are compared vector by vector.
FEW_PAIRS = 1 << 18
#: Distances from rounded cosines are off by less than this.
MARGIN = 1e-6


def unit_vectors(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """One row of length 1 for each list of ``size`` numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


@dataclass
class Ball:
    """Vectors of a tree that lie within ``radius`` of one of them; ``scale`` halves with each level."""

    members: np.ndarray
    centre: int
    radius: float
    scale: float


class CoverTree:
    """Balls of halving radii over unit vectors, divided when they are asked for."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        everything = np.arange(len(vectors))
        self.root = Ball(everything, 0, float(distances(vectors, vectors[:1]).max()), 2.0)
        self.known: dict[tuple[int, float], list[Ball]] = {}

    def parts(self, ball: Ball) -> list[Ball]:
        """The next level of a ball: centres further apart than its radius, each with what it covers first."""
        key = (ball.centre, ball.scale)
        if key not in self.known:
            scale, left, found = ball.scale / 2, ball.members, []
            while scale > 2 * max(ball.radius, MARGIN):
                scale /= 2
            while len(left):
                apart = distances(self.vectors[left[:256]], self.vectors[left])
                free = np.ones(len(left), bool)
                for i, row in enumerate(apart):
                    if free[i]:
                        near = free & (row <= scale)
                        near[i] = True
                        free &= ~near
                        found.append(Ball(left[near], left[i], float(row[near].max()), scale))
                left = left[free]
            self.known[key] = found
        return self.known[key]


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """A matrix that tells which unit vectors of ``a`` and ``b`` have at least this cosine."""
    close = np.zeros((len(a), len(b)), bool)
    reach = math.sqrt(max(2 - 2 * cosine, 0))
    left, right = CoverTree(a), CoverTree(b)
    todo = [(left.root, right.root)]
    while todo:
        x, y = todo.pop()
        if len(x.members) * len(y.members) <= FEW_PAIRS or x.radius + y.radius < MARGIN:
            cosines = a[x.members] @ b[y.members].T
            found = cosines >= cosine
            # The order of a product's sums varies; settle the closest calls alike for both sides.
            i, j = np.nonzero(np.abs(cosines - cosine) < 1e-12)
            found[i, j] = np.einsum("ij,ij->i", a[x.members[i]], b[y.members[j]]) >= cosine
            close[np.ix_(x.members, y.members)] = found
            continue
        xs, ys = left.parts(x), right.parts(y)
        apart = distances(a[[p.centre for p in xs]], b[[p.centre for p in ys]])
        radii = np.add.outer([p.radius for p in xs], [p.radius for p in ys])
        linked = apart + radii < reach - MARGIN
        for i, j in zip(*np.nonzero(linked)):
            close[np.ix_(xs[i].members, ys[j].members)] = True
        todo += [(xs[i], ys[j]) for i, j in zip(*np.nonzero(~linked & (apart - radii <= reach + MARGIN)))]
    return close


def groups_of(close: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a matrix of links."""
    rows_left = close.any(axis=1)
    while rows_left.any():
        new = rows = np.flatnonzero(rows_left)[:1]
        columns = np.zeros(close.shape[1], bool)
        while len(new):
            rows_left[new] = False
            more = close[new].any(axis=0) & ~columns
            columns |= more
            new = np.flatnonzero(close[:, more].any(axis=1) & rows_left)
            rows = np.append(rows, new)
        yield rows, np.flatnonzero(columns)


def _meet(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        here = table.column("visits").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        if here.all() or not here.any():
            return pa.table({"id": ids[:0], "links": copies[:0], "low": ids[:0]})
        vectors = unit_vectors(table.column("vector"), table.column("size")[0].as_py())
        guests, residents = np.flatnonzero(here), np.flatnonzero(~here)
        close = close_pairs(vectors[guests], vectors[residents], cosine)
        low, links = ids.copy(), np.zeros(len(ids), np.int64)
        for cut in range(0, len(guests), 256):
            links[guests[cut : cut + 256]] = close[cut : cut + 256] @ copies[residents]
        for rows, columns in groups_of(close):
            both = np.append(guests[rows], residents[columns])
            low[both] = ids[both].min()
        keep = (links > 0) | (low < ids)
        return pa.table({"id": ids[keep], "links": links[keep], "low": low[keep]})

    return run


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.98, id: str = "vec_id", vector: str = "embedding", key: str = "label", tile: int = TILE
) -> DataFrame:
    """Per row ``id``, its number of links and the smallest id that it reaches over links.

    Two rows link when they have the same key and at least this cosine.
    """
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.when(usable, F.col(key)).alias("key"), numbers.alias("vector"))
    distinct = rows.filter("key IS NOT NULL").groupBy("key", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = materialize(distinct.withColumn("size", F.size("vector")))

    largest = distinct.groupBy("key").count().agg(F.max("count")).first()[0] or 0
    chosen = distinct.orderBy(F.xxhash64("id"), "id").limit(min(MOST_CENTRES, -(-largest // tile)))
    centres: dict[int, np.ndarray] = {}
    for size, group in chosen.groupBy("size").agg(F.collect_list("vector")).collect():
        centres[size] = unit_vectors(pa.array(group), size)
    reach = math.sqrt(max(2 - 2 * cosine, 0)) + MARGIN

    def cells(radii: dict[tuple[int, int], float] | None):
        """For each vector its cell, its distance to the centre, and the cells that it may reach."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch.column("size").to_numpy()
                home, away, visits = np.zeros(len(sizes), np.int32), np.zeros(len(sizes)), [[0]] * len(sizes)
                for size in set(sizes.tolist()) & centres.keys():
                    at, middle = np.flatnonzero(sizes == size), centres[size]
                    apart = distances(unit_vectors(batch.column("vector").take(pa.array(at)), size), middle)
                    own = apart.argmin(axis=1)
                    home[at], away[at] = own, apart.min(axis=1)
                    # A resident of another cell lies beyond the plane halfway between the two centres.
                    between = np.maximum(distances(middle, middle)[own], MARGIN)
                    maybe = apart**2 - apart.min(axis=1, keepdims=True) ** 2 <= 2 * between * reach + MARGIN
                    if radii is not None:
                        maybe &= apart <= np.array([radii.get((size, c), -9.0) for c in range(len(middle))]) + reach + MARGIN
                    for i, row in zip(at, maybe):
                        visits[i] = np.flatnonzero(row).tolist()
                found = [pa.array(home), pa.array(away), pa.array(visits, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "home", "away", "cells"])

        return run

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema.fields)
    schema = f"{fields}, home int, away double, cells array<int>"
    placed = distinct.mapInArrow(cells(None), schema).select("key", "size", "home", "away", F.explode("cells").alias("cell"))
    own = F.col("home") == F.col("cell")
    dealt = materialize(placed.groupBy("key", "size", "cell").agg(
        F.ceil(F.count_if(own) / tile).cast("int").alias("residents"), F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("guests"),
        F.max(F.when(own, F.col("away"))).alias("radius")).filter("residents > 0"))
    radii = {(r.size, r.cell): r.radius for r in dealt.groupBy("size", "cell").agg(F.max("radius").alias("radius")).collect()}

    # Each tile gets one part of a cell's residents and one part of its visitors, residents among them.
    placed = distinct.mapInArrow(cells(radii), schema)
    roles = F.concat(F.transform("cells", lambda c: F.struct(c.alias("cell"), F.lit(True).alias("visits"))), F.array(F.struct(F.col("home").alias("cell"), F.lit(False).alias("visits"))))
    placed = placed.select("key", "size", "id", "copies", "vector", F.inline(roles)).join(dealt.drop("radius"), ["key", "size", "cell"])
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.when(F.col("visits"), F.col("guests")).otherwise(F.col("residents"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("visits"), F.col("residents")).otherwise(F.col("guests")) - 1))
    placed = placed.select("*", part.alias("part"), others.alias("other"))
    tiles = placed.groupBy("key", "size", "cell", F.when(F.col("visits"), F.col("part")).otherwise(F.col("other")), F.when(F.col("visits"), F.col("other")).otherwise(F.col("part")))
    found = materialize(tiles.applyInArrow(_meet(cosine), "id long, links long, low long"))

    groups = connected(found.filter("low < id").select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg((F.sum("links") - 1).alias("n_links")).join(groups, "id", "left")
    links = distinct.select("key", "vector", "id").join(links, "id").select("key", "vector", "n_links", F.coalesce("component", "id").alias("component_id"))
    return rows.join(links, ["key", "vector"], "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and whether it is the one to keep, for each embedding of a table folder."""
    return near_duplicates(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
