"""Connected groups of similar rows, found without listing all pairs of a group.

Rows that might be similar share a key.  A key can be shared by a third of all
rows, so its members are first compared with one of them only, then those left
over with one of theirs, a few times.  What is then connected needs no further
comparison; only members of a key that still lie in different groups are compared
with each other.  No link between two groups is
missed, and a key whose members are all alike costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.sinks.checkpoint import stored

#: Rows of a small table of numbers that may be sent to every executor (about 16 bytes each).
SMALL_ROWS = 1_000_000
#: Further members of a key with which the rest is compared before all remaining pairs are.
MORE_PIVOTS = 3
#: Bits of a key by which its members are counted: many more values than any corpus has keys.
COUNTED_BITS = 48


def sized_broadcast(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has few rows; else as it is, for a shuffled join.

    Only for stored tables of numbers: counting must not compute them again.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``a`` or ``b``.

    Edges are turned towards smaller ids in rounds (large star, small star)
    until each id points at its group's smallest; the number of rounds grows with the
    logarithm of a group's size.
    """
    def counted(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = stored(df.filter("a > b").distinct())
        return df, tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now, state = counted(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
        now, after = counted(small.union(least.select("a", "low")))
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def grouped(
    members: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    known: DataFrame | None = None,
    possible: Callable[[Column, Column], Column] = lambda a, b: F.lit(True),
) -> DataFrame:
    """``id`` and ``component`` for all ids that are linked with another.

    ``members`` has ``key`` and ``id``, both long, and ``info``, by whose smallest value the
    member is chosen with which the others are first compared.  ``similar`` keeps those pairs
    (``a``, ``b``) that are links.  ``known`` has links that need no comparison.
    ``possible`` tells from the ``info`` of two members whether their key may
    link them; each link must pass it under at least one key.
    """
    # Most keys belong to one member only: find the others by counting, before members are shuffled and stored.
    # Part of a key is enough for that.  Keys that share it only let a few more through.
    brief = F.col("key").bitwiseAND(F.lit((1 << COUNTED_BITS) - 1))
    often = members.groupBy(brief.alias("brief")).agg(F.count(F.lit(1)).alias("members")).filter("members > 1").select("brief")
    shared = stored(members.join(often, brief == F.col("brief")).drop("brief"))
    pivots = shared.groupBy("key").agg(F.min(F.struct("info", "id")).alias("pivot"))
    shared = stored(shared.join(pivots.select("key", F.col("pivot.id").alias("pivot"), F.col("pivot.info").alias("pivot_info")), "key"))

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    first = shared.filter((F.col("id") != F.col("pivot")) & possible(F.col("info"), F.col("pivot_info")))
    edges = similar(first.select(*ordered("id", "pivot")).distinct())
    edges = stored(edges if known is None else edges.union(known.select("a", "b")))
    groups = connected(edges)

    def apart(groups: DataFrame) -> tuple[DataFrame, int]:
        """Members of keys that hold several groups, with the largest, and how many pairs they could make."""
        placed = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        main = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all")).filter("all > main.n")
        main = stored(main.select("key", F.col("main.component").alias("main"), ((F.col("all") - F.col("main.n")) * F.col("all").cast("double")).alias("pairs")))
        return stored(placed.join(main.drop("pairs"), "key").filter("id != pivot")), main.agg(F.coalesce(F.sum("pairs"), F.lit(0.0))).first()[0]

    placed, pairs = apart(groups)
    for attempt in range(MORE_PIVOTS):
        if pairs <= placed.count():
            break
        # Members outside the largest group may form large groups too: compare them with one of their own.
        others = placed.filter("component != main")
        chosen = others.groupBy("key").agg(F.min_by(F.struct("id", "component", "info"), F.xxhash64("id", F.lit(attempt))).alias("next"))
        near = others.join(chosen, "key").filter((F.col("component") != F.col("next.component")) & possible(F.col("info"), F.col("next.info")))
        near = near.select("id", F.col("next.id").alias("next")).select(*ordered("id", "next"))
        edges = stored(edges.union(similar(near.distinct())))
        groups = connected(edges)
        placed, pairs = apart(groups)

    others = placed.filter("component != main").select(
        "key", F.col("id").alias("other"), F.col("component").alias("other_component"), F.col("info").alias("other_info"))
    across = placed.join(others, (placed["key"] == others["key"]) & (F.col("component") != F.col("other_component"))
                         & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("other"))) & possible(F.col("info"), F.col("other_info")))
    more = similar(across.select(*ordered("id", "other")).distinct())
    return connected(edges.union(more))
