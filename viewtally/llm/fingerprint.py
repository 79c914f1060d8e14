"""Document fingerprints: one-permutation MinHash with optimal densification.

A text's five-word shingles are hashed once.  The hash range is cut into 128
bins, and each bin keeps its smallest hash.  An empty bin borrows from a bin
that hashing its number and an attempt picks, so two similar texts borrow
alike.  A fingerprint stores the lowest eight bits of every bin, two hexadecimal
digits each.  Equal bins estimate the Jaccard similarity, less the share
that agrees by chance in eight bits.

Only column functions are used.  Words are compared in lower case.  A text with
fewer than five words has one shingle, all its words.  Null and blank texts have
the empty fingerprint, which is like itself (1) and unlike any other (0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
STORED_BITS = 8
#: Bins tried by hashing before an empty one takes the best-ranked full bin.
ATTEMPTS = 8

_BIN_SHIFT = 63 - (BINS - 1).bit_length()
_SPACE = " \t\n\x0b\f\r"


def shingle_hashes(text: Column) -> Column:
    """Sorted 63-bit hashes of a text's shingles."""
    words = F.split(F.trim(F.lower(text), F.lit(_SPACE)), r"[ \t\n\x0B\f\r]+")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingle(i: Column, all_hashes: Column) -> Column:
        return F.xxhash64(*(F.get(all_hashes, i + k) for k in range(SHINGLE_WORDS))).bitwiseAND((1 << 63) - 1)

    # The hashes are bound to a variable, so that they are computed once per text.
    return let(hashes, lambda h: F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))), lambda i: shingle(i, h))))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def bin_of(x: Column) -> Column:
    return F.shiftright(x, _BIN_SHIFT).cast("int")


def smallest_by_bin(hashes: Column) -> Column:
    """The first hash of every bin that has one, from sorted hashes."""
    return F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(hashes, i - 1))))


def spread(found: Column) -> Column:
    """One entry per bin, null where the bin is empty, from the smallest hashes in order."""
    none = F.lit(None).cast("long")
    gaps = F.transform(found, lambda x, i: F.concat(
        F.array_repeat(none, bin_of(x) - F.when(i == 0, F.lit(-1)).otherwise(bin_of(F.get(found, i - 1))) - 1), F.array(x)))
    end = F.array_repeat(none, F.lit(BINS - 1) - bin_of(F.element_at(found, -1)))
    return F.concat(F.flatten(gaps), end)


def densified(bins: Column, found: Column) -> Column:
    """Every empty bin filled with the hash of a full one."""

    def pick(i: Column, attempt: int) -> Column:
        return F.get(bins, F.pmod(F.hash(i, F.lit(attempt)), F.lit(BINS)))

    def ranked(i: Column) -> Column:
        return F.array_min(F.transform(found, lambda x: F.struct(F.hash(i, bin_of(x)).alias("rank"), x.alias("x"))))["x"]

    return F.transform(bins, lambda x, i: F.coalesce(x, *(pick(i, k) for k in range(ATTEMPTS)), ranked(i)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, ``''`` if it has no words."""
    stored = let(let(shingle_hashes(text), smallest_by_bin), lambda found: let(spread(found), lambda bins: densified(bins, found)))
    digits = F.transform(stored, lambda x: F.substring(F.hex(x.bitwiseAND(0xFF).bitwiseOR(0x100)), 2, 2))
    blank = F.trim(F.coalesce(text, F.lit("")), F.lit(_SPACE)) == ""
    return F.when(blank, F.lit("")).otherwise(F.lower(F.array_join(digits, "")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    at = F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2))
    equal = F.size(F.filter(at, lambda i: F.substring(a, i, F.lit(2)) == F.substring(b, i, F.lit(2))))
    chance = 1 / (1 << STORED_BITS)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance)))
