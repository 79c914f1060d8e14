"""Byte-level BPE encoding and decoding in linear time.

Bytes are read as Latin-1, so an Aho-Corasick automaton over the vocabulary
finds the longest token at every position of a piece in one pass.  The encoder
walks from longest match to longest match and steps back where two adjacent
tokens could not both come out of BPE.  Whether they could depends on the two
tokens alone, so the answers are remembered; a sequence whose neighbours are
all compatible is exactly what merging by rank would give.

Nulls count as empty text, which has no tokens.  Any text survives encoding and
decoding byte for byte; repeated rows and extra columns pass through.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.tables import read_table

#: Cuts a text into the pieces that are merged on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED_PIECES = 100_000
REMEMBERED_PAIRS = 300_000
#: Texts whose tokens a task holds at a time.
ROWS = 1000


class BytePairEncoder:
    """Encodes pieces of text by the ranks of a vocabulary of byte strings."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.halves: dict[int, tuple[int, int]] = {}
        self.shorter: dict[int, int | None] = {}
        self.compatible: dict[int, bool] = {}

    def split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``; a single byte is its own half."""
        if token not in self.halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                merges = [self.ranks.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:])]
                at = merges.index(min(merges))
                parts[at : at + 2] = [merges[at]]
            self.halves[token] = (parts[0], parts[-1])
        return self.halves[token]

    def prefix(self, token: int) -> int | None:
        """The longest shorter token that ``token`` starts with."""
        if token not in self.shorter:
            whole = self.tokens[token]
            cuts = (self.ranks.get(whole[:n]) for n in range(len(whole) - 1, 0, -1))
            self.shorter[token] = next((x for x in cuts if x is not None), None)
        return self.shorter[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        Undo the merges of both sides, latest first.  If at some moment the two
        parts at the border could merge before the merge undone last, BPE
        would have joined them across the border.
        """
        if len(self.compatible) >= REMEMBERED_PAIRS:
            self.compatible.clear()
        known = self.compatible[left << 32 | right] = self._fits(left, right)
        return known

    def _fits(self, left: int, right: int) -> bool:
        # A merge on the left side happens before an equal one on the right.
        left_until = right_until = float("inf")
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right])
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            can_left, can_right = len(self.tokens[left]) > 1, len(self.tokens[right]) > 1
            if not can_left and not can_right:
                return True
            if can_left and (not can_right or left > right):
                left_until = right_until = left
                left = self.split(left)[1]
            else:
                left_until, right_until = right + 1, right
                right = self.split(right)[0]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        # Later matches from the same start are longer and replace the earlier ones.
        longest = {end - before: rank for end, (before, rank) in self.automaton.iter(piece.decode("latin-1"))}
        lengths, compatible = self.lengths, self.compatible
        out: list[int] = []
        dead: set[int] = set()
        at, size, last = 0, len(piece), None
        token = longest[0]
        while at < size:
            while token is not None:
                end = at + lengths[token]
                if end not in dead:
                    if last is None:
                        break
                    fits = compatible.get(last << 32 | token)
                    if fits or fits is None and self.fits(last, token):
                        break
                token = self.prefix(token)
            if token is None:  # no way on from here: shorten the token before
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
                last = out[-1] if out else None
            else:
                out.append(token)
                at, last = end, token
                token = longest.get(at)
        return out


class PackedPieces(dict):
    """Packed token ids by piece; keeps what was used since the last turnover."""

    def __init__(self, encoder: BytePairEncoder) -> None:
        super().__init__()
        self.encoder, self.older = encoder, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        packed = self.older.get(piece)
        if packed is None:
            packed = np.array(self.encoder.encode(piece.encode()), "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = packed
        return packed


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@functools.lru_cache(maxsize=1)
def _encoder(content: bytes) -> BytePairEncoder:
    return BytePairEncoder(parse_ranks(content))


@functools.lru_cache(maxsize=1)
def _packed(content: bytes) -> PackedPieces:
    return PackedPieces(_encoder(content))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file of a tokenizer folder, by default the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(df: DataFrame, vocabulary: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",), check: bool = False) -> DataFrame:
    """Columns ``keep`` and ``token_ids``: little-endian unsigned 32-bit ids in one binary value.

    With ``check`` also ``decoded``: the bytes that the ids stand for, from the same tasks, so each loads the vocabulary once.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    rows = df.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    names = ["token_ids", "decoded"][: 1 + check]
    schema = df.select(*keep, *(F.lit(b"").alias(name) for name in names)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, packed, token = regex.compile(PIECES), _packed(shared.value), _encoder(shared.value).tokens.__getitem__
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                ids = [b"".join(map(packed.__getitem__, pieces.findall(x.as_py()))) for x in part.column(len(keep))]
                found = [ids, (b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in ids)][: len(names)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(x, pa.binary()) for x in found)], [*keep, *names])

    return rows.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: bytes, keep: tuple[str, ...] = ("doc_id", "token_ids")) -> DataFrame:
    """Columns ``keep`` and ``decoded``: the UTF-8 bytes that ``token_ids`` stand for."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    rows = df.select(*keep, F.col("token_ids").alias("_ids"))
    schema = rows.drop("_ids").withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _encoder(shared.value).tokens.__getitem__
        for batch in batches:
            ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in batch.column("_ids"))
            decoded = [b"".join(map(token, x)) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(decoded, pa.binary())], [*keep, "decoded"])

    return rows.mapInArrow(run, schema)


def _figures() -> list[Column]:
    """The number of tokens, and digests of their ids and of the text decoded from them."""
    return [
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def tokenized(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document its token count, and digests of its ids and of the text decoded from them."""
    return encode(docs, vocabulary, check=True).select("doc_id", *_figures())


def token_blocks(rows: DataFrame, vocabulary: bytes, block: tuple[str, ...] = ("source", "shard", "slot"), order: str = "place") -> DataFrame:
    """One row per block: its columns, ``doc_ids``, ``token_ids``, and their count and digests.

    The texts of a block are encoded one by one and joined in order.  A block must be small enough for one row.
    """
    encoded = encode(rows, vocabulary, keep=("doc_id", order, *block), check=True)
    parts = F.sort_array(F.collect_list(F.struct(order, "doc_id", "token_ids", "decoded"))).alias("parts")
    joined = {name: F.expr(f"aggregate(parts, X'', (all, part) -> concat(all, part.{name}))") for name in ("token_ids", "decoded")}
    blocks = encoded.groupBy(*block).agg(parts).withColumns(joined)
    return blocks.select(*block, F.col("parts.doc_id").alias("doc_ids"), "token_ids", *_figures())


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of a table folder."""
    return tokenized(read_table(spark, folder, "documents"), read_vocabulary())
