"""Packing tokenised documents into as few training sequences as possible.

Documents are cut only if they are longer than a sequence. A sequence is filled
by exact complements: for what is missing, an index of single, pair and triple
length sums names pieces that fill it to the last token, as long as there are
any left; only then does the largest piece that fits go in.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from vitrine.sinks.intermediate import stored

SEQUENCE_TOKENS = 1024
# Pieces are packed in random blocks of about this size. Only the last few sequences
# of a block can have room left, so that larger blocks would save next to nothing.
BLOCK_PIECES = 50_000


# How byte-level vocabularies of this family split a text before merging bytes.
WORD_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Unicode white space; Python's \s alone would match four control characters as well.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{100000,}")


@cache
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level encoder of a rank file: a base-64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of one text.

    Hundreds of thousands of white-space characters in a row are too many for the
    encoder's pattern. Such a run is a piece of its own, but for the last character if
    more text follows; the text before it and after it is encoded by itself.
    """
    parts, start = [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoder.encode_to_numpy(text[start:run.start()]),
                  np.array(encoder._encode_single_piece(text[run.start():end]), np.uint32)]
        start = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[start:])]) if parts else encoder.encode_to_numpy(text)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, text_column: str = "text",
                 limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and cut those longer than ``limit``.

    ``tokenizer`` is the path of a byte-level rank file that every executor can
    read; ``end_id`` closes each document. Returns the other columns of
    ``docs`` with one row per piece: ``piece`` from 0, ``start`` (ids of the
    document before it), ``length`` and ``ids`` (unsigned 32-bit, little endian).
    All pieces but the first of a cut document have ``limit`` ids. A null or
    empty text is a piece that holds only the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(ArrayType(StructType([StructField("start", LongType()), StructField("ids", BinaryType())])))
    def pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_encoder(tokenizer)
        for batch in texts:
            out = []
            for text in batch:
                ids = np.array(encode_text(encoder, text.as_py() or ""), "<u4").tobytes() + end
                first = (len(ids) // 4 - 1) % limit + 1
                cuts = [0, *range(first, len(ids) // 4 + 1, limit)]
                out.append([{"start": a, "ids": ids[4 * a:4 * b]} for a, b in zip(cuts, cuts[1:])])
            yield pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())])))

    kept = [c for c in docs.columns if c not in (text_column, "piece", "start", "length", "ids")]
    cut = docs.select(*[F.col(f"`{c}`") for c in kept],
                      F.posexplode(pieces(F.col(f"`{text_column}`"))).alias("piece", "cut"))
    return cut.select(*[F.col(f"`{c}`") for c in kept], "piece", "cut.start",
                      (F.octet_length("cut.ids") / 4).cast("long").alias("length"), "cut.ids")


class _Lengths:
    """How many pieces of each length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: np.ndarray):
        self.left = counts
        self.indexed = None

    def pair(self, gap: int) -> tuple[int, ...]:
        """Two lengths that fill the gap, the larger as large as possible."""
        large = np.arange(gap - 1, (gap - 1) // 2, -1)
        ok = (self.left[large] > 0) & (self.left[gap - large] > (large * 2 == gap))
        return (int(large[k := int(ok.argmax())]), gap - int(large[k])) if ok.any() else ()

    def triple(self, gap: int) -> tuple[int, ...]:
        """Three lengths that fill the gap."""
        here = self.left > 0
        if self.indexed is None or (self.indexed[0] != here).any():
            self.indexed = here, np.rint(np.convolve(here.astype(np.float32), here)) > 0
        large = np.arange(gap - 2, 0, -1)
        for a in large[here[large] & self.indexed[1][gap - large]]:
            self.left[a] -= 1
            rest = self.pair(gap - int(a))
            self.left[a] += 1
            if rest:
                return (int(a), *rest)
        return ()

    def fill(self, gap: int) -> tuple[int, ...]:
        """Up to three pieces that fill the gap exactly, or the largest one that fits, or none."""
        if self.left[gap] > 0:
            return (gap,)
        found = (self.pair(gap) if gap > 1 else ()) or (self.triple(gap) if gap > 2 else ())
        fits = np.flatnonzero(self.left[:gap])
        return found or ((int(fits[-1]),) if len(fits) else ())


def packing_plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used; ``counts[n]`` pieces have length n.

    The longest pieces come first. A combination is repeated while all its
    lengths last, so that the work depends on the number of lengths, not of pieces.
    """
    limit = len(counts) - 1
    lengths, plan = _Lengths(counts.copy()), []
    for longest in range(limit, 0, -1):
        while lengths.left[longest] > 0:
            used, gap = [longest], limit - longest
            lengths.left[longest] -= 1
            while gap and (more := lengths.fill(gap)):
                used += more
                gap -= sum(more)
                np.subtract.at(lengths.left, list(more), 1)
            again = min(int(lengths.left[n]) // k for n, k in Counter(used).items())
            for n in used:
                lengths.left[n] -= again
            plan.append((used, again + 1))
    return plan


def pack_block(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    order = np.argsort(lengths, kind="stable")
    next_of = np.searchsorted(lengths[order], np.arange(limit + 2))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for used, times in packing_plan(np.bincount(lengths, minlength=limit + 1)):
        at = 0
        for n in used:
            rows = order[next_of[n]:next_of[n] + times]
            sequence[rows], offset[rows] = np.arange(made, made + times), at
            next_of[n] += times
            at += n
        made += times
    return sequence, offset


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces with a ``length`` from 1 to ``limit`` into sequences of at most ``limit``.

    Returns all rows and columns of ``pieces`` with ``sequence_id`` and
    ``offset``, gapless from 0 in each sequence; columns of these names are
    replaced. Only row numbers and lengths go through the packing itself. An
    empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset", "packed_row")
    rows = stored(pieces.withColumn("packed_row", F.monotonically_increasing_id()), "pieces")
    blocks = max(1, -(-rows.count() // BLOCK_PIECES))

    def packed(block: pa.Table) -> pa.Table:
        sequence, offset = pack_block(block["length"].to_numpy(), limit)
        return pa.table({"packed_row": block["packed_row"], "offset": offset,
                         "sequence_id": sequence * blocks + block["block"][0].as_py()})

    placed = (rows.select("packed_row", "length", F.pmod(F.xxhash64("packed_row"), F.lit(blocks)).alias("block"))
              .groupBy("block").applyInArrow(packed, "packed_row long, offset long, sequence_id long"))
    return rows.join(placed, "packed_row").drop("packed_row")
