"""Counting the tokens of texts of any length.

Short texts are encoded whole. A huge text is encoded in chunks that overlap, so
that memory depends on the chunk and not on the text. Two neighbouring chunks are
spliced where both start the same word: the encoder reads words from left to
right and merges nothing across them, so that from there on both have the same
tokens. Where an overlap holds no such place, it is widened until there is one or
the text ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import LongType
from tokenizers import Encoding, Tokenizer

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
# The end of a chunk can cut a word, a special token or an accented character. Words that
# start so many characters before it, or earlier, are the same however the text goes on.
EDGE_CHARS = 32
# Texts are encoded in batches of about so many characters.
BATCH_CHARS = 1 << 18


@cache
def word_encoder(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation or padding and on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def _word_starts(encoding: Encoding, at: int) -> dict[int, int]:
    """Where in the text each word starts, and how many tokens come before it."""
    words, spans = encoding.word_ids, encoding.offsets
    return {at + spans[k][0]: k for k in range(len(words)) if not k or words[k] != words[k - 1]}


def count_tokens(encoder: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of one text, encoded in overlapping chunks."""
    def encode(start: int, end: int) -> Encoding:
        return encoder.encode(text[start:end], add_special_tokens=False)

    counted, start, end = 0, 0, min(chunk + overlap, len(text))
    left = encode(start, end)
    skipped = 0                                   # tokens of the left chunk that are counted already
    while end < len(text):
        cut = end - overlap
        reach = min(cut + chunk + overlap, len(text))
        right = encode(cut, reach)
        ours, theirs = _word_starts(left, start), _word_starts(right, cut)
        common = [p for p in ours.keys() & theirs.keys() if p <= end - EDGE_CHARS and ours[p] >= skipped]
        if common:
            splice = min(common)
            counted += ours[splice] - skipped
            left, start, end, skipped = right, cut, reach, theirs[splice]
        else:
            end, overlap = min(end + overlap, len(text)), 2 * overlap
            left = encode(start, end)
    return counted + len(left) - skipped


def token_counts(text: Column | str, tokenizer: str) -> Column:
    """The number of tokens of each text; null and empty texts have none.

    ``tokenizer`` is the path of a JSON tokenizer file that every executor can read,
    of a model that splits texts into words first. Strings of special tokens in a
    text count as these tokens; none are added at the ends.
    """
    @F.arrow_udf(LongType())
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            counts, waiting, chars = [0] * len(batch), [], 0

            def encode_waiting() -> None:
                texts = [text for _, text in waiting]
                for (k, _), found in zip(waiting, encoder.encode_batch_fast(texts, add_special_tokens=False)):
                    counts[k] = len(found)
                waiting.clear()

            for k, value in enumerate(batch):
                text = value.as_py() or ""
                if len(text) > CHUNK_CHARS + OVERLAP_CHARS:
                    counts[k] = count_tokens(encoder, text)
                elif text:
                    waiting.append((k, text))
                    chars += len(text)
                    if chars > BATCH_CHARS:
                        encode_waiting()
                        chars = 0
            encode_waiting()
            yield pa.array(counts, pa.int64())

    return counted(text)
