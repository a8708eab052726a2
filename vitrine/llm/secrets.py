"""Finding credentials in texts and blanking them out.

One Aho-Corasick pass over a text finds the keywords that every credential of a
known form starts with. A regular expression is then tried only where a keyword
begins, and tokens that carry a checksum must have the right one. Long runs of
hexadecimal digits have no keyword and are searched for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """The CRC-32 of a token's body, as six digits to the base 62."""
    rest, digits = zlib.crc32(body.encode()), ""
    while rest:
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits.rjust(6, "0")


def has_checksum(token: str) -> bool:
    """Whether a token ends with the checksum of what stands between it and the prefix."""
    return checksum(token[token.index("_") + 1:-6]) == token[-6:]


class Kind(NamedTuple):
    """One form of credential: what it starts with, its pattern, and a test of the match."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


# In the order in which spans with the same start are listed.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), lambda m: len(m[2]) >= 6),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", (), re.compile(r"[0-9a-f]{24,}"), lambda m: True),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         re.compile(r"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: has_checksum(m[0])),
    Kind("npm", ("npm_",), re.compile(r"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: has_checksum(m[0])),
)

_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                    StructField("end", LongType())])


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for order, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (order, len(word)))
    found.make_automaton()
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All credentials of a text as (kind, start, end) in code points, by start, then kind.

    Matches of one kind are leftmost and do not overlap; a match that fails its
    test is dropped, but the search goes on behind it.
    """
    # This capital letter alone has a longer lower-case form, which would shift what follows.
    folded = text.replace("İ", "i").lower()
    hits = sorted((end - length + 1, order) for end, (order, length) in _keywords().iter(folded))
    spans, searched = [], [0] * len(KINDS)
    for start, order in hits:
        if start >= searched[order] and (m := KINDS[order].pattern.match(text, start)):
            searched[order] = m.end()
            if KINDS[order].valid(m):
                spans.append((start, order, m.end()))
    for order, kind in enumerate(KINDS):
        if not kind.keywords:
            spans += [(m.start(), order, m.end()) for m in kind.pattern.finditer(text) if kind.valid(m)]
    return [(KINDS[order].name, start, end) for start, order, end in sorted(spans)]


def blank_out(text: str, placeholder: str) -> str:
    """The text with every stretch covered by credentials replaced by one placeholder."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], placeholder]
        done = max(done, end)
    return "".join(parts) + text[done:]


@F.arrow_udf(ArrayType(_SPAN))
def find_secrets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Credentials of each text as an array of (kind, start, end); none in a null text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in texts:
        yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "")]
                        for t in batch], kind)


def redact_secrets(docs: DataFrame, text_column: str = "text", placeholder: str = "[REDACTED]") -> DataFrame:
    """All rows and columns of ``docs`` with credentials in the text replaced.

    Null texts stay null, texts without credentials stay as they are, and an
    empty table gives an empty result.
    """
    @F.arrow_udf(StringType())
    def redacted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([None if (text := t.as_py()) is None else blank_out(text, placeholder)
                            for t in batch], pa.string())

    return docs.withColumn(text_column, redacted(F.col(f"`{text_column}`")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
