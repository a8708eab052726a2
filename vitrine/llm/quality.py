"""Quality rules for documents and for the hosts that they come from.

Each document is measured and held against fixed rules. A host is judged by the
share of its documents that fail them, drawn towards the rate that is usual over
all hosts by a beta prior fitted to the data, so that a few bad documents do not
condemn a small host. A document is kept if it passes and its host does too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.functions.dimensions import bounded_broadcast
from vitrine.llm.words import TextSlice, text_slices, windows
from vitrine.sinks.intermediate import stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A host is turned down if its shrunk failure rate is above this.
MAX_HOST_FAILURES = 0.5
# The prior weighs at least as much as so many documents, however much hosts differ.
MIN_PRIOR_DOCUMENTS = 5.0
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _distinct_per_text(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different values each text has."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=texts)


def _repeated_words(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words found at least twice in it."""
    found, bounds = windows(hashes, first, width)
    texts = len(first) - 1
    if not len(found):
        return np.zeros(texts, np.int64)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    order = np.lexsort((found, owner))
    same = (found[order][1:] == found[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.zeros(len(found), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    starts = at - bounds[owner[at]] + first[owner[at]]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return np.diff(sums[first])


def measure_slice(texts: TextSlice) -> dict[str, np.ndarray]:
    """All measures of the texts of one slice."""
    n = len(texts)
    starts, ends, first = texts.words()
    hashed = texts.hasher()
    in_words = np.zeros(len(texts.data) + 1, np.int8)
    in_words[starts] += 1
    in_words[ends] -= 1
    in_words = np.cumsum(in_words[:-1], dtype=np.int8).view(bool)
    in_words &= (texts.data & 0xC0) != 0x80                     # one byte per code point
    line_starts, line_ends, first_line = texts.ranges(texts.data != 0x0A)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    owner = np.repeat(np.arange(n), np.diff(first_line))[has_word]
    lines = hashed(line_starts[has_word], line_ends[has_word])
    return {
        "n_words": np.diff(first),
        "word_chars": texts.per_text(in_words),
        "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(owner, minlength=n) - _distinct_per_text(lines, owner, n),
        "n_repeat_words": _repeated_words(hashed(starts, ends), first, REPEAT_WINDOW),
    }


@F.arrow_udf(StructType([StructField(m, LongType()) for m in _MEASURES]))
def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Measures of each text; a null text has no words."""
    for batch in batches:
        parts = [measure_slice(s) for s in text_slices(batch)]
        yield pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[m] for p in parts] or [np.zeros(0)]).astype(np.int64))
             for m in _MEASURES], list(_MEASURES))


def fails_rules(measures: Column) -> Column:
    """Too few words, or too many of them inside repeated passages."""
    words = measures["n_words"]
    return (words < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * words)


def host_verdicts(hosts: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Judge hosts by their failures, given ``host``, ``n`` and ``failed``.

    The prior beta(a, b) has the mean and variance of the failure rates over all
    hosts (moments; the variance is that beyond what chance explains). Adds
    ``failure_rate`` = (failed + a) / (n + a + b) and ``host_failed``. With one
    host, or equal rates, the prior weighs as much as a host of mean size.
    """
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.sum("failed").alias("bad"), F.sum("n").alias("all"), F.avg("n").alias("mean_n"),
                      F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("per_n"))
    mean = (F.col("bad") + 0.5) / (F.col("all") + 1)
    chance = mean * (1 - mean)
    beyond = F.greatest(F.col("spread") - chance * F.col("per_n"), F.lit(0.0))
    strength = F.when(beyond > 0, chance / beyond - 1)
    strength = F.greatest(F.least(F.coalesce(strength, "mean_n"), "mean_n"), F.lit(MIN_PRIOR_DOCUMENTS))
    prior = prior.select(mean.alias("mean"), strength.alias("strength"))
    mean, strength = prior.first()
    if mean is None:
        mean = strength = 0.0
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", rate > max_failures)


def judge_documents(docs: DataFrame, host: str = "source", text_column: str = "text",
                    max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Measure every document and join the verdict on its host back to it.

    Returns all rows with ``row`` (a struct of the columns of ``docs``, so that no
    name can clash), the measures, ``base_failed``, ``host_failed`` and ``kept``.
    A null text has no words and fails. Documents without a host form one host.
    An empty table gives an empty result.
    """
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         F.col(host).alias("host"), text_measures(F.col(text_column)).alias("m"))
    judged = judged.withColumn("base_failed", fails_rules(F.col("m")))
    hosts = stored(judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum(F.col("base_failed").cast("long")).alias("failed")),
                   "host-failures")
    failed = (host_verdicts(hosts, max_host_failures).where("host_failed")
              .select(F.col("host").alias("failed_host"), "host_failed"))
    found = judged.join(bounded_broadcast(failed), F.col("host").eqNullSafe(F.col("failed_host")), "left")
    host_failed = F.coalesce("host_failed", F.lit(False))
    return found.select("row", "m.*", "base_failed", host_failed.alias("host_failed"),
                        (~F.col("base_failed") & ~host_failed).alias("kept"))
