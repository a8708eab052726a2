"""Importance resampling against a plain version. The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from vitrine.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, score string, rank int, n int, m int"


def _texts(seed: int, count: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["Apple", "pear", "é", "ÉÉ", "x1", "a_b", "don't", "İ", "数据", "w" * 100] + [f"word{k}" for k in range(60)]
    texts = [" ".join(draw.choices(words[:draw.randint(5, 70)], k=draw.randint(0, 60))) for _ in range(count)]
    return [None, "", " \n", "one", *texts, texts[0], texts[0]]


def _plain(rows, target, max_words, min_words, percent):
    def buckets(text):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % importance.BUCKETS
                            for n in range(1, max_words + 1) for k in range(len(words) - n + 1)]

    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(buckets(text)[1])
    for text in target:
        t.update(buckets(text)[1])
    size, out = importance.BUCKETS, []
    for doc_id, text in rows:
        words, found = buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{importance.SEED}:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))),
                    None, words >= min_words])
    eligible = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("max_words,percent", [(1, 10), (2, 60)])
def test_resampling_matches_a_plain_version(spark, max_words, percent):
    rows, target = list(enumerate(_texts(1, 300))), _texts(2, 40)[:30]
    docs = spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], COLUMNS).repartition(3)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs, goal, max_words=max_words, percent=percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == _plain(rows, target, max_words, importance.MIN_WORDS, percent)


def test_documents_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "word " * 30, "x", 1, 2, 3)] * 20, COLUMNS)
    found = importance.resample(docs, docs.limit(0)).collect()
    assert len(found) == 20 and all(r["rank"] is None and r.n_features == 30 for r in found)
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_ties_go_to_the_smaller_id(spark):
    rows = spark.createDataFrame([(k, k % 3 if k < 90 else None) for k in range(100)], "doc_id long, score long")
    ranked = importance.rank_highest(rows, 40).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [r.doc_id for r in ranked] == [*range(2, 90, 3), *range(1, 31, 3)]
