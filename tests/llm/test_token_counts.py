"""Token counts against the tokenizer itself. The texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from vitrine.llm import token_counts

PARTS = ["a", "b", "'s", "'re", "we'll", " ", "  ", "\n", "é", "é", "́", "<|endoftext|>", "<|start", "|>",
         "12", "数据", "，", "!?", "word", "İ", "각", "'", "long" * 20]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_spliced_chunks_count_like_whole_texts(tokenizer):
    encoder, draw = Tokenizer.from_file(tokenizer), random.Random(2)
    for _ in range(800):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 400)))
        if draw.random() < 0.2:                          # a word that is longer than any overlap
            text = "".join(draw.choices("ab数", k=draw.randint(100, 900))) + text
        expected = len(encoder.encode(text, add_special_tokens=False))
        found = token_counts.count_tokens(token_counts.word_encoder(tokenizer), text,
                                          chunk=draw.choice([60, 100, 300]), overlap=draw.choice([8, 40, 64]))
        assert found == expected, text


def test_counts_of_a_table(spark, tokenizer):
    encoder = Tokenizer.from_file(tokenizer)
    texts = [None, "", " \n ", "two words", "Two  WORDS", "<|endoftext|>", "x" * 200_000, " " * 300_000,
             " ".join(f"word{k}," for k in range(60_000)), "same", "same"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int").repartition(2)
    found = table.select("text", token_counts.token_counts("text", tokenizer).alias("n")).collect()
    assert len(found) == len(texts)
    for text, n in found:
        assert n == len(encoder.encode(text or "", add_special_tokens=False))
    assert table.limit(0).select(token_counts.token_counts("text", tokenizer)).count() == 0
