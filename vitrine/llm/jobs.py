"""Corpus jobs over a folder of tables: each takes (session, folder) and returns a DataFrame.

Jobs that tokenise read vocabulary files from ``tokenizers``, by default the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vitrine.llm import (html_text, importance, lines, near_copies, packing, pieces, quality, secrets, shards,
                         token_counts, topk, warc)
from vitrine.sources.tables import read_table

END_OF_DOCUMENT = 2
# Models read so many tokens of a document at once.
CONTEXT_TOKENS = 2048


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it is kept, by its own and its host's quality."""
    judged = quality.judge_documents(read_table(spark, root, "documents"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "host_failed")


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document because ten or more documents share them."""
    cleaned = lines.drop_common_lines(read_table(spark, root, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 24 with nearly equal bytes, and its place there."""
    placed = shards.assign_shards(read_table(spark, root, "documents", "doc_id", "text"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they are."""
    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    found = read_table(spark, root, "documents").select("doc_id", secrets.find_secrets("text").alias("found"))
    base = ("assign", "access", "hex")
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(of_kinds(*base)), 256).alias("base_sha256"),
                        secrets.span_list(F.col("found")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = packing.token_pieces(read_table(spark, root, "documents", "doc_id", "text"), ranks, END_OF_DOCUMENT)
    return packing.pack_pieces(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as piece ids, and the text that they decode to."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_table(spark, root, "documents").select(
        "doc_id", pieces.encode_pieces(F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                          pieces.decode_pieces(F.col("ids"), model).alias("decoded"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page into web archives, read them back and list the records."""
    pages = warc.with_revisits(read_table(spark, root, "pages"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return warc.read_archives(warc.write_archives(pages, now)).selectExpr(
        "try_cast(substring_index(record_id, ':', -1) AS bigint) AS page_id",
        "payload_bytes", "payload_digest", "record_type",
        "try_cast(substring_index(refers_to, ':', -1) AS bigint) AS refers_to")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest doc_id."""
    return near_copies.near_copy_groups(read_table(spark, root, "documents", "doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    found = topk.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it is too long for a model's context."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_counts("text", model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that it resembles the benchmark's texts, and all weights."""
    return importance.resample(read_table(spark, root, "documents", "doc_id", "text"),
                               read_table(spark, root, "benchmark", "text"))
