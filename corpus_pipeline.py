"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame; all but the last return documents with
their columns unchanged. ``run`` writes the result of each stage to the shared
folder and reads it back for the next, so that a lost executor costs one stage
at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.llm import lines, near_copies, packing, quality, secrets
from vitrine.sinks.intermediate import stored
from vitrine.sources.tables import read_table

END_OF_DOCUMENT = 2


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents with the given columns, and their length brought up to date."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules or come from a host that does."""
    return quality.judge_documents(docs).where("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share."""
    return _counted(lines.drop_common_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_per_group(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return _counted(secrets.redact_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and give each piece its place in a training sequence."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = packing.token_pieces(docs.select("doc_id", "text"), ranks, END_OF_DOCUMENT)
    return packing.pack_pieces(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("secret scan", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
