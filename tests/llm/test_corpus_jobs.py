"""Every corpus job over the smallest tables: columns, and one row per input row where that holds."""

from __future__ import annotations

import hashlib

import pytest

from vitrine.llm import jobs
from vitrine.llm.secrets import secret_spans

EXPECTED = {
    jobs.piece_round_trip: ("documents", "doc_id n_pieces ids decoded"),
    jobs.secret_scan: ("documents", "doc_id n_assign n_access n_hex base_sha256 spans"),
    jobs.packed_sequences: (None, "doc_id piece start length ids_crc32 offset sequence_id"),
    jobs.page_archives: ("pages", "page_id payload_bytes payload_digest record_type refers_to"),
    jobs.near_copy_classes: ("documents", "doc_id n_shingles component_id"),
    jobs.nearest_vectors: (None, "query_id rank vec_id score"),
    jobs.page_texts: ("pages", "page_id url text n_chars"),
    jobs.document_shards: ("documents", "doc_id size text_crc32 law shard slot grown_shard"),
    jobs.common_line_removal: ("documents", "doc_id n_lines n_dropped kept_sha256"),
    jobs.quality_verdicts: ("documents", "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
                                         "base_failed kept host_failed"),
    jobs.document_tokens: ("documents", "doc_id n_bytes n_tokens over_limit"),
    jobs.benchmark_like_documents: ("documents", "doc_id n_features weight score rank"),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_covers_its_table(spark, sf0001, job):
    table, columns = EXPECTED[job]
    found = job(spark, sf0001)
    assert sorted(found.columns) == sorted(columns.split())
    rows = len(found.collect())
    assert rows == spark.read.parquet(f"{sf0001}/{table}.parquet").count() if table else rows


def test_credential_digests(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in jobs.secret_scan(spark, sf0001).collect():
        spans = [s for s in secret_spans(texts[row.doc_id]) if s[0] in ("assign", "access", "hex")]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex"))
        assert row.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()


def test_pipeline_stages(spark, sf0001):
    """Documents keep their columns up to the last stage, and clean ones stay."""
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf0001)
        assert result.columns == docs.columns, name
        docs = spark.createDataFrame(result.collect(), docs.schema)
    assert 0.7 * count < docs.count() < count
    assert not any(secret_spans(r.text or "") for r in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_stages_with_odd_tables(spark):
    """Every stage takes an empty table, missing values, repeated rows and columns named like its own."""
    import corpus_pipeline

    good = " ".join(f"word{k}" for k in range(40))
    rows = [(1, good, "en", None, 40), (1, good, "en", None, 40), (2, None, None, "host", None), (3, "", "en", "host", 0),
            (None, good + " more", "en", "host", 5), (4, "x" * 100_000, "en", "host", 100_000)]
    rows = [(*row, "r", 7, 8, "s", 9) for row in rows]
    columns = ("doc_id long, text string, lang string, source string, n_chars long, row string, piece int, n int, "
               "`group` string, kept int")
    table = spark.createDataFrame(rows, columns)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table.limit(0), "").count() == 0, name
        result = stage(spark, table, "")
        assert result.columns == table.columns, name
        texts = {r.text for r in result.collect()}
        assert good in texts or good + " more" in texts, name
    packed = corpus_pipeline.STAGES[-1][1]
    assert packed(spark, table.limit(0), "").count() == 0
    assert packed(spark, table, "").count() >= len(rows)
