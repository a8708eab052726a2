"""Dropping lines that many documents share, with DataFrame functions only.

Lines are compared by a key: blanks and U+0009 to U+000D stripped at both ends,
A to Z in lower case. Only 64-bit hashes of keys are exploded and counted; texts
move once, when each document meets the positions of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1
_SALTS = 32
_WHITE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """Hashes of the keys of a text's lines, in order; null for a key that is too short.

    The bytes are read as ISO-8859-1, where lower-casing cannot merge two
    different letters outside A to Z: each UTF-8 sequence keeps its own form.
    """
    folded = F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))

    def key(line: Column) -> Column:
        stripped = F.btrim(line, F.lit(_WHITE))
        return F.when(F.length(stripped) >= MIN_KEY_CHARS, F.xxhash64(stripped))

    return F.transform(F.split(folded, "\n", -1), key)


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Returns all rows and columns of ``docs`` with the text column replaced by the
    kept lines joined by a newline, plus ``n_lines`` (before dropping) and
    ``n_dropped``; columns of ``docs`` with these two names are replaced. A null
    or empty text is one empty line, which is never dropped. Rows that share an
    id count as one document; a document that loses all lines stays with an
    empty text. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    lines = (texts.select("id", F.xxhash64("text").alias("version"), F.posexplode(line_keys(F.col("text"))))
             .withColumnRenamed("col", "key").where("key IS NOT NULL"))
    # A line that a third of all documents share is spread over many tasks by a salt.
    common = (lines.select("id", "key").distinct().groupBy("key").count()
              .where(F.col("count") >= min_documents)
              .select("key", F.explode(F.expr(f"sequence(0L, {_SALTS - 1}L)")).alias("salt")))
    salt = F.pmod(F.xxhash64("id", "version"), F.lit(_SALTS))
    dropped = (lines.withColumn("salt", salt).join(common, ["key", "salt"]).groupBy("id", "version")
               .agg(F.collect_set("pos").alias("gone")))

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                      F.col(id_column).alias("id"), text.alias("text"))
    row = row.withColumn("version", F.xxhash64("text"))
    found = row.alias("r").join(
        dropped.alias("d"), F.col("r.id").eqNullSafe(F.col("d.id"))
        & (F.col("r.version") == F.col("d.version")), "left")
    all_lines = F.split(F.col("r.text"), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    text_left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    result = (found.select("r.row", "r.text", "d.gone", all_lines.alias("lines"))
              .select("row", text_left.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                      F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in rest],
                         "n_lines", F.greatest("n_dropped", F.lit(0)).alias("n_dropped"))
