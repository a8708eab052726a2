"""Rules of thumb for the quality of product texts, and how shops do by them week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.functions.calendar import utc_week_monday

# Words that nearly every running English text has.
COMMON_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with")
BULLETS = ("•", "-", "*")
ELLIPSES = ("…", "...")
# Unicode white space, as Java's patterns name it.
SPACE = r"(?U)\s"


def fails_text_rules(text: Column) -> Column:
    """Whether a text is too short or long, or looks like tags, lists, teasers or numbers; null fails."""
    words = F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.regexp_replace(x, f"^{SPACE}+|{SPACE}+$", "")),
                     lambda x: x != "")
    n, n_lines = F.size(words), F.size(lines)
    letters = F.aggregate(words, F.lit(0), lambda total, w: total + F.char_length(w))

    def among(values: Column, condition) -> Column:
        return F.size(F.filter(values, condition))

    lists = among(lines, lambda x: F.left(x, F.lit(1)).isin(*BULLETS))
    teasers = among(lines, lambda x: x.endswith(ELLIPSES[0]) | x.endswith(ELLIPSES[1]))
    common = F.size(F.array_intersect(F.transform(words, F.lower), F.array(*[F.lit(w) for w in COMMON_WORDS])))
    hashes = F.char_length(text) - F.char_length(F.replace(text, F.lit("#"), F.lit("")))
    fails = ((n < 50) | (n > 100_000) | (letters < 3 * n) | (letters > 10 * n) | (10 * hashes > n)
             | (10 * lists > 9 * n_lines) | (10 * teasers > 3 * n_lines)
             | (10 * among(words, lambda w: w.rlike(r"\p{L}")) < 8 * n) | (common < 2))
    return text.isNull() | fails


def weekly_failures(docs: DataFrame) -> DataFrame:
    """Per ``source`` and week of ``arrived_at``: documents, how many fail the rules, and the change of their share."""
    counts = docs.groupBy("source", utc_week_monday(F.col("arrived_at")).alias("week_date")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(fails_text_rules(F.col("text"))).alias("failed"))
    share = counts.withColumn("failed_share", F.col("failed") / F.col("documents"))
    before = F.lag("failed_share").over(Window.partitionBy("source").orderBy("week_date"))
    return share.withColumn("share_change", F.col("failed_share") - before)
