"""Finding near copies: texts whose sets of five-word shingles overlap by 80 percent or more.

Two such sets must share one of their rarest tokens, if each names a fifth of its
tokens and one more. Documents that name the same token are compared one by one,
unless its places in their lists, or short sketches of both sets, show that they
cannot overlap enough. They are gathered into groups as links between them are
proven, and members of one group are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from vitrine.functions.dimensions import bounded_broadcast
from vitrine.llm.words import mix, small_batches, text_slices, windows
from vitrine.operators.components import connected_components
from vitrine.sinks.intermediate import stored

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Tokens found at least so often in a batch of documents are named last, the most frequent at the end.
COMMON_IN_BATCH, BATCH_DOCUMENTS, BATCH_TOKENS = 4, 8192, 1 << 21
# Only the order of tokens depends on this list, never the result; it bounds what tasks receive.
MAX_COMMON = 1 << 18
# Documents per token that are compared with all others of the token in the first pass;
# later passes take ever more, until every pair is settled.
FIRST_PIVOTS, MORE_PIVOTS = 2, 64
# Ids of the texts that must be compared, and groups of sets, reach every task up to this many;
# beyond, they are shuffled.
MAX_SENT_IDS = 1_000_000
_SALTS = 32


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A to Z in lower case.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    for part in text_slices(texts):
        starts, ends, first = part.words()
        hashes = part.hasher(fold_case=True)(starts, ends)
        found, bounds = windows(hashes, first, SHINGLE_WORDS)
        for i in range(len(part)):
            words = hashes[first[i]:first[i + 1]]
            if 0 < len(words) < SHINGLE_WORDS:
                whole = np.uint64(len(words))
                for word in words:
                    whole = mix(np.array([whole ^ word]))[0]
                yield np.array([whole])
            else:
                yield np.unique(found[bounds[i]:bounds[i + 1]])


def frequent_tokens(sets: list[np.ndarray], least: int = COMMON_IN_BATCH) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that at least ``least`` of the sets hold, sorted, and in how many they are.

    Sorted in place: most tokens are rare, and counting them all takes several times the memory.
    """
    tokens = np.concatenate(sets)
    tokens.sort()
    often = np.unique(tokens[least - 1:][tokens[least - 1:] == tokens[:len(tokens) - least + 1]])
    return often, np.searchsorted(tokens, often, "right") - np.searchsorted(tokens, often)


def _common_tokens(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that many documents share, sorted, and the order of magnitude of their counts."""
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
            tokens, counts = frequent_tokens(sets)
            return pa.RecordBatch.from_pydict({"token": tokens.view(np.int64), "n": counts})

        sets, held = [], 0
        for texts in small_batches(batch["text"] for batch in batches):
            for tokens in shingle_sets(texts):
                sets.append(tokens)
                held += len(tokens)
                if len(sets) == BATCH_DOCUMENTS or held > BATCH_TOKENS:
                    yield counted(sets)
                    sets, held = [], 0
        if sets:
            yield counted(sets)

    tasks = docs.count() // BATCH_DOCUMENTS + 1
    found = (docs.select("text").coalesce(tasks).mapInArrow(common, "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(MAX_COMMON))
    rows = np.array([tuple(r) for r in found.collect()], np.int64).reshape(-1, 2)
    tokens = rows[:, 0].copy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(rows[order, 1]).astype(np.int8)


def _set_id(tokens: np.ndarray) -> int:
    """A 64-bit id that equal sets share."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64)]) + np.uint64(len(tokens))).view(np.int64)[0])


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Two to four bits for each token of a set, those marked on which a token falls, as 64-bit integers."""
    marks = np.zeros(max(64, 1 << (2 * len(tokens) - 1).bit_length()), np.uint8)
    marks[tokens & np.uint64(len(marks) - 1)] = 1
    return np.packbits(marks, bitorder="little").view(np.int64)


def _profile(common: np.ndarray, magnitude: np.ndarray, min_percent: int):
    """A function giving a text's set id, set size, sketch and the rare tokens that it names."""
    kind = StructType([StructField("set_id", LongType()), StructField("n", LongType()),
                       StructField("sketch", ArrayType(LongType())), StructField("named", ArrayType(LongType()))])

    @F.arrow_udf(kind)
    def profile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_batches(batches):
            ids, sizes, sketches, named = [], [], [], []
            for tokens in shingle_sets(texts):
                n = len(tokens)
                order = tokens
                if len(common):
                    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                    often = np.where(common[at] == tokens, magnitude[at], 0)
                    order = tokens[np.argsort(often, kind="stable")]
                needed = -(-min_percent * n // 100)
                ids.append(_set_id(tokens))
                sizes.append(n)
                sketches.append(sketch(tokens))
                named.append(order[:n - needed + 1 if n else 0].view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(named, pa.list_(pa.int64()))], ["set_id", "n", "sketch", "named"])

    return profile


@F.arrow_udf(StructType([StructField("set_id", LongType()), StructField("tokens", ArrayType(LongType()))]))
def whole_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's set id and its set."""
    for texts in small_batches(batches):
        sets = list(shingle_sets(texts))
        yield pa.StructArray.from_arrays(
            [pa.array([_set_id(s) for s in sets], pa.int64()),
             pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "tokens"])


def _enough(shared: Column, min_percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` tokens overlap enough if they share so many."""
    return (100 + min_percent) * shared >= min_percent * (F.col("n") + F.col("m"))


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of both sets, as ``of_a`` and ``of_b``."""
    return (pairs.join(sets.select(F.col("set_id").alias("a"), F.col(column).alias("of_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col(column).alias("of_b")), "b"))


def _missing(one: Column, two: Column) -> Column:
    """At least so many tokens of one set are not in the other, by their sketches; the first is no shorter."""
    marks = F.transform(one, lambda x, i: F.bit_count(x.bitwiseAND(F.bitwise_not(two[i % F.size(two)]))))
    return F.aggregate(marks, F.lit(0), lambda x, y: x + y)


def perhaps_near(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Leave out pairs ``a``, ``b`` of ``n`` and ``m`` tokens whose sketches rule out that they overlap enough."""
    one, two = F.col("of_a"), F.col("of_b")
    shared = (F.when(F.size(one) >= F.size(two), F.col("n") - _missing(one, two))
              .otherwise(F.col("m") - _missing(two, one)))
    return _with_both(pairs, sets, "sketch").where(_enough(shared, min_percent)).select("a", "b", "n", "m")


def _links(docs: DataFrame, named: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """The pairs that overlap enough. Only the texts of these pairs are turned into sets again."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = stored(named.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("holder"))
                     .select("holder").distinct(), "holders")
    texts = docs.join(bounded_broadcast(holders, MAX_SENT_IDS), F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    sets = stored(texts.select(whole_sets("text").alias("s")).select("s.*")
                  .groupBy("set_id").agg(F.first("tokens").alias("tokens")), "whole-sets")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return stored(_with_both(pairs, sets, "tokens").where(_enough(shared, min_percent)).select("a", "b"), "links")


def _open(live: DataFrame, groups: DataFrame, done: int) -> DataFrame:
    """The tokens that sets of several groups name, if more than ``done`` sets are still to be compared with others."""
    by_token = Window.partitionBy("token")
    found = live.drop("group").join(bounded_broadcast(groups, MAX_SENT_IDS), "set_id", "left")
    return (found.withColumn("group", F.coalesce("group", "set_id"))
            .withColumn("open", F.min("group").over(by_token) != F.max("group").over(by_token))
            .withColumn("longest", F.max("place").over(by_token))
            .where(F.col("open") & (F.col("longest") > done + 1)).drop("open", "longest"))


def _alike(a: str, b: str, min_percent: int) -> Column:
    """Whether two sets can overlap enough if the token that they share is their first common one.

    Then neither shares what it names before. If this fails for the first common
    token, it fails for all others too, so that no link is lost.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
    return (100 + min_percent) * most >= min_percent * (n + m)


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns one row per row of ``docs``: the id, ``n_shingles`` and
    ``component_id``, the smallest id in its group. Documents with equal sets are
    linked; a document without words is alone. An empty table gives an empty
    result.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    profile = _profile(*_common_tokens(docs), min_percent)
    sets = docs.select("doc_id", profile("text").alias("p")).select("doc_id", "p.*")
    named = stored(sets, "sets")
    members = named.select("doc_id", "set_id", "n")

    # Equal sets stand side by side in this order, and count once.
    in_order = Window.partitionBy("token").orderBy("set_id")
    all_sets = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    live = (named.select("set_id", "n", F.posexplode("named").alias("at", "token"))
            .withColumn("place", F.dense_rank().over(in_order))
            .withColumn("before", F.lag("set_id").over(in_order))
            .withColumn("others", F.first("set_id").over(all_sets) != F.last("set_id").over(all_sets))
            .where("others AND NOT before <=> set_id").select("token", "set_id", "n", "at", "place"))
    live = stored(live.withColumn("group", F.col("set_id")), "open-tokens")
    sketches = stored(named.join(live.select("set_id").distinct(), "set_id", "left_semi")
                      .groupBy("set_id").agg(F.first("sketch").alias("sketch")), "sketches")

    groups = docs.sparkSession.createDataFrame([], "set_id long, group long")   # sets alone in their group are left out
    done, upto = 0, FIRST_PIVOTS
    while live.take(1):
        pivots = live.where((F.col("place") > done) & (F.col("place") <= upto)).alias("a")
        pairs = (pivots.join(live.alias("b"), "token")
                 .where("b.place > a.place AND a.group != b.group")
                 .where(_alike("a", "b", min_percent))
                 .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"),
                         F.col("a.n").alias("n"), F.col("b.n").alias("m")).distinct())
        pairs = stored(perhaps_near(pairs, sketches, min_percent), "near-pairs")
        if pairs.take(1):
            links = _links(docs, named, pairs, min_percent)
            groups = connected_components(links.union(groups)).toDF("set_id", "group")
        done, upto = upto, upto * MORE_PIVOTS
        live = stored(_open(live, groups, done), "open-tokens")

    grouped = members.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    # A group may hold a third of all documents: a salt spreads it over many tasks.
    salts = F.explode(F.expr(f"sequence(0L, {_SALTS - 1}L)")).alias("salt")
    smallest = (grouped.where("n > 0").groupBy("group")
                .agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("size"))
                .where("size > 1").select("group", "smallest", salts))
    grouped = grouped.withColumn("salt", F.pmod(F.xxhash64("doc_id", "set_id"), F.lit(_SALTS)))
    return grouped.join(smallest, ["group", "salt"], "left").select(
        F.col("doc_id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_percent: int = MIN_PERCENT) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    All columns stay. Rows that repeat both id and text are one document; two
    texts with the same id are two. Documents without words all stay.
    """
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"))
    found = near_copy_groups(docs.select(key.alias("key"), text_column), "key", text_column, min_percent)
    kept = found.where(F.col("key") == F.col("component_id")).select("key.*").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    same = F.col("key.id").eqNullSafe(F.col("id")) & (F.col("key.version") == F.col("version"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["key"]).select("row.*")
