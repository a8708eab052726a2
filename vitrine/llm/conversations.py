"""Repairing the structure of chats with the fewest edits.

A chat is sound if it has an optional system turn and then pairs of a user's and an
assistant's turn. Turns can be kept (K), given another role (R), deleted (D), and
empty ones inserted (I). The cheapest edits are a shortest path through the states
"nothing yet", "after system", "after user" and "after assistant".

Chats can be of any length, so the path is found in parallel. Turns are sorted over
the whole cluster and cut into chunks. Every chunk computes backwards what the rest
of the chat costs from each state, at first with a guess for what follows it. A chunk
whose successor then turns out to cost something else is computed again, until all
differ from what they assumed by constants only, which change no decision. Forwards,
each chunk says where each state leads; following that from chunk to chunk gives the
state in which each starts, and so the edits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructType)

from vitrine.sinks.intermediate import stored

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# The chunks of a partition hold 2^CHUNK_BITS turns at most.
CHUNK_BITS = 16
BLANKS = " \t\n\x0b\x0c\r"

# States, also the kinds of role: nothing or another role, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, SYSTEM), (NOTHING, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
NEIGHBOURS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
ROLES = [None, "system", "user", "assistant"]
# Faults: none, a missing end, or one for which a turn must go (blank, duplicate).
SOUND, CUT_OFF, BLANK, DUPLICATE = range(4)
# What it costs to end a chat from each state: the missing turns are inserted.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]
_STATES = ArrayType(IntegerType())
_SCAN = StructType().add("before", _STATES).add("leads_to", _STATES)
_KEPT = (StructType().add("at", IntegerType()).add("part", IntegerType()).add("role", StringType())
         .add("inserted", BooleanType()))
_EDITS = StructType().add("audit", StringType()).add("cost", LongType()).add("kept", ArrayType(_KEPT))
_FAULTS = (StructType().add("blank", LongType()).add("duplicate", LongType()).add("truncated", LongType())
           .add("illegal", LongType()).add("first", IntegerType()).add("last", IntegerType()))


def _partner(state: int) -> int:
    """The role that may always come next."""
    return ASSISTANT if state == USER else USER


def _edits(state: int, turn: int, after: Costs) -> list[tuple[int, str, int]]:
    """Ways to deal with a turn: cost up to the end of the chat, letter and next state."""
    role, fault = turn & 3, turn >> 2
    found = [(DELETE + after[state], "D", state)]
    if fault in (SOUND, CUT_OFF):
        extra = TRUNCATED if fault == CUT_OFF else 0
        if (state, role) in FOLLOWS:
            found.append((extra + after[role], "K", role))
        found.append((extra + REROLE + after[_partner(state)], "R", _partner(state)))
    return found


@cache
def _from_here(turn: int, after: Costs) -> Costs:
    """What a turn and all that follows cost from each state."""
    plain = [min(_edits(state, turn, after))[0] for state in range(4)]
    user = min(plain[USER], INSERT + plain[ASSISTANT])
    return (min(plain[NOTHING], INSERT + user), min(plain[SYSTEM], INSERT + user), user,
            min(plain[ASSISTANT], INSERT + plain[USER]))


@cache
def costs_before(turn: int, after: Costs) -> Costs:
    """The costs before a turn, less the smallest of them."""
    costs = _from_here(turn, after)
    return tuple(c - min(costs) for c in costs)


@cache
def cheapest_edits(state: int, turn: int, after: Costs) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edits up to and with a turn, and the state after it."""
    here, letters = _from_here(turn, after), ""
    while True:
        nearer = _partner(state)
        _, letter, target = min([*_edits(state, turn, after), (INSERT + here[nearer], "I", nearer)],
                                key=lambda edit: edit[:2])
        letters, state = letters + letter, target
        if letter != "I":
            return letters, state


def costs_after(turns: bytes, end: Costs) -> list[Costs]:
    """The costs after each turn of a chunk, and at last those before its first."""
    costs = [end]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    return costs


@F.udf(_SCAN, useArrow=True)
def scan_chunk(turns, end):
    """The costs before a chunk, given those after it, and the state to which each state leads."""
    costs = costs_after(turns, tuple(end))
    leads_to = list(range(4))
    for turn, after in zip(turns, costs[-2::-1]):
        leads_to = [cheapest_edits(state, turn, after)[1] for state in leads_to]
    return list(costs[-1]), leads_to


@F.udf(_EDITS, useArrow=True)
def edit_chunk(turns, end, state, is_last):
    """The edits of a chunk, what they cost, and the turns that remain or are new."""
    audit, cost, kept = [], 0, []

    def apply(at: int, letters: str, fault: int = SOUND) -> None:
        nonlocal state, cost
        for part, letter in enumerate(letters):
            cost += {"I": INSERT, "R": REROLE, "D": DELETE, "K": 0}[letter]
            if letter == "D":
                continue
            if letter == "K":
                state = turns[at] & 3
            else:
                state = _partner(state)
            cost += TRUNCATED if letter != "I" and fault == CUT_OFF else 0
            kept.append((at, part, None if letter == "K" else ROLES[state], letter == "I"))

    for at, (turn, after) in enumerate(zip(turns, costs_after(turns, tuple(end))[-2::-1])):
        letters, _ = cheapest_edits(state, turn, after)
        apply(at, letters, turn >> 2)
        audit.append(letters)
    if is_last:
        audit.append("I" * (END[state] // INSERT))
        apply(len(turns), audit[-1])
    return "".join(audit), cost, kept


@F.udf(_STATES, useArrow=True)
def first_states(leads_to):
    """The state in which each chunk of a chat starts."""
    states = [NOTHING]
    for leads in leads_to[:-1]:
        states.append(int(leads[states[-1]]))
    return states


def _key(role: Column, text: Column) -> Column:
    """Stands for a turn's role and text; equal for different ones with a chance of 2^-64."""
    return F.xxhash64(role.isNull(), role, text)


@F.udf(BinaryType(), useArrow=True)
def turn_bytes(places, roles, faults, firsts):
    """Role and fault of each turn in a byte; turns that are not the first of their kind are duplicates."""
    firsts = set(firsts)
    return bytes(role | (fault if fault == BLANK or place in firsts else DUPLICATE) << 2
                 for place, role, fault in zip(places, roles, faults))


def _chunks(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chats as chunks of at most 2^CHUNK_BITS turns, each turn as one byte; and the numbers of the turns."""
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (F.when(F.coalesce(end, F.lit("")) == "", BLANK).when(end.isin(*".!?"), SOUND).otherwise(CUT_OFF))
    initial = F.left("role", F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    order = ["conv_id", "turn", "role", "key"]
    placed = stored(turns.select("conv_id", "turn", "role", _key(F.col("role"), F.col("text")).alias("key"),
                                 kind.alias("kind"), fault.alias("fault"))
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()).drop("role"), "turns")
    # The first of equal turns enters its chunk once more, which tells it from its duplicates.
    firsts = placed.groupBy("conv_id", "key").agg(F.min("place").alias("first")).drop("key")
    both = placed.drop("turn").unionByName(firsts, allowMissingColumns=True)
    row = F.when(F.col("place").isNotNull(), F.struct("place", "kind", "fault", "key"))
    chunks = (both.groupBy("conv_id", F.shiftright(F.coalesce("place", "first"), CHUNK_BITS))
              .agg(F.array_sort(F.collect_list(row)).alias("rows"), F.collect_list("first").alias("firsts"))
              .select("conv_id", F.col("rows")[0]["place"].alias("chunk"), F.col("rows.key").alias("keys"),
                      turn_bytes("rows.place", "rows.kind", "rows.fault", "firsts").alias("turns")))
    return stored(chunks, "chunks"), placed.select("conv_id", "turn")


def _settled_costs(chunks: DataFrame) -> DataFrame:
    """What follows each chunk (``end``), to which state each state leads there, and whether it is the last."""
    guess = F.array(*[F.lit(c) for c in END])
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    known = stored(chunks.withColumn("end", guess).withColumn("scan", scan_chunk("turns", "end"))
                   .select("conv_id", "chunk", "end", "scan"), "costs")
    while True:
        follows = F.lead("scan.before").over(in_order)
        checked = known.withColumn("is_last", follows.isNull()).withColumn("follows", F.coalesce(follows, guess))
        wrong = checked.where("end != follows").select("chunk", F.col("follows").alias("end"))
        if wrong.isEmpty():
            return checked.select("conv_id", "chunk", "end", "scan.leads_to", "is_last")
        again = chunks.join(wrong, "chunk").withColumn("scan", scan_chunk("turns", "end"))
        right = checked.where("end = follows").select(*known.columns)
        known = stored(right.unionByName(again.select(*known.columns)), "costs")


def _turn_numbers(turns: DataFrame) -> DataFrame:
    """How many turn numbers each chat lacks between its first and its last."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return (turns.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
            .agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that make every chat sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Turns are read by number, those without one first; equal numbers by role
    and then in a fixed order. A turn is blank (also if null), a duplicate of an earlier
    one, cut off (it ends without a full stop, exclamation or question mark), or
    sound. Blank ones and duplicates must go. A null or unknown role must be changed.

    Returns two tables. One has a row per chat: ``gaps`` in its turn numbers, how many
    turns are ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours, and
    ``cost`` and ``audit`` of the edits, a letter each. The other has the turns after
    the edits: ``conv_id``, ``place`` and ``part`` to order them by, ``role`` and ``text``.
    Both are empty for an empty table.
    """
    chunks, numbers = _chunks(turns)
    settled = _settled_costs(chunks)
    starts = (settled.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "leads_to"))).alias("c"))
              .select(F.explode(F.arrays_zip(F.col("c.chunk").alias("chunk"), first_states("c.leads_to").alias("state")))
                      .alias("c")).select("c.*"))
    edited = stored(chunks.join(settled.drop("conv_id", "leads_to").join(starts, "chunk"), "chunk").select(
        "conv_id", "chunk", "keys", "turns", edit_chunk("turns", "end", "state", "is_last").alias("edits")), "edits")
    return _reports(edited, _turn_numbers(numbers)), _edited_turns(edited, turns)


@F.udf(_FAULTS, useArrow=True)
def chunk_faults(turns):
    """Faults of a chunk, and the roles at its ends."""
    roles, faults = [t & 3 for t in turns], Counter(t >> 2 for t in turns)
    illegal = sum(pair not in NEIGHBOURS for pair in zip(roles, roles[1:]))
    return faults[BLANK], faults[DUPLICATE], faults[CUT_OFF], illegal, roles[0], roles[-1]


def _reports(edited: DataFrame, gaps: DataFrame) -> DataFrame:
    """One row per chat with its faults and edits."""
    found = edited.select("conv_id", "chunk", "edits.audit", "edits.cost", chunk_faults("turns").alias("f"))
    counts = ["blank", "duplicate", "truncated"]
    chats = found.groupBy("conv_id").agg(
        *[F.sum(f"f.{c}").alias(c) for c in [*counts, "illegal"]], F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("chunk", "audit", "f.first", "f.last"))).alias("c"))
    meeting = F.transform("c", lambda c, i: 4 * F.get("c", i - 1)["last"] + c["first"])
    between = F.size(F.filter(meeting, lambda pair, i: (i > 0) & ~pair.isin([4 * a + b for a, b in NEIGHBOURS])))
    return chats.join(gaps.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", *counts, (F.col("illegal") + between).alias("illegal"), "cost",
        F.array_join("c.audit", "").alias("audit"))


def _edited_turns(edited: DataFrame, turns: DataFrame) -> DataFrame:
    """The turns that remain, with their new roles, and those that are inserted."""
    kept = edited.select("conv_id", "chunk", "keys", F.explode("edits.kept").alias("k")).select(
        "conv_id", (F.col("chunk") + F.col("k.at")).alias("place"), "k.part", F.col("k.role").alias("new_role"),
        F.when(~F.col("k.inserted"), F.get("keys", "k.at")).alias("key"))
    # Chats are matched by a hash, which is never null, so that a text is shuffled once for both steps.
    chat = F.xxhash64("conv_id").alias("chat")
    texts = turns.select(chat, _key(F.col("role"), F.col("text")).alias("key"), "role", "text")
    remaining = kept.where("key IS NOT NULL").select("*", chat).join(
        texts.dropDuplicates(["chat", "key"]), ["chat", "key"]).select(
        "conv_id", "place", "part", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = kept.where("key IS NULL").select(
        "conv_id", "place", "part", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return remaining.unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (``sha256``) of each chat's turns as lines of ``role:text``, ordered by ``place`` and ``part``.

    The turns of a chat pass through one task one by one, as the digest needs them in order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
        now, started, state = None, False, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if started and conv_id == now:
                    state.update(b"\n")
                else:
                    if started:
                        done.append((now, state.hexdigest()))
                    now, started, state = conv_id, True, hashlib.sha256()
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else ([], []), schema.types)],
                                             schema=schema)
        if started:
            yield pa.RecordBatch.from_pydict({"conv_id": [now], "sha256": [state.hexdigest()]}, schema=schema)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .select(F.col("conv_id").cast("long"), F.concat("role", F.lit(":"), "text").alias("line"))
            .mapInArrow(digest, "conv_id long, sha256 string"))
