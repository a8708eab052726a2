"""Chat repair against a plain search over all edits. The chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from vitrine.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, place string, part int, `key` string"
LEGAL = {"su", "ua", "au"}


def _repair(turns: list[tuple]) -> tuple:
    """Counts, cost, audit and digest of one chat, by trying all edits."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "" if end and end in ".!?" else "truncated"
        if not end:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(at: int, last: str, inserts: int) -> tuple[int, str, tuple]:
        """Cost, letters and lines from a turn on, after a turn whose role has the initial ``last``."""
        then = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        names = {"u": "user", "a": "assistant"}
        found = []
        if at == len(turns) and last in ("", "a"):
            found.append((0, "", ()))
        if inserts < 2:
            cost, letters, lines = best(at, then, inserts + 1)
            found.append((cost + 3, "I" + letters, (names[then] + ":", *lines)))
        if at < len(turns):
            _, role, text = turns[at]
            cost, letters, lines = best(at + 1, last, 0)
            found.append((cost + 4, "D" + letters, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra, first = 3 * (faults[at] == "truncated"), (role or "")[:1]
                if last + first in {*LEGAL, "s", "u"} and first:
                    cost, letters, lines = best(at + 1, first, 0)
                    found.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
                cost, letters, lines = best(at + 1, then, 0)
                found.append((cost + extra + 3, "R" + letters, (f"{names[then]}:{text}", *lines)))
        return min(found, default=(10 ** 6, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    roles = [(role or " ")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def _chats() -> list[tuple]:
    """Chats of every shape: odd roles, missing values, repeated turns, and one that fills several chunks."""
    draw, rows = random.Random(5), []
    texts = ["Yes.", "No!", "Why?", "Well", "so \t", "", None, " \n", "Done. ", "é", "One.", "Two.", "Three."]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    for conv_id in range(250):
        turn = draw.choice([0, 5, None])
        for _ in range(draw.randint(1, 12)):
            rows.append((conv_id if conv_id else None, turn, draw.choice(roles), draw.choice(texts)))
            turn = None if turn is None else turn + draw.choice([1, 1, 1, 2])
    for turn in range(150):
        role = draw.choice(["user", "assistant"]) if turn % 7 == 0 else ["user", "assistant"][turn % 2]
        rows.append((999, turn, role, f"Turn {turn % 140}" + draw.choice([".", ".", ""])))
    return rows


@pytest.mark.parametrize("chunk_bits", [2, 16])
def test_repairs_are_the_cheapest(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(conversations, "CHUNK_BITS", chunk_bits)
    chats = defaultdict(list)
    for conv_id, *turn in _chats():
        chats[conv_id].append(tuple(turn))
    rows = [(*row, "x", 1, "k") for row in _chats()]
    random.Random(1).shuffle(rows)
    reports, repaired = conversations.repair_conversations(spark.createDataFrame(rows, COLUMNS))
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id))
             for r in reports.collect()}
    assert found.keys() == chats.keys()
    # Turns without a number, and those of one number, have no order of their own.
    for conv_id, turns in chats.items():
        if turns[0][0] is not None:
            assert found[conv_id] == _repair(turns), turns


def test_no_chats(spark):
    reports, repaired = conversations.repair_conversations(spark.createDataFrame([], COLUMNS))
    assert reports.count() == repaired.count() == conversations.conversation_digests(repaired).count() == 0


def test_turns_without_numbers_come_first(spark):
    rows = [(1, 4, "assistant", "Yes."), (1, None, "system", "Be kind."), (1, 3, "user", "Is it?")]
    reports, repaired = conversations.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [(r.audit, r.cost, r.gaps) for r in reports.collect()] == [("KKK", 0, 0)]
    assert [r.role for r in repaired.orderBy("place", "part").collect()] == ["system", "user", "assistant"]
