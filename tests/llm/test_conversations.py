"""Conversation repair against a search through all edits, on made-up chats with deliberate faults."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from quillmark.llm import conversations

#: All chats that the brute-force search accepts, by the roles' initials.
SOUND = re.compile(r"(s?(ua)+)?")


def brute_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, edits, repaired text) by trying every edit of every turn."""
    seen, faults = set(), []
    for role, text in turns:
        rest = text.strip(" \t\n\x0b\f\r")
        faults.append("doomed" if not rest or (role, text) in seen else "truncated" if rest[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at: int, initials: str, inserted: int) -> tuple[int, str, tuple]:
        """The best rest after ``initials``, which are cut to what still matters."""
        found = [(0, "", ())] if at == len(turns) and SOUND.fullmatch(initials) else []

        def go(cost: int, edit: str, line: tuple, at: int, initials: str, inserted: int) -> None:
            if re.fullmatch(r"(s?(ua)*u?)?", initials):
                rest = best(at, re.sub("(ua)+", "ua", initials), inserted)
                found.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 2:
            for role in ("user", "assistant"):
                go(5, "I", (f"{role}:",), at, initials + role[0], inserted + 1)
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            go(2, "D", (), at + 1, initials, 0)
            if fault != "doomed":
                more = 5 if fault else 0
                go(more, "K", (f"{role}:{text}",), at + 1, initials + role[:1], 0)
                for new in ("user", "assistant"):
                    go(1 + more, "R", (f"{new}:{text}",), at + 1, initials + new[0], 0)
        return min(found, default=(10**9, "", ()))

    cost, edits, lines = best(0, "", 0)
    return cost, edits, "\n".join(lines)


def random_chat(rng: random.Random, size: int) -> list[tuple[str, str]]:
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", " ", "tool"]), rng.choice(["Yes.", "No!", "Why? ", "cut off", "", " \n", "Well."]) + rng.choice(["", "", f" {rng.random()}."])) for _ in range(size)]


@pytest.mark.parametrize("bits", [16, 1])
def test_repair_matches_a_full_search(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)  # one turn to a block or two, so that chats are joined from several
    rng = random.Random(bits)
    chats = {i: random_chat(rng, rng.randint(1, 12)) for i in range(250)}
    rows = [(i, None if n == 0 and i % 3 == 0 else n + (n > 4), role, text, "own") for i, chat in chats.items() for n, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "Hello.", "own")], "conv_id long, turn long, role string, text string, place string")
    repaired, report = conversations.repair_conversations(table)
    digests = {r["conv_id"]: r["sha256"] for r in conversations.chat_digests(repaired).collect()}
    found = {r["conv_id"]: r for r in report.collect()}
    assert found.keys() == chats.keys()
    for i, chat in chats.items():
        cost, edits, text = brute_repair(chat)
        assert (found[i]["cost"], found[i]["audit"]) == (cost, edits), chat
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
        initials = [role[0] for role, _ in chat]
        assert found[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        assert found[i]["gaps"] == int(len(chat) > 5)


def test_odd_rows(spark):
    shape = "conv_id long, turn long, role string, text string"
    empty = conversations.repair_conversations(spark.createDataFrame([], shape))
    assert [t.count() for t in (*empty, conversations.chat_digests(empty[0]))] == [0, 0, 0]
    rows = [(1, None, None, None), (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 9, "assistant", "Ho")]
    report = {r["conv_id"]: r.asDict() for r in conversations.repair_conversations(spark.createDataFrame(rows, shape))[1].collect()}
    assert report[1] == {"conv_id": 1, "gaps": 0, "blank": 1, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 2, "audit": "D"}
    assert report[2] == {"conv_id": 2, "gaps": 5, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 6, "audit": "DDD"}
