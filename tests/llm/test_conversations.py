"""Conversation repair against plain programs. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from tickweave.llm.conversations import ENDINGS, NOTHING, cheapest_edits, repair_conversations

PATTERN_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def least_edits(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and text of the cheapest repair, from all states after each turn."""
    def faults():
        seen = set()
        for role, text in turns:
            body = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else (
                "truncated" if body[-1] not in ".!?" else None)
            seen.add((role, text))
            yield role, text, fault

    def keep_least(states, state, way):
        if state not in states or way < states[state]:
            states[state] = way

    def inserted(states):
        states = dict(states)
        for _ in range(3):
            for state, (cost, audit, lines) in list(states.items()):
                for role in ("user", "assistant"):
                    if role[0] in PATTERN_NEXT[state]:
                        keep_least(states, role[0], (cost + 5, audit + "I", (*lines, f"{role}:")))
        return states

    states = inserted({"": (0, "", ())})
    for role, text, fault in faults():
        after = {}
        for state, (cost, audit, lines) in states.items():
            keep_least(after, state, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            broken = 5 if fault else 0
            if role[:1] and role[0] in PATTERN_NEXT[state]:
                keep_least(after, role[0], (cost + broken, audit + "K", (*lines, f"{role}:{text}")))
            for new in ("user", "assistant"):
                if new[0] in PATTERN_NEXT[state]:
                    keep_least(after, new[0], (cost + broken + 1, audit + "R", (*lines, f"{new}:{text}")))
        states = inserted(after)
    cost, audit, lines = min(states[state] for state in ("", "a") if state in states)
    return cost, audit, "\n".join(lines)


def conversation(seed: int, turns: int) -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(seed)
    texts = ["Hello there.", "What is it?", "It broke off", "", " \n", "Yes!", "No.", "Why? ", None]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    return [(rng.choice([i, i, i, i // 2, None]), rng.choice(roles), rng.choice(texts) if rng.random() < .5
             else f"Line {rng.randrange(99)}.") for i in range(turns)]


def in_order(rows):
    return sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))


def expected(rows):
    rows = in_order(rows)
    cost, audit, text = least_edits([row[1:] for row in rows])
    numbers = {row[0] for row in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return gaps, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest(), text


def test_searches_that_meet_find_the_least_audit():
    """Every code of up to four turns, against all edits there are."""
    letters = {"u": ("user", "x."), "a": ("assistant", "x."), "s": ("system", "x."), "U": ("user", "x"),
               "-": ("user", "")}
    for n in range(1, 5):
        for code in itertools.product(letters, repeat=n):
            turns = [(letters[c][0], (letters[c][1] and f"{i}") + letters[c][1]) for i, c in enumerate(code)]
            want = least_edits(turns)[:2]
            assert cheapest_edits("".join(code), NOTHING, tuple(ENDINGS.items())) == want, code


@pytest.mark.parametrize("piece_turns", [1024, 5])
def test_repair_equals_brute_force(spark, piece_turns):
    """With small pieces, most conversations are repaired in parts."""
    chats = {i: conversation(i, n) for i, n in enumerate([1, 2, 3, 4, 5, 6, 8, 11, 23, 40, 64])}
    chats[None] = conversation(99, 7)
    rows = [(i, *turn, "clash") for i, chat in chats.items() for turn in chat]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string")
    report, repaired = repair_conversations(table.repartition(3), piece_turns)
    found = {row["conv_id"]: row for row in report.collect()}
    pieces = {}
    for row in sorted(repaired.collect(), key=lambda r: r["piece"]):
        pieces.setdefault(row["conv_id"], []).extend(f"{t['role']}:{t['text']}" for t in row["turns"])
    assert set(found) == set(chats)
    for i, row in found.items():
        gaps, illegal, cost, audit, digest, text = expected(chats[i])
        assert (row["gaps"], row["illegal"], row["cost"], row["audit"]) == (gaps, illegal, cost, audit), i
        assert row["repaired_sha256"] == digest and "\n".join(pieces[i]) == text


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert [part.count() for part in repair_conversations(none)] == [0, 0]
