"""Repaired conversations against a plain search over all edits."""

import hashlib
import random
from functools import cache

import pytest

from geoevents.llm.conversation_repair import repair_report, repaired_pieces, repaired_turns

SCHEMA = "text string, conv_id long, turn long, role string, cost string"
SPACES = " \t\n\x0b\f\r"


def plain(rows):
    """One conversation's report by trying every edit at every turn."""
    rows = sorted([(turn is not None, turn or 0, role or "", text or "") for text, _, turn, role, _ in rows])
    kinds = []
    for k, (_, _, role, text) in enumerate(rows):
        body = text.rstrip(SPACES)
        kinds.append("blank" if not body else "duplicate" if (role, text) in [r[2:] for r in rows[:k]] else "" if body[-1] in ".!?" else "truncated")

    @cache
    def best(k, output, inserts=0):
        """The cheapest way on from turn k, after an output whose last role has this initial."""
        ways = []
        following = {"": "us", "s": "u", "u": "a", "a": "u"}[output]
        added = {"u": "user", "a": "assistant"}[following[0]]
        if k == len(rows) and output in ("", "a"):
            ways.append((0, "", ()))
        if inserts < 3:
            cost, audit, turns = best(k, following[0], inserts + 1)
            ways.append((cost + 3, "I" + audit, ((added, ""), *turns)))
        if k < len(rows):
            _, _, role, text = rows[k]
            cost, audit, turns = best(k + 1, output)
            ways.append((cost + 4, "D" + audit, turns))
            if kinds[k] not in ("blank", "duplicate"):
                extra = 3 * (kinds[k] == "truncated")
                if role and role[0] in following:
                    cost, audit, turns = best(k + 1, role[0])
                    ways.append((cost + extra, "K" + audit, ((role, text), *turns)))
                cost, audit, turns = best(k + 1, following[0])
                ways.append((cost + extra + 3, "R" + audit, ((added, text), *turns)))
        return min(ways, default=(10 ** 9, "", ()))

    for k in range(len(rows), 0, -1):
        for output in ("", "s", "u", "a"):
            best(k, output)
    cost, audit, turns = best(0, "")
    numbers = {turn for known, turn, _, _ in rows if known}
    initials = [role[:1] for _, _, role, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[kinds.count(x) for x in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()), turns


def made_up_rows():
    """Made-up conversations, most of them damaged, one long, and rows that lack a value."""
    rng = random.Random(3)
    rows = []
    for c in range(80):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13, 60]) if c else 300):
            role = ["user", "assistant"][turn % 2] if rng.random() < 0.8 else rng.choice(["system", "user", "assistant", "tool", "", None])
            text = rng.choice([f"Turn {turn}.", f"Turn {turn}?\n ", "Yes!", "Breaks o", "", " \n", None]) if rng.random() < 0.5 else f"Text {turn}."
            rows.append((text, c, None if rng.random() < 0.03 else turn + (rng.random() < 0.05), role, None))
    return rows + [("Lost.", None, 0, "user", None)]


@pytest.mark.parametrize("piece_turns", [4096, 5, 1])
def test_repair_equals_plain_search(spark, piece_turns):
    rows = made_up_rows()
    turns = spark.createDataFrame(rows, SCHEMA)
    expected = {c: plain([r for r in rows if r[1] == c]) for c in range(80)}
    assert {r[0]: tuple(r[1:]) for r in repair_report(turns, piece_turns).collect()} == {c: report for c, (report, _) in expected.items()}
    found = repaired_turns(repaired_pieces(turns, piece_turns)).orderBy("conv_id", "part", "piece", "place").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in found] == [(c, *turn) for c, (_, repaired) in expected.items() for turn in repaired]


def test_no_rows_and_all_deleted(spark):
    turns = spark.createDataFrame([(" ", 1, 0, "user", None), (None, 1, None, None, None)], SCHEMA)
    assert repair_report(turns.limit(0)).count() == 0
    assert [tuple(r) for r in repair_report(turns).collect()] == [(1, 0, 2, 0, 0, 1, 8, "DD", hashlib.sha256(b"").hexdigest())]
