"""The tree of conversations against a plain dictionary of prefixes."""

import hashlib
import random
import re

import pytest

from geoevents.llm.conversation_tree import COLUMNS, conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, n_children string"


def plain(rows, conversations):
    """Every prefix with its members, from dictionaries."""
    turns = {c: [] for c in conversations}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}

    def saved(p):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        return (len(members[p]) - 1) * words + sum(map(saved, children[p]))

    def leaves(p):
        return sum(map(leaves, children[p])) or 1

    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves(p), saved(p),
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if paths[c] == p).encode()).hexdigest()) for p, m in members.items())


def made_up_rows(seed):
    """Made-up conversations that share beginnings of up to eight turns, with copies and rows that lack a value."""
    rng = random.Random(seed)
    rows = []
    for c in range(60):
        shared = rng.randrange(8)
        for turn in range(rng.randrange(1, 12)):
            text = f"turn {turn} x" if turn < shared else rng.choice(["a b", "c", "", "d  e\n f"])
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", text, None))
    rows += [(c + 100, turn, role, text, x) for c, turn, role, text, x in rows if c < 9]
    rows += [(200, None, None, None, None), (200, 1, "user", None, None), (200, 1, "user", None, None), (None, 0, "user", "lost", None)]
    rows += [(201, turn, "user", "same", None) for turn in range(30)] + [(202, turn, "user", "same", None) for turn in range(29)]
    return rows


@pytest.mark.parametrize("container_paths", [20_000, 7, 1])
def test_tree_equals_plain_prefixes(spark, container_paths):
    rows = made_up_rows(container_paths)
    conversations = sorted({r[0] for r in rows if r[0] is not None} | {300, 301})
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long"), container_paths)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain(rows, conversations)


def test_no_and_one_conversation(spark):
    rows = spark.createDataFrame([(5, 0, "user", "hi there", None)], SCHEMA)
    assert conversation_tree(rows.limit(0)).count() == 0
    assert sorted(tuple(r)[:7] for r in conversation_tree(rows).collect()) == [(5, 0, None, 1, 1, 1, 0), (5, 1, 5, 1, 0, 1, 0)]
