"""Repair of damaged conversations by the cheapest edits, found by a parallel Viterbi search.

A sound conversation is empty, or takes turns between user and assistant, the
assistant last, perhaps after one system turn.  Turns may be kept, given
another role, deleted or inserted.  The search runs backward over a
conversation and keeps, for each state of that pattern, what the rest will cost.

Long conversations are searched in pieces at the same time.  Each piece starts
from guessed costs.  Later passes run a piece again whose successor turned out
otherwise, until no costs change but by a constant, which alters no decision;
that takes few passes, as a piece's start hardly depends on what follows its
end.  The stitched costs then lead forward to the cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from geoevents.llm.storage import identified, small_side, written

PIECE_TURNS = 4096
PIECE_BYTES = 4 << 20
SPACES = " \t\n\x0b\f\r"
LEADING = 64

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3

# States of the pattern: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
INSERTED = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
# What is still to be inserted at the end of a conversation, by state.
FINISH = (0, 2 * INSERT, INSERT, 0)
GUESS = (0, 0, 0, 0)

PIECES = ("conv_id long, part int, piece int, marks string, lowest long, highest long, turns long, roles array<string>, texts array<string>")
SEARCH = "conv_id long, part int, piece int, marks string, last boolean, after array<int>, before array<int>"
ENTRIES = "conv_id long, part int, piece int, last boolean, after array<int>, entry int"
REPAIRED = ("conv_id long, part int, piece int, marks string, lowest long, highest long, turns long, initials string, "
            "edits string, cost long, roles array<string>, texts array<string>")
DIGESTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def marked(turns: DataFrame) -> DataFrame:
    """Turns with a mark: b for blank, d for a copy of an earlier turn, else s, u, a or o by role, as a capital if the text breaks off."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    copies = Window.partitionBy("conv_id", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))).orderBy("turn")
    body, initial = F.rtrim("text", F.lit(SPACES)), F.left("role", F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return turns.withColumn("seen", F.row_number().over(copies) > 1).withColumn(
        "mark", F.when(body == "", "b").when(F.col("seen"), "d").when(F.right(body, F.lit(1)).isin(".", "!", "?"), kind).otherwise(F.upper(kind))).drop("seen")


def packed(rows: list[dict], part: int, piece: int) -> dict:
    known = [row["turn"] for row in rows if row["turn"] is not None]
    return {"conv_id": rows[0]["conv_id"], "part": part, "piece": piece, "marks": "".join([row["mark"] for row in rows]),
            "lowest": min(known, default=None), "highest": max(known, default=None), "turns": len(set(known)),
            "roles": [row["role"] for row in rows], "texts": [row["text"] for row in rows]}


def cut(piece_turns: int) -> Callable:
    """Sorted turns to pieces of conversations, each of a bounded number of turns and bytes or of one turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, part, piece, held, size = arrow_schema(PIECES), TaskContext.get().partitionId(), 0, [], 0
        done: list[dict] = []
        done_size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["conv_id"] != held[0]["conv_id"] or len(held) >= piece_turns or size + len(row["text"]) > PIECE_BYTES):
                    done.append(packed(held, part, piece))
                    done_size += size
                    piece, size, held = piece + 1, 0, []
                if done_size > PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done, done_size = [], 0
                held.append(row)
                size += len(row["text"])
        yield pa.RecordBatch.from_pylist(done + ([packed(held, part, piece)] if held else []), schema)
    return run


@cache
def edits(mark: str, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn in a state besides inserting one before it: letter, cost and next state."""
    found = [("D", DELETE, state)]
    if mark not in "bd":
        unfinished = UNFINISHED * mark.isupper()
        if (state, mark.lower()) in KEPT:
            found.append(("K", unfinished, KEPT[state, mark.lower()]))
        found.append(("R", REROLE + unfinished, INSERTED[state]))
    return found


def costs(mark: str, after: tuple[int, ...]) -> list[int]:
    """The cost from each state on, given those behind the turn."""
    found = [min(cost + after[state] for _, cost, state in edits(mark, start)) for start in range(4)]
    for _ in range(2):
        found = [min(cost, INSERT + found[INSERTED[start]]) for start, cost in enumerate(found)]
    return found


@cache
def before(mark: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn, less the smallest: only differences matter, and few of them exist."""
    found = costs(mark, after)
    return tuple(cost - min(found) for cost in found)


@cache
def cheapest(mark: str, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The edits at a turn, ending with that of the turn itself, their cost and the next state; the smallest letters among equals."""
    found, letters, spent = costs(mark, after), "", 0
    while True:
        options = sorted([*[(letter, cost, following, after[following]) for letter, cost, following in edits(mark, state)],
                          ("I", INSERT, INSERTED[state], found[INSERTED[state]])])
        letter, cost, state, _ = next(x for x in options if x[1] + x[3] == found[state])
        letters, spent = letters + letter, spent + cost
        if letter != "I":
            return letters, spent, state


def searched(marks: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs behind each turn of a piece, preceded by those before its first."""
    found = [after]
    for mark in reversed(marks):
        found.append(before(mark, found[-1]))
    return found[::-1]


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs each piece whose following costs aren't those that it was run with."""
    schema = arrow_schema(SEARCH)
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["wanted"] != row["after"]:
                row["after"], row["before"] = row["wanted"], searched(row["marks"], tuple(row["wanted"]))[0]
        yield pa.RecordBatch.from_pylist(rows, schema)


def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each piece is entered, from the pieces of a conversation in order."""
    conversation, state = None, START
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            state = state if row["conv_id"] == conversation else START
            conversation, row["entry"] = row["conv_id"], state
            for mark, after in zip(row["marks"], searched(row["marks"], tuple(row["after"]))[1:]):
                state = cheapest(mark, after, state)[2]
        yield pa.RecordBatch.from_pylist(rows, arrow_schema(ENTRIES))


def entries(pieces: DataFrame) -> DataFrame:
    """For conversations of several pieces: the state in which each piece is entered, and the costs behind it."""
    order = Window.partitionBy("conv_id").orderBy("part", "piece")
    several = pieces.groupBy("conv_id").count().where("count > 1").select("conv_id")
    finish, guess = (F.array(*[F.lit(cost) for cost in known]) for known in (FINISH, GUESS))
    none = F.lit(None).cast("array<int>")
    found = (pieces.select("conv_id", "part", "piece", "marks").join(small_side(several), "conv_id")
             .withColumn("last", F.lead("piece").over(order).isNull()).withColumn("after", none).withColumn("before", none)
             .withColumn("wanted", F.when(F.col("last"), finish).otherwise(guess)))
    while True:
        found = written(found.mapInArrow(search, SEARCH), "repair-costs").withColumn(
            "wanted", F.when(F.col("last"), finish).otherwise(F.lead("before").over(order)))
        if found.where("wanted != after").isEmpty():
            return found.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(enter, ENTRIES)


def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces and the states in which they are entered to repaired pieces."""
    schema = arrow_schema(REPAIRED)
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            after, state = tuple(row["after"] or FINISH), row["entry"] or START
            letters, cost, roles, texts = [], 0, [], []
            for mark, role, text, following in zip(row["marks"], row["roles"], row["texts"], searched(row["marks"], after)[1:]):
                done, spent, end = cheapest(mark, following, state)
                letters.append(done)
                cost += spent
                for letter in done:
                    state = INSERTED[state] if letter in "IR" else state if letter == "D" else end
                    if letter != "D":
                        roles.append(role if letter == "K" else ROLES[state])
                        texts.append("" if letter == "I" else text)
            while row["last"] is not False and state in (SYSTEM, USER):
                state = INSERTED[state]
                letters.append("I")
                cost += INSERT
                roles.append(ROLES[state])
                texts.append("")
            row |= {"initials": "".join([role[:1] or "-" for role in row["roles"]]), "edits": "".join(letters), "cost": cost, "roles": roles, "texts": texts}
            yield pa.RecordBatch.from_pylist([row], schema)


def repaired_pieces(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Conversations repaired by the cheapest edits, in pieces ordered by part and piece.

    edits has a letter for each edit in order: K keeps a turn, R gives it the role
    user or assistant (cost 3), D deletes it (4), I inserts one without text (3).
    Blank turns and copies of earlier turns of the conversation must go; a turn
    whose text doesn't end in a full stop, exclamation or question mark costs 3 if
    it stays.  Among equally cheap repairs the letters that sort first win.  roles
    and texts are the repaired turns, cost what their edits cost; marks (see
    marked), initials of roles and the numbers of turns describe what was given.

    Turns are ordered by turn, those without a number first, and by role and text
    where it repeats.  Null roles and texts are empty, and an empty role can't be
    kept.  Rows without a conv_id are left out; an empty table has no pieces.
    """
    key = ["conv_id", "turn", "role", F.left("text", F.lit(LEADING))]
    given = marked(identified(turns, "conv_id", "turn", "role", "text"))
    pieces = written(given.repartitionByRange(*key).sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut(piece_turns), PIECES), "repair-pieces")
    return pieces.join(small_side(entries(pieces)), ["conv_id", "part", "piece"], "left").mapInArrow(repair, REPAIRED)


def repaired_turns(pieces: DataFrame) -> DataFrame:
    """The turns of repaired pieces: conv_id, part, piece and place to order them by, role and text."""
    return pieces.select("conv_id", "part", "piece", F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "turn")).select(
        "conv_id", "part", "piece", "place", F.col("turn.roles").alias("role"), F.col("turn.texts").alias("text"))


class Report:
    """Sums up a conversation from its repaired pieces in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.lowest, self.highest, self.turns, self.initial = conv_id, None, None, 0, ""
        self.marks, self.illegal, self.cost, self.audit, self.digest, self.empty = dict.fromkeys("bdt", 0), 0, 0, [], hashlib.sha256(), True

    def add(self, row: dict) -> None:
        self.marks["b"] += row["marks"].count("b")
        self.marks["d"] += row["marks"].count("d")
        self.marks["t"] += sum(map(str.isupper, row["marks"]))
        initials = self.initial + row["initials"]
        self.illegal += sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        self.initial = initials[-1]
        if row["lowest"] is not None:
            self.turns += row["turns"] - (row["lowest"] == self.highest)
            self.lowest, self.highest = row["lowest"] if self.lowest is None else self.lowest, row["highest"]
        self.cost += row["cost"]
        self.audit.append(row["edits"])
        for role, text in zip(row["roles"], row["texts"]):
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def result(self) -> dict:
        return {"conv_id": self.conv_id, "gaps": 0 if self.lowest is None else self.highest - self.lowest + 1 - self.turns, "blank": self.marks["b"],
                "duplicate": self.marks["d"], "truncated": self.marks["t"], "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired pieces in order to a row per conversation."""
    current = None
    for batch in batches:
        done = []
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            if current is None or row["conv_id"] != current.conv_id:
                done += [current.result()] if current else []
                current = Report(row["conv_id"])
            current.add(row)
        yield pa.RecordBatch.from_pylist(done, arrow_schema(DIGESTS))
    if current:
        yield pa.RecordBatch.from_pylist([current.result()], arrow_schema(DIGESTS))


def repair_report(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row per conversation: its faults, the edits of its cheapest repair and a digest of the repaired turns.

    gaps counts the numbers missing between the lowest and the highest turn;
    blank, duplicate and truncated count turns by their first fault; illegal
    counts neighbours whose roles can't follow each other.
    """
    pieces = repaired_pieces(turns, piece_turns)
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(report, DIGESTS)
