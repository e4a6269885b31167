"""Scores texts by prediction by partial matching, learned from a whole corpus.

The model holds all byte contexts of the corpus, up to ORDER bytes long, with
counts of the byte that follows.  A byte seen after a context has its share of the
count; the rest, estimated from the number of different bytes seen there, goes to
the next shorter context, which leaves out the bytes that the longer one has
already seen.

A byte's chance thus depends on the run of bytes that it ends, ORDER + 1 long.  The
chances of common runs, at most COMMON_RUNS, are sent to every task; the others are
looked up by a join, in which no run of the corpus is frequent.

A unigram model of whole words is scored beside it for comparison, with at most
COMMON_WORDS sent to every task and the others joined in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from geoevents.llm.storage import identified, written
from geoevents.llm.text_batches import Texts, pieces
from geoevents.sources.tables import read_lines_table

ORDER = 5
COMMON_RUNS = 1 << 21
COMMON_WORDS = 1 << 21
# Stands before and after every text; no byte of UTF-8.
EDGE = 255
END_WORD = np.uint64(0x9D8AE5C1F04B7263)


def byte_runs(piece: Texts) -> np.ndarray:
    """Each byte and each text's end, in order, as a key of it and the ORDER bytes before it."""
    data = np.full(len(piece.data) + ORDER * len(piece) + 1, EDGE, np.uint8)
    row = np.repeat(np.arange(1, len(piece) + 1), np.diff(piece.offsets))
    data[np.arange(len(piece.data)) + ORDER * row] = piece.data
    keys = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        keys = keys << 8 | data[k:len(data) - ORDER + k]
    # Of the edges between two texts, only the first is predicted, as the end of the text before.
    wanted = np.ones(len(keys), bool)
    between = piece.offsets[1:-1] + ORDER * np.arange(1, len(piece))
    for k in range(1, ORDER):
        wanted[between + k - ORDER] = False
    return keys[wanted]


def words_with_ends(piece: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, then of one end per text."""
    row, words = piece.words()
    return np.concatenate([row, np.arange(len(piece))]), np.concatenate([words, np.full(len(piece), END_WORD)])


class Tally:
    """Counts of 64-bit keys, added up in sorted arrays."""

    def __init__(self) -> None:
        self.keys, self.counts, self.parts = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        if sum(len(part[0]) for part in self.parts) > max(2_000_000, len(self.keys)):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(part[0] for part in self.parts)])
        counts = np.concatenate([self.counts, *(part[1] for part in self.parts)])
        self.keys, place = np.unique(keys, return_inverse=True)
        self.counts, self.parts = np.bincount(place, counts, len(self.keys)).astype(np.int64), []


def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to counts of words, and of byte runs of ORDER + 1."""
    words, runs = Tally(), Tally()
    for batch in batches:
        for piece in pieces(batch["text"]):
            words.add(words_with_ends(piece)[1])
            runs.add(byte_runs(piece).view(np.uint64))
    for is_word, tally in ((True, words), (False, runs)):
        tally.merge()
        for k in range(0, len(tally.keys), 100_000):
            keys = tally.keys[k:k + 100_000].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys), pa.array(tally.counts[k:k + 100_000])],
                                             ["is_word", "key", "n"])


def followers(runs: DataFrame) -> DataFrame:
    """Counts of the bytes after every context of 0 to ORDER bytes, from counts of runs.

    key is the context with the byte, kinds the number of different bytes after
    the context, and whole the context's count with kinds added.
    """
    endings = F.array(*(F.struct(F.lit(k).alias("length"), F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")) for k in range(ORDER + 1)))
    context = Window.partitionBy("length", "context")
    return (runs.select(F.explode(endings).alias("run"), "n").groupBy("run.length", "run.key").agg(F.sum("n").alias("n"))
            .withColumn("context", F.expr("shiftright(key, 8)"))
            .withColumn("kinds", F.count("*").over(context)).withColumn("whole", F.sum("n").over(context) + F.col("kinds")))


def context_shares(seen: DataFrame) -> DataFrame:
    """Per context, the log10 factor from the next shorter context's chance of a byte that it hasn't seen to its own."""
    below = seen.select((F.col("length") + 1).alias("length"), F.col("key").alias("ending"), F.col("n").alias("n_below"), F.col("whole").alias("whole_below"))
    sums = (seen.withColumn("ending", F.expr("key & (shiftleft(1L, 8 * length) - 1)")).join(below, ["length", "ending"], "left")
            .groupBy("length", "context").agg(*(F.max(name).alias(name) for name in ("kinds", "whole", "whole_below")), F.sum("n_below").alias("n_below")))
    # Without any context, all 256 bytes are equally likely.
    left = F.coalesce(F.col("whole_below") / (F.col("whole_below") - F.col("n_below")), 1 / F.greatest(256 - F.col("kinds"), F.lit(1)))
    return sums.select("length", "context", F.log10(F.col("kinds") / F.col("whole") * left).alias("share"))


def unseen_chances(keys: DataFrame, seen: DataFrame) -> DataFrame:
    """The log10 chances of runs that the corpus doesn't have, from the shorter runs and contexts that it has."""
    run, context = range(ORDER + 1), range(ORDER + 1, 2 * ORDER + 2)
    parts = [F.struct(F.lit(run[k]).alias("part"), F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("value")) for k in range(ORDER + 1)]
    parts += [F.struct(F.lit(context[k]).alias("part"), F.expr("shiftright(key, 8)").bitwiseAND((1 << 8 * k) - 1).alias("value")) for k in range(ORDER + 1)]
    asked = keys.select("key", F.inline(F.array(*parts)))
    shares = seen.select(F.col("length").alias("part"), F.col("key").alias("value"), F.log10(F.col("n") / F.col("whole")).alias("share")).union(
        context_shares(seen).select(F.col("length") + ORDER + 1, "context", "share"))
    # Many runs share their last bytes, of which there are few: at most 2 * (256 + 65,536) rows.
    short = F.col("part").isin(run[0], run[1], context[0], context[1])
    found = (asked.where(short).join(F.broadcast(shares.where(short)), ["part", "value"], "left")
             .union(asked.where(~short).join(shares.where(~short), ["part", "value"])))
    found = found.groupBy("key").agg(*(F.max(F.when(F.col("part") == k, F.col("share"))).alias(f"share_{k}") for k in (*run, *context)))
    chance = F.lit(0.0)
    for k in range(ORDER + 1):
        none = -math.log10(256) if k == 0 else 0.0
        chance = F.coalesce(f"share_{run[k]}", F.coalesce(f"share_{context[k]}", F.lit(none)) + chance)
    return found.select("key", chance.alias("chance"))


def score(words: tuple[np.ndarray, np.ndarray], runs: tuple[np.ndarray, np.ndarray]) -> Callable:
    """Documents to their scores by common words' counts and common runs' chances, both with sorted keys.

    row numbers the documents; other_words and other_runs hold what isn't common.
    """
    def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, and whether it has one."""
        if not len(known):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        distinct, back = np.unique(keys, return_inverse=True)
        place = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        has = known[place] == distinct
        return np.where(has, values[place], 0)[back], has[back]

    def others(row: np.ndarray, keys: np.ndarray, size: int) -> pa.ListArray:
        order = np.argsort(row, kind="stable")
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[order], np.arange(size + 1)).astype(np.int32)), pa.array(keys[order].view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in pieces(batch["text"]):
                size = len(piece)
                row, keys = words_with_ends(piece)
                number, known = looked_up(keys, *words)
                run_row, run_keys = np.repeat(np.arange(size), np.diff(piece.offsets) + 1), byte_runs(piece)
                chance, seen = looked_up(run_keys, *runs)
                numbers_of_rows, first = np.arange(first, first + size), first + size
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers_of_rows), batch["doc_id"].slice(piece.first_row, size), pa.array(np.bincount(row, minlength=size)),
                    pa.array(np.bincount(row[known], minlength=size)), pa.array(np.bincount(row, np.log10(number + 1), size)),
                    pa.array(np.bincount(run_row, chance, size)), others(row[~known], keys[~known], size), others(run_row[~seen], run_keys[~seen], size)],
                    ["row", "doc_id", "n_tokens", "n_known", "common_score", "run_score", "other_words", "other_runs"])
    return run


def sorted_columns(rows: DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The two columns of a bounded table, in order of the first as the given kind of integer."""
    table = rows.toArrow()
    keys, values = table[0].to_numpy().view(kind), table[1].to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every document by models of the training texts.

    n_tokens counts words and one end per text; n_known those that the training
    texts have; train_tokens theirs.  base_score sums the words' log10 shares,
    with one added to every count; score is the byte model's log10 probability
    of the text.  A null text is empty.  Repeated rows are scored each; rows
    without a doc_id are left out.
    """
    counts = written(training.select("text").mapInArrow(count, "is_word boolean, key long, n long")
                     .groupBy("is_word", "key").agg(F.sum("n").alias("n")), "counts")
    words, runs = counts.where("is_word").select("key", "n"), counts.where("NOT is_word").select("key", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    seen = written(followers(runs), "followers")
    chances = seen.where(F.col("length") == ORDER).select("key", F.log10(F.col("n") / F.col("whole")).alias("chance"), "n")

    scored = written(identified(documents, "doc_id", "text").mapInArrow(
        score(sorted_columns(words.where(F.col("n") >= tokens / COMMON_WORDS), np.uint64),
              sorted_columns(chances.where(F.col("n") >= total / COMMON_RUNS).drop("n"), np.int64)),
        "row long, doc_id long, n_tokens long, n_known long, common_score double, run_score double, other_words array<long>, other_runs array<long>"), "scores")
    rare = words.where(F.col("n") < tokens / COMMON_WORDS)
    found = (scored.select("row", F.explode("other_words").alias("key"))
             .join(rare.hint("shuffle_hash"), "key").groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score")))
    other_runs = scored.select("row", F.explode("other_runs").alias("key"))
    asked = written(other_runs.select("key").distinct().join(chances.drop("n"), "key", "left"), "other-runs")
    asked = asked.where("chance IS NOT NULL").union(unseen_chances(asked.where("chance IS NULL").select("key"), seen))
    rare_runs = other_runs.join(asked.hint("shuffle_hash"), "key").groupBy("row").agg(F.sum("chance").alias("rare_run_score"))
    return scored.join(found, "row", "left").join(rare_runs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + kinds + 1)))).alias("base_score"),
        (F.col("run_score") + F.coalesce("rare_run_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's scores by models of six sevenths of the documents; the others are marked as held out."""
    documents = read_lines_table(spark, sf_dir, "documents")
    held_out = F.expr("crc32(CAST(CAST(doc_id AS string) AS binary)) % 7 = 2")
    scores = score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
