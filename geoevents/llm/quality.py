"""Rules that reject documents which don't read like prose.

Two kinds of rules: counts of short, repeating or symbol-ridden text, and the
distance of a text from its language.  For the latter, each language has two
reference histograms, gathered from the whole corpus: shares of character
classes, and shares of its most common words.  A document is compared with the
nearest language by Jensen-Shannon distance; texts too short for stable
histograms are not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from geoevents.llm.storage import identified, written
from geoevents.llm.text_batches import ODD, SPACE, Texts, mix, pieces, shingles, span_hashes, EXACT_CASE
from geoevents.sources.tables import read_lines_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == 10

# Character classes: lower case, upper case, digit, space, newline, sentence marks, other ASCII, other scripts' bytes.
CLASSES = np.full(256, 6)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[[9, 11, 12, 13, 32]], CLASSES[10] = 0, 1, 2, 3, 4
CLASSES[list(b".,;:!?'\"()-")] = 5
CLASSES[128:] = 7
N_CLASSES = 8

COMMON_WORDS = 40
# A task passes its word counts on when it holds so many.
HELD_COUNTS = 1 << 18


@dataclass(frozen=True)
class Limits:
    """Longest distances at which a document is kept, and the lengths from which they are measured."""

    characters: float = 0.262
    words: float = 0.43
    least_characters: int = 200
    least_words: int = 50


def per_text(mask: np.ndarray, piece: Texts) -> np.ndarray:
    """How many bytes of each text the mask marks."""
    sums = np.concatenate([[0], np.cumsum(mask)])
    return sums[piece.offsets[1:]] - sums[piece.offsets[:-1]]


def class_counts(piece: Texts) -> np.ndarray:
    """Characters per class in each text; of a character of several bytes, the first counts."""
    kind = CLASSES[piece.data]
    first = (piece.data & 0xC0) != 0x80
    return np.stack([per_text((kind == k) & first, piece) for k in range(N_CLASSES)], 1)


def counts(piece: Texts) -> dict[str, np.ndarray]:
    """Exact counts of each text: words, their characters, symbols, repeated lines and words in repeated runs of three."""
    row, starts, _ = piece.spans(SPACE)
    _, words = piece.words(fold_case=False)
    runs_row, runs, first = shingles(row, words, 3)
    order = np.argsort(mix(runs_row.astype(np.uint64) * ODD) ^ runs, kind="stable")
    same = np.zeros(len(order), bool)
    if len(order):
        equal = (runs[order][1:] == runs[order][:-1]) & (runs_row[order][1:] == runs_row[order][:-1])
        same[order[1:][equal]] = same[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[first[same] + k] = True
    line_row, line_start, line_end = piece.spans(NEWLINE)
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_row, lines = line_row[filled], span_hashes(EXACT_CASE[piece.data], line_start, line_end)[filled]
    distinct = np.unique(mix(line_row.astype(np.uint64) * ODD) ^ lines, return_index=True)[1]
    return {
        "n_words": np.bincount(row, minlength=len(piece)),
        "word_chars": per_text(~SPACE[piece.data] & ((piece.data & 0xC0) != 0x80), piece),
        "n_symbols": per_text(SYMBOLS[piece.data], piece),
        "n_dup_lines": np.bincount(line_row, minlength=len(piece)) - np.bincount(line_row[distinct], minlength=len(piece)),
        "n_repeat_words": np.bincount(row[covered], minlength=len(piece)),
    }


def distance(counted: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from a histogram of shares."""
    shares = counted / np.maximum(counted.sum(1, keepdims=True), 1)
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.nan_to_num(shares * np.log2(shares / middle)) + np.nan_to_num(reference * np.log2(reference / middle))
    return np.sqrt(np.clip(parts.sum(1) / 2, 0, 1))


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, the counts of character classes and of all words of the task's texts.

    Rows that aren't words have a class as their key, or N_CLASSES for the number of all words.
    A word has several rows if the task's counts are passed on in parts.
    """
    totals: dict[str, np.ndarray] = {}
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def rows(lang: str, is_word: bool, keys: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(np.full(len(keys), is_word)), pa.array(keys.view(np.int64)),
                                           pa.array(number.astype(np.int64))], ["lang", "is_word", "key", "n"])

    def words_held() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            keys, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
            yield rows(lang, True, keys, np.bincount(place, np.concatenate([part[1] for part in parts]), len(keys)))
        held.clear()

    for batch in batches:
        for piece in pieces(batch["text"]):
            langs = np.array([x or "" for x in batch["lang"].slice(piece.first_row, len(piece)).to_pylist()], object)
            row, words = piece.words()
            kinds = class_counts(piece)
            for lang in set(langs.tolist()):
                here = langs == lang
                own = words[here[row]]
                totals[lang] = totals.get(lang, 0) + np.append(kinds[here].sum(0), len(own))
                held.setdefault(lang, []).append(np.unique(own, return_counts=True))
            if sum(len(part[0]) for parts in held.values() for part in parts) >= HELD_COUNTS:
                yield from words_held()
    yield from words_held()
    for lang, total in totals.items():
        yield rows(lang, False, np.arange(N_CLASSES + 1), total)


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: shares of character classes, its COMMON_WORDS commonest words' hashes, and their shares (all others last)."""
    rows = documents.select("text", "lang").mapInArrow(summarize, "lang string, is_word boolean, key long, n long")
    rows = written(rows.groupBy("lang", "is_word", "key").agg(F.sum("n").alias("n")), "language-summaries")
    rank = F.expr("row_number() OVER (PARTITION BY lang ORDER BY n DESC, key)")
    words = rows.where("is_word").withColumn("place", rank).where(F.col("place") <= COMMON_WORDS).drop("place")
    top = rows.where("NOT is_word").union(words).toArrow().to_pylist()
    found = {}
    for lang in {x["lang"] for x in top} - {""}:
        plain = {x["key"]: x["n"] for x in top if x["lang"] == lang and not x["is_word"]}
        words = {x["key"]: x["n"] for x in top if x["lang"] == lang and x["is_word"]}
        if not words:
            continue
        classes = np.array([plain.get(k, 0) for k in range(N_CLASSES)], float)
        keys = np.array(sorted(words, key=lambda k: np.int64(k).view(np.uint64)), np.int64).view(np.uint64)
        shares = np.array([words[k] for k in keys.view(np.int64).tolist()] + [0.0])
        shares[-1] = max(plain[N_CLASSES] - shares.sum(), 0)
        found[lang] = classes / classes.sum(), keys, shares / shares.sum()
    return found


def judge(references: dict, limits: Limits) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                found = counts(piece)
                kinds, (row, words) = class_counts(piece), piece.words()
                characters, common = np.ones(len(piece)), np.ones(len(piece))
                for shares, keys, word_shares in references.values():
                    place = np.searchsorted(keys, words)
                    place[(place == len(keys)) | (keys[np.minimum(place, len(keys) - 1)] != words)] = len(keys)
                    table = np.bincount(row * (len(keys) + 1) + place, minlength=len(piece) * (len(keys) + 1)).reshape(len(piece), -1)
                    characters = np.minimum(characters, distance(kinds, shares))
                    common = np.minimum(common, distance(table, word_shares))
                failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
                odd = (characters > limits.characters) & (kinds.sum(1) >= limits.least_characters)
                odd |= (common > limits.words) & (found["n_words"] >= limits.least_words)
                if not references:
                    odd[:] = False
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(piece.first_row, len(piece)), *(pa.array(x.astype(np.int64)) for x in found.values()),
                     pa.array(failed), pa.array(~failed & ~odd), pa.array(characters), pa.array(common)],
                    ["doc_id", *found, "base_failed", "kept", "class_distance", "word_distance"])
    return run


def judge_quality(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """A row per document with its counts, its distances from the nearest language, and whether it is kept.

    Null texts have no words and fail, as all of under 50 words do, and those
    with more than half of their words in repeated runs of three.  Documents
    without a language add to no reference.  Rows without a doc_id are left out.
    """
    documents = identified(documents, "doc_id", "text", "lang")
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
             "base_failed boolean, kept boolean, class_distance double, word_distance double"
    return documents.drop("lang").mapInArrow(judge(language_references(documents), limits), schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(read_lines_table(spark, sf_dir, "documents"))
