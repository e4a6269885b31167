"""Language identification by averaged subword embeddings with a linear softmax.

A text's subwords are its runs of two and three bytes, lower-cased and hashed to
a fixed number of rows of an embedding table.  Their mean feeds a softmax over
the languages.  Both tables are trained by stochastic gradient descent on a
bounded sample of labelled texts, whole and in excerpts, so that short texts are
known too.  A part of the sample that isn't trained on sets the temperature of
the probabilities and the one below which a text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from geoevents.llm.storage import identified, small_side
from geoevents.llm.text_batches import Texts, pieces
from geoevents.sources.tables import read_lines_table

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
HASH_BITS = 13
FEATURES = 1 << HASH_BITS
SIZES = (2, 3)
FOLD = np.arange(256, dtype=np.uint32)
FOLD[65:91] += 32


@dataclass(frozen=True)
class Training:
    """Texts sampled per language (the bound of the sample), and how the model is fitted to them."""

    texts_per_language: int = 400
    excerpts: int = 3
    dimensions: int = 12
    epochs: int = 12
    rate: float = 20.0
    batch: int = 64
    held_out: float = 0.2
    rejected: float = 0.001


@dataclass(frozen=True)
class Model:
    """Languages, one score per subword and language (embedding times output weights), and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float


def subwords(piece: Texts) -> np.ndarray:
    """Counts of each text's hashed subwords, one row per text; excerpts of words begin and end at spaces."""
    data = FOLD[piece.data]
    row = np.repeat(np.arange(len(piece)), np.diff(piece.offsets))
    out = np.zeros(len(piece) * FEATURES, np.int64)
    for size in SIZES:
        if len(data) < size:
            continue
        code = np.full(len(data) - size + 1, size, np.uint32)
        for k in range(size):
            code = code * np.uint32(0x01000193) ^ data[k:len(data) - size + 1 + k]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
        inside = row[:len(code)] == row[size - 1:]
        out += np.bincount((row[:len(code)] * FEATURES + code)[inside], minlength=len(out))
    return out.reshape(len(piece), FEATURES)


@dataclass(frozen=True)
class Shares:
    """Each text's shares of its subwords, without those that it lacks, so that many texts take little memory."""

    subword: list[np.ndarray]
    share: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str]) -> Shares:
        out = cls([], [])
        for piece in pieces(pa.array(texts, pa.string()), 1 << 18, 64):
            counted = subwords(piece)
            for row, total in zip(counted, np.maximum(counted.sum(1), 1)):
                found = np.flatnonzero(row)
                out.subword.append(found.astype(np.uint16))
                out.share.append((row[found] / total).astype(np.float32).astype(np.float16))
        return out

    def rows(self, some: np.ndarray, kind: type = np.float32) -> np.ndarray:
        """The chosen texts' shares with a column for every subword."""
        out = np.zeros((len(some), FEATURES), kind)
        for row, n in zip(out, some):
            row[self.subword[n]] = self.share[n]
        return out


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(1, keepdims=True))
    return shifted / shifted.sum(1, keepdims=True)


def fit(texts: list[str], labels: list[str], training: Training) -> Model:
    """The model of the labelled texts; the same texts in the same order give the same model."""
    languages, rng = sorted(set(labels)), np.random.default_rng(7)
    if not languages:
        return Model([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0, 0.0)
    examples, wanted, group = [], [], []
    for n, (text, label) in enumerate(zip(texts, labels)):
        words = text.split()
        parts = [text]
        for _ in range(training.excerpts):
            size = int(2 ** rng.uniform(0, 6))
            start = int(rng.integers(0, max(1, len(words) - size + 1)))
            parts.append(" ".join(words[start:start + size]))
        parts = [part for part in parts if LETTER.search(part)]
        examples += parts
        wanted += [languages.index(label)] * len(parts)
        group += [n] * len(parts)
    if not examples:
        return Model([], np.zeros((FEATURES, 0)), np.zeros(0), 1.0, 0.0)
    wanted = np.array(wanted)
    test = np.array(group) % max(2, round(1 / training.held_out)) == 0
    embedding = rng.normal(0, 0.1, (FEATURES, training.dimensions)).astype(np.float32)
    output, bias = np.zeros((training.dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    learned = np.flatnonzero(~test) if (~test).any() else np.arange(len(examples))
    seen = Shares.of(examples)
    for epoch in range(training.epochs):
        rate = training.rate * (1 - epoch / training.epochs)
        for some in np.array_split(rng.permutation(learned), -(-len(learned) // training.batch)):
            x = seen.rows(some)
            hidden = x @ embedding
            error = softmax(hidden @ output + bias)
            error[np.arange(len(some)), wanted[some]] -= 1
            error /= len(some)
            step = x.T @ (error @ output.T)
            output -= rate * 0.5 * hidden.T @ error
            bias -= 0.1 * error.sum(0)
            embedding -= rate * step
    scores = (embedding @ output).astype(np.float64)
    checked = np.flatnonzero(test) if test.any() else learned
    logits = np.concatenate([seen.rows(checked[k:k + 256], np.float64) @ scores for k in range(0, len(checked), 256)]) + bias
    right = wanted[checked]
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean() for t in 2.0 ** np.arange(-4, 5, 0.5)}
    temperature = min(loss, key=loss.get)
    best = softmax(logits / temperature)
    fair = best.max(1)[best.argmax(1) == right]
    least = min(float(np.quantile(fair, training.rejected)), 0.5) if len(fair) else 0.0
    return Model(languages, scores, bias.astype(np.float64), float(temperature), least)


def train(labelled: DataFrame, training: Training = Training()) -> Model:
    """Fits the model to texts_per_language labelled texts of each language (lang), picked by a hash of doc_id."""
    known = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    place = F.expr("row_number() OVER (PARTITION BY lang ORDER BY xxhash64(doc_id), doc_id)")
    chosen = known.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= training.texts_per_language)
    rows = known.select("doc_id", "text", "lang").join(small_side(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist(), training)


def predict(model: Model) -> Callable:
    """Adds lang_pred, score and accepted to batches that have a text; their other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"], 1 << 19, 256):
                rows = batch.slice(piece.first_row, len(piece))
                letters = np.array([bool(text and LETTER.search(text)) for text in rows["text"].to_pylist()]) & bool(model.languages)
                counted = subwords(piece)
                if model.languages:
                    mean = counted @ model.scores / np.maximum(counted.sum(1, keepdims=True), 1)
                    chance = softmax((mean + model.bias) / model.temperature)
                else:
                    chance = np.zeros((len(piece), 1))
                names = np.array([*model.languages, UNKNOWN], object)
                score = np.where(letters, chance.max(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names[np.where(letters, chance.argmax(1), -1)].tolist(), pa.string()),
                     pa.array(score), pa.array(letters & (score >= model.least))],
                    [*rows.schema.names, "lang_pred", "score", "accepted"])
    return run


def identify_languages(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score (its calibrated probability) and accepted, for every row with a doc_id.

    A null text or one without letters is 'und' with a score of 0, and rejected.
    """
    return identified(documents, "doc_id", "text").mapInArrow(
        predict(model), "doc_id long, text string, lang_pred string, score double, accepted boolean").drop("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a third of them, marked as held out, is never learned from."""
    documents = read_lines_table(spark, sf_dir, "documents")
    held_out = F.expr("crc32(CAST(CAST(doc_id AS string) AS binary)) % 3 = 1")
    return identify_languages(documents, train(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
