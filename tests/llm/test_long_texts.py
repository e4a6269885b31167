"""Texts of two million characters, far longer than the pieces in which operators read them."""

import random

import numpy as np
import pytest

from geoevents.llm import decontamination, language, language_model, quality

ITEM = "which river flows through the middle of the old town and how long is it in total"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(50_000)}" for _ in range(320_000)]
    changed = words[:200_000] + ITEM.split() + words[200_000:]
    texts = [" ".join(words), " ".join(changed), " ".join(rng.sample(words, 300_000)), "short"]
    assert len(texts[0]) > 2_000_000
    return spark.createDataFrame([(n, text, "w") for n, text in enumerate(texts)], "doc_id long, text string, lang string")


def test_counts_and_scores(spark, documents):
    expected = [320_000, 320_000 + len(ITEM.split()), 300_000, 1]
    assert [r.n_words for r in quality.judge_quality(documents).orderBy("doc_id").collect()] == expected
    scores = language_model.score_texts(documents, documents).orderBy("doc_id").collect()
    assert [r.n_tokens for r in scores] == [n + 1 for n in expected] == [r.n_known for r in scores]


def test_benchmark_item_deep_inside(spark, documents):
    benchmark = spark.createDataFrame([(7, ITEM), (8, "words that no document has in this or any other order at all")], "item_id long, text string")
    found = decontamination.benchmark_passages(documents, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in found] == [(1, 7, 200_000)]


def test_language(documents):
    model = language.fit(["w1 w22 w333 " * 20, "der die das und " * 20] * 10, ["a", "b"] * 10, language.Training())
    assert {r.lang_pred for r in language.identify_languages(documents.where("doc_id < 3"), model).collect()} == {"a"}


def test_distance_is_that_of_jensen_and_shannon():
    rng = np.random.default_rng(2)
    counts, reference = rng.integers(0, 5, (40, 6)), rng.random(6)
    counts[0], reference = [3, 0, 0, 0, 0, 0], reference / reference.sum()

    def entropy(shares):
        return -sum(p * np.log2(p) for p in shares if p > 0)
    for row, found in zip(counts, quality.distance(counts, reference)):
        shares = row / row.sum()
        expected = np.sqrt(max(entropy((shares + reference) / 2) - (entropy(shares) + entropy(reference)) / 2, 0))
        assert found == pytest.approx(expected, abs=1e-6)
