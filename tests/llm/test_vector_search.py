"""The bit-sliced search against plain inner products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoevents.llm import vector_search
from geoevents.llm.vector_search import highest_inner_products

SCHEMA = "extra string, vec_id long, embedding array<float>, score long"


def plain(rows, k, is_query):
    """Every query's best k by sorting all inner products."""
    whole = [(i, [math.floor(256 * x) for x in v]) for _, i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    answers = []
    for query, weights in whole:
        if is_query(query):
            scores = sorted((-sum(a * b for a, b in zip(weights, v)), i) for i, v in whole if i != query)
            answers += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(answers)


def as_float(x):
    return float(np.float32(x))


@pytest.mark.parametrize("block_rows, query_rows, k", [(6500, 500, 5), (70, 3, 5), (40, 7, 1)])
def test_search_equals_sorting_all_products(spark, monkeypatch, block_rows, query_rows, k):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", query_rows)
    rng = random.Random(block_rows)
    rows = [("x", i, [as_float(rng.gauss(0, 0.3)) for _ in range(9)], 1) for i in range(-20, 180)]
    # Ties, equal vectors, zeros, one long, one short and one far larger vector.
    rows += [("x", 200 + i, [0.5] * 9, None) for i in range(30)] + [("x", 250, [0.0] * 9, 1), ("x", 251, [0.25], 1), ("x", 300, [0.5] * 12, 1), ("x", 301, [900.0] * 9, 1)]
    rows += [("x", 400, None, 1), ("x", 450, [0.1, None], 1), ("x", 500, [math.nan] * 9, 1), ("x", 550, [math.inf], 1), ("x", None, [0.5], 1), ("x", 600, [], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = highest_inner_products(vectors, vectors.where("vec_id % 10 = 0"), k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, k, lambda i: i % 10 == 0)


def test_few_no_and_repeated_rows(spark):
    rows = [(None, 0, [1.0, -1.0], 0), (None, 1, [1.0, 1.0], 0), (None, 1, [1.0, 1.0], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, highest_inner_products(vectors, vectors.where("vec_id = 0")).collect())) == [(0, 1, 1, 0), (0, 2, 1, 0)]
    assert highest_inner_products(vectors.limit(0), vectors).count() == 0
    assert highest_inner_products(vectors, vectors.limit(0)).count() == 0


def test_components_beyond_64_bits_are_an_error(spark):
    vectors = spark.createDataFrame([(None, 0, [1e15], 0), (None, 1, [1e15], 0)], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        highest_inner_products(vectors, vectors).collect()


def test_large_components_and_no_weights_are_exact(spark):
    large = 2.0 ** 21
    vectors = [(0, [large, -large]), (1, [-large, large]), (2, [large, large - 1]), (3, [1.0, -large]), (4, [0.0, 0.0]), (5, [0.0]), (5, [-1.0])]
    rows = [(None, i, v, None) for i, v in vectors]
    found = highest_inner_products(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[:5], SCHEMA), 7)
    whole = [(i, [int(256 * x) for x in v]) for i, v in vectors]
    expected = []
    for query, weights in whole[:5]:
        scores = sorted((-sum(a * b for a, b in zip(weights, v)), i) for i, v in whole if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_queries_share_sums_of_components(monkeypatch):
    """A query adds far fewer bitmaps than one for each digit of a component and each binary one of its weight."""
    values = np.random.default_rng(5).integers(-150, 150, (640, 64))
    low, digits, bitmaps = vector_search.sliced(values)
    weights = values[:400]
    added = []
    add = vector_search.add
    monkeypatch.setattr(vector_search, "add", lambda *numbers: added.append(numbers[-1].size) or add(*numbers))
    ids = np.arange(640)
    answers = list(vector_search.best_in_block(ids, low, bitmaps, ids[:400], weights, 1))
    scores = weights @ values.T
    scores[ids[:400], ids[:400]] = scores.min()
    assert np.concatenate([score for _, _, score in answers]).tolist() == scores.max(axis=1).tolist()
    ones = np.bitwise_count(np.abs(weights)).sum()
    assert sum(added) < 0.7 * ones * digits * bitmaps.shape[-1]


@pytest.mark.parametrize("most, tasks", [(10_000, 12), (5, 5)])
def test_blocks_are_dealt_evenly_over_the_tasks(spark, monkeypatch, most, tasks):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 10)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    monkeypatch.setattr(vector_search, "MOST_PARTITIONS", most)
    compared = []
    write = vector_search.written
    monkeypatch.setattr(vector_search, "written", lambda rows, purpose: compared.append(rows) or write(rows, purpose))
    rows = [(None, i, [float(i), 1.0], None) for i in range(40)]
    found = highest_inner_products(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[:15], SCHEMA), 2)
    assert sorted(map(tuple, found.collect())) == plain(rows, 2, lambda i: i < 15)
    # Four blocks of vectors and three of queries: twelve pairs, each with answers.
    answers = compared[0].rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(answers) == tasks and min(answers) > 0


def test_vectors_are_read_once(spark):
    rows = [(None, i, [float(i), 1.0], None) for i in range(20)] + [(None, 20, None, None), (None, 21, [None, 9.0], None), (None, None, [9.0], None)]
    read = spark.sparkContext.accumulator(0)

    def counted(vector):
        read.add(1)
        return vector

    embedding = F.udf(counted, "array<float>").asNondeterministic()("embedding")
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("embedding", embedding)
    found = highest_inner_products(vectors, spark.createDataFrame(rows[:3], SCHEMA), 2)
    assert sorted(map(tuple, found.collect())) == plain(rows, 2, lambda i: i in (0, 1, 2))
    assert read.value == len(rows)
