"""Exact search for the vectors with the highest integer inner products, on a bit-sliced index.

Each component of a vector is an attribute, turned into a whole number and kept
as bit slices: one bitmap over the rows of a block for each binary digit.  A
query's weights are whole numbers too, so the inner products of a whole block
are a sum of shifted slices, added with bitmap operations, 64 rows a machine
word.  What many queries add up alike is added once for all of them.  The sum
is again a set of slices.  The best rows are selected from its most significant
slice downward; rows that are still equal after the last slice have equal
scores, and the smaller ids win.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from geoevents.llm.storage import identified, written
from geoevents.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 6500
QUERY_ROWS = 500
MOST_PARTITIONS = 10_000
CHUNK_WORDS = 12_000  # of one bitmap operation, so that it stays in a processor's cache
SUM_WORDS = 1_500_000  # of the sums that a task keeps at a time
MOST = 2.0 ** 62

INDEX = "ids binary, low binary, slices int, words int, bitmaps binary"
INDEX_SCHEMA = pa.schema([("ids", pa.binary()), ("low", pa.binary()), ("slices", pa.int32()), ("words", pa.int32()), ("bitmaps", pa.binary())])
QUERIES = "query_ids binary, weights binary"
ANSWERS = "query_id long, query_row long, vec_id long, score long"


def whole_components(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """floor(SCALE * x) of each component, and which rows take part; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths().fill_null(0), np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    table = np.zeros(inside.shape)
    table[inside] = values
    usable = np.isfinite(table).all(axis=1) & ~np.asarray(vectors.is_null())
    whole = np.floor(table[usable] * SCALE)
    if np.abs(whole).max(initial=0) >= MOST:
        raise ValueError("a vector's components are too large for 64-bit scores")
    return whole.astype(np.int64), usable


def whole_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole components of a partition's vectors, in order of id; shorter vectors get zeros."""
    parts = []
    for batch in batches:
        values, usable = whole_components(batch["embedding"])
        parts.append((batch["vec_id"].to_numpy()[usable], values))
    width = max([values.shape[1] for _, values in parts], default=0)
    ids = np.concatenate([np.zeros(0, np.int64), *[ids for ids, _ in parts]])
    values = np.concatenate([np.zeros((0, width), np.int64), *[np.pad(x, ((0, 0), (0, width - x.shape[1]))) for _, x in parts]])
    order = np.argsort(ids, kind="stable")
    return ids[order], values[order]


def sliced(values: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """A block's components as bitmaps: the smallest of each component, the digits kept, and the slices.

    The bitmaps hold each component's distance from its smallest value, from
    the lowest digit up.
    """
    low = values.min(axis=0)
    above = (values - low).astype(np.uint64)
    digits = int(above.max(initial=0)).bit_length()
    words = -(-len(values) // 64)
    bits = np.zeros((values.shape[1], digits, words * 64), np.uint8)
    for digit in range(digits):
        bits[:, digit, :len(values)] = (above.T >> np.uint64(digit)) & np.uint64(1)
    return low, digits, np.packbits(bits, axis=-1, bitorder="little").view("<u8")


def index_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition of vectors to one row of the bit-sliced index."""
    ids, values = whole_partition(batches)
    if len(ids):
        low, digits, bitmaps = sliced(values)
        yield pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "low": low.tobytes(), "slices": digits,
                                           "words": bitmaps.shape[-1], "bitmaps": bitmaps.tobytes()}], INDEX_SCHEMA)


def query_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition of query vectors to one row, to be compared with the index together."""
    ids, values = whole_partition(batches)
    if len(ids):
        yield pa.RecordBatch.from_pylist([{"query_ids": ids.tobytes(), "weights": values.tobytes()}])


def add(totals: np.ndarray, numbers: np.ndarray) -> None:
    """Add numbers to the totals in place; both are slices, from the lowest digit up."""
    carry = np.zeros(1, np.uint64)
    for digit, other in zip(totals, numbers):
        half, both = digit ^ other, digit & other
        np.bitwise_xor(half, carry, out=digit)
        half &= carry
        half |= both
        carry = half
    for digit in totals[len(numbers):]:
        both = digit & carry
        digit ^= carry
        carry = both


def subset_sums(bitmaps: np.ndarray) -> np.ndarray:
    """Slices, (digit, subset, word), of the sums of all subsets of at most eight components.

    Bit i of a subset's number says whether component i belongs to it.
    """
    parts, digits, words = bitmaps.shape
    sums = np.zeros((digits + 3, 256, words), np.uint64)
    for part in range(parts):
        size = 1 << part
        sums[:, size:2 * size] = sums[:, :size]
        add(sums[:, size:2 * size], bitmaps[part][:, None])
    return sums


def weight_digits(weights: np.ndarray) -> int:
    """How many binary digits the weights take, with one for the sign."""
    return int(np.abs(weights).max(initial=0)).bit_length() + 1


def score_slices(bitmaps: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Slices, (digit, query, word), of the sums of components times weights, and the number to add to every sum.

    A digit of a query's weights picks a subset of the components.  The sums of
    all subsets of eight components are made once for all queries, so that a
    query adds one number for each digit and eight components.  The sign digit
    of two's complement counts as negative; its numbers are complemented, so
    that only sums of positive numbers are needed.
    """
    parts, digits, words = bitmaps.shape
    groups, places = -(-parts // 8), weight_digits(weights)
    subsets = [np.packbits(weights >> place & 1 == 1, axis=1, bitorder="little").astype(np.intp) for place in range(places)]
    most = groups * ((1 << digits + 3) - 1)
    sums = np.zeros(((most * ((1 << places) - 1)).bit_length(), len(weights), words), np.uint64)
    step = max(1, CHUNK_WORDS // len(weights))
    for start in range(0, words, step):
        chunk = slice(start, start + step)
        totals = np.zeros_like(sums[..., chunk], order="C")
        for group in range(groups):
            table = subset_sums(bitmaps[8 * group:8 * group + 8, :, chunk])
            for place in range(places - 1):
                add(totals[place:], table.take(subsets[place][:, group], axis=1))
            add(totals[places - 1:], ~table.take(subsets[-1][:, group], axis=1))
        sums[..., chunk] = totals
    return sums, -(most << places - 1)


def select(sums: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Bitmaps, (query, word), of the k candidates with the highest sums and of all that are equal to the last of them."""
    sure, open_ = np.zeros_like(candidates), candidates.copy()
    for digit in sums[::-1]:
        ones = open_ & digit
        count = np.bitwise_count(sure | ones).sum(axis=1, keepdims=True)
        enough = count >= k
        sure = np.where(enough, sure, sure | ones)
        open_ = np.where(enough, ones, open_ & ~digit)
    return sure | open_


def best_in_block(ids: np.ndarray, low: np.ndarray, bitmaps: np.ndarray, query_ids: np.ndarray, weights: np.ndarray,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per lot of queries: the query's place, the row's place and the score of each query's best k rows."""
    parts, digits, words = bitmaps.shape
    width = max(parts, weights.shape[1])
    bitmaps = np.pad(bitmaps, ((0, width - parts), (0, 0), (0, 0)))
    low = np.pad(low, (0, width - parts))
    weights = np.pad(weights, ((0, 0), (0, width - weights.shape[1])))
    span = (1 << digits) - 1
    if float(np.abs(weights).max(initial=0)) * (float(np.abs(low).max(initial=0)) + span) * width >= MOST:
        raise ValueError("the vectors' components are too large for 64-bit scores")
    base = weights @ low
    rows = np.packbits(np.pad(np.ones(len(ids), np.uint8), (0, words * 64 - len(ids))), bitorder="little").view("<u8")
    lot = max(1, SUM_WORDS // (words * (digits + weight_digits(weights) + width.bit_length())))
    for start in range(0, len(weights), lot):
        chosen = slice(start, start + lot)
        sums, offset = score_slices(bitmaps, weights[chosen])
        candidates = np.repeat(rows[None], len(weights[chosen]), axis=0)
        # Rows are in order of id, so a query's own rows lie side by side.
        own, end = (np.searchsorted(ids, query_ids[chosen], side) for side in ("left", "right"))
        for query in np.flatnonzero(end > own):
            for row in range(own[query], end[query]):
                candidates[query, row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        found = select(sums, candidates, k)
        query, row = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))
        # The scores fit 64 bits, so digits beyond these cancel out.
        score = np.full(len(row), offset % (1 << 64), np.uint64)
        for place, digit in enumerate(sums[:64]):
            score += (digit[query, row // 64] >> (row % 64).astype(np.uint64) & np.uint64(1)) << np.uint64(place)
        score = score.view(np.int64) + base[chosen][query]
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        counts = np.bincount(query, minlength=len(weights[chosen]))
        keep = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts) < k
        yield query[keep] + start, row[keep], score[keep]


def search_blocks(k: int):
    """Pairs of an index block and a query block to each query's best k rows of the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                row = {name: batch[name][pair].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                low = np.frombuffer(row["low"], np.int64)
                bitmaps = np.frombuffer(row["bitmaps"], "<u8").reshape(len(low), row["slices"], row["words"])
                weights = np.frombuffer(row["weights"], np.int64).reshape(len(query_ids), -1)
                for query, found, score in best_in_block(ids, low, bitmaps, query_ids, weights, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[query]), pa.array(query + (row["query_block"] << 32)), pa.array(ids[found]), pa.array(score)],
                        ["query_id", "query_row", "vec_id", "score"])
    return run


def blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """The vectors dealt evenly into partitions of at most about so many rows, and the number of these."""
    vectors = identified(vectors, "vec_id", "embedding")
    # Vectors that take no part are counted too, so that only the ids are read for it.
    count = max(1, -(-vectors.count() // rows))
    return vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull())).repartition(count), count


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k highest inner products with the vectors: query_id, rank from 1, vec_id, score.

    Both tables have vec_id and embedding.  Components count as floor(256 * x).
    Equal scores go to the smaller vec_id; a query with fewer candidates gets
    them all.  Rows with a query's own vec_id aren't its candidates.  Rows
    without a vec_id, and vectors that are null or hold null or non-finite
    components, take no part; a missing component at the end counts as 0.  A
    repeated row is a candidate each time, and a repeated query is answered each
    time.  Components whose products don't fit 64 bits raise an error.
    """
    vectors, vector_blocks = blocks(vectors, BLOCK_ROWS)
    queries, query_blocks = blocks(queries, QUERY_ROWS)
    # Every pair of blocks is a cell of a grid; both sides are sent to their cells, which are dealt evenly over the tasks.
    part, cell = F.spark_partition_id().cast("long"), (F.col("block") * query_blocks + F.col("query_block")).cast("int")
    index = (vectors.mapInArrow(index_block, INDEX).withColumn("block", part)
             .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).withColumn("cell", cell).drop("block", "query_block"))
    asked = (queries.mapInArrow(query_block, QUERIES).withColumn("query_block", part)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)))).withColumn("cell", cell).drop("block"))
    partitions = min(vector_blocks * query_blocks, MOST_PARTITIONS)
    pairs = index.repartitionById(partitions, "cell").join(asked.repartitionById(partitions, "cell").hint("merge"), "cell")
    found = written(pairs.mapInArrow(search_blocks(k), ANSWERS), "vector-answers")
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector of embeddings with all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return highest_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
