"""Benchmark passages inside documents, by SimHash over windows of the passages' own size.

A window of a document and a benchmark item are compared by 64-bit SimHash
fingerprints of their word shingles.  Fingerprints are looked up in RADIUS + 1
blocks of bits: two that differ in at most RADIUS bits must agree in one block,
so no pair within the radius is missed.  Pairs within it are then verified by the
exact overlap of their shingles' multisets.

Windows that share no shingle with any item can't overlap with one, so only those
around shared shingles are fingerprinted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from geoevents.llm.storage import identified
from geoevents.llm.text_batches import PUNCTUATION, pieces, shingles
from geoevents.sources.tables import read_lines_table, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts that overlap by 0.8 differ in about 10 of 64 bits, hardly ever in more than 20.
RADIUS = 20
BLOCK_EDGES = np.linspace(0, 64, RADIUS + 2).astype(int)
WINDOWS_AT_ONCE = 2048
ITEMS_AT_ONCE = 20_000


def fingerprints(groups: list[np.ndarray]) -> np.ndarray:
    """The SimHash of each group of shingle hashes: every bit by majority."""
    if not groups:
        return np.zeros(0, np.uint64)
    ends = np.cumsum([len(group) for group in groups])
    bits = np.unpackbits(np.concatenate(groups).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    ones = np.add.reduceat(bits, ends - [len(group) for group in groups], axis=0)
    return np.packbits(2 * ones > np.diff(ends, prepend=0)[:, None], axis=1).view(np.uint64).reshape(-1)


def block_values(prints: np.ndarray, block: int) -> np.ndarray:
    low, high = BLOCK_EDGES[block], BLOCK_EDGES[block + 1]
    return (prints >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)


class Items:
    """Benchmark items of one shingle size: their shingles, where each occurs, and their fingerprints in blocks."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], size: int):
        self.ids, self.sets, self.size = ids, sets, size
        self.counters = [Counter(found.tolist()) for found in sets]
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.keys = every[order]
        self.item = np.repeat(np.arange(len(sets)), [len(found) for found in sets])[order]
        self.place = np.concatenate([np.arange(len(found)) for found in sets])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self.prints = fingerprints(sets)
        self.blocks = []
        for block in range(RADIUS + 1):
            values = block_values(self.prints, block)
            by_value = np.argsort(values, kind="stable")
            self.blocks.append((values[by_value], by_value))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item that differ in RADIUS bits at most."""
        pairs = []
        for block, (values, by_value) in enumerate(self.blocks):
            wanted = block_values(prints, block)
            low, high = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
            window = np.repeat(np.arange(len(prints)), high - low)
            item = by_value[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[near] * len(self.ids) + item[near])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))


def benchmark_items(rows: list[dict]) -> list[Items]:
    """Items by shingle size: five words, or the whole item where it is shorter; items without words match nothing."""
    found: dict[int, tuple[list, list]] = {}
    for piece in pieces(pa.array([row["text"] for row in rows], pa.string())):
        row, words = piece.words(separator=PUNCTUATION)
        for k, count in enumerate(np.bincount(row, minlength=len(piece))):
            if count:
                size = min(SHINGLE_WORDS, int(count))
                ids, sets = found.setdefault(size, ([], []))
                ids.append(rows[piece.first_row + k]["item_id"])
                sets.append(shingles(row[row == k], words[row == k], size)[1])
    return [Items(ids, sets, size) for size, (ids, sets) in sorted(found.items())]


def search(groups: list[Items]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                best: dict[tuple[int, int], tuple[float, int]] = {}
                all_rows, words = piece.words(separator=PUNCTUATION)
                for items in groups:
                    row, hashes, _ = shingles(all_rows, words, items.size)
                    first = np.searchsorted(row, np.arange(len(piece) + 1))
                    hits = np.flatnonzero(items.maybe[hashes >> np.uint64(44)])
                    low, high = (np.searchsorted(items.keys, hashes[hits], side) for side in ("left", "right"))
                    hit = np.repeat(hits, high - low)
                    at = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - high, high - low)
                    length = np.array([len(found) for found in items.sets])[items.item[at]]
                    start = np.maximum(np.minimum(hit - items.place[at], first[row[hit] + 1] - length), first[row[hit]])
                    windows = np.unique(np.stack([start, np.minimum(start + length, first[row[hit] + 1])], 1), axis=0)
                    for some in (windows[k:k + WINDOWS_AT_ONCE] for k in range(0, len(windows), WINDOWS_AT_ONCE)):
                        sets = [hashes[a:b] for a, b in some]
                        for window, item in zip(*items.within_radius(fingerprints(sets))):
                            here, wanted = Counter(sets[window].tolist()), items.counters[item]
                            both = (here & wanted).total()
                            similarity = both / (here.total() + wanted.total() - both)
                            place = int(some[window, 0])
                            key = int(row[place]), items.ids[item]
                            if similarity >= max(SIMILARITY, best.get(key, (0,))[0] + 1e-12):
                                best[key] = similarity, place - int(first[key[0]])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array([piece.first_row + row for row, _ in best], pa.int64())),
                    pa.array([item for _, item in best], pa.int64()), pa.array([word for _, word in best.values()], pa.int64()),
                    pa.array([similarity for similarity, _ in best.values()], pa.float64())], ["doc_id", "item_id", "first_word", "similarity"])
    return run


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word and similarity of every benchmark item that a document holds, at its best match.

    Words are runs of letters and digits, case aside.  The similarity is the
    weighted Jaccard similarity of five-word shingles, 0.8 at least.  The
    benchmark is searched in blocks of about 20,000 items, each in one pass over
    the documents.  Repeated rows give repeated results; null texts hold nothing.
    """
    documents, benchmark = identified(documents, "doc_id", "text"), identified(benchmark, "item_id", "text").distinct()
    blocks = -(-benchmark.count() // ITEMS_AT_ONCE) or 1
    found = None
    for block in range(blocks):
        rows = benchmark.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).toArrow().to_pylist()
        part = documents.mapInArrow(search(benchmark_items(rows)), "doc_id long, item_id long, first_word long, similarity double")
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items found in all documents."""
    return benchmark_passages(read_lines_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
