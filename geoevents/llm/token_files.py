"""Token ids of a corpus in compressed binary files, coded by range asymmetric numeral systems (rANS).

All files of a corpus share one table of id frequencies, counted over the whole
corpus.  A file holds blocks of whole documents in ascending doc_id order.  A
block deals its ids over LANES coders that run side by side, so that numpy
codes thousands of ids per operation, and can be decoded without any other
block.  The file's last part lists its blocks as checkpoints: position, size and
checksum.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from geoevents.llm.encoding import ID, encoder, tokenizer_file
from geoevents.llm.storage import as_uri, identified, input_file, output_file, use_small_batches, written
from geoevents.llm.text_batches import pieces
from geoevents.session import run_folder
from geoevents.sources.tables import read_table

SCALE_BITS = 18
LOWEST = 1 << 31
LANES = 4096
BLOCK_IDS = 1 << 20
TEXT_BYTES = 1 << 22
WORD_MASK = np.uint64(0xFFFFFFFF)
SCALE, WORD = np.uint64(SCALE_BITS), np.uint64(32)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to the counts that add up to 2**SCALE_BITS; at least 1 for each id that occurs."""
    occurs = counts > 0
    if not occurs.any():
        return counts.astype(np.uint64)
    free = (1 << SCALE_BITS) - int(occurs.sum())
    out = np.where(occurs, 1 + (counts * (free / counts.sum())).astype(np.int64), 0)
    out[np.argmax(out)] += (1 << SCALE_BITS) - out.sum()
    return out.astype(np.uint64)


def compress(ids: np.ndarray, frequency: np.ndarray) -> bytes:
    """One block: the lanes' final states, then the 32-bit words that decoding consumes."""
    below = np.cumsum(frequency) - frequency
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, LOWEST, np.uint64)
    most = np.uint64(LOWEST >> SCALE_BITS << 32)
    out = []
    for step in range(steps - 1, -1, -1):
        some = ids[step * LANES:(step + 1) * LANES]
        x, often = state[:len(some)], frequency[some]
        full = x >= most * often
        out.append((x[full] & WORD_MASK).astype(ID))
        x = np.where(full, x >> WORD, x)
        whole = x // often
        state[:len(some)] = (whole << SCALE) + (x - whole * often) + below[some]
    return state.astype("<u8").tobytes() + b"".join(part.tobytes() for part in reversed(out))


def expand(block: bytes, count: int, frequency: np.ndarray, id_at: np.ndarray) -> np.ndarray:
    """The count ids of a block; id_at maps each of the 2**SCALE_BITS slots to its id."""
    below = np.cumsum(frequency) - frequency
    state = np.frombuffer(block, "<u8", LANES).astype(np.uint64)
    words, at = np.frombuffer(block, ID, offset=8 * LANES).astype(np.uint64), 0
    ids = np.empty(count, ID)
    for first in range(0, count, LANES):
        some = ids[first:first + LANES]
        x = state[:len(some)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        some[:] = id_at[slot]
        x = frequency[some] * (x >> SCALE) + slot - below[some]
        low = np.flatnonzero(x < np.uint64(LOWEST))
        x[low] = (x[low] << WORD) | words[at:at + len(low)]
        at += len(low)
        state[:len(some)] = x
    return ids


def tokenize(path: str, end_id: int) -> Callable:
    """Documents to their ids with the end id, as bytes; part is the task's place in the order of doc_ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(path).encode_column, TaskContext.get().partitionId()
        for batch in batches:
            for texts in pieces(batch["text"], TEXT_BYTES, len(batch)):
                ids, bounds = encode(texts)
                ids = np.insert(ids.astype("<u2"), bounds[1:], end_id)
                offsets = 2 * (bounds + np.arange(len(bounds)))
                values = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(texts), part, np.int32)), batch["doc_id"].slice(texts.first_row, len(texts)), values],
                                                 ["part", "doc_id", "ids"])
    return run


def count_ids(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(batch["ids"].buffers()[2] or b"", "<u2"), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])
    return run


def write_files(folder: str, frequency: np.ndarray) -> Callable:
    """Writes runs of ascending documents as files and returns a row for each: name, part, first doc_id, ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, blocks, held, path, part, last, total = None, [], [], "", None, None, 0

        def flush() -> None:
            if held:
                ids = np.concatenate([np.frombuffer(x, "<u2") for _, x in held])
                about = zlib.compress(np.array([[doc, len(x) // 2] for doc, x in held], "<i8").tobytes(), 1)
                body = compress(ids, frequency)
                blocks.append([file.tell(), len(about), len(body), len(ids), zlib.crc32(about + body)])
                file.write(about + body)
                held.clear()

        def close() -> Iterator[pa.RecordBatch]:
            if file:
                flush()
                index = json.dumps(blocks).encode()
                file.write(index + len(index).to_bytes(8, "little"))
                file.close()
                yield pa.RecordBatch.from_pylist([{"path": path, "part": part, "first": first, "ids": total}],
                                                 pa.schema([("path", pa.string()), ("part", pa.int32()), ("first", pa.int64()), ("ids", pa.int64())]))

        size = first = 0
        for batch in batches:
            for to, doc, ids in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                if to != part or doc < last:
                    yield from close()
                    part, first, total, size, blocks = to, doc, 0, 0, []
                    path = f"{folder}/{part:06d}-{first:020d}-{uuid.uuid4().hex}.ids"
                    file = output_file(path)
                held.append((doc, ids))
                last, size, total = doc, size + len(ids) // 2, total + len(ids) // 2
                if size >= BLOCK_IDS:
                    flush()
                    size = 0
        yield from close()
    return run


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int) -> tuple[DataFrame, str]:
    """Encodes every text, appends end_id, and writes the files; returns their list and the path of the frequency table.

    Null texts count as empty; rows without a doc_id are left out.  Repeated doc_ids follow each other in any
    order.  The tokenizer may have 65,536 ids at most.
    """
    spark, size = documents.sparkSession, encoder(tokenizer).size
    folder = as_uri(run_folder(spark, "token-files"))
    ordered = identified(documents, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = written(ordered.mapInArrow(tokenize(tokenizer, end_id), "part int, doc_id long, ids binary"), "tokens", "zstd")
    counts = tokens.select("ids").mapInArrow(count_ids(size), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[counts["id"].to_numpy()] = counts["n"].to_numpy()
    table = f"{folder}/frequencies"
    with output_file(table) as file:
        file.write(scaled(total).astype("<u8").tobytes())
    listing = tokens.mapInArrow(write_files(folder, scaled(total)), "path string, part int, first long, ids long")
    return written(listing, "token-file-list"), table


def read_files(table: str) -> Callable:
    """Listed files with start, the number of ids before each, to their documents' doc_id, start and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with input_file(table) as file:
            frequency = np.frombuffer(file.read(), "<u8").astype(np.uint64)
        id_at = np.repeat(np.arange(len(frequency), dtype=ID), frequency.astype(np.int64))
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with input_file(path) as file:
                    file.seek(file.size() - 8)
                    length = int.from_bytes(file.read(8), "little")
                    file.seek(file.size() - 8 - length)
                    for at, about, body, count, checksum in json.loads(file.read(length)):
                        file.seek(at)
                        block = file.read(about + body)
                        if zlib.crc32(block) != checksum:
                            raise ValueError(f"damaged block at {at} in {path}")
                        docs, lengths = np.frombuffer(zlib.decompress(block[:about]), "<i8").reshape(-1, 2).T
                        ids = expand(block[about:], count, frequency, id_at)
                        ends = np.cumsum(lengths)
                        values = pa.Array.from_buffers(pa.large_binary(), len(docs), [
                            None, pa.py_buffer(4 * np.concatenate([[0], ends])), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(start + ends - lengths), values], ["doc_id", "start", "ids"])
                        start += count
    return run


def with_starts(listing: DataFrame) -> DataFrame:
    """The listed files, each with the number of ids in all files before it, dealt over twice as many tasks as there are cores."""
    before = Window.orderBy("part", "first").rowsBetween(Window.unboundedPreceding, -1)
    started = listing.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return started.repartition(2 * listing.sparkSession.sparkContext.defaultParallelism, "path")


def read_token_files(listing: DataFrame, table: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it) and its ids as little-endian 32-bit integers."""
    return with_starts(listing).mapInArrow(read_files(table), "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' ids to token files, reads them back and returns each document's place and checksum."""
    use_small_batches(spark)
    listing, table = write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 1)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read_files(table)(batches):
            ids = batch["ids"].to_pylist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array([len(x) // 4 for x in ids], pa.int64()),
                                              pa.array([zlib.crc32(x) for x in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return with_starts(listing).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
