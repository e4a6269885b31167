"""Packing of whole documents into training sequences of one length, with little padding.

Documents are cut into pieces of the sequence length and a remainder.  Which
remainders share a sequence is decided on the histogram of their lengths alone:
from the longest to the shortest, they go to the packs that are filled least so
far and still have room.  The result is a short list of packing patterns with
counts.  Documents then take the places of the patterns by rank among the pieces
of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from geoevents.llm.encoding import ID, KEPT_WORDS, encoder, forget_encoders, tokenizer_file
from geoevents.llm.storage import identified, written
from geoevents.sources.tables import read_lines_table

SEQUENCE_TOKENS = 1024
PIECE = ("piece_id", "doc_id", "start", "length", "ids_crc32", "doc_tokens")


def pack_histogram(counts: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fit the room, each with the number of sequences that follow it.

    counts maps lengths to their pieces.  There are at most about three
    patterns per length, whatever the counts.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    for length in sorted(counts, reverse=True):
        left, fresh = counts[length], []
        while left:
            free = max((space for space in packs if space >= length), default=None)
            if free is None:
                each = room // length
                if left >= each:
                    fresh.append((room - each * length, (left // each, (length,) * each)))
                if left % each:
                    fresh.append((room - left % each * length, (1, (length,) * (left % each))))
                break
            number, pattern = packs[free].pop()
            each = min(free // length, -(-left // number))
            used = min(number, left // each)
            if number > used:
                packs[free].append((number - used, pattern))
            if not packs[free]:
                del packs[free]
            fresh.append((free - each * length, (used, pattern + (length,) * each)))
            left -= used * each
        for free, pack in fresh:
            packs.setdefault(free, []).append(pack)
    return [pack for group in packs.values() for pack in group]


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, ordered by length and rank.

    A place takes as many ranks as its pattern has sequences: each rank after
    the first goes one sequence further.
    """
    ranks: dict[int, int] = {}
    out, sequence = [], 0
    for number, pattern in patterns:
        offset = 0
        for length in pattern:
            out.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + number
            offset += length
        sequence += number
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def cut(path: str, end_id: int, room: int, keep_encoder: bool) -> Callable:
    """Documents to their pieces; rank counts the pieces of one length within the task, named by part, and piece all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = encoder(path, KEPT_WORDS if keep_encoder else KEPT_WORDS // 4).encode, end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        seen, number = [0] * (room + 1), 0
        for batch in batches:
            for rows in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                out, ids_of = [], []
                for doc, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                    ids = encode(text) + end
                    for start in range(0, len(ids), 4 * room):
                        piece = ids[start:start + 4 * room]
                        length = len(piece) // 4
                        out.append((part << 40 | number, doc, start // 4, length, zlib.crc32(piece), len(ids) // 4, part, seen[length]))
                        ids_of.append(np.frombuffer(piece, ID).astype("<u2").tobytes())
                        seen[length] += 1
                        number += 1
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in zip(*out)), pa.array(ids_of, pa.binary())],
                                                 [*PIECE, "part", "rank", "ids"])
        if not keep_encoder:
            del encode
            forget_encoders()
    return run


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, room: int = SEQUENCE_TOKENS,
                   keep_encoder: bool = True) -> tuple[DataFrame, DataFrame]:
    """Where every piece of every document goes, and the pieces' ids (16-bit, little-endian) by piece_id.

    A document's tokens are its text's ids and end_id, so a null or empty text
    has one.  Repeated rows are packed as often as they occur; rows without a
    doc_id are left out.  Sequences are numbered from 0 and filled without gaps.
    keep_encoder leaves the encoder with its words in the workers for the next task,
    which saves time and costs about 150 MB each; other steps of a job may need that
    memory.
    """
    columns = ", ".join(f"{name} long" for name in (*PIECE, "part", "rank"))
    pieces = written(identified(documents, "doc_id", "text").mapInArrow(cut(tokenizer, end_id, room, keep_encoder), f"{columns}, ids binary"), "pieces", "zstd")
    counts = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(pack_histogram(histogram, room))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = table[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in PIECE), pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])],
                                             [*PIECE, "sequence_id", "offset"])

    plan = (pieces.drop("ids").join(ranked, ["length", "part"]).select(*PIECE, (F.col("rank") + F.col("before")).alias("rank"))
            .mapInArrow(place, ", ".join(f"{name} long" for name in (*PIECE, "sequence_id", "offset"))))
    return plan, pieces.select("piece_id", "ids")


def packed_sequences(plan: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pieces joined into sequences: sequence_id, ids (16-bit, little-endian) and the doc_ids in their order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return plan.join(pieces, "piece_id").groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.expr("aggregate(pieces, X'', (all, piece) -> concat(all, piece.ids))").alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"))


def pack_with_end_ids(documents: DataFrame, keep_encoder: bool = True) -> DataFrame:
    """The documents' places in sequences of 1,024 tokens, with the checksum of each piece's 32-bit ids."""
    return pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), 0, keep_encoder=keep_encoder)[0].drop("piece_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences, one row per piece."""
    return pack_with_end_ids(read_lines_table(spark, sf_dir, "documents"))
