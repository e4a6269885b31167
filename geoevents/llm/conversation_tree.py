"""The prefix tree of conversations, built as a burst trie.

Conversations that begin alike share their first turns' nodes, so a model that
keeps the state of a prefix reads each node once.  Conversations are kept as
suffixes in containers under the heads of the tree.  A container that grows too
large bursts: its suffixes move on by their next turn into containers of their
own, past all turns that they share.  What remains in a container is sorted and
swept once into nodes; the few nodes above several containers are summed up from
their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from geoevents.llm.storage import identified, small_side, written

CONTAINER_PATHS = 20_000
WORD = r"[^ \x09-\x0D]+"
# A turn is named by the 32 hexadecimal digits of its MD5 digest; a path is the names of its turns.
NAME = 32
NO_ENDS = hashlib.sha256(b"").hexdigest()

ENDS = "conv_id long, n_ends long, ends_sha256 string"
NODES = ("head string, shared boolean, key string, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string")
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's path and the words of each of its turns."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    named = turns.select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("name"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    paths = named.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.array_join("turns.name", "").alias("path"), F.col("turns.words").alias("words"))
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit("")).alias("path"), F.coalesce("words", F.array().cast("array<int>")).alias("words"))


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (path_name, conv_id) rows to one row a path: its first conversation, their number and the digest of their ids."""
    name, first, count, digest = None, None, 0, hashlib.sha256()
    for batch in batches:
        names, ids = batch["path_name"], batch["conv_id"].to_numpy()
        codes = np.asarray(names.dictionary_encode().indices)
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else []
        done = []
        for start, end in zip(starts, [*starts[1:], len(codes)]):
            if names[start].as_py() != name:
                if name is not None:
                    done.append((first, count, digest.hexdigest()))
                name, first, count, digest = names[start].as_py(), int(ids[start]), 0, hashlib.sha256()
            digest.update((b"," if count else b"") + ",".join(map(str, ids[start:end].tolist())).encode())
            count += int(end - start)
        yield ends_batch(done)
    if name is not None:
        yield ends_batch([(first, count, digest.hexdigest())])


def ends_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"conv_id": pa.array([x[0] for x in rows], pa.int64()), "n_ends": pa.array([x[1] for x in rows], pa.int64()),
         "ends_sha256": pa.array([x[2] for x in rows], pa.string())})


def contained(paths: DataFrame, most: int) -> DataFrame:
    """Distinct paths in containers of at most so many: head names the container, depth counts the turns that lead to it.

    Every node from depth on lies in one container; those above are shared.
    """
    done, moving = [], paths.withColumn("head", F.lit("")).withColumn("depth", F.lit(0))
    while True:
        moving = written(moving, "tree-paths")
        large = moving.groupBy("head").count().where(F.col("count") > most).select("head")
        if large.isEmpty():
            break
        bounds = moving.join(small_side(large), "head").groupBy("head").agg(F.min("path").alias("low"), F.max("path").alias("high"))
        # As many as the turns that all paths of the container share, and one more for none.
        shared = F.expr(f"size(filter(sequence(0, cast(length(low) div {NAME} AS int)), n -> left(low, n * {NAME}) = left(high, n * {NAME})))")
        burst = moving.join(small_side(bounds.select("head", shared.alias("next"))), "head", "left")
        done.append(burst.where("next IS NULL").drop("next"))
        moving = burst.where("next IS NOT NULL").withColumn("depth", F.col("next")).withColumn(
            "head", F.md5(F.substring("path", F.lit(1), F.col("next") * NAME))).drop("next")
    for part in done:
        moving = moving.unionByName(part)
    return moving


class Node:
    """A node of the tree while its subtree is swept; conv_id is its smallest member."""

    __slots__ = "conv_id", "n_convs", "words", "children", "n_leaves", "saved", "ends"

    def __init__(self, words: int):
        self.conv_id, self.n_convs, self.words, self.n_leaves, self.saved, self.ends = None, 0, words, 0, 0, NO_ENDS
        self.children: list[dict] = []

    def take(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def sweep(head: str, depth: int, paths: list[dict]) -> Iterator[dict]:
    """The nodes of a container whose paths are sorted, and its part in each shared node above it."""
    above = Node(0)
    stack, last = [above], ""

    def close() -> Iterator[dict]:
        node = stack.pop()
        for child in node.children:
            yield child | {"parent_conv_id": node.conv_id}
        saved, leaves = node.saved + (node.n_convs - 1) * node.words, node.n_leaves or 1
        stack[-1].take(node.conv_id, node.n_convs)
        stack[-1].saved += saved
        stack[-1].n_leaves += leaves
        stack[-1].children.append({
            "shared": False, "conv_id": node.conv_id, "depth": depth + len(stack) - 1, "n_convs": node.n_convs, "n_children": len(node.children),
            "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": node.ends})

    for row in paths:
        path, turns, common = row["path"], len(row["words"]), depth
        while common < turns and path[NAME * common:NAME * (common + 1)] == last[NAME * common:NAME * (common + 1)]:
            common += 1
        while len(stack) > common - depth + 2:
            yield from close()
        stack += [Node(row["words"][level - 1] if level else 0) for level in range(depth + len(stack) - 1, turns + 1)]
        stack[-1].take(row["conv_id"], row["n_ends"])
        stack[-1].ends, last = row["ends_sha256"], path
    while len(stack) > 1:
        yield from close()
    names = [hashlib.md5(last[:NAME * level].encode()).hexdigest() for level in range(depth)]
    for child in above.children:
        yield child | {"parent_key": names[-1] if names else None}
    for level, key in enumerate(names):
        yield {"head": head, "shared": True, "key": key, "parent_key": names[level - 1] if level else None, "conv_id": above.conv_id, "depth": level,
               "n_convs": above.n_convs, "n_children": len(above.children), "n_leaves": above.n_leaves, "saved_tokens": above.saved,
               "words": paths[0]["words"][level - 1] if level else 0, "ends_sha256": above.ends if level == depth - 1 else NO_ENDS}


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Containers, each in one run of sorted rows, to nodes."""
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[kind])
                        for name, kind in (column.split() for column in NODES.split(", "))])
    held: list[dict] = []
    found: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["head"] != held[0]["head"]:
                found += sweep(held[0]["head"], held[0]["depth"], held)
                held = []
            held.append(row)
        yield pa.RecordBatch.from_pylist(found, schema)
        found = []
    if held:
        yield pa.RecordBatch.from_pylist(list(sweep(held[0]["head"], held[0]["depth"], held)), schema)


def shared_nodes(parts: DataFrame) -> DataFrame:
    """Nodes above several containers, from each container's part in them.

    A node's own turn counts once, with the container that holds its smallest
    member.
    """
    nodes = parts.groupBy("key").agg(F.min("conv_id").alias("node_conv_id"))
    down = Window.partitionBy("head").orderBy(F.desc("depth"))
    owned = parts.join(nodes, "key").withColumn("owned", (F.col("conv_id") == F.col("node_conv_id")).cast("long"))
    summed = (owned.withColumn("n_children", F.coalesce(F.lag("owned").over(down), "n_children"))
              .withColumn("saved_tokens", F.col("saved_tokens") + F.sum((F.col("n_convs") - F.col("owned")) * F.col("words")).over(down))
              .groupBy("key", "parent_key", "depth").agg(
                  F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                  F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends_sha256")))
    return summed.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    A node of depth d stands for the first d turns (role and text) that its
    n_convs members share; conv_id is the smallest member, parent_conv_id that of
    the node one turn shorter, null at the root.  n_leaves counts the childless
    nodes of its subtree, saved_tokens the words that needn't be read again there,
    and ends_sha256 digests the ids, in order and with commas, of the members that
    end here.

    Turns are ordered by turn, those without a number first, and repeated numbers
    by content.  Null roles and texts are empty.  Rows without a conv_id are left
    out.  conversations lists the conversations where some have no turns.  An empty
    table has no nodes.  The names of a conversation's turns, 32 bytes each, must
    fit into a task.
    """
    turns = identified(turns, "conv_id", "turn", "role", "text")
    every = turns if conversations is None else identified(conversations, "conv_id")
    paths = written(conversation_paths(turns, every).withColumn("path_name", F.md5("path")), "tree-conversations")
    ends = paths.select("path_name", "conv_id").repartition("path_name").sortWithinPartitions("path_name", "conv_id").mapInArrow(digest_ends, ENDS)
    distinct = ends.join(paths.drop("path_name"), "conv_id")
    containers = contained(distinct, container_paths).repartition("head").sortWithinPartitions("head", "path")
    nodes = written(containers.mapInArrow(sweep_containers, NODES), "tree-nodes")
    shared = written(shared_nodes(nodes.where("shared")), "tree-shared-nodes")
    above = small_side(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    own = nodes.where("NOT shared")
    below = own.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
    return own.where("parent_key IS NULL").select(*COLUMNS).unionByName(
        below.join(above, "parent_key", "left").withColumn("parent_conv_id", F.col("above")).select(*COLUMNS))
