"""Prefix trie of conversations: which beginnings they share, and what sharing saves.

Every distinct sequence of first turns is a node. Conversations are sorted by their turns and cut
into shards. Each shard packs its part of the trie into a double array: the child of node ``s`` for
turn ``t`` lies in slot ``BASE[s] + t`` and names its parent in ``CHECK``. Its conversations then
walk down the arrays, and counts are added up from the leaves. Only nodes on the way to a shard's
first or last conversation can lie in several shards; their counts are merged afterwards.

Copies of a conversation, or conversations with one opening, may thus make up most of the table:
they spread over shards. The merge holds two paths per shard in one task, whatever the shards hold.
A conversation's turn keys (24 bytes each) are one row.

Null roles and texts are empty. Turns are ordered by number, null first; turns with one number, by
role and then in a fixed order. Repeated rows are turns of their own. Rows without a conv_id belong
to no conversation. Other columns are ignored. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.mixing import words
from txnflow.llm.staging import staged
from txnflow.session import shuffle_partitions
from txnflow.sources.tables import read_table

SHARD_TURNS = 200_000  # turns of the conversations in a shard, about
PIECE_IDS = 50_000  # ids that are joined into one text before they are hashed

KEY = np.dtype("S24")  # digest of role and text, then the number of words
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
UPPER = NODE.replace("ends_sha256 string", "node binary")
PART = f"{NODE}, node binary, parent binary, words long, first_id long"
NOBODY = hashlib.sha256(b"").hexdigest()


def turn_key(role: Column, text: Column) -> Column:
    """A digest of role and text, followed by the number of words in the text."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return F.unhex(F.concat(digest, F.lpad(F.hex(words(text)), 16, "0")))


def conversation_keys(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): conv_id and its turn ``keys``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), turn_key(F.col("role"), F.col("text")).alias("key"))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t")).groupBy(
        "conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: t["key"]).alias("keys"))


class DoubleArray:
    """A trie over numbered symbols. Node 0 is the root; unused slots have a CHECK of -1."""

    def __init__(self):
        self.base, self.check = np.zeros(1, "i8"), np.zeros(1, "i8")
        self.low = 1  # all slots before it are used

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, len(self.check) * 3 // 2) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, "i8")), np.append(self.check, np.full(more, -1))

    def add(self, parents: np.ndarray, symbols: np.ndarray) -> None:
        """Add children, sorted by parent and symbol, for parents that have none yet."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(np.append(first, len(parents)))
        for at, n in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
            own = symbols[at: at + n]
            self._place(parents[at], own)
        only = first[counts == 1]
        free = self._free(len(only))
        self.base[parents[only]] = free - symbols[only]
        self.check[free] = parents[only]

    def _free(self, n: int) -> np.ndarray:
        free = self.low + np.flatnonzero(self.check[self.low:] < 0)[:n]
        if len(free) < n:
            self._grow(len(self.check) + n)
            free = self.low + np.flatnonzero(self.check[self.low:] < 0)[:n]
        self.low = int(free[-1]) if len(free) else self.low
        return free

    def _place(self, parent: int, symbols: np.ndarray) -> None:
        """Put siblings into the first slots that are free for all of them."""
        reach = symbols - symbols[0]
        start = self.low
        while True:
            self._grow(start + int(reach[-1]) + 1024)
            for slot in (start + np.flatnonzero(self.check[start: start + 1024] < 0)).tolist():
                if (self.check[slot + reach] < 0).all():
                    self.base[parent] = slot - symbols[0]
                    self.check[slot + reach] = parent
                    return
            start += 1024

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``symbols``, -1 where there is none."""
        slot = self.base[nodes] + symbols
        known = (slot > 0) & (slot < len(self.check))
        known[known] = self.check[slot[known]] == nodes[known]
        return np.where(known, slot, -1)


def packed_trie(symbols: np.ndarray, offsets: np.ndarray) -> tuple[DoubleArray, list[tuple[np.ndarray, np.ndarray]]]:
    """The trie of the sequences that ``offsets`` cut from ``symbols``, and for each depth the
    sequences that reach it with the node of each."""
    trie, size = DoubleArray(), int(symbols.max(initial=0)) + 1
    rows, nodes = np.arange(len(offsets) - 1), np.zeros(len(offsets) - 1, "i8")
    levels = [(rows, nodes)]
    while len(rows):
        longer = offsets[rows + 1] - offsets[rows] >= len(levels)
        rows, nodes = rows[longer], nodes[longer]
        if len(rows):
            symbol = symbols[offsets[rows] + len(levels) - 1]
            edges = np.unique(nodes * size + symbol)
            trie.add(edges // size, edges % size)
            nodes = trie.step(nodes, symbol)
            levels.append((rows, nodes))
    return trie, levels


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard's conversations, which come sorted by keys and conv_id."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    ids, turns = table["conv_id"].to_numpy(), table["keys"].combine_chunks()
    lengths = turns.value_lengths().to_numpy()
    keys = np.frombuffer(b"".join(turns.flatten().to_pylist()), KEY)
    known, symbols = np.unique(keys, return_inverse=True)
    offsets = np.append(0, np.cumsum(lengths, dtype="i8"))
    trie, levels = packed_trie(symbols, offsets)

    size = len(trie.check)
    n_convs, smallest, depth = np.zeros(size, "i8"), np.full(size, np.iinfo("i8").max), np.zeros(size, "i8")
    n_children, n_leaves, saved, spoken = (np.zeros(size, "i8") for _ in range(4))
    last = np.zeros(len(ids), "i8")  # where each conversation ends
    for d, (rows, nodes) in enumerate(levels):
        np.add.at(n_convs, nodes, 1)
        np.minimum.at(smallest, nodes, ids[rows])
        depth[nodes], last[rows] = d, nodes
        if d:
            spoken[nodes] = _words(known)[symbols[offsets[rows] + d - 1]]
    # Nodes on the way to the first and the last conversation may lie in other shards too.
    shared = {}
    for row in {0, len(ids) - 1}:
        path, at = hashlib.md5(), 0
        shared[0] = path.digest()
        for k in range(offsets[row], offsets[row + 1]):
            at = int(trie.step(np.array([at]), symbols[k: k + 1])[0])
            path.update(keys[k].ljust(KEY.itemsize, b"\0"))
            shared[at] = path.digest()
    open_ = np.zeros(size, bool)
    open_[list(shared)] = True

    for _, nodes in reversed(levels):
        nodes = np.unique(nodes)
        own = nodes[~open_[nodes]]
        n_leaves[own] += n_children[own] == 0
        saved[own] += (n_convs[own] - 1) * spoken[own]
        up = trie.check[own]
        np.add.at(n_children, up, 1)
        np.add.at(n_leaves, up, n_leaves[own])
        np.add.at(saved, up, saved[own])

    # Equal conversations follow each other, by conv_id.
    starts = np.flatnonzero(np.diff(last, prepend=-1))
    ends = dict(zip(last[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]), strict=True))
    listed = lambda a, b: ",".join(map(str, ids[a:b].tolist()))
    own = np.flatnonzero((n_convs > 0) & ~open_)
    digests = [hashlib.sha256(listed(*ends[k]).encode()).hexdigest() if k in ends else NOBODY for k in own.tolist()]

    def rows(nodes: np.ndarray, ends_sha256: list, node: list, first_id: list) -> pa.RecordBatch:
        up = trie.check[nodes]
        above = open_[up] & (nodes > 0)
        return pa.RecordBatch.from_pydict({
            "conv_id": smallest[nodes], "depth": depth[nodes], "parent_conv_id": pa.array(smallest[up], mask=open_[up]),
            "n_convs": n_convs[nodes], "n_children": n_children[nodes], "n_leaves": n_leaves[nodes],
            "saved_tokens": saved[nodes], "ends_sha256": pa.array(ends_sha256, pa.string()), "node": pa.array(node, pa.binary()),
            "parent": pa.array([shared[k] if a else None for k, a in zip(up.tolist(), above.tolist())], pa.binary()),
            "words": spoken[nodes], "first_id": pa.array(first_id, pa.int64())})

    yield rows(own, digests, [None] * len(own), [None] * len(own))
    for k, path in shared.items():
        a, b = ends.get(k, (0, 0))
        for at in range(a, max(b, a + 1), PIECE_IDS):
            yield rows(np.array([k]), [listed(at, min(b, at + PIECE_IDS))], [path], [int(ids[at])])
            # The first row carries the counts; the others only more of the ids.
            n_convs[k] = n_children[k] = n_leaves[k] = saved[k] = 0


def _words(keys: np.ndarray) -> np.ndarray:
    return np.frombuffer(keys.tobytes(), ">u8").reshape(-1, 3)[:, 2].astype("i8") if len(keys) else np.zeros(0, "i8")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id lists, joined by commas. Nodes come one after the other, their
    lists in order, so that only one list is held at a time."""
    node, sha = None, None
    result = lambda: pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [sha.hexdigest()]})
    for batch in batches:
        for key, ids in zip(batch["node"], batch["ends_sha256"]):
            if key.as_py() == node:
                sha.update(b",")
            else:
                if node is not None:
                    yield result()
                node, sha = key.as_py(), hashlib.sha256()
            sha.update(ids.as_buffer())
    if node is not None:
        yield result()


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what lies below the shared nodes, from the deepest to the root."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    t = pa.Table.from_batches(held)
    place = {key: k for k, key in enumerate(t["node"].to_pylist())}
    up = np.array([place.get(key, -1) for key in t["parent"].to_pylist()])
    column = {c: t[c].to_numpy().copy() for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    order = np.argsort(-column["depth"], kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(column["depth"][order])) + 1):
        column["n_leaves"][nodes] += column["n_children"][nodes] == 0
        column["saved_tokens"][nodes] += (column["n_convs"][nodes] - 1) * t["words"].to_numpy()[nodes]
        below = nodes[up[nodes] >= 0]
        np.add.at(column["n_children"], up[below], 1)
        for c in ("n_leaves", "saved_tokens"):
            np.add.at(column[c], up[below], column[c][below])
    column |= {"parent_conv_id": pa.array(column["conv_id"][up], mask=up < 0), "node": t["node"].combine_chunks()}
    yield pa.RecordBatch.from_pydict({c.split()[0]: column[c.split()[0]] for c in UPPER.split(", ")})


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``conversations`` (conv_id, keys): conv_id (the smallest that
    begins so), depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (both of the
    subtree), and ends_sha256 of the conv_ids that end here."""
    convs = staged(conversations.select("conv_id", "keys"), "conversations")
    turns = convs.agg(F.coalesce(F.sum(F.size("keys") + 1), F.lit(0))).first()[0]
    shards = max(shuffle_partitions(convs.sparkSession), -(-turns // SHARD_TURNS))
    ordered = convs.repartitionByRange(shards, "keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    parts = staged(ordered.mapInArrow(_shard_nodes, PART), "trie")

    own, shared = parts.where("node is null"), parts.where("node is not null")
    listed = shared.where("ends_sha256 <> ''").repartition("node").sortWithinPartitions("node", "first_id")
    ends = listed.select("node", "ends_sha256").mapInArrow(_ends, "node binary, ends_sha256 string")
    merged = shared.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # At most two paths per shard.
    upper = merged.repartition(1).mapInArrow(_add_up, UPPER)
    upper = staged(upper.join(ends, "node", "left").fillna(NOBODY, "ends_sha256"), "shared-nodes")

    names = [c.split()[0] for c in NODE.split(", ")]
    above = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below_shared = own.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return own.where("parent is null").select(names).unionByName(below_shared.select(names)).unionByName(upper.select(names))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all stored conversations."""
    return prefix_nodes(conversation_keys(read_table(spark, data_dir, "conversations")))
