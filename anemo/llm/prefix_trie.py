"""Prefixes that conversations share, as a trie in balanced parentheses.

A conversation is a path of turns. Distinct paths are sorted over the cluster and
dealt to shards, so a shard holds neighbouring branches. Each shard writes its part
of the trie as balanced parentheses, one opening and one closing bit per node. Block
minima of the excess of opening bits lead from a node to its closing bit, which ends
its subtree; counts of leaf pairs and cumulative sums then give a subtree's leaves and
savings as differences. Nodes on a shard's first and last path may go on in the next
shard: those two spines are merged in a trie of their own, two paths per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import measured
from .store import written

# A turn in a path: 16 bytes of digest and 4 of its text's length in code points.
UNIT = 20
SHARD_TURNS = 1 << 20
BLOCK = 64  # bits per block of the excess minima
IDS_PER_ROW_BITS = 10  # ids of equal conversations travel joined, up to 1,024 a row
NO_IDS = hashlib.sha256(b"").hexdigest()

NODE = [("conv_id", "long"), ("depth", "long"), ("parent_conv_id", "long"), ("n_convs", "long"), ("n_children", "long"),
        ("n_leaves", "long"), ("saved_tokens", "long"), ("ends_sha256", "string")]
# A node below a spine names the spine and so its parent, whose smallest member other shards may know.
# A spine is its path with what each of its nodes has in the shard besides the other nodes of the spines.
SHARD = pa.schema([*((n, pa.string() if t == "string" else pa.int64()) for n, t in NODE), ("spine", pa.string()), ("path", pa.binary()),
                   *((n, pa.list_(pa.int64())) for n in ("members", "smallest", "children", "leaves", "saved")),
                   ("ends", pa.list_(pa.string()))])
MERGED = pa.schema([*((n, pa.string() if t == "string" else pa.int64()) for n, t in NODE), ("spine", pa.string())])
NOBODY = np.iinfo(np.int64).max


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>",
             pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


class Parentheses:
    """A tree as balanced parentheses, from the depths of its nodes in depth-first order."""

    def __init__(self, depth: np.ndarray):
        n = len(depth)
        self.opens = 2 * np.arange(n) - depth
        bits = np.zeros(2 * n, dtype=np.int8)
        bits[self.opens] = 1
        self.excess = np.cumsum(2 * bits - 1, dtype=np.int64)
        blocks = -(-2 * n // BLOCK)
        padded = np.full(blocks * BLOCK, NOBODY)
        padded[:2 * n] = self.excess
        self.padded = padded
        self.width = 1 << max(0, (blocks - 1).bit_length())
        self.least = np.full(2 * self.width, NOBODY)
        self.least[self.width:self.width + blocks] = padded.reshape(-1, BLOCK).min(axis=1)
        level = self.width
        while level > 1:
            self.least[level // 2:level] = self.least[level:2 * level].reshape(-1, 2).min(axis=1)
            level //= 2
        self.leaf_pairs = np.zeros(2 * n + 1, dtype=np.int64)
        np.cumsum((bits == 1) & (np.append(bits[1:], 1) == 0), out=self.leaf_pairs[1:])

    def _scan(self, at: np.ndarray, target: np.ndarray, found: np.ndarray, who: np.ndarray) -> np.ndarray:
        """Look for the target from ``at`` to the end of its block; return who found nothing."""
        missing = []
        while len(who):
            hit = self.padded[at] == target
            found[who[hit]] = at[hit]
            at, target, who = at[~hit] + 1, target[~hit], who[~hit]
            left = at % BLOCK == 0
            missing.append(who[left])
            at, target, who = at[~left], target[~left], who[~left]
        return np.concatenate(missing) if missing else who

    def find_close(self) -> np.ndarray:
        """For each node the position of its closing parenthesis."""
        target = self.excess[self.opens] - 1
        found = np.full(len(target), -1)
        start = self.opens + 1
        fresh = start % BLOCK == 0
        who = np.flatnonzero(~fresh)
        who = np.concatenate([self._scan(start[who], target[who], found, who), np.flatnonzero(fresh)])
        # The first later block that goes down to the target: up and right, then down.
        node = self.width + self.opens[who] // BLOCK + 1
        while (high := self.least[node] > target[who]).any():
            after = node[high] + 1
            node[high] = after // (after & -after)
        while (inner := node < self.width).any():
            left = 2 * node[inner]
            node[inner] = left + (self.least[left] > target[who][inner])
        self._scan((node - self.width) * BLOCK, target[who], found, who)
        return found


class Trie:
    """The trie of sorted, distinct paths; its nodes are numbered depth-first from the root."""

    def __init__(self, paths: list[bytes]):
        sizes = np.array([len(p) // UNIT + 1 for p in paths], dtype=np.int64)  # the root is on every path
        begin = np.cumsum(sizes) - sizes
        units = np.frombuffer(b"".join(bytes(UNIT) + p for p in paths), dtype=np.uint8).reshape(-1, UNIT)
        owner = np.repeat(np.arange(len(paths)), sizes)
        offset = np.arange(len(units)) - begin[owner]
        before = np.maximum(owner - 1, 0)
        shared = (owner > 0) & (offset < sizes[before])
        other = np.where(shared, begin[before] + offset, 0)
        shared[shared] = (units[shared] == units[other[shared]]).all(axis=1)
        self.common = np.minimum.reduceat(np.where(shared, NOBODY, offset), begin)
        new = offset >= self.common[owner]
        self.sizes, self.depth = sizes, offset[new]
        self.chars = np.ascontiguousarray(units[new, UNIT - 4:]).view(">u4").ravel().astype(np.int64)
        self.last = np.cumsum(sizes - self.common) - 1  # the node at which each path ends
        n = len(self.depth)
        self.tree = Parentheses(self.depth)
        self.close = self.tree.find_close()
        self.end = (self.close + 1 + self.tree.excess[self.close]) // 2  # the first node after the subtree
        # A node's parent is the nearest node before it one level up.
        levels = np.sort(self.depth * n + np.arange(n))
        up = self.depth - 1
        self.parent = levels[np.maximum(np.searchsorted(levels, up * n + np.arange(n)) - 1, 0)] - up * n
        self.parent[0] = -1

    def below(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree, itself included."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.end] - sums[:-1]

    def nodes(self, path: int, known: np.ndarray) -> np.ndarray:
        """The nodes of a path, given those of the path before it."""
        new = self.sizes[path] - self.common[path]
        return np.concatenate([known[:self.common[path]], np.arange(self.last[path] - new + 1, self.last[path] + 1)])


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of ``values[low:high]`` for each pair of bounds."""
    table = [values]
    while 2 << len(table) - 1 <= len(values):
        step = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    level = np.frexp(high - low)[1] - 1
    found = np.empty(len(low), dtype=np.int64)
    for k, row in enumerate(table):
        here = level == k
        found[here] = np.minimum(row[low[here]], row[high[here] - (1 << k)])
    return found


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> tuple[list[bytes], np.ndarray, np.ndarray, list[str]]:
    """Paths, members, smallest member and the digest of all members' ids; reads rows by path and id."""
    paths, members, smallest, digests = [], [], [], []
    for batch in batches:
        for path, ids, n, first in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if not paths or path != paths[-1]:
                paths.append(path)
                members.append(0)
                smallest.append(first)
                digests.append(hashlib.sha256())
            else:
                digests[-1].update(b",")
            members[-1] += n
            digests[-1].update(ids.encode())
    return paths, np.array(members, dtype=np.int64), np.array(smallest, dtype=np.int64), [d.hexdigest() for d in digests]


def _table(schema: pa.Schema, columns: dict) -> Iterator[pa.RecordBatch]:
    rows = len(next(iter(columns.values())))
    arrays = [columns.get(f.name, pa.nulls(rows, f.type)) for f in schema]
    yield from pa.table([a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, schema)],
                        schema=schema).to_batches(max_chunksize=1 << 16)


def _encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard: finished ones as they are, those on its first and last path as spines."""
    paths, copies, smallest, digests = _distinct_paths(batches)
    if not paths:
        return
    trie = Trie(paths)
    n = len(trie.depth)
    low, high = np.searchsorted(trie.last, np.arange(n)), np.searchsorted(trie.last, trie.end)
    total = np.concatenate([[0], np.cumsum(copies)])
    members, conv = total[high] - total[low], _least(smallest, low, high)
    ends = np.full(n, NO_IDS, dtype=object)
    ends[trie.last] = digests
    first = np.arange(n) < trie.sizes[0]
    last = trie.end == n
    done = ~(first | last)
    saved = trie.below((members - 1) * trie.chars)
    pairs = trie.tree.leaf_pairs
    leaves = pairs[trie.close] - pairs[trie.tree.opens]
    parent = np.maximum(trie.parent, 0)
    children = np.bincount(parent[done], minlength=n)
    name = hashlib.sha256(paths[0]).hexdigest()[:32]  # no other shard has this path
    spine = np.where(first, name + "<", name + ">").astype(object)
    below_spine = ~done[parent]
    # A spine's node gets what its finished children hold; the merged trie adds up the spines.
    top = np.flatnonzero(done & below_spine)
    held_leaves, held_saved = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    np.add.at(held_leaves, parent[top], leaves[top])
    np.add.at(held_saved, parent[top], saved[top])
    yield from _table(SHARD, {
        "conv_id": conv[done], "depth": trie.depth[done],
        "parent_conv_id": pa.array(conv[parent][done], mask=below_spine[done]), "n_convs": members[done],
        "n_children": children[done], "n_leaves": leaves[done], "saved_tokens": saved[done], "ends_sha256": ends[done],
        "spine": pa.array(spine[parent][done], pa.string(), mask=~below_spine[done])})
    for side, path, nodes in (("<", paths[0], first), (">", paths[-1], last)):
        nodes = np.flatnonzero(nodes)
        if side == ">" and len(paths) == 1:
            break
        # What both spines share is told once.
        mine = np.ones(len(nodes), dtype=bool) if side == "<" else ~first[nodes]
        yield from _table(SHARD, {
            "spine": [name + side], "path": [path], "smallest": [np.where(mine, conv[nodes], NOBODY)],
            **{c: [np.where(mine, v[nodes], 0)] for c, v in
               (("members", members), ("children", children), ("leaves", held_leaves), ("saved", held_saved))},
            "ends": [[e if m and e != NO_IDS else None for e, m in zip(ends[nodes], mine)]]})


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all spines with what every shard knows of them, and each spine's smallest members by depth."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    trie = Trie([row["path"] for row in rows])
    n = len(trie.depth)
    members, children, leaves, saved = (np.zeros(n, dtype=np.int64) for _ in range(4))
    conv, ends = np.full(n, NOBODY), np.full(n, NO_IDS, dtype=object)
    where, nodes = [], np.zeros(0, dtype=np.int64)
    for i, row in enumerate(rows):
        nodes = trie.nodes(i, nodes)
        where.append(nodes)
        for into, name in ((members, "members"), (children, "children"), (leaves, "leaves"), (saved, "saved")):
            into[nodes] += np.array(row[name])
        conv[nodes] = np.minimum(conv[nodes], np.array(row["smallest"]))
        for node, digest in zip(nodes, row["ends"]):
            ends[node] = digest or ends[node]
    children += np.bincount(trie.parent[1:], minlength=n)
    parents = pa.array(conv[np.maximum(trie.parent, 0)], mask=trie.parent < 0)
    yield from _table(MERGED, {
        "conv_id": conv, "depth": trie.depth, "parent_conv_id": parents, "n_convs": members, "n_children": children,
        "n_leaves": trie.below(leaves + (children == 0)), "saved_tokens": trie.below(saved + (members - 1) * trie.chars),
        "ends_sha256": ends})
    for row, nodes in zip(rows, where):
        yield from _table(MERGED, {"conv_id": conv[nodes], "depth": np.arange(len(nodes)), "spine": [row["spine"]] * len(nodes)})


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): every conversation's turns in order, each as ``UNIT`` bytes.

    Only digests are gathered, in one row per conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length tells where the text begins.
    unit = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(F.length(text)), 8, "0"))
    marked = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", unit.alias("unit")).alias("at"))
    if ids is not None:
        marked = marked.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).alias("at")))
    ordered = F.sort_array(F.collect_list("at"))
    return marked.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["unit"]), "")).alias("path"))


def shared_prefixes(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations: who shares it, what follows, and what sharing it saves.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``, null
    first, and equal numbers by a digest of the turn; a null role or text counts as
    empty. ``ids`` (conv_id) may add conversations without any turn. Rows without
    conv_id are left out, repeated rows are turns of their own, other columns are
    ignored, and no conversations give no nodes.

    A node is the first ``depth`` turns of its ``n_convs`` members and is named by the
    smallest of them, ``conv_id``; the root has depth 0 and no parent. ``n_leaves``
    counts the childless nodes of its subtree, ``saved_tokens`` the characters that its
    subtree spares when shared turns are stored once, and ``ends_sha256`` is the digest
    of the ids, ascending and comma-joined, of the members that end there.
    """
    paths = written(conversation_paths(turns, ids), "conversation-paths")
    total = paths.agg(F.sum(F.octet_length("path") / UNIT + 1)).first()[0] or 0
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, 1 + int(total) // shard_turns)
    # Equal conversations are joined before they travel.
    block = F.shiftright("conv_id", IDS_PER_ROW_BITS)
    ids_text = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    equal = (paths.groupBy("path", block.alias("block"))
             .agg(ids_text.alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")))
    found = written(equal.repartitionByRange(shards, "path").sortWithinPartitions("path", "block").select("path", "ids", "n", "first")
                    .mapInArrow(_encode_shard, _ddl(SHARD)), "conversation-shards")
    spines = found.where("path is not null").select("spine", "path", "members", "smallest", "children", "leaves", "saved", "ends")
    merged = written(spines.coalesce(1).sortWithinPartitions("path").mapInArrow(_merge_spines, _ddl(MERGED)), "conversation-spines")
    names = [name for name, _ in NODE]
    nodes = found.where("path is null")
    parents = measured(merged.where("spine is not null").select(
        "spine", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent")))
    below = nodes.where("spine is not null").join(parents, ["spine", "depth"]).withColumn("parent_conv_id", F.col("_parent"))
    return (nodes.where("spine is null").select(names).unionByName(below.select(names))
            .unionByName(merged.where("spine is null").select(names)))
