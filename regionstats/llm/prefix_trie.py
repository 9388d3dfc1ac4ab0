"""The trie of conversations that begin alike: which turns they share and what sharing saves.

Equal conversations are counted together, then all distinct ones are sorted by
their turns. How many turns neighbours share (the longest common prefix, LCP)
tells where each node of the trie begins and ends: the conversations of a node
stand side by side, and the least LCP among them is at least its depth. A
sparse table gives the least LCP of any range at once, so each node finds the
ends of its own range by binary search, whatever the other nodes are.

Tasks work on blocks of sorted conversations, of bounded size. Nodes that reach
the edge of a block, as the root does, are added up over blocks by the hash of
their turns; a first turn shared by most conversations needs no task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionstats.llm.arrays import U64
from regionstats.sources.store import materialize

#: Turns that a task holds at once; a longer conversation is taken alone.
BLOCK_TURNS = 1 << 20
#: Bytes of joined ids that one row holds.
IDS_BYTES = 1 << 20
#: Odd factors of the two hashes that make up a node's key.
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_NO_IDS = sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: the hashes of a conversation's turns, joined, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn_hash = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_hash.alias("hash"), F.octet_length(text).alias("size")).alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(rows.schema["item"].dataType).alias("item")))
    items = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return items.select("conv_id", F.unhex(F.array_join("items.hash", "")).alias("path"), F.col("items.size").alias("sizes"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn conversations sorted by path and id into rows that hold many ids of one path."""
    names = ["path_hash", "first", "n", "ids", "path", "sizes"]
    held: list = []

    def row() -> pa.RecordBatch:
        key, ids, path, sizes = held
        return pa.record_batch([pa.array([key]), pa.array([ids[0]], pa.int64()), pa.array([len(ids)], pa.int64()), [",".join(map(str, ids))], pa.array([path], pa.binary()), pa.array([sizes], pa.list_(pa.int32()))], names)

    for batch in batches:
        columns = [batch.column(c) for c in ("path_hash", "conv_id")]
        for i, (key, conv_id) in enumerate(zip(*(c.to_pylist() for c in columns), strict=True)):
            if held and (held[0] != key or len(held[1]) * 20 >= IDS_BYTES):
                yield row()
                held = []
            if not held:
                held = [key, [], batch.column("path")[i].as_py(), batch.column("sizes")[i].as_py()]
            held[1].append(conv_id)
    if held:
        yield row()


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows of joined ids, sorted by path and first id: one row for each path."""
    names = ["path", "sizes", "n", "conv_id", "ends_sha256"]
    held, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([held["path"]], pa.binary()), pa.array([held["sizes"]], pa.list_(pa.int32())), pa.array([held["n"]], pa.int64()), pa.array([held["first"]], pa.int64()), [digest.hexdigest()]], names)

    for batch in batches:
        for part in batch.to_pylist():
            if held and held["path_hash"] == part["path_hash"]:
                held["n"] += part["n"]
                digest.update(b"," + part["ids"].encode())
                continue
            if held:
                yield row()
            held, digest = part, sha256(part["ids"].encode())
    if held:
        yield row()


def distinct_conversations(paths: DataFrame) -> DataFrame:
    """One row for each distinct conversation: ``path, sizes, n, conv_id, ends_sha256``.

    ``n`` conversations are equal, ``conv_id`` is the smallest of their ids and
    ``ends_sha256`` the hash of all of them in order, joined by commas. The ids
    of a conversation that very many share are gathered by several tasks; the
    one that hashes them receives a few long rows.
    """
    keyed = paths.select(F.md5("path").alias("path_hash"), "conv_id", "path", "sizes")
    spread = keyed.repartitionByRange("path_hash", "conv_id").sortWithinPartitions("path_hash", "conv_id")
    joined = spread.mapInArrow(_joined_ids, "path_hash string, first long, n long, ids string, path binary, sizes array<int>")
    gathered = joined.repartition("path_hash").sortWithinPartitions("path_hash", "first")
    return gathered.mapInArrow(_ended, "path binary, sizes array<int>, n long, conv_id long, ends_sha256 string")


class LeastTable:
    """The least value of any range of an array, from the least of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << len(self.rows) - 1 <= len(values):
            half, last = 1 << len(self.rows) - 1, self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each ``first`` to its ``last`` position."""
        out = self.rows[0][first]
        for power, row in enumerate(self.rows):
            at = np.flatnonzero((last - first + 1) >> power == 1)
            out[at] = np.minimum(row[first[at]], row[last[at] - (1 << power) + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last position that share ``depth`` turns with each of the positions ``at``.

        Value i of the table is what position i shares with the one before.
        Each search halves its step until no longer range fits.
        """
        left, right = at.copy(), at.copy()
        for power in range(len(self.rows) - 1, -1, -1):
            step, row = 1 << power, self.rows[power]
            fits = left >= step
            fits[fits] = row[left[fits] - step + 1] >= depth[fits]
            left[fits] -= step
            fits = right + step < len(self.rows[0])
            fits[fits] = row[right[fits] + 1] >= depth[fits]
            right[fits] += step
        return left, right


def _shared_turns(turns: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many turns each conversation but the first shares with the one before."""
    sizes = np.diff(at)
    both = np.minimum(sizes[1:], sizes[:-1])
    edges = np.concatenate(([0], np.cumsum(both)))
    step = np.arange(edges[-1]) - np.repeat(edges[:-1], both)
    differ = np.flatnonzero((turns[np.repeat(at[1:-1], both) + step] != turns[np.repeat(at[:-2], both) + step]).any(axis=1))
    first = np.append(differ, edges[-1])[np.searchsorted(differ, edges[:-1])]
    return np.minimum(first - edges[:-1], both)


def _prefix_keys(turns: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two hashes of every prefix of every conversation, the empty one included (``at[i] + i`` is where those of i begin)."""
    sizes = np.diff(at)
    depth = np.arange(len(turns)) - np.repeat(at[:-1], sizes)
    keys = []
    for lane, factor in enumerate(_FACTORS):
        powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, factor, U64))
        sums = np.concatenate((np.zeros(1, U64), np.cumsum(turns[:, lane] * powers[depth])))
        places = np.arange(len(turns) + len(sizes)) - np.repeat(np.arange(len(sizes)), sizes + 1)
        keys.append(sums[places] - np.repeat(sums[at[:-1]], sizes + 1))
    return keys


NODE = (
    "block long, edge boolean, low long, high long, parent_low long, parent_high long, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def block_nodes(paths: list[bytes], sizes: list[np.ndarray], n: np.ndarray, conv_ids: np.ndarray, ends_sha256: list[str], before: bytes | None) -> pa.RecordBatch:
    """The nodes that a block of sorted, distinct conversations has a part in; ``before`` is the path that precedes it.

    Counts are those of the block. ``edge`` marks nodes that other blocks may
    have a part in too; added up over blocks, their counts are those of the trie.
    """
    count, length = len(paths), np.array([len(p) // 16 for p in paths])
    at = np.concatenate(([0], np.cumsum([len(before or b"") // 16, *length])))
    turns = np.frombuffer(b"".join([before or b"", *paths]), U64).reshape(-1, 2)
    lcp = _shared_turns(turns, at)
    if before is None:
        lcp[0] = -1
    turns, at = turns[at[1] :], at[1:] - at[1]
    total = np.concatenate(([0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))))
    whole = total[at[1:]] - total[at[:-1]]

    # First the nodes that go on from the conversation before the block, one for each shared depth. Then for each
    # conversation those below the turns that it shares with its predecessor.
    ongoing, new = int(lcp[0]) + 1, length - lcp
    starts = ongoing + np.cumsum(new) - new
    begins = np.concatenate((np.zeros(ongoing, np.int64), np.repeat(np.arange(count), new)))
    nodes = np.arange(len(begins))
    depth = np.where(nodes < ongoing, nodes, nodes - starts[begins] + lcp[begins] + 1)
    goes_on = nodes < ongoing
    table = LeastTable(lcp)
    _, ends = table.extents(begins, depth)

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[ends + 1] - sums[begins]

    # What all conversations spend on turns from a node's on, less what each distinct turn there needs once.
    above = total[at[begins] + np.maximum(depth - 1, 0)] - total[at[begins]]
    fresh = whole - (total[at[:-1] + np.maximum(lcp, 0)] - total[at[:-1]])
    once = within(fresh) + np.where(goes_on, 0, whole[begins] - above - fresh[begins])
    n_convs = within(n)
    saved = within(n * whole) - n_convs * above - once
    # A conversation that the next one continues isn't a leaf.
    continued = np.concatenate(([before is not None and len(before) // 16 == lcp[0]], lcp[1:] == length[:-1]))
    leaves = ends - begins + 1 - within(continued) + np.where(goes_on, 0, continued[begins])

    # The highest new node of a conversation hangs below the last turn that it shares, any other below the one before it.
    parent = nodes - 1
    branches = np.flatnonzero(lcp >= 0)
    left, _ = table.extents(branches, lcp[branches])
    shared = lcp[branches]
    parent[starts[branches]] = np.where((left == 0) & (shared < ongoing), shared, starts[left] + shared - lcp[left] - 1)
    children = np.bincount(parent[parent >= 0], minlength=len(nodes))
    children -= np.where(goes_on & (depth < ongoing - 1), 1, 0)  # counted where that child began

    edge = goes_on | (ends == count - 1)
    least = LeastTable(conv_ids).least(begins, ends)
    keys = [k[at[begins] + begins + depth].view(np.int64) for k in _prefix_keys(turns, at)]
    root = depth == 0

    def of_parent(values: np.ndarray) -> pa.Array:
        return pa.array(values[np.maximum(parent, 0)], mask=root)

    whole_path = depth == length[begins]
    hashes = pa.array(ends_sha256).take(pa.array(begins, mask=~whole_path | goes_on))
    return pa.record_batch({
        "block": np.full(len(nodes), conv_ids[0]), "edge": edge, "low": keys[0], "high": keys[1], "parent_low": of_parent(keys[0]), "parent_high": of_parent(keys[1]),
        "conv_id": least, "depth": depth, "parent_conv_id": of_parent(least), "n_convs": n_convs, "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "ends_sha256": hashes,
    })


def _nodes(block_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut sorted conversations into blocks and give the nodes of each.

    A row with ``n`` 0 tells which conversation precedes those of its task.
    """

    def block(rows: list[dict], before: bytes | None) -> Iterator[pa.RecordBatch]:
        if rows:
            sizes = [np.array(r["sizes"], np.int64) for r in rows]
            n, ids = (np.array([r[c] for r in rows], np.int64) for c in ("n", "conv_id"))
            nodes = block_nodes([r["path"] for r in rows], sizes, n, ids, [r["ends_sha256"] for r in rows], before)
            yield from (nodes.slice(i, 20_000) for i in range(0, nodes.num_rows, 20_000))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, before, task = [], 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["task"] != task or turns >= block_turns:
                    yield from block(held, before)
                    before = held[-1]["path"] if row["task"] == task else None
                    held, turns, task = [], 0, row["task"]
                if row["n"]:
                    held.append(row)
                    turns += 1 + len(row["sizes"])
                else:
                    before = row["path"]
        yield from block(held, before)

    return cut


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node is known by its ``depth`` and its smallest conversation ``conv_id``;
    ``parent_conv_id`` is that of the node above. ``n_convs`` conversations begin
    like this, ``n_children`` nodes follow, ``n_leaves`` nodes without followers
    are in its subtree (itself included), ``saved_tokens`` is what the subtree
    saves when each shared text is kept once, in bytes of UTF-8, and
    ``ends_sha256`` hashes the ids of the conversations that end here.

    Turns are in order of ``turn``, a missing one first and equal ones by their
    content. A missing role or text is empty. Rows without ``conv_id`` count for
    nothing. ``conversations`` (``conv_id``) adds conversations without turns,
    which end at the root. No conversations give no nodes. One conversation's
    turns, 24 bytes for each, fit a task; of shorter ones it holds ``block_turns`` at
    once.
    """
    distinct = distinct_conversations(conversation_paths(turns, conversations))
    ordered, _ = materialize(distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("task", F.spark_partition_id()), "sorted-conversations")
    # One row for each task: its last conversation precedes those of the next one.
    lasts = ordered.groupBy("task").agg(F.max("path").alias("path"))
    following = lasts.select("path", F.lead("task").over(Window.orderBy("task")).alias("task")).where("task is not null")
    rows = ordered.unionByName(following.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
    nodes, _ = materialize(rows.repartition("task").sortWithinPartitions("task", "path").mapInArrow(_nodes(block_turns), NODE), "trie-nodes")

    key = ["low", "high"]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(c).alias(c) for c in ("parent_low", "parent_high", "depth", "parent_conv_id", "block")]
    parts = nodes.where("edge")
    merged = parts.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), *same, *sums, F.max("ends_sha256").alias("ends_sha256"))
    # Nodes below one that spans blocks meet it once for each block, so a hot parent isn't one key.
    parents = parts.select("block", *key).join(merged.select(*key, F.col("conv_id").alias("above")), key)
    parents = parents.select("block", F.col("low").alias("parent_low"), F.col("high").alias("parent_high"), "above")
    found = nodes.where("not edge").drop("edge").unionByName(merged).join(parents, ["block", "parent_low", "parent_high"], "left")
    return found.select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"),
    )
