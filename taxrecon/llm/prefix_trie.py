"""The tree of all beginnings that conversations share, built from Z-fast tries.

A node is a beginning of one or more conversations: their first ``depth`` turns.  The
fingerprint of a beginning is a hash of its turns in order, so conversations never
travel with their texts.

Each task puts its conversations into a Z-fast trie, in batches.  The trie is
compacted: one entry stands for a whole edge, and a dictionary finds it by the
fingerprint at the edge's "handle", the depth between its ends that is divisible by
the highest power of two.  A fat binary search over such depths finds where a new
conversation leaves the trie in a number of lookups that grows with the logarithm of
its length.  At the end the edges are expanded and each node leaves the task once,
with sums over the conversations below it; Spark adds up what the tasks found.

Two passes are needed.  The first counts the members of each node and finds the
smallest conv_id, which "owns" the node: owned nodes always are the last part of a
conversation's path.  What a conversation shares with earlier ones ends where its own
part begins, so the second pass sums shared bytes and leaves without comparing
conversations.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import written

ROOT = bytes(16)
#: Fingerprints a task's trie may hold before it hands its nodes over and starts afresh.
TRIE_STEPS = 1_000_000
#: Conversation numbers in one piece of a node's list of conversations: 2 to this power.
PIECE_BITS = 12


def two_fattest(above: int, last: int) -> int:
    """The number in (above, last] that is divisible by the highest power of two."""
    return last & (-1 << ((above ^ last).bit_length() - 1))


class Edge:
    """Nodes first to last on one path, all with the same conversations below."""

    __slots__ = ("path", "bytes", "first", "last", "value")

    def __init__(self, path: list[bytes], sizes: list[int], first: int, last: int, value: tuple | None):
        self.path, self.bytes, self.first, self.last, self.value = path, sizes, first, last, value

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.first - 1, self.last) if self.first else 0]


class ZFastTrie:
    """A compacted trie of paths (fingerprints by depth) with a value for all that lies below a node.

    ``merge`` joins the values of two paths; it must not depend on their order.
    """

    def __init__(self, merge: Callable[[tuple, tuple], tuple]):
        self.merge, self.steps = merge, 0
        self.handles: dict[bytes, Edge] = {}
        self.starts: dict[bytes, Edge] = {}

    def _add(self, edge: Edge) -> None:
        self.handles[edge.handle] = self.starts[edge.path[edge.first]] = edge

    def exit(self, path: list[bytes]) -> tuple[Edge | None, int]:
        """The edge where a path leaves the trie or ends, and the last depth they share (-1: none)."""
        edge, end = self.starts.get(path[0]), len(path) - 1
        if edge is None:
            return None, -1
        passed = lambda edge: edge.last <= end and path[edge.last] == edge.path[edge.last]
        last = end
        while passed(edge) and edge.last < last:
            depth = two_fattest(edge.last, last)
            below = self.handles.get(path[depth])
            if below is None:
                last = depth - 1
            else:
                edge = below
        if passed(edge) and edge.last < end:
            edge = self.starts.get(path[edge.last + 1], edge)
        depths = range(edge.first + 1, min(edge.last, end) + 1)
        return edge, edge.first + bisect_right(depths, False, key=lambda depth: path[depth] != edge.path[depth])

    def insert(self, path: list[bytes], sizes: list[int], value: tuple) -> None:
        edge, shared = self.exit(path)
        last = len(path) - 1
        if edge is not None and shared < edge.last:
            del self.handles[edge.handle]
            upper = Edge(edge.path, edge.bytes, edge.first, shared, None)
            edge.first = shared + 1
            self._add(edge)
            self._add(upper)
            edge = upper
        if shared < last:
            self._add(Edge(path, sizes, shared + 1, last, value))
            self.steps += len(path)
        else:
            edge.value = value if edge.value is None else self.merge(edge.value, value)

    def nodes(self) -> Iterator[tuple]:
        """Expand the edges: fingerprint, parent's fingerprint, depth, bytes before and with the last turn, value."""
        ends = {edge.path[edge.last]: edge for edge in self.handles.values()}
        for edge in sorted(ends.values(), key=lambda edge: -edge.last):
            path, sizes = edge.path, edge.bytes
            for depth in range(edge.first, edge.last + 1):
                yield path[depth], path[depth - 1] if depth else None, depth, sizes[depth - 1] if depth else 0, sizes[depth], edge.value
            above = ends[path[edge.first - 1]] if edge.first else None
            if above is not None:
                above.value = edge.value if above.value is None else self.merge(above.value, edge.value)


NODE = "node binary, parent binary, depth bigint, bytes_before bigint, bytes bigint"


def _combined(paths: DataFrame, events: Callable[[dict], Iterator[tuple]], merge: Callable, names: list[str]) -> DataFrame:
    """Values of the nodes of each task's tries.  ``events`` gives the (path, bytes, value) that a row inserts."""
    schema = f"{NODE}, " + ", ".join(f"{name} bigint" for name in names)
    columns = [part.split()[0] for part in schema.split(", ")]

    def handed_over(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        rows = [(*node[:5], *node[5]) for node in trie.nodes()]
        for start in range(0, len(rows), 50_000):
            part = zip(*rows[start:start + 50_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.binary() if at < 2 else pa.int64()) for at, values in enumerate(part)], names=columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie(merge)
        for batch in batches:
            fresh: dict[bytes, tuple] = {}
            for row in batch.to_pylist():
                for path, sizes, value in events(row):
                    known = fresh.get(path[-1])
                    fresh[path[-1]] = (path, sizes, merge(known[2], value) if known else value)
            for path, sizes, value in fresh.values():
                trie.insert(path, sizes, value)
            if trie.steps > TRIE_STEPS:
                yield from handed_over(trie)
                trie = ZFastTrie(merge)
        yield from handed_over(trie)

    return paths.mapInArrow(run, schema)


def _count_members(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], min(one[1], other[1]), max(one[2], other[2])


def _member(row: dict) -> Iterator[tuple]:
    yield row["path"], row["sizes"], (1, row["conv_id"], len(row["path"]) - 1)


def _add_shares(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], one[1] + other[1], one[2] + other[2]


def _shares(row: dict) -> Iterator[tuple]:
    """What a conversation has in common with earlier ones, and its leaf if it owns one."""
    path, sizes = row["path"], row["sizes"]
    own = len(path) if row["own_from"] is None else row["own_from"]
    if own:
        yield path[:own], sizes[:own], (1, sizes[own - 1], 0)
    if row["owns_leaf"]:
        yield path, sizes, (0, 0, 1)


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``sizes``: fingerprints of all beginnings and their UTF-8 bytes, by depth from 0."""
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.select("conv_id", F.struct("position", F.unhex(F.md5(F.concat(F.md5(text("role")), F.md5(text("text"))))).alias("print"),
                                            F.octet_length(text("text")).cast("bigint").alias("bytes")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    grouped = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sums = [], []
            for turns in batch.column("turns").to_pylist():
                path, sizes = [ROOT], [0]
                for turn in turns:
                    path.append(hashlib.md5(path[-1] + turn["print"]).digest())
                    sizes.append(sizes[-1] + turn["bytes"])
                paths.append(path)
                sums.append(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))],
                                             names=["conv_id", "path", "sizes"])

    return grouped.mapInArrow(chain, "conv_id bigint, path array<binary>, sizes array<bigint>")


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending conv_ids of each node.

    The ids are joined in pieces first; one task hashes the pieces of a node in order
    and holds one at a time, however many conversations are equal.
    """
    pieces = (ends.groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda one: one.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key == node:
                    sha.update(b"," + ids.encode())
                    continue
                if sha:
                    done.append((node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([one[0] for one in done], pa.binary()), pa.array([one[1] for one in done], pa.string())],
                                             names=["node", "ends_sha256"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([sha.hexdigest()])], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(digest, "node binary, ends_sha256 string")


def shared_beginnings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``position`` (anything that orders a conversation's
    turns), ``role`` and ``text``; ``ids`` names conversations that exist even without
    turns.  Columns: ``conv_id`` (smallest of the members), ``depth`` (turns),
    ``parent_conv_id`` (null for the empty one), ``n_convs`` (members: conversations
    that begin so), ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_tokens`` (UTF-8 bytes of turns that needn't be
    processed again because an earlier member of the subtree had them) and
    ``ends_sha256`` (hash of the members that end here).

    Null roles and texts count as empty, turns with equal positions are ordered by
    their content, repeated turns count as turns, rows without conv_id are left out,
    other columns are ignored.  Without any conversation there is no row.  The
    fingerprints of one conversation, 24 bytes a turn, must fit in a task.
    """
    paths = written(conversation_paths(turns, ids), "conversation-paths")
    found = _combined(paths, _member, _count_members, ["n_convs", "conv_id", "longest"])
    nodes = written(found.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("bytes_before").alias("bytes_before"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("longest").alias("longest")), "beginnings")
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max(F.col("longest") == F.col("depth")).alias("owns_leaf"))
    shares = (_combined(paths.join(owned, "conv_id", "left"), _shares, _add_shares, ["sharers", "shared_bytes", "n_leaves"])
              .groupBy("node").agg(*[F.sum(name).alias(name) for name in ("sharers", "shared_bytes", "n_leaves")]))
    parents = (nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
               .join(nodes.select("node", F.col("conv_id").alias("parent_conv_id")), "node"))
    return (nodes.join(shares, "node", "left").join(_id_digests(paths.select(F.element_at("path", -1).alias("node"), "conv_id")), "node", "left")
            .join(parents.select("node", "n_children"), "node", "left")
            .join(parents.select(F.col("node").alias("parent"), "parent_conv_id"), "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("shared_bytes") - F.col("sharers") * F.col("bytes_before")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
