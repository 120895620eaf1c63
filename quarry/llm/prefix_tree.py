"""The tree of common beginnings of conversations: what a cache of shared prefixes would save.

A node is a distinct sequence of first turns. Spark deals conversations by the order of their turns,
so that a part of the tree lies in one task whatever a first turn's frequency. A task keeps its part
as a z-fast trie: nodes without a fork between them form one compacted node, found by a hash of its
prefix at the depth in its span that most powers of two divide. A conversation's place is found by a
binary search over its own prefixes at such depths. Once all are in, the compacted nodes are expanded.

Nodes on the edge between two tasks are known to both. Only their sums are added up afterwards, less
what both have counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import md5, sha256
from itertools import accumulate, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import saved
from quarry.session import ship_package

#: Turns of different conversations that one task holds, about 150 bytes each.
TASK_TURNS = 500_000
#: Conversation ids that are joined into one string before a node's ids are hashed.
IDS_JOINED = 1000
NO_IDS = sha256(b"").hexdigest()


def keyed_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) of every conversation in ``rows`` (conv_id, turn, role, text).

    ``turns`` are in the order of ``turn``, nulls first; ties in that of role, then the first 32
    characters of the text, then its hash. Each holds a key, equal for equal role and text, and the
    text's size in UTF-8 bytes. Null roles and texts count as empty. A task holds one conversation's
    keys at a time, not its texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").alias("turn"),
        role.alias("role"),
        F.substring(text, 1, 32).alias("start"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("key"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    turns = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["key"].alias("key"), t["bytes"].alias("bytes"))).alias("turns"))


_ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
_ARROW |= {f"array<{name}>": pa.list_(kind) for name, kind in _ARROW.items()}


def _map_rows(df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], columns: dict[str, str]) -> DataFrame:
    """Rows that ``make`` gives as dictionaries for each partition; a missing column is null."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in columns.items()])

    def run(batches):
        rows = make(batches)
        while some := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return df.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns.items()))


def _hashed_ids(members: DataFrame) -> DataFrame:
    """(whole, first, n, ends): for each group, its smallest id, size, and the SHA-256 of all ids.

    A hash must read a group's ids in order, so one task reads them, but as few long strings that
    many tasks have prepared.
    """

    def joined(batches):
        whole, first, ids = None, None, []
        for batch in batches:
            for w, i in zip(batch["whole"].to_pylist(), batch["conv_id"].to_pylist()):
                if ids and (w != whole or len(ids) == IDS_JOINED):
                    yield {"whole": whole, "first": first, "n": len(ids), "ids": ",".join(ids)}
                    ids = []
                if not ids:
                    whole, first = w, i
                ids.append(str(i))
        if ids:
            yield {"whole": whole, "first": first, "n": len(ids), "ids": ",".join(ids)}

    def hashed(batches):
        found, state = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if found and found["whole"] == row["whole"]:
                    state.update(b",")
                    found["n"] += row["n"]
                else:
                    if found:
                        yield found | {"ends": state.hexdigest()}
                    found, state = {k: row[k] for k in ("whole", "first", "n")}, sha256()
                state.update(row["ids"].encode())
        if found:
            yield found | {"ends": state.hexdigest()}

    dealt = members.repartitionByRange("whole", "conv_id").sortWithinPartitions("whole", "conv_id")
    strings = _map_rows(dealt, joined, {"whole": "string", "first": "long", "n": "long", "ids": "string"})
    strings = strings.repartition("whole").sortWithinPartitions("whole", "first")
    return _map_rows(strings, hashed, {"whole": "string", "first": "long", "n": "long", "ends": "string"})


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """A compacted node: the depths above ``top``, down to ``depth``, of conversation ``path``'s prefixes."""

    __slots__ = ("top", "depth", "path", "below", "least", "count", "leaves", "bytes", "distinct", "ends")

    def __init__(self, top: int, depth: int, path: int):
        self.top, self.depth, self.path = top, depth, path
        self.below: dict[bytes, _Node] = {}  # by their first prefix
        self.least, self.count, self.leaves, self.bytes, self.distinct, self.ends = None, 0, 0, 0, 0, None


class ZFastTrie:
    """Conversations by their prefixes; ``prefixes[i][d]`` is a hash of the first ``d`` turns of the i-th."""

    def __init__(self):
        self.prefixes: list[list[bytes]] = []
        self.sizes: list[list[int]] = []  # UTF-8 bytes of the first d turns
        self.root = _Node(-1, 0, 0)
        self.handles: dict[bytes, _Node] = {}

    def _keep(self, node: _Node) -> None:
        self.handles[self.prefixes[node.path][fattest(node.top, node.depth)]] = node

    def exit_node(self, own: list[bytes]) -> tuple[_Node, _Node | None]:
        """The deepest node that is wholly a beginning of ``own``, and the one below in which ``own`` leaves the tree."""
        node, low, high = self.root, 0, len(own) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(own[depth])
            if found is None:
                high = depth - 1
            elif found.depth < len(own) and self.prefixes[found.path][found.depth] == own[found.depth]:
                node, low = found, found.depth
            else:
                high = found.top  # it leaves in this node, so its parent is next
        after = node.depth + 1
        return node, node.below.get(own[after]) if after < len(own) else None

    def insert(self, batch: Sequence[tuple[list[str], list[int], int, int, str]]) -> None:
        """Add conversations without repeats: (turn keys, turn sizes, smallest id, how many, hash of ids)."""
        for keys, sizes, least, count, ends in batch:
            own = list(accumulate(keys, lambda before, key: md5(before + key.encode()).digest(), initial=b""))
            self.prefixes.append(own)
            self.sizes.append(list(accumulate(sizes, initial=0)))
            path = len(self.prefixes) - 1
            node, leaving = self.exit_node(own)
            if leaving is not None:
                node = self._split(node, leaving, own)
            if node.depth < len(own) - 1:
                below = _Node(node.depth, len(own) - 1, path)
                node.below[own[node.depth + 1]] = below
                self._keep(below)
                node = below
            node.least, node.count, node.ends = least, count, ends

    def _split(self, parent: _Node, lower: _Node, own: list[bytes]) -> _Node:
        """Cut ``lower`` where ``own`` leaves it; returns the new upper part."""
        other = self.prefixes[lower.path]
        low, high = lower.top + 1, min(lower.depth, len(own)) - 1  # they share the first depth of ``lower``
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if other[middle] == own[middle] else (low, middle - 1)
        upper = _Node(parent.depth, low, lower.path)
        parent.below[own[parent.depth + 1]] = upper
        del self.handles[other[fattest(lower.top, lower.depth)]]
        lower.top = low
        upper.below[other[low + 1]] = lower
        self._keep(upper)
        self._keep(lower)
        return upper

    def add_up(self) -> list[_Node]:
        """Let every node count its whole subtree. Returns all nodes, parents first."""
        order = [self.root]
        for node in order:
            order.extend(node.below.values())
        for node in reversed(order):
            size = self.sizes[node.path]
            node.bytes = node.count * size[node.depth]  # of all turns of all conversations below
            for child in node.below.values():
                node.least = child.least if node.least is None else min(node.least, child.least)
                node.count += child.count
                node.leaves += child.leaves
                node.bytes += child.bytes
                node.distinct += child.distinct + self.sizes[child.path][child.depth] - size[node.depth]
            node.leaves = node.leaves or 1
        return order

    def expanded(self) -> Iterator[dict]:
        """Every node of the tree, one for each depth of the compacted ones."""
        order = self.add_up()
        parents = {id(child): node for node in order for child in node.below.values()}
        for node in order:
            own, size = self.prefixes[node.path], self.sizes[node.path]
            above = parents[id(node)].least if node.depth else None
            for depth in range(node.top + 1, node.depth + 1):
                before = size[max(depth - 1, 0)]
                last = depth == node.depth
                yield {
                    "key": own[depth],
                    "parent": own[depth - 1] if depth else None,
                    "conv_id": node.least,
                    "depth": depth,
                    "parent_conv_id": above if depth == node.top + 1 else node.least,
                    "n_convs": node.count,
                    "n_children": len(node.below) if last else 1,
                    "n_leaves": node.leaves,
                    "saved_tokens": node.bytes - node.count * before - (node.distinct + size[node.depth] - before),
                    "ends_sha256": node.ends if last else None,
                }


NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART_COLUMNS = (
    {"key": "binary", "parent": "binary"}
    | dict.fromkeys(NODE_COLUMNS, "long")
    | {"ends_sha256": "string", "shared": "boolean"}
    | {"part": "int", "first": "array<binary>", "last": "array<binary>", "sizes": "array<long>"}
)


def _tree_parts(conversations: DataFrame) -> DataFrame:
    """The nodes of every task's trie, and one row for each task with its first and last conversation."""

    def run(batches):
        trie, outer = ZFastTrie(), []
        for batch in batches:
            rows = batch.to_pylist()
            keys = [[t["key"] for t in r["turns"]] for r in rows]
            at = len(trie.prefixes)
            trie.insert([(k, [t["bytes"] for t in r["turns"]], r["first"], r["n"], r["ends"]) for k, r in zip(keys, rows)])
            outer = sorted([*outer, *zip(keys, range(at, at + len(keys)))])
            outer = [outer[0], outer[-1]] if outer else []
        if not outer:
            return
        first, last = (trie.prefixes[path] for _, path in outer)
        yield {"part": TaskContext.get().partitionId(), "first": first, "last": last, "sizes": trie.sizes[outer[-1][1]]}
        known = {*first, *last}
        for node in trie.expanded():
            yield node | {"shared": node["key"] in known, "parent": node["parent"] if node["parent"] in known else None}

    return _map_rows(conversations, run, _PART_COLUMNS)


def _counted_twice(edges: DataFrame) -> DataFrame:
    """What a task's neighbour has counted too, for each node that both know: negative counts."""
    before = Window.orderBy("part")  # one row for each task
    pairs = edges.withColumns({"above": F.lag("last").over(before), "sizes": F.lag("sizes").over(before)}).where("above is not null")
    both = F.size(F.array_intersect("above", "first")) - 1  # depth of the deepest common node
    return pairs.withColumn("both", both).select("above", "sizes", "both", F.explode(F.sequence(F.lit(0), "both")).alias("depth")).select(
        F.get("above", F.col("depth")).alias("key"),
        F.lit(0).alias("n_convs"),
        (-(F.col("depth") < F.col("both")).cast("int")).alias("n_children"),
        # the last conversation of a task is no leaf if the next task goes on from it
        (-(F.col("both") == F.size("above") - 1).cast("int")).alias("n_leaves"),
        (F.get("sizes", F.col("both")) - F.get("sizes", F.greatest(F.col("depth") - 1, F.lit(0)))).alias("saved_tokens"),
    )


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every node of the tree of common beginnings of ``conversations`` (conv_id, turns).

    ``turns`` are as ``keyed_conversations`` gives them; they may be empty. Ids must not repeat or be
    null. A node is known by its smallest conversation and its depth, and has: that of its parent,
    how many conversations start with it, its children, the leaves below or at it, the bytes that
    storing each turn once saves from it on, and the SHA-256 of the ids that end with it.
    """
    ship_package(conversations.sparkSession)
    keys = F.transform("turns", lambda t: t["key"])
    whole = F.md5(F.array_join(keys, ""))
    stored = saved(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns", whole.alias("whole")), "conversations")
    groups = _hashed_ids(stored.select("whole", "conv_id"))
    distinct = groups.join(stored.select(F.col("conv_id").alias("first"), "turns"), "first").select("first", "n", "ends", "turns")
    distinct = saved(distinct, "different-conversations")
    turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = distinct.repartitionByRange(turns // TASK_TURNS + conversations.sparkSession.sparkContext.defaultParallelism, keys)
    parts = saved(_tree_parts(dealt), "tree-parts")

    nodes = parts.where("key is not null")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    outer = nodes.where("shared").select("key", "parent", "conv_id", "depth", *sums, "ends_sha256")
    outer = outer.unionByName(_counted_twice(parts.where("key is null")), allowMissingColumns=True)
    outer = outer.groupBy("key").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in sums), F.max("ends_sha256").alias("ends_sha256"),
    )
    outer = saved(outer, "shared-nodes")
    above = outer.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("not shared").select("parent", *NODE_COLUMNS, "ends_sha256")
    found = inner.unionByName(outer.drop("key"), allowMissingColumns=True).join(above, "parent", "left")
    return found.select(
        *(F.coalesce("above", c).alias(c) if c == "parent_conv_id" else c for c in NODE_COLUMNS),
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
