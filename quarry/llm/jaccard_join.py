"""Near-duplicate groups: an exact Jaccard join of n-gram sets through prefix trees.

Documents become sets of word n-grams, and equal sets one class. Two linked sets must share
one of their rarest n-grams (prefix filter), so sets without a shared one are settled early and
the others fall into small blocks. In a block the sets, ordered alike, form a tree of common
beginnings. Its traversal counts overlaps once per shared beginning and leaves a branch when the
lengths that remain can't reach the threshold any more.

Which documents end up together is asked for, not each pair: sets already joined through others
need no further comparison. A large block is dealt into parts that are joined on
their own; after that only sets outside the block's main group are compared with all parts.

Rare n-grams come first in one order that all sets share. It rests on rough counts: all documents'
n-grams are counted in a table of fixed size, which every task gets. Any shared order keeps the join
exact; this one keeps passages that many documents share from bringing them together. A set looks at
a few n-grams more than a link needs one of (``_sizes``), so linked sets share several of these, and
each may leave out that many of those that turn out to be its most frequent ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import cut, map_batches, map_groups, saved, text_bytes, total
from quarry.llm.hashing import mix, shingles, words

#: Sets that one task joins together.
PART_SETS = 2000
#: Counters for all n-grams together.
COUNTERS = 1 << 16
#: One n-gram in so many is looked at beyond those needed.
SPARE = 16
#: Bits of the filter that tells which documents' sets are needed again.
FILTER_BITS = 1 << 23


class Likeness(NamedTuple):
    """Words per n-gram, and the percentage of the union that the intersection must reach."""

    width: int
    percent: int


def _sizes(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For sets of ``n``: how many n-grams to look at, and how many frequent ones of these to leave out."""
    least = -(-n * percent // 100)  # of a linked set, and of its overlap
    return n - least + 1 + n // SPARE, least // SPARE


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram fingerprints of all texts, their bounds, and a fingerprint of each whole set."""
    data, bounds = text_bytes(column)
    key, ends = shingles(words(data, bounds), len(column), width)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(key + np.uint64(7)))))
    return key, ends, mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64))


def _long_lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


def _frequencies(docs: DataFrame, like: Likeness) -> np.ndarray:
    """For each counter, how many n-grams of all documents fall on it."""

    def term(batch):
        parts = (_sets(part["text"], like.width)[0] % np.uint64(COUNTERS) for part in cut(batch, "text"))
        return sum(np.bincount(part.view(np.int64), minlength=COUNTERS) for part in parts)

    return total(docs.select("text"), term, COUNTERS, np.int64)


def _described(docs: DataFrame, like: Likeness) -> DataFrame:
    """(key, n, set, grams): set size, set fingerprint (null if empty), and the rarest n-grams, those to look at."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, like))

    def make():
        often = shared.value

        def apply(batch):
            key, ends, whole = _sets(batch["text"], like.width)
            n = np.diff(ends)
            take, _ = _sizes(n, like.percent)
            take[n * 100 < like.percent * (n + 1)] = 0  # too small for a link to a different set
            owner = np.repeat(np.arange(len(n)), n)
            key = key[np.lexsort((key, often[(key % np.uint64(COUNTERS)).view(np.int64)], owner))]
            first = np.arange(len(key)) - np.repeat(ends[:-1], n) < np.repeat(take, n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    pa.array(n.astype(np.int64)),
                    pa.array(whole.view(np.int64), mask=n == 0),
                    _long_lists(key[first], np.concatenate(([0], np.cumsum(take)))),
                ],
                ["key", "n", "set", "grams"],
            )

        return apply

    kind = docs.schema["key"].dataType.simpleString()
    return map_batches(docs, make, f"key {kind}, n long, set long, grams array<long>", sized_by="text")


def components(edges: DataFrame) -> DataFrame:
    """(node, label) of every node of ``edges`` (a, b); the label is a node of its connected component.

    Each round joins every node to its smallest neighbour and keeps the links between different
    ones. Node ids are fingerprints, so rounds grow with the logarithm of the longest path.
    """
    edges = saved(edges.where("a != b").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
        parent = saved(parent.withColumn("label", F.least("node", "label")), "parents")
        if labels is None:
            labels = parent
        else:
            up = parent.select(F.col("node").alias("label"), F.col("label").alias("top"))
            labels = labels.join(up, "label", "left").select("node", F.coalesce("top", "label").alias("label"))
            labels = saved(labels, "labels")
        for end in ("a", "b"):
            step = parent.select(F.col("node").alias(end), F.col("label").alias("top"))
            edges = edges.join(step, end, "left").withColumn(end, F.coalesce("top", end)).drop("top")
        edges = saved(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")) if labels is None else labels


def _blocks(described: DataFrame, percent: int) -> DataFrame:
    """(set, block) of all sets that share a rare n-gram with a different set."""
    looking = described.where(F.size("grams") > 0)
    # counted and joined in one partitioning, so all n-grams are shuffled once
    grams = looking.select("set", "grams").dropDuplicates(["set"]).select("set", F.explode("grams").alias("gram")).repartition("gram")
    shared = grams.groupBy("gram").agg(F.count("set").alias("count")).where("count > 1")
    counted = grams.join(shared, "gram").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("grams"))
    leave = F.floor(F.ceil(F.col("n") * percent / 100) / SPARE)
    keep = F.greatest(F.lit(0), F.size("grams") - leave).cast("int")
    sizes = looking.groupBy("set").agg(F.first("n").alias("n"))
    rare = counted.join(sizes, "set").select("set", F.explode(F.slice("grams", 1, keep)["gram"]).alias("gram"))
    rare = saved(rare, "rare-grams")
    hubs = rare.groupBy("gram").agg(F.min("set").alias("b"))
    return components(rare.join(hubs, "gram").select(F.col("set").alias("a"), "b")).select(F.col("node").alias("set"), F.col("label").alias("block"))


def _full_sets(docs: DataFrame, members: DataFrame, like: Likeness) -> DataFrame:
    """(set, grams) of the whole texts whose set is in ``members``; copies may appear a few times.

    A bit table of fixed size keeps most other texts' sets from leaving their task; the
    caller's join drops the rest.
    """
    place = F.pmod("set", F.lit(FILTER_BITS)) + 1  # bitmaps count from 1
    bucket = F.bitmap_bucket_number(place).alias("n")
    found = members.groupBy(bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in found:
        bits[row["n"] - 1] = np.frombuffer(row["bits"], np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bits.ravel(), bitorder="little").astype(bool))

    def make():
        sent: set[int] = set()

        def apply(batch):
            key, ends, whole = _sets(batch["text"], like.width)
            near = (np.diff(ends) > 0) & wanted.value[whole.view(np.int64) % FILTER_BITS]
            some = [i for i in np.flatnonzero(near) if whole[i] not in sent and not sent.add(whole[i])]
            lists = _long_lists(key, ends).take(pa.array(some, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(whole[some].view(np.int64)), lists], ["set", "grams"])

        return apply

    return map_batches(docs.select("text"), make, "set long, grams array<long>", sized_by="text")


def linked(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that join all sets with a similar one into the same group, no more than are needed.

    ``known`` numbers groups that are joined already. Sets are sorted arrays without repeats.
    """
    count = len(sets)
    size = np.array([len(s) for s in sets])
    group = np.arange(count) if known is None else np.unique(known, return_inverse=True)[1]
    owner = np.repeat(np.arange(count), size)
    _, gram, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    gram = np.argsort(np.argsort(-often, kind="stable"))[gram]  # frequent first: long common beginnings
    order = np.lexsort((gram, owner))
    gram, bounds = gram[order], np.concatenate(([0], np.cumsum(size)))
    holders = owner[order][np.argsort(gram, kind="stable")]
    begins = np.concatenate(([0], np.cumsum(np.sort(-often) * -1)))
    branch = [gram[a:b] for a, b in zip(bounds, bounds[1:])]
    rows = np.array(sorted(range(count), key=lambda i: branch[i].astype(">i4").tobytes()))
    links: list[tuple[int, int]] = []
    # a node: its sets rows[low:high] share their first ``depth`` grams; ``common`` of these each set holds
    stack = [(0, count, 0, np.zeros(count, np.int64))]
    while stack:
        low, high, depth, common = stack.pop()
        here = rows[low:high]
        main = np.bincount(group).argmax()
        if np.count_nonzero(group == main) * 2 > count and np.all(group[here] == main):
            continue  # others are compared with these when their own turn comes
        a, b = branch[here[0]], branch[here[-1]]  # sorted: what the outer two share, all share
        least = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:least] != b[depth:least])
        to = depth + int(differ[0]) if len(differ) else least
        if to > depth:
            found = [holders[begins[g] : begins[g + 1]] for g in a[depth:to]]
            common = common + np.bincount(np.concatenate(found), minlength=count)
        rest = size[here].max() - to
        most = common + np.minimum(rest, size - common)
        others = group != group[here[0]] if np.all(group[here] == group[here[0]]) else True
        if not np.any((100 * most >= percent * (size + size[here].min() - most)) & others):
            continue
        while low < high and size[rows[low]] == to:
            i = rows[low]
            for j in np.flatnonzero((100 * common >= percent * (size + to - common)) & (group != group[i])):
                if group[j] != group[i]:
                    links.append((int(i), int(j)))
                    group[group == group[j]] = group[i]
            low += 1
        if low < high:
            following = np.array([branch[i][to] for i in rows[low:high]])
            cuts = [low, *(low + 1 + np.flatnonzero(following[1:] != following[:-1])), high]
            stack.extend((x, y, to, common) for x, y in zip(cuts, cuts[1:]))
    return links


def _links(sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(a, b) links found inside every group of ``keys``; ``sets`` has set, grams and label."""

    def make():
        def apply(group):
            name, first = np.unique(group["set"].to_numpy(), return_index=True)
            if len(name) < 2:
                return
            lists = group["grams"].combine_chunks()
            some = [lists[int(i)].values.to_numpy() for i in first]
            pairs = linked(some, percent, group["label"].to_numpy()[first])
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(name[a]), pa.array(name[b])], ["a", "b"])

        return apply

    return map_groups(sets, keys, make, "a long, b long")


def _joined(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The links still missing between the parts of large blocks. ``sets``: (set, grams, block, part, parts)."""

    def labelled(links: DataFrame) -> DataFrame:
        label = components(links).withColumnRenamed("node", "set")
        return sets.drop("label").join(label, "set", "left").withColumn("label", F.coalesce("label", "set"))

    # a few sets of every part's largest group usually join these groups
    first = labelled(links)
    largest = first.groupBy("block", "part", "label").count().groupBy("block", "part").agg(F.max_by("label", "count").alias("label"))
    few = Window.partitionBy("block", "part").orderBy("set")
    leaders = first.join(largest, ["block", "part", "label"]).withColumn("turn", F.row_number().over(few)).where("turn <= 8")
    links = links.unionByName(saved(_links(leaders, ["block"], percent), "leader-links"))
    # every set outside a block's main group meets all parts, in portions
    second = saved(labelled(links), "labelled-sets")
    largest = second.groupBy("block", "label").count().groupBy("block").agg(F.max_by("label", "count").alias("main"))
    outside = second.join(largest, "block").where("label != main").drop("main")
    portions = outside.groupBy("block").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("portions"))
    outside = outside.join(portions, "block").withColumns(
        {
            "portion": F.pmod(F.xxhash64("set", F.lit(1)), "portions").cast("int"),
            "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
        }
    )
    inside = second.join(portions, "block").withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    return links.unionByName(_links(inside.unionByName(outside), ["block", "part", "portion"], percent))


def duplicate_groups(docs: DataFrame, like: Likeness, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A set holds a text's
    distinct n-grams, or its whole word sequence if that is shorter. Two rows are linked
    when the intersection of their sets has at least ``like.percent`` % of the union's size;
    ``component_id`` is the smallest key that links lead to. Null and wordless texts have an
    empty set and link with nothing. Rows may repeat; other columns are not looked at.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    described = saved(_described(docs, like), "text-sets")
    blocks = saved(_blocks(described, like.percent), "blocks")
    parts = blocks.groupBy("block").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("parts"))
    blocks = blocks.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("set"), "parts").cast("int"))
    sets = saved(_full_sets(docs, blocks, like).join(blocks, "set").withColumn("label", F.col("set")), "block-sets")
    links = saved(_links(sets, ["block", "part"], like.percent), "part-links")
    large = blocks.where("parts > 1")
    if not large.isEmpty():
        links = _joined(sets.where("parts > 1").dropDuplicates(["set"]), links, like.percent)

    label = components(links).withColumnRenamed("node", "set")
    classes = described.where("set is not null").groupBy("set").agg(F.min("key").alias("least"))
    classes = classes.join(label, "set", "left").withColumn("label", F.coalesce("label", "set"))
    smallest = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    members = classes.join(smallest, "label").select("set", "component_id")
    return (
        described.select("key", "n", "set")
        .join(members, "set", "left")
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose four-word n-grams agree to 85 % or more."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), Likeness(4, 85))
