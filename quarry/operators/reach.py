"""Reachability over ``links(src, dst)``: breadth-first search, and the bow tie around a graph's core.

All steps are joins and aggregates over links, each round written to the checkpoint folder. Rounds
grow with the longest shortest path. The bow tie first shortens chains of nodes with a single way in
and out, by doubling, so that a long chain costs the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path, stored


def _join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join by shuffles alone: over many rounds, broadcast nodes would add up on the driver."""
    return left.join(right.hint("merge"), on, how)


def steps_from(start: DataFrame, links: DataFrame) -> DataFrame:
    """(id, steps) of every node that links lead to from a node of ``start`` (id): the fewest links needed.

    Only nodes reached in the last round look for further ones, each node once. ``links`` is read in
    every round, so it should be a stored table.
    """
    spark = start.sparkSession
    folder = scratch_path(spark, "steps")
    found = start.select("id").distinct().withColumn("steps", F.lit(0))
    for steps in range(1, 2**31):
        found.write.parquet(f"{folder}/round={steps - 1}")
        last = spark.read.schema(found.schema).parquet(f"{folder}/round={steps - 1}")
        seen = spark.read.schema(found.schema).parquet(folder).select("id", "steps")
        if last.isEmpty():
            return seen
        after = _join(links, last.select(F.col("id").alias("src")), "src").select(F.col("dst").alias("id")).distinct()
        found = _join(after, seen, "id", "left_anti").withColumn("steps", F.lit(steps))


def _chains(links: DataFrame, keep: int) -> DataFrame:
    """(id, above, below, least) of nodes with one link in and one out, but for ``keep``.

    ``above`` and ``below`` are the next other nodes up and down. A ring of nothing but such nodes has
    none; ``least`` is its smallest node.
    """
    ins = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("ins"), F.min("src").alias("above")).where("ins = 1")
    outs = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("outs"), F.min("dst").alias("below")).where("outs = 1")
    chain = stored(_join(ins, outs, "id").where(F.col("id") != keep).select("id", "above", "below", F.col("id").alias("least")), "chains")
    further = True
    # each round doubles how far a node sees; one that still sees only chain nodes at the end is in a ring
    for _ in range(chain.count().bit_length() + 1):
        up = chain.select(F.col("id").alias("above"), F.col("above").alias("higher"))
        down = chain.select(F.col("id").alias("below"), F.col("below").alias("lower"), F.col("least").alias("other"))
        seen = _join(_join(chain.select("id", "above", "below", "least"), up, "above", "left"), down, "below", "left")
        seen = seen.withColumn("further", F.col("higher").isNotNull() | F.col("lower").isNotNull())
        columns = [F.coalesce("higher", "above").alias("above"), F.coalesce("lower", "below").alias("below")]
        chain = stored(seen.select("id", *columns, F.least("least", "other").alias("least"), "further"), "chains")
        further = not chain.where("further").isEmpty()
        if not further:
            break
    end = [F.when(~F.col("further"), F.col(c)).alias(c) for c in ("above", "below")] if further else ["above", "below"]
    return chain.select("id", *end, "least")


def _between(parts: DataFrame, chains: DataFrame) -> DataFrame:
    """``parts`` (id, name) with the chain nodes between two nodes of one name."""
    above, below = (parts.select(F.col("id").alias(c), F.col("name").alias(f"{c}_name")) for c in ("above", "below"))
    inner = _join(_join(chains, above, "above"), below, "below").where("above_name = below_name")
    return parts.select("id", "name").unionByName(inner.select("id", F.col("above_name").alias("name")))


def _within(links: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Links with both ends in ``nodes`` (``left_semi``) or with none there (``left_anti``)."""
    for end in ("src", "dst"):
        links = _join(links, nodes.select(F.col("id").alias(end)), end, how)
    return links.select("src", "dst")


def _components(links: DataFrame) -> DataFrame:
    """(id, name) of some whole strongly connected components of ``links``, the strongest node's among them.

    Every node gets the name of the strongest node that leads to it: of those with most links in and
    out, as they are mostly in a large component. The nodes that lead back to it are its component.
    """
    degree = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("outs"))
    degree = _join(degree, links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("ins")), "id")
    top = stored(degree.select("id", F.struct(F.col("outs") * F.col("ins"), "id").alias("top"), F.lit(True).alias("new")), "names")
    while not top.where("new").isEmpty():
        sent = _join(links, top.where("new").select(F.col("id").alias("src"), "top"), "src")
        came = sent.groupBy(F.col("dst").alias("id")).agg(F.max("top").alias("came"))
        better = F.coalesce(F.col("came") > F.col("top"), F.lit(False))
        top = stored(_join(top, came, "id", "left").select("id", F.greatest("top", "came").alias("top"), better.alias("new")), "names")
    names = top.select("id", F.col("top")["id"].alias("name"))
    ends = names.select(F.col("id").alias("src"), "name"), names.select(F.col("id").alias("dst"), F.col("name").alias("other"))
    back = _join(_join(links, ends[0], "src"), ends[1], "dst").where("name = other")
    back = stored(back.select(F.col("dst").alias("src"), F.col("src").alias("dst")), "links-back")
    return stored(_join(steps_from(names.where("id = name"), back).select("id"), names, "id"), "components")


def _core(links: DataFrame, nodes: DataFrame, chains: DataFrame) -> DataFrame:
    """(id) of the largest strongly connected component; of equally large ones, that with the smallest node."""

    def largest(parts: DataFrame, before: tuple | None, core: DataFrame | None) -> tuple[tuple, DataFrame]:
        sizes = parts.groupBy("name").agg(F.count("*").alias("size"), F.min("id").alias("least"))
        row = sizes.orderBy(F.desc("size"), "least").first()
        if row is None or (before and before <= (-row["size"], row["least"])):
            return before, core
        return (-row["size"], row["least"]), parts.where(F.col("name") == row["name"]).select("id")

    alone = _between(nodes.withColumn("name", F.col("id")), chains)
    best, core = largest(alone, None, None)
    best, core = largest(chains.where("above is null").select("id", F.col("least").alias("name")), best, core)
    count = None
    while True:
        # nodes without a way in or out are on no cycle
        able = _join(*(links.select(F.col(end).alias("id")).distinct() for end in ("src", "dst")), "id").withColumn("name", F.lit(0))
        able = stored(able, "nodes-on-cycles")
        before, count = count, able.count()
        if not count or _between(able, chains).count() < -best[0]:
            return core
        links = stored(_within(links, able, "left_semi"), "links-on-cycles")
        if count == before:
            parts = _components(links)
            best, core = largest(_between(parts, chains), best, core)
            links = _within(links, parts, "left_anti")


def bow_tie(links: DataFrame) -> DataFrame:
    """(id, part) of every node of ``links`` (src, dst): core, in, out or other.

    The core is the largest set of nodes that all reach each other; of equally large ones, that with
    the smallest node. ``in`` reaches it, ``out`` is reached from it. Repeated links and links from a
    node to itself change nothing; links without one of their ends are left out.
    """
    every = stored(links.select("src", "dst").na.drop().distinct(), "links")
    nodes = every.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    smallest = nodes.agg(F.min("id")).first()[0]
    if smallest is None:
        return nodes.withColumn("part", F.lit("other"))
    links = every.where("src <> dst")
    chains = _chains(links, keep=smallest)  # it is the core if there are no cycles
    short = chains.where("above <> below").select(F.col("above").alias("src"), F.col("below").alias("dst"))
    links = stored(_within(links, chains, "left_anti").unionByName(short).distinct(), "short-links")
    nodes = stored(_join(nodes, chains, "id", "left_anti"), "nodes")

    core = stored(_core(links, nodes, chains), "core")
    start = _join(core, nodes, "id", "left_semi")
    part = F.when(F.col("core"), "core").when(F.col("leads"), "in").when(F.col("led"), "out").otherwise("other")
    reached = [
        (core, "core"),
        (steps_from(start, stored(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), "links-back")), "leads"),
        (steps_from(start, links), "led"),
    ]
    for found, name in reached:
        nodes = _join(nodes, found.select("id", F.lit(True).alias(name)), "id", "left")
    nodes = stored(nodes.select("id", part.alias("part")), "parts")
    inner = _join(chains, core.withColumn("core", F.lit(True)), "id", "left")
    inner = _join(inner, nodes.select(F.col("id").alias("below"), F.col("part").isin("core", "in").alias("leads")), "below", "left")
    inner = _join(inner, nodes.select(F.col("id").alias("above"), F.col("part").isin("core", "out").alias("led")), "above", "left")
    return nodes.unionByName(inner.select("id", part.alias("part")))
