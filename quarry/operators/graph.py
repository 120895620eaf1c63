"""Link-graph operators and PageRank over ``links(src, dst)`` DataFrames.

Repeated links act as weights and self-links count. A node with no outgoing
link (a dangling node) shares its rank with every *other* node; that share is
added as one scalar per round instead of materialising N - 1 links per
dangling node, so a round costs one join and one aggregate over the links.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path


def graph_nodes(links: DataFrame) -> DataFrame:
    """Every node, each with starting rank 1."""
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.withColumn("rank", F.lit(1.0))


def dangling_nodes(links: DataFrame) -> DataFrame:
    """One row per link whose destination never links out: node = that destination."""
    sources = links.select(F.col("src").alias("dst")).distinct()
    return links.join(sources, "dst", "left_anti").select(F.col("dst").alias("node"))


def adjacency_lists(links: DataFrame) -> DataFrame:
    """Each source's neighbours sorted ascending, repeats kept, and its degree."""
    return links.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("neighbours"),
        F.count("*").cast("int").alias("degree"),
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Links with repeats removed."""
    return links.select("src", "dst").distinct()


def out_degrees(links: DataFrame) -> DataFrame:
    """Outgoing link count of each node that has one."""
    return links.groupBy("src").agg(F.count("*").alias("deg"))


def weighted_links(links: DataFrame) -> DataFrame:
    """(src, dst, w): each distinct link with w = repeats / out-degree of src.

    Repeats collapse into the weight, so PageRank rounds scan one row per
    distinct link.
    """
    counted = links.groupBy("src", "dst").agg(F.count("*").alias("n"))
    return counted.join(out_degrees(links), "src").select(
        "src", "dst", (F.col("n") / F.col("deg")).alias("w")
    )


def rank_contributions(links: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """What each node receives in one step: sum over u->v of r(u)/deg(u).

    Without ``ranks`` every node holds rank 1.
    """
    w = weighted_links(links)
    if ranks is None:
        sent = w.select("dst", F.col("w").alias("share"))
    else:
        r = ranks.select(F.col("id").alias("src"), F.col("rank"))
        sent = w.join(r, "src").select("dst", (F.col("w") * F.col("rank")).alias("share"))
    return sent.groupBy("dst").agg(F.sum("share").alias("share"))


def in_degree_with_zeros(links: DataFrame) -> DataFrame:
    """Incoming link count of every node, 0 for nodes that receive none."""
    counts = links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    nodes = graph_nodes(links).select("id")
    return nodes.join(counts, "id", "left").select(
        "id", F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree")
    )


def pagerank(
    spark: SparkSession,
    links: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    workdir: str | None = None,
) -> DataFrame:
    """Ranks (id, rank) of all nodes after damped PageRank rounds.

    Every node starts at 1. A round sets

        r'(v) = (1 - d) + d * (S(v) + (D - own(v)) / (N - 1))

    where S(v) sums r(u)/deg(u) over links u->v, own(v) is r(v) for a
    dangling node and 0 otherwise, and D is the sum of own over all nodes;
    the dangling term is 0 when N = 1. The result is r/N, so ranks sum to 1.

    The weighted links are cached, hash-partitioned by source, and reused by
    every round without a new shuffle. Each round's ranks are written as
    parquet under ``workdir`` (default: a fresh folder under the checkpoint
    directory) and read back, which cuts the lineage so a lost executor only
    recomputes the current round.
    """
    workdir = workdir or scratch_path(spark, "pagerank")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = weighted_links(links).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    sources = w.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    nodes = (
        graph_nodes(links)
        .select("id")
        .join(sources, "id", "left")
        .select("id", F.col("has_out").isNull().alias("dangling"))
    )
    n_nodes = nodes.count()
    if n_nodes == 0:
        w.unpersist()
        return spark.createDataFrame([], "id bigint, rank double")
    path = f"{workdir}/round-0"
    nodes.withColumn("rank", F.lit(1.0)).write.mode("overwrite").parquet(path)
    ranks = spark.read.parquet(path)
    for i in range(1, iterations + 1):
        ranks = _pagerank_round(ranks, w, n_nodes, damping, parts)
        path = f"{workdir}/round-{i}"
        ranks.write.mode("overwrite").parquet(path)
        ranks = spark.read.parquet(path)
    w.unpersist()
    return ranks.select("id", (F.col("rank") / F.lit(float(n_nodes))).alias("rank"))


def _pagerank_round(ranks: DataFrame, w: DataFrame, n_nodes: int, damping: float, parts: int) -> DataFrame:
    current = ranks.repartition(parts, "id")
    sent = (
        w.join(current.select(F.col("id").alias("src"), "rank"), "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("w") * F.col("rank")).alias("inflow"))
    )
    own = F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))
    # D is one aggregated row; broadcasting it is bounded by construction.
    total = F.broadcast(current.agg(F.coalesce(F.sum(own), F.lit(0.0)).alias("dangling_total")))
    spread = (
        (F.col("dangling_total") - own) / F.lit(float(n_nodes - 1)) if n_nodes > 1 else F.lit(0.0)
    )
    return (
        current.join(sent, "id", "left")
        .crossJoin(total)
        .select(
            "id",
            "dangling",
            (
                F.lit(1.0 - damping)
                + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + spread)
            ).alias("rank"),
        )
    )


def rank_lines(ranks: DataFrame) -> DataFrame:
    """One text line ``id <rank>`` per node."""
    return ranks.select(
        F.concat(F.col("id").cast("string"), F.lit(" <"), F.col("rank").cast("string"), F.lit(">")).alias("value")
    )
