"""Link-graph jobs over the stored ``link_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, reach
from quarry.session import scratch_path
from quarry.sources.film_files import read_line_table
from quarry.sources.links import link_scan, links

RANK_VIEW = "link_ranks"


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """(src, dst) of every valid line of the link list under ``root``."""
    return links(read_line_table(spark, root, "link_lines"))


def scan(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, line_no, src, dst) of every valid link line."""
    return link_scan(read_line_table(spark, root, "link_lines"))


def ranks(spark: SparkSession, root: str, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Final PageRank (id, rank) of every node."""
    return graph.pagerank(spark, read_links(spark, root), iterations, damping)


def write_rank_text(ranked: DataFrame, path: str) -> None:
    """Write one ``id <rank>`` text line per node under ``path``."""
    graph.rank_lines(ranked).write.mode("overwrite").text(path)


def register_ranks(ranked: DataFrame, view: str = RANK_VIEW) -> str:
    """Name the rank table ``(id, val)`` for SQL and return the view name."""
    ranked.select("id", F.col("rank").alias("val")).createOrReplaceTempView(view)
    return view


def rank_lookup(spark: SparkSession, ranked: DataFrame, node_id: int = 1) -> DataFrame:
    """The rank of one node through SQL on the registered rank table."""
    view = register_ranks(ranked)
    return spark.sql(f"SELECT id, val FROM {view} WHERE id = :node_id", args={"node_id": node_id})


def rank_summary(spark: SparkSession, ranked: DataFrame) -> DataFrame:
    """Largest rank and node count through SQL on the registered rank table."""
    view = register_ranks(ranked)
    return spark.sql(f"SELECT max(val) AS max_val, count(*) AS nodes FROM {view}")


# -- entry points taking a session and the folder of line tables


def link_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed links of every valid line."""
    return scan(spark, root)


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Every node with starting rank 1."""
    return graph.graph_nodes(read_links(spark, root))


def dangling_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Destinations that never link out, once per incoming link."""
    return graph.dangling_nodes(read_links(spark, root))


def adjacency_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sorted outgoing neighbours of every source node."""
    return graph.adjacency_lists(read_links(spark, root))


def distinct_links(spark: SparkSession, root: str) -> DataFrame:
    """Links without repeats."""
    return graph.distinct_links(read_links(spark, root))


def rank_contributions(spark: SparkSession, root: str) -> DataFrame:
    """What each node receives in one step when all ranks are 1."""
    return graph.rank_contributions(read_links(spark, root))


def in_degree_with_zeros(spark: SparkSession, root: str) -> DataFrame:
    """Incoming link count of every node."""
    return graph.in_degree_with_zeros(read_links(spark, root))


def pagerank(spark: SparkSession, root: str, text_dir: str | None = None) -> DataFrame:
    """Final ranks of all nodes, also written as 'id <rank>' text lines."""
    ranked = ranks(spark, root)
    write_rank_text(ranked, text_dir or scratch_path(spark, "rank-text"))
    return ranked


def rank_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """The rank of node 1 through SQL on the registered rank table."""
    return rank_lookup(spark, ranks(spark, root), 1)


def rank_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Largest rank and node count through SQL."""
    return rank_summary(spark, ranks(spark, root))


def top_ranked_nodes(spark: SparkSession, ranked: DataFrame, links_df: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-ranked nodes with their in-degree, ties by id."""
    return (
        ranked.join(graph.in_degree_with_zeros(links_df), "id")
        .select("id", "rank", "in_degree")
        .orderBy(F.desc("rank"), "id")
        .limit(k)
    )


def pagerank_top_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-ranked nodes of the link graph with their in-degree."""
    return top_ranked_nodes(spark, ranks(spark, root), read_links(spark, root))


def link_bow_tie(spark: SparkSession, root: str) -> DataFrame:
    """Every node as part of the link graph's core, leading in, led to, or neither."""
    return reach.bow_tie(read_links(spark, root))
