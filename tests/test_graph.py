"""PageRank on small graphs whose ranks are known, and link-list scanning."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import line_table

from quarry.operators import graph
from quarry.plans.link_graph import rank_lookup, rank_summary
from quarry.sources.links import link_scan

GOLDEN = {0: 0.4605615869850829, 1: 0.0375, 2: 0.44850091301491674, 3: 0.0534375}
DANGLING = {0: 0.18574666996843836, 1: 0.29100311628388675, 2: 0.28212666501578065, 3: 0.24112354873189384}


def links(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def ranks(spark, pairs, **kw):
    return {r.id: r.rank for r in graph.pagerank(spark, links(spark, pairs), **kw).collect()}


def dense_pagerank(pairs, rounds=10, d=0.85):
    """Brute force: write out every dangling node's links to all other nodes."""
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {v: [b for a, b in pairs if a == v] for v in nodes}
    for v in nodes:
        targets = out[v] or [w for w in nodes if w != v]
        for w in targets:
            m[idx[w], idx[v]] += 1.0 / len(targets)
    r = np.ones(n)
    for _ in range(rounds):
        r = (1 - d) + d * (m @ r)
    return {v: r[idx[v]] / n for v in nodes}


def test_golden_graph(spark):
    got = ranks(spark, [(0, 2), (2, 0), (1, 2), (1, 3), (3, 2)])
    assert got == pytest.approx(GOLDEN, abs=1e-12)


def test_dangling_nodes_share_with_every_other_node(spark):
    pairs = [(0, 1), (0, 1), (0, 2), (1, 2), (1, 3)]
    got = ranks(spark, pairs)
    assert got == pytest.approx(DANGLING, abs=1e-12)
    assert got == pytest.approx(dense_pagerank(pairs), abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_random_graph_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 25, size=(120, 2))]
    assert ranks(spark, pairs) == pytest.approx(dense_pagerank(pairs), abs=1e-12)


def test_single_self_link_and_empty_graph(spark):
    assert ranks(spark, [(0, 0)]) == pytest.approx({0: 1.0})
    assert ranks(spark, []) == {}


def test_rank_sql_lookup_and_summary(spark):
    r = spark.createDataFrame([(0, 0.7), (2, 0.3)], "id bigint, rank double")
    assert [tuple(x) for x in rank_lookup(spark, r, 2).collect()] == [(2, 0.3)]
    assert tuple(rank_summary(spark, r).first()) == (0.7, 2)


def test_link_scan_skips_comments_and_bad_lines(spark):
    lines = line_table(
        spark, ["1 2", " 3\t\t4 ", "", "# 5 6", "7", "8 x", "9 9", "1 2", "-1 +2"], "links-00000.txt"
    )
    got = [(r.src, r.dst) for r in link_scan(lines).orderBy("line_no").collect()]
    assert got == [(1, 2), (3, 4), (9, 9), (1, 2), (-1, 2)]


def test_in_degree_counts_repeats_and_gives_zero(spark):
    df = links(spark, [(1, 2), (1, 2), (2, 2), (3, 1)])
    got = {r.id: r.in_degree for r in graph.in_degree_with_zeros(df).collect()}
    assert got == {1: 1, 2: 3, 3: 0}
    dangling = sorted(r.node for r in graph.dangling_nodes(links(spark, [(1, 2), (3, 2), (1, 4)])).collect())
    assert dangling == [2, 2, 4]


def test_pagerank_plan_has_no_node_by_node_product(spark):
    df = links(spark, [(1, 2), (2, 3)])
    w = graph.weighted_links(df)
    nodes = graph.graph_nodes(df).select("id").withColumn("dangling", graph.F.lit(False)).withColumn("rank", graph.F.lit(1.0))
    plan = graph._pagerank_round(nodes, w, 3, 0.85, 8)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
