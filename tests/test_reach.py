"""Breadth-first search and the bow tie against brute-force versions."""

from __future__ import annotations

import random

from quarry.operators.reach import bow_tie, steps_from


def reachable(links, start):
    seen, todo = {start}, [start]
    for node in todo:
        for other in links.get(node, ()):
            if other not in seen:
                seen.add(other)
                todo.append(other)
    return seen


def plain_bow_tie(pairs):
    nodes = {n for p in pairs for n in p}
    forward, back = {}, {}
    for a, b in pairs:
        forward.setdefault(a, []).append(b)
        back.setdefault(b, []).append(a)
    parts = {n: reachable(forward, n) & reachable(back, n) for n in nodes}
    core = min(parts.values(), key=lambda part: (-len(part), min(part)))
    leads, led = reachable(back, min(core)), reachable(forward, min(core))
    return {n: "core" if n in core else "in" if n in leads else "out" if n in led else "other" for n in nodes}


def found(spark, pairs):
    rows = bow_tie(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: r.part for r in rows}


def test_random_graphs(spark):
    random.seed(11)
    for nodes, links in ((12, 14), (30, 45)):
        pairs = [(random.randrange(nodes), random.randrange(nodes)) for _ in range(links)]
        pairs += pairs[:3] + [(5, 5), (77, 77)]
        assert found(spark, pairs) == plain_bow_tie(pairs), pairs


def test_long_chains_and_rings(spark):
    ring = [(i, i + 1) for i in range(1000, 1299)] + [(1299, 1000)]
    chain = [(i, i + 1) for i in range(2000, 2299)]
    small = [(1, 2), (2, 3), (3, 1), (1, 3)]
    joined = [(2299, 1), (3, 3000), *((i, i + 1) for i in range(3000, 3200))]
    assert found(spark, ring + chain) == plain_bow_tie(ring + chain)
    assert found(spark, chain + small + joined) == plain_bow_tie(chain + small + joined)


def test_graphs_without_cycles_have_their_smallest_node_as_core(spark):
    pairs = [(5, 1), (1, 7), (7, 9), (8, 9)]
    assert found(spark, pairs) == {1: "core", 5: "in", 7: "out", 9: "out", 8: "other"}
    assert found(spark, [(4, 4), (3, 3)]) == {3: "core", 4: "other"}
    assert found(spark, []) == {}


def test_fewest_steps(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4), (4, 1), (9, 1)], "src long, dst long")
    start = spark.createDataFrame([(1,), (1,)], "id long")
    assert {tuple(r) for r in steps_from(start, links).collect()} == {(1, 0), (2, 1), (3, 1), (4, 2)}
    assert steps_from(start.limit(0), links).count() == 0


def test_no_nodes_are_broadcast(spark):
    plan = bow_tie(spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src long, dst long"))._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin" in plan.toString() and "Broadcast" not in plan.toString()
