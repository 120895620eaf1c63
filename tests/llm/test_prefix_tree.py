"""The prefix tree against a brute-force version."""

import random
from hashlib import sha256

from quarry.llm import prefix_tree


def brute_force(turns):
    """Rows of every node; ``turns`` maps ids to lists of (role, text)."""
    nodes = {}
    for i, own in turns.items():
        for d in range(len(own) + 1):
            nodes.setdefault(tuple(own[:d]), []).append(i)
    rows = set()
    for start, ids in nodes.items():
        below = [n for n in nodes if n[: len(start)] == start]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        ends = ",".join(str(i) for i in sorted(ids) if len(turns[i]) == len(start))
        parent = min(nodes[start[:-1]]) if start else None
        children = sum(len(n) == len(start) + 1 for n in below)
        rows.add((min(ids), len(start), parent, len(ids), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_brute_force(spark, monkeypatch):
    random.seed(7)
    monkeypatch.setattr(prefix_tree, "IDS_JOINED", 3)
    turns = {i: [("user", random.choice(["a", "é", ""])) for _ in range(random.choice([0, 1, 2, 3, 5, 9]))] for i in range(150)}
    turns |= {i: turns[5] for i in range(200, 240)}  # copies
    turns |= {300: [("user", "a")] * 60, 301: [("user", "a")] * 45 + [("", "b")], 302: [("user", "a")] * 45}
    rows = [(i, t, role or None, text or None, 1) for i, own in turns.items() for t, (role, text) in enumerate(own)]
    rows = [(i, None if t == 0 else t, *rest) for i, t, *rest in rows]  # a null turn comes first
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    keyed = prefix_tree.keyed_conversations(frame)
    silent = spark.createDataFrame([(i, []) for i, own in turns.items() if not own], keyed.schema)
    found = prefix_tree.prefix_tree(keyed.unionByName(silent)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(turns)


def test_tables_without_conversations_give_no_node(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.prefix_tree(prefix_tree.keyed_conversations(empty)).count() == 0


def test_the_fattest_number_has_the_most_factors_of_two():
    for low in range(40):
        for high in range(low + 1, 41):
            assert prefix_tree.fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
