"""URL rules and vector search against plain-Python versions."""

import numpy as np

from quarry.llm import url_filter, vector_search


def test_url_rules_take_the_closest_host_and_longest_path(spark):
    urls = {
        1: ("http://A.Example.net/en/1?x", "example.net/en/", "allow"),
        2: ("http://example.net/fr/", "net/", "block"),
        3: ("http://badexample.net", None, "allow"),
        4: (None, None, "allow"),
        5: ("no scheme net/", None, "allow"),
        6: ("x://sub.example.com/de/#a", "example.com/de/", "block"),
        7: ("x://notexample.com/de/", None, "allow"),
    }
    rows = [(i, u[0], "clash") for i, u in urls.items()] + [(2, urls[2][0], "clash")] * 50
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    found = url_filter.apply_rules(pages, rules).collect()
    assert len(found) == len(rows)
    assert all((r.rule, r.verdict) == urls[r.page_id][1:] for r in found)
    assert url_filter.apply_rules(pages.limit(0), rules).count() == 0


def test_neighbours_of_repeated_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)] + [(i, [1.0] * 8) for i in range(400, 440)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0")).collect()
    data, hits = np.array([v for _, v in rows]), 0
    for q in range(0, 500, 100):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        far = np.sqrt(((data - data[q]) ** 2).sum(1)) if q < 440 else None
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(len(far)), far))[:10]) & {v for _, v, _ in own})
        assert [r for r, _, _ in own] == list(range(1, 11)) and np.allclose([far[v] for _, v, _ in own], [s for _, _, s in own])
    assert hits >= 45 and {r.query_id for r in found} == {0, 100, 200, 300, 400}
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 400] == list(range(401, 411))
    assert vector_search.nearest(vectors.where("vec_id > 899"), vectors).count() == 0
