"""Physical plans: pure-expression jobs run no Python, and scans prune and push down."""

from __future__ import annotations

import re

import pytest

from quarry.plans import film_reports as fr
from quarry.plans import link_graph as lg
from quarry.plans import mail_reports as mr

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        fr.most_prolific_directors,
        fr.actors_with_many_directors,
        fr.largest_casts,
        fr.film_load_rejects,
        lg.in_degree_with_zeros,
        mr.message_features,
    ],
)
def test_expression_jobs_run_no_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_film_scans_push_the_header_filter_and_prune_columns(spark, sf001):
    text = plan(fr.most_prolific_directors(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in text
    assert "ReadSchema: struct<line_no:bigint,line:string>" in text


@pytest.mark.parametrize("job", [fr.largest_casts, fr.actor_director_pairs, fr.actors_with_many_directors, fr.actsin_load])
def test_rows_are_shuffled_between_a_film_join_and_the_next_grouping(spark, sf001, job, monkeypatch):
    """Otherwise one task would group all cast lines of a very large film."""
    monkeypatch.setattr(fr, "_stored", lambda spark, root, name: fr.film_tables(spark, root).table(name))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan(job(spark, sf001)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    depth = [len(re.match(r"[\s:+\-]*", line)[0]) for line in lines]
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin [mid#" in line]
    assert joins
    for at in joins:
        groupings = 0  # one may run before the shuffle, on each task's own rows
        while at and "Exchange" not in lines[at]:
            groupings += "Aggregate" in lines[at]
            at = max(i for i in range(at) if depth[i] < depth[at]) if depth[at] else 0
        assert groupings < 2, "\n".join(lines)


def test_top_k_is_not_a_full_sort(spark, sf001):
    text = plan(fr.largest_casts(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_counting_happens_before_the_join(spark, sf001):
    df = fr.most_prolific_directors(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.find("Join Inner")
    assert join_at >= 0 and "Aggregate [did" in optimized[join_at:]
