"""Properties that must hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.constraints import first_per_key
from quarry.sources.pages import extract_records

rows = st.lists(
    st.tuples(st.sampled_from(["a.txt", "b.txt"]), st.integers(1, 40), st.integers(0, 3), st.text(max_size=3)),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.integers(1, 5))
def test_first_per_key_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, "file_name string, line_no bigint, k int, v string")
    got = sorted(tuple(r) for r in first_per_key(df.repartition(parts), ["k"]).collect())
    expected = {}
    for r in sorted(data):
        expected.setdefault(r[2], r)
    assert got == sorted(expected.values())


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("<>/=\"' abcdhpilvuns-.&;!3")), max_size=200))
def test_extractor_never_fails_and_texts_are_stripped(html):
    for text, fields in extract_records(html):
        assert text == text.strip()
        assert all(v is None or (v != "" and v == v.strip()) for v in fields.values())
