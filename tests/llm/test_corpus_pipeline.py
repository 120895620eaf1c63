"""Pipeline stages on rows whose ids are missing or repeat."""

from collections import Counter

import corpus_pipeline


def test_one_row_of_each_duplicate_group_stays_whatever_the_ids(spark):
    def text(name):  # made up for the test
        return " ".join(f"{name}{i}" for i in range(30))

    rows = [
        (None, text("a")), (5, text("a")), (3, text("a") + " more"),  # a copy without an id, and a near copy
        (None, text("b")), (None, text("c")),  # unique, without ids
        (7, text("d")), (7, text("e")), (6, text("e")),  # one id, two texts
        (8, text("f")), (8, text("f")),  # copies that share an id
        (None, text("g")), (None, text("g")), (None, text("g")),  # copies without ids
        (None, None), (9, None),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, number string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [
            (3, text("a") + " more"), (None, text("b")), (None, text("c")), (7, text("d")), (6, text("e")),
            (8, text("f")), (None, text("g")), (None, None), (9, None),
        ]
    )
