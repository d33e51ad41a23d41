"""Stages of the corpus pipeline on small rows built here."""

import random

from corpus_pipeline import without_near_duplicates


def test_one_row_stays_of_each_near_duplicate_group(spark):
    rng = random.Random(1)
    a, b, c, d = (" ".join(f"w{rng.randrange(500)}" for _ in range(200)) for _ in range(4))
    rows = [(5, a), (5, a), (3, a), (None, a), (7, b), (7, b), (7, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(3, a), (7, b), (7, c), (None, d)], key=str)
