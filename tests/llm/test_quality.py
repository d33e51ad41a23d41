"""The compression classifier on small made-up texts."""

import random

from postpulse.llm.quality import QualityModel, fit_quality, score_quality


def made_up(rng, good):
    """Invented prose, or the same with marks after each word or one word over and over."""
    words = [rng.choice(["river", "stone", "light", "under", "garden", "walks", "early", "train"]) for _ in range(rng.randrange(30, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(w + "***" for w in words) if rng.random() < 0.5 else " ".join([words[0]] * len(words))


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    rows = [(k, made_up(rng, k % 4 > 0), int(k % 4 > 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int").repartition(3)
    labels = docs.where("doc_id < 400").select("doc_id", "quality")
    model = fit_quality(docs, labels.union(labels.limit(20)).union(spark.createDataFrame([(401, None), (None, 1)], labels.schema)))
    got = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert len(got) == 600 and all(0 <= r.score <= 1 for r in got.values())
    right = sum(got[k].predicted == quality for k, _, quality in rows if k >= 400)
    assert right >= 196


def test_odd_texts_have_scores_and_repeated_rows_stay(spark):
    odd = [(1, None), (2, ""), (3, "word " * 200_000), (4, "漢字 🙂"), (None, "a"), (1, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in odd], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 1)], "doc_id bigint, quality int")
    for known in (labels, labels.limit(0), labels.where("quality = 0")):
        rows = score_quality(docs, fit_quality(docs, known)).collect()
        assert len(rows) == len(odd) and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), QualityModel((), (), 6.0)).count() == 0
    assert {r.predicted for r in score_quality(docs, fit_quality(docs, labels.where("quality = 0"))).collect()} == {0}
