"""The rule ensemble on held-out texts that are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from consentlake.llm import rule_ensemble

WORDS = "the of and river stone cloud seven letter window garden paper night silver morning answer".split()


def text(pick, good):
    words = [pick.choice(WORDS) for _ in range(pick.randrange(20, 200))]
    if good:
        return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))
    return " ".join(w + "#$%" for w in words) if pick.random() < 0.5 else " ".join(words[:2] * len(words))


def test_held_out_texts_are_told_apart(spark):
    pick = random.Random(3)
    rows = [(i, text(pick, i % 4 > 0), "own") for i in range(600)] + [(600, None, None), (601, "", ""), (None, " \n", ""), (602, "x" * 90_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found, model = rule_ensemble.scored(docs, labels, F.col("doc_id") % 3 != 1, docs.columns)
    scores = {r.row.doc_id: r.score for r in found.collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(600) if i % 3 == 1]
    assert sum((scores[i] >= 0.5) == (i % 4 > 0) for i in held) >= 0.97 * len(held)
    assert 0 < len(model.weights) < 60
    assert scores[600] == scores[601] == scores[None]


def test_too_few_labels_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels, low, high in (([], 0.5, 0.5), ([(1, 1)], 0.9, 1), ([(1, 0), (2, 0)], 0, 0.1)):
        found, _ = rule_ensemble.scored(docs, spark.createDataFrame(labels, "doc_id long, quality int"), F.lit(True), ["doc_id"])
        assert [low <= r.score <= high for r in found.collect()] == [True, True]
    assert found.limit(0).count() == 0
    assert rule_ensemble.scored(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, quality int"), F.lit(True), ["doc_id"])[0].count() == 0
