"""Quality scores on made-up texts, trees against a walk node by node, and sampling against sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loko.llm import quality
from loko.llm.tables import sample_per_class


def texts(n, seed=2):
    """Made-up texts: every third one is shouted or full of marks."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abdeginorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(3, 200))]
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w + rng.choice(["***", "&&&"]) for w in words]
        out.append((i, " ".join(words) + ".", int(i % 3 > 0)))
    return out


def test_trees_agree_with_a_walk_from_node_to_node():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 4)).round(1)
    label = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    forest = quality.fit_forest(rows, label, trees=30, depth=3, rate=0.3)
    for row, got in zip(rows[:60], forest.odds(rows[:60])):
        total = forest.base
        for feature, limit, leaf in zip(forest.feature, forest.limit, forest.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        assert got == pytest.approx(total)
    assert ((forest.odds(rows) > 0) == label).mean() > 0.95
    # The best first split of one column alone, found by trying all.
    one = quality.fit_forest(rows[:, :1], (rows[:, 0] > 0.35).astype(float), trees=1, depth=1)
    assert 0.3 <= one.limit[0, 0] < 0.4


def test_held_out_texts(spark):
    table = spark.createDataFrame(texts(600), "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(None, "lost", 1), (1000, None, 0), (1001, "", None)], table.schema)
    labelled = table.where("doc_id < 400").union(odd)
    forest = quality.learn_quality(table.select("doc_id", "text", F.lit("x").alias("quality")), labelled)
    asked = table.where("doc_id >= 400").union(odd).union(odd)
    got = asked.select("quality", quality.quality(F.col("text"), forest).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 206
    assert np.mean([(r.score > 0.5) == (r.quality == 1) for r in got[:200]]) > 0.97


def test_long_texts_and_no_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "PIECE", 50)
    assert len(quality.statistics(b"word " * 1000)) == len(quality.STATISTICS)
    monkeypatch.undo()
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    forest = quality.learn_quality(none, none)
    assert none.select(quality.quality(F.col("text"), forest)).count() == 0
    assert quality._sigmoid(forest.odds(np.zeros((1, len(quality.STATISTICS))))).tolist() == [0.5]


@pytest.mark.parametrize("most", [1, 7, 400, 5000])
def test_samples_are_the_smallest_draws(spark, most):
    rng = random.Random(8)
    rows = [(i, rng.choice("aaab"), rng.getrandbits(64) - (1 << 63)) for i in range(2000)]
    rows += rows[:50] + [(5000, "c", 3), (5001, None, 4)]
    got = sample_per_class(spark.createDataFrame(rows, "n long, kind string, hash long"), "kind", F.col("hash"), most).collect()
    for kind in "abc":
        assert sorted(r.hash for r in got if r.kind == kind) == sorted({h for _, k, h in rows if k == kind})[:most]
    assert all(r.kind for r in got)
