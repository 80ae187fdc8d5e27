"""The chain from documents to packed sequences, and its stages on documents without ids of their own.

All documents are made up for the tests, toxic ones with an invented insult.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from loko.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(n, seed=1):
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = made_up(400)
    toxic = [i % 4 == 1 for i in range(400)]
    rows = [(i, f"{t} grumpf grumpf" if bad else t, "x", f"s{i % 3}", len(t)) for i, (t, bad) in enumerate(zip(texts, toxic))]
    rows += [(1000 + i, texts[4 * i].upper(), None, None, None) for i in range(20)]  # copies of clean documents
    rows += [(2000, None, None, "s0", None), (2001, "", None, "s0", 0), (None, "a text that has no id", None, "s1", 21), (None, "and another one of these", None, "s1", 24)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_passes_on_what_it_should(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = docs.collect()
    clean = {i for i in range(400) if i % 4 != 1}
    kept = {r.doc_id for r in left["toxicity"]}
    assert len(clean - kept) < 10 and len([i for i in kept if i is not None and i < 400 and i % 4 == 1]) < 10
    for name in ("exact_dedup", "near_dedup"):
        texts = [(r.text or "").lower() for r in left[name]]
        assert len(texts) == len(set(texts)) and sum(r.doc_id is None for r in left[name]) == 2
    words = {}
    for r in left["near_dedup"]:
        words[r.source] = words.get(r.source, 0) + len((r.text or "").split())
    mixed = sum(len((r.text or "").split()) for r in left["mixing"])
    assert mixed == pytest.approx(1.5 * sum(words.values()), rel=0.01)
    pieces = left["packing"]
    assert {r.doc_id for r in pieces} == {r.doc_id for r in left["mixing"]}
    assert sum(r.length for r in pieces if r.start == 0) > 0


@pytest.mark.parametrize("ids", ["null", "shared", "mixed"])
def test_sources_meet_their_targets_without_ids_of_their_own(spark, ids):
    rows = [({"null": None, "shared": 7, "mixed": i if i % 2 else None}[ids], t, "x", "ab"[i % 2], i) for i, t in enumerate(made_up(500))]
    rows += rows[:40]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = {r.source: r.target for r in mixing.mix_sources(docs, [3, 1], 0.4).collect()}
    taken = dict.fromkeys(want, 0)
    for r in mixing.take_mix(docs, [3, 1], 0.4).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - want[s]) <= 80 for s in want)
