"""The manifest's roots and proofs against a tree built level by level.

All rows are made up for the tests.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from loko.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Top of the tree, and per leaf its runs on the way up with its place in each."""
    ways, nodes, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    ways[i].append(([nodes[j] for j in run], k - run[0]))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], ways


def plain_proofs(rows):
    """Result rows for (row, group, leaf, presented)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    out = []
    for g, up in zip(names, above):
        for (row, _, leaf, presented), way in zip(groups[g], trees[g][1]):
            folded = presented
            for run, k in way + up:
                folded = digest(*run[:k], folded, *run[k + 1 :])
            beside = [x for run, k in way + up for i, x in enumerate(run) if i != k]
            out.append((row, leaf, trees[g][0], root, digest(*beside), folded))
    return out


def rows_of(sizes):
    rows = []
    for group, n in sizes.items():
        for i in range(n):
            leaf = digest(f"{group}{i}")
            rows.append((len(rows) * 7919 % 100_003, group, leaf, digest("changed", leaf) if i % 5 == 0 else leaf))
    return rows


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, None: 17, "": 1, "é": 16, "Z": 257}, {f"g{i}": 1 + i % 3 for i in range(40)}])
def test_proofs(spark, sizes):
    check(spark, rows_of(sizes), levels=1)  # small trees then span many blocks


def check(spark, rows, **settings):
    frame = spark.createDataFrame(rows, "row long, group string, leaf string, presented string").withColumn("place", F.lit("x"))
    got = manifest.prove_rows(frame.repartition(3), **settings).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_proofs(rows)))
    changed = {(row, leaf) for row, _, leaf, presented in rows if leaf != presented}
    assert all((r.folded_root == r.root) != ((r.row, r.leaf) in changed) for r in got)


def test_blocks_of_full_size_and_repeated_rows(spark):
    rows = rows_of({"hot": 4096 * 2 + 1, "b": 4096})
    check(spark, [*rows, rows[0], rows[0], (None, "b", digest("x"), digest("x")), (None, None, digest("y"), digest("y"))])


def test_no_rows(spark):
    assert manifest.prove_rows(spark.createDataFrame([], "row long, group string, leaf string, presented string")).count() == 0


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 300, 4096, 5000])
def test_positions_count_the_nodes_completed_before(leaves):
    top = manifest.top_level(leaves)
    nodes = [(level, place) for level in range(top + 1) for place in range(-(-leaves // 16**level))]
    order = sorted(nodes, key=lambda n: (min((n[1] + 1) * 16 ** n[0], leaves), n[0]))
    want = {node: i for i, node in enumerate(order)}
    for level in range(top + 1):
        places = np.arange(-(-leaves // 16**level))
        assert manifest.positions(level, places, leaves).tolist() == [want[level, p] for p in places]


def test_row_digest(spark):
    got = spark.createDataFrame([(12, None, "é:")], "a long, b string, c string").select(manifest.row_digest(*map(F.col, "abc"))).first()[0]
    assert got == digest("2:12", "-", "3:é:")
