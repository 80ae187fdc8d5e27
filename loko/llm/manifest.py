"""A Merkle manifest of a dataset, with proofs for single rows.

Every row has a digest, its leaf. In each group of rows, runs of 16 digests are
hashed to one, level by level, until one is left; the groups' digests form a
tree of the same kind, whose top stands for the whole dataset. A row is proved
by the digests beside it on the way up.

The nodes of a tree are kept as an append log in the order in which they
complete: each after all below it. Builders take aligned blocks of 4096 leaves,
whose three levels complete as one stretch of the log; nodes above them follow
where their last block ends. As full subtrees have known sizes, the position
of any node follows from its level, place and the number of leaves, so a proof
finds the digests it needs without searching.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.operators.sizing import small_side
from loko.session import written

#: Digests hashed to one, as a power of two.
FAN_BITS = 4
FAN = 1 << FAN_BITS
#: Levels that one builder completes.
BLOCK_LEVELS = 3
#: 16**15 leaves are more than any dataset has.
MOST_LEVELS = 15
HEX = 64


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined_digest(digests: str) -> str:
    """Digest of hexadecimal digests written one after another."""
    return sha256(digests.encode()).hexdigest()


def top_level(leaves: int) -> int:
    """The level at which ``leaves`` digests are down to one."""
    level = 0
    while FAN**level < leaves:
        level += 1
    return level


def positions(level: int, places: np.ndarray, leaves: int) -> np.ndarray:
    """Positions in the log of the nodes at ``places`` of ``level`` in a tree of ``leaves`` leaves.

    A node comes after all nodes of its own and lower levels up to its last
    leaf, and after those above that end before its first.
    """
    first = places * FAN**level
    end = np.minimum(first + FAN**level, leaves)
    own = sum(-(-end // FAN**m) for m in range(level + 1))
    return own + sum(first // FAN**m for m in range(level + 1, MOST_LEVELS)) - 1


def position_of(level: Column, place: Column, leaves: Column) -> Column:
    """The same as a column."""
    size = F.call_function("shiftleft", F.lit(1).cast("long"), (level * FAN_BITS).cast("int"))
    first, end = place * size, F.least((place + 1) * size, leaves)
    done = [
        F.shiftright(F.when(level >= m, end + (FAN**m - 1)).otherwise(first), FAN_BITS * m) for m in range(MOST_LEVELS)
    ]
    return sum(done[1:], done[0]) - 1


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` in ``order`` from 0 as ``place``, and add its ``leaves``.

    Rows are sorted over all tasks. A task numbers what it holds; what the tasks before it
    hold of a tree comes from a table with a row per task and tree.
    """
    numbered = written(
        rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
        .select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")),
        "placed-rows",
    )
    parts = numbered.groupBy(tree, "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col(tree).alias("_tree"), F.col("_task").alias("_of"), (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("leaves"),
    )
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_task") == F.col("_of"))
    return numbered.join(small_side(parts, derived=True), same).withColumn("place", F.col("_row") + F.col("_shift")).drop(
        "_task", "_row", "_tree", "_of", "_shift"
    )


def build_block(leaves: list[str], height: int) -> list[str]:
    """A block's ``leaves`` and the nodes on ``height`` levels above them, in the order in which they complete."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(height + 1)]
    for i, leaf in enumerate(leaves):
        digest, level, last = leaf, 0, i == len(leaves) - 1
        while True:
            log.append(digest)
            if level == height:
                break
            open_runs[level].append(digest)
            if len(open_runs[level]) < FAN and not last:
                break
            digest = joined_digest("".join(open_runs[level]))
            open_runs[level] = []
            level += 1
    return log


def _appended(key: tuple, table: pa.Table, levels: int) -> pa.Table:
    """The stretch of the log that one block makes."""
    table = table.sort_by("place")
    leaves, block = table.column("leaves")[0].as_py(), key[1].as_py()
    level = min(levels, top_level(leaves))
    log = build_block(table.column("leaf").to_pylist(), level)
    position = positions(level, np.array([block]), leaves)
    return pa.table(
        {"tree": [key[0].as_py()], "leaves": [leaves], "level": pa.array([level], pa.int32()), "place": [block],
         "position": position, "digest": [log[-1]], "block": ["".join(log)]}
    )


LOG = "tree LONG, leaves LONG, level INT, place LONG, position LONG, digest STRING, block STRING"


def _upper_levels(nodes: DataFrame, level: int, most: int) -> DataFrame:
    """Nodes above ``level``, from the at most ``most`` nodes a tree has there."""
    found = nodes
    while most > 1:
        level, most = level + 1, -(-most // FAN)
        # A tree is done once all its leaves are below one node.
        nodes = nodes.where(F.col("leaves") > F.lit(FAN ** (level - 1))).groupBy("tree", "leaves", F.shiftright("place", FAN_BITS).alias("place")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run")
        )
        digest = F.sha2(F.array_join(F.transform("run", lambda r: r["digest"]), ""), 256)
        nodes = nodes.select(
            "tree", "leaves", F.lit(level).alias("level"), "place", position_of(F.lit(level), F.col("place"), F.col("leaves")).alias("position"), digest.alias("digest")
        )
        found = found.unionByName(nodes, allowMissingColumns=True)
    return found


def _block(levels: int) -> Column:
    return F.shiftright("place", FAN_BITS * levels).alias("at")


def append_log(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The logs of all trees: one row per block of leaves and per node above the blocks.

    ``leaves`` has ``tree, place, leaves, leaf``. ``position`` is that of the
    row's last node, ``digest`` its digest; ``block`` holds all of a block's nodes.
    """

    def append(key: tuple, table: pa.Table) -> pa.Table:
        return _appended(key, table, levels)

    by_block = leaves.select("tree", "place", "leaves", "leaf").groupBy("tree", _block(levels))
    blocks = written(by_block.applyInArrow(append, LOG), "manifest-blocks")
    most = (blocks.agg(F.max("place")).first()[0] or 0) + 1
    return written(_upper_levels(blocks, levels, most), "manifest-log")


def steps_up(nodes: DataFrame, log: DataFrame) -> DataFrame:
    """The way up from each of ``nodes`` (``tree, leaves, level, place``): per
    level the digests before and after the one that is on the way.

    Positions say where the digests beside it are in the log.
    """
    top = F.expr(" + ".join(f"int(leaves > {FAN**m})" for m in range(MOST_LEVELS)))
    levels = F.filter(F.sequence(F.lit(0), F.lit(MOST_LEVELS)), lambda m: (m >= F.col("level")) & (m < top))
    ways = nodes.select("tree", "leaves", F.col("level").alias("low"), F.col("place").alias("start"), F.explode(levels).alias("at"))
    own = F.expr(f"shiftright(start, int({FAN_BITS} * (at - low)))")
    run = F.shiftright(own, FAN_BITS) * FAN
    nodes_there = F.ceil(F.col("leaves") / F.pow(F.lit(float(FAN)), "at")).cast("long")
    beside = ways.withColumn("own", own).withColumn("beside", F.explode(F.sequence(run, F.least(run + FAN, nodes_there) - 1)))
    position = position_of(F.col("at"), F.col("beside"), F.col("leaves"))
    digests = log.select(F.col("tree").alias("_tree"), F.col("position").alias("_position"), "digest")
    met = beside.withColumn("position", position).join(digests, (F.col("tree") == F.col("_tree")) & (F.col("position") == F.col("_position")))
    runs = met.groupBy("tree", "low", "start", "at", "own").agg(F.array_sort(F.collect_list(F.struct("beside", "digest"))).alias("run"))

    def side(test) -> Column:
        return F.array_join(F.transform(F.filter("run", lambda r: test(r["beside"])), lambda r: r["digest"]), "")

    step = F.struct("at", side(lambda b: b < F.col("own")).alias("before"), side(lambda b: b > F.col("own")).alias("after"))
    steps = runs.groupBy("tree", F.col("start").alias("place")).agg(F.array_sort(F.collect_list(step)).alias("steps"))
    return nodes.select("tree", "place").join(steps, ["tree", "place"], "left").select(
        "tree", "place", F.coalesce("steps", F.array().cast("array<struct<at:int,before:string,after:string>>")).alias("steps")
    )


def fold(digest: str, steps: list[tuple[str, str]]) -> str:
    """The top that follows from a leaf and the digests before and after it on the way up."""
    for before, after in steps:
        digest = joined_digest(before + digest + after)
    return digest


def block_steps(log: str, leaves: int, height: int) -> list[list[tuple[str, str]]]:
    """Per level of a block, what stands before and after each node there in its run."""
    found = []
    for level in range(height):
        n = -(-leaves // FAN**level)
        at = (positions(level, np.arange(n), leaves) * HEX).tolist()
        digests = [log[p : p + HEX] for p in at]
        sides = []
        for i in range(0, n, FAN):
            run = "".join(digests[i : i + FAN])
            sides += [(run[: HEX * k], run[HEX * (k + 1) :]) for k in range(min(FAN, n - i))]
        found.append(sides)
    return found


PROOFS = "row LONG, leaf STRING, group_root STRING, root STRING, proof_sha256 STRING, folded_root STRING"


def _prove(rows: pa.Table, ways: pa.Table) -> pa.Table:
    """Proofs of one block's rows, each folded from the leaf that was presented."""
    rows, way = rows.sort_by("place"), ways.to_pylist()[0]
    inside = block_steps(way["block"], rows.num_rows, way["level"])
    above = [(s["before"], s["after"]) for s in way["steps"] + way["group_steps"]]
    proof_above = "".join(before + after for before, after in above)
    proofs, tops = [], []
    for i, leaf in enumerate(rows.column("presented").to_pylist()):
        steps = [sides[i >> FAN_BITS * level] for level, sides in enumerate(inside)]
        proofs.append(joined_digest("".join(before + after for before, after in steps) + proof_above))
        tops.append(fold(leaf, steps + above))
    n = rows.num_rows
    return pa.table(
        {"row": rows.column("row"), "leaf": rows.column("leaf"), "group_root": [way["group_root"]] * n, "root": [way["root"]] * n,
         "proof_sha256": proofs, "folded_root": tops}
    )


def prove_rows(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``leaves`` and prove every row by it.

    ``leaves`` has ``row`` (an id, by which a group's rows are ordered, null
    first, then by leaf), ``group``, ``leaf`` and ``presented``: the digest of
    the row as it is found when it is checked, equal to ``leaf`` if nothing
    changed. Groups are ordered by name, null first. Returned per row:
    ``row``, ``leaf``, ``group_root``, ``root``, ``proof_sha256`` (digest of
    all digests beside the way up) and ``folded_root``, which equals ``root``
    only if the row is unchanged. A builder completes ``levels`` levels at
    once. Repeated rows are each a leaf. Without rows
    there is no root and the result is empty.
    """
    # Sorting reads its input twice, so what makes the digests runs before.
    digests = written(leaves.select("row", "group", "leaf", "presented"), "manifest-digests")
    rows = placed(digests, "group", ["row", "leaf", "presented"])
    groups = placed(rows.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"]).select(
        F.col("group").alias("_group"), F.col("place").alias("tree"), F.col("leaves").alias("groups")
    )
    groups = written(groups, "manifest-groups")
    rows = written(rows.join(small_side(groups), F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group"), "manifest-leaves")
    log = append_log(rows, levels)
    tops = log.groupBy("tree").agg(F.max_by("digest", "position").alias("digest"))
    # The groups' tree is small: one leaf per group.
    tops = tops.join(groups.select("tree", "groups"), "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("groups").alias("leaves"), F.lit(0).alias("level"), F.col("tree").alias("place"),
        position_of(F.lit(0), F.col("tree"), F.col("groups")).alias("position"), "digest",
    )
    tops = written(tops, "manifest-group-roots")
    upper = written(_upper_levels(tops, 0, tops.count()), "manifest-group-log")
    root = upper.agg(F.max_by("digest", "position")).first()[0]
    group_ways = steps_up(tops, upper).join(tops.select("place", F.col("digest").alias("group_root")), "place").select(
        F.col("place").alias("tree"), "group_root", F.lit(root).alias("root"), F.col("steps").alias("group_steps")
    )
    blocks = log.where("block is not null")
    ways = steps_up(blocks, log).join(blocks.select("tree", "place", "level", "block"), ["tree", "place"]).join(small_side(group_ways, derived=True), "tree")
    by_block = rows.withColumn("at", _block(levels)).groupBy("tree", "at")
    return by_block.cogroup(ways.withColumnRenamed("place", "at").groupBy("tree", "at")).applyInArrow(_prove, PROOFS)
