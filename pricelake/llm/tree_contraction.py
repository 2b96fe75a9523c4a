"""Subtree totals of a tree of any shape and depth, by parallel tree contraction.

Each round first rakes the leaves: their totals are known and go to their parents. Then it
compresses chains: of the nodes with a single child, an independent part is taken out and the
child is linked to the grandparent. The tree shrinks by a constant share each round. Nodes
taken out of chains are put back in reverse order, when the total of their child is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import stored


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each column of ``values``, its sum over the node and all nodes below it.

    ``nodes`` has one row for each ``node``, with its ``parent`` (null at a root) and integer
    values without nulls. Several trees may be given; a node whose parent is missing counts as
    a root. Each round is written down, so a lost executor costs no
    more than that round, and no node's children are gathered in one place.
    """
    present = nodes.select(F.col("node").alias("parent"))
    live = nodes.join(present, "parent", "left_semi").select("node", "parent", *values, *[F.lit(0).cast("long").alias(f"edge_{v}") for v in values])
    roots = nodes.join(present, "parent", "left_anti").select("node", F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"), *values, *[F.lit(0).cast("long").alias(f"edge_{v}") for v in values])
    live, known, chains, number = stored(live.union(roots)), [], [], 0
    while not live.isEmpty():
        live, leaves = _rake(live, values)
        known.append(leaves)
        live, taken = _compress(live, values, number)
        chains.append(taken)
        number += 1
    totals = reduce(DataFrame.union, known) if known else nodes.select("node", *values)
    for taken in reversed(chains):
        if taken.isEmpty():
            continue
        below = totals.select(F.col("node").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
        back = taken.join(below, "child").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
        totals = totals.union(stored(back))
    return totals


def _rake(live: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """The tree without its leaves, which have given their totals to their parents; and the leaves' totals."""
    parents = live.where("parent IS NOT NULL").select(F.col("parent").alias("node")).distinct()
    marked = stored(live.join(parents.withColumn("inner", F.lit(True)), "node", "left"))
    leaves = marked.where("inner IS NULL")
    gifts = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(v) + F.col(f"edge_{v}")).alias(f"gift_{v}") for v in values])
    rest = marked.where("inner").join(gifts, "node", "left")
    sums = [(F.col(v) + F.coalesce(f"gift_{v}", F.lit(0))).alias(v) for v in values]
    return stored(rest.select("node", "parent", *sums, *[f"edge_{v}" for v in values])), leaves.select("node", *values)


def _compress(live: DataFrame, values: list[str], number: int) -> tuple[DataFrame, DataFrame]:
    """The tree without some nodes of chains; and these nodes with their sum without that of their ``child``.

    A coin is tossed for each node and round. A node with one child and a parent is taken if
    its coin shows heads and its child's tails, so never two neighbours at once.
    """
    coin = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(2)) == 1
    only = live.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n"), F.min("node").alias("child")).where("n = 1")
    heads = live.where(coin & F.col("parent").isNotNull()).join(only.select(F.col("parent").alias("node"), "child"), "node")
    tails = live.where(~coin).select(F.col("node").alias("child"), *[F.col(f"edge_{v}").alias(f"below_{v}") for v in values])
    pairs = stored(heads.join(tails, "child"))
    taken = pairs.select("node", "child", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])
    moved = pairs.select(F.col("child").alias("node"), F.col("parent").alias("above"), *[(F.col(v) + F.col(f"edge_{v}")).alias(f"add_{v}") for v in values])
    rest = live.join(taken.select("node"), "node", "left_anti").join(moved, "node", "left")
    edges = [(F.col(f"edge_{v}") + F.coalesce(f"add_{v}", F.lit(0))).alias(f"edge_{v}") for v in values]
    return stored(rest.select("node", F.coalesce("above", "parent").alias("parent"), *values, *edges)), taken
