"""Links between rows: comparing large groups block by block, and connected components of a link table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the checkpoint folder and read back, for loops of many rounds.

    A checkpointed DataFrame keeps the size that was estimated for its whole history, which
    joins multiply in every round; a table has its true size.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/rounds-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of a link.

    ``links`` has two integer columns ``a`` and ``b``; direction, repeats and links of a node
    to itself do not matter. Each round joins every node to the smallest neighbour it knows,
    first from above, then from below, until only stars are left. A node's neighbours are
    never gathered in one place, and each round is written down, so a lost executor costs
    no more than that round.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(down)
    while now != before:
        both = down.union(down.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        below = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = stored(below.union(least.select("a", "m")).distinct())
        before, now = now, state(down)
    return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(down.select("b", "b").distinct())


def block_cells(rows: DataFrame, keys: list[str], id_column: str, block: int, weight: Column | None = None) -> DataFrame:
    """Deal groups of any size to cells of at most about two blocks, so that all pairs of a group meet.

    Groups of one row are left out. A group of ``n`` blocks becomes a cell for every pair of
    blocks; ``own`` is the row's block and ``cell`` names the cell. In a cell of two blocks
    only rows of different blocks are to be compared: the others meet in a cell of their own.
    ``block`` counts rows, or the ``weight`` of rows if that is given.
    """
    total = F.count("*") if weight is None else F.sum(weight)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.ceil(total / block).cast("int").alias("blocks")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64(id_column), F.col("blocks")).cast("int")
    placed = rows.join(sizes, keys).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.withColumn("cell", F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other"))).drop("blocks", "other")
