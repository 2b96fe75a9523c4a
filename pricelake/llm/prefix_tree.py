"""The tree of common beginnings of conversations, with totals of every subtree.

A model that has read a beginning once need not read it again for other conversations that
start the same way. The tree shows which beginnings conversations share and what could be saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.llm.tree_contraction import subtree_totals
from pricelake.llm.turns import ordered_digest, running


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... within a conversation), ``role`` and
    ``text``; a conversation without turns is a row without a position. Null roles and texts
    are empty; rows without a ``conv_id`` are left out. Returns ``conv_id`` (the smallest that
    starts so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_chars`` (over the subtree) and ``ends_sha256``, the digest of the ids of the
    conversations that end here. An empty table gives no rows.

    A beginning is named by two 64-bit sums over its turns and their places. A chain that only
    one conversation runs through ends in one leaf and saves nothing, so it is compressed at
    once into a count where it branches off; the rest of the tree is contracted in rounds.
    """
    checkpoint_dir(turns.sparkSession)
    turn = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    own = [F.when(F.col("position").isNotNull(), F.xxhash64(F.lit(seed), "position", *turn)).otherwise(0) for seed in (1, 2)]
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "position", F.length(turn[1]).cast("long").alias("chars"), own[0].alias("own_a"), own[1].alias("own_b")).checkpoint()
    name = lambda a, b: F.concat_ws(":", a, b)

    ends = rows.groupBy("conv_id").agg(name(F.bit_xor("own_a"), F.bit_xor("own_b")).alias("node"))
    sums = running(rows.where("position IS NOT NULL").withColumns({"a": F.col("own_a"), "b": F.col("own_b")}), "position", [F.col("position")], ["a", "b"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    above = name(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b")))
    inner = sums.groupBy(name("a", "b").alias("node")).agg(
        F.min(above).alias("parent"), F.min("conv_id").alias("conv_id"), F.min("position").alias("depth"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit("0:0").alias("node"), F.lit(None).cast("string").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = inner.unionByName(root).checkpoint()

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    nodes = nodes.join(children, "node", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_children", "alone")}).checkpoint()
    shared = nodes.where("n_convs > 1 OR parent IS NULL").select(
        "node", "parent", (F.col("alone") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    totals = subtree_totals(shared, ["n_leaves", "saved_chars"])

    digests = ordered_digest(ends.withColumn("line", F.col("conv_id").cast("string")), "node", ["conv_id"], "line", ",")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node", "left").join(digests, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_chars", F.lit(0)).cast("long").alias("saved_chars"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
