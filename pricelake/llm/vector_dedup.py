"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine check, connected components.

Every vector gets one sign code in each of several tables; vectors with equal codes are
compared exactly. Equal vectors are compared once for all. A bucket of any size is split into
blocks that meet pairwise in separate tasks, and only counts and one link for each vector
leave a task, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.llm.components import block_cells, connected_components

BLOCK = 1024


def hashing_plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits for each code, so that chance fills a bucket with about 64 vectors, and tables for ``recall``.

    Two vectors at cosine ``threshold`` agree in a bit with probability ``1 - angle / pi``.
    """
    bits = max(6, math.ceil(math.log2(max(vectors, 1) / 64 + 1)))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id each row reaches through a symmetric link matrix."""
    roots = ids.copy()
    while True:
        nearest = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (nearest == roots).all():
            return roots
        roots = nearest


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9, recall: float = 0.97, seed: int = 7) -> DataFrame:
    """Number of links and component of every vector: ``id``, ``n_links``, ``component``.

    Two vectors link if their cosine, in double precision, reaches ``threshold`` and they share
    a code in some table; ``recall`` is the chance of that for a pair just at the threshold,
    and higher for closer ones. Equal vectors always link. Vectors that are null, empty or
    zero, or hold null or non-finite values, link with nothing, as do vectors of different
    length with each other. Rows with the same id count as separate vectors.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    fine = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    distinct = rows.where(fine & F.col("id").isNotNull()).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n")).checkpoint()
    count = distinct.count()
    bits, tables = hashing_plan(count, threshold, recall)

    @F.arrow_udf("array<int>")
    def codes(column: pa.Array) -> pa.Array:
        values, ends = np.asarray(column.flatten()), np.cumsum(np.asarray(column.value_lengths()))
        starts, out = np.append(0, ends[:-1]), np.zeros((len(column), tables), np.int32)
        for width in np.unique(ends - starts):
            planes = np.random.default_rng([seed, int(width)]).normal(size=(width, tables * bits))
            own = np.flatnonzero(ends - starts == width)
            signs = values[starts[own][:, None] + np.arange(width)] @ planes > 0
            out[own] = signs.reshape(len(own), tables, bits) @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, tables), pa.int32()), pa.array(out.reshape(-1)))

    coded = distinct.withColumn("codes", codes("v")).select("*", F.posexplode("codes").alias("t", "code"), F.size("v").alias("width"))
    cells = block_cells(coded, ["t", "code", "width"], "id", BLOCK).select("id", "n", "v", "codes", "t", "own", "cell")
    parts = 1 + count * tables // (8 * BLOCK)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        cell, ids, copies, t, block = (table.column(name).to_numpy() for name in ("cell", "id", "n", "t", "own"))
        lists = {name: table.column(name).combine_chunks() for name in ("v", "codes")}
        edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        for start, end in zip(edges[:-1], edges[1:]):
            v = np.asarray(lists["v"][start:end].flatten()).reshape(end - start, -1)
            v = v / np.abs(v).max(axis=1, keepdims=True)
            v /= np.sqrt((v * v).sum(axis=1, keepdims=True))
            linked = v @ v.T >= threshold
            np.fill_diagonal(linked, False)
            if block[start:end].min() != block[start:end].max():
                linked &= block[start:end, None] != block[None, start:end]
            if not linked.any():
                continue
            own_codes = np.asarray(lists["codes"][start:end].flatten()).reshape(end - start, -1)
            fresh = linked.copy()
            for earlier in range(t[start]):
                fresh &= own_codes[:, None, earlier] != own_codes[None, :, earlier]
            some = np.flatnonzero(linked.any(axis=1))
            found.append((ids[start:end][some], (fresh @ copies[start:end])[some], _local_roots(linked, ids[start:end])[some]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "root"])

    found = cells.groupBy(F.pmod("cell", F.lit(parts)).alias("part")).applyInArrow(compare, "id long, links long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.join(links, "id", "left").join(component, F.col("id") == F.col("node"), "left")
        .select("v", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.join(classes, "v", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
