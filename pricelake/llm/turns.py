"""Conversations as ordered rows: running values over their turns, and digests of ordered rows."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 4096


def running(rows: DataFrame, number: str, order: list[Column], columns: list[str], fold: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with each of ``columns`` folded over this and all earlier rows of its ``conv_id``.

    ``fold`` is an aggregate whose neutral value is 0, ``add`` joins two of its results.
    Conversations are cut into stretches of 4096 values of ``number`` (nulls first), so that
    a very long one is dealt to many tasks; what earlier stretches give is added to each.
    """
    rows = rows.withColumn("_stretch", F.coalesce(F.floor(F.col(number) / STRETCH), F.lit(-(1 << 62))))
    local = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy("conv_id", "_stretch").agg(*[fold(F.col(c)).alias(c) for c in columns])
        .select("conv_id", "_stretch", *[fold(F.col(c)).over(before).alias(f"_{c}") for c in columns]).where(f"_{columns[0]} IS NOT NULL")
    )
    joined = rows.withColumns({c: fold(F.col(c)).over(local) for c in columns}).join(earlier, ["conv_id", "_stretch"], "left")
    return joined.withColumns({c: add(F.col(c), F.coalesce(f"_{c}", F.lit(0))) for c in columns}).drop("_stretch", *[f"_{c}" for c in columns])


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position``: 1, 2, ... within its ``conv_id``, by ``turn`` with nulls first, then role and text."""
    order = [F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")]
    return running(turns.withColumn("position", F.lit(1).cast("long")), "turn", order, ["position"], F.sum, lambda a, b: a + b)


def ordered_digest(rows: DataFrame, key: str, order: list[str], line: str, separator: str) -> DataFrame:
    """``key`` and ``digest``: the SHA-256 of its lines in order, joined by ``separator``, as lower-case hex.

    The digest can only be taken in order, so the lines of a key run through one task. They
    are sorted by Spark, which spills, and read a batch at a time; no group is held in memory.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = pa.schema([(key, pa.int64() if kind == "bigint" else pa.string()), ("digest", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and name == current:
                    state.update((separator + text).encode())
                    continue
                if state is not None:
                    done.append({key: current, "digest": state.hexdigest()})
                current, state = name, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{key: current, "digest": state.hexdigest()}], schema)

    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, line).mapInArrow(digest, f"{key} {kind}, digest string")
