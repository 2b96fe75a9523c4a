"""Dealing rows out to tasks by key, in parts whose size does not grow with the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Bytes of stored rows that make a part: about 600,000 landed price lines, which a task sorts in some 200 MB.
PART_BYTES = 10_000_000

# Spark gives tables whose size it does not know a size beyond any real one.
UNKNOWN_BYTES = 1 << 50


def part_count(rows: DataFrame) -> int | None:
    """Parts to deal ``rows`` out to, by Spark's estimate of their size; None if they are few or the size is unknown."""
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    parts = size // PART_BYTES
    return parts if size < UNKNOWN_BYTES and parts > rows.sparkSession.sparkContext.defaultParallelism else None


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal keys to one task each.

    Large tables get as many parts as their size asks for, however few
    ``spark.sql.shuffle.partitions`` names; the parts of others are left to Spark.
    """
    parts = part_count(rows)
    return rows.repartition(*keys) if parts is None else rows.repartition(parts, *keys)
