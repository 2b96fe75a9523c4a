"""Published tables: readers see the newest committed version only."""

from __future__ import annotations

import os

from pricelake.sources.storage import latest_version, publish, read_published


def test_uncommitted_version_is_invisible(spark, scratch):
    root = os.path.join(scratch, "storage-warehouse")
    first = publish(spark.range(3), root, "numbers")
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    # A version written but never committed, as a job stopped before its commit leaves it.
    spark.range(10).write.parquet(os.path.join(root, "numbers", "v=99999999999999999999-stopped"))
    assert sorted(r.id for r in read_published(spark, root, "numbers").collect()) == [0, 1, 2]
    second = publish(spark.range(5), root, "numbers")
    assert latest_version(spark, root, "numbers")["path"].endswith(second.inputFiles()[0].split("/")[-2])
    assert sorted(r.id for r in read_published(spark, root, "numbers").collect()) == [0, 1, 2, 3, 4]


def test_partition_values_keep_their_type(spark, scratch):
    root = os.path.join(scratch, "typed-warehouse")
    publish(spark.sql("SELECT 1 AS n, '2026.10' AS report_month"), root, "reports", ("report_month",))
    assert [tuple(r) for r in read_published(spark, root, "reports").collect()] == [(1, "2026.10")]
