"""Constants and session-derived locations shared by all jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# Market folders, in load and lookup priority order.
MARKETS = ("Shanghai_Shenzhen", "Snp500_Ru1000", "TSX")

# First day of price history requested from the feeds (1970-02-01 UTC).
HISTORY_START = _dt.date(1970, 2, 1)

# Reported closes closer than this are treated as unchanged between snapshots.
CLOSE_TOLERANCE = 0.01

# Share of active symbols a market must download, and fixed per-market overrides.
COVERAGE_SHARE_TENTHS = 9
COVERAGE_OVERRIDES = {"TSX": 220}

WAREHOUSE_CONF = "spark.pricelake.warehouse"


def cutoff_for(as_of: _dt.date) -> _dt.date:
    """Last day of the month before ``as_of``: the last closed month."""
    return as_of.replace(day=1) - _dt.timedelta(days=1)


def report_month_label(as_of: _dt.date) -> str:
    """``yyyy.MM`` label of the last closed month, used to name report folders."""
    return cutoff_for(as_of).strftime("%Y.%m")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published tables.

    Taken from ``spark.pricelake.warehouse`` when set, else from Spark's own
    ``spark.sql.warehouse.dir``; on a cluster both name shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming state.

    Reads ``spark.checkpoint.dir`` from the session and registers it, so that
    ``DataFrame.checkpoint()`` works. A local session that names none gets a folder under the
    warehouse; on a cluster that might be one machine's folder, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")
