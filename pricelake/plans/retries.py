"""Retry jobs over the download attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import retries
from pricelake.plans.quality import ticker_freshness
from pricelake.plans.symbols import active_symbols
from pricelake.sources.landed import read_landed


def _attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "fetch_attempts")


def retry_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    return retries.retry_worklist(_attempts(spark, source_dir))


def retry_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return retries.retry_progress(_attempts(spark, source_dir))


def retry_rounds_until_stall(spark: SparkSession, source_dir: str) -> DataFrame:
    return retries.retry_rounds_until_stall(_attempts(spark, source_dir))


def attempt_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return retries.attempt_outcome_summary(_attempts(spark, source_dir))


def symbol_download_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left to download: every active symbol with its prices' state and its last attempt."""
    return retries.symbol_download_status(active_symbols(spark, source_dir), ticker_freshness(spark, source_dir), _attempts(spark, source_dir))
