"""Symbol master jobs: the unified master, active symbols, lookups and request windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import symbols
from pricelake.plans.prices import AS_OF
from pricelake.sources.landed import read_landed


def unified_symbol_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return symbols.unified_symbol_master(read_landed(spark, source_dir, "symbol_master"))


def active_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    return symbols.active_symbols(unified_symbol_master(spark, source_dir))


def resolve_symbols(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market and status of every ticker the download attempts asked for."""
    return symbols.resolve_symbols(
        read_landed(spark, source_dir, "fetch_attempts"), read_landed(spark, source_dir, "symbol_master")
    )


def fetch_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return symbols.fetch_plan(active_symbols(spark, source_dir), AS_OF)
