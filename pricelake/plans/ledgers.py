"""Failure-ledger jobs: parse, check, write, summarise and log to the history."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pricelake.config import warehouse_dir
from pricelake.operators import ledgers
from pricelake.sources.landed import read_landed, table_path
from pricelake.sources.parts import read_parts, write_parts


def parse_failure_ledgers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.parse_failure_ledgers(read_landed(spark, source_dir, "failure_ledgers"))


def ledger_count_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.ledger_count_mismatch(read_landed(spark, source_dir, "failure_ledgers"))


def failure_ledger_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.failure_ledger_text(read_landed(spark, source_dir, "fetch_attempts"))


def report_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.report_calendar(read_landed(spark, source_dir, "failure_ledgers"))


def append_failure_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log every ledger's tickers beside the failure history; return the history with them.

    The logged rows are a table with a partition for each ledger. A rerun replaces the rows
    of its own ledgers; the landed history and other ledgers' files stay as they are.
    """
    history = read_landed(spark, source_dir, "failure_history").select(*ledgers.HISTORY_COLUMNS)
    new_rows = ledgers.new_history_rows(
        read_landed(spark, source_dir, "failure_ledgers"), read_landed(spark, source_dir, "symbol_master")
    )
    place = hashlib.sha1(table_path(source_dir, "failure_history").encode()).hexdigest()[:16]
    logged = f"{warehouse_dir(spark)}/logged_failures/{place}"
    write_parts(new_rows, logged, "ledger_id")
    schema = "country STRING, ticker STRING, attr1 STRING, attr2 STRING, logged_on INT, ledger_id BIGINT"
    return history.unionByName(read_parts(spark, logged, schema).drop("ledger_id"))


def latest_failure_per_ticker(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.latest_failure_per_ticker(read_landed(spark, source_dir, "failure_history"))


def failure_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledgers.failure_reason_summary(parse_failure_ledgers(spark, source_dir))
