"""Physical plans: filters reach the scan, columns are pruned, no Python on the price path."""

from __future__ import annotations

import os
import re
import shutil
import uuid

import pytest

from pricelake.config import WAREHOUSE_CONF
from pricelake.functions import shuffles
from pricelake.operators import monthly, resample
from pricelake.plans import ledgers, prices, quality
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def empty_warehouse(spark, scratch):
    """Each test starts without published tables."""
    before = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, f"{scratch}/warehouse-{uuid.uuid4().hex}")
    yield
    spark.conf.set(WAREHOUSE_CONF, before)


def test_reports_read_the_published_table_until_lines_change(spark, scratch):
    source = os.path.join(scratch, "changing-lines")
    os.makedirs(source)
    shutil.copyfile(f"{data_dir('odd')}/price_bars.parquet", f"{source}/price_bars.parquet")
    jobs = (prices.market_month_leaderboard, prices.top_movers, prices.select_prices, prices.join_daily_monthly)
    from_lines = [sorted(map(str, job(spark, source).collect())) for job in jobs]
    prices.load_stock_data(spark, source)
    for job, expected in zip(jobs, from_lines):
        assert all("/stock_data/" in file for file in job(spark, source).inputFiles())
        assert sorted(map(str, job(spark, source).collect())) == expected
    shutil.copyfile(f"{data_dir('sf0.01')}/price_bars.parquet", f"{source}/price_bars.parquet")
    assert all("price_bars" in file for file in prices.market_month_leaderboard(spark, source).inputFiles())


def test_published_daily_table_prunes_market_and_pushes_dates(spark):
    table = prices.load_stock_data(spark, data_dir("sf0.01"))
    plan = _plan(monthly.select_prices(table, country="TSX", year=2025, month=6))
    assert "PartitionFilters: [isnotnull(country" in plan and "(country" in plan and "= TSX)" in plan
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-06-01), LessThan(date,2025-07-01)]" in plan


def test_price_path_stays_in_the_jvm(spark):
    source = data_dir("sf0.01")
    for df in (prices.stock_data(spark, source), prices.monthly_change(spark, source),
               prices.market_month_leaderboard(spark, source)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_no_single_partition_exchange_on_bars(spark):
    source = data_dir("sf0.01")
    for df in (prices.stock_data(spark, source), prices.monthly_change(spark, source),
               prices.market_month_leaderboard(spark, source), prices.join_daily_monthly(spark, source)):
        assert "SinglePartition" not in _plan(df)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(ledgers.report_calendar(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<ledger_id:bigint,written_at:timestamp>" in plan


def test_top_n_is_limited_before_the_shuffle(spark):
    source = data_dir("sf0.01")
    for df in (prices.market_month_leaderboard(spark, source), prices.latest_n_monthly(spark, source),
               prices.latest_n_daily(spark, source)):
        assert "WindowGroupLimit" in _plan(df)
    assert "TakeOrderedAndProject" in _plan(prices.top_movers(spark, source))


def test_headline_ranking_reads_only_deciding_lines(spark):
    plan = _plan(prices.top_movers(spark, data_dir("sf0.01")))
    assert "LessThan(date_text,2026-11)" in plan
    plan = _plan(prices.select_prices(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(date_text,2025-06)" in plan and "LessThan(date_text,2025-07)" in plan


def test_snapshot_comparison_reads_the_lines_once(spark):
    source = data_dir("sf0.01")
    for job in (quality.snapshot_diff, quality.flagged_diff_rows, quality.qc_summary, quality.qc_failure_ledger,
                quality.ticker_diff_report, quality.restatement_rate_by_market, quality.drop_stale_tickers,
                quality.require_min_history, quality.monthly_gaps, quality.monthly_coverage_history,
                prices.join_daily_monthly, prices.month_end_close_with_change):
        assert job(spark, source)._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


LINE_JOBS = (
    prices.duplicate_bar_audit,
    prices.market_monthly_breadth,
    prices.month_end_close_with_change,
    quality.monthly_coverage_history,
    quality.monthly_gaps,
    prices.peak_row,
    quality.require_min_history,
    prices.approx_distinct_tickers,
    prices.approx_return_quantiles,
    prices.market_month_leaderboard,
    prices.momentum_backtest,
    prices.monthly_volume_peak,
    quality.month_end_asof,
    quality.month_end_last_valid,
    prices.column_peaks,
    prices.join_daily_monthly,
    prices.latest_n_daily,
    prices.latest_n_monthly,
)


@pytest.mark.parametrize("job", LINE_JOBS, ids=lambda job: job.__name__)
def test_lines_are_dealt_out_before_they_are_sorted(spark, job):
    """A task that reads a file sorts and groups nothing, so its memory does not grow with the file."""
    before_shuffle = _plan(job(spark, data_dir("sf0.01"))).rpartition("Exchange hashpartitioning(")[2]
    assert "Scan parquet" in before_shuffle or "FileScan parquet" in before_shuffle
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


# Jobs whose tasks hold as much of a large table as of a small one.
STEADY_JOBS = (
    prices.market_monthly_breadth,
    quality.monthly_coverage_history,
    prices.month_end_close_with_change,
    quality.monthly_gaps,
    prices.peak_row,
    quality.require_min_history,
    prices.approx_distinct_tickers,
    prices.approx_return_quantiles,
    prices.market_month_leaderboard,
    prices.momentum_backtest,
    prices.column_peaks,
    prices.join_daily_monthly,
    prices.latest_n_daily,
    prices.latest_n_monthly,
)


@pytest.mark.parametrize("job", STEADY_JOBS, ids=lambda job: job.__name__)
def test_larger_tables_are_dealt_out_to_more_parts(spark, monkeypatch, job):
    """Rows are sorted by day, and by ticker where a job needs daily rows in order, in parts that follow the table's size."""
    monkeypatch.setattr(shuffles, "PART_BYTES", 5_000)
    plan = _plan(job(spark, data_dir("sf0.01")))
    parts = [int(n) for n in re.findall(r"Exchange hashpartitioning\(ticker#\d+, date#\d+, (\d+)\)", plan)]
    if job in (quality.require_min_history, prices.column_peaks, prices.join_daily_monthly, prices.latest_n_daily):
        parts += [int(n) for n in re.findall(r"Exchange hashpartitioning\(ticker#\d+, (\d+)\)", plan)] or [0]
    assert parts and min(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_few_rows_and_rows_of_unknown_number_are_left_to_spark(spark):
    few = spark.read.parquet(f"{data_dir('sf0.01')}/price_bars.parquet")
    assert shuffles.part_count(few) is None
    assert shuffles.part_count(spark.createDataFrame(few.limit(1).rdd, few.schema)) is None


def test_tickers_gaps_sort_no_daily_rows(spark, scratch):
    path = f"{scratch}/daily-{uuid.uuid4().hex}"
    spark.sql("SELECT 'A' AS ticker, date'2020-01-01' AS date, 'TSX' AS country").write.parquet(path)
    before_shuffle = _plan(resample.monthly_gaps(spark.read.parquet(path))).rpartition("Exchange hashpartitioning(")[2]
    assert "HashAggregate" in before_shuffle and "ObjectHashAggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_dates_are_read_without_a_pattern(spark):
    """All are written alike; with a pattern, parsing the lines takes a third longer."""
    assert "gettimestamp" not in _plan(prices.stock_data(spark, data_dir("sf0.01")))


MONTH_REDUCTIONS = (
    monthly.build_monthly_change,
    monthly.monthly_volume_peak,
    resample.month_end_last_valid,
    resample.month_end_asof,
)


@pytest.mark.parametrize("reduce", MONTH_REDUCTIONS, ids=lambda reduce: reduce.__name__)
def test_daily_rows_are_reduced_to_months_without_sorting(spark, scratch, reduce):
    """A task that reads the published daily table keeps a row a month, not all rows of its files."""
    path = f"{scratch}/daily-{uuid.uuid4().hex}"
    spark.sql("SELECT 'A' AS ticker, date'2020-01-01' AS date, 'TSX' AS country, 1D AS open, 1D AS high, 1D AS low, 1D AS close, 1D AS adj_close, 1L AS volume").write.parquet(path)
    before_shuffle = _plan(reduce(spark.read.parquet(path))).rpartition("Exchange hashpartitioning(")[2]
    assert "HashAggregate" in before_shuffle
    assert "Sort" not in before_shuffle and "ObjectHashAggregate" not in before_shuffle


def test_headline_ranking_deals_no_lines_out_by_ticker(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small enough by its estimate
    try:
        plan = _plan(prices.ranking_data(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
