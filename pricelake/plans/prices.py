"""Jobs over the keyed daily price table and the monthly change table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import cutoff_for, warehouse_dir
from pricelake.functions.columns import canonical_ticker
from pricelake.operators import charts, history, load, monthly, peers
from pricelake.sources.landed import read_landed, table_state
from pricelake.sources.storage import latest_version, publish, publish_together, read_published

# The reporting date the price jobs run for, and the market and month of the
# headline ranking.
AS_OF = dt.date(2026, 12, 15)
TOP_MOVERS_MARKET = "Shanghai_Shenzhen"
TOP_MOVERS_MONTH = "2026-10-01"


def published_daily(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The published daily table, if it was made from the landed lines as they are now."""
    latest = latest_version(spark, warehouse_dir(spark), "stock_data")
    if latest is None or latest.get("source") != table_state(spark, source_dir, "price_bars"):
        return None
    return read_published(spark, warehouse_dir(spark), "stock_data").select(*load.STOCK_DATA_COLUMNS)


def stock_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed daily bars (one row per ticker and date): the published table while it is current, else from landed lines."""
    published = published_daily(spark, source_dir)
    return load.load_stock_data(read_landed(spark, source_dir, "price_bars")) if published is None else published


def monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.build_monthly_change(stock_data(spark, source_dir))


def load_stock_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed line into ``stock_data``, partitioned by market.

    Undated lines are quarantined to ``bar_parse_rejects``; both tables are
    published as new committed versions, so a rerun or a restart after a stop
    leaves exactly one row per key and readers never see a partial table. Rows are sorted by
    date, so that a filter on a month skips most of each file; the reports read this table
    until the landed lines change.
    """
    state = table_state(spark, source_dir, "price_bars")
    raw = read_landed(spark, source_dir, "price_bars")
    root = warehouse_dir(spark)
    _, table = publish_together(root, [
        (load.bar_parse_rejects(raw), "bar_parse_rejects", ()),
        (load.load_stock_data(raw).sortWithinPartitions("country", "date"), "stock_data", ("country",)),
    ], state)
    return table


def bar_parse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.bar_parse_rejects(read_landed(spark, source_dir, "price_bars"))


def duplicate_bar_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return load.duplicate_bar_audit(read_landed(spark, source_dir, "price_bars"))


def build_monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``stock_monthly_change`` partitioned by market and register it for SQL."""
    table = publish(monthly_change(spark, source_dir), warehouse_dir(spark), "stock_monthly_change",
                    partition_by=("country",))
    table.createOrReplaceTempView("stock_monthly_change")
    return table


def latest_n_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.latest_n(monthly_change(spark, source_dir), 6, "month_start_date")


def latest_n_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.latest_n(stock_data(spark, source_dir), 12, "date")


def _market_lines(spark: SparkSession, source_dir: str, market: str, first: str | None, before: str) -> DataFrame:
    """Landed lines that can decide a market's keyed rows dated before ``before`` (yyyy-MM).

    Two exact cuts reach the Parquet scan: valid date texts compare as strings
    like their dates, so ``date_text < before`` (and ``>= first``) keeps every
    line of those months; and only tickers with some line in ``market`` can
    have a winner there, so other tickers are dropped by a semi-join on the
    small set of the market's tickers, which is sent to every task: lines are not
    dealt out by ticker, where a hot one would go to a single task.
    """
    raw = read_landed(spark, source_dir, "price_bars")
    dated = raw.where(F.col("date_text") < F.lit(before))
    if first is not None:
        dated = dated.where(F.col("date_text") >= F.lit(first))
    in_market = dated.where(F.col("country") == market).select(canonical_ticker("ticker").alias("ticker_key")).distinct()
    keyed = dated.withColumn("ticker_key", canonical_ticker("ticker"))
    return keyed.join(F.broadcast(in_market), "ticker_key", "left_semi").drop("ticker_key")


def _month_label(d: dt.date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def top_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest gains of the headline market and month, reading only the rows or lines that decide them."""
    month = dt.date.fromisoformat(TOP_MOVERS_MONTH)
    daily = published_daily(spark, source_dir)
    if daily is None:
        daily = load.load_stock_data(_market_lines(spark, source_dir, TOP_MOVERS_MARKET, None, _month_label(_next_month(month))))
    changes = monthly.build_monthly_change(daily.where(F.col("date") < F.lit(_next_month(month))))
    return monthly.top_movers(changes, TOP_MOVERS_MARKET, TOP_MOVERS_MONTH)


def market_month_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.market_month_leaderboard(monthly_change(spark, source_dir))


def peak_row(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.peak_row(monthly_change(spark, source_dir))


def market_monthly_breadth(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.market_monthly_breadth(monthly_change(spark, source_dir))


def approx_return_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.approx_return_quantiles(monthly_change(spark, source_dir))


def approx_distinct_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.approx_distinct_tickers(stock_data(spark, source_dir))


def join_daily_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.join_daily_monthly(stock_data(spark, source_dir))


def month_end_close_with_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly.month_end_close_with_change(stock_data(spark, source_dir))


def select_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily TSX prices of June 2025, reading only that month's rows, or its lines of tickers seen on TSX."""
    month = dt.date(2025, 6, 1)
    daily = published_daily(spark, source_dir)
    if daily is None:
        daily = load.load_stock_data(_market_lines(spark, source_dir, "TSX", _month_label(month), _month_label(_next_month(month))))
    return monthly.select_prices(daily, country="TSX", year=2025, month=6)


def ranking_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars of the headline ranking: value, two-decimal label and colour per ticker."""
    return charts.ranking_data(top_movers(spark, source_dir))


def series_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend lines of each ticker's latest monthly changes."""
    return charts.series_data(latest_n_monthly(spark, source_dir))


def monthly_volume_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticker's busiest month of every year by total traded volume."""
    return monthly.monthly_volume_peak(stock_data(spark, source_dir))


def ticker_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each ticker's months vary, and its deepest fall from a high."""
    return history.ticker_risk_report(stock_data(spark, source_dir))


def calendar_month_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each ticker's January, February and so on turned out over the years."""
    return history.calendar_month_seasonality(monthly_change(spark, source_dir))


def column_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest value of every numeric price column by market and year."""
    return history.column_peaks(stock_data(spark, source_dir))


def bar_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each daily bar, so that restated prices can be traced."""
    return history.bar_revision_history(load.valid_bars(read_landed(spark, source_dir, "price_bars")))


def momentum_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether past winners keep winning: the tenth of each market that rose most, against the market."""
    return history.momentum_backtest(monthly_change(spark, source_dir), cutoff_for(AS_OF))


def correlated_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every ticker, the ten others of any market whose monthly changes move most alike."""
    return peers.correlated_tickers(monthly_change(spark, source_dir))
