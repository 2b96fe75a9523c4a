"""Reports over whole price histories: versions of each bar, peaks, risk, seasons and momentum.

After the keyed load a ticker holds at most one row a day, so windows over one ticker are
bounded by the length of its history. Peaks are aggregated before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import month_start
from pricelake.functions.shuffles import deal_out
from pricelake.operators.load import LOAD_ORDER, PRICE_COLUMNS, STOCK_DATA_SQL, VALID_BARS_SQL
from pricelake.operators.monthly import MONTHLY_CHANGE_FROM_STOCK_DATA_SQL, monthly_change_columns

MONTHLY_VALUES = ("monthly_close", "prev_monthly_close", "monthly_change_amt", "monthly_change_pct")


def mark_month_ends(bars: DataFrame) -> DataFrame:
    """Daily bars with the month's change beside the last close of each month, NULL beside all others.

    Both tables can then be read from one pass, dealt out by ticker once.
    """
    in_month = Window.partitionBy("ticker", "month_start_date")
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("close").isNotNull(), F.col("date"))).over(in_month)
    marked = deal_out(bars, "ticker").withColumn("month_start_date", month_start("date")).withColumn("monthly_close", F.when(F.col("date") == last, F.col("close")))
    prev = F.when(F.col("monthly_close").isNotNull(), F.last("monthly_close", ignorenulls=True).over(before))
    return marked.withColumn("prev_monthly_close", prev).select("*", *monthly_change_columns())


def ticker_risk_report(bars: DataFrame) -> DataFrame:
    """Per ticker: spread of its monthly changes, and the deepest fall from an earlier high.

    A high counts from the first date that reached it; only highs above 0 count. Of equal
    falls the earliest is named. Tickers without any close have no row.
    """
    closes = mark_month_ends(bars).where(F.col("close").isNotNull())
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    # The greatest close, and of its dates the earliest.
    high = F.max(F.struct("close", F.negative(F.unix_date("date")).alias("day"))).over(so_far)
    falls = closes.withColumn("high", high).withColumn("fall", F.when(F.col("high.close") > 0, (F.col("high.close") - F.col("close")) / F.col("high.close") * 100))
    deepest = F.max(F.when(F.col("fall").isNotNull(), F.struct("fall", F.negative(F.unix_date("date")).alias("trough"), F.col("high.day").alias("peak"))))
    report = falls.groupBy("ticker").agg(F.count("monthly_change_pct").alias("n_changes"), F.stddev_samp("monthly_change_pct").alias("volatility"), deepest.alias("deepest"))
    return report.select(
        "ticker", "n_changes", "volatility", F.col("deepest.fall").alias("max_fall_pct"),
        F.date_from_unix_date(F.negative("deepest.peak")).alias("peak_date"), F.date_from_unix_date(F.negative("deepest.trough")).alias("trough_date"))


def calendar_month_seasonality(monthly: DataFrame) -> DataFrame:
    """Per ticker and calendar month over all years: rises, mean change, and the best year (the earliest of equals)."""
    year = F.year("month_start_date")
    best = F.max(F.struct(F.col("monthly_change_pct").alias("pct"), F.negative(year).alias("year")))
    return (
        monthly.where(F.col("monthly_change_pct").isNotNull()).groupBy("ticker", F.month("month_start_date").alias("month"))
        .agg(F.count("*").alias("n_years"), F.count_if(F.col("monthly_change_pct") > 0).alias("n_up"), F.avg("monthly_change_pct").alias("mean_pct"), best.alias("best"))
        .select("ticker", "month", "n_years", "n_up", "mean_pct", F.negative("best.year").alias("best_year"), F.col("best.pct").alias("best_pct"))
    )


def column_peaks(bars: DataFrame) -> DataFrame:
    """The greatest value of every numeric column of the daily and the monthly table, by market and year.

    Ties go to the earliest date, then to the smallest ticker. All columns are reduced in one
    aggregation and become rows afterwards.
    """
    columns = [("stock_data", c, "date") for c in PRICE_COLUMNS] + [("stock_monthly_change", c, "month_start_date") for c in MONTHLY_VALUES]
    peaks = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(F.negative(F.col(c).cast("double")).alias("below"), F.col(date).alias("date"), "ticker"))).alias(c)
        for _, c, date in columns
    ]
    wide = mark_month_ends(bars).groupBy("country", F.year("date").alias("year")).agg(*peaks)
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("peak")) for table, c, _ in columns])
    return wide.select("country", "year", F.inline(rows)).where(F.col("peak").isNotNull()).select(
        "table_name", "column_name", "country", "year", F.negative("peak.below").alias("value"), "peak.ticker", "peak.date")


def bar_revision_history(parsed: DataFrame) -> DataFrame:
    """Every version of each (ticker, date) in load order; lines that change nothing open none."""
    values = ("country",) + PRICE_COLUMNS
    loads = Window.partitionBy("ticker", "date").orderBy(*LOAD_ORDER)
    changed = parsed.withColumn("before", F.lag(F.struct(*values)).over(loads)).where(~F.struct(*values).eqNullSafe(F.col("before")))
    return changed.select(
        "ticker", "date", F.row_number().over(loads).alias("version"), *values, "snapshot", "load_id", "landed_at",
        F.lead(F.lit(1)).over(loads).isNull().alias("is_current"))


def momentum_backtest(monthly: DataFrame, last_month: dt.date) -> DataFrame:
    """What holding each market's past winners would have earned, month by month up to ``last_month``.

    A ticker is a candidate if it has a close in the month before and one above 0 twelve months
    earlier; the tenth (rounded up) that rose most in between is held, equal ones by name. A
    ticker without a change in the month earns 0. Both values start at 100.
    """
    number = F.year("month_start_date") * 12 + F.month("month_start_date")
    history = Window.partitionBy("ticker").orderBy("number")
    seen = monthly.withColumn("number", number).select(
        "ticker", "country", F.add_months("month_start_date", 1).alias("month_start_date"), "monthly_close",
        F.first("monthly_close").over(history.rangeBetween(-12, -12)).alias("year_before"),
        F.coalesce(F.first("monthly_change_pct").over(history.rangeBetween(1, 1)), F.lit(0.0)).alias("earned"))
    candidates = seen.where((F.col("year_before") > 0) & F.col("country").isNotNull() & (F.col("month_start_date") <= F.lit(last_month)))
    market = Window.partitionBy("country", "month_start_date")
    place = F.row_number().over(market.orderBy((F.col("monthly_close") / F.col("year_before")).desc(), "ticker"))
    ranked = candidates.withColumn("place", place).withColumn("held", F.col("place") <= F.ceil(F.count("*").over(market) / 10))
    months = ranked.groupBy("country", "month_start_date").agg(
        F.count("*").alias("n_candidates"), F.count_if("held").alias("n_held"),
        F.avg(F.when(F.col("held"), F.col("earned"))).alias("held_pct"), F.avg("earned").alias("market_pct"))
    so_far = Window.partitionBy("country").orderBy("month_start_date").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("*", *[(100 * F.product(1 + F.col(f"{who}_pct") / 100).over(so_far)).alias(f"{who}_value") for who in ("held", "market")])


# DuckDB SQL stating each result over the landed tables, used by the tests.

_TABLES = f"WITH stock_data AS ({STOCK_DATA_SQL}),\nmonthly AS ({MONTHLY_CHANGE_FROM_STOCK_DATA_SQL})"

TICKER_RISK_REPORT_SQL = f"""{_TABLES},
highs AS (SELECT ticker, date, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS high FROM stock_data WHERE close IS NOT NULL),
falls AS (SELECT *, (high - close) / high * 100 AS fall FROM highs WHERE high > 0),
deepest AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1)
SELECT m.ticker, count(m.monthly_change_pct) AS n_changes, stddev_samp(m.monthly_change_pct) AS volatility,
       any_value(d.fall) AS max_fall_pct,
       any_value((SELECT min(s.date) FROM stock_data s WHERE s.ticker = d.ticker AND s.close = d.high)) AS peak_date,
       any_value(d.date) AS trough_date
FROM monthly m LEFT JOIN deepest d USING (ticker) GROUP BY m.ticker
"""

CALENDAR_MONTH_SEASONALITY_SQL = f"""{_TABLES},
changes AS (SELECT ticker, month(month_start_date)::INTEGER AS month, year(month_start_date)::INTEGER AS year, monthly_change_pct AS pct
            FROM monthly WHERE monthly_change_pct IS NOT NULL),
best AS (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY ticker, month ORDER BY pct DESC, year) = 1)
SELECT c.ticker, c.month, count(*) AS n_years, count(*) FILTER (WHERE c.pct > 0) AS n_up, avg(c.pct) AS mean_pct,
       any_value(b.year) AS best_year, any_value(b.pct) AS best_pct
FROM changes c JOIN best b USING (ticker, month) GROUP BY c.ticker, c.month
"""

COLUMN_PEAKS_SQL = f"""{_TABLES},
cells AS (
  SELECT 'stock_data' AS table_name, column_name, country, date, ticker, value FROM (
    UNPIVOT (SELECT country, date, ticker, open, high, low, close, adj_close, volume::DOUBLE AS volume FROM stock_data)
    ON open, high, low, close, adj_close, volume INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'stock_monthly_change', column_name, country, month_start_date, ticker, value FROM (
    UNPIVOT (SELECT * FROM monthly)
    ON monthly_close, prev_monthly_close, monthly_change_amt, monthly_change_pct INTO NAME column_name VALUE value))
SELECT table_name, column_name, country, year(date)::INTEGER AS year, value, ticker, date FROM cells
QUALIFY row_number() OVER (PARTITION BY table_name, column_name, country, year(date) ORDER BY value DESC, date, ticker) = 1
"""

BAR_REVISION_HISTORY_SQL = f"""
WITH lines AS (
  SELECT *, row_number() OVER loads AS n,
         lag(struct_pack(country, open, high, low, close, adj_close, volume)) OVER loads
           IS DISTINCT FROM struct_pack(country, open, high, low, close, adj_close, volume) AS opens
  FROM ({VALID_BARS_SQL})
  WINDOW loads AS (PARTITION BY ticker, date ORDER BY snapshot_rank, market_rank, landed_at, load_id, line_no))
SELECT ticker, date, (row_number() OVER (PARTITION BY ticker, date ORDER BY n))::INTEGER AS version,
       country, open, high, low, close, adj_close, volume, snapshot, load_id, landed_at,
       n = max(n) OVER (PARTITION BY ticker, date) AS is_current
FROM lines WHERE opens
"""

MOMENTUM_BACKTEST_SQL = f"""{_TABLES},
candidates AS (
  SELECT m.country, (m.month_start_date + INTERVAL 1 MONTH)::DATE AS month_start_date, m.ticker,
         m.monthly_close / y.monthly_close AS score, coalesce(h.monthly_change_pct, 0) AS earned
  FROM monthly m
  JOIN monthly y ON y.ticker = m.ticker AND y.month_start_date = m.month_start_date - INTERVAL 12 MONTH AND y.monthly_close > 0
  LEFT JOIN monthly h ON h.ticker = m.ticker AND h.month_start_date = m.month_start_date + INTERVAL 1 MONTH
  WHERE m.country IS NOT NULL AND m.month_start_date < DATE '2026-11-01'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, month_start_date ORDER BY score DESC, ticker)
            <= ceil(count(*) OVER (PARTITION BY country, month_start_date) / 10) AS held FROM candidates),
months AS (
  SELECT country, month_start_date, count(*) AS n_candidates, count(*) FILTER (WHERE held) AS n_held,
         avg(earned) FILTER (WHERE held) AS held_pct, avg(earned) AS market_pct
  FROM ranked GROUP BY country, month_start_date)
SELECT *, 100 * product(1 + held_pct / 100) OVER so_far AS held_value, 100 * product(1 + market_pct / 100) OVER so_far AS market_value
FROM months WINDOW so_far AS (PARTITION BY country ORDER BY month_start_date)
"""
