"""Calendar resampling of keyed daily bars, and history filters.

Two month-end reductions exist because the feeds differ:

* ``month_end_last_valid`` takes, per month, the last bar that has a close and
  re-dates it to the month end; months without a close give no row.
* ``month_end_asof`` gives every calendar month end of a ticker's history the
  latest bar on or before it, NULL close included, and repeats the earlier
  bar through months without bars.

Neither builds monthly highs, lows or volume totals: one day's bar is copied.
All per-ticker windows run over month rows, at most one per month of history.
The month ends reduce daily rows with numbers and dates only, for which Spark keeps a
hash table of months; with a text or struct among the values it would sort all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.config import HISTORY_START, cutoff_for
from pricelake.functions.columns import month_start
from pricelake.functions.shuffles import deal_out
from pricelake.operators.load import PRICE_COLUMNS, STOCK_DATA_COLUMNS

MONTH_END_COLUMNS = ("country", "ticker", "date") + PRICE_COLUMNS


def month_end_last_valid(bars: DataFrame) -> DataFrame:
    """Per market, ticker and month, the last bar with a close, dated at the month end."""
    last = (
        bars.where(F.col("close").isNotNull())
        .groupBy("country", "ticker", month_start("date").alias("m"))
        .agg(*[F.max_by(c, "date").alias(c) for c in PRICE_COLUMNS])
    )
    return last.select("country", "ticker", F.last_day("m").alias("date"), *PRICE_COLUMNS)


def month_end_asof(bars: DataFrame) -> DataFrame:
    """Every month end of each ticker's history with the latest bar on or before it.

    The last bar of each month is found by aggregation; ``lead`` over the month
    rows gives the next month with a bar, and the months in between are filled
    by ``explode(sequence(...))`` from this month's bar. A final month whose
    last bar falls before its month end gives no row.
    """
    in_market = bars.groupBy("ticker", "country", month_start("date").alias("m")).agg(
        F.max("date").alias("date"), *[F.max_by(c, "date").alias(c) for c in PRICE_COLUMNS]
    )
    months = in_market.groupBy("ticker", "m").agg(
        F.max_by(F.struct("date", "country", *PRICE_COLUMNS), F.col("date")).alias("b")
    )
    w = Window.partitionBy("ticker").orderBy("m")
    nxt = F.lead("m").over(w)
    spans = months.select("ticker", "m", "b", nxt.alias("next_m"))
    # Number of month ends this bar covers: up to the month before the next bar's
    # month, or only its own month when it is the ticker's final month.
    n_months = F.when(F.col("next_m").isNotNull(), F.months_between("next_m", "m").cast("int")).otherwise(
        F.when(F.col("b.date") == F.last_day("m"), F.lit(1)).otherwise(F.lit(0))
    )
    filled = spans.where(n_months > 0).select(
        "ticker", "b", F.explode(F.sequence(F.lit(0), n_months - 1)).alias("k")
    )
    return filled.select(
        "ticker",
        F.last_day(F.add_months(F.trunc("b.date", "MM"), F.col("k"))).alias("date"),
        F.col("b.country").alias("country"),
        *[F.col(f"b.{c}").alias(c) for c in PRICE_COLUMNS],
    )


def clip_history(bars: DataFrame, as_of: dt.date, start: dt.date = HISTORY_START,
                 closed_months: bool = True) -> DataFrame:
    """Bars from ``start`` through the cutoff (or up to ``as_of`` for open months)."""
    end = cutoff_for(as_of) if closed_months else as_of - dt.timedelta(days=1)
    return bars.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))


def require_min_history(bars: DataFrame, min_rows: int = 2) -> DataFrame:
    """Drop tickers with fewer than ``min_rows`` bars."""
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return deal_out(bars, "ticker").withColumn("n", n).where(F.col("n") >= min_rows).select(*STOCK_DATA_COLUMNS)


def monthly_gaps(bars: DataFrame) -> DataFrame:
    """Calendar months strictly inside each ticker's history with no bar at all.

    A bar with a NULL close still counts. ``country`` is that of the ticker's
    latest bar. Daily rows are reduced to months by market first; then a ticker's months are
    gathered in one row: one entry a month of history.
    """
    in_market = bars.groupBy("ticker", "country", month_start("date").alias("m")).agg(F.max("date").alias("date"))
    months = in_market.groupBy("ticker").agg(
        F.collect_set("m").alias("present"),
        F.max_by("country", "date").alias("country"),
    )
    all_months = F.sequence(F.array_min("present"), F.array_max("present"), F.expr("INTERVAL 1 MONTH"))
    return months.select("ticker", "country", F.explode(F.array_except(all_months, "present")).alias("month_start_date"))


def monthly_coverage_history(month_ends: DataFrame) -> DataFrame:
    """Per market and month: tickers with a month-end row, and those starting or ending then."""
    rows = month_ends.select("country", "ticker", F.trunc("date", "MM").alias("month_start_date")).distinct()
    history = Window.partitionBy("country", "ticker")
    marked = rows.withColumns({"first_m": F.min("month_start_date").over(history),
                               "last_m": F.max("month_start_date").over(history)})
    return marked.groupBy("country", "month_start_date").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count_if(F.col("month_start_date") == F.col("first_m")).alias("n_first"),
        F.count_if(F.col("month_start_date") == F.col("last_m")).alias("n_last"),
    )


# DuckDB SQL stating each result over the landed tables, used by the tests.

def _with_stock_data(body: str) -> str:
    from pricelake.operators.load import STOCK_DATA_SQL

    return f"WITH stock_data AS ({STOCK_DATA_SQL})\n{body}"


MONTH_END_LAST_VALID_BODY_SQL = """
SELECT country, ticker, last_day(date) AS date, open, high, low, close, adj_close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY country, ticker, date_trunc('month', date) ORDER BY date DESC) AS rn
  FROM stock_data WHERE close IS NOT NULL) WHERE rn = 1
"""

MONTH_END_LAST_VALID_SQL = _with_stock_data(MONTH_END_LAST_VALID_BODY_SQL)

MONTH_END_ASOF_SQL = _with_stock_data("""
, bounds AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM stock_data GROUP BY ticker),
ends AS (
  SELECT ticker, last_day(m)::DATE AS e FROM bounds,
         generate_series(date_trunc('month', first_date)::DATE, last_date, INTERVAL 1 MONTH) AS g(m)
  WHERE last_day(m) <= last_date)
SELECT e.ticker, e.e AS date, s.country, s.open, s.high, s.low, s.close, s.adj_close, s.volume
FROM ends e ASOF JOIN stock_data s ON e.ticker = s.ticker AND e.e >= s.date
""")

CLIP_HISTORY_SQL = _with_stock_data("""
SELECT * FROM stock_data WHERE date >= DATE '1970-02-01' AND date <= DATE '2026-11-30'
""")

REQUIRE_MIN_HISTORY_SQL = _with_stock_data("""
SELECT * FROM stock_data WHERE ticker IN (SELECT ticker FROM stock_data GROUP BY ticker HAVING count(*) >= 2)
""")

MONTHLY_GAPS_SQL = _with_stock_data("""
, span AS (
  SELECT ticker, date_trunc('month', min(date))::DATE AS first_m, date_trunc('month', max(date))::DATE AS last_m,
         arg_max(country, date) AS country
  FROM stock_data GROUP BY ticker),
inside AS (
  SELECT ticker, country, m::DATE AS month_start_date FROM span,
         generate_series(first_m, last_m, INTERVAL 1 MONTH) AS g(m)
  WHERE m > first_m AND m < last_m)
SELECT ticker, country, month_start_date FROM inside i
WHERE NOT EXISTS (SELECT 1 FROM stock_data s
                  WHERE s.ticker = i.ticker AND date_trunc('month', s.date)::DATE = i.month_start_date)
""")

MONTHLY_COVERAGE_HISTORY_SQL = _with_stock_data(f"""
, me AS ({MONTH_END_LAST_VALID_BODY_SQL}),
rows AS (SELECT DISTINCT country, ticker, date_trunc('month', date)::DATE AS month_start_date FROM me),
b AS (SELECT country, ticker, min(month_start_date) AS first_m, max(month_start_date) AS last_m
      FROM rows GROUP BY country, ticker)
SELECT r.country, r.month_start_date, count(*) AS n_tickers,
       count(*) FILTER (WHERE r.month_start_date = b.first_m) AS n_first,
       count(*) FILTER (WHERE r.month_start_date = b.last_m) AS n_last
FROM rows r JOIN b USING (country, ticker)
GROUP BY r.country, r.month_start_date
""")
