"""Month-over-month change and the analytics read from it.

``build_monthly_change`` defines the monthly table in one place:

* ``monthly_close`` is the last non-null ``close`` of the ticker's month
  (``adj_close`` never), and ``country`` comes from that bar;
* ``prev_monthly_close`` is the previous month present, even across a gap;
* ``monthly_change_amt = monthly_close - prev_monthly_close``;
* ``monthly_change_pct = amt / prev * 100``, unrounded, NULL when the previous
  close is NULL or zero; months whose closes are all NULL give no row.

Scale: daily rows are reduced to months by market first, with numbers and dates
only, for which Spark keeps a hash table of months; with a text among the values
it would sort all daily rows. The ``lag`` window runs per ticker over at most one
row per month of history.
Rankings use per-group limits (``WindowGroupLimit``) or a global
``TakeOrderedAndProject``; neither gathers a whole group or table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import month_start
from pricelake.functions.shuffles import deal_out, part_count

MONTHLY_COLUMNS = (
    "ticker",
    "country",
    "month_start_date",
    "monthly_close",
    "prev_monthly_close",
    "monthly_change_amt",
    "monthly_change_pct",
)


def monthly_change_columns() -> list[Column]:
    """Amount and percent of change from the previous month's close to this month's."""
    amt = F.col("monthly_close") - F.col("prev_monthly_close")
    pct = F.try_divide(amt, F.nullif(F.col("prev_monthly_close"), F.lit(0.0))) * F.lit(100.0)
    return [amt.alias("monthly_change_amt"), pct.alias("monthly_change_pct")]


def build_monthly_change(bars: DataFrame) -> DataFrame:
    """The month-over-month change table from keyed daily bars."""
    closes = bars.where(F.col("close").isNotNull())
    in_market = closes.groupBy("ticker", "country", month_start("date").alias("month_start_date")).agg(
        F.max("date").alias("date"), F.max_by("close", "date").alias("close")
    )
    last = in_market.groupBy("ticker", "month_start_date").agg(
        F.max_by(F.struct("close", "country"), F.col("date")).alias("last")
    )
    by_ticker = Window.partitionBy("ticker").orderBy("month_start_date")
    prev = F.lag(F.col("last.close")).over(by_ticker)
    out = last.select(
        "ticker",
        F.col("last.country").alias("country"),
        "month_start_date",
        F.col("last.close").alias("monthly_close"),
        prev.alias("prev_monthly_close"),
    )
    return out.select(*MONTHLY_COLUMNS[:5], *monthly_change_columns())


def latest_n(df: DataFrame, n: int, order_col: str, key: str = "ticker") -> DataFrame:
    """Each ticker's ``n`` most recent rows, ranked 1 for the latest.

    Rows of a large table are dealt out first: a ticker's dates are spread over so many tasks
    that cutting them to ``n`` in each would leave most.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    dealt = df if part_count(df) is None else deal_out(df, key)
    return dealt.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def rank_top(df: DataFrame, n: int, order: list) -> DataFrame:
    """Global top ``n`` by ``order``, numbered from 1 after the limit."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_movers(monthly: DataFrame, country: str, month: str, n: int = 10) -> DataFrame:
    """The ``n`` largest percent gains of one market and month; NULLs never rank."""
    rows = monthly.where(
        (F.col("country") == country)
        & (F.col("month_start_date") == F.lit(month).cast("date"))
        & F.col("monthly_change_pct").isNotNull()
    ).select("ticker", "month_start_date", "monthly_change_pct")
    return rank_top(rows, n, [F.col("monthly_change_pct").desc(), F.col("ticker").asc()])


def market_month_leaderboard(monthly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest percent gains for every market and month."""
    w = Window.partitionBy("country", "month_start_date").orderBy(
        F.col("monthly_change_pct").desc(), F.col("ticker").asc()
    )
    rows = monthly.where(F.col("monthly_change_pct").isNotNull())
    ranked = rows.select(
        "country", "month_start_date", "ticker", "monthly_change_pct", F.row_number().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= n)


def peak_row(monthly: DataFrame, column: str = "monthly_change_pct") -> DataFrame:
    """The row with the greatest value of ``column``; ties to the earliest month, then ticker."""
    rows = monthly.where(F.col(column).isNotNull())
    order = [F.col(column).desc(), F.col("month_start_date").asc(), F.col("ticker").asc()]
    return rows.orderBy(*order).limit(1).select("ticker", "month_start_date", column)


def market_monthly_breadth(monthly: DataFrame) -> DataFrame:
    """Per market and month: tickers up, down, flat, without a change, and the mean change."""
    pct = F.col("monthly_change_pct")
    return monthly.groupBy("country", "month_start_date").agg(
        F.count_if(pct > 0).alias("n_up"),
        F.count_if(pct < 0).alias("n_down"),
        F.count_if(pct == 0).alias("n_flat"),
        F.count_if(pct.isNull()).alias("n_null"),
        F.avg(pct).alias("mean_pct"),
    )


def approx_return_quantiles(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of percent change per market and month.

    ``percentile_approx`` keeps a bounded sketch per group, so a market with
    any number of tickers is summarised in constant memory; its rank error is
    at most ``n / accuracy``.
    """
    rows = monthly.where(F.col("monthly_change_pct").isNotNull())
    q = F.percentile_approx("monthly_change_pct", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("country", "month_start_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "country",
        "month_start_date",
        "n",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def approx_distinct_tickers(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tickers with a bar, per market and year."""
    return bars.groupBy("country", F.year("date").alias("year")).agg(
        F.approx_count_distinct("ticker", rsd).alias("n_tickers")
    )


def join_daily_monthly(bars: DataFrame) -> DataFrame:
    """Each daily bar beside its month's change; bars of months without a close drop.

    Windows over a ticker's history (a row a day at most) find the month's last close and
    the last one before the month, so the daily table is built once and joined with nothing.
    """
    keyed = deal_out(bars, "ticker").withColumn("month_start_date", month_start("date"))
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    in_month = Window.partitionBy("ticker", "month_start_date")
    with_close = F.when(F.col("close").isNotNull(), F.col("date"))
    rows = (
        keyed.withColumn("close_before", F.last("close", ignorenulls=True).over(before))
        .withColumn("monthly_close", F.max_by("close", with_close).over(in_month))
        .withColumn("prev_monthly_close", F.min_by("close_before", "date").over(in_month))
        .where(F.col("monthly_close").isNotNull())
    )
    return rows.select("ticker", "date", "country", "open", "high", "low", "close", "adj_close", "volume",
                       "month_start_date", "monthly_close", "prev_monthly_close", *monthly_change_columns())


def month_end_close_with_change(bars: DataFrame) -> DataFrame:
    """Close on each month's last trading day (NULL allowed) beside the month's change.

    One aggregation finds the month's last bar and its last close; only month rows are sorted.
    """
    months = bars.groupBy("ticker", month_start("date").alias("month_start_date")).agg(
        F.max("date").alias("date"),
        F.max_by("close", "date").alias("close"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("monthly_close"),
    ).where(F.col("monthly_close").isNotNull())
    prev = F.lag("monthly_close").over(Window.partitionBy("ticker").orderBy("month_start_date"))
    return months.withColumn("prev_monthly_close", prev).select("ticker", "date", "close", monthly_change_columns()[1])


def select_prices(bars: DataFrame, country: str | None = None, year: int | None = None,
                  month: int | None = None, tickers: list[str] | None = None) -> DataFrame:
    """Daily prices filtered by market, year or month, and tickers.

    Year and month become a date range, which reaches the Parquet scan as a
    pushed filter; ``year(date) = ...`` would not. A month without a year means that
    month of every year. An empty list of tickers selects nothing.
    """
    import datetime as dt

    cond = F.lit(True)
    if country is not None:
        cond = cond & (F.col("country") == country)
    if year is not None:
        if month is None:
            lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
        else:
            lo = dt.date(year, month, 1)
            hi = dt.date(year + (month == 12), month % 12 + 1, 1)
        cond = cond & (F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi))
    elif month is not None:
        cond = cond & (F.month("date") == month)
    if tickers is not None:
        cond = cond & F.col("ticker").isin(list(tickers))
    return bars.where(cond)


def monthly_volume_peak(bars: DataFrame) -> DataFrame:
    """Per ticker and year, the month with the greatest total daily volume.

    Months whose bars all lack a volume are not candidates; ties go to the
    earlier month. Daily rows are reduced by market first, then by ticker.
    """
    in_market = bars.where(F.col("volume").isNotNull()).groupBy(
        "ticker", "country", month_start("date").alias("month_start_date")
    ).agg(F.sum("volume").alias("volume"), F.max("date").alias("date"))
    per_month = in_market.groupBy("ticker", "month_start_date").agg(
        F.sum("volume").alias("month_volume"), F.max_by("country", "date").alias("country"))
    best = per_month.groupBy("ticker", F.year("month_start_date").alias("year")).agg(
        F.max_by(F.struct("month_start_date", "month_volume", "country"),
                 F.struct(F.col("month_volume"), F.negative(F.unix_date("month_start_date")))).alias("b")
    )
    return best.select("ticker", F.col("b.country").alias("country"), "year",
                       F.col("b.month_start_date").alias("month_start_date"),
                       F.col("b.month_volume").alias("month_volume"))


# DuckDB SQL stating each result; ``stock_data`` is the keyed daily table.

MONTHLY_CHANGE_FROM_STOCK_DATA_SQL = """
SELECT ticker, country, month_start_date, monthly_close, prev_monthly_close,
       monthly_close - prev_monthly_close AS monthly_change_amt,
       CASE WHEN prev_monthly_close IS NULL OR prev_monthly_close = 0 THEN NULL
            ELSE (monthly_close - prev_monthly_close) / prev_monthly_close * 100 END AS monthly_change_pct
FROM (
  SELECT ticker, country, month_start_date, close AS monthly_close,
         lag(close) OVER (PARTITION BY ticker ORDER BY month_start_date) AS prev_monthly_close
  FROM (
    SELECT ticker, country, close, date_trunc('month', date)::DATE AS month_start_date,
           row_number() OVER (PARTITION BY ticker, date_trunc('month', date) ORDER BY date DESC) AS rn
    FROM stock_data WHERE close IS NOT NULL
  ) WHERE rn = 1
)
"""


def _with_stock_data(body: str) -> str:
    from pricelake.operators.load import STOCK_DATA_SQL

    return f"WITH stock_data AS ({STOCK_DATA_SQL}),\nmonthly AS ({MONTHLY_CHANGE_FROM_STOCK_DATA_SQL})\n{body}"


MONTHLY_CHANGE_SQL = _with_stock_data("SELECT * FROM monthly")

LATEST_N_MONTHLY_SQL = _with_stock_data("""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY month_start_date DESC) AS INTEGER) AS "rank"
  FROM monthly) WHERE "rank" <= 6
""")

LATEST_N_DAILY_SQL = _with_stock_data("""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS "rank"
  FROM stock_data) WHERE "rank" <= 12
""")

TOP_MOVERS_SQL = _with_stock_data("""
SELECT ticker, month_start_date, monthly_change_pct,
       CAST(row_number() OVER (ORDER BY monthly_change_pct DESC, ticker) AS INTEGER) AS "rank"
FROM monthly
WHERE country = 'Shanghai_Shenzhen' AND month_start_date = DATE '2026-10-01' AND monthly_change_pct IS NOT NULL
ORDER BY monthly_change_pct DESC, ticker LIMIT 10
""")

MARKET_MONTH_LEADERBOARD_SQL = _with_stock_data("""
SELECT * FROM (
  SELECT country, month_start_date, ticker, monthly_change_pct,
         CAST(row_number() OVER (PARTITION BY country, month_start_date
                                 ORDER BY monthly_change_pct DESC, ticker) AS INTEGER) AS "rank"
  FROM monthly WHERE monthly_change_pct IS NOT NULL) WHERE "rank" <= 10
""")

PEAK_ROW_SQL = _with_stock_data("""
SELECT ticker, month_start_date, monthly_change_pct FROM monthly
WHERE monthly_change_pct IS NOT NULL
ORDER BY monthly_change_pct DESC, month_start_date, ticker LIMIT 1
""")

MARKET_MONTHLY_BREADTH_SQL = _with_stock_data("""
SELECT country, month_start_date,
       count(*) FILTER (WHERE monthly_change_pct > 0) AS n_up,
       count(*) FILTER (WHERE monthly_change_pct < 0) AS n_down,
       count(*) FILTER (WHERE monthly_change_pct = 0) AS n_flat,
       count(*) FILTER (WHERE monthly_change_pct IS NULL) AS n_null,
       avg(monthly_change_pct) AS mean_pct
FROM monthly GROUP BY country, month_start_date
""")

JOIN_DAILY_MONTHLY_SQL = _with_stock_data("""
SELECT s.ticker, s.date, s.country, s.open, s.high, s.low, s.close, s.adj_close, s.volume,
       m.month_start_date, m.monthly_close, m.prev_monthly_close, m.monthly_change_amt, m.monthly_change_pct
FROM stock_data s JOIN monthly m
  ON s.ticker = m.ticker AND date_trunc('month', s.date)::DATE = m.month_start_date
""")

MONTH_END_CLOSE_WITH_CHANGE_SQL = _with_stock_data("""
SELECT s.ticker, s.date, s.close, m.monthly_change_pct
FROM (SELECT *, max(date) OVER (PARTITION BY ticker, date_trunc('month', date)) AS last_date FROM stock_data) s
JOIN monthly m ON s.ticker = m.ticker AND date_trunc('month', s.date)::DATE = m.month_start_date
WHERE s.date = s.last_date
""")

SELECT_PRICES_SQL = _with_stock_data("""
SELECT * FROM stock_data
WHERE country = 'TSX' AND date >= DATE '2025-06-01' AND date <= DATE '2025-06-30'
""")

MONTHLY_VOLUME_PEAK_SQL = _with_stock_data("""
, per_month AS (
  SELECT ticker, date_trunc('month', date)::DATE AS month_start_date, sum(volume)::BIGINT AS month_volume,
         arg_max(country, date) AS country
  FROM stock_data WHERE volume IS NOT NULL GROUP BY ticker, date_trunc('month', date)::DATE)
SELECT ticker, country, year, month_start_date, month_volume FROM (
  SELECT *, year(month_start_date)::INTEGER AS year,
         row_number() OVER (PARTITION BY ticker, year(month_start_date)
                            ORDER BY month_volume DESC, month_start_date) AS rn
  FROM per_month) WHERE rn = 1
""")
