"""From landed price lines to the keyed daily price table.

Landed lines arrive per file load: several snapshots, markets and re-landings
of the same ticker and date. ``parse_bars`` types them; ``load_stock_data``
keeps one row per (ticker, date), the line last in load order winning whole.

Scale: lines are dealt out by (ticker, date) before they are grouped, so a task
sorts one part of the keys and never a whole input file, and the dates of a hot
ticker go to many tasks. There are more parts the more lines there are. After this step a ticker holds at most one row per calendar day, which bounds every
later per-ticker window by the length of its history, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.columns import (
    canonical_ticker,
    market_rank,
    nan_to_null,
    parse_date_text,
    snapshot_rank,
)
from pricelake.functions.shuffles import deal_out

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
STOCK_DATA_COLUMNS = ("ticker", "date", "country") + PRICE_COLUMNS

# Load order, earliest first: snapshot, market, landing time, load, line.
LOAD_ORDER = ("snapshot_rank", "market_rank", "landed_at", "load_id", "line_no")


def parse_bars(raw: DataFrame) -> DataFrame:
    """Type landed lines: date from its text, canonical ticker, NaN prices as NULL.

    Lines whose date text holds no valid date keep ``date`` NULL; callers
    quarantine them with ``bar_parse_rejects``.
    """
    return raw.select(
        "bar_id",
        "load_id",
        "snapshot",
        "country",
        canonical_ticker("ticker").alias("ticker"),
        "line_no",
        parse_date_text("date_text").alias("date"),
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        "volume",
        "landed_at",
        snapshot_rank("snapshot").alias("snapshot_rank"),
        market_rank("country").alias("market_rank"),
    )


def valid_bars(raw: DataFrame) -> DataFrame:
    """Parsed lines with a valid date (the rows other jobs call P)."""
    return parse_bars(raw).where(F.col("date").isNotNull())


def bar_parse_rejects(raw: DataFrame) -> DataFrame:
    """Landed lines that cannot load because their date text holds no date."""
    return raw.where(parse_date_text("date_text").isNull()).select(
        "bar_id", "load_id", "snapshot", "country", "ticker", "date_text"
    )


def by_day(parsed: DataFrame) -> DataFrame:
    """Lines dealt out by ticker and date, so that what a task holds does not grow with the input."""
    return deal_out(parsed, "ticker", "date")


def latest_by_load_order(parsed: DataFrame, keys: tuple[str, ...], values: tuple[str, ...]) -> DataFrame:
    """Per key, the values of the row last in load order (NULLs included)."""
    winner = F.max_by(F.struct(*values), F.struct(*LOAD_ORDER)).alias("w")
    return parsed.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"w.{v}").alias(v) for v in values])


def stock_data_from_parsed(parsed: DataFrame) -> DataFrame:
    rows = latest_by_load_order(by_day(parsed), ("ticker", "date"), ("country",) + PRICE_COLUMNS)
    return rows.select(*STOCK_DATA_COLUMNS)


def load_stock_data(raw: DataFrame) -> DataFrame:
    """One row per (ticker, date); the row last in load order supplies every column."""
    return stock_data_from_parsed(valid_bars(raw))


def duplicate_bar_audit(raw: DataFrame) -> DataFrame:
    """Ticker-dates landed more than once within a snapshot, and whether closes differ."""
    counted = by_day(valid_bars(raw)).groupBy("snapshot", "ticker", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("close") + F.max(F.col("close").isNull().cast("long"))).alias("n_close_values"),
    )
    return counted.where(F.col("n_rows") > 1).select(
        "snapshot", "ticker", "date", "n_rows", "n_close_values", (F.col("n_close_values") > 1).alias("conflicting")
    )


# DuckDB SQL stating each result over the landed tables, used by the tests.

PARSED_BARS_SQL = r"""
SELECT bar_id, load_id, snapshot, country,
       replace(regexp_replace(ticker, '^\s+|\s+$', '', 'g'), '_', '.') AS ticker,
       line_no,
       CASE WHEN regexp_matches(substr(date_text, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(substr(date_text, 1, 10), '%Y-%m-%d')::DATE END AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume, landed_at,
       CASE snapshot WHEN 'old' THEN 0 WHEN 'new' THEN 1 END AS snapshot_rank,
       CASE country WHEN 'Shanghai_Shenzhen' THEN 1 WHEN 'Snp500_Ru1000' THEN 2 WHEN 'TSX' THEN 3 END AS market_rank
FROM price_bars
"""

VALID_BARS_SQL = f"SELECT * FROM ({PARSED_BARS_SQL}) WHERE date IS NOT NULL"

STOCK_DATA_SQL = f"""
SELECT ticker, date, country, open, high, low, close, adj_close, volume
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY ticker, date
      ORDER BY snapshot_rank DESC, market_rank DESC, landed_at DESC, load_id DESC, line_no DESC) AS rn
  FROM ({VALID_BARS_SQL})
) WHERE rn = 1
"""

BAR_PARSE_REJECTS_SQL = f"""
SELECT r.bar_id, r.load_id, r.snapshot, r.country, r.ticker, r.date_text
FROM price_bars r JOIN ({PARSED_BARS_SQL}) p USING (bar_id)
WHERE p.date IS NULL
"""

DUPLICATE_BAR_AUDIT_SQL = f"""
SELECT snapshot, ticker, date, count(*) AS n_rows,
       count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS n_close_values,
       count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM ({VALID_BARS_SQL})
GROUP BY snapshot, ticker, date
HAVING count(*) > 1
"""
