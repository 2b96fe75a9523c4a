"""Symbol master: one row per market and ticker, active flags, lookups, request windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import HISTORY_START, MARKETS, cutoff_for
from pricelake.functions.columns import canonical_ticker, trim_space

MASTER_COLUMNS = ("country", "ticker", "currently_use", "attr1", "attr2", "market_rank", "row_no")


def unified_symbol_master(sheets: DataFrame) -> DataFrame:
    """One row per (country, trimmed ticker): the sheet row with the smallest row_no.

    Flags and attributes are copied unchanged; a ticker listed in two sheets
    keeps one row per sheet.
    """
    rows = sheets.where(F.col("ticker").isNotNull()).withColumn("ticker", trim_space("ticker"))
    first = rows.groupBy("country", "ticker").agg(
        F.min_by(F.struct("currently_use", "attr1", "attr2", "market_rank", "row_no"), F.col("row_no")).alias("r")
    )
    return first.select("country", "ticker", *[F.col(f"r.{c}").alias(c) for c in MASTER_COLUMNS[2:]])


def union_symbol_sheets(sheets: dict[str, DataFrame], layouts: dict[str, dict[str, str]] | None = None,
                        order: tuple[str, ...] = MARKETS) -> DataFrame:
    """Unite per-market symbol sheets with their own column names into the landed master layout.

    ``layouts[market]`` maps master columns (ticker, currently_use, attr1,
    attr2) to the sheet's column names; absent columns become NULL. Row numbers
    increase with market priority, then with each sheet's own row order
    (``row_in_sheet``, else the order Spark reads it in), so the first listing
    of a ticker keeps the smallest ``row_no``. They are unique and ordered but
    not contiguous: the market rank fills the high bits, so no global window
    (one task) is needed to number the rows.
    """
    layouts = layouts or {}
    parts = []
    for market in order:
        if market not in sheets:
            continue
        sheet = sheets[market]
        names = layouts.get(market, {})
        cols = []
        for col in ("ticker", "currently_use", "attr1", "attr2"):
            source = names.get(col, col)
            cols.append((F.col(source) if source in sheet.columns else F.lit(None)).cast("string").alias(col))
        position = F.col("row_in_sheet") if "row_in_sheet" in sheet.columns else F.monotonically_increasing_id()
        parts.append(sheet.select(F.lit(market).alias("country"), *cols, position.cast("long").alias("row_in_sheet"),
                                  F.lit(order.index(market) + 1).alias("market_rank")))
    if not parts:
        raise ValueError("no sheet for any market")
    united = parts[0]
    for part in parts[1:]:
        united = united.unionByName(part)
    row_no = F.shiftleft(F.col("market_rank").cast("long"), 56) + F.col("row_in_sheet")
    return united.select(row_no.alias("row_no"), "country", "ticker", "currently_use", "attr1", "attr2",
                         F.col("market_rank").cast("int").alias("market_rank"))


def active_symbols(master: DataFrame) -> DataFrame:
    """Symbols flagged exactly 'yes' (no trimming or case folding)."""
    return master.where(F.col("currently_use") == "yes")


def resolve_symbols(requests: DataFrame, sheets: DataFrame) -> DataFrame:
    """Market and status of each requested ticker, first match by market priority then row.

    ``requests`` holds a ``ticker`` column. Status is 'active', 'inactive', or
    'unknown' with a NULL market when no sheet lists the ticker.
    """
    wanted = requests.select(canonical_ticker("ticker").alias("ticker")).distinct()
    listed = sheets.where(F.col("ticker").isNotNull()).select(
        trim_space("ticker").alias("ticker"), "country", "currently_use", "market_rank", "row_no"
    )
    first = listed.groupBy("ticker").agg(
        F.min_by(F.struct("country", "currently_use"), F.struct("market_rank", "row_no")).alias("m")
    )
    joined = wanted.join(first, "ticker", "left")
    status = (
        F.when(F.col("m").isNull(), F.lit("unknown"))
        .when(F.col("m.currently_use") == "yes", F.lit("active"))
        .otherwise(F.lit("inactive"))
    )
    return joined.select("ticker", F.col("m.country").alias("country"), status.alias("status"))


def _epoch_seconds(d: dt.date) -> int:
    return (d - dt.date(1970, 1, 1)).days * 86_400


def fetch_plan(active: DataFrame, as_of: dt.date, start: dt.date = HISTORY_START) -> DataFrame:
    """One request window per active symbol, in UTC epoch seconds.

    The window starts at ``start`` and ends at the last second of the cutoff,
    so the open month is never requested.
    """
    period1 = _epoch_seconds(start)
    period2 = _epoch_seconds(cutoff_for(as_of)) + 86_399
    return active.select(
        "country", "ticker", F.lit(period1).cast("long").alias("period1"), F.lit(period2).cast("long").alias("period2")
    )


# DuckDB SQL stating each result over the landed tables, used by the tests.

UNIFIED_SYMBOL_MASTER_SQL = r"""
SELECT country, ticker, currently_use, attr1, attr2, market_rank, row_no FROM (
  SELECT country, regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker, currently_use, attr1, attr2,
         market_rank, row_no,
         row_number() OVER (PARTITION BY country, regexp_replace(ticker, '^\s+|\s+$', '', 'g') ORDER BY row_no) AS rn
  FROM symbol_master WHERE ticker IS NOT NULL) WHERE rn = 1
"""

ACTIVE_SYMBOLS_SQL = f"SELECT * FROM ({UNIFIED_SYMBOL_MASTER_SQL}) WHERE currently_use = 'yes'"

RESOLVE_SYMBOLS_SQL = r"""
WITH req AS (SELECT DISTINCT replace(regexp_replace(ticker, '^\s+|\s+$', '', 'g'), '_', '.') AS ticker
             FROM fetch_attempts),
m AS (SELECT regexp_replace(ticker, '^\s+|\s+$', '', 'g') AS ticker, country, currently_use,
             row_number() OVER (PARTITION BY regexp_replace(ticker, '^\s+|\s+$', '', 'g')
                                ORDER BY market_rank, row_no) AS rn
      FROM symbol_master WHERE ticker IS NOT NULL)
SELECT r.ticker, m.country,
       CASE WHEN m.ticker IS NULL THEN 'unknown' WHEN m.currently_use = 'yes' THEN 'active' ELSE 'inactive' END
         AS status
FROM req r LEFT JOIN m ON r.ticker = m.ticker AND m.rn = 1
"""

FETCH_PLAN_SQL = f"""
SELECT country, ticker, 2678400::BIGINT AS period1, 1796083199::BIGINT AS period2 FROM ({ACTIVE_SYMBOLS_SQL})
"""
