"""Freshness of downloaded tickers and per-market download coverage.

Fresh means the ticker's last valid date equals the cutoff exactly, so a
ticker with bars past the cutoff is as stale as one that stopped early.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.config import COVERAGE_OVERRIDES, COVERAGE_SHARE_TENTHS, MARKETS
from pricelake.operators.load import STOCK_DATA_COLUMNS


def markets_frame(spark: SparkSession) -> DataFrame:
    """The market domain, so per-market reports always list every market."""
    return spark.createDataFrame([(m,) for m in MARKETS], "country STRING")


def downloaded_tickers(parsed_new: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each (country, ticker) in the given rows, its last valid date if any, and whether that is the cutoff."""
    last = parsed_new.groupBy("country", "ticker").agg(F.max("date").alias("last_date"))
    return last.select("country", "ticker", "last_date", (F.col("last_date") == F.lit(cutoff)).alias("fresh"))


def ticker_freshness(parsed_new: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each (country, ticker) with a valid date: the last one, and whether it is the cutoff."""
    return downloaded_tickers(parsed_new.where(F.col("date").isNotNull()), cutoff)


def drop_stale_tickers(bars: DataFrame, cutoff: dt.date) -> DataFrame:
    """Keep only tickers whose greatest date equals the cutoff."""
    last = F.max("date").over(Window.partitionBy("ticker"))
    return bars.withColumn("last", last).where(F.col("last") == F.lit(cutoff)).select(*STOCK_DATA_COLUMNS)


def coverage_report(master: DataFrame, tickers: DataFrame,
                    overrides: dict[str, int] = COVERAGE_OVERRIDES) -> DataFrame:
    """Per market: active symbols, the 90% threshold, tickers downloaded, tickers up to date.

    ``active`` counts master rows flagged exactly 'yes' (a repeated row counts
    again); ``downloaded`` counts distinct tickers with new-snapshot lines,
    active or not (``downloaded_tickers``). No pass or fail is decided.
    """
    spark = master.sparkSession
    active = master.where(F.col("ticker").isNotNull() & (F.col("currently_use") == "yes")).groupBy("country").agg(
        F.count(F.lit(1)).alias("active")
    )
    downloaded = tickers.groupBy("country").agg(
        F.count("ticker").alias("downloaded"), F.count_if("fresh").alias("up_to_date")
    )
    out = (
        markets_frame(spark)
        .join(active, "country", "left")
        .join(downloaded, "country", "left")
    )
    active_n = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    threshold = (active_n * COVERAGE_SHARE_TENTHS).cast("long") / 10
    threshold = F.floor(threshold).cast("long")
    for market, fixed in overrides.items():
        threshold = F.when(F.col("country") == market, F.lit(fixed).cast("long")).otherwise(threshold)
    return out.select(
        "country",
        active_n.alias("active"),
        threshold.alias("threshold"),
        F.coalesce(F.col("downloaded"), F.lit(0)).cast("long").alias("downloaded"),
        F.coalesce(F.col("up_to_date"), F.lit(0)).cast("long").alias("up_to_date"),
    )


# DuckDB SQL stating each result over the landed tables, used by the tests.

def _freshness_sql() -> str:
    from pricelake.operators.load import VALID_BARS_SQL

    return f"""
SELECT country, ticker, max(date) AS last_date, max(date) = DATE '2026-11-30' AS fresh
FROM ({VALID_BARS_SQL}) WHERE snapshot = 'new' GROUP BY country, ticker
"""


TICKER_FRESHNESS_SQL = _freshness_sql()

COVERAGE_REPORT_SQL = f"""
WITH markets AS (SELECT * FROM (VALUES ('Shanghai_Shenzhen'), ('Snp500_Ru1000'), ('TSX')) t(country)),
active AS (SELECT country, count(*) AS active FROM symbol_master
           WHERE ticker IS NOT NULL AND currently_use = 'yes' GROUP BY country),
downloaded AS (SELECT country,
                      count(DISTINCT replace(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g'), '_', '.')) AS downloaded
               FROM price_bars WHERE snapshot = 'new' GROUP BY country),
fresh AS (SELECT country, count(*) FILTER (WHERE fresh) AS up_to_date FROM ({TICKER_FRESHNESS_SQL}) GROUP BY country)
SELECT m.country, coalesce(a.active, 0)::BIGINT AS active,
       CASE WHEN m.country = 'TSX' THEN 220 ELSE floor(coalesce(a.active, 0) * 9 / 10) END::BIGINT AS threshold,
       coalesce(d.downloaded, 0)::BIGINT AS downloaded, coalesce(f.up_to_date, 0)::BIGINT AS up_to_date
FROM markets m LEFT JOIN active a USING (country) LEFT JOIN downloaded d USING (country)
LEFT JOIN fresh f USING (country)
"""

DROP_STALE_TICKERS_SQL = """
WITH stock_data AS ({stock_data})
SELECT * FROM stock_data
WHERE ticker IN (SELECT ticker FROM stock_data GROUP BY ticker HAVING max(date) = DATE '2026-11-30')
"""


def _drop_stale_sql() -> str:
    from pricelake.operators.load import STOCK_DATA_SQL

    return DROP_STALE_TICKERS_SQL.format(stock_data=STOCK_DATA_SQL)


DROP_STALE_TICKERS_SQL = _drop_stale_sql()
