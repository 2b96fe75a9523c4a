"""Download retries: the worklist, per-round progress and where the rounds stall.

Every figure counts distinct tickers, so an attempt logged twice counts once
(except ``attempt_outcome_summary.n_attempts``, which counts records). All of
it is grouped aggregation on (country, ticker) or (country, round), combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rounds a failing ticker may use: more when the feed reported a hard failure.
BUDGET_DOWNLOAD_FAILED = 5
BUDGET_OTHER = 3


def retry_worklist(attempts: DataFrame) -> DataFrame:
    """Tickers with no 'ok' attempt, with rounds used, budget and rounds left."""
    per = attempts.groupBy("country", "ticker").agg(
        F.max((F.col("outcome") == "ok").cast("int")).alias("any_ok"),
        F.count_distinct("round").cast("int").alias("rounds_used"),
        F.max((F.col("outcome") == "download failed").cast("int")).alias("hard"),
    )
    pending = per.where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
    budget = F.when(F.col("hard") == 1, F.lit(BUDGET_DOWNLOAD_FAILED)).otherwise(F.lit(BUDGET_OTHER))
    left = F.greatest(budget - F.col("rounds_used"), F.lit(0))
    return pending.select("country", "ticker", "rounds_used", budget.alias("budget"), left.alias("rounds_left"),
                          (left > 0).alias("retry"))


def symbol_download_status(active: DataFrame, freshness: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every active symbol with its last date, how the last attempt ended and whether to retry.

    Prices name tickers with '.' where symbols may have '_'. Status is 'missing' without
    prices, 'up_to_date' if they end exactly at the cutoff, else 'outdated'.
    """
    prices = freshness.select("country", F.col("ticker").alias("price_ticker"), "last_date", "fresh")
    tried = attempts.groupBy("country", "ticker").agg(
        F.max_by("outcome", F.struct("attempted_at", "attempt_id")).alias("last_outcome"), F.count_distinct("round").cast("int").alias("rounds")
    )
    status = F.when(F.col("last_date").isNull(), "missing").when(F.col("fresh"), "up_to_date").otherwise("outdated")
    return (
        active.select("country", "ticker", F.translate("ticker", "_", ".").alias("price_ticker"))
        .join(prices, ["country", "price_ticker"], "left").join(tried, ["country", "ticker"], "left")
        .join(retry_worklist(attempts).select("country", "ticker", "retry"), ["country", "ticker"], "left")
        .select("country", "ticker", "last_date", status.alias("status"), "last_outcome",
                F.coalesce("rounds", F.lit(0)).alias("rounds_used"), F.coalesce("retry", F.lit(False)).alias("retry"))
    )


def _ticker_rounds(attempts: DataFrame) -> DataFrame:
    """One row per (country, round, ticker) with whether it recovered in that round."""
    return attempts.groupBy("country", "round", "ticker").agg(
        F.max((F.col("outcome") == "ok").cast("int")).alias("ok")
    )


def retry_progress(attempts: DataFrame) -> DataFrame:
    per = _ticker_rounds(attempts).groupBy("country", "round").agg(
        F.count("*").alias("attempted"), F.sum(F.coalesce(F.col("ok"), F.lit(0))).cast("long").alias("recovered")
    )
    return per.select("country", "round", "attempted", "recovered",
                      (F.col("attempted") - F.col("recovered")).alias("still_failing"),
                      (F.col("recovered") == 0).alias("stalled"))


def retry_rounds_until_stall(attempts: DataFrame) -> DataFrame:
    """Per market, the first recorded round that recovered nothing (else the last round), and who remains.

    Rounds are walked upward in the order recorded; the remaining tickers are
    those attempted in the stop round without an 'ok' there, listed in
    code-point order. The list is bounded by the market's symbol count.
    """
    progress = retry_progress(attempts)
    stops = progress.groupBy("country").agg(
        F.coalesce(F.min(F.when(F.col("stalled"), F.col("round"))), F.max("round")).alias("stop_round")
    )
    rounds = _ticker_rounds(attempts)
    at_stop = rounds.join(stops, (rounds["country"] == stops["country"]) & (rounds["round"] == stops["stop_round"]))
    left = at_stop.where(F.coalesce(F.col("ok"), F.lit(0)) == 0).groupBy(rounds["country"]).agg(
        F.count("*").alias("remaining"), F.array_join(F.array_sort(F.collect_list("ticker")), ",").alias("remaining_list")
    )
    out = stops.join(left, "country", "left")
    return out.select("country", F.col("stop_round").cast("int").alias("stop_round"),
                      F.coalesce(F.col("remaining"), F.lit(0)).cast("long").alias("remaining"),
                      F.coalesce(F.col("remaining_list"), F.lit("")).alias("remaining_list"))


def attempt_outcome_summary(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("country", "round", "outcome").agg(
        F.count_distinct("ticker").alias("n_tickers"), F.count("*").alias("n_attempts")
    )


# DuckDB SQL stating each result over the landed tables, used by the tests.

RETRY_WORKLIST_SQL = """
WITH per AS (
  SELECT country, ticker, max(CASE WHEN outcome = 'ok' THEN 1 ELSE 0 END) AS any_ok,
         count(DISTINCT round)::INTEGER AS rounds_used,
         max(CASE WHEN outcome = 'download failed' THEN 1 ELSE 0 END) AS hard
  FROM fetch_attempts GROUP BY country, ticker)
SELECT country, ticker, rounds_used, CASE WHEN hard = 1 THEN 5 ELSE 3 END AS budget,
       greatest(CASE WHEN hard = 1 THEN 5 ELSE 3 END - rounds_used, 0) AS rounds_left,
       greatest(CASE WHEN hard = 1 THEN 5 ELSE 3 END - rounds_used, 0) > 0 AS retry
FROM per WHERE coalesce(any_ok, 0) = 0
"""

RETRY_PROGRESS_SQL = """
WITH t AS (SELECT country, round, ticker, max(CASE WHEN outcome = 'ok' THEN 1 ELSE 0 END) AS ok
           FROM fetch_attempts GROUP BY country, round, ticker)
SELECT country, round, count(*) AS attempted, sum(ok)::BIGINT AS recovered,
       count(*) - sum(ok)::BIGINT AS still_failing, sum(ok) = 0 AS stalled
FROM t GROUP BY country, round
"""

RETRY_ROUNDS_UNTIL_STALL_SQL = f"""
WITH p AS ({RETRY_PROGRESS_SQL}),
s AS (SELECT country, coalesce(min(CASE WHEN stalled THEN round END), max(round)) AS stop_round FROM p GROUP BY country),
t AS (SELECT country, round, ticker, max(CASE WHEN outcome = 'ok' THEN 1 ELSE 0 END) AS ok
      FROM fetch_attempts GROUP BY country, round, ticker),
l AS (SELECT t.country, count(*) AS remaining, string_agg(t.ticker, ',' ORDER BY t.ticker) AS remaining_list
      FROM t JOIN s ON t.country = s.country AND t.round = s.stop_round WHERE t.ok = 0 GROUP BY t.country)
SELECT s.country, s.stop_round::INTEGER AS stop_round, coalesce(l.remaining, 0)::BIGINT AS remaining,
       coalesce(l.remaining_list, '') AS remaining_list
FROM s LEFT JOIN l USING (country)
"""

ATTEMPT_OUTCOME_SUMMARY_SQL = """
SELECT country, round, outcome, count(DISTINCT ticker) AS n_tickers, count(*) AS n_attempts
FROM fetch_attempts GROUP BY country, round, outcome
"""


def _download_status_sql() -> str:
    from pricelake.operators.freshness import TICKER_FRESHNESS_SQL
    from pricelake.operators.symbols import ACTIVE_SYMBOLS_SQL

    return f"""
WITH tried AS (SELECT country, ticker, arg_max(outcome, (attempted_at, attempt_id)) AS last_outcome, count(DISTINCT round)::INTEGER AS rounds
               FROM fetch_attempts GROUP BY country, ticker)
SELECT a.country, a.ticker, f.last_date,
       CASE WHEN f.last_date IS NULL THEN 'missing' WHEN f.last_date = DATE '2026-11-30' THEN 'up_to_date' ELSE 'outdated' END AS status,
       t.last_outcome, coalesce(t.rounds, 0) AS rounds_used, coalesce(w.retry, false) AS retry
FROM ({ACTIVE_SYMBOLS_SQL}) a
LEFT JOIN ({TICKER_FRESHNESS_SQL}) f ON f.country = a.country AND f.ticker = replace(a.ticker, '_', '.')
LEFT JOIN tried t ON t.country = a.country AND t.ticker = a.ticker
LEFT JOIN ({RETRY_WORKLIST_SQL}) w ON w.country = a.country AND w.ticker = a.ticker
"""


SYMBOL_DOWNLOAD_STATUS_SQL = _download_status_sql()
