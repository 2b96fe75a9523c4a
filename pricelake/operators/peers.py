"""Which tickers move alike: Pearson's correlation of monthly changes over common months.

Every pair of tickers competes, but pairs never become rows. Tickers are dealt into blocks of
bounded size; two blocks meet in one task, where matrix products estimate all correlations at
once and only the closest peers of each ticker are computed exactly and leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.operators.load import STOCK_DATA_SQL
from pricelake.operators.monthly import MONTHLY_CHANGE_FROM_STOCK_DATA_SQL

BLOCK = 1024
# Estimates are off by far less than this, unless nearly all of a ticker's variance lies outside the common months.
MARGIN = 1e-7
LEAST_SHARE = 1e-6


def _estimate(left: np.ndarray, right: np.ndarray, least_months: int) -> np.ndarray:
    """Correlation of each row of ``left`` with each of ``right``; NaN marks months without a change.

    Pairs with too few common months get -inf, pairs that only an exact computation can judge +inf.
    """
    a_has, b_has = (~np.isnan(m) for m in (left, right))
    a, b = (np.where(has, (m - np.nanmean(m, axis=1, keepdims=True)) / np.nanstd(m, axis=1, keepdims=True), 0.0) for m, has in ((left, a_has), (right, b_has)))
    a_has, b_has = a_has.astype(float), b_has.astype(float)
    n, a_sum, b_sum = a_has @ b_has.T, a @ b_has.T, a_has @ b.T
    a_squares, b_squares = a**2 @ b_has.T, a_has @ (b**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        a_spread, b_spread = a_squares - a_sum**2 / n, b_squares - b_sum**2 / n
        estimate = (a @ b.T - a_sum * b_sum / n) / np.sqrt(a_spread * b_spread)
    unsure = (a_spread <= LEAST_SHARE * a_squares) | (b_spread <= LEAST_SHARE * b_squares) | ~np.isfinite(estimate)
    return np.where(n < least_months, -np.inf, np.where(unsure, np.inf, estimate))


def _exact(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of ``one`` with each row of ``others``, NaN if either side is constant, and the common months."""
    both = ~np.isnan(one) & ~np.isnan(others)
    n = both.sum(axis=1)
    off, constant = [], np.zeros(len(others), np.bool_)
    for side in (np.broadcast_to(one, others.shape), others):
        constant |= np.where(both, side, -np.inf).max(axis=1) == np.where(both, side, np.inf).min(axis=1)
        mean = np.where(both, side, 0.0).sum(axis=1) / n
        off.append(np.where(both, side - mean[:, None], 0.0))
    spread = np.sqrt((off[0] ** 2).sum(axis=1) * (off[1] ** 2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(constant, np.nan, (off[0] * off[1]).sum(axis=1) / spread), n


def _closest(n_peers: int, least_months: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["block", "ticker"], ignore_index=True)
        first = min(months.min() for months in cell["months"])
        changes = np.full((len(cell), max(months.max() for months in cell["months"]) - first + 1), np.nan)
        for row, (months, values) in enumerate(zip(cell["months"], cell["changes"])):
            changes[row, months - first] = values
        names, split = cell["ticker"].to_numpy(), int((cell["block"] == cell["low"]).sum())
        whole = np.arange(len(cell))
        if cell["low"][0] == cell["high"][0]:
            estimate = _estimate(changes, changes, least_months)
            np.fill_diagonal(estimate, -np.inf)
            sides = [(whole, whole, estimate)]
        else:
            estimate = _estimate(changes[:split], changes[split:], least_months)
            sides = [(whole[:split], whole[split:], estimate), (whole[split:], whole[:split], estimate.T)]
        found = []
        for own, others, estimates in sides:
            for row, guess in zip(own, estimates):
                sure = guess[np.isfinite(guess)]
                least = np.partition(sure, -n_peers)[-n_peers] - MARGIN if len(sure) > n_peers else -2.0
                near = others[guess >= least]
                value, n = _exact(changes[row], changes[near])
                best = np.lexsort((near, -np.round(value, 9)))[:n_peers]
                found += [(names[row], names[near[i]], value[i], n[i]) for i in best if not np.isnan(value[i])]
        return pd.DataFrame(found, columns=["ticker", "peer", "correlation", "n_months"])

    return compare


def correlated_tickers(monthly: DataFrame, n_peers: int = 10, least_months: int = 24, block: int = BLOCK) -> DataFrame:
    """The ``n_peers`` tickers whose monthly changes correlate most with each ticker's, best first.

    Two tickers are compared over the months in which both have a finite change; with fewer than
    ``least_months`` of these, or if either did not vary in them, they are no peers. Correlations
    equal to nine decimals rank by the peer's name.
    """
    checkpoint_dir(monthly.sparkSession)
    month = F.year("month_start_date") * 12 + F.month("month_start_date")
    change = F.col("monthly_change_pct")
    histories = (
        monthly.where(F.col("ticker").isNotNull() & (F.abs(change) < float("inf")))
        .groupBy("ticker").agg(F.collect_list(F.struct(month.alias("month"), change.alias("change"))).alias("h"), F.min(change).alias("least"), F.max(change).alias("most"))
        .where((F.size("h") >= least_months) & (F.col("least") < F.col("most")))
        .select("ticker", F.col("h.month").alias("months"), F.col("h.change").alias("changes")).checkpoint()
    )
    n_blocks = max(1, math.ceil(histories.count() / block))
    dealt = histories.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    cells = met.select("ticker", "months", "changes", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    close = cells.groupBy("low", "high").applyInPandas(_closest(n_peers, least_months), "ticker STRING, peer STRING, correlation DOUBLE, n_months BIGINT")
    best = Window.partitionBy("ticker").orderBy(F.round("correlation", 9).desc(), "peer")
    return close.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_peers).select("ticker", "rank", "peer", "correlation", "n_months")


# DuckDB SQL stating the result over the landed tables, used by the tests.

CORRELATED_TICKERS_SQL = f"""
WITH stock_data AS ({STOCK_DATA_SQL}),
changes AS (SELECT ticker, month_start_date AS month, monthly_change_pct AS pct
            FROM ({MONTHLY_CHANGE_FROM_STOCK_DATA_SQL}) WHERE monthly_change_pct IS NOT NULL),
pairs AS (SELECT a.ticker, b.ticker AS peer, corr(a.pct, b.pct) AS correlation, count(*) AS n_months
          FROM changes a JOIN changes b ON a.month = b.month AND a.ticker != b.ticker
          GROUP BY a.ticker, b.ticker
          HAVING count(*) >= 24 AND min(a.pct) < max(a.pct) AND min(b.pct) < max(b.pct))
SELECT ticker, (row_number() OVER best)::INTEGER AS rank, peer, correlation, n_months FROM pairs
WINDOW best AS (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)
QUALIFY row_number() OVER best <= 10
"""
