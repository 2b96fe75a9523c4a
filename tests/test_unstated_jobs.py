"""Jobs without a SQL statement: approximations against exact values, prompts, descriptions, answers."""

from __future__ import annotations

import math
import os
import shutil

from pyspark.sql import functions as F
from pricelake.plans import prices
from tests.conftest import data_dir


def test_quantiles_within_rank_error(spark):
    source = data_dir("sf0.1")
    monthly = prices.monthly_change(spark, source).where(F.col("monthly_change_pct").isNotNull())
    values = {}
    for r in monthly.select("country", "month_start_date", "monthly_change_pct").collect():
        values.setdefault((r.country, r.month_start_date), []).append(r.monthly_change_pct)
    approx = prices.approx_return_quantiles(spark, source).collect()
    assert len(approx) == len(values)
    for r in approx:
        xs = sorted(values[(r.country, r.month_start_date)])
        assert r.n == len(xs)
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            # percentile_approx returns a member whose rank is within n/accuracy of p*n.
            rank = xs.index(got) + 1
            assert abs(rank - math.ceil(p * len(xs))) <= max(1, len(xs) // 10_000 + 1)


def test_distinct_within_error(spark):
    source = data_dir("sf0.1")
    exact = {(r.country, r.year): r.n for r in prices.stock_data(spark, source).groupBy(
        "country", F.year("date").alias("year")).agg(F.count_distinct("ticker").alias("n")).collect()}
    got = {(r.country, r.year): r.n_tickers for r in prices.approx_distinct_tickers(spark, source).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n)
