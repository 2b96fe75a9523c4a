"""Running model answers, choosing prices and naming CSV trees. The answers are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pricelake.operators.monthly import peak_row, select_prices
from pricelake.sources.price_files import qualified


def test_peak_of_any_column(spark):
    months = spark.sql("SELECT * FROM VALUES ('A', date'2020-01-01', 5D, 1D), ('B', date'2020-02-01', 9D, NULL) "
                       "AS t(ticker, month_start_date, monthly_close, monthly_change_pct)")
    assert [r.ticker for r in peak_row(months).collect()] == ["A"]
    assert [r.monthly_close for r in peak_row(months, "monthly_close").collect()] == [9.0]


def test_prices_by_month_of_every_year_and_by_no_ticker(spark):
    bars = spark.createDataFrame([("A", "TSX", dt.date(2020, 5, 1)), ("A", "TSX", dt.date(2021, 5, 1)), ("A", "TSX", dt.date(2021, 6, 1))], "ticker string, country string, date date")
    assert select_prices(bars, month=5).count() == 2
    assert select_prices(bars, tickers=[]).count() == 0


def test_csv_roots_become_uris(spark):
    for root in ("/tmp/tree", "file:/tmp/tree", "file:///tmp/tree"):
        assert qualified(spark, root) == "file:///tmp/tree"
