"""Properties over generated bars: partitioning does not matter, reloading changes nothing,
a snapshot compared with itself shows no differences, month-end as-of fills every month."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.operators import load, monthly, quality, resample

SCHEMA = ("bar_id BIGINT, load_id BIGINT, snapshot STRING, country STRING, ticker STRING, line_no INT, "
          "date_text STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT, "
          "landed_at TIMESTAMP")

# Made-up landed lines: few tickers and days so that keys repeat across loads.
line = st.tuples(
    st.integers(1, 4),                                   # load_id
    st.sampled_from(["old", "new"]),
    st.sampled_from(["Shanghai_Shenzhen", "Snp500_Ru1000", "TSX"]),
    st.sampled_from(["AAA", " BBB ", "C_C", "DDD"]),
    st.integers(0, 80),                                  # day offset
    st.one_of(st.none(), st.floats(1, 100, allow_nan=False)),
    st.sampled_from(["", "x"]),                          # a suffix after the date, or none
)


def _frame(spark, lines):
    rows = []
    for i, (load_id, snap, country, ticker, day, close, tail) in enumerate(lines):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        text = d.isoformat() + (" 00:00:00" if tail else "")
        rows.append((i, load_id, snap, country, ticker, i, text, close, close, close, close, close, 10,
                     dt.datetime(2026, 1, load_id)))
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_partitioning_and_reload_do_not_change_results(spark, lines):
    raw = _frame(spark, lines)
    one = load.load_stock_data(raw.coalesce(1))
    many = load.load_stock_data(raw.repartition(7))
    assert _rows(one) == _rows(many)
    again = load.load_stock_data(raw.unionByName(raw))
    assert _rows(again) == _rows(one)
    assert _rows(monthly.build_monthly_change(one)) == _rows(monthly.build_monthly_change(many))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_snapshot_against_itself_has_no_differences(spark, lines):
    raw = _frame(spark, lines).where(F.col("snapshot") == "new")
    both = raw.unionByName(raw.withColumn("snapshot", F.lit("old")))
    diff = quality.snapshot_diff(quality.compare_snapshots(load.parse_bars(both), dt.date(2030, 1, 1)))
    assert diff.count() == 0
    assert quality.changed_rows(load.parse_bars(both)).count() == 0
    assert quality.ticker_presence(both).where("presence != 'common'").isEmpty()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_month_end_asof_leaves_no_gaps(spark, lines):
    bars = load.load_stock_data(_frame(spark, lines))
    filled = resample.month_end_asof(bars)
    spans = bars.groupBy("ticker").agg(F.min("date").alias("lo"), F.max("date").alias("hi")).collect()
    got = filled.groupBy("ticker").agg(F.count("*").alias("n")).collect()
    n = {r.ticker: r.n for r in got}
    for s in spans:
        months = (s.hi.year - s.lo.year) * 12 + s.hi.month - s.lo.month + 1
        assert n.get(s.ticker, 0) in (months, months - 1)
