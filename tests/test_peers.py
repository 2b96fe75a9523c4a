"""Correlated tickers in several blocks against a direct computation of every pair."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from pricelake.operators.peers import correlated_tickers


def _changes() -> dict[str, dict[dt.date, float | None]]:
    """Made-up monthly changes with copies, a mirror image, constant stretches, gaps and a huge outlier."""
    rng = random.Random(5)
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(40)]
    tickers = {f"T{n:02d}": {m: rng.gauss(0, 3) for m in months if rng.random() < 0.9} for n in range(14)}
    tickers["COPY1"] = tickers["COPY2"] = tickers["T00"]
    tickers["MIRROR"] = {m: -v for m, v in tickers["T00"].items()}
    tickers["FLAT"] = dict.fromkeys(months, 0.1)
    tickers["FLAT_BUT_ONE"] = {**tickers["FLAT"], months[3]: 9.0}
    tickers["LATE"] = {m: rng.gauss(0, 3) for m in months[4:]}
    tickers["OUTLIER"] = {**tickers["T01"], months[0]: 1e7}
    tickers["SHORT"] = {m: rng.gauss(0, 3) for m in months[:23]}
    tickers["BLANK"] = dict.fromkeys(months)
    return tickers


def test_blocks_equal_all_pairs(spark):
    tickers = _changes()
    want = {}
    for name, own in tickers.items():
        pairs = []
        for peer, other in tickers.items():
            common = [(own[m], other[m]) for m in own if other.get(m) is not None and own[m] is not None]
            a, b = np.array(common).T if common else (np.zeros(0), np.zeros(0))
            if name != peer and len(common) >= 24 and np.ptp(a) > 0 and np.ptp(b) > 0:
                pairs.append((-round(float(np.corrcoef(a, b)[0, 1]), 9), peer, len(common)))
        want |= {(name, rank): pair for rank, pair in enumerate(sorted(pairs)[:10], 1)}
    rows = [(name, month, value) for name, own in tickers.items() for month, value in own.items()]
    monthly = spark.createDataFrame(rows, "ticker STRING, month_start_date DATE, monthly_change_pct DOUBLE")
    for block in (4, 1024):
        found = correlated_tickers(monthly, block=block).collect()
        assert {(r.ticker, r.rank): (-round(r.correlation, 9), r.peer, r.n_months) for r in found} == want
        shown = {(r.ticker, r.peer): (r.correlation, r.n_months) for r in found}
        assert all(shown.get((peer, name), value) == value for (name, peer), value in shown.items())
    assert correlated_tickers(monthly.limit(0)).isEmpty()
