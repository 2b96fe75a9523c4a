"""Raw price files against a plain-Python reading of the same bytes, and the CSV tree round trip."""

from __future__ import annotations

import datetime as dt
import os
import urllib.parse

from pyspark.sql import functions as F

from pricelake.operators import files, load
from pricelake.plans import prices
from pricelake.sources.price_files import read_file_tree, write_csv_tree
from tests.conftest import data_dir


def _decode(content: bytes):
    for enc, name in (("utf-8", "utf-8"), ("gbk", "gbk")):
        try:
            return content.decode(enc), name
        except UnicodeDecodeError:
            pass
    return None, None


def _num(text, kind):
    if text is None or text == "":
        return None
    try:
        v = float(text)
    except ValueError:
        return None
    if v != v:
        return None
    return int(v) if kind == "int" else v


def brute_force(rows):
    """Bars and manifest rows of landed files, read one by one in Python."""
    bars, manifest = [], []
    for r in rows:
        path = urllib.parse.unquote(r["path"].replace("+", "%2B"))
        tree, country, name = path.split("/")[-3:]
        ticker = name.rsplit(".", 1)[0].replace("_", ".") if "." in name else name.replace("_", ".")
        if not r["path"].lower().endswith(".csv"):
            manifest.append((r["file_id"], r["path"], country, "not_csv", None, 0))
            continue
        text, enc = _decode(bytes(r["content"]))
        if text is None:
            manifest.append((r["file_id"], r["path"], country, "undecodable", None, 0))
            continue
        text = text.removeprefix("﻿").replace("\r", "")
        lines = text.split("\n")
        header = lines[0].split(",")
        pos = {h: i for i, h in reversed(list(enumerate(header)))}
        date_i = pos.get("Date", pos.get("日期"))
        if date_i is None or "Close" not in pos:
            manifest.append((r["file_id"], r["path"], country, "corrupt", enc, 0))
            continue
        n = 0
        for line_no, line in enumerate(lines[1:], start=1):
            f = line.split(",")

            def get(h, i=None):
                i = pos.get(h) if i is None else i
                return f[i] if i is not None and i < len(f) else None

            d = (get(None, date_i) or "")[:10]
            try:
                day = dt.date.fromisoformat(d) if len(d) == 10 and d[4] == "-" and d[7] == "-" else None
            except ValueError:
                day = None
            if day is None:
                continue
            n += 1
            bars.append((r["file_id"], line_no, tree, country, ticker, day,
                         *[_num(get(h), "float") for h in ("Open", "High", "Low", "Close", "Adj Close")],
                         _num(get("Volume"), "int")))
        status = "loaded" if n else "header_only"
        manifest.append((r["file_id"], r["path"], country, status, enc, n if n else 0))
    return bars, manifest


def test_files_match_plain_python(spark):
    for scale in ("sf0.01", "odd"):
        landed = spark.read.parquet(f"{data_dir(scale)}/price_files.parquet")
        want_bars, want_manifest = brute_force(landed.collect())
        got_bars = [tuple(r) for r in files.load_price_files(landed).collect()]
        got_manifest = [tuple(r) for r in files.price_file_manifest(landed).collect()]
        assert sorted(got_bars, key=str) == sorted(want_bars, key=str)
        assert sorted(got_manifest, key=str) == sorted(want_manifest, key=str)


def test_load_stats_total_row(spark):
    landed = spark.read.parquet(f"{data_dir('sf0.01')}/price_files.parquet")
    stats = {r.country: (r.n_files, r.n_rows) for r in files.price_load_stats(files.price_file_manifest(landed)).collect()}
    total = stats.pop(None)
    assert total == (sum(v[0] for v in stats.values()), sum(v[1] for v in stats.values()))


def test_csv_tree_round_trip(spark, scratch):
    source = data_dir("sf0.01")
    bars = prices.stock_data(spark, source)
    root = os.path.join(scratch, "csv_tree", "snapshot")
    written = write_csv_tree(bars, root).collect()
    assert sum(r.n_rows for r in written) == bars.count()
    back = files.load_price_files(read_file_tree(spark, root, "*.csv"))
    got = back.select(*load.STOCK_DATA_COLUMNS)
    assert got.exceptAll(bars).count() == 0 and bars.exceptAll(got).count() == 0
    # Rewriting one ticker leaves the other files as they were.
    before = {p: os.path.getmtime(p) for p in (os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs)}
    one = bars.where(F.col("ticker") == bars.first().ticker)
    write_csv_tree(one, root).collect()
    after = {p: os.path.getmtime(p) for p in before}
    changed = [p for p in before if before[p] != after[p]]
    assert len(changed) <= 1


def test_tree_reader_limits_markets(spark, scratch):
    bars = prices.stock_data(spark, data_dir("sf0.01"))
    root = os.path.join(scratch, "csv_tree_markets")
    write_csv_tree(bars, root).collect()
    from pricelake.sources.price_files import read_price_tree

    got, manifest = read_price_tree(spark, root, markets=("TSX", "NoSuchMarket"))
    assert {r.country for r in got.select("country").distinct().collect()} == {"TSX"}
    assert got.count() == bars.where(F.col("country") == "TSX").count()
    assert {r.status for r in manifest.collect()} == {"loaded"}
