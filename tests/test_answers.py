"""Answer cleaning, question tags and the guard that runs only queries."""

from __future__ import annotations

import pytest


def test_symbol_sheets_unite_layouts(spark):
    from pricelake.operators import symbols

    # Made-up sheets with their own column names.
    a = spark.createDataFrame([("600000.SS", "yes", "浦发银行", "银行")], "`代码` STRING, `使用` STRING, `名称` STRING, `行业` STRING")
    b = spark.createDataFrame([("AAPL", "yes", "Apple"), ("MSFT", "no", "Microsoft")],
                              "ticker STRING, currently_use STRING, attr1 STRING")
    united = symbols.union_symbol_sheets(
        {"Snp500_Ru1000": b, "Shanghai_Shenzhen": a},
        {"Shanghai_Shenzhen": {"ticker": "代码", "currently_use": "使用", "attr1": "名称", "attr2": "行业"}},
    )
    rows = [tuple(r)[1:] for r in united.orderBy("row_no").collect()]
    assert rows == [("Shanghai_Shenzhen", "600000.SS", "yes", "浦发银行", "银行", 1),
                    ("Snp500_Ru1000", "AAPL", "yes", "Apple", None, 2),
                    ("Snp500_Ru1000", "MSFT", "no", "Microsoft", None, 2)]
