"""Ledger parsing on hand-built texts, and the written ledger read back."""

from __future__ import annotations
from tests.conftest import data_dir

# A made-up ledger with every line form: a header with the count label on it,
# CRLF endings, blank and indented lines, a line before any market, repeats,
# every reason, and a count that disagrees with the lines listed.
TEXT = (
    "stray line before any market\r\n"
    "Shanghai_Shenzhen下载失败数量: 2\r\n"
    "600002.SS is blank.\r\n"
    "   \r\n"
    "600002.SS is blank.\r\n"
    "000003.SZ retry over 3 time.\r\n"
    "\n"
    "Snp500_Ru1000\n"
    "失败下载数量: x\n"
    "  BAAA download failed.  \n"
    "EAAA is not comparable.\n"
    "HAAA data odd.\n"
    "QZXV\n"
    "TSX\n"
    "下载失败数量: 0"
)


def test_logged_failures_replace_their_own_ledger_only(spark, scratch):
    import os
    import shutil

    from pricelake.config import warehouse_dir
    from pricelake.plans.ledgers import append_failure_history
    from tests.conftest import data_dir

    source = os.path.join(scratch, "two-ledger-runs")
    os.makedirs(source)
    for name in ("failure_history", "symbol_master"):
        shutil.copy(f"{data_dir('odd')}/{name}.parquet", source)
    both = spark.read.parquet(f"{data_dir('odd')}/failure_ledgers.parquet").cache()
    files = lambda ledger: {os.path.join(d, f) for d, _, names in os.walk(f"{warehouse_dir(spark)}/logged_failures") if f"ledger_id={ledger}" in d for f in names}

    def run(ledger: int) -> list[str]:
        both.where(f"ledger_id = {ledger}").write.mode("overwrite").parquet(f"{source}/failure_ledgers.parquet")
        return sorted(map(str, append_failure_history(spark, source).collect()))

    known = files(1)
    run(1)
    first = files(1) - known
    rows = run(2)
    assert first and first <= files(1)
    assert run(2) == rows and first <= files(1)
    assert rows == sorted(map(str, append_failure_history(spark, data_dir("odd")).collect()))
