"""Snapshot QC, freshness and coverage jobs.

The new snapshot runs to the cutoff 2026-11-30 (as of 2026-12-15), the old one
to 2026-09-30, so a ticker is flagged at two differences.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir, cutoff_for, report_month_label, warehouse_dir
from pricelake.operators import freshness, load, quality, resample
from pricelake.plans.payloads import ingested_month_ends
from pricelake.plans.prices import AS_OF, stock_data
from pricelake.sources.landed import read_landed
from pricelake.sources.storage import publish, publish_together

OLD_AS_OF = dt.date(2026, 10, 15)
CUTOFF = cutoff_for(AS_OF)
OLD_CUTOFF = cutoff_for(OLD_AS_OF)
FLAG_THRESHOLD = quality.months_between_cutoffs(OLD_CUTOFF, CUTOFF)


def compared_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both snapshots compared, one row per ticker, from one reading of the landed lines."""
    return quality.compare_snapshots(load.parse_bars(read_landed(spark, source_dir, "price_bars")), CUTOFF)


def ticker_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.snapshot_qc_report(compared_snapshots(spark, source_dir), FLAG_THRESHOLD)


def snapshot_qc_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare snapshots, flag tickers, and publish the QC reports for the report month.

    Writes the per-market summary, the difference rows of flagged tickers and
    the QC failure ledger, each labelled with the report month (2026.11). The
    comparison feeds all of them, so it is checkpointed in the shared folder.
    """
    checkpoint_dir(spark)
    compared = compared_snapshots(spark, source_dir).checkpoint()
    tickers = quality.snapshot_qc_report(compared, FLAG_THRESHOLD)
    root = warehouse_dir(spark)
    label = F.lit(report_month_label(AS_OF)).alias("report_month")
    month = ("report_month",)
    report, _, _, _ = publish_together(root, [
        (tickers.select("*", label), "qc_ticker_report", month),
        (quality.qc_summary(tickers).select("*", label), "qc_summary", month),
        (quality.flagged_diff_rows(compared, FLAG_THRESHOLD).select("*", label), "qc_flagged_diff", month),
        (quality.qc_failure_ledger(tickers).select("*", label), "qc_failure_ledger", month),
    ])
    return report.drop("report_month")


def qc_redownload_recheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace flagged tickers by the fallback feed's month ends and judge them again.

    Publishes the corrected new snapshot and the failure ledger of tickers that stay flagged.
    """
    checkpoint_dir(spark)
    flagged = ticker_report(spark, source_dir).where("flagged").select("country", "ticker", "n_diff").checkpoint()
    download = ingested_month_ends(spark, source_dir).checkpoint()
    corrected = quality.replace_flagged(snapshot_month_ends(spark, source_dir), flagged, download).checkpoint()
    report = quality.recheck(flagged, corrected, download, CUTOFF, FLAG_THRESHOLD).checkpoint()
    label = F.lit(report_month_label(AS_OF)).alias("report_month")
    still = report.select("country", "ticker", F.col("still_flagged").alias("flagged"))
    _, _, out = publish_together(warehouse_dir(spark), [
        (corrected.where("snapshot = 'new'").drop("snapshot"), "corrected_month_ends", ("country",)),
        (quality.qc_failure_ledger(still).select("*", label), "qc_recheck_ledger", ("report_month",)),
        (report.select("*", label), "qc_recheck", ("report_month",)),
    ])
    return out.drop("report_month")


def snapshot_month_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.snapshot_month_ends(load.valid_bars(read_landed(spark, source_dir, "price_bars")))


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.snapshot_diff(compared_snapshots(spark, source_dir))


def changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.changed_rows(load.parse_bars(read_landed(spark, source_dir, "price_bars")))


def flagged_diff_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.flagged_diff_rows(compared_snapshots(spark, source_dir), FLAG_THRESHOLD)


def qc_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.qc_summary(ticker_report(spark, source_dir))


def qc_failure_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.qc_failure_ledger(ticker_report(spark, source_dir))


def ticker_diff_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ticker_diff_report(compared_snapshots(spark, source_dir))


def restatement_rate_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.restatement_rate_by_market(compared_snapshots(spark, source_dir))


def ticker_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = load.valid_bars(read_landed(spark, source_dir, "price_bars"))
    return freshness.ticker_freshness(parsed.where(F.col("snapshot") == "new"), CUTOFF)


def coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-market coverage, published with per-ticker freshness under the report month.

    Both come from one row per downloaded ticker, checkpointed in the shared folder.
    """
    checkpoint_dir(spark)
    parsed = load.parse_bars(read_landed(spark, source_dir, "price_bars"))
    tickers = freshness.downloaded_tickers(parsed.where(F.col("snapshot") == "new"), CUTOFF).checkpoint()
    report = freshness.coverage_report(read_landed(spark, source_dir, "symbol_master"), tickers)
    root = warehouse_dir(spark)
    label = F.lit(report_month_label(AS_OF)).alias("report_month")
    _, out = publish_together(root, [
        (tickers.where("last_date IS NOT NULL").select("*", label), "ticker_freshness", ("report_month",)),
        (report.select("*", label), "coverage_report", ("report_month",)),
    ])
    return out.drop("report_month")


def drop_stale_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    return freshness.drop_stale_tickers(stock_data(spark, source_dir), CUTOFF)


def month_end_last_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return resample.month_end_last_valid(stock_data(spark, source_dir))


def month_end_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    return resample.month_end_asof(stock_data(spark, source_dir))


def clip_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return resample.clip_history(stock_data(spark, source_dir), AS_OF)


def require_min_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return resample.require_min_history(stock_data(spark, source_dir))


def monthly_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return resample.monthly_gaps(stock_data(spark, source_dir))


def monthly_coverage_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return resample.monthly_coverage_history(resample.month_end_last_valid(stock_data(spark, source_dir)))
