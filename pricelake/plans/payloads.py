"""Fallback-feed jobs: label responses, decode bars, ingest month ends, choose the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir, warehouse_dir
from pricelake.operators import load, payloads
from pricelake.sources.landed import read_landed
from pricelake.sources.price_files import write_csv_tree
from pricelake.sources.storage import publish, publish_together


def classify_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every response; the labels are published by status, with the body of each rejected one."""
    landed = read_landed(spark, source_dir, "quote_payloads")
    table = publish(payloads.quarantine(landed), warehouse_dir(spark), "payload_quarantine", ("status",))
    return table.select("payload_id", "ticker", "country", "status")


def decode_quote_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.decode_quote_payloads(read_landed(spark, source_dir, "quote_payloads"))


def ingested_month_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = payloads.parsed_payloads(read_landed(spark, source_dir, "quote_payloads"))
    return payloads.quote_payload_ingest(parsed)


def quote_payload_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the fallback feed and publish everything the run decided.

    Each body is parsed once, into a checkpoint in the shared checkpoint
    folder, and the four outputs are read from it: every payload's status (the
    quarantine of unusable responses), the tickers with no usable payload as
    download failures, the month-end rows (returned), and one month-end CSV
    file per market and ticker. The first three are written concurrently.
    """
    root = warehouse_dir(spark)
    checkpoint_dir(spark)
    parsed = payloads.parsed_payloads(read_landed(spark, source_dir, "quote_payloads")).checkpoint()
    failures = payloads.tickers_without_ok_payload(parsed).withColumn("reason", F.lit("download failed"))
    _, _, month_ends = publish_together(root, [
        (parsed.select("payload_id", "ticker", "country", "status"), "payload_status", ()),
        (failures, "payload_download_failures", ()),
        (payloads.quote_payload_ingest(parsed), "payload_month_ends", ("country",)),
    ])
    publish(write_csv_tree(month_ends, f"{root}/payload_csv"), root, "payload_csv_files")
    return month_ends


def prefer_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary (new-snapshot landed bars) per ticker when usable, else the fallback feed's month ends."""
    raw = read_landed(spark, source_dir, "price_bars")
    primary = load.stock_data_from_parsed(load.valid_bars(raw).where(F.col("snapshot") == "new"))
    return payloads.prefer_source(primary, ingested_month_ends(spark, source_dir)).select(*payloads.PREFER_COLUMNS)
