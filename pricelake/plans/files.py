"""Raw price-file jobs: keys, loading, manifest, load counts and CSV tree export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.config import warehouse_dir
from pricelake.operators import files
from pricelake.plans.prices import stock_data
from pricelake.sources.landed import read_landed
from pricelake.sources.price_files import write_csv_tree
from pricelake.sources.storage import publish, publish_together


def file_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.file_keys(read_landed(spark, source_dir, "price_files"))


def load_price_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bars of every landed CSV file; the manifest is published beside them.

    Writing the manifest first records a status for every file, loaded or not,
    in the same run that loads the bars.
    """
    landed = read_landed(spark, source_dir, "price_files")
    root = warehouse_dir(spark)
    _, bars = publish_together(root, [
        (files.price_file_manifest(landed), "price_file_manifest", ()),
        (files.load_price_files(landed), "price_file_bars", ("country",)),
    ])
    return bars


def price_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.price_file_manifest(read_landed(spark, source_dir, "price_files"))


def price_load_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.price_load_stats(price_file_manifest(spark, source_dir))


def write_price_csv(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the keyed price table as ``<root>/<market>/<ticker>.csv`` files.

    ``root`` defaults to ``price_csv`` under the warehouse. The write runs once,
    when the per-file summary is published; the summary is returned.
    """
    root = root or f"{warehouse_dir(spark)}/price_csv"
    summary = write_csv_tree(stock_data(spark, source_dir), root)
    return publish(summary, warehouse_dir(spark), "price_csv_files")
