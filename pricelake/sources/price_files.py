"""Raw price files: reading a file tree as rows, and writing CSV snapshot trees.

A tree is read with Spark's ``binaryFile`` source, one row per file with its
bytes, so the same parser serves landed file tables and trees on storage.
Writing a tree puts each ticker's file at ``<root>/<market>/<ticker>.csv``;
Spark's own CSV writer cannot name files, so each ticker's group is written by
the task that holds it, through pyarrow's file systems (local, HDFS, S3, GCS).
Every file is written to a temporary name and then moved into place, so a
retried task replaces its file whole and readers never see half a file.
"""

from __future__ import annotations

import urllib.parse
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_HEADER = ("Date", "Open", "High", "Low", "Close", "Adj Close", "Volume")
_CSV_SOURCE_COLUMNS = ("date", "open", "high", "low", "close", "adj_close", "volume")

WRITTEN_SCHEMA = "country STRING, ticker STRING, n_rows BIGINT, first_date DATE, last_date DATE"


def read_file_tree(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every file under ``root`` as (file_id, path, content, modified_at).

    ``file_id`` is a hash of the path, stable across reads of the same tree.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        "content",
        F.col("modificationTime").alias("modified_at"),
    )


def _file_name(ticker: str) -> str:
    """File name of a ticker; characters unsafe in a path are percent-escaped."""
    return urllib.parse.quote(ticker, safe="") + ".csv"


def _csv_text(rows: pd.DataFrame) -> str:
    table = rows.loc[:, list(_CSV_SOURCE_COLUMNS)].copy()
    table["date"] = pd.to_datetime(table["date"]).dt.strftime("%Y-%m-%d")
    table["volume"] = table["volume"].astype("Int64")
    table.columns = list(CSV_HEADER)
    return table.to_csv(index=False, lineterminator="\n", na_rep="")


def _writer(root: str):
    def write_group(rows: pd.DataFrame) -> pd.DataFrame:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        rows = rows.sort_values("date", kind="stable")
        country, ticker = rows["country"].iloc[0], rows["ticker"].iloc[0]
        folder = f"{base.rstrip('/')}/{country}"
        filesystem.create_dir(folder, recursive=True)
        final = f"{folder}/{_file_name(ticker)}"
        staging = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(staging) as out:
            out.write(_csv_text(rows).encode("utf-8"))
        filesystem.move(staging, final)
        dates = pd.to_datetime(rows["date"])
        return pd.DataFrame(
            {
                "country": [country],
                "ticker": [ticker],
                "n_rows": [len(rows)],
                "first_date": [dates.min().date()],
                "last_date": [dates.max().date()],
            }
        )

    return write_group


def qualified(spark: SparkSession, root: str) -> str:
    """``root`` as a URI; a path without a scheme lies on the cluster's own file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


def write_csv_tree(bars: DataFrame, root: str) -> DataFrame:
    """Write one CSV file per (country, ticker) of ``bars`` under ``root``.

    Lazy: files are written when the returned summary is computed. A ticker's
    group holds one row per trading day of its history, so it is bounded by
    the calendar, not by the table size. Files of tickers not in ``bars`` are
    not touched.
    """
    return bars.groupBy("country", "ticker").applyInPandas(_writer(qualified(bars.sparkSession, root)), WRITTEN_SCHEMA)


def read_price_tree(spark: SparkSession, root: str, markets: tuple[str, ...] | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Typed bars of a snapshot tree ``<root>/<market>/<ticker>.csv``, with its file manifest.

    Returns (bars, manifest). Only the named market folders are read when
    ``markets`` is given; a market without a folder simply contributes nothing.
    """
    from pricelake.functions.paths import path_segment
    from pricelake.operators import files as file_ops

    found = read_file_tree(spark, root)
    if markets is not None:
        found = found.where(path_segment("path", 2).isin(list(markets)))
    return file_ops.load_price_files(found), file_ops.price_file_manifest(found)
