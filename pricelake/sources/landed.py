"""Landed input tables, one Parquet dataset per name under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "price_bars",
    "price_files",
    "symbol_master",
    "quote_payloads",
    "fetch_attempts",
    "failure_ledgers",
    "failure_history",
    "rule_docs",
    "questions",
    "model_answers",
    "recorded_answers",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def table_state(spark: SparkSession, source_dir: str, name: str) -> str:
    """Place, size, number of files and time of change of a landed table, as text; it differs once files came or went."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(path)
    return " ".join(str(x) for x in (fs.makeQualified(path), summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_landed(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream: new files become new rows.

    The schema is taken from the files already there, so the stream does not
    infer it again on every restart. A table landed as a single file is
    streamed from its folder, filtered to that file name.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)
