"""Published tables: each write is a new version, made visible by a commit record.

A version is written to its own folder. Only after Spark's job commit has moved
every file into place is a small JSON commit record written under
``_commits``, first to a hidden temporary name and then renamed into place.
Readers take the newest committed version, so they never see a half-written
table, a rerun simply commits an identical new version, and a job stopped
half-way leaves an uncommitted folder that no reader looks at.

Commit records are written and listed through the Hadoop file system of the
table's path (local, HDFS, object stores), so a publish costs one Spark job:
the data write.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _commit(spark: SparkSession, root: str, name: str, version: str, data_path: str, file_format: str,
            schema: StructType, source: str | None = None) -> None:
    """Write the commit record of ``version``: hidden temporary file, then rename.

    It keeps the schema, so that partition values are read back with the type they had, and
    the state of the ``source`` that the table was made from.
    """
    record = json.dumps({
        "version": version,
        "path": data_path,
        "format": file_format,
        "schema": schema.json(),
        "source": source,
        "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
    })
    commits = f"{table_root(root, name)}/_commits"
    fs, final = _fs(spark, f"{commits}/{version}.json")
    jvm = spark.sparkContext._jvm
    staging = jvm.org.apache.hadoop.fs.Path(f"{commits}/.{version}.json.tmp")
    out = fs.create(staging, True)
    try:
        out.write(bytearray(record.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(staging, final):
        raise OSError(f"could not commit version {version} of table {name}")


def publish(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: tuple[str, ...] | list[str] = (),
    file_format: str = "parquet",
    source: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new committed version of table ``name``; return it read back."""
    version = _new_version()
    data_path = f"{table_root(root, name)}/v={version}"
    writer = df.write.mode("error").format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if file_format == "csv":
        writer = writer.option("header", "true")
    writer.save(data_path)
    _commit(df.sparkSession, root, name, version, data_path, file_format, df.schema, source)
    return _read_version(df.sparkSession, data_path, file_format, df.schema).select(*df.columns)


def latest_version(spark: SparkSession, root: str, name: str) -> dict | None:
    """The newest commit record of a table, or None when nothing is committed."""
    fs, commits = _fs(spark, f"{table_root(root, name)}/_commits")
    if not fs.exists(commits):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    versions = sorted(n for n in names if n.endswith(".json") and not n.startswith("."))
    if not versions:
        return None
    stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(commits, versions[-1]))
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
    finally:
        stream.close()
    return json.loads(text)


def _read_version(spark: SparkSession, data_path: str, file_format: str, schema=None) -> DataFrame:
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    if file_format == "csv":
        reader = reader.option("header", "true")
    return reader.load(data_path)


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The newest committed version of table ``name``."""
    latest = latest_version(spark, root, name)
    if latest is None:
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    return _read_version(spark, latest["path"], latest["format"], schema or StructType.fromJson(json.loads(latest["schema"])))


class VersionWriter:
    """Write several DataFrames as parts of one new version of a table, then commit it.

    Each part goes to its own sub-folder, so parts may be written by
    concurrent Spark jobs without sharing a job-commit folder. Nothing is
    visible to readers until ``commit``; a run that stops before it leaves
    only an uncommitted folder.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        self.spark = spark
        self.root = root
        self.name = name
        self.schema = schema
        self.version = _new_version()
        self.data_path = f"{table_root(root, name)}/v={self.version}"
        self.written = False

    def append(self, df: DataFrame, part: str) -> None:
        df.write.mode("error").parquet(f"{self.data_path}/part={part}")
        self.written = True

    def commit(self) -> DataFrame:
        if not self.written:
            self.spark.createDataFrame([], self.schema).write.mode("error").parquet(f"{self.data_path}/part=none")
        schema = self.spark.createDataFrame([], self.schema).schema
        _commit(self.spark, self.root, self.name, self.version, self.data_path, "parquet", schema)
        return _read_version(self.spark, self.data_path, "parquet", schema).select(*schema.names)


def publish_together(root: str, tables: list[tuple[DataFrame, str, tuple[str, ...]]], source: str | None = None) -> list[DataFrame]:
    """Publish independent tables of one job as concurrent Spark jobs; return them read back in order.

    Each entry is (DataFrame, table name, partition columns). The writes are
    separate jobs, so the scheduler can run their tasks side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = [pool.submit(publish, df, root, name, parts, source=source) for df, name, parts in tables]
        return [f.result() for f in futures]
