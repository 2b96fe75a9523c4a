"""Relational databases through Spark's JDBC source: the symbol list in, the price table out.

Both directions run on the executors: reads are split into parallel range
queries on a numeric column, writes go out from every partition in batches.
The database's JDBC driver must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.load import STOCK_DATA_COLUMNS

MASTER_COLUMNS = ("row_no", "country", "ticker", "currently_use", "attr1", "attr2", "market_rank")

# Column types of a price table that does not exist yet, in Spark's names. Spark adds no
# primary key: create the table beforehand to have one on (ticker, date).
STOCK_DATA_DDL_TYPES = (
    "ticker VARCHAR(32), date DATE, country VARCHAR(64), open DOUBLE, high DOUBLE, "
    "low DOUBLE, close DOUBLE, adj_close DOUBLE, volume BIGINT"
)


def read_symbols(spark: SparkSession, url: str, table: str = "master", properties: dict | None = None,
                 partitions: int = 8) -> DataFrame:
    """The whole symbol table, read as it is: no filtering, trimming or normalising.

    The read is split into ``partitions`` range queries on ``row_no``; the
    bounds come from one small MIN/MAX query pushed to the database.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(row_no) AS lo, MAX(row_no) AS hi FROM {table}) AS b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props).select(*MASTER_COLUMNS)
    return spark.read.jdbc(
        url, table, column="row_no", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=props,
    ).select(*MASTER_COLUMNS)


def publish_stock_data(bars: DataFrame, url: str, table: str = "stock_data", properties: dict | None = None,
                       partitions: int = 16, batch_size: int = 10_000) -> DataFrame:
    """Replace the contents of the database's ``stock_data`` with ``bars`` and read it back.

    ``bars`` holds one row per (ticker, date), so a primary key on them
    holds after every run; a rerun truncates and rewrites, leaving one row per
    key. The table keeps its definition (and key) across runs because it is
    truncated, not dropped.
    """
    props = dict(properties or {})
    (
        bars.select(*STOCK_DATA_COLUMNS)
        .repartition(partitions, "ticker")
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", STOCK_DATA_DDL_TYPES)
        .jdbc(url, table, properties=props)
    )
    return spark_read_table(bars.sparkSession, url, table, props)


def spark_read_table(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties).select(*STOCK_DATA_COLUMNS)
