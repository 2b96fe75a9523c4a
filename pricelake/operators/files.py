"""Raw month-end CSV price files: keys, decoding, parsing, manifest and load counts.

Every file is one row holding its bytes. Decoding, header binding and line
parsing all happen inside that row with built-in array functions, so nothing
shuffles until the counts: a file is split into lines only where rows are
wanted (``load_price_files``), and the manifest counts a file's loadable lines
without exploding it. Files are tolerated, never fatal: non-CSV, undecodable,
header-less and header-only files each get a manifest status.

Only text that is not valid UTF-8 is handed to Python, for the GBK decoder
Spark lacks; UTF-8 files never leave the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricelake.functions.columns import bind, nan_to_null, parse_date_text
from pricelake.functions.paths import file_extension, file_stem, is_csv_path, path_segment, ticker_of_stem

# Header names of the price columns; the date column may be headed either way.
DATE_HEADERS = ("Date", "日期")
PRICE_HEADERS = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "adj_close": "Adj Close"}
VOLUME_HEADER = "Volume"

BAR_COLUMNS = ("file_id", "line_no", "tree", "country", "ticker", "date",
               "open", "high", "low", "close", "adj_close", "volume")


@F.pandas_udf(StringType())
def decode_gbk(content: pd.Series) -> pd.Series:
    """Strict GBK decoding; NULL for NULL input or bytes that are not GBK."""

    def one(b):
        if b is None:
            return None
        try:
            return bytes(b).decode("gbk")
        except UnicodeDecodeError:
            return None

    return content.map(one)


def file_keys(files: DataFrame) -> DataFrame:
    """Snapshot tree, market, stem, extension and ticker of every file path."""
    name = path_segment("path", 1)
    return files.select(
        "file_id",
        path_segment("path", 3).alias("tree"),
        path_segment("path", 2).alias("country"),
        file_stem(name).alias("stem"),
        file_extension(name).alias("extension"),
        ticker_of_stem(file_stem(name)).alias("ticker"),
    )


def decoded_files(files: DataFrame) -> DataFrame:
    """Files with keys, encoding and text (byte-order mark and carriage returns removed).

    ``encoding`` is 'utf-8', 'gbk' or NULL (undecodable, or not a CSV file,
    whose bytes are never decoded).
    """
    is_csv = is_csv_path("path")
    as_utf8 = F.col("content").cast("string")
    utf8 = is_csv & F.is_valid_utf8(as_utf8)
    gbk = decode_gbk(F.when(is_csv & ~F.is_valid_utf8(as_utf8), F.col("content")))
    text = F.when(utf8, as_utf8).otherwise(gbk)
    encoding = F.when(utf8, F.lit("utf-8")).when(gbk.isNotNull(), F.lit("gbk"))
    name = path_segment("path", 1)
    with_text = files.select(
        "file_id",
        "path",
        path_segment("path", 3).alias("tree"),
        path_segment("path", 2).alias("country"),
        ticker_of_stem(file_stem(name)).alias("ticker"),
        is_csv.alias("is_csv"),
        encoding.alias("encoding"),
        F.translate(F.regexp_replace(text, "^﻿", ""), "\r", "").alias("text"),
    )
    return with_text.withColumn("lines", F.split("text", "\n"))


def _header_positions(lines: Column) -> dict[str, Column]:
    """1-based position of each wanted column in the header line, 0 when absent."""
    header = F.split(F.get(lines, 0), ",")
    date_pos = F.array_position(header, DATE_HEADERS[0])
    date_pos = F.when(date_pos > 0, date_pos).otherwise(F.array_position(header, DATE_HEADERS[1]))
    pos = {"date": date_pos}
    for col, head in PRICE_HEADERS.items():
        pos[col] = F.array_position(header, head)
    pos["volume"] = F.array_position(header, VOLUME_HEADER)
    return pos


def _field(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))


def _usable_header(pos: dict[str, Column]) -> Column:
    return (pos["date"] > 0) & (pos["close"] > 0)


def _to_double(c: Column) -> Column:
    return nan_to_null(c.try_cast("double"))


def _to_volume(c: Column) -> Column:
    """Whole-number volume; '123.0' reads as 123."""
    return F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))


def load_price_files(files: DataFrame) -> DataFrame:
    """Typed bars from every CSV line whose date field starts with a valid date."""
    decoded = decoded_files(files).where(F.col("text").isNotNull())
    pos = _header_positions(F.col("lines"))
    usable = decoded.where(_usable_header(pos)).select(
        "file_id", "tree", "country", "ticker", *[p.alias(f"p_{k}") for k, p in pos.items()],
        F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("pos", "line"),
    )
    fields = F.split("line", ",")
    bars = usable.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "tree",
        "country",
        "ticker",
        parse_date_text(_field(fields, F.col("p_date"))).alias("date"),
        *[_to_double(_field(fields, F.col(f"p_{c}"))).alias(c) for c in PRICE_HEADERS],
        _to_volume(_field(fields, F.col("p_volume"))).alias("volume"),
    )
    return bars.where(F.col("date").isNotNull())


def price_file_manifest(files: DataFrame) -> DataFrame:
    """Load status, encoding and loaded row count of every file, without exploding lines."""
    decoded = decoded_files(files)
    pos = _header_positions(F.col("lines"))
    body = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    n_rows = bind(pos["date"], lambda date_pos: F.size(F.filter(
        body, lambda line: parse_date_text(_field(F.split(line, ","), date_pos)).isNotNull())))
    n_rows = F.when(F.col("text").isNotNull() & _usable_header(pos), n_rows).otherwise(F.lit(0)).cast("long")
    status = (
        F.when(~F.col("is_csv"), F.lit("not_csv"))
        .when(F.col("text").isNull(), F.lit("undecodable"))
        .when(~_usable_header(pos), F.lit("corrupt"))
        .when(n_rows == 0, F.lit("header_only"))
        .otherwise(F.lit("loaded"))
    )
    return decoded.select(
        "file_id", "path", "country", status.alias("status"), "encoding",
        F.when(status == "loaded", n_rows).otherwise(F.lit(0).cast("long")).alias("n_rows"),
    )


def price_load_stats(manifest: DataFrame) -> DataFrame:
    """Loaded files and rows per market, plus a total row whose country is NULL."""
    loaded = manifest.where(F.col("status") == "loaded")
    return loaded.rollup("country").agg(F.count("*").alias("n_files"), F.sum("n_rows").cast("long").alias("n_rows"))


# DuckDB SQL stating each result over the landed tables, used by the tests. DuckDB has
# no GBK decoder, so these hold for tables whose non-UTF-8 files are not GBK
# text with rows; the tests compare on such tables.

FILE_KEYS_SQL = r"""
WITH p AS (SELECT file_id, string_split(url_decode(replace(path, '+', '%2B')), '/') AS s FROM price_files),
n AS (SELECT file_id, s[-3] AS tree, s[-2] AS country, s[-1] AS name FROM p)
SELECT file_id, tree, country,
       CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END AS stem,
       CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '\.([^.]*)$', 1)) END AS extension,
       replace(CASE WHEN contains(name, '.') THEN regexp_extract(name, '^(.*)\.[^.]*$', 1) ELSE name END, '_', '.')
         AS ticker
FROM n
"""
