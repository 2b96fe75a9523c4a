"""Keys derived from landed file paths: snapshot tree, market, stem, extension, ticker.

Paths read ``<scheme>://<prefix>/<tree>/<market>/<name>``; only the last three
segments are used, so the same expressions work for any storage prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.columns import col_or_name


def decoded_path(c: Column | str) -> Column:
    """Path with percent-escapes decoded; '+' stays '+' (it is not a space here).

    A malformed escape leaves the path as it was.
    """
    c = col_or_name(c)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def path_segment(c: Column | str, from_end: int) -> Column:
    """Segment of a decoded path counted from the end (1 is the file name)."""
    return F.element_at(F.split(decoded_path(c), "/"), -from_end)


def file_stem(name: Column) -> Column:
    """Name up to its last '.', or the whole name when it has no dot."""
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def file_extension(name: Column) -> Column:
    """Lower-cased text after the last '.', NULL when the name has no dot."""
    return F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))


def ticker_of_stem(stem: Column) -> Column:
    """Legacy file stems write the ticker's '.' as '_'."""
    return F.translate(stem, "_", ".")


def is_csv_path(c: Column | str) -> Column:
    return F.lower(col_or_name(c)).endswith(F.lit(".csv"))
