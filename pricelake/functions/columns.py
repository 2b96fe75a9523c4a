"""Column expressions shared by the price jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.config import MARKETS

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` the value of ``value``, evaluated once per row.

    Spark copies an expression into every lambda that refers to it and then
    evaluates it once per array element. Passing it through ``aggregate``'s
    initial value binds it to a lambda variable instead, so a per-element
    lambda can use it at no extra cost.
    """
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _unused: acc, body)


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters Java's \s matches: blank, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_space(c: Column | str) -> Column:
    """Remove white space (blanks, tabs, line breaks) at both ends, without a regular expression."""
    return F.btrim(col_or_name(c), F.lit(WHITE_SPACE))


def canonical_ticker(c: Column | str) -> Column:
    """Ticker key: trimmed, with the legacy file-stem '_' written as '.'."""
    return F.translate(trim_space(c), "_", ".")


def parse_date_text(c: Column | str) -> Column:
    """Calendar date in the first ten characters, read as yyyy-MM-dd.

    Any time or offset after the date is ignored, so
    ``2024-01-31 00:00:00+08:00`` is 31 January whatever the session time zone.
    Text without a valid date there (empty, 'null', slashes, month 13) is NULL.
    """
    head = F.substring(col_or_name(c), 1, 10)
    return F.when(head.rlike(_DATE_PREFIX), head.try_cast("date"))


def nan_to_null(c: Column | str) -> Column:
    """NaN is a value to Spark (and sorts largest); prices treat it as missing."""
    c = col_or_name(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def market_rank(c: Column | str) -> Column:
    """1, 2, 3 for the markets in priority order; NULL for anything else."""
    c = col_or_name(c)
    expr = F.when(c == MARKETS[0], F.lit(1))
    for i, m in enumerate(MARKETS[1:], start=2):
        expr = expr.when(c == m, F.lit(i))
    return expr


def snapshot_rank(c: Column | str) -> Column:
    """The old snapshot loads before the new one."""
    c = col_or_name(c)
    return F.when(c == "old", F.lit(0)).when(c == "new", F.lit(1))


def utc_date_of_timestamp(c: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_or_name(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_epoch_seconds(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    days = F.floor(col_or_name(c) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(c: Column | str) -> Column:
    return F.trunc(col_or_name(c), "MM")


# A plain or scientific decimal number, without the suffixes and names that casts accept too.
_NUMBER = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def number_in(text: Column | str) -> Column:
    """The number that a text consists of, else NULL."""
    text = col_or_name(text)
    return F.when(F.trim(text).rlike(_NUMBER), text.try_cast("double"))


def two_decimals(c: Column | str) -> Column:
    """A number written with two decimals.

    It is rounded from its exact binary value, exact ties going to the even digit
    (``1.015`` is stored just below 1.015 and gives ``1.01``).
    """
    value = F.nullif(col_or_name(c).cast("double"), F.lit(float("nan")))
    return F.call_function("format_number", value, F.lit("0.00"))


def two_decimal_percent(c: Column | str) -> Column:
    """A percent value written with two decimals and a '%' sign."""
    return F.concat(two_decimals(c), F.lit("%"))
