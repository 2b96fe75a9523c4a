"""Chart data: ranking bars and trend lines, with two-decimal percent labels.

Gains are drawn red and losses green, as on the markets these prices come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.columns import number_in, two_decimal_percent, two_decimals

RISE_COLOR = "red"
FALL_COLOR = "green"


def ranking_data(rows: DataFrame, label: str = "ticker", value: str = "monthly_change_pct") -> DataFrame:
    """One bar per row with a value: position 1 for the greatest, ties by label.

    The input is a ranking already cut to its top rows, so numbering it in one
    window is bounded by that cut.
    """
    bars = rows.where(F.col(value).isNotNull()).select(F.col(label).alias("ticker"), F.col(value).alias("value"))
    order = Window.orderBy(F.col("value").desc(), F.col("ticker").asc())
    return bars.select(
        F.row_number().over(order).cast("int").alias("position"),
        "ticker",
        "value",
        two_decimal_percent("value").alias("text"),
        F.when(F.col("value") > 0, F.lit(RISE_COLOR)).otherwise(F.lit(FALL_COLOR)).alias("color"),
    )


def series_data(rows: DataFrame, series: str = "ticker", date: str = "month_start_date",
                value: str = "monthly_change_pct") -> DataFrame:
    """One point per row with a value, one series per ticker."""
    points = rows.where(F.col(value).isNotNull())
    return points.select(
        F.col(series).alias("series"),
        F.col(date).alias("date"),
        F.col(value).alias("value"),
        two_decimal_percent(value).alias("text"),
    )


def chart_points(rows: DataFrame) -> DataFrame:
    """Add chart fields to answer result rows of questions that want a chart.

    From each row's JSON: the label is ``ticker``; the x value is ``date`` or
    ``month_start_date``; the value is ``monthly_change_pct``, else ``close``.
    Ranking questions get bars (with colour), others series points.
    """
    j = F.col("row_json")
    ticker = F.get_json_object(j, "$.ticker")
    x = F.coalesce(F.get_json_object(j, "$.date"), F.get_json_object(j, "$.month_start_date")).try_cast("date")
    value = F.coalesce(F.get_json_object(j, "$.monthly_change_pct"), F.get_json_object(j, "$.close")).try_cast("double")
    charted = F.col("wants_chart") & (F.col("status") == "ok") & value.isNotNull()
    kind = F.when(charted, F.when(F.col("wants_ranking"), F.lit("ranking")).otherwise(F.lit("series")))
    return rows.select(
        "*",
        kind.alias("chart_kind"),
        F.when(charted, ticker).alias("chart_label"),
        F.when(charted, x).alias("chart_date"),
        F.when(charted, value).alias("chart_value"),
        F.when(charted, two_decimal_percent(value)).alias("chart_text"),
        F.when(charted & F.col("wants_ranking"),
               F.when(value > 0, F.lit(RISE_COLOR)).otherwise(F.lit(FALL_COLOR))).alias("chart_color"),
    )


DATE_COLUMNS = ("date", "month_start_date")


def _first(cells: Column, test) -> Column:
    """The leftmost cell whose lower-case column name passes the test, or NULL."""
    return F.get(F.filter(cells, lambda cell: test(F.lower(cell["name"]))), 0)


def answer_charts(answers: DataFrame, results: DataFrame) -> DataFrame:
    """Chart points of query results of any columns: one for each row that has a number to draw.

    ``answers`` has ``source``, ``answer_id``, ``question_id``, ``sql`` and ``wants_ranking``;
    ``results`` the rows of each ``sql`` by ``position``, with their ``cells``. What is drawn
    follows from the columns, whose names ignore case:

    * rankings that have a ticker and its monthly change: bars, by ticker;
    * dates and several tickers: a line for each ticker, of its change or else its close;
    * dates: one line, of the first column that is neither ticker nor date;
    * anything else of two columns or more: bars of the second, labelled by the first.

    A result without the column to draw has no chart. Bars go down from the greatest, points of
    lines stay in the order of the result.
    """
    cells = F.col("cells")
    found = results.where("cells IS NOT NULL").select(
        "sql", F.col("position").alias("row"), "cells",
        _first(cells, lambda name: name == "ticker").alias("ticker"),
        _first(cells, lambda name: name.isin(*DATE_COLUMNS)).alias("day"),
        _first(cells, lambda name: name == "monthly_change_pct").alias("change"),
        F.coalesce(*[_first(cells, lambda name, part=part: F.contains(name, F.lit(part))) for part in ("monthly_change_pct", "close")]).alias("series_value"),
        _first(cells, lambda name: ~name.isin("ticker", *DATE_COLUMNS)).alias("other"))
    several = found.groupBy("sql").agg((F.min("ticker.value") < F.max("ticker.value")).alias("several"))
    ranking = F.col("wants_ranking") & F.col("ticker").isNotNull() & F.col("change").isNotNull()
    dated = F.col("day").isNotNull()
    case = F.when(ranking, 1).when(dated & F.coalesce("several", F.lit(False)), 2).when(dated, 3).when(F.size("cells") > 1, 4)
    value = F.when(F.col("case") == 1, F.col("change")).when(F.col("case") == 2, F.col("series_value")).when(F.col("case") == 3, F.col("other")).when(F.col("case") == 4, F.get("cells", 1))
    label = F.when(F.col("case") < 3, F.col("ticker")).when(F.col("case") == 4, F.get("cells", 0))["value"]
    number = number_in("drawn.value")
    kind = F.when(F.col("case") == 2, "multi_line").when(F.col("case") == 3, "line").otherwise("bar")
    points = (
        answers.join(found.join(several, "sql"), "sql").withColumn("case", case)
        .select("source", "answer_id", "question_id", "row", kind.alias("chart_kind"), label.alias("label"),
                F.when(F.col("case").isin(2, 3), F.col("day.value").try_cast("date")).alias("date"), value.alias("drawn"))
        .withColumn("value", number).where("value IS NOT NULL")
    )
    down = F.when(F.col("chart_kind") == "bar", F.struct((-F.col("value")).alias("value"), "label"))
    place = F.row_number().over(Window.partitionBy("source", "answer_id").orderBy(down, "row"))
    percent = (F.col("chart_kind") == "multi_line") | F.contains(F.lower("drawn.name"), F.lit("pct"))
    return points.select("source", "answer_id", "question_id", "chart_kind", place.cast("long").alias("position"), "label", "date", "value",
                         F.concat(two_decimals("value"), F.when(percent, "%").otherwise("")).alias("text"))


# DuckDB SQL stating each result over the landed tables, used by the tests. DuckDB's
# printf rounds the exact binary value, ties to even, as the labels require.

def _ranking_sql() -> str:
    from pricelake.operators.monthly import TOP_MOVERS_SQL

    return f"""
SELECT CAST(row_number() OVER (ORDER BY monthly_change_pct DESC, ticker) AS INTEGER) AS position, ticker,
       monthly_change_pct AS value, printf('%.2f', monthly_change_pct) || '%' AS text,
       CASE WHEN monthly_change_pct > 0 THEN 'red' ELSE 'green' END AS color
FROM ({TOP_MOVERS_SQL}) WHERE monthly_change_pct IS NOT NULL
"""


def _series_sql() -> str:
    from pricelake.operators.monthly import LATEST_N_MONTHLY_SQL

    return f"""
SELECT ticker AS series, month_start_date AS date, monthly_change_pct AS value,
       printf('%.2f', monthly_change_pct) || '%' AS text
FROM ({LATEST_N_MONTHLY_SQL}) WHERE monthly_change_pct IS NOT NULL
"""


RANKING_DATA_SQL = _ranking_sql()
SERIES_DATA_SQL = _series_sql()
