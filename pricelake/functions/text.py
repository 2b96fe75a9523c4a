"""Text expressions: model-answer cleaning and question tags, as built-in string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a question as wanting a chart, then a ranking.
CHART_WORDS = ("请生成", "画出", "图表")
RANKING_WORDS = ("条形图", "排名", "前")

# A quoted symbol: capital letters and digits with an optional '.SUFFIX', or a
# single word of letters, digits and '_' in any script.
SYMBOL_PATTERN = r"'([A-Z0-9]+(?:\.[A-Z]+)?|[\p{L}\p{N}_]+)'"


def contains_any(c: Column, words: tuple[str, ...]) -> Column:
    expr = F.lit(False)
    for w in words:
        expr = expr | F.coalesce(F.contains(c, F.lit(w)), F.lit(False))
    return expr


def quoted_symbol(c: Column) -> Column:
    """Text of the first single-quoted symbol, or NULL."""
    found = F.regexp_extract(c, SYMBOL_PATTERN, 1)
    return F.when(c.rlike(SYMBOL_PATTERN), found)


# Statement keywords a stray leading word may precede in a model answer.
STATEMENT_KEYWORDS = ("SELECT", "INSERT", "UPDATE", "DELETE", "CREATE", "DROP")

_TRIM = r"^\s+|\s+$"
_LEADING_LABEL = r"(?i)^\s*SQL\s*Query\s*:\s*"
_FENCE = r"(?i)```[sql]*\s*"
_STRAY_WORD = r"(?i)^[\p{L}\p{N}_]+\s+(?=(" + "|".join(STATEMENT_KEYWORDS) + "))"
_QUERY_START = r"(?i)^(SELECT|WITH)"


def clean_sql_text(c: Column, one_line: bool = True) -> Column:
    """Reduce a raw model answer to SQL, on one line unless ``one_line`` is false.

    Only text that keeps its lines can be run: on one line a ``--`` comment hides the rest.

    In order, each step followed by trimming except the last: drop a leading
    ``SQL Query:`` label; drop code fences with an optional ``sql`` tag; drop one
    stray word before the statement keyword; turn newlines into spaces; drop
    backticks.
    """
    s = F.regexp_replace(F.regexp_replace(c, _LEADING_LABEL, ""), _TRIM, "")
    s = F.regexp_replace(F.regexp_replace(s, _FENCE, ""), _TRIM, "")
    s = F.regexp_replace(F.regexp_replace(s, _STRAY_WORD, ""), _TRIM, "")
    if one_line:
        s = F.regexp_replace(F.regexp_replace(s, "\n", " "), _TRIM, "")
    return F.regexp_replace(s, "`", "")


def is_query_text(c: Column) -> Column:
    return F.coalesce(c.rlike(_QUERY_START), F.lit(False))
