"""Snapshot quality control: compare a new price snapshot with the old one.

Both snapshots are reduced to month-end rows per (snapshot, country, ticker),
and the new rows are judged against the old ones of the same date:

1. an identical old row (open, high, low, close; NULL equals NULL): not reported;
2. the cutoff date itself: not reported (later dates still are);
3. no old row for that date: reported as added, with NULL old values;
4. both closes present and closer than the tolerance: not reported, even if
   open, high or low changed;
5. otherwise: reported beside the old values.

Only tickers present in both snapshots take part. A ticker is flagged when its
difference count reaches the number of months between the snapshots' last
closed months (inclusive test); on month-end data a clean ticker scores one
less than that, so a single restatement flags it.

Scale: one aggregation per ticker and month holds the last rows of both snapshots
side by side, so the lines are read once and re-landings of a hot ticker collapse
before the shuffle; every report is read from the resulting row per ticker.
Line-level comparison groups the lines of both snapshots by the full value tuple.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.config import CLOSE_TOLERANCE
from pricelake.functions.columns import canonical_ticker, month_start
from pricelake.operators.freshness import markets_frame

OHLC = ("open", "high", "low", "close")
DIFF_COLUMNS = ("country", "ticker", "date") + OHLC + tuple(f"old_{c}" for c in OHLC)


def months_between_cutoffs(old_cutoff: dt.date, new_cutoff: dt.date) -> int:
    return (new_cutoff.year - old_cutoff.year) * 12 + new_cutoff.month - old_cutoff.month


def snapshot_month_ends(parsed: DataFrame) -> DataFrame:
    """Per snapshot, country, ticker and month: the last line with a close, dated at the month end.

    Several lines on that date go to the one last in load order.
    """
    last = (
        parsed.where(F.col("close").isNotNull())
        .groupBy("snapshot", "country", "ticker", month_start("date").alias("m"))
        .agg(F.max_by(F.struct(*OHLC), F.struct("date", "landed_at", "load_id", "line_no")).alias("b"))
    )
    return last.select("snapshot", "country", "ticker", F.last_day("m").alias("date"), *[F.col(f"b.{c}").alias(c) for c in OHLC])


def ticker_presence(raw_bars: DataFrame) -> DataFrame:
    """Each (country, ticker) with lines in either snapshot as common, new_only or old_only."""
    keys = raw_bars.select("country", canonical_ticker("ticker").alias("ticker"), "snapshot")
    seen = keys.groupBy("country", "ticker").agg(
        F.max((F.col("snapshot") == "new").cast("int")).alias("in_new"),
        F.max((F.col("snapshot") == "old").cast("int")).alias("in_old"),
    )
    presence = (
        F.when((F.col("in_new") == 1) & (F.col("in_old") == 1), F.lit("common"))
        .when(F.col("in_new") == 1, F.lit("new_only"))
        .otherwise(F.lit("old_only"))
    )
    return seen.select("country", "ticker", presence.alias("presence"))


def is_reported(date: Column, cutoff: dt.date, tol: float) -> Column:
    """Whether the month-end row ``new`` counts as a difference from ``old`` (NULL if there is none)."""
    identical = F.lit(True)
    for c in OHLC:
        identical = identical & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    within = F.abs(F.col("new.close") - F.col("old.close")) < F.lit(tol)
    return (date != F.lit(cutoff)) & (F.col("old").isNull() | ~(identical | F.coalesce(within, F.lit(False))))


def replace_flagged(month_ends: DataFrame, flagged: DataFrame, download: DataFrame) -> DataFrame:
    """``month_ends`` with the new snapshot of flagged tickers replaced by a fresh download.

    ``flagged`` has ``country`` and ``ticker``. A ticker that the download has loses all its
    new rows, also in months the download lacks; without a download it keeps them.
    """
    fresh = download.join(flagged.select("country", "ticker"), ["country", "ticker"], "left_semi")
    replaced = fresh.select("country", "ticker", F.lit("new").alias("snapshot")).distinct()
    kept = month_ends.join(replaced, ["country", "ticker", "snapshot"], "left_anti")
    return kept.unionByName(fresh.select(F.lit("new").alias("snapshot"), "country", "ticker", "date", *OHLC))


def recheck(flagged: DataFrame, corrected: DataFrame, download: DataFrame, cutoff: dt.date, threshold: int, tol: float = CLOSE_TOLERANCE) -> DataFrame:
    """Flagged tickers compared again after ``replace_flagged``, by the same rules as before.

    One row for each flagged ticker: its differences before (``n_diff``) and after, whether
    it was downloaded again and whether it stays flagged.
    """
    keys = ["country", "ticker"]
    rows = corrected.join(flagged.select(*keys), keys, "left_semi")
    side = lambda snapshot: rows.where(F.col("snapshot") == snapshot).select(*keys, "date", F.struct(*OHLC).alias(snapshot))
    judged = side("new").join(side("old"), [*keys, "date"], "left").where(is_reported(F.col("date"), cutoff, tol))
    after = judged.groupBy(*keys).agg(F.count("*").alias("n_after"))
    again = download.select(*keys, F.lit(True).alias("again")).distinct()
    n_after = F.coalesce("n_after", F.lit(0)).cast("long")
    return flagged.join(again, keys, "left").join(after, keys, "left").select(
        *keys, F.col("n_diff").alias("n_diff_before"), F.coalesce("again", F.lit(False)).alias("redownloaded"), n_after.alias("n_diff_after"), (n_after >= threshold).alias("still_flagged"))


def compare_snapshots(parsed: DataFrame, cutoff: dt.date, tol: float = CLOSE_TOLERANCE) -> DataFrame:
    """One row per (country, ticker): its ``presence`` and ``diffs``, the reported months by date.

    ``parsed`` holds all lines, also those without a date: they too show that a
    snapshot has the ticker. ``diffs`` is bounded by the months of a ticker's history.
    """
    def last(snapshot: str) -> Column:
        usable = (F.col("snapshot") == snapshot) & F.col("date").isNotNull() & F.col("close").isNotNull()
        return F.max_by(F.struct(*OHLC), F.when(usable, F.struct("date", "landed_at", "load_id", "line_no")))

    months = parsed.groupBy("country", "ticker", month_start("date").alias("m")).agg(
        F.bool_or(F.col("snapshot") == "new").alias("in_new"),
        F.bool_or(F.col("snapshot") == "old").alias("in_old"),
        last("new").alias("new"),
        last("old").alias("old"),
    )
    date = F.last_day("m")
    has_old = F.col("old").isNotNull()
    reported = F.col("new").isNotNull() & is_reported(date, cutoff, tol)
    diff = F.struct(date.alias("date"), *[F.col(f"new.{c}").alias(c) for c in OHLC],
                    *[F.col(f"old.{c}").alias(f"old_{c}") for c in OHLC], has_old.alias("has_old"))
    tickers = months.groupBy("country", "ticker").agg(
        F.bool_or("in_new").alias("in_new"),
        F.bool_or("in_old").alias("in_old"),
        F.array_sort(F.collect_list(F.when(reported, diff))).alias("diffs"),
    )
    common = F.col("in_new") & F.col("in_old")
    presence = F.when(common, F.lit("common")).when(F.col("in_new"), F.lit("new_only")).otherwise(F.lit("old_only"))
    compared = common & F.col("country").isNotNull() & F.col("ticker").isNotNull()
    return tickers.select("country", "ticker", presence.alias("presence"),
                          F.when(compared, F.col("diffs")).otherwise(F.filter("diffs", lambda d: F.lit(False))).alias("diffs"))


def snapshot_diff(compared: DataFrame) -> DataFrame:
    """New month-end rows that were added or restated, beside the old values."""
    return compared.select("country", "ticker", F.inline("diffs")).select(*DIFF_COLUMNS)


def changed_rows(parsed: DataFrame) -> DataFrame:
    """New-snapshot lines with no identical (date, open, high, low, close) old line of the same ticker.

    ``parsed`` holds all lines, also those without a date: they too show that the old snapshot
    has the ticker. Repeated new lines appear once each, and NULL equals NULL. The lines are read
    once; equal ones are put together first, so that what is left of a ticker is bounded by its
    history.
    """
    values = ["country", "ticker", "date", *OHLC]
    in_old = F.bool_or(F.col("snapshot") == "old")
    lines = parsed.where(F.col("country").isNotNull() & F.col("ticker").isNotNull()).groupBy(*values).agg(
        in_old.alias("in_old"), F.collect_list(F.when(F.col("snapshot") == "new", F.col("bar_id"))).alias("bar_ids"))
    known = lines.withColumn("known", F.bool_or("in_old").over(Window.partitionBy("country", "ticker")))
    changed = known.where(F.col("known") & ~F.col("in_old") & F.col("date").isNotNull())
    return changed.select(F.explode("bar_ids").alias("bar_id"), *values)


def snapshot_qc_report(compared: DataFrame, threshold: int) -> DataFrame:
    """Per (country, ticker): presence, difference count, and whether it is flagged."""
    n_diff = F.size("diffs")
    return compared.select("country", "ticker", "presence", n_diff.cast("long").alias("n_diff"),
                           ((F.col("presence") == "common") & (n_diff >= threshold)).alias("flagged"))


def flagged_diff_rows(compared: DataFrame, threshold: int) -> DataFrame:
    """The difference rows of flagged tickers."""
    return snapshot_diff(compared.where(F.size("diffs") >= threshold))


def _sorted_list(cond) -> F.Column:
    return F.array_join(F.array_sort(F.collect_list(F.when(cond, F.col("ticker")))), ",")


def qc_summary(report: DataFrame) -> DataFrame:
    """Per market: counts and sorted, comma-joined lists of new-only, old-only and flagged tickers.

    The lists hold symbols of one market, bounded by its listing, not by the
    number of price lines.
    """
    new_only = F.col("presence") == "new_only"
    old_only = F.col("presence") == "old_only"
    flagged = F.col("flagged")
    agg = report.groupBy("country").agg(
        F.count_if(new_only).alias("n_new_only"),
        F.count_if(old_only).alias("n_old_only"),
        F.count_if(flagged).alias("n_flagged"),
        _sorted_list(new_only).alias("new_only"),
        _sorted_list(old_only).alias("old_only"),
        _sorted_list(flagged).alias("flagged"),
    )
    out = markets_frame(report.sparkSession).join(agg, "country", "left")
    return out.select(
        "country",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_new_only", "n_old_only", "n_flagged")],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("new_only", "old_only", "flagged")],
    )


# Count label of a ledger block, and the reason QC gives for flagged tickers.
LEDGER_COUNT_LABEL = "下载失败数量"
QC_REASON = "download failed."


def qc_failure_ledger(report: DataFrame) -> DataFrame:
    """Flagged tickers per market as the ledger the retry job reads back.

    Text: '<market>下载失败数量: <n>' then one '<ticker> download failed.' line
    per flagged ticker in code-point order, joined by single newlines.
    """
    agg = report.where("flagged").groupBy("country").agg(
        F.count(F.lit(1)).alias("n_failed"), F.array_sort(F.collect_list("ticker")).alias("tickers")
    )
    out = markets_frame(report.sparkSession).join(agg, "country", "left")
    n = F.coalesce(F.col("n_failed"), F.lit(0)).cast("long")
    head = F.concat(F.col("country"), F.lit(LEDGER_COUNT_LABEL + ": "), n.cast("string"))
    lines = F.transform(F.coalesce(F.col("tickers"), F.array().cast("array<string>")),
                        lambda t: F.concat(t, F.lit(" " + QC_REASON)))
    text = F.array_join(F.concat(F.array(head), lines), "\n")
    return out.select("country", n.alias("n_failed"), text.alias("text"))


def ticker_diff_report(compared: DataFrame) -> DataFrame:
    """Per ticker with any difference: the count and the dates, ascending, comma-joined."""
    dates = F.transform("diffs", lambda d: F.date_format(d["date"], "yyyy-MM-dd"))
    return compared.where(F.size("diffs") > 0).select(
        "country", "ticker", F.size("diffs").cast("long").alias("n_diff"), F.array_join(dates, ",").alias("dates"))


def restatement_rate_by_market(compared: DataFrame) -> DataFrame:
    """Per market: common tickers, those with a restated (not added) month, and the share."""
    common = compared.where((F.col("presence") == "common") & F.col("ticker").isNotNull())
    agg = common.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if(F.exists("diffs", lambda d: d["has_old"])).alias("n_restated"),
    )
    out = markets_frame(compared.sparkSession).join(agg, "country", "left")
    n_common = F.coalesce(F.col("n_common"), F.lit(0)).cast("long")
    n_restated = F.coalesce(F.col("n_restated"), F.lit(0)).cast("long")
    share = F.when(n_common > 0, n_restated / n_common)
    return out.select("country", n_common.alias("n_common"), n_restated.alias("n_restated"), share.alias("restated_share"))


# DuckDB SQL stating each result over the landed tables, used by the tests. The new
# snapshot's cutoff is 2026-11-30 and tickers are flagged at two differences.

def _qc_sql(body: str) -> str:
    from pricelake.operators.load import VALID_BARS_SQL

    return f"""
WITH p AS ({VALID_BARS_SQL}),
me AS (
  SELECT snapshot, country, ticker, last_day(date) AS date, open, high, low, close FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot, country, ticker, date_trunc('month', date)
                                 ORDER BY date DESC, landed_at DESC, load_id DESC, line_no DESC) AS rn
    FROM p WHERE close IS NOT NULL) WHERE rn = 1),
presence AS (
  SELECT country, replace(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g'), '_', '.') AS ticker,
         CASE WHEN bool_or(snapshot = 'new') AND bool_or(snapshot = 'old') THEN 'common'
              WHEN bool_or(snapshot = 'new') THEN 'new_only' ELSE 'old_only' END AS presence
  FROM price_bars GROUP BY 1, 2),
n AS (SELECT * FROM me WHERE snapshot = 'new'
      AND (country, ticker) IN (SELECT (country, ticker) FROM presence WHERE presence = 'common')),
o AS (SELECT * FROM me WHERE snapshot = 'old'),
judged AS (
  SELECT n.country, n.ticker, n.date, n.open, n.high, n.low, n.close,
         o.open AS old_open, o.high AS old_high, o.low AS old_low, o.close AS old_close,
         o.date IS NOT NULL AS has_old,
         CASE WHEN o.date IS NOT NULL AND n.open IS NOT DISTINCT FROM o.open AND n.high IS NOT DISTINCT FROM o.high
                   AND n.low IS NOT DISTINCT FROM o.low AND n.close IS NOT DISTINCT FROM o.close THEN FALSE
              WHEN n.date = DATE '2026-11-30' THEN FALSE
              WHEN o.date IS NULL THEN TRUE
              WHEN n.close IS NOT NULL AND o.close IS NOT NULL AND abs(n.close - o.close) < 0.01 THEN FALSE
              ELSE TRUE END AS reported
  FROM n LEFT JOIN o ON n.country = o.country AND n.ticker = o.ticker AND n.date = o.date),
diff AS (SELECT * EXCLUDE (reported) FROM judged WHERE reported),
report AS (
  SELECT pr.country, pr.ticker, pr.presence,
         CASE WHEN pr.presence = 'common' THEN coalesce(c.n, 0) ELSE 0 END::BIGINT AS n_diff,
         pr.presence = 'common' AND coalesce(c.n, 0) >= 2 AS flagged
  FROM presence pr LEFT JOIN (SELECT country, ticker, count(*) AS n FROM diff GROUP BY 1, 2) c
    ON pr.country = c.country AND pr.ticker = c.ticker),
markets AS (SELECT * FROM (VALUES ('Shanghai_Shenzhen'), ('Snp500_Ru1000'), ('TSX')) t(country))
{body}
"""


SNAPSHOT_MONTH_ENDS_SQL = _qc_sql("SELECT * FROM me")

SNAPSHOT_DIFF_SQL = _qc_sql("SELECT * EXCLUDE (has_old) FROM diff")

SNAPSHOT_QC_REPORT_SQL = _qc_sql("SELECT * FROM report")

FLAGGED_DIFF_ROWS_SQL = _qc_sql("""
SELECT d.* EXCLUDE (has_old) FROM diff d JOIN report r USING (country, ticker) WHERE r.flagged
""")

CHANGED_ROWS_SQL = _qc_sql("""
SELECT bar_id, country, ticker, date, open, high, low, close FROM p pn
WHERE snapshot = 'new'
  AND (country, ticker) IN (SELECT (country, ticker) FROM presence WHERE presence = 'common')
  AND NOT EXISTS (
    SELECT 1 FROM p po WHERE po.snapshot = 'old' AND po.country = pn.country AND po.ticker = pn.ticker
      AND po.date = pn.date AND po.open IS NOT DISTINCT FROM pn.open AND po.high IS NOT DISTINCT FROM pn.high
      AND po.low IS NOT DISTINCT FROM pn.low AND po.close IS NOT DISTINCT FROM pn.close)
""")

QC_SUMMARY_SQL = _qc_sql("""
SELECT m.country,
       count(r.ticker) FILTER (WHERE r.presence = 'new_only') AS n_new_only,
       count(r.ticker) FILTER (WHERE r.presence = 'old_only') AS n_old_only,
       count(r.ticker) FILTER (WHERE r.flagged) AS n_flagged,
       coalesce(string_agg(r.ticker, ',' ORDER BY r.ticker) FILTER (WHERE r.presence = 'new_only'), '') AS new_only,
       coalesce(string_agg(r.ticker, ',' ORDER BY r.ticker) FILTER (WHERE r.presence = 'old_only'), '') AS old_only,
       coalesce(string_agg(r.ticker, ',' ORDER BY r.ticker) FILTER (WHERE r.flagged), '') AS flagged
FROM markets m LEFT JOIN report r USING (country) GROUP BY m.country
""")

def _recheck_sql() -> str:
    from pricelake.operators.payloads import QUOTE_PAYLOAD_INGEST_SQL

    return _qc_sql(f"""
, ingest AS (SELECT * FROM ({QUOTE_PAYLOAD_INGEST_SQL})),
fl AS (SELECT country, ticker, n_diff, (country, ticker) IN (SELECT (country, ticker) FROM ingest) AS again FROM report WHERE flagged),
fresh AS (
  SELECT n.country, n.ticker, n.date, n.open, n.high, n.low, n.close FROM n JOIN fl USING (country, ticker) WHERE NOT again
  UNION ALL SELECT i.country, i.ticker, i.date, i.open, i.high, i.low, i.close FROM ingest i JOIN fl USING (country, ticker)),
again AS (
  SELECT f.country, f.ticker, count(*) AS n_diff FROM fresh f LEFT JOIN o USING (country, ticker, date)
  WHERE f.date <> DATE '2026-11-30' AND (o.ticker IS NULL OR NOT (
    (f.open IS NOT DISTINCT FROM o.open AND f.high IS NOT DISTINCT FROM o.high AND f.low IS NOT DISTINCT FROM o.low
     AND f.close IS NOT DISTINCT FROM o.close) OR coalesce(abs(f.close - o.close) < 0.01, false)))
  GROUP BY 1, 2)
SELECT fl.country, fl.ticker, fl.n_diff AS n_diff_before, fl.again AS redownloaded,
       coalesce(a.n_diff, 0)::BIGINT AS n_diff_after, coalesce(a.n_diff, 0) >= 2 AS still_flagged
FROM fl LEFT JOIN again a USING (country, ticker)
""")


QC_REDOWNLOAD_RECHECK_SQL = _recheck_sql()

QC_FAILURE_LEDGER_SQL = _qc_sql("""
SELECT m.country, count(r.ticker)::BIGINT AS n_failed,
       m.country || '下载失败数量: ' || count(r.ticker)::VARCHAR
         || coalesce(string_agg(chr(10) || r.ticker || ' download failed.', '' ORDER BY r.ticker), '') AS text
FROM markets m LEFT JOIN (SELECT * FROM report WHERE flagged) r USING (country) GROUP BY m.country
""")

TICKER_DIFF_REPORT_SQL = _qc_sql("""
SELECT country, ticker, count(*) AS n_diff, string_agg(strftime(date, '%Y-%m-%d'), ',' ORDER BY date) AS dates
FROM diff GROUP BY country, ticker
""")

RESTATEMENT_RATE_BY_MARKET_SQL = _qc_sql("""
, per AS (
  SELECT r.country, r.ticker,
         EXISTS (SELECT 1 FROM diff d WHERE d.country = r.country AND d.ticker = r.ticker AND d.has_old) AS restated
  FROM report r WHERE r.presence = 'common')
SELECT m.country, count(per.ticker)::BIGINT AS n_common,
       count(per.ticker) FILTER (WHERE per.restated)::BIGINT AS n_restated,
       CASE WHEN count(per.ticker) > 0
            THEN (count(per.ticker) FILTER (WHERE per.restated)) / count(per.ticker) END AS restated_share
FROM markets m LEFT JOIN per USING (country) GROUP BY m.country
""")
