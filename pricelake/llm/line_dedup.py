"""Removal of passages repeated sentence for sentence, with DataFrame functions only.

Lines are cut into sentences, and every three consecutive ones of a document form a window,
also across lines; a shorter text is one window. A window seen before, in an earlier document
or further up in the same one, marks its sentences; overlapping windows merge into longer
passages, and the marked sentences go.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir

WINDOW = 3
#: What must follow a sentence's last character within a line. Initials, short titles and list numbers end none.
_BLANKS = r"""(?:(?<!\.)|(?<=(?:[\p{Ll}\p{Lo}\p{M}]{2}|\p{N}{3}|[)%\]"'”’»])\.))["'”’»)\]」』）]?[^\S\n]++(?=\S)"""
_NO_BLANKS = r"""(?<=[。！？])[”’」』）]?(?=[^\s。！？”’」』）])"""
_OTHER_ENDS = "…؟۔।。！？"
SENTENCE_END = f"[.!?{_OTHER_ENDS}](?:{_BLANKS}|{_NO_BLANKS})"
LATIN_SENTENCE_END = f"[.!?]{_BLANKS}"


def _sentences(text: Column) -> Column:
    """The sentences of all lines of a text, each with the blanks after it.

    Texts without other than Latin sentence ends take a pattern of these alone, which runs twice as fast.
    """
    others = reduce(or_, [F.contains(text, F.lit(end)) for end in _OTHER_ENDS])
    cut = [F.regexp_replace(text, F.lit(end), F.lit("$0\n")) for end in (SENTENCE_END, LATIN_SENTENCE_END)]
    return F.split(F.when(others, cut[0]).otherwise(cut[1]), "\n")


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW) -> DataFrame:
    """Which sentences of a document later occurrences of repeated windows cover.

    Returns ``id``, ``text_hash`` and ``covered``, a flag for each sentence up to the last
    covered one. The first occurrence stays: that of the smallest id, and in it the topmost.
    Sentences are compared without surrounding blanks; windows of blank lines only do not
    count. Documents without an id come last. The sentences' hashes and the repeated windows
    are checkpointed, so that texts are cut once and a very common window is dealt to many tasks.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = F.transform(_sentences(F.col(text_column)), lambda x: F.xxhash64(F.trim(x)))
    cut = (
        docs.where(F.col(text_column).isNotNull())
        .select(_order(F.col(id_column)).alias("id"), F.xxhash64(text_column).alias("text_hash"), hashed.alias("hashed")).checkpoint()
    )
    runs = F.arrays_zip(*[F.slice("hashed", k + 1, 1 << 30).alias(f"l{k}") for k in range(width)])
    hashes = [F.col(f"run.l{k}") for k in range(width)]
    last = sum((h.isNotNull().cast("int") for h in hashes), F.col("line") - 1)
    windows = (
        cut.select("id", "text_hash", F.posexplode(runs).alias("line", "run"))
        .where((hashes[-1].isNotNull() | (F.col("line") == 0)) & F.exists(F.array(*hashes), lambda h: h != F.xxhash64(F.lit(""))))
        .select("id", "text_hash", last.alias("last"), F.xxhash64(*hashes).alias("h1"), F.xxhash64(F.lit(1), *hashes).alias("h2"))
    )
    repeated = windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    found = windows.join(repeated, ["h1", "h2"])
    own = F.array_sort(F.collect_list(F.struct("h1", "h2", "last", (F.col("id") == F.col("first")).alias("original"))))
    later = F.filter("pairs", lambda x: ~x["w"]["original"] | ((x["w"]["h1"] == x["above"]["h1"]) & (x["w"]["h2"] == x["above"]["h2"])))
    ends = F.array_sort(F.array_distinct(F.transform(later, lambda x: x["w"]["last"])))
    return (
        found.groupBy("id", "text_hash").agg(own.alias("own"))
        .select("id", "text_hash", F.arrays_zip(F.col("own").alias("w"), F.concat(F.array(F.lit(None)), F.col("own")).alias("above")).alias("pairs"))
        .select("id", "text_hash", ends.alias("ends")).where(F.size("ends") > 0)
        .select("id", "text_hash", F.arrays_zip(F.col("ends").alias("last"), F.concat(F.array(F.lit(-1)), F.col("ends")).alias("done")).alias("spans"))
        .select("id", "text_hash", F.flatten(F.transform(F.filter("spans", lambda x: x["last"].isNotNull()), lambda x: _flags(x, width))).alias("covered"))
    )


def _flags(span: Column, width: int) -> Column:
    """False for each sentence between the last covered one and this window, True for those the window adds."""
    start = F.greatest(span["last"] - width + 1, span["done"] + 1)
    return F.concat(F.array_repeat(F.lit(False), start - span["done"] - 1), F.array_repeat(F.lit(True), span["last"] - start + 1))


def _order(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit((1 << 63) - 1))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW) -> DataFrame:
    """``docs`` without repeated passages in its text; ``n_removed_lines`` counts what went.

    Each sentence of a line counts, and a line without sentence ends counts as one. What stays
    keeps its blanks and line breaks; a line goes with its last sentence. A text of fewer than
    ``width`` sentences goes if an earlier one is the same; null and blank texts stay as they
    are. Rows with the same id are versions of one document and no repeats of each other. A
    document that loses every sentence is left with an empty text. All other columns stay; a
    count of an earlier run is replaced.
    """
    marked = repeated_lines(docs, id_column, text_column, width)
    marked = marked.select(F.col("id").alias("_marked_id"), F.col("text_hash").alias("_marked_hash"), F.col("covered").alias("_covered"))
    text = F.col(text_column)
    joined = docs.join(marked, (_order(F.col(id_column)) == F.col("_marked_id")) & (F.xxhash64(text) == F.col("_marked_hash")), "left")
    numbered = F.flatten(F.transform(F.split(text, "\n"), lambda line, n: F.transform(_sentences(line), lambda x: F.struct(n.alias("line"), x.alias("text")))))
    kept = F.when(F.col("_covered").isNotNull(), F.filter(numbered, lambda _, i: ~F.coalesce(F.get("_covered", i), F.lit(False))))
    pairs = F.arrays_zip(F.col("_kept").alias("x"), F.concat(F.slice("_kept", 1, 1), F.col("_kept")).alias("above"))
    rest = F.array_join(F.transform(pairs, lambda p: F.concat(F.when(p["x"]["line"] != p["above"]["line"], "\n").otherwise(""), p["x"]["text"])), "")
    removed = F.coalesce(F.size(F.filter("_covered", lambda x: x)), F.lit(0))
    out = {text_column: F.when(F.col("_covered").isNull(), text).otherwise(rest), "n_removed_lines": removed}
    return joined.withColumn("_kept", kept).withColumns(out).select(*[c for c in docs.columns if c != "n_removed_lines"], "n_removed_lines")
