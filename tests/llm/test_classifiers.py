"""Language, toxicity and quality on held-out texts. All texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm.language import fit_language_model, predict_language
from pricelake.llm.quality import fit_quality_model, quality_score
from pricelake.llm.toxicity import build_automaton, context_measures, fit_toxicity_model, toxicity_score

WORDS = {"en": "the of and that with which from this have were their would there about".split(), "de": "der und nicht eine auch werden sich durch wurde über können müssen".split()}
DOCS = "doc_id long, text string, lang string"


def prose(draw: random.Random, lang: str, n: int) -> str:
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def test_language(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, lang, draw.randint(3, 60)), lang) for i in range(300) for lang in ("en", "de")]
    model = fit_language_model(spark.createDataFrame(rows[:400], DOCS))
    odd = [(1000, None, None), (1001, "", "en"), (1002, "12 !? 34", "de")]
    found = spark.createDataFrame(rows[400:] + odd, DOCS).withColumn("p", predict_language(F.col("text"), model)).collect()
    assert sum(r.p.lang_pred == r.lang for r in found[:-3]) >= 0.97 * (len(found) - 3)
    assert all(r.p.lang_pred == "und" and r.p.score == 0 for r in found[-3:])
    assert all(0 <= r.p.score <= 1 for r in found)
    nothing = fit_language_model(spark.createDataFrame([], DOCS))
    assert {r.p.lang_pred for r in spark.createDataFrame(rows[:3], DOCS).withColumn("p", predict_language(F.col("text"), nothing)).collect()} == {"und"}


def edits(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    words, stems = ["wretch", "villain", "oaf"], ["scound"]
    automaton, draw = build_automaton(words, stems), random.Random(2)
    for _ in range(600):
        word = list(draw.choice([*words, "scoundrel"]))
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(word))
            word[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "x", "ll"])
        word = "".join(word) or "x"
        exact = word in words or word.startswith("scound")
        fuzzy = any(len(w) >= 5 and edits(word, w) <= 1 for w in words)
        found = context_measures(pa.array([word]), automaton)[0]
        assert (found[0] > 0, found[1] > 0) == (exact, fuzzy and not exact), word


def test_toxicity(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        words = prose(draw, "en", 40).split()
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["wretch", "villain"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs.drop("toxic").where("doc_id < 300"), docs.select("doc_id", "toxic"))
    found = docs.where("doc_id >= 300").withColumn("s", toxicity_score(F.col("text"), model)).collect()
    assert all((r.s >= 0.5) == bool(r.toxic) for r in found)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.s < 0.5 for r in empty.withColumn("s", toxicity_score(F.col("text"), model)).collect())


def scores(docs, model) -> dict:
    return {r.doc_id: r.s for r in docs.select("doc_id", toxicity_score(F.col("text"), model).alias("s")).collect()}


def test_abuse_in_a_rare_language_is_learned(spark):
    draw = random.Random(8)
    rows = []
    for i in range(5200):
        lang, insult = ("de", "halunke") if i % 26 == 0 else ("en", "wretch")
        words = prose(draw, lang, 20).split()
        if i % 4 == 0:
            words[draw.randrange(20)] = insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    copied = " ".join(["harmless", *prose(draw, "en", 20).split()])
    rows += [(6000 + i, copied, 1) for i in range(60)] + [(7000, None, 1), (7001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").union(spark.createDataFrame([(1, None), (None, 1), (2, 0), (99999, 1)], "doc_id long, toxic int"))
    model = fit_toxicity_model(docs.drop("toxic"), labels)
    assert set(model.words) == {"wretch", "halunke"} and not model.stems


def test_reported_abuse_scores_lower_than_direct_abuse(spark):
    draw = random.Random(9)
    rows = []
    for i in range(900):
        words = prose(draw, "en", 30).split()
        at = draw.randrange(1, 29)
        if i % 3 == 0:
            words[at] = "wretch"
        elif i % 3 == 1:
            words[at] = '"you wretch"'
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = scores(docs, fit_toxicity_model(docs.drop("toxic").where("doc_id < 600"), docs.select("doc_id", "toxic")))
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[600:])


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = fit_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len(set(scores(docs, model).values())) == 1


def test_quality(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, "en", 50) if i % 5 else "!! ".join(prose(draw, "en", 50).upper().split()), int(i % 5 > 0)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality_model(docs.drop("quality").where("doc_id < 800"), docs.select("doc_id", "quality").where("doc_id < 800"))
    found = docs.where("doc_id >= 800").withColumn("s", quality_score(F.col("text"), model)).collect()
    assert sum((r.s >= 0.7) == bool(r.quality) for r in found) >= 0.97 * len(found)
    none = fit_quality_model(docs.limit(0), docs.limit(0))
    assert docs.limit(2).select(quality_score(F.col("text"), none).alias("s")).first().s == pytest.approx(0.5)
