"""Toxicity: misspelled abuse found by a Levenshtein automaton, judged by its context.

The lexicon is learned from labelled texts. Its trie and the automaton of one edit are
intersected into one transition table, which every word of a text runs through; most words
leave it after a few letters. Each match is then looked at in its window: inside quotation
marks it counts as reported speech, outside as abuse.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.components import stored
from pricelake.llm.textblocks import code_points, drawn, letter_table, sums, text_blocks

#: Characters that stand in for letters in disguised words, as in ``st*pid`` or ``1diot``.
MASKS = "0123456789*@$"
QUOTES = "\"“”„«»‹›"
EXACT, FUZZY = 1, 2
FEATURES = 7
STEM_LENGTHS = (4, 5, 6)


@dataclass(frozen=True)
class Automaton:
    """Transition table over character classes; ``accepts`` is 0, EXACT or FUZZY by state. State 0 is dead, 1 the start."""

    classes: np.ndarray
    table: np.ndarray
    accepts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    words: tuple[str, ...]
    stems: tuple[str, ...]
    automaton: Automaton
    weights: np.ndarray


def build_automaton(words: list[str], stems: list[str], fuzzy_from: int = 5) -> Automaton:
    """Intersect the trie of ``words`` and ``stems`` with the Levenshtein automaton of one edit.

    A word matches exactly, or with one inserted, deleted or replaced character if it has at
    least ``fuzzy_from`` letters. A stem matches every word that begins with it.
    """
    children: list[dict[str, int]] = [{}]
    ends, stem_ends, fuzzy = set(), set(), set()
    for term, whole in [*((w, True) for w in words), *((s, False) for s in stems)]:
        path = [0]
        for char in term:
            if char not in children[path[-1]]:
                children[path[-1]][char] = len(children)
                children.append({})
            path.append(children[path[-1]][char])
        (ends if whole else stem_ends).add(path[-1])
        if whole and len(term) >= fuzzy_from:
            fuzzy.update(path)
    alphabet = sorted({c for term in (*words, *stems) for c in term})

    def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add what skipping a letter of the term reaches; an unedited node makes its edited twin needless."""
        skipped = {(child, 1) for node, edits in states if not edits for child in children[node].values() if child in fuzzy}
        return frozenset(s for s in states | skipped if not s[1] or (s[0], 0) not in states)

    def step(states: frozenset[tuple[int, int]], char: str | None) -> frozenset[tuple[int, int]]:
        after: set[tuple[int, int]] = set()
        for node, edits in states:
            if node in stem_ends and not edits:
                return frozenset({(node, 0)})
            if char in children[node] and (not edits or children[node][char] in fuzzy):
                after.add((children[node][char], edits))
            if not edits:
                after.update((child, 1) for child in children[node].values() if child in fuzzy)
                if node in fuzzy:
                    after.add((node, 1))
        return closed(after)

    numbers = {frozenset(): 0, (start := closed({(0, 0)})): 1}
    rows, queue = [[0] * (len(alphabet) + 1)], [start]
    for states in queue:
        row = []
        for char in (None, *alphabet):
            after = step(states, char)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = np.zeros(len(numbers), np.int8)
    for states, number in numbers.items():
        if any((node in ends or node in stem_ends) and not edits for node, edits in states):
            accepts[number] = EXACT
        elif any(node in ends and edits for node, edits in states):
            accepts[number] = FUZZY
    classes = np.zeros(0x10000, np.int16)
    for number, char in enumerate(alphabet, 1):
        classes[ord(char)] = number
    return Automaton(classes, np.array(rows, np.int32), accepts)


@lru_cache(maxsize=1)
def _word_table() -> np.ndarray:
    """Lower-case letter, 1 for a mask character, 0 for what separates words."""
    table = letter_table().copy()
    table[table == 32] = 0
    table[[ord(c) for c in MASKS]] = 1
    return table


def match_words(automaton: Automaton, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """0, EXACT or FUZZY for each word; all words advance one character at a time until they leave the automaton."""
    found = np.zeros(len(starts), np.int8)
    alive, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
    while len(alive):
        state = automaton.table[state, automaton.classes[codes[at]]]
        going = np.flatnonzero(state)
        alive, state, at = alive[going], state[going], at[going] + 1
        over = at == ends[alive]
        found[alive[over]] = automaton.accepts[state[over]]
        going = np.flatnonzero(~over)
        alive, state, at = alive[going], state[going], at[going]
    return found


def context_measures(texts: pa.Array, automaton: Automaton, window: int = 120) -> np.ndarray:
    """For each text: exact and fuzzy matches outside and inside quotations, their density, and whether any is direct.

    A match is quoted if an odd number of quotation marks stands before it in its text and
    one stands within ``window`` characters on either side.
    """
    out = np.zeros((len(texts), FEATURES), np.float64)
    for start, end, data, offsets in text_blocks(texts):
        raw, rows = code_points(data, offsets)
        codes = _word_table()[np.minimum(raw, 0xFFFF)]
        inside = np.zeros(len(codes) + 2, np.bool_)
        inside[1:-1] = codes > 0
        edge = np.zeros(len(codes) + 1, np.bool_)
        edge[rows] = True
        begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        found = match_words(automaton, codes, begins, ends)
        hits = np.flatnonzero(found)
        marks = np.flatnonzero(np.isin(raw, [ord(c) for c in QUOTES]))
        hit_row = np.searchsorted(rows, begins[hits], side="right") - 1
        before, first = np.searchsorted(marks, begins[hits]), np.searchsorted(marks, rows[hit_row])
        padded = np.concatenate([[-1 << 40], marks, [1 << 40]])
        quoted = ((before - first) % 2 == 1) & (begins[hits] - padded[before] <= window) & (padded[before + 1] - ends[hits] <= window) & (padded[before + 1] < rows[hit_row + 1])
        kinds = (found[hits] == FUZZY) + 2 * quoted
        counts = np.zeros((end - start, 4))
        np.add.at(counts, (hit_row, kinds), 1)
        n_words = np.maximum(np.diff(np.searchsorted(begins, rows)), 1)
        out[start:end, :4] = np.log1p(counts)
        out[start:end, 4] = np.log1p(100 * counts[:, :2].sum(axis=1) / n_words)
        out[start:end, 5] = counts[:, 0] > 0
        out[start:end, 6] = 1
    return out


def learn_lexicon(labelled: DataFrame, chance: float = 0.01) -> tuple[list[str], list[str]]:
    """Words and stems that set toxic texts apart, however rare they are.

    ``labelled`` holds ``text`` and ``toxic``; words inside quotation marks are left out. A term
    qualifies if its share among clean texts is under a fiftieth of that among toxic ones, and its
    likelihood ratio is so high that all terms together yield a chance find with probability
    ``chance``. A text counts by the two neighbours of one use of the term, and texts with the same
    ones count once, so that copies of a text, near ones too, prove hardly more than the text. Stems of four to six letters stand for families of inflected words; a
    stem that mostly repeats one word is left out.
    """
    totals = {int(r.toxic): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    if not n1 or not n0:
        return [], []
    direct = F.regexp_replace(F.lower("text"), f"[{QUOTES}][^{QUOTES}]{{0,240}}[{QUOTES}]", " ")
    texts = labelled.select("toxic", F.filter(F.split(direct, r"[^\p{L}]+"), lambda w: w != "").alias("words"))
    terms_of = lambda w: F.concat(F.array(w), F.transform(F.filter(F.array(*map(F.lit, STEM_LENGTHS)), lambda n: F.length(w) > n), lambda n: F.concat(F.substring(w, F.lit(1), n), F.lit("*"))))
    long_words = F.filter(F.array_distinct("words"), lambda w: F.length(w) >= STEM_LENGTHS[0])
    counted = texts.select("toxic", F.explode(F.array_distinct(F.flatten(F.transform(long_words, terms_of)))).alias("term"))
    counted = stored(counted.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).where("t > 2"))
    least = 2 * math.log(max(1, counted.count()) / chance)

    t, c, share = F.col("t"), F.col("c"), n1 / (n1 + n0)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    sure = (2 * (part(t, (t + c) * share) + part(c, (t + c) * (1 - share))) >= least) & (c / n0 < t / n1 / 50)
    before, after = F.concat(F.array(F.lit("")), "words"), F.concat(F.slice("words", F.lit(2), F.size("words")), F.array(F.lit("")))
    uses = texts.where("toxic = 1 AND size(words) > 0").select(F.xxhash64("words").alias("text"), F.inline(F.arrays_zip(F.col("words").alias("word"), before.alias("before"), after.alias("after"))))
    uses = uses.where(F.length("word") >= STEM_LENGTHS[0]).select("text", F.explode(terms_of(F.col("word"))).alias("term"), F.xxhash64("before", "after").alias("place"))
    uses = uses.join(counted.where(sure), "term").groupBy("term", "c", "t", "text").agg(F.min("place").alias("place"))
    places = uses.groupBy("term", "c", "t").agg(F.countDistinct("place").alias("places"))
    found = places.select("term", "c", F.least("t", "places").alias("t")).where(sure).orderBy("term").collect()

    whole = {r.term: r.t for r in found if r.term[-1] != "*"}
    best = defaultdict(int)
    for word, count in whole.items():
        for n in STEM_LENGTHS:
            best[word[:n]] = max(best[word[:n]], count)
    families = {r.term[:-1] for r in found if r.term[-1] == "*" and best[r.term[:-1]] < 0.7 * r.t}
    families = {s for s in families if not any(s[:n] in families for n in range(STEM_LENGTHS[0], len(s)))}
    return [w for w in whole if not any(w[:n] in families for n in STEM_LENGTHS)], sorted(families)


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, l2: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weighted logistic regression by Newton's method; ``l2`` counts as that many observations."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - l2 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 3000, lexicon_sample: int = 50_000, seed: int = 7) -> ToxicityModel:
    """Learn lexicon and weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The lexicon comes from about ``lexicon_sample`` texts of each label, the weights from about
    ``sample``, weighted to the shares of the labels; where there are fewer, all are used. Null texts and labels teach nothing; a document
    with both labels counts as toxic. If one of the labels is missing, every text gets the same
    score.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")

    def drawn_texts(size: int) -> DataFrame:
        """Texts of about ``size`` labels of each kind: a list of ids short enough to broadcast."""
        chosen = [drawn(known.where(F.col("toxic") == label), "doc_id", size, counts.get(label, 0), seed) for label in (0, 1)]
        return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")

    examples = drawn_texts(sample)
    words, stems = learn_lexicon(drawn_texts(lexicon_sample))
    automaton = build_automaton(words, stems)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        values = context_measures(texts, automaton)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, FEATURES), pa.int32()), pa.array(values.reshape(-1)))

    rows = examples.select("toxic", measured("text").alias("m")).toPandas()
    x = np.stack(rows.m.to_numpy()) if len(rows) else np.zeros((0, FEATURES))
    y = rows.toxic.to_numpy(np.float64)
    weight = np.where(y == 1, counts.get(1, 0) / max(1, (y == 1).sum()), counts.get(0, 0) / max(1, (y == 0).sum()))
    return ToxicityModel(tuple(words), tuple(stems), automaton, _fit_logistic(x, y, weight * len(y) / max(1, weight.sum())))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Estimated chance, 0 to 1, that a text is abusive. Null counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(context_measures(texts, model.automaton) @ model.weights, -30, 30))), pa.float64())

    return scored(text)
