"""Text quality from positive-unlabelled learning.

A small network over surface measures of a text is trained on texts trusted to be good and
on unlabelled web text, minimising the non-negative unbiased risk for an estimated share of
good texts. No text needs to be marked as bad for the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.textblocks import drawn, mix, sums, text_blocks, word_hashes

_LETTER = np.zeros(256, np.bool_)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SPACE = np.zeros(256, np.bool_)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CLASSES = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "line": (10,),
    "stop": b".,;:'\"()-?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~!",
}
FEATURES = 5 + len(_CLASSES) + 3


@dataclass(frozen=True)
class QualityModel:
    """Feature means and deviations, layer weights, and the share of good texts assumed in the fit."""

    center: np.ndarray
    spread: np.ndarray
    layers: tuple[tuple[np.ndarray, np.ndarray], ...]
    prior: float


def _distinct(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys of each row."""
    if not len(keys):
        return np.zeros(n)
    order = np.argsort(mix(keys ^ mix(rows.astype(np.uint64) + np.uint64(1))))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), np.bool_)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return np.bincount(rows[new], minlength=n).astype(np.float64)


def text_measures(column: pa.Array) -> np.ndarray:
    """Surface measures, one row for each text: length, character classes, word lengths, repetition."""
    out = np.zeros((len(column), FEATURES), np.float32)
    for start, end, data, offsets in text_blocks(column):
        size = np.maximum(np.diff(offsets), 1)
        words, begins, ends, rows = word_hashes(data, offsets, ~_SPACE)
        n_words = np.diff(rows)
        per = np.maximum(n_words, 1)
        row_of = np.repeat(np.arange(end - start), n_words)
        lengths = (ends - begins).astype(np.float64)
        mean_length = sums(lengths, rows) / per
        same = np.zeros(len(words))
        same[1:] = words[1:] == words[:-1]
        pairs = mix(words[:-1]) ^ words[1:] if len(words) > 1 else words[:0]
        inside = row_of[1:] == row_of[:-1]
        letters = np.maximum(sums(_LETTER[data], offsets), 1)
        counts = np.zeros(256, np.int8)
        measures = [np.log1p(np.diff(offsets)), letters / size, mean_length, np.sqrt(np.maximum(sums(lengths ** 2, rows) / per - mean_length ** 2, 0)), np.log1p(n_words)]
        for name, members in _CLASSES.items():
            counts[:] = 0
            counts[list(members)] = 1
            measures.append(sums(counts[data], offsets) / (letters if name == "upper" else size))
        measures.append(_distinct(words, row_of, end - start) / per ** 0.8)
        measures.append(_distinct(pairs[inside], row_of[1:][inside], end - start) / np.maximum(n_words - 1, 1))
        measures.append(sums(same, rows) / per)
        out[start:end] = np.stack(measures, axis=1)
    return out


def _forward(x: np.ndarray, layers: tuple) -> list[np.ndarray]:
    """Activations of every layer; the last holds the logits."""
    out = [x]
    for i, (weights, bias) in enumerate(layers):
        x = x @ weights + bias
        out.append(np.maximum(x, 0) if i < len(layers) - 1 else x)
    return out


def fit_non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 32, steps: int = 3000, batch: int = 512, rate: float = 0.003, decay: float = 1e-4, seed: int = 7,
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Layers minimising ``prior * R+(P) + max(0, R-(U) - prior * R-(P))`` with the logistic loss.

    Where the second part of a batch falls below zero the network has started to learn the
    unlabelled texts by heart; the step then goes the other way on that part alone.
    """
    draw = np.random.default_rng(seed)
    width = positive.shape[1]
    layers = [[draw.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden)], [draw.normal(0, hidden ** -0.5, (hidden, 1)), np.zeros(1)]]
    moments = [[[np.zeros_like(p), np.zeros_like(p)] for p in layer] for layer in layers]
    for step in range(1, steps + 1):
        p = positive[draw.integers(0, len(positive), batch)]
        u = unlabelled[draw.integers(0, len(unlabelled), batch)]
        acts = _forward(np.concatenate([p, u]), layers)
        logits = acts[-1][:, 0]
        chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        as_negative = np.logaddexp(0, logits)
        negative_risk = as_negative[batch:].mean() - prior * as_negative[:batch].mean()
        slope = np.concatenate([-prior * chance[:batch], chance[batch:]]) / batch
        if negative_risk < 0:
            slope = -slope
        else:
            slope[:batch] += prior * (chance[:batch] - 1) / batch
        back = slope[:, None]
        for i in (1, 0):
            gradients = (acts[i].T @ back + decay * layers[i][0], back.sum(axis=0))
            back = (back @ layers[i][0].T) * (acts[i] > 0)
            for k, gradient in enumerate(gradients):
                first, second = moments[i][k]
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                layers[i][k] = layers[i][k] - rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return tuple((weights, bias) for weights, bias in layers)


def _measures_of(texts: DataFrame) -> np.ndarray:
    """Measures of a bounded number of texts."""

    @F.arrow_udf("array<float>")
    def measured(column: pa.Array) -> pa.Array:
        values = text_measures(column)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, FEATURES), pa.int32()), pa.array(values.reshape(-1), pa.float32()))

    rows = texts.select(measured("text").alias("m")).toPandas()
    return np.stack(rows.m.to_numpy()).astype(np.float64) if len(rows) else np.zeros((0, FEATURES))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 6000, seed: int = 7) -> QualityModel:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Trusted texts are those labelled 1; the unlabelled ones are drawn from all of ``docs``
    whatever their label. The labels give the share of good texts. About ``sample`` texts of
    either kind are measured for the fit. Without trusted or other texts every text gets that
    share, or one half, as its score.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    share, trusted = known.agg(F.avg("quality"), F.count_if(F.col("quality") == 1)).first()
    prior = min(max(0.5 if share is None else float(share), 0.01), 0.99)
    chosen = F.broadcast(drawn(known.where("quality = 1"), "doc_id", sample, trusted, seed).select("doc_id"))
    texts = docs.select("doc_id", "text")
    positive, unlabelled = _measures_of(texts.join(chosen, "doc_id")), _measures_of(drawn(texts, "doc_id", sample, docs.count(), seed + 1))
    if not len(positive) or not len(unlabelled):
        flat = (np.zeros((FEATURES, 1)), np.full(1, np.log(prior / (1 - prior))))
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), (flat,), prior)
    center, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    layers = fit_non_negative_risk(*(np.clip((x - center) / spread, -6, 6) for x in (positive, unlabelled)), prior, seed=seed)
    return QualityModel(center, spread, layers, prior)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Estimated chance, 0 to 1, that a text is good. Null counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        x = np.clip((text_measures(texts) - model.center) / model.spread, -6, 6)
        logits = _forward(x, model.layers)[-1][:, 0]
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return scored(text)
