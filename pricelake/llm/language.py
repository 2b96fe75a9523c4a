"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over every training text. The weights are fitted by
follow-the-regularised-leader with L1 and L2 penalties on a bounded sample per language,
and a temperature fitted on held-back sample texts turns the logits into calibrated scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.textblocks import code_points, letter_table, sums, text_blocks

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: Relative term frequencies are small; this brings the feature values near one.
SCALE = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """Class names, n-gram weights already multiplied by inverse document frequency, biases, temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed character n-grams of a block, one pair of (buckets, row offsets) for each order.

    Letters are lower-cased; anything else separates words and counts as a space.
    Runs of separators count once, so markup or numbers do not drown the letters.
    """
    codes, rows = code_points(data, offsets)
    letters = letter_table()[np.minimum(codes, 0xFFFF)]
    keep = np.ones(len(letters), np.bool_)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
    before = np.zeros(len(letters) + 1, np.int64)
    np.cumsum(keep, out=before[1:])
    letters, rows = letters[keep], before[rows]
    value = np.zeros(len(letters), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        value = value[:len(letters) - order + 1] * np.uint32(0x01000193) + letters[order - 1:] + np.uint32(order)
        if order in ORDERS:
            hashed = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            ends = np.maximum(rows[1:] - order + 1, rows[:-1])
            yield hashed, np.stack([np.minimum(rows[:-1], len(hashed)), np.minimum(ends, len(hashed))])


def _row_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """All hashed n-grams of each row of a block."""
    grams = list(_ngrams(data, offsets))
    for row in range(len(offsets) - 1):
        yield np.concatenate([hashed[span[0, row]:span[1, row]] for hashed, span in grams])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of the single column ``text`` each n-gram bucket occurs, and the number of texts.

    Each task adds up its own texts; the sums of the tasks are added in a few
    tasks more, so memory stays at one row of counts whatever the input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, stamp = np.zeros((1 << BUCKET_BITS) + 1, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                for buckets in _row_buckets(data, offsets):
                    order = np.arange(len(buckets))
                    stamp[buckets] = order
                    total[buckets[stamp[buckets] == order]] += 1
                    total[-1] += 1
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.frombuffer(row.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([total.tobytes()], pa.binary())})

    parts = texts.mapInArrow(count, "counts binary").repartition(8).mapInArrow(add, "counts binary").collect()
    total = sum((np.frombuffer(row.counts, np.int64) for row in parts), np.zeros((1 << BUCKET_BITS) + 1, np.int64))
    return total[:-1], int(total[-1])


def _sampled_features(sample: DataFrame) -> pd.DataFrame:
    """Sparse n-gram shares of each sampled text, and of one short piece of it, so short texts are learned too."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"lang": [], "part": [], "buckets": [], "shares": []}
            langs, parts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for start, _, data, offsets in text_blocks(batch.column(0)):
                for row, buckets in enumerate(_row_buckets(data, offsets), start):
                    third = len(buckets) // 3
                    at = parts[row] % max(1, third - 40)
                    piece = np.concatenate([buckets[i * third + at:i * third + at + 10 + parts[row] % 40] for i in range(3)])
                    for values in (buckets, piece):
                        if len(values):
                            found, counts = np.unique(values, return_counts=True)
                            out["lang"].append(langs[row])
                            out["part"].append(parts[row])
                            out["buckets"].append(found.astype(np.int32))
                            out["shares"].append((counts / len(values)).astype(np.float32))
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    schema = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
    return sample.mapInArrow(extract, "lang string, part long, buckets array<int>, shares array<float>").toPandas()


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def _fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, l1: float, l2: float, rate: float, epochs: int, seed: int) -> np.ndarray:
    """Weights (buckets and a bias row, by class) after ``epochs`` passes of per-coordinate FTRL-proximal."""
    width = (1 << BUCKET_BITS) + 1
    z, squares = np.zeros((width, classes)), np.zeros((width, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1.0 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            current = weights(at)
            error = _softmax(values @ current)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) * rate ** -1 * current
            squares[at] = grown
    return weights(slice(None))


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = 400,
    l1: float = 0.02,
    l2: float = 0.01,
    rate: float = 0.5,
    epochs: int = 4,
    seed: int = 7,
) -> LanguageModel:
    """Fit a model on the ``text`` and non-null ``lang`` of ``docs``.

    Document frequencies cover all rows. The weights are fitted on about
    ``sample_per_language`` texts of each language, drawn by a hash of the text, of
    which every fifth only serves to fit the temperature. Null texts teach nothing.
    """
    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    frequency, n = document_frequencies(known.select("text"))
    idf = np.log((1 + n) / (1 + frequency)) + 0.1
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000))
    limit = F.create_map(*[x for lang, count in counts.items() for x in (F.lit(lang), F.lit(1e6 * sample_per_language / count))])
    sampled = _sampled_features(known.where(draw < limit[F.col("lang")]).select("text", "lang", draw.alias("part")))
    fitted, held = [], []
    for lang, part, buckets, shares in sampled.itertuples(index=False):
        at = np.append(np.asarray(buckets), 1 << BUCKET_BITS)
        row = (at, np.append(SCALE * np.asarray(shares) * idf[at[:-1]], 1.0), languages.index(lang))
        (held if part % 5 == 0 else fitted).append(row)
    weights = _fit_ftrl(fitted, len(languages), l1, l2, rate, epochs, seed)
    logits = np.array([values @ weights[at] for at, values, _ in held or fitted]).reshape(-1, len(languages))
    labels = np.array([label for _, _, label in held or fitted], np.int64)
    return LanguageModel(
        languages,
        (SCALE * weights[:-1] * idf[:, None]).astype(np.float32),
        weights[-1].astype(np.float32),
        _fit_temperature(logits, labels),
    )


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, on a grid from 0.05 to 20, at which held-back texts are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 120)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (the calibrated probability of that language).

    A null text, or one without any letter, gives ``und`` and 0; so does every text when
    the model has seen no language.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for start, end, data, offsets in text_blocks(texts):
            logits, grams = np.zeros((end - start, len(model.languages))), np.zeros(end - start)
            for hashed, span in _ngrams(data, offsets):
                bounds = span.T.reshape(-1)
                for k in range(len(model.languages)):
                    logits[:, k] += sums(model.weights[:, k][hashed], bounds)[::2]
                grams += span[1] - span[0]
            chance = _softmax((logits / np.maximum(grams, 1)[:, None] + model.bias) / model.temperature)
            best[start:end], score[start:end] = chance.argmax(axis=1), chance.max(axis=1)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(np.minimum(score, 1.0))], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted(text)).otherwise(unknown)
