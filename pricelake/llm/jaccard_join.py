"""Exact Jaccard join of documents on word n-grams, by PartEnum signatures.

Two sets of similar size that reach the threshold differ in a bounded number of elements. The
element domain is cut into more parts than that bound, or into few parts of which subsets are
enumerated, so that at least one part (or subset) holds the same elements in both sets. Its
hash is a signature that both sets share; every pair that shares one and is not yet known to
be in one component is verified on the n-grams themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.llm.components import block_cells, connected_components, stored
from pricelake.llm.textblocks import mix, text_blocks, word_hashes

_WORD = np.ones(256, np.bool_)
_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
ROWS_PER_TASK = 3_000_000
BLOCK = 1024
BINS = 256


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-gram hashes of every text that has words.

    Words are separated by ASCII white space and compared with A-Z lower-cased; a text of
    fewer than ``width`` words has its whole sequence as the only n-gram.
    """
    for start, end, data, offsets in text_blocks(column):
        words, _, _, rows = word_hashes(_LOWER[data], offsets, _WORD)
        grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(grams)]
        grams = mix(grams)
        for row in range(end - start):
            n = rows[row + 1] - rows[row]
            if n >= width:
                yield start + row, np.unique(grams[rows[row]:rows[row + 1] - width + 1])
            elif n:
                value = np.uint64(n)
                with np.errstate(over="ignore"):
                    for word in words[rows[row]:rows[row + 1]]:
                        value = value * np.uint64(0x9E3779B97F4A7C15) + word
                yield start + row, mix(np.array([value], np.uint64))


def set_id(grams: np.ndarray) -> int:
    """A 63-bit name of a set: equal sets have equal names."""
    return int(mix(np.array([mix(grams + np.uint64(1)).sum() + np.uint64(len(grams))], np.uint64))[0] >> np.uint64(1))


@lru_cache(maxsize=None)
def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each band, and how far the sets of a pair may differ whose smaller one lies in the band.

    A set and any larger one that reaches ``percent`` lie in the same or in neighbouring bands.
    """
    starts, bounds, low = [], [], 1
    while low <= largest:
        high = 100 * low // percent
        starts.append(low)
        bounds.append((100 - percent) * (high + 100 * high // percent) // (100 + percent))
        low = high + 1
    return np.array(starts), np.array(bounds)


@lru_cache(maxsize=None)
def _subsets(parts: int, size: int) -> np.ndarray:
    return np.array(list(combinations(range(parts), size)))


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Signature hashes of one sorted set, for its own size band and the one below.

    A pair that reaches ``percent`` agrees in at least ``spare`` parts. Parts without elements
    say nothing and are left out, unless there are so many that a pair might agree in these only.
    """
    largest = 1 << max(10, int(len(grams)).bit_length() + 1)
    starts, bounds = size_bands(percent, largest)
    own = int(np.searchsorted(starts, len(grams), side="right")) - 1
    values, out = mix(grams ^ np.uint64(0x94D049BB133111EB)), []
    for band in (own, own - 1) if own else (own,):
        bound = int(bounds[band])
        few = bound < 8
        spare = 1 if not bound else (3 if bound == 1 else 2) if few else 4 + bound // 12
        parts = bound + spare
        edges = np.searchsorted((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        total = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        held, filled = total[edges[1:]] - total[edges[:-1]], np.diff(edges) > 0
        if few:
            chosen = _subsets(parts, spare)
            held, names = held[chosen].sum(axis=1), np.arange(len(chosen))
        else:
            names = np.flatnonzero(filled)
            held = held[filled]
            if parts - len(names) >= spare:
                names, held = np.append(names, parts), np.append(held, np.uint64(0))
        out.append(mix(held ^ mix(names.astype(np.uint64) + np.uint64((band << 24) + 1))))
    return np.concatenate(out)


def _document_sets(docs: DataFrame, width: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = np.zeros(batch.num_rows, np.int64), np.full(batch.num_rows, -1, np.int64)
            for row, grams in shingle_sets(batch.column(1), width):
                sizes[row], names[row] = len(grams), set_id(grams)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(names, mask=names < 0), batch.column(2)], ["id", "size", "set", "hash"])

    return docs.select("id", "text", F.xxhash64("text").alias("hash")).mapInArrow(describe, "id long, size long, set long, hash long")


def _set_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One text for each set: that of the document ``chosen`` names by ``id`` and ``hash``, or of any row if none has an id."""
    named = docs.join(chosen.where("id IS NOT NULL"), ["id", "hash"])
    loose = docs.where("id IS NULL").groupBy("hash").agg(F.first("text").alias("text")).join(chosen.where("id IS NULL"), "hash")
    return named.select("set", "text").union(loose.select("set", "text"))


def _signature_rows(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``signature`` and ``set`` of all documents; a task names each distinct set once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for _, grams in shingle_sets(batch.column(1), width):
                name = set_id(grams)
                if name not in seen:
                    seen.add(name)
                    found.append(signatures(grams, percent))
                    names.append(np.full(len(found[-1]), name))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(names))], ["signature", "set"])

    return docs.mapInArrow(sign, "signature long, set long")


def _shared(rows: DataFrame, parts: int) -> DataFrame:
    """Signatures that two or more distinct sets have, with these sets and the first of them as ``pivot``."""

    def collide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not columns:
            return
        signature, names = (np.concatenate(x) for x in zip(*columns))
        del columns
        order = np.lexsort((names, signature))
        signature, names = signature[order], names[order]
        new = np.ones(len(names), np.bool_)
        new[1:] = (signature[1:] != signature[:-1]) | (names[1:] != names[:-1])
        signature, names = signature[new], names[new]
        first = np.flatnonzero(np.diff(signature, prepend=signature[:1] - 1))
        sizes = np.diff(np.append(first, len(names)))
        many = np.repeat(sizes > 1, sizes)
        pivot = np.repeat(names[first], sizes)
        for at in range(0, len(names), 1 << 18):
            cut = slice(at, at + (1 << 18))
            kept = many[cut]
            yield pa.RecordBatch.from_arrays([pa.array(x[cut][kept]) for x in (signature, names, pivot)], ["signature", "set", "pivot"])

    return rows.repartition(parts, "signature").mapInArrow(collide, "signature long, set long, pivot long")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the set pairs ``a``, ``b`` whose n-grams reach the threshold; ``texts`` has one text for each set."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        known, out = dict(shingle_sets(left, width)), np.zeros(len(left), np.bool_)
        for row, grams in shingle_sets(right, width):
            both = len(np.intersect1d(known[row], grams, assume_unique=True))
            out[row] = 100 * both >= percent * (len(known.pop(row)) + len(grams) - both)
        return pa.array(out)

    left, right = texts.select(F.col("set").alias("a"), F.col("text").alias("left")), texts.select(F.col("set").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(alike("left", "right")).select("a", "b")


def _profiles(texts: DataFrame, width: int) -> DataFrame:
    """Set size and element counts in ``BINS`` equal parts of the domain, by set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, len(grams), np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes()) for row, grams in shingle_sets(batch.column(1), width)]
            rows, sizes, counts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary())], ["set", "size", "profile"])

    return texts.select("set", "text").mapInArrow(profile, "set long, size long, profile binary")


def _possible(rows: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Set pairs of different ``root`` under one signature whose profiles do not rule out a link.

    Two sets differ in at least as many elements as their counts differ, bin by bin. Most
    pairs of a large group end here, inside the task. With ``most``, a set names only so many
    others of a cell, those with the closest profiles.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell").combine_chunks()
        cell, names, roots, sizes, own = (table.column(c).to_numpy() for c in ("cell", "set", "root", "size", "own"))
        profiles = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
        edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(edges[:-1], edges[1:]):
            two_blocks = own[start:end].min() != own[start:end].max()
            for row in range(start, end - 1):
                others = np.arange(row + 1, end)
                others = others[(roots[others] != roots[row]) & (not two_blocks or own[others] != own[row])]
                bound = (100 - percent) * (sizes[others] + sizes[row]) // (100 + percent)
                apart = np.abs(profiles[others] - profiles[row]).sum(axis=1)
                closest = np.argsort(apart, kind="stable")[:most]
                others = others[closest][apart[closest] <= bound[closest]]
                left.append(np.minimum(names[others], names[row]))
                right.append(np.maximum(names[others], names[row]))
        pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
        return pa.Table.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

    cells = block_cells(rows, ["signature"], "set", BLOCK).select("cell", "set", "root", "size", "own", "profile")
    parts = cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    parts = max(int(parts), 1 + rows.count() // (16 * BLOCK))
    return cells.groupBy(F.pmod("cell", F.lit(parts)).alias("part")).applyInArrow(compare, "a long, b long").distinct()


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Set size and component of every document: ``id``, ``size``, ``component``.

    Documents link if the common n-grams of ``width`` words make up ``percent`` of all theirs.
    ``component`` is the smallest id that links lead to. Null texts and texts without words
    have size 0 and link with nothing. Copies of a set are one node. Rows without an id take
    part like others but lend no id to their component.

    Sets that share a signature are first compared with one of them, the pivot. What that
    leaves in different components is compared block by block: first each set with the closest
    one, then with the eight closest, at last with all. A group of near copies is so joined by
    a few links for each set, not by all its pairs, and no link between components is missed.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = _document_sets(docs, width).checkpoint()
    parts = 1 + (sets.agg(F.sum("size")).first()[0] or 0) // (2 * ROWS_PER_TASK)
    shared = _shared(_signature_rows(docs, width, percent), parts).checkpoint()

    chosen = sets.where("set IS NOT NULL").groupBy("set").agg(F.min(F.struct(F.col("id").isNull(), "id", "hash")).alias("least")).select("set", "least.id", "least.hash")
    texts = _set_texts(docs.withColumn("hash", F.xxhash64("text")), chosen.join(shared.select("set").distinct(), "set")).checkpoint()
    stars = shared.where("set != pivot").select(F.col("pivot").alias("a"), F.col("set").alias("b")).distinct()
    links = _verified(stars, texts, width, percent).checkpoint()

    profiles = _profiles(texts, width).checkpoint()
    roots = connected_components(links)
    for most in (1, 8, None):
        placed = shared.join(roots, F.col("set") == F.col("node"), "left").select("signature", "set", "pivot", F.coalesce("component", "set").alias("root"))
        mixed = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("signature")
        rest = stored(placed.where("set != pivot").join(mixed, "signature").select("signature", "set", "root"))
        if rest.isEmpty():
            break
        links = stored(links.union(_verified(_possible(rest.join(profiles, "set"), percent, most), texts, width, percent)))
        roots = connected_components(links)

    named = chosen.join(roots, F.col("set") == F.col("node"), "left").select("set", "id", F.coalesce("component", "set").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component"))
    return (
        sets.join(named.join(least, "root").select("set", "component"), "set", "left")
        .select("id", "size", F.coalesce("component", "id").alias("component"))
    )
