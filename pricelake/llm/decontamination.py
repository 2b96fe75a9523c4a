"""Benchmark decontamination through a positional inverted index of the corpus.

``build_index`` stores, shard by shard, for every word the positions at which it stands.
``search_index`` looks up the words of the benchmark items, starts from the list of the
rarest word of each phrase and intersects the other lists shifted by their offsets. Shards
hold whole documents, so nothing is shuffled, and a stored index serves any number of searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.llm.textblocks import text_blocks, word_hashes

_WORD = np.zeros(256, np.bool_)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

INDEX_SCHEMA = "shard long, doc_ids array<long>, doc_starts binary, terms binary, term_starts binary, positions binary"
MATCH_SCHEMA = "shard long, row int, doc_id long, n_words long, item_ids array<string>, near_item_ids array<string>, starts array<int>, ends array<int>"


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of runs of whole texts: first row, end row, hashes, row offsets in words.

    Words are runs of digits, letters a-z in either case and anything beyond ASCII.
    """
    for start, end, data, offsets in text_blocks(column):
        words, _, _, rows = word_hashes(_LOWER[data], offsets, _WORD)
        yield start, end, words, rows


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Positional postings of every word of every text, as shards of about a megabyte of text.

    In a shard, ``terms`` are the sorted word hashes and ``positions`` the word positions,
    ordered by term and then place; ``doc_starts`` splits the positions into documents. A
    null text has no words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, words, rows in _words(batch.column(1)):
                order = np.argsort(words, kind="stable").astype(np.uint32)
                terms, first = np.unique(words[order], return_index=True)
                arrays = (rows.astype(np.uint32), terms, np.append(first, len(words)).astype(np.uint32), order)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([batch.column(0)[start:end].to_pylist()], pa.list_(pa.int64())), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)],
                    ["shard", "doc_ids", "doc_starts", "terms", "term_starts", "positions"])
                shard += 1

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(index, INDEX_SCHEMA)


@dataclass(frozen=True)
class Phrases:
    """Windows of the searched items: term numbers padded with -1, lengths, item numbers; and the vocabulary."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: tuple[str, ...]


def phrases_of(items: list[tuple[str, str]], width: int) -> Phrases:
    """All runs of ``width`` words of each (name, text); a shorter text is one phrase, one without words none."""
    names = tuple(sorted({name for name, _ in items}))
    number = {name: i for i, name in enumerate(names)}
    windows, lengths, owners = [np.zeros((0, width), np.uint64)], [], []
    for start, end, words, rows in _words(pa.array([text for _, text in items], pa.string())):
        for k in range(start, end):
            own = words[rows[k - start]:rows[k - start + 1]]
            if not len(own):
                continue
            found = np.lib.stride_tricks.sliding_window_view(own, width) if len(own) >= width else np.pad(own, (0, width - len(own)))[None]
            windows.append(found)
            lengths += [min(width, len(own))] * len(found)
            owners += [number[items[k][0]]] * len(found)
    table, sizes = np.concatenate(windows), np.array(lengths, np.int64)
    used = np.arange(width) < sizes[:, None] if len(sizes) else np.zeros((0, width), np.bool_)
    vocabulary = np.unique(table[used])
    return Phrases(vocabulary, np.where(used, np.searchsorted(vocabulary, table), -1), sizes, np.array(owners, np.int64), names)


def _lists(term_starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the postings of each term in turn, and the place in ``terms`` each belongs to."""
    sizes = term_starts[terms + 1] - term_starts[terms]
    owner = np.repeat(np.arange(len(terms)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return term_starts[terms][owner] + within, owner


def _search(phrases: Phrases, slop: int, doc_starts: np.ndarray, terms: np.ndarray, term_starts: np.ndarray, positions: np.ndarray):
    """Exact matches (start, end, item) and near matches (position, item) within one shard."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.lengths):
        return none, none, none, none, none
    place = np.minimum(np.searchsorted(terms, phrases.vocabulary), len(terms) - 1)
    place = np.append(np.where(terms[place] == phrases.vocabulary, place, -1), -2)
    local = place[phrases.terms]
    padding = np.arange(local.shape[1]) >= phrases.lengths[:, None]
    sizes = np.where(padding, 1 << 40, np.where(local < 0, 0, (term_starts[1:] - term_starts[:-1])[np.maximum(local, 0)]))
    rarest = np.argsort(sizes, axis=1, kind="stable")
    live = np.flatnonzero(sizes.min(axis=1) > 0)
    term_at = np.empty(len(positions), np.int64)
    term_at[positions] = np.repeat(np.arange(len(terms)), np.diff(term_starts))

    listed, owner = _lists(term_starts, local[live, rarest[live, 0]])
    window = live[owner]
    start = positions[listed] - rarest[window, 0]
    fits = (start >= 0) & (start + phrases.lengths[window] <= len(positions))
    start, window = start[fits], window[fits]
    for rank in range(1, local.shape[1]):
        offset = rarest[window, rank]
        over = padding[window, offset]
        kept = over | (term_at[np.where(over, 0, start + offset)] == local[window, offset])
        start, window = start[kept], window[kept]
    end = start + phrases.lengths[window]
    whole = np.searchsorted(doc_starts, start, side="right") == np.searchsorted(doc_starts, end - 1, side="right")
    start, end, window = start[whole], end[whole], window[whole]

    some = live[phrases.lengths[live] >= 4]
    listed, owner = _lists(term_starts, local[some, rarest[some, 0]])
    near, at = some[owner], positions[listed]
    keys = (np.repeat(np.arange(len(terms)), np.diff(term_starts)) << 32) + positions
    for rank in (1, 2, 3):
        wanted = local[near, rarest[near, rank]] << 32
        next_one = np.minimum(np.searchsorted(keys, wanted + np.maximum(at - slop, 0)), len(keys) - 1)
        kept = (keys[next_one] >= wanted) & (keys[next_one] <= wanted + at + slop)
        kept &= np.searchsorted(doc_starts, keys[next_one] & 0xFFFFFFFF, side="right") == np.searchsorted(doc_starts, at, side="right")
        near, at = near[kept], at[kept]
    return start, end, phrases.items[window], at, phrases.items[near]


def _search_block(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                doc_starts = np.frombuffer(shard["doc_starts"], np.uint32).astype(np.int64)
                start, end, item, at, near = _search(
                    phrases, slop, doc_starts, np.frombuffer(shard["terms"], np.uint64),
                    np.frombuffer(shard["term_starts"], np.uint32).astype(np.int64), np.frombuffer(shard["positions"], np.uint32).astype(np.int64))
                n = len(shard["doc_ids"])
                out = {"shard": [shard["shard"]] * n, "row": range(n), "doc_id": shard["doc_ids"], "n_words": np.diff(doc_starts)}
                empty: list = [[] for _ in range(n)]
                lists = {name: list(empty) for name in ("item_ids", "near_item_ids", "starts", "ends")}
                row_of = np.searchsorted(doc_starts, start, side="right") - 1
                near_row = np.searchsorted(doc_starts, at, side="right") - 1
                for row in np.unique(row_of):
                    own = row_of == row
                    covered = np.zeros(doc_starts[row + 1] - doc_starts[row] + 1, np.int64)
                    np.add.at(covered, start[own] - doc_starts[row], 1)
                    np.add.at(covered, end[own] - doc_starts[row], -1)
                    edges = np.diff(np.concatenate([[0], np.cumsum(covered) > 0]).astype(np.int8))
                    lists["starts"][row], lists["ends"][row] = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                    lists["item_ids"][row] = [phrases.names[i] for i in np.unique(item[own])]
                for row in np.unique(near_row):
                    lists["near_item_ids"][row] = [phrases.names[i] for i in np.unique(near[near_row == row])]
                yield pa.RecordBatch.from_pydict(out | lists, schema=schema)

    text, number = pa.list_(pa.string()), pa.list_(pa.int32())
    schema = pa.schema([("shard", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("item_ids", text), ("near_item_ids", text), ("starts", number), ("ends", number)])
    return index.mapInArrow(search, MATCH_SCHEMA)


def search_index(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 12, block_bytes: int = 32_000_000) -> DataFrame:
    """Where the phrases of ``items`` (``item_id``, ``text``) occur in the indexed documents.

    One row for each document: ``doc_id``, ``n_words``, ``item_ids`` (items of which a run of
    ``width`` words, or the whole of a shorter text, occurs), ``starts`` and ``ends`` (the
    covered words, as merged ranges) and ``near_item_ids`` (items of which the four rarest
    words of a phrase stand within ``slop`` words of the rarest). Items without id or words
    match nothing; rows with the same id are one item.

    Items go to the tasks in blocks of about ``block_bytes`` of text. With more than one
    block the index is stored once in the session's checkpoint folder, each block searches all
    its shards, and the ranges found are merged by document.
    """
    known = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    if blocks > 1:
        checkpoint_dir(index.sparkSession)
        index = index.checkpoint()
    found = None
    for block in range(blocks):
        own = known if blocks == 1 else known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        part = _search_block(index, phrases_of([(r.item_id, r.text) for r in own.collect()], width), slop)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        together = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        spans = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "ends"))))
        merged = F.aggregate(
            spans, F.array().cast("array<struct<starts:int,ends:int>>"),
            lambda done, new: F.when((F.size(done) > 0) & (F.element_at(done, -1)["ends"] >= new["starts"]), F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["starts"].alias("starts"), F.greatest(F.element_at(done, -1)["ends"], new["ends"]).alias("ends")))))
            .otherwise(F.concat(done, F.array(new))))
        found = found.groupBy("shard", "row", "doc_id", "n_words").agg(together("item_ids"), together("near_item_ids"), merged.alias("spans"))
        found = found.withColumn("starts", F.col("spans.starts")).withColumn("ends", F.col("spans.ends"))
    return found.select("doc_id", "n_words", "item_ids", "near_item_ids", "starts", "ends")
