"""Removal of byte passages that an earlier document already holds, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases, the same ones wherever the same text
stands. The dictionary of distinct phrases settles whole repeated stretches at once. What is
left are passages that begin or end inside a phrase: their 50-byte strings are compared one by
one, but only where shorter strings inside them also occur elsewhere.

Documents lie in blocks of bounded size. A block names each phrase or string once, however
often it holds it, and gets one flag back for each name, so that a passage in a third of all
documents costs no task more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.llm.textblocks import prefix_hashes, range_hashes, sums, window_hashes

TRIGGER_BYTES = 8
PHRASE_BYTES = 96
ANCHOR_BYTES = (24, 40)
BLOCK_BYTES = 2 << 20
PART_BYTES = 64 << 20


class _Block:
    """Documents of one block, end to end in the order of their ids.

    ``at`` holds the starts of the ``width``-byte strings not settled yet, ``found`` those
    of strings that an earlier document has.
    """

    def __init__(self, docs: pa.Table, width: int):
        docs = docs.sort_by("id")
        expand = zstandard.ZstdDecompressor()
        texts = [expand.decompress(x) for x in docs.column("packed").to_pylist()]
        sizes = np.array([len(x) for x in texts])
        self.given, self.ids, self.width = docs.column("given"), docs.column("id").to_numpy(), width
        self.offsets = np.append(0, np.cumsum(sizes))
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.prefix = prefix_hashes(self.data)
        self.row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.stops = np.maximum(self.offsets[1:] - width + 1, self.offsets[:-1])
        self.at = np.flatnonzero(np.arange(len(self.data)) < self.stops[self.row])
        self.found = [np.zeros(0, np.int64)]

    def phrases(self) -> np.ndarray:
        """For every string the hash of the phrase it starts in, which covers all strings that start there."""
        if not len(self.at):
            return np.zeros(0, np.uint64)
        triggers = np.flatnonzero(window_hashes(self.prefix, TRIGGER_BYTES) % np.uint64(PHRASE_BYTES) == 0)
        heads = self.offsets[:-1][self.stops > self.offsets[:-1]]
        starts = np.union1d(heads, triggers[triggers < self.stops[self.row[triggers]]])
        ends = np.minimum(np.append(starts[1:], len(self.data)), self.stops[self.row[starts]])
        return np.repeat(range_hashes(self.data, starts, ends + self.width - 1, self.prefix), ends - starts)

    def anchors(self, size: int) -> np.ndarray:
        """For every open string the smallest hash of the ``size``-byte strings in it: equal strings have equal anchors."""
        if not len(self.at):
            return np.zeros(0, np.uint64)
        least, span, wanted = window_hashes(self.prefix, size), 1, self.width - size + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        return least[self.at]

    def names(self, size: int) -> tuple[np.ndarray, ...]:
        """Distinct hashes, the smallest id with each, and for every run of open strings its length, hash number and id."""
        values, row = self.anchors(size) if size else self.phrases(), self.row[self.at]
        new = np.ones(len(values), np.bool_)
        new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        names, lead, which = np.unique(values[first], return_index=True, return_inverse=True)
        own = self.ids[row[first]]
        return names, own[lead], np.diff(np.append(first, len(values))), which, own

    def settle(self, size: int, elsewhere: np.ndarray) -> None:
        """Take in which of ``names(size)`` other blocks have (for phrases and whole strings: have in an earlier document)."""
        names, least, lengths, which, own = self.names(size)
        if size in ANCHOR_BYTES:
            self.at = self.at[np.repeat(elsewhere[which] | (np.bincount(which, minlength=len(names))[which] > 1), lengths)]
        else:
            late = np.repeat(elsewhere[which] | (own > least[which]), lengths)
            self.found.append(self.at[late])
            self.at = self.at[~late]

    def remains(self) -> pa.Table:
        edge = np.zeros(len(self.data) + 1, np.int64)
        at = np.concatenate(self.found)
        edge[at] += 1
        edge[at + self.width] -= 1
        covered = np.cumsum(edge)[:-1] > 0
        begins = covered.copy()
        begins[1:] &= ~covered[:-1] | (self.row[1:] != self.row[:-1])
        kept = [self.data[a:b][~covered[a:b]].tobytes() for a, b in zip(self.offsets[:-1], self.offsets[1:])]
        counts = (np.diff(self.offsets), sums(covered, self.offsets), sums(begins, self.offsets))
        return pa.Table.from_arrays([self.given, *(pa.array(x.astype(np.int64)) for x in counts), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def _held_elsewhere(group: pa.Table) -> pa.Table:
    """For each name of each block whether another block has it too, or has it in an earlier document if ids are given."""
    exact = group.column("least")[0].is_valid
    names = [np.frombuffer(x, np.uint64 if exact else np.uint32) for x in group.column("names").to_pylist()]
    values = np.concatenate(names)
    if exact:
        ids = np.frombuffer(b"".join(group.column("least").to_pylist()), np.int64)
        order = np.lexsort((ids, values))
        first = np.flatnonzero(np.append(True, np.diff(values[order]) != 0))
        flags = np.empty(len(values), np.bool_)
        flags[order] = ids[order] > np.repeat(ids[order][first], np.diff(np.append(first, len(values))))
    else:
        _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
        flags = counts[which] > 1
    ends = np.cumsum([len(x) for x in names])
    found = [flags[end - len(x):end].tobytes() for x, end in zip(names, ends)]
    return pa.Table.from_arrays([group.column("block"), group.column("size"), group.column("part"), pa.array(found, pa.binary())], ["block", "size", "part", "flags"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 50) -> DataFrame:
    """Bytes of each document outside strings of ``width`` bytes that a document with a smaller id also has.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the remaining UTF-8 bytes, which may begin or end inside a character). Null counts as
    empty. Whether an earlier document holds a string depends on the id alone, so rows with the
    same id remove nothing from each other; rows without an id come last.

    The comparison takes four steps: phrases, two lengths of shorter strings that only rule
    strings out, and the ``width``-byte strings that are left. Each step sends names from
    blocks to parts of the hash range and flags back.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    order = F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(F.col(id_column).cast("long").alias("given"), order.alias("id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("data"))
    total = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(shuffled, 1 + total // PART_BYTES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([squeeze.compress(x) for x in batch.column(3).to_pylist()], pa.binary())], names=["block", "given", "id", "packed"])

    # The compressed texts are dealt out by block once and then meet each step's flags where they lie.
    block = F.pmod(F.xxhash64("id", "data"), F.lit(1 + total // BLOCK_BYTES)).alias("block")
    packed = (
        texts.select(block, "given", "id", "data").mapInArrow(pack, "block long, given long, id long, packed binary")
        .repartition(shuffled, "block").sortWithinPartitions("block").persist(StorageLevel.DISK_ONLY)
    )

    def settled(docs: pa.Table, flags: pa.Table, sizes: tuple[int, ...]) -> _Block:
        block, flags = _Block(docs, width), flags.sort_by("part")
        for size in sizes:
            own = flags.filter(pc.equal(flags.column("size"), size)).column("flags")
            block.settle(size, np.frombuffer(b"".join(own.to_pylist()), np.bool_))
        return block

    def questions(size: int, before: tuple[int, ...]):
        exact = size not in ANCHOR_BYTES

        def ask(docs: pa.Table, flags: pa.Table) -> pa.Table:
            names, least, *_ = settled(docs, flags, before).names(size)
            edges = np.searchsorted((names >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
            filled = np.flatnonzero(np.diff(edges))

            def cut(values: np.ndarray) -> pa.Array:
                return pa.array([values[edges[p]:edges[p + 1]].tobytes() for p in filled], pa.binary())

            block = np.full(len(filled), docs.column("block")[0].as_py(), np.int64)
            # Names that only rule strings out may be short: a false match costs a comparison, not a result.
            columns = [cut(names), cut(least)] if exact else [cut(names.astype(np.uint32)), pa.nulls(len(filled), pa.binary())]
            return pa.Table.from_arrays([pa.array(filled, pa.int32()), pa.array(block), pa.array(np.full(len(filled), size, np.int32)), *columns], ["part", "block", "size", "names", "least"])

        return ask

    steps = (0, *(size for size in ANCHOR_BYTES if size < width), width)
    flags = spark.createDataFrame([], "block long, size int, part int, flags binary")
    for number, size in enumerate(steps):
        asked = packed.groupBy("block").cogroup(flags.groupBy("block")).applyInArrow(questions(size, steps[:number]), "part int, block long, size int, names binary, least binary")
        flags = flags.union(asked.groupBy("part").applyInArrow(_held_elsewhere, flags.schema)).checkpoint()

    return packed.groupBy("block").cogroup(flags.groupBy("block")).applyInArrow(
        lambda docs, flags: settled(docs, flags, steps).remains(), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
