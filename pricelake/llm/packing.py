"""Packing of documents into training sequences of equal capacity.

Best fit with conflicts: open sequences are kept in order of the room left. A document goes
to the one with the least sufficient room, unless that already holds a copy of it or enough
of its source; the search then moves on to the next larger room. Every character is packed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 96
PACKED_SCHEMA = "sequence_id string, n_chars long, doc_ids array<long>, starts array<long>, lengths array<long>, text string"


class OpenBins:
    """Bins ordered by residual room, in blocks that know which conflicts all their bins share."""

    def __init__(self) -> None:
        self.blocks: list[list[tuple[int, int]]] = []
        self.tops: list[int] = []
        self.shared: list[int] = []
        self.conflicts: list[int] = []

    def _refresh(self, at: int) -> None:
        block = self.blocks[at]
        if not block:
            del self.blocks[at], self.tops[at], self.shared[at]
            return
        self.tops[at] = block[-1][0]
        shared = -1
        for _, number in block:
            shared &= self.conflicts[number]
        self.shared[at] = shared

    def take(self, size: int, mask: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of the tightest bin with room for ``size`` and no bit of ``mask``."""
        for at in range(bisect_left(self.tops, size), len(self.blocks)):
            if self.shared[at] & mask:
                continue
            block = self.blocks[at]
            for i in range(bisect_left(block, (size, -1)), len(block)):
                if not self.conflicts[block[i][1]] & mask:
                    found = block.pop(i)
                    self._refresh(at)
                    return found
        return None

    def put(self, room: int, number: int) -> None:
        at = min(bisect_left(self.tops, room), len(self.blocks) - 1)
        if at < 0:
            self.blocks, self.tops, self.shared, at = [[]], [0], [0], 0
        insort(self.blocks[at], (room, number))
        if len(self.blocks[at]) > BLOCK:
            half = self.blocks[at][BLOCK // 2:]
            del self.blocks[at][BLOCK // 2:]
            self.blocks.insert(at + 1, half)
            self.tops.insert(at + 1, 0)
            self.shared.insert(at + 1, 0)
            self._refresh(at + 1)
        self._refresh(at)


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, source_share: float) -> list[int]:
    """The bin of each item, largest items first; no item may exceed ``capacity``.

    Two items of one cluster never share a bin. A source that fills ``source_share`` of the
    capacity gets no more of that bin. None as source or cluster conflicts with nothing.
    """
    often = Counter(c for c in clusters if c is not None)
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    cluster_bit = {c: 1 << (len(source_bit) + i) for i, c in enumerate(c for c, n in often.items() if n > 1)}
    bins, out = OpenBins(), [0] * len(sizes)
    held: dict[tuple[int, object], int] = defaultdict(int)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, own = sizes[item], sources[item], cluster_bit.get(clusters[item], 0)
        found = bins.take(size, own | source_bit.get(source, 0))
        if found is None:
            found = (capacity, len(bins.conflicts))
            bins.conflicts.append(0)
        room, number = found
        bins.conflicts[number] |= own
        held[number, source] += size
        if source is not None and held[number, source] >= source_share * capacity:
            bins.conflicts[number] |= source_bit[source]
        if room > size:
            bins.put(room - size, number)
        out[item] = number
    return out


def pack_documents(
    docs: DataFrame,
    capacity: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    source_share: float = 0.5,
    shard_chars: int = 16_000_000,
) -> DataFrame:
    """Sequences of at most ``capacity`` characters that together hold every text once.

    A text longer than ``capacity`` is cut into full sequences and a rest. Returns
    ``sequence_id``, ``n_chars``, and in packed order ``doc_ids``, ``starts`` and ``lengths``
    (the range of each document's text, in characters) and the joined ``text``. Equal texts
    are copies and never share a sequence. Null and empty texts take no room and appear
    nowhere. Documents are dealt by hash to shards of about ``shard_chars``, each packed in
    one task, so no source or group of copies meets in one place.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.col(source_column).cast("string").alias("source")).where("text != ''")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + total // shard_chars

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        ids, texts, sources = (table.column(name).to_pylist() for name in ("id", "text", "source"))
        pieces = [(i, start, min(capacity, len(text) - start)) for i, text in enumerate(texts) for start in range(0, len(text), capacity)]
        numbers = best_fit([n for _, _, n in pieces], [sources[i] for i, _, _ in pieces], [texts[i] for i, _, _ in pieces], capacity, source_share)
        rows: list[list] = [[] for _ in range(max(numbers, default=-1) + 1)]
        for number, piece in zip(numbers, pieces):
            rows[number].append(piece)
        shard = table.column("shard")[0].as_py()
        return pa.Table.from_pydict({
            "sequence_id": [f"{shard}-{number}" for number in range(len(rows))],
            "n_chars": [sum(n for _, _, n in row) for row in rows],
            "doc_ids": [[ids[i] for i, _, _ in row] for row in rows],
            "starts": [[start for _, start, _ in row] for row in rows],
            "lengths": [[n for _, _, n in row] for row in rows],
            "text": ["".join(texts[i][start:start + n] for i, start, n in row) for row in rows],
        }, schema=schema)

    numbers = pa.list_(pa.int64())
    schema = pa.schema([("sequence_id", pa.string()), ("n_chars", pa.int64()), ("doc_ids", numbers), ("starts", numbers), ("lengths", numbers), ("text", pa.string())])
    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("id", F.length("text")), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(pack, PACKED_SCHEMA)
