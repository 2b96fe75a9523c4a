"""Token files: documents as frequency-ranked ids in byte-aligned variable-length coding.

Ids are replaced by their rank in the corpus, so that the commonest 256 take one byte. Data
bytes and control bytes are kept apart: a control byte holds the lengths of four ids, and
looking it up in a table gives their places among the data bytes without a branch.

A folder of token files holds three Parquet tables: ``blocks`` (runs of whole documents in
order, with their ids and lengths), ``shards`` (where each file of blocks starts in the
corpus) and ``ranking`` (the id of every rank).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.llm.textblocks import text_blocks

BLOCK_IDS = 1 << 20
SHARD_IDS = 1 << 25
_CHUNK = 1 << 16
#: For every control byte, the lengths in bytes of the four ids it stands for.
_LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ids."""
    ids = ids.astype("<u4")
    extra = (ids > 0xFF).astype(np.uint8) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control.tobytes(), ids.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def decode_ids(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    values = np.frombuffer(data, np.uint8)
    ids = values[starts].astype(np.uint32)
    for place in (1, 2, 3):
        longer = np.flatnonzero(lengths > place)
        ids[longer] |= values[starts[longer] + place].astype(np.uint32) << np.uint32(8 * place)
    return ids


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``starts[i]`` to ``starts[i] + lengths[i]``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _can_cut(data: np.ndarray) -> np.ndarray:
    """Whether a text can be cut before each of its bytes without changing its tokens.

    That is so before a blank or line break after a word: no token of the splitting pattern
    reaches from other characters into white space. After characters of three bytes and more,
    which may be white space, no cut is made.
    """
    cut = np.zeros(len(data), np.bool_)
    cut[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    cut[2:] |= (data[1:-1] >= 0x80) & (data[1:-1] < 0xC0) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    return cut & ((data == 0x20) | (data == 0x0A))


class WordTokenizer:
    """Encodes texts by a byte-level vocabulary, each different word once.

    ``definition`` is the JSON of a tokenizer whose tokens spell their text in byte letters and
    whose pattern keeps white space at the front of a token.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self.bytes = np.zeros(self.size, np.int64)
        for token, number in vocabulary.items():
            self.bytes[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Add the ids of new words, encoded many at a time; token lengths tell where each word ends."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data, sizes = memoryview(data), np.diff(offsets)
        apart = np.flatnonzero(~_can_cut(np.frombuffer(data, np.uint8)[:offsets[-1]])[offsets[:-1]])
        edges = np.unique(np.concatenate([apart, np.searchsorted(offsets, np.arange(offsets[0], offsets[-1], _CHUNK)), [len(words)]]))
        texts = [str(data[offsets[a]:offsets[b]], "utf-8") for a, b in zip(edges[:-1], edges[1:])]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(sizes)) + 1
        lengths = np.diff(ends, prepend=0)
        self.starts = np.append(self.starts, len(self.ids) + ends - lengths)
        self.lengths, self.ids = np.append(self.lengths, lengths), np.append(self.ids, ids)
        self.words = pa.concat_arrays([self.words, words])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, ids and number of ids by row, for runs of whole texts; null counts as empty."""
        for start, end, data, offsets in text_blocks(column, 8 << 20):
            cut = _can_cut(data)
            cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
            first = np.flatnonzero(cut)
            if not len(first):
                yield start, np.zeros(0, np.uint32), np.zeros(end - start, np.int64)
                continue
            edges = np.append(first, len(data)).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
            if len(self.ids) > 1 << 24:
                self._forget()
            known = pc.fill_null(pc.index_in(words.dictionary, self.words), -1).to_numpy().copy()
            new = np.flatnonzero(known < 0)
            if len(new):
                known[new] = len(self.words) + np.arange(len(new))
                self._learn(words.dictionary.take(pa.array(new)))
            which = known[words.indices.to_numpy()]
            lengths = self.lengths[which]
            total = np.append(0, np.cumsum(lengths))
            yield start, self.ids[_places(self.starts[which], lengths)], np.diff(total[np.searchsorted(first, offsets)])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, definition: str, end_id: int | None = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``planes`` of every document: its ids, ``end_id`` last if given.

    ``planes`` holds the lowest bytes of all ids, then the next ones, as many as the largest
    id needs; so they compress well. A null text is empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.zeros(0 if end_id is None else 1, np.uint32) + np.uint32(end_id or 0)
        for batch in batches:
            planes, counts = [], []
            for _, ids, lengths in _tokenizer(definition).encode(batch.column(1)):
                ends = np.cumsum(lengths)
                for a, b in zip(ends - lengths, ends):
                    own = np.append(ids[a:b], tail)
                    width = max(1, -(-int(own.max(initial=0)).bit_length() // 8))
                    planes.append(own.view(np.uint8).reshape(-1, 4)[:, :width].T.tobytes())
                    counts.append(len(own))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(planes, pa.binary())], ["doc_id", "n_tokens", "planes"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(encode, "doc_id long, n_tokens long, planes binary")


def _ids(planes: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 4), np.uint8)
    if count:
        width = len(planes) // count
        out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    return out.view("<u4")[:, 0]


def _ranking(tokens: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first and equally frequent ones by number; bounded by the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, planes in zip(batch.column(0).to_numpy(), batch.column(1)):
                own = np.bincount(_ids(planes.as_buffer(), n))
                if len(own) > len(total):
                    total = np.append(total, np.zeros(len(own) - len(total), np.int64))
                total[:len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = tokens.select("n_tokens", "planes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([row.id for row in counts.orderBy(F.desc("n"), "id").select("id").collect()], np.uint32)


def _pack(tokens: DataFrame, order: np.ndarray) -> DataFrame:
    """Blocks of documents, each task a shard; ``first`` counts the ids before a block in its shard."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
        rank[order] = np.arange(len(order), dtype=np.uint32)
        names: list = []
        parts: list[np.ndarray] = []
        first = held = 0

        def block() -> pa.RecordBatch:
            control, data = encode_ids(rank[np.concatenate(parts)])
            return pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "first": first, "doc_ids": names,
                "lengths": [len(x) for x in parts], "control": control, "data": data}], schema)

        for batch in batches:
            for name, n, planes in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(), batch.column(2)):
                names.append(name)
                parts.append(_ids(planes.as_buffer(), n))
                held += n
                if held >= BLOCK_IDS:
                    yield block()
                    first, held, names, parts = first + held, 0, [], []
        if parts:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
    return tokens.mapInArrow(pack, "shard int, first long, doc_ids array<long>, lengths array<long>, control binary, data binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write all documents as token files to the new folder ``path``, in ascending order of their id.

    Documents without an id come first, those with the same id by their length. Texts are
    encoded once, to a table in the checkpoint folder; ids are counted over all of it.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    staged = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokenize(docs, definition, end_id, id_column, text_column).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.parquet(staged)
    order = _ranking(tokens)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + (tokens.agg(F.sum("n_tokens")).first()[0] or 0) // SHARD_IDS)
    dealt = tokens.repartitionByRange(shards, "doc_id", "n_tokens").sortWithinPartitions("doc_id", "n_tokens", "planes")
    _pack(dealt, order).write.option("compression", "zstd").parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    start, starts = 0, []
    for row in sizes.groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect():
        starts.append((row.shard, start))
        start += row.n
    spark.createDataFrame(starts, "shard int, start long").coalesce(1).write.parquet(f"{path}/shards")
    spark.createDataFrame([(order.tolist(),)], "ids array<long>").coalesce(1).write.parquet(f"{path}/ranking")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    order = np.array(spark.read.parquet(f"{path}/ranking").first().ids, "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = order[decode_ids(row["control"], row["data"], int(ends[-1]))].tobytes()
                values = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append(0, 4 * ends)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["at"] + ends - lengths), pa.array(lengths), values.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/shards"), "shard")
    return (
        blocks.select((F.col("start") + F.col("first")).alias("at"), "doc_ids", "lengths", "control", "data")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
    )
