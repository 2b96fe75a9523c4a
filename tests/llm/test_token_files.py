"""Token files: exact round trip against the tokenizer itself. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import token_files
from pricelake.llm.token_files import decode_ids, encode_ids, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_coding_round_trip(count):
    draw = np.random.default_rng(count)
    ids = (draw.integers(0, 1 << 32, count) >> draw.integers(0, 32, count)).astype(np.uint32)
    control, data = encode_ids(ids)
    assert len(control) == -(-count // 4)
    assert (decode_ids(control, data, count) == ids).all()


def _texts() -> list[str | None]:
    draw = random.Random(4)
    pieces = [" ", "  ", "\n", "\n\n", " \n ", "\t", "\r\n", " ", "　", "  ", "é", "straße", "I'll", "it's", "'", "...", "12", "3.5", "雨下了", "😀", "word", "Ünder", "<|endoftext|>", "\x7f", "\x00", "\u0085"]
    texts: list[str | None] = ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 60))) for _ in range(300)]
    return texts + [None, "", " ", "\n", "a", texts[3], texts[3], " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(40000))]


@pytest.mark.parametrize("block", [token_files.BLOCK_IDS, 500])
def test_files_hold_what_the_tokenizer_gives(spark, scratch, monkeypatch, block):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    rows = [(7 * k % 1009, text, "clash", k) for k, text in enumerate(_texts())]
    path = f"{scratch}/tokens-{uuid.uuid4().hex}"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string, start long").repartition(5), path, TOKENIZER)
    found = read_token_files(spark, path).withColumn("crc", F.crc32("ids")).orderBy("doc_id").collect()
    own, start = Tokenizer.from_file(TOKENIZER), 0
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    for r, (_, text, *_) in zip(found, sorted(rows)):
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert (r.start, r.n_tokens, r.crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_ids_and_empty_tables(spark, scratch):
    rows = [(None, "no id"), (5, "two words"), (5, "one"), (5, "one"), (None, None)]
    for case in (rows, []):
        path = f"{scratch}/tokens-{uuid.uuid4().hex}"
        write_token_files(spark.createDataFrame(case, "doc_id long, text string"), path, TOKENIZER)
        found = read_token_files(spark, path).orderBy("start").collect()
        assert [r.doc_id for r in found] == sorted((r[0] for r in case), key=lambda x: (x is not None, x))
        assert [r.start for r in found] == [sum(x.n_tokens for x in found[:k]) for k in range(len(found))]
