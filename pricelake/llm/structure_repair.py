"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that make one sound are a shortest path through a lattice
of turns and speakers, found by the auction algorithm: a path grows along arcs that its
prices make worth taking and shrinks when a price must rise. The settled prices show which
arcs lie on some cheapest path; of those the alphabetically first letters are followed.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.functions.columns import WHITE_SPACE
from pricelake.llm.turns import number_turns, ordered_digest

# Costs of the edits; a truncated turn that is not deleted adds the last.
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What was last said (nothing, then the speakers by number plus one): who must speak next, and what may be kept.
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = ((SYSTEM, USER), (USER,), (ASSISTANT,), (USER,))
_STEP = 8


def _arcs(code: int | None, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open in a state before a turn of that code (None: after the last one), by letter: cost, turns passed, new state."""
    insert = ("I", INSERT, 0, _NEXT[state] + 1)
    if code is None:
        return [insert]
    speaker, fault = code & 3, code >> 2
    out = [("D", DELETE, 1, state), insert]
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED if fault == CUT_OFF else 0
        if speaker in _KEPT[state]:
            out.append(("K", more, 1, speaker + 1))
        out.append(("R", RELABEL + more, 1, _NEXT[state] + 1))
    return out


_ARCS = {(code, state): _arcs(code, state) for code in (None, *range(16)) for state in range(4)}


class _Auction:
    """Prices over the lattice of a conversation; a node is ``4 * turns passed + state``."""

    def __init__(self, codes: bytes):
        self.codes, self.goal = codes, 4 * len(codes) + 4
        self.prices, self.exact = array("q", bytes(8 * (self.goal + 1))), bytearray(self.goal + 1)
        self.exact[self.goal] = 1

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        row, state = node >> 2, node & 3
        last = row == len(self.codes)
        out = [(letter, cost, 4 * (row + passed) + new) for letter, cost, passed, new in _ARCS[None if last else self.codes[row], state]]
        return [("", 0, self.goal), *out] if last and state in (0, ASSISTANT + 1) else out

    def settle(self, source: int) -> None:
        """Raise prices until that of ``source`` is the cost of its cheapest way to the end."""
        path = [source]
        while not self.exact[path[-1]]:
            tip = path[-1]
            best, head = min((cost + self.prices[head], head) for _, cost, head in self.arcs(tip))
            if self.prices[tip] == best:
                path.append(head)
                continue
            self.prices[tip] = best
            if len(path) > 1:
                path.pop()
        for node in path:
            self.exact[node] = 1


def cheapest_edits(codes: bytes) -> tuple[int, str, list[tuple[int, str, str]]]:
    """Cost and letters of the cheapest edits, alphabetically first among equals, and the turns they change.

    ``codes`` has a byte for each turn: its speaker plus four times its fault. A change is the
    number of a turn from 1, the speakers inserted before it (``u``, ``a``) and its own edit:
    ``D``, ``K``, or the speaker it is given to. Inserts at the end come before a turn that is
    not there. Prices are settled from the end in short steps, so that no path is ever longer than a few turns.
    """
    auction = _Auction(codes)
    for row in range(len(codes), 0, -_STEP):
        for state in range(4):
            auction.settle(4 * row + state)
    auction.settle(0)
    node, letters, inserted, changes = 0, [], "", []
    while node != auction.goal:
        for letter, cost, head in auction.arcs(node):
            if auction.prices[node] == cost + auction.prices[head]:
                auction.settle(head)
                if auction.prices[node] == cost + auction.prices[head]:
                    break
        letters.append(letter)
        speaker = ROLES.get((head & 3) - 1, " ")[0]
        if letter == "I":
            inserted += speaker
        elif inserted or letter in ("D", "R"):
            changes.append(((node >> 2) + 1, inserted, speaker if letter == "R" else letter or "K"))
            inserted = ""
        node = head
    return auction.prices[0], "".join(letters), changes


_short = lru_cache(maxsize=1 << 14)(cheapest_edits)


def _described(current: int | None, codes: bytes) -> dict:
    values = np.frombuffer(codes, np.uint8)
    faults, speakers = np.bincount(values >> 2, minlength=4), values & 3
    pairs = 4 * speakers[:-1] + speakers[1:]
    fine = np.isin(pairs, [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
    cost, audit, changes = (_short if len(codes) <= 32 else cheapest_edits)(codes)
    return {"conv_id": current, "blank": int(faults[BLANK]), "duplicate": int(faults[DUPLICATE]), "truncated": int(faults[CUT_OFF]), "illegal": int((~fine).sum()),
            "cost": cost, "audit": audit, "changes": [dict(zip(("position", "inserted", "edit"), x)) for x in changes]}


_REPORT = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, changes array<struct<position: long, inserted: string, edit: string>>"
_CHANGE = pa.struct([("position", pa.int64()), ("inserted", pa.string()), ("edit", pa.string())])
_REPORT_ARROW = pa.schema([(c, pa.int64()) for c in ("conv_id", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("changes", pa.list_(_CHANGE))])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A report for each conversation of sorted rows; of a conversation only one byte a turn is held."""
    current, codes = None, bytearray()
    for batch in batches:
        done = []
        ids, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.uint8)
        edges = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1, append=ids[-1:] + 1))
        for start, end in zip(edges[:-1], edges[1:]):
            if codes and ids[start] != current:
                done.append(_described(current, bytes(codes)))
                codes = bytearray()
            current = int(ids[start])
            codes += values[start:end].tobytes()
        yield pa.RecordBatch.from_pylist(done, _REPORT_ARROW)
    if codes:
        yield pa.RecordBatch.from_pylist([_described(current, bytes(codes))], _REPORT_ARROW)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of all repaired conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns count in the order of
    ``turn``, nulls first. Null roles and texts are blank; rows without a ``conv_id`` are left out.
    The first fault of a turn counts: ``blank``, ``duplicate`` (said before in the conversation)
    or ``truncated`` (no end of a sentence). ``gaps`` counts missing turn numbers, ``illegal``
    neighbours that cannot follow each other. ``audit`` has a letter for each edit: D(elete),
    I(nsert), K(eep), R(elabel). Repaired turns have ``conv_id``, ``position``, ``place``, ``role`` and
    ``text``, in the order of ``position`` and ``place``.
    """
    checkpoint_dir(turns.sparkSession)
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = number_turns(turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled)).checkpoint()
    speaker = F.coalesce(*[F.when(F.left("role", F.lit(1)) == letter, code) for code, letter in enumerate("sua")], F.lit(OTHER))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    earlier = Window.partitionBy("conv_id", "h1", "h2").orderBy("position")
    fault = F.when(F.col("end") == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE).when(~F.col("end").isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    coded = (
        rows.select("conv_id", "position", speaker.alias("speaker"), end.alias("end"), F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "role", "text").alias("h2"))
        .select("conv_id", "position", (F.col("speaker") + 4 * fault).alias("code"))
    )
    solved = coded.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "code").mapInArrow(_solve, _REPORT).checkpoint()
    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))

    role = lambda letter: F.when(letter == "u", ROLES[USER]).otherwise(ROLES[ASSISTANT])
    line = lambda who, text: F.struct(who.alias("role"), text.alias("text"))
    inserted = F.transform(F.filter(F.split(F.coalesce("inserted", F.lit("")), ""), lambda x: x != ""), lambda x: line(role(x), F.lit("")))
    own = F.when(F.col("role").isNull() | (F.col("edit") == "D"), F.array().cast("array<struct<role: string, text: string>>")).otherwise(
        F.array(line(F.when(F.col("edit").isin("u", "a"), role(F.col("edit"))).otherwise(F.col("role")), F.col("text"))))
    changes = solved.select("conv_id", F.inline("changes"))
    repaired = rows.join(changes, ["conv_id", "position"], "full").select("conv_id", "position", F.posexplode(F.concat(inserted, own)).alias("place", "line"))
    return solved.drop("changes").join(gaps, "conv_id"), repaired.select("conv_id", "position", "place", "line.role", "line.text")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``digest`` of its repaired turns, written as ``role:text`` and joined by line breaks."""
    lines = repaired.withColumn("said", F.concat_ws(":", "role", "text"))
    return ordered_digest(lines, "conv_id", ["position", "place"], "said", "\n")
