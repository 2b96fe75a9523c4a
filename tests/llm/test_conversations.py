"""The tree of common beginnings and the repair of conversations, against brute force. All chat turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from pricelake.llm import turns as turns_module
from pricelake.llm.prefix_tree import prefix_tree
from pricelake.llm.structure_repair import cheapest_edits, repair_conversations, repaired_digests
from pricelake.llm.tree_contraction import subtree_totals
from pricelake.llm.turns import number_turns

TURNS = "conv_id long, turn long, role string, text string, node string, position long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_subtree_totals_of_any_shape(spark):
    draw = random.Random(2)
    parent = {0: None, **{k: draw.randrange(max(0, k - 3), k) for k in range(1, 120)}, **{k: k - 1 for k in range(120, 180)}, 500: None, 501: 500}
    value = {k: draw.randrange(-5, 9) for k in parent}
    expected = {k: [value[k], 1] for k in parent}
    for k in sorted(parent, reverse=True):
        if parent[k] is not None:
            expected[parent[k]] = [a + b for a, b in zip(expected[parent[k]], expected[k])]
    rows = [(k, p, value[k], 1) for k, p in parent.items()]
    found = subtree_totals(spark.createDataFrame(rows, "node long, parent long, v long, n long"), ["v", "n"]).collect()
    assert len(found) == len(parent) and {r.node: [r.v, r.n] for r in found} == expected
    assert subtree_totals(spark.createDataFrame([], "node long, parent long, v long"), ["v"]).count() == 0


@pytest.fixture(scope="module")
def chats() -> list[tuple]:
    """Conversations with common beginnings, repeated rows, nulls and a clashing column or two."""
    draw = random.Random(8)
    rows = []
    for conv in range(90):
        for turn in range(draw.choice([1, 2, 3, 6])):
            rows.append((conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["Hi.", "Yes", "", None, "é😀 ok!"]), "x", None))
    rows += [(200 + k, t, "user", f"long {t}", None, 9) for k in range(3) for t in range(40)]
    rows += [rows[0], rows[0], (3, None, "user", "no turn", None, None), (None, 1, "user", "no id", None, None)]
    draw.shuffle(rows)
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    order = lambda r: [(x is not None, x or type(x)()) if x is not None else (False,) for x in r[1:4]]
    out: dict[int, list[tuple]] = {}
    for row in sorted((r for r in rows if r[0] is not None), key=order):
        out.setdefault(row[0], []).append(row)
    return out


@pytest.mark.parametrize("stretch", [4096, 3])
def test_prefix_tree(spark, chats, monkeypatch, stretch):
    monkeypatch.setattr(turns_module, "STRETCH", stretch)
    said = {c: [(r[2] or "", r[3] or "") for r in own] for c, own in by_conversation(chats).items()} | {77777: []}
    members: dict[tuple, list[int]] = {}
    for conv, own in said.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv)
    expected = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = sum(not any(len(y) == len(x) + 1 and y[:-1] == x for y in members) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        children = sum(len(x) == len(node) + 1 for x in below)
        expected.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves, saved, sha(ends)))
    numbered = number_turns(spark.createDataFrame(chats, TURNS).drop("position")).select("conv_id", "position", "role", "text", "node")
    bare = spark.createDataFrame([(77777, None, None, None, None)], numbered.schema)
    found = [tuple(r) for r in prefix_tree(numbered.union(bare)).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert prefix_tree(numbered.limit(0)).count() == 0


def plainly_cheapest(codes: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and resulting speakers of the cheapest edits, by trying them in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, row, speakers = heapq.heappop(heap)
        state = speakers[-1:]
        if row == len(codes) and state in ("", "a"):
            return cost, audit, speakers
        if (row, state) in seen:
            continue
        seen.add((row, state))
        due = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 5, audit + "I", row, speakers + due))
        if row < len(codes):
            speaker, fault = codes[row]
            heapq.heappush(heap, (cost + 2, audit + "D", row + 1, speakers))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + 1 + more, audit + "R", row + 1, speakers + due))
                if speaker == due or (speaker == "s" and not speakers):
                    heapq.heappush(heap, (cost + more, audit + "K", row + 1, speakers + speaker))
    raise AssertionError


def test_cheapest_edits_against_all_edits():
    draw, faults = random.Random(1), ("sound", "blank", "duplicate", "truncated")
    for length in [*range(7)] * 60 + [60] * 5:
        codes = [(draw.choice("suao"), draw.choice(faults)) for _ in range(length)]
        cost, audit, _ = cheapest_edits(bytes("suao".index(s) + 4 * faults.index(f) for s, f in codes))
        assert (cost, audit) == plainly_cheapest(codes)[:2]
    assert cheapest_edits(bytes([0] + [1, 2] * 30000))[:2] == (0, "K" * 60001)


def test_repair(spark, chats):
    expected = {}
    for conv, own in by_conversation([(r[0], r[1], *[" " if x is None else x for x in r[2:4]]) for r in chats]).items():
        codes, seen = [], set()
        for _, _, role, text in own:
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "sound"
            seen.add((role, text))
            codes.append((role[0], fault))
        cost, audit, _ = plainly_cheapest(codes)
        row, lines, last = 0, [], ""
        for letter in audit:
            role, text = ("", "") if letter == "I" else own[row][2:4]
            role = role if letter == "K" else "assistant" if last == "user" else "user"
            row += letter != "I"
            if letter != "D":
                lines.append(f"{role}:{text}")
                last = role
        numbers = [r[1] for r in own if r[1] is not None]
        count = lambda fault: sum(f == fault for _, f in codes)
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        expected[conv] = (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, sha("\n".join(lines)))
    report, repaired = repair_conversations(spark.createDataFrame(chats, TURNS))
    found = report.join(repaired_digests(repaired), "conv_id", "left").withColumn("digest", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "digest"]
    assert {r.conv_id: tuple(r[c] for c in columns) for r in found.collect()} == expected
    empty, none = repair_conversations(spark.createDataFrame([], TURNS))
    assert empty.count() == 0 and repaired_digests(none).count() == 0
