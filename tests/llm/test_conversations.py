"""Repair and prefix tree of conversations against brute force. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from metric_rollup.llm.prefixes import prefix_tree, subtree_totals
from metric_rollup.llm.repair import find_faults, repair

COLUMNS = "conv_id long, turn long, role string, text string, TURN int, place int"


def made_up_turns() -> list[tuple]:
    pick = random.Random(3)
    texts = ["Hello there.", "How are you?", "Well", "", " \n", None, "Good!  ", "a b c.", "日本語"]
    rows = []
    for conversation in range(120):
        for turn in range(pick.choice([1, 2, 3, 5, 8])):
            role = pick.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            rows.append((conversation, None if pick.random() < 0.1 else turn, role, pick.choice(texts), 0, 0))
    rows += [(500, n, ("user", "assistant")[n % 2], f"Line {n}.", 0, 0) for n in range(300)]
    return rows


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), COLUMNS).repartition(5)


def in_order() -> dict[int, list[tuple]]:
    """Roles and texts of each conversation, in the order that the operators state."""
    found: dict[int, list] = {}
    for conversation, turn, role, text, *_ in made_up_turns():
        role, text = role or "", text or ""
        same = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
        found.setdefault(conversation, []).append((turn is not None, turn or 0, same, role, text))
    return {c: [(r[3], r[4]) for r in sorted(rows)] for c, rows in found.items()}


def cheapest(rows: list[tuple]) -> tuple[int, str, list]:
    """The edits with the least cost, then the first in the alphabet, by trying all in that order."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\r\x0b\x0c")[-1:]
        faults.append("gone" if not end or (role, text) in seen else "late" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, turns = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, edits, list(turns)
        if (at, last) in done:
            continue
        done.add((at, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, edits + "I", at, due[0], (*turns, (due, ""))))
        if at < len(rows):
            (role, text), extra = rows[at], 5 * (faults[at] == "late")
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, turns))
            if faults[at] != "gone":
                heapq.heappush(heap, (cost + 1 + extra, edits + "R", at + 1, due[0], (*turns, (due, text))))
                if role[:1] == due[0] or role[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], (*turns, (role, text))))
    raise AssertionError("a conversation can always be mended")


def test_repairs_are_the_cheapest(turns):
    faults = find_faults(turns)
    got = {r.conv_id: r for r in faults.collect()}
    mended: dict[int, list] = {}
    for r in repair(turns, faults).orderBy("conv_id", "place").collect():
        mended.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.place == len(mended[r.conv_id])
    want = in_order()
    assert set(got) == set(want)
    for conversation, rows in want.items():
        cost, edits, left = cheapest(rows)
        row = got[conversation]
        assert (row.cost, row.audit, mended.get(conversation, [])) == (cost, edits, left)
        assert row.illegal == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_faults_of_one_conversation(spark):
    rows = [(1, 2, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", "So"), (1, 5, "assistant", " "), (2, None, None, None), (None, 1, "user", "A."), (None, 2, "assistant", "B.")]
    got = {r.conv_id: tuple(r)[1:] for r in find_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    # conv_id: gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1][:5] == (1, 1, 1, 1, 2)
    assert got[2] == (0, 1, 0, 0, 0, 2, "D") and got[None] == (0, 0, 0, 0, 0, 0, "KK")


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert find_faults(none).count() == repair(none, find_faults(none)).count() == prefix_tree(none).count() == 0


def test_prefix_tree(spark, turns):
    conversations = in_order() | {900: [], 901: []}
    members: dict[tuple, list] = {}
    for conversation, rows in conversations.items():
        for n in range(len(rows) + 1):
            members.setdefault(tuple(rows[:n]), []).append((conversation, n == len(rows)))
    children: dict[tuple, int] = {}
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        children[node[:-1]] = children.get(node[:-1], 0) + bool(node)
    for node in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for n in range(len(node) + 1):
            leaves[node[:n]] += not children.get(node)
            saved[node[:n]] += (len(members[node]) - 1) * words
    want = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c, ended in sorted(found) if ended)
        above = min(members[node[:-1]])[0] if node else None
        want.add((min(found)[0], len(node), above, len(found), children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    known = turns.select("conv_id").union(spark.createDataFrame([(900,), (901,)], "conv_id long"))
    assert {tuple(r) for r in prefix_tree(turns, known).collect()} == want


def test_subtree_totals_of_random_trees(spark):
    pick = random.Random(1)
    above = {n: None if n == 0 else n - 1 if n < 60 else pick.randrange(n) for n in range(200)}
    total = dict.fromkeys(above, 0)
    for node in above:
        at = node
        while at is not None:
            total[at] += node
            at = above[at]
    tree = spark.createDataFrame([(n, p, n) for n, p in above.items()], "node long, parent long, weight long")
    got = subtree_totals(tree, "weight")
    assert {r.node: r.weight for r in got.collect()} == total
