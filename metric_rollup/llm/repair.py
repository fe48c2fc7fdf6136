"""Repair the structure of conversations by the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take turns, the assistant
last. Turns without text, or with role and text of an earlier turn, must go. Each turn becomes one
letter of a signature that tells its role and fault, and conversations with equal signatures need the
same edits.

Signatures are sorted by their reversed text, so those with the same end follow each other: each
shared end is one node of an automaton. The cost of mending the rest of a conversation, and the edit to
begin with, are worked out once per node and state of the grammar, whichever conversations meet there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.llm.frames import take

#: Costs of the edits. A kept turn whose text breaks off costs CUT_OFF.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACES = " \t\n\x0b\f\r"
#: States of the grammar: 0 nothing yet, 1 after system, 2 after user, 3 after assistant. The next turn
#: leads here, unless it is the system's:
NEXT = (2, 2, 3, 2)
ROLE = {2: "user", 3: "assistant"}

#: For each state the least cost from a node on, and the edit that begins it ("" at a sound end).
Node = tuple[tuple[float, str], ...]


def _with_inserts(best: list[tuple[float, str]]) -> Node:
    for _ in range(2):  # more than two inserted turns in a row never help
        best = [min(own, (best[NEXT[state]][0] + INSERT, "I")) for state, own in enumerate(best)]
    return tuple(best)


END: Node = _with_inserts([(0, ""), (inf, ""), (inf, ""), (0, "")])


def _kept(state: int, letter: str) -> int | None:
    """The state after a turn of this role is kept, if the grammar allows it."""
    if letter == "s":
        return 1 if state == 0 else None
    return NEXT[state] if letter == ROLE[NEXT[state]][0] else None


def before(letter: str, later: Node) -> Node:
    """The node of a suffix that starts with this letter, from the node of the rest."""
    best = []
    for state in range(4):
        edits = [(later[state][0] + DELETE, "D")]
        if letter != "-":
            extra = CUT_OFF if letter.isupper() else 0
            edits.append((later[NEXT[state]][0] + REROLE + extra, "R"))
            if (kept := _kept(state, letter.lower())) is not None:
                edits.append((later[kept][0] + extra, "K"))
        best.append(min(edits))
    return _with_inserts(best)


def read_edits(signature: str, nodes: list[Node]) -> str:
    """The edits that mend a conversation; `nodes` are those of its suffixes, the shortest first."""
    edits, state, left = [], 0, len(signature)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit in "KR":
            letter = signature[len(signature) - left].lower()
            state = _kept(state, letter) if edit == "K" else NEXT[state]
        elif edit == "I":
            state = NEXT[state]
        left -= edit != "I"
    return "".join(edits)


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and cost of signatures that come in order of their reversed text."""
    nodes, last = [END], ""
    for batch in batches:
        found = []
        for backwards in batch.column(0).to_pylist():
            shared = len(commonprefix([last, backwards]))
            del nodes[shared + 1:]
            for letter in backwards[shared:]:
                nodes.append(before(letter, nodes[-1]))
            last, signature = backwards, backwards[::-1]
            found.append((signature, read_edits(signature, nodes), int(nodes[-1][0][0])))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["signature", "audit", "cost"])


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with nulls as empty texts, and a digest that tells equal ones and orders ties."""
    rows = take(conversations, "conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    return rows.withColumn("same", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def _count(condition: Column) -> Column:
    return F.coalesce(F.count_if(condition), F.lit(0))


def find_faults(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    Returns conv_id; gaps, the turn numbers missing between the first and the last; blank, duplicate and
    truncated, the turns with that as their first fault; illegal, the neighbours whose roles can't follow
    each other; cost; and audit, the edits in order: Keep, Rerole, Delete or Insert a turn. Of equally
    cheap edits the first in the alphabet count.

    Turns are read in order of `turn`, nulls first and ties by a digest of role and text. A null role or
    text is empty, a null conv_id is one conversation, and an empty table gives no rows.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "same")
    again = Window.partitionBy("conv_id", "same").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    first = F.left("role", F.lit(1))
    marked = _turns(conversations).select(
        "conv_id", "turn", "same", first.alias("first"),
        F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("fault"),
    )
    marked = marked.withColumn("place", F.row_number().over(in_order)).withColumn("before", F.lag("first").over(in_order))
    marked = marked.withColumn("again", (F.row_number().over(again) > 1) & ~F.col("fault").eqNullSafe("blank"))
    fault = F.when(F.col("again"), "duplicate").otherwise(F.col("fault"))
    role = F.when(F.col("first").isin("s", "u", "a"), F.col("first")).otherwise("x")
    letter = F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(role)).otherwise(role)
    told = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_count(fault == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        _count(~F.concat("before", "first").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda t: t["letter"]), "").alias("signature"),
    )
    ends = told.select(F.reverse("signature").alias("backwards")).distinct()
    edits = ends.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(_mend, "signature string, audit string, cost long")
    return told.join(edits, "signature").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


REPAIRED = ["conv_id", "place", "role", "text"]


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that stay. Each conversation comes as a row with its edits, then its turns in order."""
    conversation, edits, done, last = None, "", 0, ""
    place = 0

    def inserted() -> Iterator[tuple]:
        nonlocal done, last, place
        while edits[done:done + 1] == "I":
            last, done, place = "assistant" if last[:1] == "u" else "user", done + 1, place + 1
            yield conversation, place, last, ""

    for batch in batches:
        found = []
        for owner, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                conversation, edits, done, last, place = owner, audit, 0, "", 0
            else:
                edit, done = edits[done], done + 1
                if edit != "D":
                    last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
                    place += 1
                    found.append((owner, place, last, text))
            found += inserted()
        if found:
            types = (pa.int64(), pa.int32(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], REPAIRED)


def repair(conversations: DataFrame, faults: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, place from 1 on, role and text of every turn.

    `faults` is what `find_faults` says of the same conversations. The turns of a conversation follow each
    other in order. One of which nothing is left has no rows. Texts are moved once and never gathered, so
    a conversation may be longer than memory.
    """
    edits = faults.select("conv_id", "audit", *[F.lit(None).alias(c) for c in ("role", "text", "turn", "same")])
    turns = _turns(conversations).withColumn("audit", F.lit(None))
    rows = edits.unionByName(turns).repartition("conv_id")
    in_order = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "same")
    return in_order.select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, place int, role string, text string")
