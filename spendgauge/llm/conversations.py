"""Find faults in conversations and repair their structure with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user turn and an assistant turn.  Turns can be kept, given another role or
deleted, and turns without text inserted.

What an edit costs depends only on a turn's role and fault, so a conversation is
read as a signature with one letter for each turn.  Signatures that end alike
share the nodes of an automaton built from the end: a node stands for one ending
and holds, for each state of the grammar, the cost to go and the first edit of the
best way to go, which leads on to the next node.  Sorted by their reversed
signatures, conversations with the same ending follow each other, so a task makes
each node once, however many conversations pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendgauge.llm.common import reliable

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The role that each state of the grammar allows next, besides a system turn at the very start.
#: A state is the role of the last turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: For each state the cost to go and the first edit.
Ways = dict[str, tuple[int, str]]


def _with_inserts(ways: dict[str, list[tuple[int, str]]]) -> Ways:
    """The best way from each state, which may start with inserted turns; ties go to the smaller letter."""
    best = {state: min(options, default=(1 << 40, "")) for state, options in ways.items()}
    for _ in NEXT:
        for state, role in NEXT.items():
            best[state] = min(best[state], (best[role][0] + INSERT, "I"))
    return best


@cache
def _before(turn: str, costs: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Costs to go and first edits of the node in front of ``turn``, from the costs behind it."""
    behind = dict(zip(NEXT, costs))
    ways = {state: [(behind[state] + DELETE, "D")] for state in NEXT}
    if turn != "x":
        extra, role = TRUNCATED * turn.isupper(), turn.lower()
        for state, allowed in NEXT.items():
            if role == allowed or (role, state) == ("s", ""):
                ways[state].append((behind[role] + extra, "K"))
            if role != allowed:
                ways[state].append((behind[allowed] + extra + RENAME, "R"))
    best = _with_inserts(ways)
    return tuple(cost for cost, _ in best.values()), "".join(edit for _, edit in best.values())


#: The node behind the last turn, where a conversation may end if nothing is open.
_end = _with_inserts({state: [(0, "")] if state in ("", "a") else [] for state in NEXT})
END = (tuple(cost for cost, _ in _end.values()), dict(zip(NEXT, (edit for _, edit in _end.values()))))
PLACE = {state: i for i, state in enumerate(NEXT)}


class Endings:
    """The nodes of the latest signature, last turn first; the next one keeps those of the ending they share."""

    def __init__(self) -> None:
        self.signature: str | None = None
        self.answer = (0, "")
        #: For each length of the ending: the first edits, and the costs as a part common to all states and the rest.
        self.edits: list[str] = []
        self.common = [0]
        self.costs = [END[0]]

    def repair(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a signature, given last turn first."""
        if signature != self.signature:
            shared = len(commonprefix([signature, self.signature or ""]))
            del self.edits[shared:], self.common[shared + 1:], self.costs[shared + 1:]
            for turn in signature[shared:]:
                costs, edits = _before(turn, self.costs[-1])
                least = min(costs)
                self.edits.append(edits)
                self.common.append(self.common[-1] + least)
                self.costs.append(tuple(cost - least for cost in costs))
            self.signature, self.answer = signature, (self.common[-1] + self.costs[-1][PLACE[""]], self._follow(signature))
        return self.answer

    def _follow(self, signature: str) -> str:
        state, left, edits = "", len(signature), []
        while edit := self.edits[left - 1][PLACE[state]] if left else END[1][state]:
            edits.append(edit)
            if edit == "K":
                state = signature[left - 1].lower()
            elif edit != "D":
                state = NEXT[state]
            left -= edit != "I"
        return "".join(edits)


def _with_id(found: DataFrame, turns: DataFrame, conv_col: str) -> DataFrame:
    """``found`` with its id, which Python gets as text so that NULL and large numbers stay exact, as it is in ``turns``."""
    return found.select(F.col("conv").cast(turns.schema[conv_col].dataType).alias(conv_col), *found.columns[1:])


def diagnose(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    Turns are taken in order of ``turn_col``, NULL first, ties by role and then
    by a hash of the text.  The first of these faults counts for a turn: blank
    (no text but white space), duplicate (role and text came earlier) and
    truncated (the last character is not one of ``.!?``).  Roles go by their
    first letter.  A turn can be kept for nothing, given the role user or
    assistant for 3 or deleted for 4, as blank and duplicate ones must be; a
    user or assistant turn without text can be inserted for 3; a truncated turn
    that stays costs 3 more.

    Columns: ``conv_col``, ``gaps`` (numbers missing between the smallest and
    the largest turn), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours that are not system-user, user-assistant or assistant-user),
    ``cost`` and ``audit`` (K, R, D and I for the edits, in order; among equally
    cheap ones the first by letters).  NULL texts are blank, NULL roles are no
    role, NULL ids are one conversation, and an empty table gives no rows.  One
    letter for each turn of a conversation is held in memory.
    """
    end = F.rtrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(BLANKS))
    facts = turns.select(
        F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        F.sha2(text_col, 256).alias("digest"), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("open"))
    order = ["turn", "role", "digest"]
    conversation = Window.partitionBy("conv").orderBy(*order)
    initial = F.coalesce(F.substring("role", 1, 1), F.lit("-"))
    known = F.when(initial.isin(*ROLES), initial).otherwise("o")
    fault = F.when(F.col("blank"), "blank").when(F.col("earlier") > 1, "duplicate").when(F.col("open"), "truncated")
    # All windows and the grouping need the turns of a conversation together, so one shuffle serves them.
    read = (facts.repartition("conv")
            .withColumn("earlier", F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")))
            .withColumn("fault", fault).withColumn("pair", F.concat(F.lag(initial).over(conversation), initial))
            .withColumn("place", F.row_number().over(conversation))
            .withColumn("letter", F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNull(), known).otherwise("x")))
    count = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    signed = reliable(read.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"), *count,
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.expr("listagg(letter) within group (order by place desc)").alias("ending")))

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endings = Endings()
        for batch in batches:
            found = [endings.repair(ending) for ending in batch["ending"]]
            yield batch.drop(columns="ending").assign(cost=[cost for cost, _ in found], audit=[audit for _, audit in found])

    # The id splits conversations with one signature, however many, over several tasks.
    spread = signed.repartitionByRange("ending", "conv").sortWithinPartitions("ending")
    found = spread.mapInPandas(edits, "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                      "cost long, audit string")
    return _with_id(found, turns, conv_col)


def repair(turns: DataFrame, diagnosis: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """The repaired conversations: ``conv_col``, ``place`` (from 1), ``role``, ``text`` and ``edit`` (K, R or I).

    ``diagnosis`` comes from ``diagnose`` for the same turns.  Each
    conversation's turns lie in one partition, together and in order, and are
    passed on as they come, so a conversation of any length fits.
    """
    said = turns.select(F.col(conv_col).cast("string").alias("conv"), F.lit(True).alias("said"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.sha2(text_col, 256).alias("digest"), F.col(text_col).alias("text"))
    plans = diagnosis.select(F.col(conv_col).cast("string").alias("conv"), F.lit(False).alias("said"), F.lit(None).alias("turn"), F.lit(None).alias("role"),
                             F.lit(None).alias("digest"), F.col("audit").alias("text"))
    ordered = said.unionByName(plans).repartition("conv").sortWithinPartitions("conv", "said", "turn", "role", "digest")

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, edits, state, place = None, iter(""), "", 0

        def inserted() -> Iterator[tuple]:
            """Turns inserted before the next edit of another kind, which is returned."""
            nonlocal state, place
            for letter in edits:
                if letter != "I":
                    return letter
                state, place = NEXT[state], place + 1
                yield conv, place, ROLES[state], "", "I"
            return ""

        def repaired(batch: pd.DataFrame) -> Iterator[tuple]:
            nonlocal conv, edits, state, place
            for row_conv, said, role, text in batch[["conv", "said", "role", "text"]].itertuples(index=False, name=None):
                if not said:
                    yield from inserted()
                    conv, edits, state, place = row_conv, iter(text), "", 0
                    continue
                letter = yield from inserted()
                if letter == "D":
                    continue
                state, place = (role[0], place + 1) if letter == "K" else (NEXT[state], place + 1)
                yield conv, place, role if letter == "K" else ROLES[state], text, letter

        columns = ["conv", "place", "role", "text", "edit"]
        for batch in batches:
            yield pd.DataFrame(list(repaired(batch)), columns=columns)
        yield pd.DataFrame(list(inserted()), columns=columns)

    found = ordered.drop("turn", "digest").mapInPandas(edit, "conv string, place long, role string, text string, edit string")
    return _with_id(found, turns, conv_col)


def conversation_hashes(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation of ``repair``, written as ``role:text`` lines."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for batch in batches:
            done = []
            for row_conv, place, role, text in batch[["conv", "place", "role", "text"]].itertuples(index=False, name=None):
                if place == 1:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = row_conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
        if state:
            yield pd.DataFrame([(conv, state.hexdigest())], columns=["conv", "repaired_sha256"])

    found = repaired.withColumn("conv", F.col(conv_col).cast("string")).mapInPandas(digest, "conv string, repaired_sha256 string")
    return _with_id(found, repaired, conv_col)


def examined_conversations(turns: DataFrame) -> DataFrame:
    """The diagnosis of every conversation of ``turns`` with a hash of its repaired form (of empty text if nothing is left)."""
    diagnosis = reliable(diagnose(turns))
    hashes = conversation_hashes(repair(turns, diagnosis))
    found = diagnosis.join(hashes.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
