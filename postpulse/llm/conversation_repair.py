"""Mending the structure of conversations: turns that are blank, repeated, cut off or out of order.

A good conversation is an optional system turn, then user and assistant turns by turns, or nothing at all. Each turn is
reduced to a letter for its role and fault, and a conversation to its signature. Many conversations share a
signature, and many more share the end of one. So signatures are read from the end into an automaton whose nodes stand
for distinct endings. Each node knows, for every state of the grammar, what mending the rest costs at least and
which edit comes first, found once for all conversations that end alike.

Edits: K keeps a turn, R gives it the role ``user`` or ``assistant``, D deletes it and I inserts an empty turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.llm.rows import stored

#: What edits cost; a turn that is cut off costs more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: A task's automaton starts anew beyond so many nodes.
MAX_NODES = 1 << 20

_BLANKS = " \t\n\x0b\x0c\r"
_FINDINGS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
#: States of the grammar: nothing yet, after the system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


class Endings:
    """An automaton of signature endings; ``costs`` and ``edits`` hold four values a node, one for each state."""

    def __init__(self):
        self._nodes: dict[tuple[str, int], int] = {}
        self.costs = [(0, 2 * INSERT, INSERT, 0)]
        self.edits = ["-II-"]
        self.after = [0]

    def __len__(self) -> int:
        return len(self.costs)

    def node(self, signature: str) -> int:
        """The node of a whole signature; endings met before are not worked out again."""
        node = 0
        for letter in reversed(signature):
            known = self._nodes.get((letter, node))
            node = self._add(letter, node) if known is None else known
        return node

    def _add(self, letter: str, after: int) -> int:
        rest, extra, role = self.costs[after], CUT_OFF * letter.isupper(), letter.lower()
        best = []
        for state, following in enumerate(_NEXT):
            choices = [(rest[state] + DELETE, "D")]
            if letter != "x":
                choices.append((rest[following] + REROLE + extra, "R"))
                if role == _ROLES[following][0]:
                    choices.append((rest[following] + extra, "K"))
                elif role == "s" and state == _START:
                    choices.append((rest[_SYSTEM] + extra, "K"))
            best.append(min(choices))
        # Two insertions in a row lead from a user's or an assistant's turn back to it, so one is enough there.
        user, assistant = min(best[_USER], (best[_ASSISTANT][0] + INSERT, "I")), min(best[_ASSISTANT], (best[_USER][0] + INSERT, "I"))
        first = [min(best[state], (user[0] + INSERT, "I")) for state in (_START, _SYSTEM)]
        costs, edits = zip(*first, user, assistant)
        self._nodes[letter, after] = len(self.costs)
        self.costs.append(costs)
        self.edits.append("".join(edits))
        self.after.append(after)
        return len(self.costs) - 1

    def audit(self, signature: str) -> tuple[int, str]:
        """The least cost and its edits; of several such lists, the first in the order of the alphabet."""
        node, state, edits = self.node(signature), _START, []
        cost = self.costs[node][state]
        letters = iter(signature)
        while (edit := self.edits[node][state]) != "-":
            edits.append(edit)
            letter = "" if edit == "I" else next(letters)
            if edit != "D":
                state = _SYSTEM if edit == "K" and letter in "sS" else _NEXT[state]
            if edit != "I":
                node = self.after[node]
        return cost, "".join(edits)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.md5("text").asc_nulls_first()]


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` characters of text."""
    held, room = [], size
    for row in rows:
        held.append(row)
        room -= 64 + sum(len(value) for value in row if isinstance(value, str))
        if room < 0:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held, room = [], size
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def _findings(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row a conversation from its ordered turns: what is wrong with it, and its signature."""
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        first = last = before = None
        distinct = illegal = 0
        counts, letters = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, bytearray()
        for _, turn, initial, fault in turns:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            counts[fault] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            letter = "x" if fault in ("blank", "duplicate") else initial if initial in ("s", "u", "a") else "o"
            letters += (letter.upper() if fault == "truncated" else letter).encode()
        gaps = 0 if last is None else last - first + 1 - distinct
        yield conversation, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, letters.decode()


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and the cheapest way to mend it.

    Turns are taken in the order of ``turn``, nulls first. ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other, and ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault: no
    text (a null counts as none), a role and text seen before, no full stop, question or exclamation mark at the end.
    ``audit`` lists the edits and ``cost`` is their price. Other columns are ignored. A conversation passes through one
    task, turn by turn, which keeps only a letter for each.
    """
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(_BLANKS)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(last == "", "blank").when(copy, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    signs = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", *_order())
    schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")), ("signature", pa.string())])
    found = stored(signs.select("conv_id", "turn", initial.alias("initial"), "fault").mapInArrow(
        lambda batches: _in_batches(_findings(_rows(batches)), schema), _FINDINGS), "conversation-findings")

    def audits(batches):
        endings = Endings()
        for batch in batches:
            signatures, found = batch.column("signature"), []
            for signature in signatures.to_pylist():
                endings = Endings() if len(endings) > MAX_NODES else endings
                found.append(endings.audit(signature))
            yield pa.RecordBatch.from_arrays([signatures, pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())], names=["signature", "cost", "audit"])

    # Signatures that end alike go to the same task.
    distinct = found.select("signature").distinct().repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    return found.join(distinct.mapInArrow(audits, "signature string, cost long, audit string"), "signature").drop("signature")


def _mended(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of each conversation after its edits, which come before its turns."""
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        audit, state, position = next(turns)[3], _START, 0
        for edit in audit:
            _, _, role, text = (None, None, None, "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            state = _SYSTEM if edit == "K" and role.startswith("s") else _NEXT[state]
            yield conversation, position, role if edit == "K" else _ROLES[state], text
            position += 1


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``position`` (from 0), ``role`` and ``text``, ordered within partitions.

    ``audits`` is what ``audit_conversations`` found for the same ``turns``. Conversations left without a turn have no rows.
    """
    listed = audits.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = listed.union(turns.select("conv_id", F.lit(True), "turn", "role", "text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_order()).select("conv_id", "turn", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return ordered.mapInArrow(lambda batches: _in_batches(_mended(_rows(batches)), schema), "conv_id long, position long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of all its turns, written ``role:text`` on lines of their own.

    Takes the rows as ``repair_conversations`` returns them, each conversation in order and in one partition.
    """

    def digests(rows):
        for conversation, turns in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, position, role, text in turns:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    return repaired.mapInArrow(lambda batches: _in_batches(digests(_rows(batches)), schema), "conv_id long, sha256 string")
