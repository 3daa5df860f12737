"""Repair of conversations whose messages are missing, damaged or out of turn.

A sound conversation may open with a system message; after that, user and
assistant take turns until an assistant has the last word. ``audit`` finds the
cheapest edits that make a conversation sound, written as one letter each:
D(elete), I(nsert), K(eep) and R(erole). ``repair`` applies them.

The audit is a dynamic program over messages, with the best edits so far for
every state of the role pattern. Edit lists share their beginnings: an edit is
a node that points to the edit before it, and to one further back, so any
ancestor is a few jumps away. Each node has a rolling hash of all edits up to
it. When two lists cost the same, the first edit in which they differ decides;
it is found by jumping back to where their hashes agree. Lists that agree are
one and the same node, so a hash collision shows and is then resolved edit by
edit.

Edits depend on each other across a whole conversation, so one task reads a
conversation's messages, as a stream. For the audit these are two letters a
message, for the repair one message at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsnap.llm.batches import limit_batches

DELETE, INSERT, RENAME, UNFINISHED = 4, 3, 3, 3  # costs of edits, and of keeping a truncated message

# States of the role pattern, and the state and role of the message that can follow each.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = ["", "system", "user", "assistant"]

WHITE_SPACE = " \t\n\x0b\x0c\r"
BATCH = 1000

# Columns of the results after conv_id.
AUDIT = [(n, "long") for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", "string")]
REPAIRED = [("place", "long"), ("edit", "string"), ("role", "string"), ("text", "string")]
ARROW = {"long": pa.int64(), "string": pa.string()}
DIGEST = [("repaired_sha256", "string")]

HASH_BASE, HASH_SIZE = 0x9E3779B97F4A7C15, (1 << 61) - 1


class _Edit:
    """The last edit of a list, linked to the ones before it."""

    __slots__ = ("letter", "before", "jump", "length", "hash")

    def __init__(self, letter: str = "", before: _Edit | None = None):
        self.letter, self.before = letter, before
        if before is None:
            self.jump, self.length, self.hash = self, 0, 0
            return
        self.length = before.length + 1
        self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_SIZE
        # Jumps as long as those of the node before combine into one.
        far = before.jump
        self.jump = far.jump if before.length - far.length == far.length - far.jump.length else before

    def at(self, length: int) -> _Edit:
        """The edit that ends the first ``length`` ones."""
        node = self
        while node.length > length:
            node = node.jump if node.jump.length >= length else node.before
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.before is not None:
            letters.append(node.letter)
            node = node.before
        return "".join(reversed(letters))


def _comes_first(a: _Edit, b: _Edit) -> bool:
    """Whether edit list ``a`` sorts before ``b``."""
    short = min(a.length, b.length)
    x, y = a.at(short), b.at(short)
    if x is y:
        return a.length < b.length
    while x.before is not y.before and x.hash != y.hash:
        if x.jump.hash != y.jump.hash:
            x, y = x.jump, y.jump
        else:
            x, y = x.before, y.before
    if x.hash == y.hash:  # of two different lists
        x, y = a.at(short), b.at(short)
        while x.before is not y.before:
            x, y = x.before, y.before
    return x.letter < y.letter


def _offer(best: list, state: int, cost: int, letter: str, before: _Edit) -> None:
    if best[state] is None or cost <= best[state][0]:
        edit = _Edit(letter, before)
        if best[state] is None or cost < best[state][0] or _comes_first(edit, best[state][1]):
            best[state] = cost, edit


def _insert(best: list) -> None:
    for state in (START, SYSTEM, ASSISTANT, USER):
        if best[state]:
            _offer(best, NEXT[state], best[state][0] + INSERT, "I", best[state][1])


def _cheapest_edits(messages: Iterator[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the best edits for pairs of role initial and fault ('', 'b', 'd' or 't')."""
    best: list = [(0, _Edit()), None, None, None]
    for initial, fault in messages:
        _insert(best)
        after: list = [None] * 4
        extra = UNFINISHED if fault == "t" else 0
        for state, (cost, edits) in ((s, b) for s, b in enumerate(best) if b):
            _offer(after, state, cost + DELETE, "D", edits)
            if fault in ("b", "d"):
                continue
            follower = NEXT[state]
            if initial == ROLES[follower][0]:
                _offer(after, follower, cost + extra, "K", edits)
            elif initial == "s" and state == START:
                _offer(after, SYSTEM, cost + extra, "K", edits)
            _offer(after, follower, cost + extra + RENAME, "R", edits)
        best = after
    _insert(best)
    ends = [b for b in (best[START], best[ASSISTANT]) if b]
    cost = min(c for c, _ in ends)
    first, *others = [edits for c, edits in ends if c == cost]
    return cost, (others[0] if others and _comes_first(others[0], first) else first).text()


def _ordered(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages with plain names, and a digest that settles the order of those with one turn."""
    return messages.select(
        messages[conversation].alias("conv_id"),
        messages[turn].cast("long").alias("turn"),
        F.coalesce(messages[role], F.lit("")).alias("role"),
        F.coalesce(messages[text], F.lit("")).alias("text"),
    ).withColumn("digest", F.sha2("text", 256))


def audit(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation with its faults and the cheapest edits that repair it.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate`` and ``truncated`` (messages by their
    first fault: no visible character; role and text of an earlier message;
    last visible character not one of ``.!?``), ``illegal`` (neighbours whose
    roles cannot follow each other), ``cost`` and ``audit``, the edits'
    letters. Blank and duplicate messages are always deleted. Of equally cheap
    edits, those that sort first are taken.

    Messages are ordered by turn, nulls first, then by role and by a digest of
    their text. A null role or text counts as empty; null conversation ids
    form one conversation. An empty table gives no rows. Other columns are
    ignored, whatever their names.
    """
    limit_batches(messages.sparkSession)
    rows = _ordered(messages, conversation, turn, role, text)
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), F.lit(1))
    marked = rows.select("conv_id", "turn", "role", "digest", last.alias("last")).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        F.when(F.col("last") == "", "b")
        .when(F.row_number().over(seen) > 1, "d")
        .when(~F.col("last").isin(".", "!", "?"), "t")
        .otherwise("")
        .alias("fault"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.null()

        def stream() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

        found = []
        for conv_id, group in groupby(stream(), itemgetter(0)):
            counts = {"gaps": 0, "b": 0, "d": 0, "t": 0, "illegal": 0}

            def counted(group=group, counts=counts) -> Iterator[tuple[str, str]]:
                first = latest = None
                turns, before = 0, None
                for _, turn, initial, fault in group:
                    if turn is not None and turn != latest:
                        first, latest, turns = turn if first is None else first, turn, turns + 1
                    if fault:
                        counts[fault] += 1
                    if before is not None and before + initial not in ("su", "ua", "au"):
                        counts["illegal"] += 1
                    before = initial
                    yield initial, fault
                counts["gaps"] = latest - first + 1 - turns if turns else 0

            cost, letters = _cheapest_edits(counted())
            found.append((conv_id, *counts.values(), cost, letters))
            if len(found) == BATCH:
                yield _batch(found, kind, AUDIT)
                found = []
        if found:
            yield _batch(found, kind, AUDIT)

    streamed = (
        marked.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest")
        .select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    )
    return streamed.mapInArrow(run, _ddl(rows, AUDIT))


def _ddl(frame: DataFrame, fields: list[tuple[str, str]]) -> str:
    return ", ".join([f"conv_id {frame.schema['conv_id'].dataType.simpleString()}", *(f"{n} {t}" for n, t in fields)])


def _batch(rows: list[tuple], kind: pa.DataType, fields: list[tuple[str, str]]) -> pa.RecordBatch:
    kinds = [kind, *(ARROW[t] for _, t in fields)]
    columns = [pa.array(values, t) for values, t in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", *(n for n, _ in fields)])


def repair(
    messages: DataFrame,
    audits: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The messages of every conversation after the edits that ``audit`` found for them.

    Returns ``conv_id``, ``place`` (from 0), ``edit`` (I, K or R), ``role``
    and ``text``. Inserted messages have an empty text. A conversation's
    messages stay together and in order within one partition. Conversations
    that lose every message have no rows.
    """
    limit_batches(messages.sparkSession)
    rows = _ordered(messages, conversation, turn, role, text)
    edits = audits.select("conv_id", "audit")
    both = rows.withColumn("is_message", F.lit(True)).unionByName(
        edits.withColumn("is_message", F.lit(False)), allowMissingColumns=True
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        kind, conv_id, letters, at, state, place = pa.null(), None, "", 0, START, 0

        def put(edit: str, role: str, text: str) -> None:
            nonlocal place
            done.append((conv_id, place, edit, role, text))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while letters[at : at + 1] == "I":
                at, state = at + 1, NEXT[state]
                put("I", ROLES[state], "")

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, found, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found is not None:
                    insert()
                    conv_id, letters, at, state, place = key, found, 0, START, 0
                    continue
                insert()
                edit, at = letters[at], at + 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and state == START and role[:1] == "s" else NEXT[state]
                    put(edit, role if edit == "K" else ROLES[state], text)
            if done:
                yield _batch(done, kind, REPAIRED)
                done = []
        insert()
        if done:
            yield _batch(done, kind, REPAIRED)

    streamed = (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_message", F.asc_nulls_first("turn"), "role", "digest")
        .select("conv_id", "audit", "role", "text")
    )
    return streamed.mapInArrow(run, _ddl(rows, REPAIRED))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``: the digest of all its ``role:text`` lines, for rows as ``repair`` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, digest, conv_id = pa.null(), None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            if done:
                yield _batch(done, kind, DIGEST)
        if digest:
            yield _batch([(conv_id, digest.hexdigest())], kind, DIGEST)

    narrow = repaired.select("conv_id", "place", "role", "text")
    return narrow.mapInArrow(run, _ddl(repaired, DIGEST))
