"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. A generalised LR parser reads the turns' roles and follows all
ways to keep, rerole, delete or insert turns at once. Its graph-structured
stack has one node per row and stack top: the grammar is left-recursive, so
every top has only one possible stack below it, and equal tops are merged by
the least (cost, edits). The cheapest way to an accepting top is the repair.

A conversation may hold any share of all rows. Its rows are therefore parsed in
fragments, each from every stack top, on any task; one small summary per
fragment is then enough to choose where each fragment starts and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cinerank.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Stack top after shifting a role's initial and reducing what is complete, for the grammar
#: exchanges -> user assistant | system user assistant | exchanges user assistant.
NEXT_TOP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (2, "a"): 4, (3, "a"): 4, (4, "u"): 5, (5, "a"): 4}
TOPS = range(6)
ACCEPTING = (0, 4)
#: A top this much dearer than the best one never wins: two inserts and one deletion (10) lead
#: from any top to one that accepts whatever the dearer top would accept.
SPREAD = 12

SOUND, MUST_GO, TRUNCATED = range(3)
FAULTS = ["blank", "duplicate", "truncated"]


def _inserted(top: int) -> tuple[str, int]:
    """The only role that can be inserted at a stack top, and the top after it."""
    return next((role, NEXT_TOP[top, role]) for role in ROLES if (top, role) in NEXT_TOP)


@lru_cache(None)
def _moves(top: int, initial: str, state: int) -> list[tuple[int, int, str]]:
    """Ways past one row from a stack top: (top after it, cost, edits).

    Edits are inserts (I) before the row and then K, R or D for the row itself, so no
    row's edits begin another's and comparing them row by row compares whole audits.
    """
    found, cost, inserts = [], 0, ""
    for _ in range(3):
        found.append((top, cost + DELETE_COST, inserts + "D"))
        if state != MUST_GO:
            stays = cost + (TRUNCATED_COST if state == TRUNCATED else 0)
            if (top, initial) in NEXT_TOP:
                found.append((NEXT_TOP[top, initial], stays, inserts + "K"))
            found.append((_inserted(top)[1], stays + REROLE_COST, inserts + "R"))
        top, cost, inserts = _inserted(top)[1], cost + INSERT_COST, inserts + "I"
    return found


def _merged(level: tuple, moves) -> tuple[tuple, tuple, int]:
    """The next level of the stack graph: its nodes, their edges back, and the cost taken off all nodes.

    A level holds (top, cost, rank) per node, ranks ordering the edits that lead to it.
    ``moves(top)`` gives (next top, cost, edits), where edits need only be comparable.
    """
    best = {}
    for top, cost, rank in level:
        for after, more, edits in moves(top):
            way = (cost + more, rank, edits, top)
            if after not in best or way < best[after]:
                best[after] = way
    least = min(way[0] for way in best.values())
    live = sorted((way[1], way[2], top) for top, way in best.items() if way[0] <= least + SPREAD)
    nodes = tuple((top, best[top][0] - least, rank) for rank, (_, _, top) in enumerate(live))
    return nodes, tuple((top, best[top][3], edits) for _, edits, top in live), least


@lru_cache(1 << 16)
def _past_row(level: tuple, initial: str, state: int) -> tuple[tuple, tuple, int]:
    return _merged(level, lambda top: _moves(top, initial, state))


def _parse(rows: list[tuple[str, int]], start: int) -> tuple[tuple, int, list[tuple]]:
    """Last level, its common cost and the edges of every level, for (initial, state) rows read from a stack top."""
    level, total, edges = ((start, 0, 0),), 0, []
    for initial, state in rows:
        level, back, cost = _past_row(level, initial, state)
        total += cost
        edges.append(back)
    return level, total, edges


def _walk_back(edges: list[tuple], top: int) -> Iterator[tuple[int, int, object]]:
    """(top before, top after, edits) of every level, the last one first."""
    for back in reversed(edges):
        before, edits = next((before, edits) for after, before, edits in back if after == top)
        yield before, top, edits
        top = before


def _closing(top: int) -> str:
    """Inserts that complete a conversation ending at a stack top."""
    inserts = ""
    while top not in ACCEPTING:
        top, inserts = _inserted(top)[1], inserts + "I"
    return inserts


def _rows_of(initials: str, states: bytes) -> list[tuple[str, int]]:
    return list(zip(initials, states))


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of adjacent rows of one conversation, each with its costs between all pairs of stack tops."""
    for batch in batches:
        at = batch.column("position").to_numpy()
        conversation = batch.column("conv_id").dictionary_encode("encode").indices.to_numpy()
        initials, states = batch.column("initial").to_pylist(), batch.column("state").to_numpy().astype(np.uint8)
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(conversation) != 0) | (np.diff(at) != 1)])) if len(at) else []
        found = []
        for first, last in zip(starts, [*starts[1:], len(at)]):
            rows, ways = _rows_of(initials[first:last], states[first:last].tolist()), []
            for start in TOPS:
                level, total, _ = _parse(rows, start)
                ways += [v for top, cost, rank in level for v in (start, top, total + cost, rank)]
            found.append((at[first], "".join(initials[first:last]), states[first:last].tobytes(), ways))
        columns = list(zip(*found)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(starts, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, _FRAGMENT_TYPES))],
            ["conv_id", "position", "initials", "states", "ways"],
        )


_FRAGMENT_TYPES = [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int64())]


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last stack top of every fragment on its conversation's cheapest repair."""

    def chosen() -> pa.RecordBatch:
        top = min(level, key=lambda node: (node[1] + INSERT_COST * len(_closing(node[0])), node[2]))[0]
        ways = list(_walk_back(edges, top))[::-1]
        closing = [""] * (len(ways) - 1) + [_closing(top)]
        return pa.RecordBatch.from_arrays(
            [pa.array(positions, pa.int64()), pa.array([w[0] for w in ways], pa.int32()), pa.array([w[1] for w in ways], pa.int32()), pa.array(closing)],
            ["position", "first_top", "last_top", "closing"],
        )

    current, positions = object(), []
    for batch in batches:
        for conv_id, position, ways in zip(*(c.to_pylist() for c in batch.columns)):
            if not positions or conv_id != current:
                if positions:
                    yield chosen()
                current, positions, edges, level = conv_id, [], [], ((0, 0, 0),)
            from_top = {top: [] for top in TOPS}
            for i in range(0, len(ways), 4):
                from_top[ways[i]].append(tuple(ways[i + 1 : i + 4]))
            level, back, _ = _merged(level, from_top.__getitem__)
            edges.append(back)
            positions.append(position)
    if positions:
        yield chosen()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit of every fragment, in order; ``place`` leaves room for inserts before each row."""
    for batch in batches:
        found = []
        for conv_id, position, initials, states, first, last, closing in zip(*(c.to_pylist() for c in batch.columns)):
            rows = _rows_of(initials, states)
            ways = list(_walk_back(_parse(rows, first)[2], last))[::-1]
            for i, (top, _, edits) in enumerate([*ways, (last, last, closing)]):
                for slot, edit in enumerate(edits):
                    role = None
                    if edit in "IR":
                        initial, top = _inserted(top)
                        role = ROLES[initial]
                    found.append((conv_id, 4 * (position + i) + slot, None if edit == "I" else position + i, edit, role))
        columns = list(zip(*found)) or [[]] * 5
        types = [batch.column(0).type, pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "place", "position", "edit", "new_role"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are read by number, null numbers first, and turns of
    one number by role and text. Keeping a turn costs nothing, rerolling it 3,
    deleting it 4 and inserting an empty user or assistant turn 3. Blank turns
    (null texts too) and repeats of an earlier role and text have to go; a kept
    turn that ends without ``.``, ``!`` or ``?`` adds 3. Among equally cheap
    repairs the one whose edit letters sort first wins.

    Returns one row per edit: ``conv_id``, ``place`` (ascending within a
    conversation), ``turn``, ``given_role``, ``fault`` (blank, duplicate,
    truncated or null), ``edit`` (K, R, D or I), and ``role`` and ``text`` of the
    repaired turn, both null for deleted ones. Only the first letter of a role
    counts; null, empty and unknown roles fit nowhere. Null ids form one
    conversation. An empty table gives an empty result.
    """
    order = ["conv_id", "turn", "given_role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").alias("given_role"), "text")
    rows = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()))

    role, text = F.coalesce("given_role", F.lit("")), F.coalesce("text", F.lit(""))
    bare = F.rtrim(text, F.lit(WHITE_SPACE))
    identity = F.sha2(F.concat_ws(" ", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length(role), role, text), 256)
    slim = rows.select(
        "conv_id",
        "position",
        F.rpad(F.left(role, F.lit(1)), 1, " ").alias("initial"),
        identity.alias("identity"),
        F.when(bare == "", "blank").alias("blank"),
        F.when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("truncated"),
    )
    repeated = slim.groupBy("identity").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    judged = slim.join(repeated, "identity", "left").select(
        "conv_id", "position", "initial", F.coalesce("blank", F.when(F.col("position") > F.col("first"), "duplicate"), "truncated").alias("fault")
    )
    judged = staged(judged)

    state = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", TRUNCATED).otherwise(MUST_GO)
    conv_type = rows.schema["conv_id"].dataType.simpleString()
    fragments = staged(
        judged.select("conv_id", "position", "initial", state.alias("state"))
        .repartitionByRange("position")
        .sortWithinPartitions("position")
        .mapInArrow(_fragments, f"conv_id {conv_type}, position long, initials string, states binary, ways array<long>")
    )
    chosen = (
        fragments.select("conv_id", "position", "ways")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(_choose, "position long, first_top int, last_top int, closing string")
    )
    edits = (
        fragments.join(chosen, "position")
        .select("conv_id", "position", "initials", "states", "first_top", "last_top", "closing")
        .mapInArrow(_edits, f"conv_id {conv_type}, place long, position long, edit string, new_role string")
    )
    known = edits.join(judged.select("position", "fault"), "position", "left").join(rows.drop("conv_id"), "position", "left")
    stays = F.col("edit") != "D"
    return known.select(
        "conv_id",
        "place",
        "turn",
        "given_role",
        "fault",
        "edit",
        F.when(stays, F.coalesce("new_role", "given_role")).alias("role"),
        F.when(stays, F.coalesce("text", F.lit(""))).alias("text"),
    )


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, and what the repair cost and gave.

    Returns ``conv_id``, ``gaps`` (missing turn numbers between the first and
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring
    turns whose roles do not follow each other), ``cost``, ``audit`` (the edit
    letters in order) and ``repaired_sha256`` (of the repaired ``role:text``
    lines). A digest reads one conversation in order, so each is streamed
    through one task, a batch of rows at a time.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = None
        for batch in batches:
            done = []
            for conv_id, turn, given, fault, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv is None or conv.conv_id != conv_id:
                    done += [conv.row()] if conv else []
                    conv = _Conversation(conv_id)
                conv.add(turn, given, fault, edit, role, text)
            yield as_batch(done)
        yield as_batch([conv.row()] if conv else [])

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 9, types)], names)

    conv_type = edits.schema["conv_id"].dataType
    types = [to_arrow_type(conv_type), *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    schema = f"conv_id {conv_type.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "turn", "given_role", "fault", "edit", "role", "text").mapInArrow(summarize, schema)


class _Conversation:
    """Running summary of one conversation's edits."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.first, self.last, self.turns, self.before = conv_id, None, None, 0, None
        self.faults, self.illegal, self.cost, self.audit = dict.fromkeys(FAULTS, 0), 0, 0, []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, turn: int | None, given: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if edit != "I":
            initial = (given or " ")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
        if edit != "D":
            self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()
