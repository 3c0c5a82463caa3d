"""Conversation repair against brute force; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from cinerank.llm import conversation_repair
from cinerank.llm.conversation_repair import repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, position long, edit string"


def _cheapest(rows):
    """(cost, audit) over all edit sequences with at most three inserts between rows, by trying them."""
    legal, best, seen = re.compile(r"(s?(ua)+)?"), (10**9, ""), set()
    options, faults = [], []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        more = 3 if fault == "truncated" else 0
        keep = [] if fault in ("blank", "duplicate") else [(more, "K", (role or " ")[:1] or " "), (3 + more, "R", "u"), (3 + more, "R", "a")]
        options.append([(4, "D", ""), *keep])
    inserts = [(3 * n, "I" * n, "".join(t)) for n in range(3) for t in itertools.product("ua", repeat=n)]
    slots = [inserts]
    for o in options:
        slots += [o, inserts]
    for way in itertools.product(*slots):
        cost = sum(w[0] for w in way)
        if cost <= best[0] and legal.fullmatch("".join(w[2] for w in way)):
            best = min(best, (cost, "".join(w[1] for w in way)))
    return best, faults


def _random_rows(pick):
    texts = ["Good.", "Fine!", "cut off", " ", None, "Why?"]
    return [(turn, pick.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]), pick.choice(texts)) for turn in range(pick.randrange(1, 4))]


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(5)
    return {conv: _random_rows(pick) for conv in range(60)}


def _summaries(spark, conversations):
    rows = [(conv, *row, 1, "clash") for conv, turns in conversations.items() for row in turns]
    return {r.conv_id: r for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}


def test_repairs_match_brute_force(spark, conversations):
    got = _summaries(spark, conversations)
    assert len(got) == len(conversations)
    for conv, rows in conversations.items():
        (cost, audit), faults = _cheapest(rows)
        assert (got[conv].cost, got[conv].audit) == (cost, audit), rows
        assert [got[conv][f] for f in conversation_repair.FAULTS] == [faults.count(f) for f in conversation_repair.FAULTS]


def test_long_conversations_are_parsed_in_fragments(spark, conversations):
    pick = random.Random(6)
    turns = [(t, pick.choice(["system", "user", "assistant"]), pick.choice(["Yes.", "no", " "]) + f" {t}" * pick.randrange(2) + pick.choice([".", ""])) for t in range(900)]
    whole = _summaries(spark, {1: turns})[1]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert _summaries(spark, {1: turns})[1] == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_repaired_turns(spark):
    rows = [(7, 0, "user", "Hello."), (7, 3, "user", "Still there?"), (7, 3, "user", "Still there?"), (None, None, "assistant", "Alone.")]
    edits = repair_conversations(spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA))
    assert len(edits.columns) == 8
    turns = [(r.conv_id, r.edit, r.role, r.text) for r in edits.orderBy("conv_id", "place").collect()]
    assert turns == [
        (None, "I", "user", ""),
        (None, "K", "assistant", "Alone."),
        (7, "K", "user", "Hello."),
        (7, "R", "assistant", "Still there?"),
        (7, "D", None, None),
    ]
    one = {r.conv_id: r for r in summarize_repairs(edits).collect()}
    assert (one[7].gaps, one[7].duplicate, one[7].illegal) == (2, 1, 2)
    kept = "\n".join(f"{role}:{text}" for conv, edit, role, text in turns if conv == 7 and edit != "D")
    assert one[7].repaired_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_empty_table(spark):
    none = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and summarize_repairs(none).count() == 0
