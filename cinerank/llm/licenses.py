"""License scans: notice phrases, license tags and the expressions behind them.

One Aho-Corasick automaton finds every phrase and tag in a text reduced to
lower-case words with single spaces. Where a license tag stands, the
expression after it is read from the original text and evaluated by operator
precedence (``with`` before ``and`` before ``or``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases, as lower-case words, and the label each stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices that are looked for beside the ones a caller counts.
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How freely a text under each label may be reused, from 0 (not at all) to 1.
#: Labels not listed count as UNKNOWN_FREEDOM.
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl-2": 0.4, "gpl-3": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5

_TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
# Identifiers start with a letter or digit, so the marks that close a comment are not part of an expression.
_EXPRESSION_PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

# Letters, digits and non-ASCII bytes belong to words; the rest becomes a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def license_label(identifier: str) -> str:
    """A license identifier in the short form that notices use, such as Apache-2.0 -> apache-2."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    name = re.sub(r"^(mit|isc|bsd|mpl|lgpl|agpl|cc0|cc-by(?:-nc)?(?:-sa)?(?:-nd)?)(?:-\d.*)$", r"\1", name)
    return re.sub(r"^(apache|gpl)-(\d+)(\.\d+)*$", r"\1-\2", name)


def evaluate_expression(expression: str) -> tuple[float, frozenset[str]] | None:
    """Freedom and labels of a license expression; None when it is malformed.

    ``or`` lets the user choose the freest license, ``and`` binds to the
    strictest, and an exception added by ``with`` moves a license halfway to
    free. Operators may be in either case.
    """
    values: list[tuple[float, frozenset[str]]] = []
    pending: list[str] = []

    def apply() -> None:
        op = pending.pop()
        (right, more), (left, labels) = values.pop(), values.pop()
        if op == "WITH":
            values.append(((left + 1) / 2, labels))
        else:
            values.append(((min if op == "AND" else max)(left, right), labels | more))

    try:
        operand_next = True
        for part in _EXPRESSION_PART.findall(expression):
            op = part.upper()
            if part == "(" and operand_next:
                pending.append(part)
            elif part == ")" and not operand_next:
                while pending[-1] != "(":
                    apply()
                pending.pop()
            elif op in _PRECEDENCE and not operand_next:
                while pending and _PRECEDENCE.get(pending[-1], 0) >= _PRECEDENCE[op]:
                    apply()
                pending.append(op)
                operand_next = True
            elif part not in "()" and op not in _PRECEDENCE and operand_next:
                label = license_label(part)
                values.append((FREEDOM.get(label, UNKNOWN_FREEDOM), frozenset([label])))
                operand_next = False
            else:
                return None
        while pending:
            if pending[-1] == "(":
                return None
            apply()
    except IndexError:
        return None
    return values[0] if len(values) == 1 else None


def leading_expression(text: str) -> str:
    """The part of a text that its license expression takes up: it ends before the first word that cannot continue it."""
    kept, depth, operand_next = [], 0, True
    for part in _EXPRESSION_PART.findall(text):
        joins = part.upper() in _PRECEDENCE
        if operand_next:
            if part == ")" or joins:
                break
            depth += part == "("
            operand_next = part == "("
        elif part == ")" and depth:
            depth -= 1
        elif joins:
            operand_next = True
        else:
            break
        kept.append(part)
    return " ".join(kept)


class LicenseScanner:
    """Finds notices and license tags in one text after another."""

    def __init__(self, notices: Mapping[str, str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for phrase, label in {**MORE_NOTICES, TAG: TAG, **notices}.items():
            self.automaton.add_word(f" {phrase} ", (len(phrase.split()), label, phrase in notices))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
        """(words, counted notices, first and last start word, their labels, all labels, freedom)."""
        words = text.translate(_TO_WORDS).split()
        joined = f" {b' '.join(words).decode('latin-1')} "
        base, found, starts, freedom, tagged = set(), set(), [], [], False
        counted_to, words_before = 0, 0
        for end, (length, label, counted) in self.automaton.iter(joined):
            if counted:
                words_before += joined.count(" ", counted_to, end)  # matches come in order of their ends
                counted_to = end
                starts.append(words_before - length)
                base.add(label)
            if label == TAG:
                tagged = True
            else:
                found.add(label)
                freedom.append(FREEDOM.get(label, UNKNOWN_FREEDOM))
        for line in _TAG_LINE.findall(text) if tagged else ():
            if value := evaluate_expression(leading_expression(line.decode("utf-8", "replace"))):
                freedom.append(value[0])
                found |= value[1]
        return (
            len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(found)), min(freedom, default=0.0),
        )


RESULT = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """License notices and tags of every text, one row per input row.

    ``n_base`` counts the places where the words of one of ``notices`` stand
    in a row, whatever separates them; ``first_word`` and ``last_word`` are
    the smallest and largest start (words from 0), null without any.
    ``labels`` also holds labels of further notices and license expressions.
    ``score`` is the freedom of reuse under the strictest statement found, 0
    when there is none. Null texts count as empty, malformed expressions are
    passed over, other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices)
        for batch in batches:
            rows = [scanner.scan(text or b"") for text in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, RESULT)
