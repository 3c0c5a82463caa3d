from __future__ import annotations

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cinerank.llm import bpe, licenses, unigram
from tests.llm.rows import ODD, docs_of

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe_pair():
    with open(BPE_FILE, "rb") as file:
        return bpe.BpeTokenizer(file.read()), Tokenizer.from_file(BPE_FILE)


MADE_UP = ["<|endoftext|> a<|startoftext|>b <|end", "ΑΣ ΑΣ. İstanbul ﬁ", "don't I'LL we've 'sx", "a\x1cb \x85 x　y", "aaaa" * 300, "###$$$ --==", "é café"]


def _same_as_library(pair, text):
    own, library = pair
    ids = own.encode(text)
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("text", [t or "" for _, t in ODD] + MADE_UP)
def test_bpe_equals_library_on_odd_texts(bpe_pair, text):
    _same_as_library(bpe_pair, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abcdehinorstABT 'é1.!ß\n"), max_size=60))
def test_bpe_equals_library(bpe_pair, text):
    _same_as_library(bpe_pair, text)


def test_bpe_rows(spark):
    docs = docs_of(spark, ODD)
    rows = {r.doc_id: r for r in bpe.encode_texts(docs, BPE_FILE).collect()}
    assert rows[2].token_ids == rows[3].token_ids == rows[4].token_ids == b"" and rows[2].decoded == ""
    assert rows[1].decoded == "plain</w> words</w> here</w>"
    assert bpe.encode_texts(docs.limit(0), BPE_FILE).count() == 0


def test_piece_counts_equal_library(spark):
    pieces = unigram.read_pieces(PIECES_FILE)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *[(f"<0x{b:02X}>", -1e9) for b in range(256)], *pieces], 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rows = ODD[:-1] + [(30 + i, t) for i, t in enumerate([*MADE_UP, " lead", "two  spaces ", "▁▁x", "a\nb"])]
    got = {r.doc_id: (r.n_tokens, r.n_chars) for r in unigram.count_tokens(docs_of(spark, rows), PIECES_FILE).collect()}
    assert got == {i: (len(library.encode(t or "").ids), len(t or "")) for i, t in rows}


def _phrase_starts(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrase = phrase.split()
    return len(words), [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


def test_license_notices_match_plain_search(spark):
    rows = ODD + [
        (20, "Released under the MIT License."),
        (21, "x Apache License, Version 2.0; under-the\nMIT (license) CC BY-NC, cc by nc under the mit licenses"),
        (22, "SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND CC-BY-NC-4.0\nmore"),
        (23, "SPDX-License-Identifier: MIT OR ) AND\n"),
        (24, "<!-- SPDX-License-Identifier: ISC -->\n/* SPDX-License-Identifier: MPL-2.0 */"),
        (25, "cc by nc under the mit license " * 30_000),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(docs_of(spark, rows)).collect()}
    for doc_id, text in rows:
        starts = [s for p in licenses.NOTICES for s in _phrase_starts(text, p)[1]]
        labels = {label for p, label in licenses.NOTICES.items() if _phrase_starts(text, p)[1]}
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (_phrase_starts(text, "x")[0], len(starts), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(","))
    assert got[22].labels == "cc-by-nc,gpl-3,mit" and got[22].score == pytest.approx(0.2)
    assert got[23].labels == "" and got[2].score == 0
    assert got[24].labels == "isc,mpl" and got[25].n_base == 60_000


@pytest.mark.parametrize(
    "expression, freedom",
    [
        ("MIT", 1.0), ("GPL-3.0-only OR MIT AND CC-BY-NC-4.0", 0.4), ("(GPL-3.0 OR MIT) AND CC-BY-NC-4.0", 0.2),
        ("GPL-2.0-or-later WITH Classpath-exception-2.0", 0.7), ("mit or gpl-3.0 and agpl-3.0", 1.0), ("Never-Heard-Of", 0.5),
    ],
)
def test_expressions(expression, freedom):
    assert licenses.evaluate_expression(expression)[0] == pytest.approx(freedom)


@pytest.mark.parametrize("expression", ["", "AND MIT", "MIT MIT", "(MIT", "MIT)", "MIT OR", "()"])
def test_malformed_expressions(expression):
    assert licenses.evaluate_expression(expression) is None


@pytest.mark.parametrize(
    ("text", "expression"),
    [
        ("MIT Copyright 2020 Jane", "MIT"),
        ("(MIT OR Apache-2.0) AND ISC */ int x;", "( MIT OR Apache-2.0 ) AND ISC"),
        ("MIT) see below", "MIT"),
        ("", ""),
    ],
)
def test_expressions_end_where_other_text_begins(text, expression):
    """The lines are made up for the test."""
    assert licenses.leading_expression(text) == expression


def test_tags_followed_by_text_are_found(spark):
    docs = docs_of(spark, [(1, "SPDX-License-Identifier: MIT Copyright 2020 Jane")])
    assert licenses.scan_licenses(docs).first().labels == "mit"


def test_empty_tables(spark):
    none = docs_of(spark, [])
    assert licenses.scan_licenses(none).count() == 0
    assert unigram.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
