from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import language_model, quality, toxicity
from tests.conftest import data_folder
from tests.llm.rows import ODD, docs_of


@pytest.fixture(scope="module")
def corpus(spark):
    folder = data_folder("sf0.1")
    return spark.read.parquet(os.path.join(folder, "documents.parquet")), spark.read.parquet(os.path.join(folder, "labels.parquet"))


def test_toxicity_on_held_out_labels(corpus):
    docs, labels = corpus
    held_out = toxicity.in_fold(F.col("doc_id"), 0)
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    assert len(model.features) < 20_000
    rows = toxicity.score_toxicity(docs, model).join(labels.filter(held_out), "doc_id").select("score", "toxic").toPandas()
    toxic, clean = rows[rows.toxic == 1].score, rows[rows.toxic == 0].score
    assert (toxic >= 0.5).mean() > 0.8
    assert (clean >= 0.5).mean() < 0.02


def test_toxicity_of_odd_rows(spark):
    docs = docs_of(spark, ODD)
    labels = spark.createDataFrame([(1, 1), (5, 0), (7, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), unlabelled).count() == 0


def test_quality_agrees_with_labels_it_never_sees(corpus):
    docs, labels = corpus
    rows = quality.score_quality(docs).join(labels, "doc_id").toPandas()
    assert rows[rows.quality == 1].accepted.mean() > 0.99
    assert rows[rows.quality == 0].accepted.mean() < 0.1


def test_label_model_finds_the_unreliable_labeller():
    random = np.random.default_rng(5)
    good = random.random(20000) < 0.8
    rates = [0.95] * 5 + [0.5]
    votes = np.stack([np.where(random.random(len(good)) < r, good, ~good) * 2 for r in rates], axis=1)
    patterns, counts = np.unique(votes @ 3 ** np.arange(5, -1, -1), return_counts=True)
    posterior, chance = quality.fit_label_model(patterns, counts.astype(float))
    right = (chance[:, 0, 0] + chance[:, 1, 2]) / 2
    assert np.allclose(right, rates, atol=0.05)
    called = posterior[np.searchsorted(patterns, votes @ 3 ** np.arange(5, -1, -1))] > 0.5
    assert (called == good).mean() > 0.98


def test_quality_of_odd_rows(spark):
    docs = docs_of(spark, ODD)
    scores = quality.score_quality(docs).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.score_quality(docs.limit(0)).count() == 0


def test_quality_of_one_row_repeated_many_times(spark):
    """A hash picks all copies of a row for training or none; either way the model is fitted on one."""
    for doc_id in range(3):
        docs = spark.range(400_000).select(F.lit(doc_id).cast("long").alias("doc_id"), F.lit("The same short text, again and again.").alias("text"))
        scores = quality.score_quality(docs).select("score").distinct().collect()
        assert len(scores) == 1 and 0 <= scores[0].score <= 1


def _tokens(text):
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    return [*(text or "").encode().translate(lower).split(), None]


def test_language_model_base_score_is_exact(spark):
    rows = ODD + [(20 + i, f"the cat sat on mat {i} " * (i % 5)) for i in range(60)]
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows if i is not None} | {None: False}
    counts = Counter(t for i, text in rows if not held[i] for t in _tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), held[i], len(t := _tokens(text)), sum(counts[x] > 0 for x in t), n, round(sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in t), 4))
        for i, text in rows
    )
    got = language_model.score_texts(docs_of(spark, rows), toxicity.in_fold(F.col("doc_id"), 1)).collect()
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert language_model.score_texts(docs_of(spark, []), F.lit(False)).count() == 0


def test_language_model_beats_word_counts_on_held_out_texts(corpus):
    docs, _ = corpus
    rows = language_model.score_texts(docs, toxicity.in_fold(F.col("doc_id"), 1)).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_language_model_learns_from_every_token(spark):
    texts = docs_of(spark, [(i, f"word{i} follows") for i in range(300)]).select("text")
    vocabulary = language_model.fit_vocabulary(language_model.count_words(texts))
    moved = np.abs(language_model.train(texts, vocabulary) - language_model.start_parameters(vocabulary.unit_counts))
    # Each of the 302 units comes before another one, most of them once.
    assert (moved[:302, : language_model.SIZE].max(1) > 1e-9).all()


def test_language_model_does_not_depend_on_partitions(spark):
    # A third of the rows hold one text, so its successions go to every shard.
    rows = ODD + [(20 + i, "the same few words" if i % 3 else f"the cat sat on mat {i} and w{i % 7}") for i in range(900)]
    fitted = []
    for partitions in (1, 16):
        texts = docs_of(spark, rows).repartition(partitions, "doc_id").select("text")
        vocabulary = language_model.fit_vocabulary(language_model.count_words(texts))
        fitted.append(language_model.train(texts, vocabulary, shard_tokens=4000))
    assert (fitted[0] == fitted[1]).all()


def test_successions_are_dealt_evenly_and_whole(spark):
    counts = {1: 1, 2: 6, 3: 7, 4: 10_000, 5: 15}
    dealt = language_model.deal_successions(spark.createDataFrame(list(counts.items()), "succession int, n long"), 7).toPandas()
    assert dealt.groupby("succession").n.sum().to_dict() == counts
    assert (dealt.n > 0).all() and not dealt.duplicated(["shard", "succession"]).any()
    spread = dealt.groupby("shard").n.sum()
    assert len(spread) == 7 and spread.max() - spread.min() <= language_model.DEALT_TOGETHER * len(counts)
    frequent = dealt[dealt.succession == 4].n
    assert len(frequent) == 7 and frequent.max() - frequent.min() <= 1


def test_unit_probabilities_sum_to_one():
    scorer = language_model.Scorer(language_model.start_parameters(np.arange(language_model.UNITS)))
    units = np.arange(language_model.UNITS)
    for last, before in [(0, 0), (5, 900), (1023, 3)]:
        total = (10 ** scorer.log10(np.full_like(units, last), np.full_like(units, before), units)).sum()
        assert math.isclose(total, 1, rel_tol=1e-9)
