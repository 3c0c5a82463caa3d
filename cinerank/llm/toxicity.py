"""Toxicity: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Per-coordinate learning rates and L1 regularisation leave a few thousand
non-zero weights out of a million, small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import code_table, distinct, mixed, split_words, text_blocks

HASH_BITS = 20
#: Bound on the labelled rows a model is fitted on, in one task.
MAX_TRAINING_ROWS = 16_000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 1.0, 1.0, 24.0, 0.0
#: Toxic documents are rare; each counts as this many.
TOXIC_WEIGHT = 4.0

_letters = np.zeros(256, bool)
_letters[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
LETTER_WORDS = code_table(~_letters)


class LinearModel(NamedTuple):
    """Non-zero weights of hashed features, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << HASH_BITS, np.float32)
        table[self.features] = self.weights
        return table


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hashed feature) of every word, word pair and pair with one word skipped."""
    words = split_words(data, bounds, LETTER_WORDS)
    text, h = words.text_of_word(), words.hashes
    texts, grams = [text], [h]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        texts.append(text[gap:][same])
        grams.append(mixed(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
    return np.concatenate(texts), (np.concatenate(grams) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> LinearModel:
    """Fit on sets of active features, in the order given."""
    size = 1 << HASH_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    bias = np.array([size])

    def weights(at: np.ndarray) -> np.ndarray:
        free = np.where(at == size, 0.0, L1)  # the bias is not pulled to zero
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - free, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for features, label in zip(examples, labels):
            at = np.concatenate([features, bias])
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label) * (TOXIC_WEIGHT if label else 1.0)
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    used = np.flatnonzero(np.abs(z[:size]) > L1)
    return LinearModel(used, weights(used), float(weights(bias)[0]))


def in_fold(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether the CRC-32 of the id's text falls in a fold; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> LinearModel:
    """Fit on at most about ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or label are passed over; an id labelled twice counts
    as toxic if one label says so. Without usable labels every score is 0.5.
    """
    known = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < share * (1 << 20)).groupBy("labelled_id").agg(F.max("label").alias("label"))
    sample = docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "labelled_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, truth = [], []
        for batch in batches:
            truth.append(batch.column(0).to_numpy())
            for first, last, data, bounds in text_blocks(batch.column(1)):
                text, feature = text_features(data, bounds)
                active = distinct(text << HASH_BITS | feature)
                cuts = np.searchsorted(active, np.arange(1, last - first) << HASH_BITS)
                examples += [np.asarray(e & ((1 << HASH_BITS) - 1), np.int32) for e in np.split(active, cuts)]
        if examples:
            model = fit_ftrl(examples, np.concatenate(truth))
            yield pa.RecordBatch.from_arrays([pa.array([*model.features, -1]), pa.array([*model.weights, model.bias])], ["feature", "weight"])

    fitted = sample.repartition(1).sortWithinPartitions(F.xxhash64("labelled_id"), "text").select("label", "text").mapInArrow(fit, "feature long, weight double").toPandas()
    bias = fitted.feature == -1
    return LinearModel(fitted.feature[~bias].to_numpy(np.int64), fitted.weight[~bias].to_numpy(float), float(fitted.weight[bias].sum()))


def score_toxicity(docs: DataFrame, model: LinearModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row, from its whole text only.

    Null and empty texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.dense()
        for batch in batches:
            total = np.full(len(batch), shared.value.bias)
            for first, last, data, bounds in text_blocks(batch.column(1)):
                text, feature = text_features(data, bounds)
                hit = np.flatnonzero(table[feature])
                active = distinct(text[hit] << HASH_BITS | feature[hit])  # a repeated feature counts once
                total[first:last] += np.bincount(active >> HASH_BITS, table[active & ((1 << HASH_BITS) - 1)], last - first)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, "doc_id long, score double")
