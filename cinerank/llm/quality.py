"""Document quality without hand labels.

Several simple labellers vote on each document: good, bad or no opinion. An
expectation-maximisation over the counts of all vote patterns estimates how
often each labeller is right, and so how likely each pattern is to mean a good
document. A linear model over hashed word shapes then learns these posteriors,
so that it also judges documents on which the labellers are silent or split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import CASED_SPACE_SEPARATED, distinct, distinct_counts, mixed, split_words, sum_per_text, text_blocks

#: (measure, good below, bad above): each labeller looks at one share of a text.
LABELLERS = (
    ("symbol_bytes", 0.03, 0.08),
    ("repeated_words", 0.05, 0.25),
    ("wordless_tokens", 0.05, 0.2),
    ("capital_letters", 0.15, 0.5),
    ("marked_words", 0.1, 0.3),
    ("distinct_gap", 0.6, 0.85),
)
HASH_BITS = 14
#: Bound on the documents the linear model is fitted on, in one task.
MAX_TRAINING_ROWS = 16_000
EPOCHS = 4
#: A text's evidence is averaged over its features and this many neutral ones, so short texts are judged mildly.
PRIOR_FEATURES = 16
RATE = 0.5

_upper, _lower, _symbol = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_upper[65:91] = True
_lower[97:123] = True
_symbol[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~!"]] = True
_ends_well = np.zeros(256, bool)
_ends_well[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *map(ord, ".,;:?)'\"")]] = True
# Kind of each byte as word shapes see it: letters by case, digits, non-ASCII, other characters as they are.
_kind = np.arange(256, dtype=np.uint64)
_kind[65:91], _kind[97:123], _kind[48:58], _kind[128:] = 1, 2, 3, 2


def text_measures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(measures, text of feature, hashed feature) of a block; measures has a row per text."""
    words = split_words(data, bounds, CASED_SPACE_SEPARATED)
    text, h, first = words.text_of_word(), words.hashes, words.first
    n = np.maximum(np.diff(first), 1)

    def share(flags: np.ndarray) -> np.ndarray:
        return sum_per_text(flags, bounds)

    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
    ends_badly = ~_ends_well[data[words.ends - 1]] if len(h) else again
    letters = np.concatenate([[0], np.cumsum(_upper[data] | _lower[data] | (data > 127))])
    wordless = letters[words.ends] == letters[words.starts]
    different = distinct(text.astype(np.uint64) << np.uint64(44) | h >> np.uint64(20))
    kinds = np.bincount((different >> np.uint64(44)).astype(np.int64), minlength=len(first) - 1)
    upper, lower = share(_upper[data]), share(_lower[data])
    measures = np.stack([
        share(_symbol[data]) / np.maximum(np.diff(bounds), 1),
        sum_per_text(again, first) / n,
        sum_per_text(wordless, first) / n,
        upper / np.maximum(upper + lower, 1),
        sum_per_text(ends_badly, first) / n,
        np.where(np.diff(first) > 0, 1 - kinds / n, 1.0),
    ], axis=1)
    if not len(h):
        return measures, text, np.zeros(0, np.int64)
    size = np.minimum((words.ends - words.starts) >> 1, 15).astype(np.uint64)
    before_last = data[np.maximum(words.ends - 2, words.starts)]
    shape = _kind[data[words.starts]] | _kind[before_last] << np.uint64(8) | _kind[data[words.ends - 1]] << np.uint64(16) | size << np.uint64(24) | again.astype(np.uint64) << np.uint64(32)
    same = text[1:] == text[:-1]
    pairs = mixed((shape[:-1] & np.uint64(0xFFFFFF)) << np.uint64(33) ^ shape[1:])[same]
    features = np.concatenate([mixed(shape), pairs]) >> np.uint64(64 - HASH_BITS)
    return measures, np.concatenate([text, text[1:][same]]), features.astype(np.int64)


def votes_of(measures: np.ndarray) -> np.ndarray:
    """Pattern of votes per text: one base-3 digit per labeller (0 bad, 1 none, 2 good)."""
    pattern = np.zeros(len(measures), np.int64)
    for i, (_, good, bad) in enumerate(LABELLERS):
        pattern = pattern * 3 + np.where(measures[:, i] > bad, 0, np.where(measures[:, i] < good, 2, 1))
    return pattern


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the probability of a good document for each pattern, and for each
    labeller how often it votes bad, not at all and good on bad and on good
    documents. Starts from the labellers' majority, any bad vote weighing
    double because junk usually has a single fault.
    """
    m = len(LABELLERS)
    votes = patterns[:, None] // 3 ** np.arange(m - 1, -1, -1) % 3
    good = np.where((votes == 0).sum(1) * 2 * m > (votes == 2).sum(1), 0.1, 0.95)
    chance = np.zeros((m, 2, 3))
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        for i in range(m):
            chance[i] = [np.bincount(votes[:, i], w, 3) + 1 for w in weight]
        chance /= chance.sum(2, keepdims=True)
        prior = weight.sum(1) + 1
        log_odds = np.log(prior[1] / prior[0]) + sum(np.log(chance[i, 1, votes[:, i]] / chance[i, 0, votes[:, i]]) for i in range(m))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good, chance


def _fit_linear(examples: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray) -> np.ndarray:
    """Logistic regression with per-coordinate rates; the last weight is the bias."""
    w, seen = np.zeros((1 << HASH_BITS) + 1), np.full((1 << HASH_BITS) + 1, 1e-2)
    for _ in range(EPOCHS):
        for (features, values), good in zip(examples, truth):
            slope = (1 / (1 + np.exp(-np.clip(values @ w[features], -30, 30))) - good) * values
            seen[features] += slope * slope
            w[features] -= RATE * slope / np.sqrt(seen[features])
    return w


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights of the quality model, learnt from the labellers' votes on ``docs`` alone.

    Vote patterns are counted over all documents; the linear model is fitted on
    at most about ``max_rows`` of them, chosen by a hash of id and text.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("pick"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                totals += np.bincount(votes_of(text_measures(data, bounds)[0]), minlength=len(totals))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["pattern", "n"])

    # At most 3 to the number of labellers rows reach the driver.
    counted = texts.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").toPandas()
    if counted.empty:
        return np.zeros((1 << HASH_BITS) + 1)
    good, _ = fit_label_model(counted.pattern.to_numpy(np.int64), counted.n.to_numpy(float))
    posterior = np.full(3 ** len(LABELLERS), 0.5)
    posterior[counted.pattern.to_numpy(np.int64)] = good
    share = min(1.0, max_rows / counted.n.sum())

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, truth = [], []
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column(0)):
                measures, text, feature = text_measures(data, bounds)
                truth.append(posterior[votes_of(measures)])
                active, n = distinct_counts(text << HASH_BITS | feature)
                cuts = np.searchsorted(active, np.arange(last - first + 1) << HASH_BITS)
                for a, b in zip(cuts, cuts[1:]):
                    size = n[a:b].sum() + PRIOR_FEATURES
                    examples.append((np.append(active[a:b] & ((1 << HASH_BITS) - 1), 1 << HASH_BITS), np.append(n[a:b] / size, 1.0)))
        if examples:
            yield pa.RecordBatch.from_arrays([pa.array(_fit_linear(examples, np.concatenate(truth)))], ["weight"])

    def fitted(sample: DataFrame) -> np.ndarray:
        rows = sample.dropDuplicates(["pick"]).repartition(1).sortWithinPartitions("pick")  # a repeated row counts once
        return rows.select("text").mapInArrow(fit, "weight double").toPandas().weight.to_numpy()

    weights = fitted(texts.filter(F.pmod("pick", F.lit(1 << 20)) < share * (1 << 20)))
    # The hash passes over all rows only when few differ; then those are the sample.
    return weights if len(weights) else fitted(texts)


def quality_score(weights: np.ndarray, docs: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to the probability that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w, out = shared.value, np.zeros(len(texts))
        for first, last, data, bounds in text_blocks(pa.array(texts, pa.large_string(), from_pandas=True)):
            _, text, feature = text_measures(data, bounds)
            n = np.bincount(text, minlength=last - first) + PRIOR_FEATURES
            out[first:last] = np.bincount(text, w[feature], last - first) / n + w[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return score


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability of a good document) and ``accepted`` (at least one half) of every row.

    Null texts count as empty. Other columns are ignored; an empty table gives
    an empty result.
    """
    score = quality_score(fit_quality(docs, id_col, text_col), docs)
    scored = docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score"))
    return scored.withColumn("accepted", F.col("score") >= 0.5)


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, that the quality model accepts."""
    score = quality_score(fit_quality(docs, id_col, text_col), docs)
    return docs.filter(score(F.col(text_col)) >= 0.5)
