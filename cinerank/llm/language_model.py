"""Language-model scoring with a log-bilinear model trained by noise-contrastive estimation.

Every word belongs to a unit: frequent words are units of their own, all others
share a unit by their ending, with probabilities from corpus counts inside it.
The model predicts the next unit from the two before it: their context vectors
are added and compared with each unit's output vector. Training deals all
tokens to shards of one size, which learn at the same time and are averaged
after each round. Because a context is a pair of
units, the normaliser of every context comes from one matrix product, so scores
are true log-probabilities at the price of a few look-ups per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.staging import staged
from cinerank.llm.words import Words, distinct_counts, mixed, split_words, text_blocks

FREQUENT_UNITS = 768  # the first is the end of a text
ENDING_UNITS = 256
UNITS = FREQUENT_UNITS + ENDING_UNITS
SIZE = 24
NOISE_UNITS = 64
BATCH = 2048
RATE = 0.1
#: Words rarer than one in so many are looked up by a join; at most this many others are sent to every task.
COMMON_WORDS = 1 << 20
COUNTED_AT_ONCE = 1 << 21
#: Tokens that one task learns from, and how often the tasks' results are averaged.
SHARD_TOKENS = 1 << 21
ROUNDS = 4
#: Occurrences of a succession that stay together when successions are dealt to shards.
DEALT_TOGETHER = 8
FIXED_POINT = 2.0**32
END = np.uint64(0)


class Vocabulary(NamedTuple):
    """Counts that every task needs: common words, and totals per ending unit."""

    common: np.ndarray  # hashes, sorted
    log_counts: np.ndarray  # log10(count + 0.5) of each
    units: np.ndarray  # unit of each
    unit_norms: np.ndarray  # log10 of the smoothed number of words in each unit; 0 for single words
    unit_counts: np.ndarray
    n_words: int
    n_distinct: int

    def norm(self) -> float:
        return float(np.log10(self.n_words + 0.5 * (self.n_distinct + 1)))


def _ending_units(data: np.ndarray, words: Words) -> np.ndarray:
    """Unit of each word by its last three bytes, A-Z in lower case."""
    ending = np.zeros(len(words.hashes), np.uint64)
    for back in (1, 2, 3):
        byte = data[np.maximum(words.ends - back, words.starts)].astype(np.uint64)
        byte += np.where((byte >= 65) & (byte <= 90), 32, 0).astype(np.uint64)
        ending = ending << np.uint64(8) | byte
    return FREQUENT_UNITS + (mixed(ending) >> np.uint64(56)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, unit, n): occurrences of each word hash in the ``text`` column, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ends = [], 0, 0

        def counted() -> pa.RecordBatch:
            # The ending unit rides in the low byte, in place of hash bits that matter little.
            words, n = distinct_counts(np.concatenate(held))
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            ends += len(batch)
            for _, _, data, bounds in text_blocks(batch.column(0)):
                held.append(word_keys(data, split_words(data, bounds)))
                size += len(held[-1])
                if size > COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()
        if ends:
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([ends])], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_keys(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit keys of words whose low byte is the word's ending unit; never zero."""
    return (words.hashes | np.uint64(256)) & ~np.uint64(255) | (_ending_units(data, words) - FREQUENT_UNITS).astype(np.uint64)


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """Summarise word counts; at most ``COMMON_WORDS`` words reach the driver."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("words"), F.count(F.lit(1)).alias("kinds")).first()
    common = counts.filter(F.col("n") * COMMON_WORDS >= totals.words).toPandas()
    key, n = common.word.to_numpy(np.int64).view(np.uint64), common.n.to_numpy(np.int64)
    order = np.argsort(key)
    key, n = key[order], n[order]
    units = FREQUENT_UNITS + (key & np.uint64(255)).astype(np.int64)
    ranked = np.lexsort((key, -n))
    ranked = ranked[key[ranked] != END][: FREQUENT_UNITS - 1]
    units[ranked] = np.arange(1, len(ranked) + 1)
    units[key == END] = 0
    by_unit = counts.groupBy(F.expr("word & 255").alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).toPandas()
    unit_counts, kinds = np.zeros(UNITS), np.zeros(UNITS)
    unit_counts[FREQUENT_UNITS + by_unit.ending.to_numpy(np.int64)] = by_unit.n
    kinds[FREQUENT_UNITS + by_unit.ending.to_numpy(np.int64)] = by_unit.kinds
    single = units < FREQUENT_UNITS
    ending = FREQUENT_UNITS + (key[single] & np.uint64(255)).astype(np.int64)
    np.subtract.at(unit_counts, ending, n[single])
    np.subtract.at(kinds, ending, 1)
    norms = np.log10(unit_counts + 0.5 * (kinds + 1))
    norms[:FREQUENT_UNITS] = 0
    unit_counts[units[single]] = n[single]
    return Vocabulary(key, np.log10(n + 0.5), units, norms, unit_counts, int(totals.words), int(totals.kinds))


class Tokens(NamedTuple):
    """Tokens of a block of texts, each text followed by its end."""

    keys: np.ndarray
    units: np.ndarray
    text: np.ndarray
    known: np.ndarray  # index among the common words, -1 for others


def tokens_of(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> Tokens:
    words = split_words(data, bounds)
    keys = np.insert(word_keys(data, words), words.first[1:], END)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first) + 1)
    order = np.argsort(keys)  # sorted look-ups run through the table once
    at = np.empty(len(keys), np.int64)
    at[order] = np.searchsorted(vocabulary.common, keys[order])
    at = np.minimum(at, max(len(vocabulary.common) - 1, 0))
    found = vocabulary.common[at] == keys if len(vocabulary.common) else np.zeros(len(keys), bool)
    units = np.where(keys == END, 0, FREQUENT_UNITS + (keys & np.uint64(255)).astype(np.int64))
    units[found] = vocabulary.units[at[found]]
    return Tokens(keys, units, text, np.where(found, at, -1))


def contexts_of(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Units one and two places before each token; the end unit stands before a text's start."""
    before = []
    for back in (1, 2):
        unit = np.zeros(len(tokens.units), np.int64)
        same = tokens.text[back:] == tokens.text[:-back]
        unit[back:][same] = tokens.units[:-back][same]
        before.append(unit)
    return before[0], before[1]


def start_parameters(unit_counts: np.ndarray) -> np.ndarray:
    """Rows of a unit: vector as last unit, as last but one, as output, and its bias."""
    parameters = np.random.default_rng(0).normal(0, 0.1, (UNITS, 3 * SIZE + 1))
    parameters[:, -1] = np.log((unit_counts + 0.5) / (unit_counts + 0.5).sum())
    return parameters


def train_nce(parameters: np.ndarray, last: np.ndarray, before: np.ndarray, target: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """One pass of noise-contrastive estimation with per-coordinate rates.

    Each batch tells its true next units from units drawn from ``noise``, the
    unit frequencies, shared by the whole batch.
    """
    random = np.random.default_rng(1)
    parameters = parameters.copy()
    seen = np.full_like(parameters, 0.1)
    log_noise = np.log(noise * NOISE_UNITS)
    columns = [slice(0, SIZE), slice(SIZE, 2 * SIZE), slice(2 * SIZE, 3 * SIZE)]
    order = random.permutation(len(target))
    for start in range(0, len(order), BATCH):
        at = order[start : start + BATCH]
        u1, u2, u = last[at], before[at], target[at]
        drawn = random.choice(UNITS, NOISE_UNITS, p=noise)
        context = parameters[u1, columns[0]] + parameters[u2, columns[1]]
        outputs, negative = parameters[u, columns[2]], parameters[drawn, columns[2]]
        true = 1 / (1 + np.exp(-((context * outputs).sum(1) + parameters[u, -1] - log_noise[u]))) - 1
        false = 1 / (1 + np.exp(-(context @ negative.T + parameters[drawn, -1] - log_noise[drawn])))
        slope = np.zeros_like(parameters)
        to_context = true[:, None] * outputs + false @ negative
        # Sums per unit as products with the batch's sorted runs.
        for units, columns_of, values in ((u1, columns[0], to_context), (u2, columns[1], to_context), (u, slice(2 * SIZE, None), np.column_stack([true[:, None] * context, true]))):
            by = np.argsort(units, kind="stable")
            runs = np.flatnonzero(np.diff(units[by], prepend=-1))
            slope[units[by][runs], columns_of] += np.add.reduceat(values[by], runs)
        np.add.at(slope, (drawn, slice(2 * SIZE, None)), np.column_stack([false.T @ context, false.sum(0)]))
        slope /= len(at)
        seen += slope * slope * len(at)
        parameters -= RATE * slope * np.sqrt(len(at)) / np.sqrt(seen)
    return parameters


def count_successions(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(succession, n): how often each unit follows each pair of units in the ``text`` column.

    A succession is one number made of the last unit, the one before it and the
    unit that follows. There are at most ``UNITS`` cubed, however large the corpus.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in distinct_counts(np.concatenate(held))], ["succession", "n"])

        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column(0)):
                tokens = tokens_of(data, bounds, shared.value)
                last, before = contexts_of(tokens)
                held.append(((last * UNITS + before) * UNITS + tokens.units).astype(np.int32))
                size += len(held[-1])
                if size > COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return texts.select("text").mapInArrow(count, "succession int, n long").groupBy("succession").agg(F.sum("n").alias("n"))


def deal_successions(counts: DataFrame, shards: int) -> DataFrame:
    """(shard, succession, n): spread the occurrences of each succession over ``shards``.

    Rare ones stay in one piece. Frequent ones go to every shard in equal
    parts, so no shard is larger than others because of a text with many copies.
    """
    pieces = F.least(F.ceil(F.col("n") / DEALT_TOGETHER), F.lit(shards)).cast("int").alias("pieces")
    extra = (F.col("place") < F.col("n") % F.col("pieces")).cast("long")
    return counts.select("succession", "n", pieces).withColumn("place", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        F.pmod(F.xxhash64("succession") + F.col("place"), F.lit(shards)).alias("shard"), "succession", (F.floor(F.col("n") / F.col("pieces")) + extra).cast("int").alias("n")
    )


def train(texts: DataFrame, vocabulary: Vocabulary, shard_tokens: int = SHARD_TOKENS) -> np.ndarray:
    """Train on every token of the ``text`` column.

    The tokens are dealt to shards of about ``shard_tokens``, which are trained
    in ``ROUNDS`` rounds. The shards of a round learn at the same time, each from
    the mean of the round before. Shards depend on counts alone and means are
    summed as integers, so the result is the same however the texts are partitioned.
    """
    parameters = start_parameters(vocabulary.unit_counts)
    noise = (vocabulary.unit_counts + 0.5) / (vocabulary.unit_counts + 0.5).sum()
    names = [f"p{i}" for i in range(parameters.shape[1])]
    shards = -(-vocabulary.n_words // shard_tokens)
    rounds = min(ROUNDS, shards)
    counts = staged(count_successions(texts, vocabulary)) if shards else None

    for this_round in range(rounds):
        start = parameters

        def fit(shard: pa.Table) -> pa.Table:
            succession, n = (shard.column(c).to_numpy() for c in ("succession", "n"))
            order = np.argsort(succession)
            examples = np.repeat(succession[order], n[order])
            fitted = train_nce(start, examples // UNITS**2, examples // UNITS % UNITS, examples % UNITS, noise)
            return pa.table([pa.array(np.arange(UNITS)), *(pa.array(c) for c in np.rint(fitted.T * FIXED_POINT).astype(np.int64))], ["unit", *names])

        dealt = deal_successions(counts, shards).filter(F.col("shard") % rounds == this_round)
        fitted = dealt.groupBy("shard").applyInArrow(fit, "unit long, " + ", ".join(f"{c} long" for c in names))
        mean = fitted.groupBy("unit").agg(*[(F.sum(c) / F.count(c) / FIXED_POINT).alias(c) for c in names]).toPandas()
        parameters = mean.sort_values("unit")[names].to_numpy()
    return parameters


class Scorer:
    """Log-probabilities (base 10) of the next unit, normalised over all units."""

    def __init__(self, parameters: np.ndarray) -> None:
        last, before, output, bias = (parameters[:, i * SIZE : (i + 1) * SIZE] for i in range(4))
        self.last, self.before = last @ output.T + bias[:, 0], before @ output.T
        self.normaliser = np.log(np.exp(self.last) @ np.exp(self.before).T)

    def log10(self, last: np.ndarray, before: np.ndarray, unit: np.ndarray) -> np.ndarray:
        return (self.last[last, unit] + self.before[before, unit] - self.normaliser[last, before]) / np.log(10)


SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>"


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text; learn from the rows for which ``held_out`` is false.

    Words are what white space separates, A-Z in lower case; each text ends
    with an end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens met in training), ``train_tokens``, ``base_score`` (the
    log10 probability under smoothed word counts) and ``score`` (that of the
    model). Null texts count as empty and have one token. A null
    ``held_out`` counts as false. Word counts are exact but for collisions of
    56-bit hashes. Counts of rare words are joined on, not sent to all tasks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    training = rows.filter(~F.col("held_out"))
    counts = staged(count_words(training))
    vocabulary = fit_vocabulary(counts)
    parameters = train(training, vocabulary)
    context = docs.sparkSession.sparkContext
    shared, model = context.broadcast(vocabulary), context.broadcast(parameters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, scorer = shared.value, Scorer(model.value)
        for batch in batches:
            for first, last_row, data, bounds in text_blocks(batch.column(2)):
                n = last_row - first
                tokens = tokens_of(data, bounds, vocabulary)
                known = tokens.known >= 0
                log_count = np.zeros(len(known))
                log_count[known] = vocabulary.log_counts[tokens.known[known]]
                last, before = contexts_of(tokens)
                single = tokens.units < FREQUENT_UNITS
                model_score = scorer.log10(last, before, tokens.units) + np.where(single, 0, log_count) - vocabulary.unit_norms[tokens.units]
                n_tokens = np.bincount(tokens.text, minlength=n)
                rare = np.flatnonzero(~known)
                offsets = np.searchsorted(tokens.text[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n), batch.column(1).slice(first, n), pa.array(n_tokens),
                        pa.array(np.bincount(tokens.text, known, n).astype(np.int64)),
                        pa.array(np.bincount(tokens.text, log_count, n) - n_tokens * vocabulary.norm()),
                        pa.array(np.bincount(tokens.text, model_score, n)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens.keys[rare].view(np.int64))),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    scored = staged(rows.mapInArrow(score, SCORED).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    looked_up = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_words).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )
