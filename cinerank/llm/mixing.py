"""Mixing sources to target weights by iterative proportional fitting.

Token totals per source, language and topic are raked: each margin in turn is
scaled to its targets until all fit. A document's chance to be sampled then
follows from how far its group has to grow or shrink.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.staging import staged
from cinerank.llm.words import split_words, text_blocks

MARGINS = ("source", "lang", "topic")
TOPICS = 8
TOPIC_FEATURES = 32
TOPIC_ROUNDS = 6
#: Default targets are shares of tokens raised to this power: small groups gain, large ones shrink.
FLATTENING = 0.7
#: Share of all tokens that the sample should hold.
KEPT_SHARE = 0.5
#: Largest error of any value of a margin, as a share of the value's own target, at which raking stops.
TOLERANCE = 0.01
MAX_SWEEPS = 200
CELLS_PER_TASK = 200_000
#: Scales tried to meet the kept share, as powers of two.
SCALES = np.exp2(np.arange(-12, 12.01, 0.25))


def word_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words, and share of words per hash bucket as a unit vector, for each text."""
    count, profiles = np.zeros(len(texts), np.int64), np.zeros((len(texts), TOPIC_FEATURES))
    for first, last, data, bounds in text_blocks(texts):
        words = split_words(data, bounds)
        count[first:last] = np.diff(words.first)
        bucket = words.text_of_word() * TOPIC_FEATURES + (words.hashes >> np.uint64(59)).astype(np.int64)
        profiles[first:last] = np.bincount(bucket, minlength=(last - first) * TOPIC_FEATURES).reshape(-1, TOPIC_FEATURES)
    return count, profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)


def fit_topics(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Centres of ``TOPICS`` clusters of word profiles, fitted on all documents."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, profiles = word_profiles(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(list(profiles), pa.list_(pa.float64()))], ["profile"])

    profiles = staged(docs.select(F.col(text_col).alias("text")).mapInArrow(profile, "profile array<double>"))
    # Different profiles to start from, whatever repeats: the first by hash in each of as many hash classes.
    pick = F.xxhash64("profile")
    start = profiles.groupBy(F.pmod(pick, F.lit(TOPICS)).alias("class")).agg(F.min_by("profile", pick).alias("profile")).orderBy("class").collect()
    centres = np.array([row.profile for row in start]).reshape(-1, TOPIC_FEATURES)
    if not len(centres):
        return np.zeros((1, TOPIC_FEATURES))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), TOPIC_FEATURES + 1))
        for batch in batches:
            points = batch.column(0).flatten().to_numpy().reshape(-1, TOPIC_FEATURES)
            np.add.at(sums, nearest_centre(points, centres), np.column_stack([points, np.ones(len(points))]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    for _ in range(TOPIC_ROUNDS):
        totals = profiles.mapInArrow(assign, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas()
        sums = totals.total.to_numpy().reshape(len(centres), -1)
        centres = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1), centres)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def describer(docs: DataFrame, centres: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to the nearest topic and the number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("topic int, words long")
    def describe(texts: pd.Series) -> pd.DataFrame:
        count, profiles = word_profiles(pa.array(texts, pa.large_string(), from_pandas=True))
        return pd.DataFrame({"topic": nearest_centre(profiles, shared.value).astype(np.int32), "words": count})

    return describe


def flattened_targets(cells: DataFrame, margin: str, kept_share: float | None = None) -> DataFrame:
    """(value, target): shares of tokens per value of a margin, flattened and scaled to sum to one.

    For a sample of ``kept_share`` of all tokens no value is asked for more
    than it has; the others share what is left.
    """
    totals = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("tokens"))
    totals = totals.withColumn("flat", F.pow("tokens", F.lit(FLATTENING)))
    sums = totals.agg(F.sum("flat").alias("flat"), F.sum("tokens").alias("tokens")).first()
    flat, most = F.col("flat") / (sums.flat or 1.0), F.lit(float("inf"))
    if kept_share is not None:
        most = F.col("tokens") / float((sums.tokens or 1) * kept_share)
    reached = totals.agg(*[F.sum(F.least(most, flat * float(scale))) for scale in SCALES]).first()
    scale = float(np.interp(1.0, np.array([r or 0 for r in reached], float), SCALES))
    return staged(totals.select("value", F.least(most, flat * scale).alias("target")))


def _largest_error(weighted: DataFrame, margins: list[str]) -> float:
    """Largest error of any value of a margin, as a share of the value's own target."""
    errors = [weighted.groupBy(m).agg(F.abs(F.sum("weight") / F.nullif(F.first(f"{m}_target"), F.lit(0.0)) - 1).alias("off")).select("off") for m in margins]
    return reduce(DataFrame.union, errors).agg(F.max("off")).first()[0] or 0.0


def _raked_in_one_task(weighted: DataFrame, margins: list[str]) -> DataFrame:
    """All sweeps over a table of cells that fits in one task."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        cells = pa.Table.from_batches(held).combine_chunks()
        weight, most, groups = cells["weight"].to_numpy(), cells["most"].to_numpy(), []
        for margin in margins:
            group = cells[margin].chunk(0).dictionary_encode("encode").indices.to_numpy()
            target = np.zeros(group.max() + 1)
            target[group] = cells[f"{margin}_target"].to_numpy()
            groups.append((group, target))
        for _ in range(MAX_SWEEPS):
            for group, target in groups:
                now = np.bincount(group, weight)
                weight = np.minimum(weight * np.divide(target, now, out=np.zeros_like(now), where=now > 0)[group], most)
            if all((np.abs(np.bincount(group, weight) - target) <= TOLERANCE * target).all() for group, target in groups):
                break
        yield from cells.set_column(cells.schema.get_field_index("weight"), "weight", pa.array(weight)).to_batches()

    return weighted.coalesce(1).mapInArrow(sweep, weighted.schema)


def rake(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float | None = None) -> DataFrame:
    """Add ``weight``, the share of tokens each cell should have, to a table of cells.

    ``cells`` has one row per combination of the margins with its ``tokens``;
    ``targets`` maps each margin to a table (value, target). Starts from the
    shares the cells have and stops when no value's share is off its target by
    more than ``TOLERANCE`` of that target, or after ``MAX_SWEEPS``; an error
    that is left then, as when no weights meet all targets, is logged, and
    ``missed_targets`` lists where. For a sample of ``kept_share`` of all tokens
    no cell gets more weight than it has tokens for; a cell that reaches this
    bound stays there and the others are raked on. Values without a target get weight zero; targets without cells are passed over.
    Null is a value of its own.
    """
    everything = cells.agg(F.sum("tokens")).first()[0] or 1
    weighted = cells.withColumn("weight", F.coalesce(F.col("tokens") / everything, F.lit(0.0)))
    weighted = weighted.withColumn("most", F.lit(float("inf")) if kept_share is None else F.col("weight") / kept_share)
    for margin, wanted in targets.items():
        wanted = wanted.select(F.col("value"), F.col("target").alias(f"{margin}_target"))
        weighted = weighted.join(wanted, F.col(margin).eqNullSafe(F.col("value")), "left").drop("value").fillna(0.0, [f"{margin}_target"])
    weighted, margins = staged(weighted), list(targets)
    if weighted.count() <= CELLS_PER_TASK:
        weighted = staged(_raked_in_one_task(weighted, margins))
        off = _largest_error(weighted, margins)
    else:
        for _ in range(MAX_SWEEPS):
            for margin in margins:
                factors = weighted.groupBy(F.col(margin).alias("value")).agg((F.first(f"{margin}_target") / F.nullif(F.sum("weight"), F.lit(0.0))).alias("factor"))
                weighted = weighted.join(factors, F.col(margin).eqNullSafe(F.col("value"))).withColumn("weight", F.least("most", F.coalesce(F.col("weight") * F.col("factor"), F.lit(0.0)))).drop("value", "factor")
            weighted = staged(weighted)
            off = _largest_error(weighted, margins)
            if off <= TOLERANCE:
                break
    if off > TOLERANCE:
        logging.getLogger(__name__).warning("Not all targets were met in %d sweeps: the largest error is %.2g of a target", MAX_SWEEPS, off)
    return weighted.drop("most", *[f"{margin}_target" for margin in margins])


def missed_targets(raked: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``margin, value, target, share`` of every value whose share is off its target by more than ``TOLERANCE`` of it."""
    found = []
    for margin, wanted in targets.items():
        shares = raked.groupBy(F.col(margin).alias("own")).agg(F.sum("weight").alias("share"))
        both = wanted.join(shares, wanted["value"].eqNullSafe(shares["own"]), "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
        off = both.filter(F.abs(F.col("share") - F.col("target")) > (TOLERANCE + 1e-9) * F.col("target"))
        found.append(off.select(F.lit(margin).alias("margin"), F.col("value").cast("string").alias("value"), "target", "share"))
    return reduce(DataFrame.union, found)


def sampling_rates(weighted: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Add ``rate``, the chance of each document of a cell, so that about ``kept_share`` of all tokens stay.

    Rates keep the cells' proportions, except that no document is taken more
    than once: cells that would need more than they have are taken whole.
    """
    growth = F.coalesce(F.col("weight") / F.nullif(F.col("tokens"), F.lit(0)), F.lit(0.0))
    everything = weighted.agg(F.sum("tokens")).first()[0] or 1
    kept = weighted.agg(*[F.sum(F.col("tokens") * F.least(F.lit(1.0), growth * float(scale) * everything)) for scale in SCALES]).first()
    scale = float(np.interp(kept_share, np.array([k or 0 for k in kept], float) / everything, SCALES))
    return weighted.withColumn("rate", F.least(F.lit(1.0), growth * scale * everything))


def _rated(docs: DataFrame, id_col: str, text_col: str, kept_share: float) -> DataFrame:
    """(row, topic, words, rate, sampled) with each document's columns in ``row``."""
    describe = describer(docs, fit_topics(docs, text_col))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    described = rows.withColumn("seen", describe(F.col(f"row.{text_col}")))
    keys = {"source": F.col("row.source"), "lang": F.col("row.lang"), "topic": F.col("seen.topic")}
    cells = staged(described.groupBy(*[v.alias(k) for k, v in keys.items()]).agg(F.sum("seen.words").alias("tokens")))
    cells = staged(cells.repartition(1 + cells.count() // CELLS_PER_TASK))
    rates = staged(sampling_rates(rake(cells, {m: flattened_targets(cells, m, kept_share) for m in MARGINS}, kept_share), kept_share))
    matches = [v.eqNullSafe(rates[k]) for k, v in keys.items()]
    chance = F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.col(f"row.{text_col}")), F.lit(1 << 30)) / float(1 << 30)
    return described.join(rates, matches).select("row", "seen.topic", "seen.words", "rate", (chance < F.col("rate")).alias("sampled"))


def plan_mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kept_share: float = KEPT_SHARE) -> DataFrame:
    """Every document with its sampling rate and whether it is in the sample.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``n_words``, ``rate``
    and ``sampled``. ``docs`` needs ``source`` and ``lang`` columns; null in
    them is a value of its own. Texts without words have rate zero when their
    whole group has none. Sampling follows a hash of id and text, so repeated
    rows stay or go together and a rerun picks the same rows.
    """
    return _rated(docs, id_col, text_col, kept_share).select(
        F.col(f"row.{id_col}").alias("doc_id"), "row.source", "row.lang", "topic", F.col("words").alias("n_words"), "rate", "sampled"
    )


def sample_mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kept_share: float = KEPT_SHARE) -> DataFrame:
    """The sampled rows of ``docs``, all columns kept."""
    return _rated(docs, id_col, text_col, kept_share).filter("sampled").select("row.*")
