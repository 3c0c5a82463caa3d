"""Text-preparation jobs over a folder of input tables.

Each takes (spark, folder) and returns one row per document, or per query and
match for the vector search. The tokenizer files come from the folder named by
the environment variable ``TOKENIZER_DIR`` unless a caller passes another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import bpe, exact_dedup, language_model, licenses, mixing, odd_sketches, quality, ranked_search, simhash, toxicity, unigram, vector_search
from cinerank.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that is kept for its text."""
    return exact_dedup.duplicate_groups(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    return vector_search.search_top(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, top=20)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and tags in every document."""
    return licenses.scan_licenses(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rate of every document under flattened source, language and topic shares."""
    return mixing.plan_mixture(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt without hand labels."""
    return quality.score_quality(documents(spark, folder))


def unigram_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document under the unigram vocabulary, for sizing a corpus."""
    return unigram.count_tokens(documents(spark, folder), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the terms of each benchmark item."""
    return ranked_search.rank_documents(documents(spark, folder), read_table(spark, folder, "benchmark"), top=20)


def shared_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share most of its word shingles."""
    return odd_sketches.near_duplicates(documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their decoding."""
    encoded = bpe.encode_texts(documents(spark, folder), _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a hash of the id, is held out of training."""
    docs, held_out = documents(spark, folder), toxicity.in_fold(F.col("doc_id"), 0)
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of training."""
    return language_model.score_texts(documents(spark, folder), toxicity.in_fold(F.col("doc_id"), 1))
