"""Operators that prepare text for training language models.

Deduplication (exact and near), license and quality and toxicity scoring,
source mixing, tokenizing, language-model scoring and vector search. Each
module takes DataFrames and returns DataFrames; ``jobs`` applies them to a
folder of input tables.
"""
