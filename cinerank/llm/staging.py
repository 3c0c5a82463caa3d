"""Intermediate tables in the cluster's shared work folder.

A written table cuts the lineage, survives lost executors and gives later
joins real sizes to plan with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cinerank.session import checkpoint_root


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = f"{checkpoint_root(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
