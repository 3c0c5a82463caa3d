"""Connected components by alternating large-star and small-star steps.

Each step links nodes to the smallest node they know of; after a few rounds
every node points straight at the smallest node of its component. A node with
very many neighbours costs one pre-aggregated minimum and a join that adaptive
execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.staging import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest value known around each node as ``least``."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select("other", "node"))
    large = _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).filter("node != other")
    down = large.distinct()
    small = _to_smallest(down).select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return small.filter("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` but the roots; root is the component's smallest node.

    ``links`` has two columns of the same orderable type; direction, repeats
    and order of its rows do not matter. An empty table gives an empty result.
    """
    a, b = links.columns
    links = staged(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node != other").distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.withColumnRenamed("other", "root")
        seen = state
        links = staged(_round(links))
