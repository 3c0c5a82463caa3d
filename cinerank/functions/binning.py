"""Equal-width and log-spaced bins.

Edges are fitted state of bounded size (a handful of numbers), computed on the
driver from one aggregate row. Assigning a bin is then a chain of comparisons
against literal edges, evaluated inside generated code with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_edges(lo: float, hi: float, bins: int) -> list[float]:
    """``lo + k·w`` with ``w = (hi − lo)/bins`` for k = 0..bins; the outer edges are exact."""
    w = (hi - lo) / bins
    edges = [lo + k * w for k in range(bins + 1)]
    edges[0], edges[-1] = lo, hi
    return edges


def log_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Log-spaced edges from ``max(1, lo)`` to ``hi``; the outer edges are pinned to lo and hi."""
    a = math.log10(max(1.0, lo))
    b = math.log10(hi)
    w = (b - a) / bins
    edges = [10 ** (a + k * w) for k in range(bins + 1)]
    edges[0], edges[-1] = lo, hi
    return edges


def left_closed_bin(v: Column, edges: list[float], last_closed: bool = True) -> Column:
    """Bin k holds ``e_k ≤ v < e_{k+1}``; the last bin also holds the top edge.

    With ``last_closed=False`` the top edge itself gets null. Values outside
    the edges get null.
    """
    n = len(edges) - 1
    k = F.lit(0)
    for e in edges[1:-1]:
        k = k + F.when(v >= F.lit(e), 1).otherwise(0)
    top = F.lit(edges[-1])
    inside = (v >= F.lit(edges[0])) & ((v <= top) if last_closed else (v < top))
    if n == 0:
        return F.when(v == F.lit(edges[0]), F.lit(0))
    return F.when(inside, k.cast("int"))


def right_closed_bin(v: Column, edges: list[float]) -> Column:
    """Bin k holds ``e_k < v ≤ e_{k+1}``; bin 0 also holds the bottom edge."""
    k = F.lit(0)
    for e in edges[1:-1]:
        k = k + F.when(v > F.lit(e), 1).otherwise(0)
    inside = (v >= F.lit(edges[0])) & (v <= F.lit(edges[-1]))
    return F.when(inside, k.cast("int"))


def edge_label(lo: float, hi: float) -> str:
    """``int(lo)-int(hi)`` with edges truncated toward zero."""
    return f"{int(lo)}-{int(hi)}"


def bin_labels(edges: list[float]) -> list[str]:
    return [edge_label(edges[k], edges[k + 1]) for k in range(len(edges) - 1)]


def label_of(bin_col: Column, labels: list[str]) -> Column:
    """Label text of a bin index, from a literal array of labels."""
    arr = F.array(*[F.lit(x) for x in labels])
    return F.when(bin_col.isNotNull(), F.get(arr, bin_col))
