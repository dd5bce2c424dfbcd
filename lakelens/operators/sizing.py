"""Broadcast only what is proven small.

A dictionary or catalog side is broadcast after a cheap aggregate shows that
its rows and bytes are under a bound; otherwise it is left to a shuffle join
(with adaptive execution splitting skewed partitions). A frame derived from
a measured dictionary (its grams, its pieces) is bounded by a known multiple
of the dictionary's bytes, so it is judged from that measurement instead of
being measured again. Nothing is remembered between calls, as files may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def measure(df: DataFrame, width: Column | None = None) -> tuple[int, int]:
    """Rows and approximate bytes of ``df``; ``width`` gives one row's size."""
    width = width if width is not None else F.lit(64)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(width), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def is_small(df: DataFrame, width: Column | None = None, growth: int = 1,
             max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df``, and anything ``growth`` times its size, fits the bounds."""
    rows, size = measure(df, width)
    return rows * growth <= max_rows and size * growth <= max_bytes


def is_small_counts(rows: int, size: int, max_rows: int = MAX_BROADCAST_ROWS,
                    max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when measured rows and bytes are under the bounds."""
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, width: Column | None = None,
                       max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is under the bounds, else ``df``."""
    return F.broadcast(df) if is_small(df, width, 1, max_rows, max_bytes) else df


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when a bound on it was already proven."""
    return F.broadcast(df) if small else df
