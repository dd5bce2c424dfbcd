"""Bounded-error sketches for lakes too large for exact per-value counts.

- ``approx_distinct``: HyperLogLog++ per column (``approx_count_distinct``);
  each task keeps a fixed-size register array per column, so the shuffle is
  a few kilobytes per column and task.
- ``heavy_values``: mergeable Misra-Gries summaries. Each task counts its own
  cells and keeps at most ``k`` counters per column (subtracting the
  ``(k+1)``-th largest count). When it holds many counters, it sends their
  summary and starts another. The summaries are summed per value. A value's
  estimate is never above its count and at most
  ``N / (k + 1)`` below it, where ``N`` is the column's non-null cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["dataset_id", "column_pos"]

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Counters kept per column by the heavy-value summaries (error <= N / (k + 1)).
HEAVY_COUNTERS = 2000
# Counters a task gathers before it sends their summary.
HELD_COUNTERS = 300_000
# Reported values: estimate at least this share of the column's cells.
HEAVY_SHARE = 0.0075


def approx_distinct(columns: DataFrame, cells: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null raw values per header column (0 for none)."""
    est = cells.groupBy(*KEY).agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    return (columns.select(*KEY).join(est, KEY, "left")
            .select(*KEY, F.coalesce("approx_distinct", F.lit(0)).cast("bigint")
                    .alias("approx_distinct")))


def _reduce(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Misra-Gries reduction per column: subtract the (k+1)-th largest count."""
    out = []
    for _, grp in counts.groupby(KEY, sort=False):
        if len(grp) > k:
            cut = grp["c"].nlargest(k + 1).iloc[-1]
            grp = grp.assign(c=grp["c"] - cut)
            grp = grp[grp["c"] > 0]
        out.append(grp)
    if not out:
        return counts.iloc[0:0]
    return pd.concat(out, ignore_index=True)


def _local_summaries(k: int, held: int):
    def summary(parts: list[pd.DataFrame]) -> pd.DataFrame:
        local = (pd.concat(parts, ignore_index=True)
                 .groupby(KEY + ["value"], sort=False)["c"].sum().reset_index())
        return _reduce(local, k).astype({"c": "int64", "column_pos": "int32"})

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for pdf in batches:
            pdf = pdf.dropna(subset=["value"])
            if len(pdf):
                parts.append(pdf.groupby(KEY + ["value"], sort=False).size()
                             .rename("c").reset_index())
            if sum(map(len, parts)) >= held:
                yield summary(parts)
                parts = []
        if parts:
            yield summary(parts)
    return summarise


def heavy_values(cells: DataFrame, k: int = HEAVY_COUNTERS,
                 share: float = HEAVY_SHARE) -> DataFrame:
    """Values holding at least ``share`` of a column's cells, with estimated counts.

    A summary keeps at most ``k`` values per column, and a task holds the
    counters of one summary at a time, however many cells it reads.
    """
    summaries = cells.select(*KEY, "value").mapInPandas(
        _local_summaries(k, HELD_COUNTERS), "dataset_id string, column_pos int, value string, c long")
    # Each summary's counters undercount a value by at most that summary's cut, and
    # the cuts sum to at most N / (k + 1); the summed counters are therefore
    # already within the bound, and no per-column gathering is needed.
    est = summaries.groupBy(*KEY, "value").agg(F.sum("c").alias("est_n"))
    totals = cells.where(F.col("value").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_cells"))
    return (est.join(totals, KEY)
            .where(F.col("est_n") >= F.lit(share) * F.col("n_cells"))
            .select(*KEY, "value", F.col("est_n").cast("bigint").alias("est_n")))
