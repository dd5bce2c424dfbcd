"""How lake columns relate: which can be joined, and which values are one thing spelt differently.

Both functions take the cells of :func:`lakelens.sources.lake.lake_cells` or
value frequencies made of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.operators.profile import COLUMN_KEY
from lakelens.operators.sizing import broadcast_when, is_small
from lakelens.session import cut_lineage

# Longer texts are compared by digest, so that no join carries them.
LONGEST_COMPARED = 40
# Columns are compared in groups: at least so many groups, of at most so many columns.
LEAST_GROUPS = 8
GROUP_COLUMNS = 2500
# Pairs of columns added to the counts in one go.
PAIRS_TOGETHER = 1 << 20


def compared_text(value: Column) -> Column:
    """A short stand-in for a text: equal for equal texts only."""
    return F.when(F.length(value) <= LONGEST_COMPARED, value).otherwise(F.sha2(value, 256))


def compared_bytes(value: Column) -> Column:
    """At most 32 bytes that stand for a text: equal for equal texts only."""
    return F.when(F.octet_length(value) < 32, value.cast("binary")).otherwise(F.unhex(F.sha2(value, 256)))


def _count_shared(sizes: Broadcast, width: int, min_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts, per pair of column groups, the values that two columns share.

    Rows of ``(group, other_group, columns, n)`` arrive sorted by groups. ``n``
    values are held by exactly the listed columns of the two groups. Only one
    table of counts, ``width`` columns square, is held at a time.
    """
    def add(counts: np.ndarray, groups: tuple[int, int], rows: pa.RecordBatch) -> None:
        lists = rows.column("columns")
        column, n = lists.flatten().to_numpy(), rows.column("n").to_numpy()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        left, right = (column // width == g for g in groups)
        row, column, other, stop = row[left], column[left] % width, column[right] % width, np.cumsum(
            np.bincount(row[right], minlength=len(lists)))
        partners = np.diff(stop, prepend=0)[row]
        first, before = stop[row] - partners, np.cumsum(partners)
        # Values that most columns hold make many pairs, which are added a part at a time.
        cuts = np.searchsorted(before, np.arange(0, before[-1] + PAIRS_TOGETHER, PAIRS_TOGETHER), side="right")
        for a, b in zip(cuts, np.append(cuts[1:], len(row))):
            size = partners[a:b]
            at = np.arange(size.sum()) + np.repeat(first[a:b] - (np.cumsum(size) - size), size)
            np.add.at(counts, np.repeat(column[a:b], size) * width + other[at], np.repeat(n[row[a:b]], size))

    def found(counts: np.ndarray, groups: tuple[int, int]) -> Iterator[pa.RecordBatch]:
        pair = np.flatnonzero(counts)
        shared, one, two = counts[pair], pair // width + groups[0] * width, pair % width + groups[1] * width
        for column, other in [(one, two), (two, one)][:1 + (groups[0] != groups[1])]:
            held = sizes.value[column]
            enough = shared / held >= min_share
            yield pa.RecordBatch.from_arrays([pa.array(x[enough]) for x in (column, other, held, shared)],
                                             names=["number", "other_number", "n_values", "n_shared"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last = np.zeros(width * width, np.int64), None
        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in ("group", "other_group")], 1)
            starts = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]).any(1)))
            for start, stop in zip(starts, np.append(starts[1:], len(groups))):
                here = tuple(groups[start].tolist())
                if last not in (None, here):
                    yield from found(counts, last)
                    counts[:] = 0
                add(counts, here, batch.slice(start, stop - start))
                last = here
        if last:
            yield from found(counts, last)

    return run


def joinable_columns(cells: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Pairs of columns of different datasets where the second holds nearly all values of the first.

    Returns both columns with ``n_values`` (distinct values of the first),
    ``n_shared`` (those the other column holds too) and ``share``, for shares
    of at least ``min_share``.

    Each value is looked up once: it gives the list of columns that hold it,
    and equal lists are counted together. The lists are dealt to pairs of
    column groups, where shared values are counted in place, so no row is made
    per value and pair of columns. Only the number of values of each column
    passes through the driver.
    """
    cells = cells.where(F.col("value").isNotNull())
    everything = Window.orderBy(*COLUMN_KEY)  # one row per column of the lake
    columns = cut_lineage(cells.select(*COLUMN_KEY).distinct().withColumn("number", F.row_number().over(everything) - 1))
    small = is_small(columns)
    holders = (cells.join(broadcast_when(columns, small), COLUMN_KEY)
               .groupBy(compared_bytes(F.col("value")).alias("value"))
               .agg(F.array_sort(F.collect_set("number")).alias("columns"))
               .groupBy("columns").agg(F.count(F.lit(1)).alias("n")))
    holders = cut_lineage(holders)
    sizes = (holders.select(F.explode("columns").alias("number"), "n").groupBy("number").agg(F.sum("n").alias("n"))
             .orderBy("number").select("n").toArrow().column("n").to_numpy())

    width = max(1, min(GROUP_COLUMNS, -(-len(sizes) // LEAST_GROUPS)))
    groups = F.array_distinct(F.transform("columns", lambda c: F.floor(c / width).cast("int")))
    dealt = (holders.where(F.size("columns") > 1).withColumn("groups", groups)
             .withColumn("group", F.explode("groups")).withColumn("other_group", F.explode("groups"))
             .where(F.col("group") <= F.col("other_group"))
             .select("group", "other_group", F.filter("columns", lambda c: F.floor(c / width).isin(
                 F.col("group"), F.col("other_group"))).alias("columns"), "n"))
    count = _count_shared(cells.sparkSession.sparkContext.broadcast(sizes), width, min_share)
    pairs = (dealt.repartition("group", "other_group").sortWithinPartitions("group", "other_group")
             .mapInArrow(count, "number long, other_number long, n_values long, n_shared long"))
    others = columns.toDF("other_dataset_id", "other_column_pos", "other_number")
    return (pairs.join(broadcast_when(columns, small), "number").join(broadcast_when(others, small), "other_number")
            .where(F.col("dataset_id") != F.col("other_dataset_id"))
            .select(*COLUMN_KEY, "other_dataset_id", "other_column_pos", "n_values", "n_shared",
                    (F.col("n_shared") / F.col("n_values")).alias("share")))


def words_of(value: Column) -> Column:
    """The words of a text, sorted: runs of Unicode letters and decimal digits, lowercased."""
    words = F.regexp_extract_all(value, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_sort(F.transform(words, F.lower))


def value_variants(frequencies: DataFrame) -> DataFrame:
    """Values of a column that hold the same words, with the most common of them as ``preferred``.

    ``frequencies`` has ``(dataset_id, column_pos, value, n)``, one row per
    distinct value of a column. Order, case and punctuation don't tell variants
    apart; how often a word occurs does. Ties go to the least value in
    code-point order. Values without a variant, or without a word, are left out.
    """
    words = words_of(F.col("value"))
    spelt = (frequencies.where(F.col("value").isNotNull()).withColumn("words", words)
             .where(F.size("words") > 0)
             .withColumn("words", compared_text(F.array_join("words", " "))))
    variants = Window.partitionBy(*COLUMN_KEY, "words")
    best = F.min(F.struct(-F.col("n"), F.col("value").alias("value"))).over(variants)
    return (spelt.withColumn("variants", F.count(F.lit(1)).over(variants)).withColumn("preferred", best["value"])
            .where(F.col("variants") > 1).select(*COLUMN_KEY, "value", "n", "preferred"))
