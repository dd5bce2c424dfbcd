"""Column profiling operators.

Everything is computed from the value-frequency relation
``freq(dataset_id, column_pos, value, n)``: the cells of a column grouped by
raw value, with a row for the null value too. Building it is the one large
shuffle of a profile; it is a partial-then-final aggregate keyed by
``(dataset_id, column_pos, value)``, so a hot column or a hot value costs one
row per map task. Typing and all statistics then work on distinct values,
and each per-column result is a small aggregate of that relation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.functions.types import with_cell_types

COLUMN_KEY = ["dataset_id", "column_pos"]


def value_frequencies(cells: DataFrame, keep_null: bool = True) -> DataFrame:
    """``(dataset_id, column_pos, value, n)``: occurrences of each raw value.

    With ``keep_null`` the null cells of a column form one row with a null
    value, which lets completeness be read from the same relation.
    """
    freq = cells.groupBy("dataset_id", "column_pos", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return freq if keep_null else freq.where(F.col("value").isNotNull())


def column_completeness(columns: DataFrame, freq: DataFrame) -> DataFrame:
    """Empty (null) and non-empty cells for every header column.

    ``columns`` lists ``(dataset_id, column_pos, column_name)``; columns with
    no lines get zero counts.
    """
    counts = freq.groupBy(*COLUMN_KEY).agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_non_empty"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_empty"))
    return (columns.join(counts, COLUMN_KEY, "left")
            .select(*COLUMN_KEY, "column_name",
                    F.coalesce("n_non_empty", F.lit(0)).cast("bigint").alias("n_non_empty"),
                    F.coalesce("n_empty", F.lit(0)).cast("bigint").alias("n_empty")))


def typed_frequencies(freq: DataFrame) -> DataFrame:
    """Non-null frequency rows with their cell type and parsed values."""
    return with_cell_types(freq.where(F.col("value").isNotNull()), "value")


def type_histogram(typed: DataFrame) -> DataFrame:
    """Cells of each data type in every column."""
    return (typed.groupBy(*COLUMN_KEY, "data_type")
            .agg(F.sum("n").cast("bigint").alias("n_cells")))


def _weighted_moments(typed: DataFrame, data_type: str, x: Column,
                      min_max: Column) -> DataFrame:
    """Count, min, max, mean and sample deviation of ``x`` weighted by ``n``.

    Two passes over the distinct values: the mean first, then the sum of
    squared deviations from it, which keeps precision on large values. The
    per-column means are one row per column; adaptive execution broadcasts
    them when small and splits skewed partitions otherwise.
    """
    rows = typed.where(F.col("data_type") == data_type).select(
        *COLUMN_KEY, "n", x.alias("x"), min_max.alias("mm"))
    first = rows.groupBy(*COLUMN_KEY).agg(
        F.sum("n").cast("bigint").alias("count"),
        F.min("mm").alias("min_val"), F.max("mm").alias("max_val"),
        (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"))
    spread = (rows.join(first.select(*COLUMN_KEY, "mean"), COLUMN_KEY)
              .groupBy(*COLUMN_KEY)
              .agg(F.sum(F.col("n") * F.pow(F.col("x") - F.col("mean"), 2)).alias("ss")))
    return (first.join(spread, COLUMN_KEY)
            .select(*COLUMN_KEY, "count", "min_val", "max_val", "mean",
                    F.sqrt(F.try_divide(F.col("ss"), F.col("count") - 1)).alias("std_dev")))


def integer_stats(typed: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of Integer cells."""
    return _weighted_moments(typed, "Integer", F.col("int_value").cast("double"),
                             F.col("int_value"))


def real_stats(typed: DataFrame) -> DataFrame:
    """The same five measures for Real cells (Integer cells are left out)."""
    return _weighted_moments(typed, "Real", F.col("real_value"), F.col("real_value"))


def text_stats(typed: DataFrame) -> DataFrame:
    """Count and mean length (in code points) of Text cells, over occurrences."""
    return (typed.where(F.col("data_type") == "Text")
            .groupBy(*COLUMN_KEY)
            .agg(F.sum("n").cast("bigint").alias("count"),
                 (F.sum(F.length("value") * F.col("n")) / F.sum("n")).alias("average_length")))


def date_range(typed: DataFrame) -> DataFrame:
    """Count and least/greatest Date/Time cell, as raw strings and as dates."""
    return (typed.where(F.col("data_type") == "Date/Time")
            .groupBy(*COLUMN_KEY)
            .agg(F.sum("n").cast("bigint").alias("count"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.min("date_value").alias("min_date"), F.max("date_value").alias("max_date")))


def distinct_counts(columns: DataFrame, typed: DataFrame) -> DataFrame:
    """Distinct ``(data_type, canonical)`` pairs per column.

    Numbers compare by parsed value (``007`` is ``7``; ``1`` and ``1.0`` stay
    apart as they have different types), dates and text by raw string. Two
    aggregation levels, so no column's values gather in one task.
    """
    canonical = (F.when(F.col("data_type") == "Integer", F.col("int_value").cast("string"))
                 .when(F.col("data_type") == "Real",
                       (F.col("real_value") + F.lit(0.0)).cast("string"))
                 .otherwise(F.col("value")))
    per_key = (typed.where(F.col("value").isNotNull())
               .select(*COLUMN_KEY, "data_type", canonical.alias("canonical"))
               .distinct())
    counts = per_key.groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("n_distinct"))
    return (columns.select(*COLUMN_KEY).join(counts, COLUMN_KEY, "left")
            .select(*COLUMN_KEY, F.coalesce("n_distinct", F.lit(0)).cast("bigint")
                    .alias("n_distinct")))


def top_k(df: DataFrame, order: list[Column], k: int, partition: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per partition by ``order`` (ties must be broken by it).

    A ``row_number`` filter lets Spark insert a partial per-task limit before
    the shuffle, so a column with millions of values sends at most ``k`` rows
    from each task.
    """
    w = Window.partitionBy(*(partition or COLUMN_KEY)).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def frequent_values(freq: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null raw values per column; ties by value."""
    ranked = top_k(freq.where(F.col("value").isNotNull()),
                   [F.col("n").desc(), F.col("value").asc()], k)
    return ranked.select(*COLUMN_KEY, "rank", "value", F.col("n").cast("bigint").alias("n"))


def longest_values(typed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest distinct Text values per column; ties by value."""
    ranked = top_k(typed.where(F.col("data_type") == "Text"),
                   [F.length("value").desc(), F.col("value").asc()], k)
    return ranked.select(*COLUMN_KEY, "rank", "value")


def shortest_values(typed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` shortest distinct Text values per column; ties by value."""
    ranked = top_k(typed.where(F.col("data_type") == "Text"),
                   [F.length("value").asc(), F.col("value").asc()], k)
    return ranked.select(*COLUMN_KEY, "rank", "value")


def key_candidates(columns: DataFrame, row_counts: DataFrame,
                   n_distinct: DataFrame) -> DataFrame:
    """Columns tied at the least gap between rows and distinct values.

    ``row_counts`` holds ``(dataset_id, n_rows)``; the window is keyed by
    dataset and holds one row per column, so it stays small.
    """
    gaps = (columns.join(n_distinct, COLUMN_KEY)
            .join(row_counts.select("dataset_id", "n_rows"), "dataset_id")
            .select(*COLUMN_KEY, "column_name",
                    (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("gap")))
    w = Window.partitionBy("dataset_id")
    return (gaps.withColumn("least", F.min("gap").over(w))
            .where(F.col("gap") == F.col("least"))
            .select(*COLUMN_KEY, "column_name", "gap",
                    (F.col("gap") == 0).alias("is_unique")))


def _ranked_list(ranked: DataFrame, name: str) -> DataFrame:
    """Collapse ``(key, rank, value)`` into an array in rank order (at most k items)."""
    return (ranked.groupBy(*COLUMN_KEY)
            .agg(F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("_l"))
            .select(*COLUMN_KEY, F.col("_l.value").alias(name)))


PROFILE_COLUMNS = [
    "dataset_id", "column_pos", "column_name", "n_non_empty", "n_empty", "n_distinct",
    "frequent_values", "int_count", "int_min", "int_max", "int_mean", "int_std_dev",
    "real_count", "real_min", "real_max", "real_mean", "real_std_dev", "text_count",
    "text_average_length", "longest_values", "shortest_values", "date_count",
    "date_min_value", "date_max_value", "date_min", "date_max", "is_key_candidate"]


TYPED_COLUMNS = COLUMN_KEY + ["value", "n", "data_type", "date_value", "int_value",
                              "real_value"]


def column_summary(typed: DataFrame) -> DataFrame:
    """Completeness and the per-type statistics of every column, in two aggregates.

    ``typed`` holds the typed value frequencies with null rows. One
    aggregate keyed by column computes completeness and, with conditional
    sums, the count, range and mean of every type and the mean text length;
    a second pass, joined to the means, sums the squared deviations of
    Integer and Real cells together. Columns without a cell of a type get
    nulls for it.
    """
    t, n = F.col("data_type"), F.col("n")
    x_int = F.col("int_value").cast("double")
    x_real = F.col("real_value")

    def of(kind: str, col: Column) -> Column:
        return F.when(t == kind, col)

    def count(kind: str) -> Column:
        return F.sum(of(kind, n))

    first = typed.groupBy(*COLUMN_KEY).agg(
        F.sum(F.when(F.col("value").isNotNull(), n).otherwise(0)).alias("n_non_empty"),
        F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("n_empty"),
        count("Integer").cast("bigint").alias("int_count"),
        F.min(of("Integer", F.col("int_value"))).alias("int_min"),
        F.max(of("Integer", F.col("int_value"))).alias("int_max"),
        (F.sum(of("Integer", x_int * n)) / count("Integer")).alias("int_mean"),
        count("Real").cast("bigint").alias("real_count"),
        F.min(of("Real", x_real)).alias("real_min"),
        F.max(of("Real", x_real)).alias("real_max"),
        (F.sum(of("Real", x_real * n)) / count("Real")).alias("real_mean"),
        count("Text").cast("bigint").alias("text_count"),
        (F.sum(of("Text", F.length("value") * n)) / count("Text")).alias("text_average_length"),
        count("Date/Time").cast("bigint").alias("date_count"),
        F.min(of("Date/Time", F.col("value"))).alias("date_min_value"),
        F.max(of("Date/Time", F.col("value"))).alias("date_max_value"),
        F.min(of("Date/Time", F.col("date_value"))).alias("date_min"),
        F.max(of("Date/Time", F.col("date_value"))).alias("date_max"))
    means = first.select(*COLUMN_KEY, "int_mean", "real_mean").where(
        F.col("int_mean").isNotNull() | F.col("real_mean").isNotNull())
    spread = (typed.where(t.isin("Integer", "Real")).join(means, COLUMN_KEY)
              .groupBy(*COLUMN_KEY)
              .agg(F.sum(of("Integer", n * F.pow(x_int - F.col("int_mean"), 2))).alias("int_ss"),
                   F.sum(of("Real", n * F.pow(x_real - F.col("real_mean"), 2))).alias("real_ss")))
    return (first.join(spread, COLUMN_KEY, "left")
            .withColumn("int_std_dev",
                        F.sqrt(F.try_divide(F.col("int_ss"), F.col("int_count") - 1)))
            .withColumn("real_std_dev",
                        F.sqrt(F.try_divide(F.col("real_ss"), F.col("real_count") - 1)))
            .drop("int_ss", "real_ss"))


def column_profiles(columns: DataFrame, freq: DataFrame, row_counts: DataFrame,
                    k: int = 5, materialize=None) -> DataFrame:
    """One flat profile row per header column (see ``PROFILE_COLUMNS``).

    ``columns`` lists the header columns, ``freq`` the value frequencies with
    null rows, ``row_counts`` the lines per dataset. The frequencies are typed
    once (null rows kept, untyped) and, when ``materialize`` is given (for
    example a reliable checkpoint), written once and read by every statistic
    instead of being recomputed per branch. Completeness and the typed
    statistics come from ``column_summary``; distinct counts, the three
    top-k lists and key candidates are separate small aggregates. All
    per-column pieces are joined on ``(dataset_id, column_pos)``.
    """
    typed = with_cell_types(freq, "value").select(*TYPED_COLUMNS)
    if materialize is not None:
        typed = materialize(typed)
    summary = column_summary(typed)
    nd = distinct_counts(columns, typed)
    keys = key_candidates(columns, row_counts, nd).select(*COLUMN_KEY, F.lit(True).alias("_key"))
    freqs = _ranked_list(frequent_values(typed, k), "frequent_values")
    longs = _ranked_list(longest_values(typed, k), "longest_values")
    shorts = _ranked_list(shortest_values(typed, k), "shortest_values")
    out = columns.select(*COLUMN_KEY, "column_name")
    for part in (summary, nd, freqs, longs, shorts, keys):
        out = out.join(part, COLUMN_KEY, "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "dataset_id", "column_pos", "column_name",
        F.coalesce("n_non_empty", F.lit(0)).cast("bigint").alias("n_non_empty"),
        F.coalesce("n_empty", F.lit(0)).cast("bigint").alias("n_empty"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce("frequent_values", empty).alias("frequent_values"),
        "int_count", "int_min", "int_max", "int_mean", "int_std_dev",
        "real_count", "real_min", "real_max", "real_mean", "real_std_dev",
        "text_count", "text_average_length",
        F.coalesce("longest_values", empty).alias("longest_values"),
        F.coalesce("shortest_values", empty).alias("shortest_values"),
        "date_count", "date_min_value", "date_max_value", "date_min", "date_max",
        F.coalesce("_key", F.lit(False)).alias("is_key_candidate"))
