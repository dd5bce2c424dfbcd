"""Typed tables from raw lake datasets: one type per column, with the cells that do not fit set aside."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakelens.functions.types import (FULL_DATE_LAYOUTS, date_in_layout, integer_value, is_padded_number,
                                      real_value)
from lakelens.operators.profile import COLUMN_KEY
from lakelens.operators.sizing import broadcast_if_small
from lakelens.session import fresh_work_path
from lakelens.sources import lake as L
from lakelens.sources.requests import parse_request_time

# A column has a type if this share of its non-null cells, in percent, fits it.
MIN_PERCENT = 95

# Tables written at a time; each write is a Spark job of its own.
WRITERS = 8


def typed_value(value: Column, column_type: str, layout: str | None = None) -> Column:
    """A cell as ``column_type``, or null if it does not fit. Codes such as ``007`` are no numbers."""
    if column_type == "BIGINT":
        return F.when(~is_padded_number(value), integer_value(value).try_cast("bigint"))
    if column_type == "DOUBLE":
        return F.when(~is_padded_number(value), real_value(value))
    if column_type == "TIMESTAMP":
        return parse_request_time(value)
    return date_in_layout(value, layout) if column_type == "DATE" else value


def column_types(columns: DataFrame, cells: DataFrame) -> DataFrame:
    """The type of every column, and how many of its cells fit.

    The type is the first of BIGINT, DOUBLE, TIMESTAMP and DATE that enough
    non-null cells fit, else STRING. All cells of a DATE column are read in the
    one layout that most of them fit. Cells are counted where they are read, so
    only counts are shuffled.
    """
    value = F.col("value")
    plain = ("BIGINT", "DOUBLE", "TIMESTAMP")
    counts = cells.groupBy("dataset_id", "column_pos").agg(
        F.count("value").alias("filled"), F.count_if(value.isNull()).alias("nulls"),
        *[F.count(typed_value(value, t)).alias(t) for t in plain],
        F.array(*[F.struct(F.count(typed_value(value, "DATE", layout)).alias("n"), F.lit(-i).alias("order"),
                           F.lit(layout).alias("layout")) for i, layout in enumerate(FULL_DATE_LAYOUTS)]).alias("dates"))
    counts = counts.withColumn("best", F.array_max("dates")).withColumn("DATE", F.col("best.n"))
    picked = F.coalesce(*[F.when((F.col("filled") > 0) & (100 * F.col(t) >= MIN_PERCENT * F.col("filled")), t)
                          for t in (*plain, "DATE")], F.lit("STRING"))
    fitting = F.coalesce(*[F.when(F.col("column_type") == t, F.col(t)) for t in (*plain, "DATE")], "filled", F.lit(0))
    return (columns.join(counts, ["dataset_id", "column_pos"], "left").withColumn("column_type", picked)
            .withColumn("n_converted", fitting)
            .select(*COLUMN_KEY, "column_name", "column_type",
                    F.when(F.col("column_type") == "DATE", F.col("best.layout")).alias("layout"), "n_converted",
                    (F.coalesce("filled", F.lit(0)) - F.col("n_converted")).alias("n_rejected"),
                    F.coalesce("nulls", F.lit(0)).alias("n_null")))


def rejected_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """The non-null cells that do not fit their column's type, as raw text."""
    value = F.col("value")
    kinds = [("BIGINT", None), ("DOUBLE", None), ("TIMESTAMP", None), *[("DATE", x) for x in FULL_DATE_LAYOUTS]]
    misfit = F.coalesce(*[F.when((F.col("column_type") == t) & F.col("layout").eqNullSafe(F.lit(x)),
                                 typed_value(value, t, x).isNull()) for t, x in kinds])
    some = broadcast_if_small(types.where("n_rejected > 0").select(*COLUMN_KEY, "column_type", "layout"))
    return (cells.where(value.isNotNull()).join(some, COLUMN_KEY).where(misfit)
            .select("dataset_id", "line_no", "column_pos", "column_name", "value"))


def distinct_names(names: list[str]) -> list[str]:
    """Column names that differ even without regard to case.

    The first column of a name keeps it. Later ones, and those without a name,
    get their position added: ``a, A, ""`` gives ``a, A_2, column_3``.
    """
    taken, seen, out = {n.lower() for n in names}, set(), []
    for position, name in enumerate(names, 1):
        new = name
        if not name.strip() or name.lower() in seen:
            new = f"{name.strip() or 'column'}_{position}"
            while new.lower() in taken:
                new += "_"
            taken.add(new.lower())
        seen.add(name.lower())
        out.append(new)
    return out


def write_typed_tables(datasets: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Write every dataset as its own typed table, and return the types of all columns.

    ``<out>/tables/<dataset_id>`` has one row per line and its columns in header
    order; cells that do not fit are null there and kept in ``<out>/rejected``.
    ``<out>/columns`` holds the returned rows. A rerun replaces what it writes;
    the table of a dataset that has left the lake stays, but is no longer listed.

    The lines are first sorted into one folder per dataset, so that each table
    reads its own lines alone. The dataset of most lines is split over tasks.
    """
    spark, cells = datasets.sparkSession, L.lake_cells(datasets, lines)
    column_types(L.header_columns(datasets), cells).write.mode("overwrite").parquet(f"{out}/columns")
    types = spark.read.parquet(f"{out}/columns")
    rejected_cells(cells, types).write.mode("overwrite").parquet(f"{out}/rejected")
    by_dataset = fresh_work_path(spark, "lake-rows")
    rows = L.lake_rows(datasets, lines).select("dataset_id", "cells")
    rows.hint("rebalance", "dataset_id").write.partitionBy("dataset_id").parquet(by_dataset)
    rows = spark.read.schema("cells array<string>, dataset_id string").parquet(by_dataset)

    def write(dataset: Row) -> None:
        names = distinct_names([c.column_name for c in dataset.columns])
        typed = [typed_value(F.get("cells", F.lit(c.column_pos - 1)), c.column_type, c.layout).alias(name)
                 for c, name in zip(dataset.columns, names)]
        (rows.where(F.col("dataset_id") == dataset.dataset_id).select(*typed)
         .write.mode("overwrite").parquet(f"{out}/tables/{dataset.dataset_id}"))

    heads = F.sort_array(F.collect_list(F.struct("column_pos", "column_name", "column_type", "layout")))
    with ThreadPool(WRITERS) as pool:  # the driver holds names and types only
        pool.map(write, types.groupBy("dataset_id").agg(heads.alias("columns")).collect(), chunksize=1)
    return types
