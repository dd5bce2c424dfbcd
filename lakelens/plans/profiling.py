"""Profiling jobs: the lake profile with its store and run log, one dataset on
demand, and any table profiled as if it were a lake dataset.

The profile store is a folder with three parts:

- ``profiles/``: the flat profile rows (parquet), partitioned by dataset;
- ``documents/``: one JSON profile document per dataset (partitioned by
  dataset), columns in header order, with the run's start time;
- ``runs/``: the run log this job appends to (parquet), one row per dataset
  profiled, with status and finish time.

Partitions are overwritten dynamically, so profiling a dataset again replaces
its profile and document and leaves the others alone. The lake is read once:
its value frequencies are written to the shared work folder by batch, and
batches of bounded total size are profiled from there. Each finished batch is
logged at once, so a rerun after a stop skips the datasets already done.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from lakelens.functions.text import float_text
from lakelens.operators import profile as P
from lakelens.operators.sizing import broadcast_when
from lakelens.session import cut_lineage, fresh_work_path, path_exists
from lakelens.sources import lake as L
from lakelens.sources.tables import read_table

# File bytes profiled per batch of datasets and core of the cluster: a larger
# lake on a larger cluster needs no more batches.
BATCH_BYTES_PER_CORE = 4 * 1024 ** 3
# File bytes whose value frequencies one task writes.
SLICE_BYTES = 128 * 1024 ** 2

RUN_LOG_SCHEMA = StructType([
    StructField("run_id", LongType(), False),
    StructField("dataset_id", StringType(), False),
    StructField("started_at", TimestampNTZType(), False),
    StructField("finished_at", TimestampNTZType(), True),
    StructField("status", StringType(), True),
])

FREQUENCY_SCHEMA = "dataset_id string, column_pos int, value string, n long, batch int"


def pending(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Datasets never profiled successfully (``new``) or changed since (``changed``).

    A run is done when its status is exactly ``ok`` and it has a finish
    time; ``last_ok`` is the latest such finish per dataset.
    """
    catalog = L.gz_datasets(datasets).select("dataset_id",
                                             F.col("modified_at").cast("timestamp_ntz"))
    done = (runs.where((F.col("status") == "ok") & F.col("finished_at").isNotNull())
            .groupBy("dataset_id")
            .agg(F.max(F.col("finished_at").cast("timestamp_ntz")).alias("last_ok")))
    joined = catalog.join(done, "dataset_id", "left")
    reason = (F.when(F.col("last_ok").isNull(), "new")
              .when(F.col("last_ok") < F.col("modified_at"), "changed"))
    return (joined.select("dataset_id", "last_ok", "modified_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def pending_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Lake datasets a profiling run still has to do, with the reason."""
    return pending(read_table(spark, root, "lake_datasets"),
                   read_table(spark, root, "profile_runs"))


def profile_tables(datasets: DataFrame, lines: DataFrame) -> DataFrame:
    """Flat profile rows of every ``.gz`` dataset in ``datasets``."""
    columns = L.header_columns(datasets)
    freq = P.value_frequencies(L.lake_cells(datasets, lines))
    counts = L.dataset_row_counts(datasets, lines)
    return P.column_profiles(columns, freq, counts, materialize=cut_lineage)


def profile_documents(profiles: DataFrame, started_at: str) -> DataFrame:
    """One nested document per dataset: columns in header order and key candidates.

    Each document holds at most one entry per header column, so the list
    built per dataset is bounded by the header, not by the data.
    """
    entry = F.struct(*[F.col(c) for c in P.PROFILE_COLUMNS if c != "dataset_id"])
    key = F.when(F.col("is_key_candidate"), F.struct("column_pos", "column_name"))
    docs = profiles.groupBy("dataset_id").agg(
        F.sort_array(F.collect_list(entry)).alias("columns"),
        F.sort_array(F.collect_list(key)).alias("_keys"))
    return docs.select(
        F.lit(started_at).alias("start time"),
        F.col("dataset_id").alias("dataset_name"),
        "columns",
        F.col("_keys.column_name").alias("key_column_candidates"),
        "dataset_id")


def _run_log(spark: SparkSession, store: str) -> DataFrame:
    path = os.path.join(store, "runs")
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def _stored_datasets(spark: SparkSession, store: str) -> DataFrame:
    if not path_exists(spark, os.path.join(store, "profiles")):
        return spark.createDataFrame([], "dataset_id string")
    return _stored_profiles(spark, store).select("dataset_id").distinct()


def _stored_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The flat profiles, with ids as the strings they were written from.

    Spark would read the id ``0071`` of a partition folder as the number 71.
    """
    path = os.path.join(store, "profiles")
    found = spark.read.parquet(path).schema
    fields = [StructField(f.name, StringType()) if f.name == "dataset_id" else f for f in found]
    return spark.read.schema(StructType(fields)).parquet(path)


def _log_runs(spark: SparkSession, store: str, batch: list[str], number: int,
              started: dt.datetime, status: str) -> None:
    finished = dt.datetime.now().replace(microsecond=0)
    base = int(time.time() * 1000) * 1000 + number
    rows = [(base * 1000 + i, x, started, finished, status) for i, x in enumerate(batch)]
    (spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append")
     .parquet(os.path.join(store, "runs")))


def default_batch_bytes(spark: SparkSession) -> int:
    """File bytes that one batch should hold on this cluster."""
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return BATCH_BYTES_PER_CORE * tasks


def _batches(todo: list[tuple[str, int]], batch_bytes: int) -> list[list[str]]:
    """Group dataset ids into batches of about ``batch_bytes`` file bytes."""
    out, cur, size = [], [], 0
    for dataset_id, nbytes in todo:
        if cur and size + (nbytes or 0) > batch_bytes:
            out.append(cur)
            cur, size = [], 0
        cur.append(dataset_id)
        size += nbytes or 0
    if cur:
        out.append(cur)
    return out


def _write_frequencies(datasets: DataFrame, lines: DataFrame, batches: DataFrame,
                       path: str) -> None:
    """Write the value frequencies and line counts of all batches, one folder per batch.

    A batch is dealt to as many tasks as its size needs, by a hash of the
    value, so a huge dataset is written by many tasks and no task opens files
    of more than a few batches.
    """
    chosen = datasets.join(batches, "dataset_id", "left_semi")
    freq = P.value_frequencies(L.lake_cells(chosen, lines)).join(batches, "dataset_id")
    part = F.pmod(F.xxhash64("column_pos", "value"), F.col("slices"))
    (freq.repartition("batch", part).drop("slices")
     .write.partitionBy("batch").parquet(os.path.join(path, "frequencies")))
    (L.dataset_row_counts(chosen, lines.select("dataset_id"))
     .write.parquet(os.path.join(path, "row-counts")))


def _profile_batch(datasets: DataFrame, freq: DataFrame, counts: DataFrame, store: str,
                   started: str) -> None:
    """Profile some datasets and replace their profiles and documents, and no others."""
    # One row per column of the batch: checkpointed once, then written as
    # the flat profiles and as documents without reading the store back.
    # A dataset's rows lie together, so that its profile is one file.
    profiles = cut_lineage(P.column_profiles(L.header_columns(datasets), freq, counts,
                                             materialize=cut_lineage).repartition("dataset_id"))
    (profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset_id").parquet(os.path.join(store, "profiles")))
    # The documents are grouped by dataset, so each dataset's document is
    # written by one task into its own partition folder.
    (profile_documents(profiles, started)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset_id").json(os.path.join(store, "documents")))


def run_lake_profile(spark: SparkSession, datasets: DataFrame, lines: DataFrame,
                     earlier_runs: DataFrame, store: str,
                     batch_bytes: int | None = None) -> DataFrame:
    """Profile the pending datasets into ``store`` and return every stored profile.

    A dataset is profiled when ``pending`` lists it (using the earlier runs
    and this store's own run log) or when the store has no profile for it.
    Only the list of dataset ids and sizes reaches the driver. Datasets are
    profiled in batches, so that a stopped run keeps what it finished; a batch
    holds ``batch_bytes`` of files, by default as much as suits the cluster.
    """
    batch_bytes = batch_bytes or default_batch_bytes(spark)
    started = dt.datetime.now().replace(microsecond=0)
    started_text = started.isoformat(sep=" ")
    log = _run_log(spark, store)
    runs = earlier_runs.select("dataset_id", "finished_at", "status").unionByName(
        log.select("dataset_id", "finished_at", "status"))
    catalog = L.gz_datasets(datasets).select("dataset_id", "size_bytes")
    stale = pending(datasets, runs).select("dataset_id")
    unstored = catalog.select("dataset_id").join(_stored_datasets(spark, store), "dataset_id",
                                                 "left_anti")
    todo_df = (stale.unionByName(unstored).distinct().join(catalog, "dataset_id")
               .orderBy("dataset_id"))
    todo = [(r["dataset_id"], r["size_bytes"]) for r in todo_df.collect()]
    batches = _batches(todo, batch_bytes)
    if batches:
        size = dict(todo)
        rows = [(x, n, sum(size[y] or 0 for y in batch) // SLICE_BYTES + 1)
                for n, batch in enumerate(batches) for x in batch]
        numbered = spark.createDataFrame(rows, "dataset_id string, batch int, slices long")
        work = fresh_work_path(spark, "lake-frequencies")
        try:
            _write_frequencies(datasets, lines, broadcast_when(numbered, len(rows) <= 1_000_000), work)
        except Exception:
            _log_runs(spark, store, [x for x, _ in todo], 0, started, "failed")
            raise
        freq = spark.read.schema(FREQUENCY_SCHEMA).parquet(os.path.join(work, "frequencies"))
        counts = spark.read.parquet(os.path.join(work, "row-counts"))
    for n, batch in enumerate(batches):
        ids = broadcast_when(spark.createDataFrame([(x,) for x in batch], "dataset_id string"),
                             len(batch) <= 1_000_000)
        try:
            _profile_batch(datasets.join(ids, "dataset_id", "left_semi"),
                           freq.where(F.col("batch") == n).drop("batch"),
                           counts.join(ids, "dataset_id", "left_semi"), store, started_text)
        except Exception:
            _log_runs(spark, store, batch, n, started, "failed")
            raise
        _log_runs(spark, store, batch, n, started, "ok")
    stored = _stored_profiles(spark, store)
    return (stored.join(catalog.select("dataset_id"), "dataset_id", "left_semi")
            .select(*P.PROFILE_COLUMNS))


def profile_lake(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Profile every lake dataset that needs it and return the profiles of all.

    ``store`` is the profile store; by default a new folder inside the
    session's checkpoint folder.
    """
    return run_lake_profile(spark, read_table(spark, root, "lake_datasets"),
                            read_table(spark, root, "lake_lines"),
                            read_table(spark, root, "profile_runs"),
                            store or fresh_work_path(spark, "lake-profile"))


def profile_dataset(spark: SparkSession, datasets: DataFrame, lines: DataFrame,
                    dataset_id: str, out: str | None = None) -> DataFrame:
    """Profile one dataset on demand and write its JSON document to ``out``.

    The filters on ``dataset_id`` reach the scans, so only that dataset's
    catalog row and lines are read.
    """
    one_set = datasets.where(F.col("dataset_id") == dataset_id)
    one_lines = lines.where(F.col("dataset_id") == dataset_id)
    profiles = profile_tables(one_set, one_lines)
    started = dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    out = out or fresh_work_path(spark, "dataset-profile")
    profiles.write.mode("overwrite").parquet(os.path.join(out, "profile"))
    written = spark.read.parquet(os.path.join(out, "profile"))
    (profile_documents(written, started).drop("dataset_id").coalesce(1)
     .write.mode("overwrite").json(os.path.join(out, "document")))
    return written.select(*P.PROFILE_COLUMNS)


def largest_dataset(datasets: DataFrame, lines: DataFrame) -> str:
    """Id of the ``.gz`` dataset with the most lines (ties to the least id)."""
    counts = L.dataset_row_counts(datasets, lines)
    return counts.orderBy(F.col("n_rows").desc(), F.col("dataset_id")).first()["dataset_id"]


def profile_largest_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Profile the lake's largest dataset on demand, as the lake job would."""
    datasets = read_table(spark, root, "lake_datasets")
    lines = read_table(spark, root, "lake_lines")
    return profile_dataset(spark, datasets, lines, largest_dataset(datasets, lines))


def table_to_cells(df: DataFrame, dataset_id: str) -> DataFrame:
    """Cells of any table: one row per row and column, the value rendered as text.

    Columns keep their schema order as ``column_pos``; a null stays null.
    Strings are kept as they are, integers in plain decimal, doubles as
    their shortest round-trip text (``functions.text.float_text``).
    """
    fields = df.schema.fields

    def text(f):
        col = F.col(f"`{f.name}`")
        return float_text(col) if isinstance(f.dataType, DoubleType) else col.cast("string")

    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("column_pos"), F.lit(f.name).alias("column_name"),
                 text(f).alias("value"))
        for i, f in enumerate(fields)])
    return (df.select(F.explode(cells).alias("c"))
            .select(F.lit(dataset_id).alias("dataset_id"), "c.column_pos", "c.column_name",
                    "c.value"))


def profile_table(df: DataFrame, dataset_id: str) -> DataFrame:
    """Profile any table as one dataset, its cells taken as text."""
    spark = df.sparkSession
    cells = table_to_cells(df, dataset_id)
    columns = spark.createDataFrame(
        [(dataset_id, i + 1, f.name) for i, f in enumerate(df.schema.fields)],
        "dataset_id string, column_pos int, column_name string")
    freq = P.value_frequencies(cells)
    counts = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(dataset_id).alias("dataset_id"), "n_rows")
    return P.column_profiles(columns, freq, counts, materialize=cut_lineage).select(
        *P.PROFILE_COLUMNS)


def profile_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """The complaint feed profiled like a lake dataset, its cells taken as text."""
    return profile_table(read_table(spark, root, "service_requests"), "service_requests")


# Reference SQL (DuckDB) for ``pending_datasets``; the tests compare against it.
PENDING_DATASETS_SQL = """
WITH done AS (
  SELECT dataset_id, max(finished_at) AS last_ok FROM profile_runs
  WHERE status = 'ok' AND finished_at IS NOT NULL GROUP BY dataset_id)
SELECT d.dataset_id, done.last_ok, d.modified_at,
       CASE WHEN done.last_ok IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM lake_datasets d LEFT JOIN done ON done.dataset_id = d.dataset_id
WHERE suffix(d.file_path, '.gz')
  AND (done.last_ok IS NULL OR done.last_ok < d.modified_at)
"""
