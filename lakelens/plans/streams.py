"""Streaming jobs over the tables under ``root``, run until the input is drained.

Each call starts the stream with a checkpoint and a result folder inside the
session's checkpoint folder, processes everything available, and returns the
result table. Calling ``run_*`` again with the same folders resumes from the
checkpoint instead of counting again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakelens.session import fresh_work_path
from lakelens.sources.tables import read_table
from lakelens.streaming import counts as C


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def run_lake_completeness(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Run (or resume) the completeness stream; results and state live in ``folder``."""
    lines_schema = read_table(spark, root, "lake_lines").schema
    stream = C.stream_parquet(spark, _table_path(root, "lake_lines"), lines_schema)
    counts = C.lake_completeness_counts(read_table(spark, root, "lake_datasets"), stream)
    out = os.path.join(folder, "counts")
    query = C.run_to_table(counts, out, os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out)


def lake_completeness_stream(spark: SparkSession, root: str) -> DataFrame:
    """Empty and non-empty cells per lake column, kept current as lines arrive."""
    return run_lake_completeness(spark, root, fresh_work_path(spark, "completeness-stream"))


def run_complaint_counts(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Run (or resume) the complaint-count stream; results and state live in ``folder``."""
    schema = read_table(spark, root, "service_requests").schema
    stream = C.stream_parquet(spark, _table_path(root, "service_requests"), schema)
    out = os.path.join(folder, "counts")
    query = C.run_to_table(C.complaint_counts(stream), out, os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out)


def complaint_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-borough, per-season complaint counts kept current, re-sent requests once."""
    return run_complaint_counts(spark, root, fresh_work_path(spark, "complaint-stream"))
