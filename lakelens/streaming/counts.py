"""Running counts kept current as rows arrive, with Structured Streaming.

Both jobs keep their counts in streaming state under a checkpoint folder, so
a stopped job resumes where it left off without counting rows twice. Each
micro-batch writes the full current counts to a table folder (overwritten per
batch through ``foreachBatch``), which readers query as a normal table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators import seasonal as S
from lakelens.sources import lake as L
from lakelens.sources.requests import parse_service_requests


def _overwrite(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_to_table(counts: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start the streaming query writing complete counts to ``out``; return it."""
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite(out)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def lake_completeness_counts(datasets: DataFrame, lines_stream: DataFrame) -> DataFrame:
    """Streaming empty and non-empty cell counts per column of the arriving lines.

    ``datasets`` is static; each arriving line is split against its
    dataset's header (a stream-static join) and adds to the counts.
    """
    cells = L.lake_cells(datasets, lines_stream)
    return cells.groupBy("dataset_id", "column_pos").agg(
        F.count("value").alias("n_non_empty"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_empty"))


def complaint_counts(raw_stream: DataFrame) -> DataFrame:
    """Streaming counts per borough, season slice and type, each request counted once.

    Re-sent copies are dropped by ``unique_key`` (the dropped keys live in
    state, spread over tasks by key). Late requests count in the season of
    their own creation time; no watermark drops them.
    """
    parsed = S.filter_by_area(parse_service_requests(raw_stream))
    unique = parsed.dropDuplicates(["unique_key"])
    seasoned = S.with_season(S.with_calendar(unique))
    return S.seasonal_counts(seasoned).select(
        "borough", "season", "complaint_type", F.col("ct").cast("bigint").alias("ct"))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema, files_per_batch: int = 64) -> DataFrame:
    """Read a parquet table as a stream, a few files per micro-batch.

    ``path`` is a folder of parquet files, or a single parquet file, which is
    then watched inside its folder by name.
    """
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch))
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
