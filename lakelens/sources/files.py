"""Text files that start with a header line, each read by its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators.sizing import broadcast_if_small
from lakelens.session import fresh_work_path


def read_headed_files(spark: SparkSession, path: str, glob: str = "*",
                      of_header: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(files, lines)`` of a file, or of a folder and its subfolders.

    ``files`` has ``(path, size_bytes, modified_at, header)`` of every file
    with at least one line. ``lines`` has ``(path, header, line_no, line)`` of
    every further line, empty ones included. ``line_no`` ascends in file order;
    in a compressed file, which one task reads whole, it counts from 1.
    ``of_header`` gives ``lines`` further columns, by name: expressions on
    ``header``, computed once for each file.

    Files are read and decompressed once: their lines are written to the
    session's shared folder, and both tables come from there.
    """
    # Spark gives the path as a URI, where only percent signs mark encoded characters.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(path)
            .select(decoded.alias("path"), F.col("_metadata.file_size").alias("size_bytes"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                    F.struct(F.col("_metadata.file_block_start").alias("start"),
                             F.monotonically_increasing_id().alias("seq")).alias("at"), F.col("value").alias("line")))
    kept = fresh_work_path(spark, "file-lines")
    text.write.parquet(kept)
    text = spark.read.schema(text.schema).parquet(kept)
    first = text.groupBy("path").agg(F.min("at").alias("first"))
    first = broadcast_if_small(first, F.length("path") + 32)
    heads = (text.join(first, "path").where(F.col("at") == F.col("first"))
             .select("path", "size_bytes", "modified_at", F.col("line").alias("header"), "first"))
    of_header = of_header or {}
    known = broadcast_if_small(heads.select("path", "header", "first", *[c.alias(name) for name, c in of_header.items()]),
                               F.length("path") + F.length("header") + 32 + 4 * len(of_header))
    lines = (text.select("path", "at", "line").join(known, "path").where(F.col("at") != F.col("first"))
             .select("path", "header", *of_header, (F.col("at.seq") - F.col("first.seq")).alias("line_no"), "line"))
    return heads.drop("first"), lines
