"""The lake: its catalog of files and the cells of their tab-separated lines.

A lake is given as two relations:

- ``datasets(dataset_id, file_path, size_bytes, modified_at, header)``: one
  row per file, with the file's first line as ``header``;
- ``lines(dataset_id, line_no, line)``: the data lines of every file.

``read_lake_folder`` builds both from a folder of gzip TSV files; every
other function works on the relations, so the same jobs run whether the
lake is a folder of files or tables that were loaded earlier.

Only files whose path ends in ``.gz`` are datasets. Headers and lines are
split at every tab; quotes mean nothing. An empty field is a missing cell,
while a field of spaces is kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators.sizing import broadcast_if_small
from lakelens.sources.files import read_headed_files

TAB = "\t"


def split_fields(col: Column | str) -> Column:
    """Split a line at every tab, keeping empty and trailing fields."""
    return F.split(F.col(col) if isinstance(col, str) else col, TAB, -1)


def dataset_name(path: Column) -> Column:
    """File name up to its first dot: ``/a/b/k3x9-q2ma.tsv.gz`` -> ``k3x9-q2ma``."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def lake_catalog(datasets: DataFrame) -> DataFrame:
    """The lake's datasets: files whose path ends in ``.gz`` (case-sensitive).

    Returns ``(dataset, path, size_bytes)``; files in subfolders count.
    """
    return (datasets
            .where(F.col("file_path").endswith(".gz"))
            .select(dataset_name(F.col("file_path")).alias("dataset"),
                    F.col("file_path").alias("path"),
                    F.col("size_bytes").cast("bigint").alias("size_bytes")))


def gz_datasets(datasets: DataFrame) -> DataFrame:
    """Catalog rows that are datasets, with the header split into names."""
    return (datasets
            .where(F.col("file_path").endswith(".gz"))
            .select("dataset_id", "modified_at", "size_bytes",
                    split_fields("header").alias("header_names")))


def header_columns(datasets: DataFrame) -> DataFrame:
    """One row per header column of every dataset: ``(dataset_id, column_pos, column_name)``.

    Names are kept exactly, even when empty or repeated; ``column_pos``
    counts from 1.
    """
    return (gz_datasets(datasets)
            .select("dataset_id", F.posexplode("header_names").alias("p", "column_name"))
            .select("dataset_id", (F.col("p") + 1).cast("int").alias("column_pos"),
                    "column_name"))


def _headers_for_join(datasets: DataFrame) -> DataFrame:
    """Dataset headers, broadcast when their measured size allows it.

    The catalog has one row per file, so it is small next to the lines; it is
    still measured first, and a shuffle join (with skew splitting) is used
    for very large catalogs.
    """
    heads = gz_datasets(datasets).select("dataset_id", "header_names")
    return broadcast_if_small(heads, F.length(F.array_join("header_names", TAB)) + 64)


def lake_cells(datasets: DataFrame, lines: DataFrame) -> DataFrame:
    """One cell per line and header column, for all datasets at once.

    Field ``i`` of a line is the cell of header column ``i``; missing trailing
    fields give null cells, extra fields are dropped, and an empty field is
    null. Lines of files that are not ``.gz`` datasets are ignored.

    Returns ``(dataset_id, line_no, column_pos, column_name, value)``.
    """
    heads = _headers_for_join(datasets)
    return (lines.select("dataset_id", "line_no", "line")
            .join(heads, "dataset_id")
            .select("dataset_id", "line_no", "header_names", split_fields("line").alias("fields"))
            # Names and fields are paired before the explode, so a line is split once.
            .select("dataset_id", "line_no", F.size("header_names").alias("width"),
                    F.posexplode_outer(F.arrays_zip("header_names", "fields")).alias("p", "cell"))
            .where(F.col("p") < F.col("width"))
            .select("dataset_id", "line_no",
                    (F.col("p") + 1).cast("int").alias("column_pos"),
                    F.col("cell.header_names").alias("column_name"),
                    F.nullif(F.col("cell.fields"), F.lit("")).alias("value")))


def lake_rows(datasets: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per line with its cells in header order: ``(dataset_id, line_no, cells)``.

    Cells are those of :func:`lake_cells`.
    """
    fields = F.split("line", TAB, -1)
    cells = F.transform("header_names", lambda _, i: F.nullif(F.get("fields", i), F.lit("")))
    return (lines.select("dataset_id", "line_no", "line").join(_headers_for_join(datasets), "dataset_id")
            .select("dataset_id", "line_no", "header_names", fields.alias("fields"))
            .select("dataset_id", "line_no", cells.alias("cells")))


def dataset_row_counts(datasets: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines and header columns per dataset; 0 lines for header-only files.

    The line count is a partial-then-final aggregate on ``dataset_id``, so a
    dataset holding most of the lake costs one row per map task in the
    shuffle.
    """
    per_dataset = lines.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (gz_datasets(datasets)
            .select("dataset_id", F.size("header_names").cast("int").alias("n_columns"))
            .join(per_dataset, "dataset_id", "left")
            .select("dataset_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "n_columns"))


def ragged_line_report(datasets: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines whose field count differs from the header's.

    Returns ``(summary, offenders)``: the summary has one row per dataset with
    ``n_lines, n_short, n_long, n_ok``; the offenders are the lines to review
    with ``dataset_id, line_no, n_fields, n_header_fields, kind``.
    """
    heads = broadcast_if_small(
        gz_datasets(datasets).select("dataset_id",
                                     F.size("header_names").alias("n_header_fields")),
        F.lit(64))
    measured = (lines.join(heads, "dataset_id")
                .select("dataset_id", "line_no", "line", "n_header_fields",
                        F.size(split_fields("line")).alias("n_fields")))
    kind = (F.when(F.col("n_fields") < F.col("n_header_fields"), "short")
            .when(F.col("n_fields") > F.col("n_header_fields"), "long")
            .otherwise("ok"))
    measured = measured.withColumn("kind", kind)
    counts = measured.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "short").alias("n_short"),
        F.count_if(F.col("kind") == "long").alias("n_long"),
        F.count_if(F.col("kind") == "ok").alias("n_ok"))
    summary = (gz_datasets(datasets).select("dataset_id")
               .join(counts, "dataset_id", "left")
               .select("dataset_id",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ("n_lines", "n_short", "n_long", "n_ok")]))
    offenders = (measured.where(F.col("kind") != "ok")
                 .select("dataset_id", "line_no", "n_fields", "n_header_fields", "kind"))
    return summary, offenders


def _within(spark: SparkSession, folder: str, path: Column) -> Column:
    """A file's path from ``folder`` on."""
    start = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    return F.substring(path, F.instr(path, start) + len(start), F.length(path))


def read_lake_folder(spark: SparkSession, folder: str,
                     glob: str = "*.gz") -> tuple[DataFrame, DataFrame]:
    """Build ``(datasets, lines)`` from a folder of gzip TSV files with headers.

    ``line_no`` counts the data lines of a file from 1 in file order. A
    dataset is named by its file name up to the first dot; files of one name
    in several subfolders are named by their path in the folder instead.
    Files without a header line are no datasets.
    """
    files, lines = read_headed_files(spark, folder, glob)
    name, inside = dataset_name(F.col("path")), _within(spark, folder, F.col("path"))
    paths = files.groupBy(name.alias("name")).agg(F.collect_set("path").alias("paths"))
    clashing = paths.where(F.size("paths") > 1).select(F.explode("paths").alias("path"), F.lit(True).alias("clashes"))
    names = files.select("path").join(clashing, "path", "left").select(
        "path", F.when(F.col("clashes"), inside).otherwise(name).alias("dataset_id"))
    names = broadcast_if_small(names, 2 * F.length("path"))
    datasets = files.join(names, "path").select("dataset_id", F.col("path").alias("file_path"), "size_bytes",
                                                "modified_at", "header")
    return datasets, lines.join(names, "path").select("dataset_id", "line_no", "line")


def read_folder_cells(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """Cells of every gzip TSV file of a folder: ``(path, line_pos, column_pos, column_name, value)``.

    ``path`` is the file's path in the folder, so files of one name in two
    subfolders stay apart, each with its own header. ``line_pos`` counts data
    lines from 1; empty and repeated lines count. See :func:`lake_cells` for
    missing and surplus fields.
    """
    files, lines = read_headed_files(spark, folder, glob)
    cells = lake_cells(files.withColumnsRenamed({"path": "dataset_id"}).withColumn("file_path", F.col("dataset_id")),
                       lines.withColumnRenamed("path", "dataset_id"))
    return cells.select(_within(spark, folder, F.col("dataset_id")).alias("path"), F.col("line_no").alias("line_pos"),
                        "column_pos", "column_name", "value")
