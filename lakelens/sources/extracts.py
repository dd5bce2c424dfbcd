"""Column extracts: per-column value lists with counts, listed by a manifest.

An extract file is named ``<dataset_id>.<Column_Name>.<extension>`` and holds
``(value, declared_count)`` rows. The manifest lists the files to read, in
order; entries are stripped of outer whitespace, blank entries skipped, and a
file listed twice is read once, at its first position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.functions.forms import strip
from lakelens.operators.sizing import broadcast_if_small


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """``(manifest_pos, extract_file)``: each listed name once, at its least line."""
    return (manifest.select(F.col("line_no"), strip(F.col("entry")).alias("extract_file"))
            .where(F.col("extract_file") != "")
            .groupBy("extract_file").agg(F.min("line_no").cast("bigint").alias("manifest_pos")))


def extract_frequencies(manifest: DataFrame, extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of the listed extracts tagged with dataset and column, and names with no rows.

    Returns ``(rows, missing)``. ``rows`` has ``manifest_pos, extract_file,
    dataset_id, column_name, value, declared_count``, every stored row
    included; ``missing`` lists manifest names that have no extract rows.
    The manifest is small and broadcast after measuring it.
    """
    listed = manifest_entries(manifest)
    small = broadcast_if_small(listed, F.length("extract_file") + 16)
    rows = (extracts.join(small, "extract_file")
            .select("manifest_pos", "extract_file",
                    F.substring_index("extract_file", ".", 1).alias("dataset_id"),
                    F.substring_index(F.substring_index("extract_file", ".", 2), ".", -1)
                    .alias("column_name"),
                    "value", F.col("declared_count").cast("int").alias("declared_count")))
    present = extracts.select("extract_file").distinct()
    missing = listed.join(present, "extract_file", "left_anti").select("manifest_pos",
                                                                        "extract_file")
    return rows, missing


def _numbered_lines(spark, path: str) -> DataFrame:
    """Lines of a text file with line numbers that increase in file order.

    A small file is one split, so its numbers run 1, 2, 3, ...
    """
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("seq"), "value")
    first = raw.agg(F.min("seq").alias("first_seq")).first()["first_seq"] or 0
    return raw.select((F.col("seq") - F.lit(first) + 1).cast("bigint").alias("line_no"),
                      F.col("value").alias("entry"))


def read_manifest(spark, path: str) -> DataFrame:
    """A manifest file (one extract file name per line) as ``(line_no, entry)``."""
    return _numbered_lines(spark, path)


def read_extract_folder(spark, folder: str, glob: str = "*.txt.gz") -> DataFrame:
    """Headerless ``value<TAB>count`` extract files as ``(extract_file, value, declared_count)``.

    One read covers every file; the file name comes from the file metadata.
    Quotes have no meaning, and an empty field is null.
    """
    return (spark.read.schema("value string, declared_count int")
            .option("sep", "\t").option("quote", "").option("escape", "")
            .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .csv(folder)
            .select(F.col("_metadata.file_name").alias("extract_file"), "value",
                    "declared_count"))
