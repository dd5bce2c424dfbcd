"""Lake jobs: each reads the lake tables under ``root`` and returns a DataFrame.

The lake tables are ``lake_datasets`` (one row per file, with its header
line) and ``lake_lines`` (the data lines of every file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.functions.types import integer_value, real_value, with_cell_types
from lakelens.operators import columns as C
from lakelens.operators import dependencies as D
from lakelens.operators import profile as P
from lakelens.operators.headers import guess_header_types
from lakelens.operators.headers import header_keys as keys_of_headers
from lakelens.operators.sketches import approx_distinct, heavy_values
from lakelens.operators.typed_tables import write_typed_tables
from lakelens.session import fresh_work_path
from lakelens.sources import lake as L
from lakelens.sources.tables import read_table


def _lake(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "lake_datasets"), read_table(spark, root, "lake_lines")


def _freq(spark: SparkSession, root: str) -> DataFrame:
    datasets, lines = _lake(spark, root)
    return P.value_frequencies(L.lake_cells(datasets, lines))


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return P.typed_frequencies(_freq(spark, root))


def lake_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The lake's datasets: ``.gz`` files named by their file name up to the first dot."""
    return L.lake_catalog(read_table(spark, root, "lake_datasets"))


def lake_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every lake line split into one cell per header column, nulls kept."""
    return L.lake_cells(*_lake(spark, root))


def dataset_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data lines and header columns of every lake dataset."""
    return L.dataset_row_counts(*_lake(spark, root))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Empty and non-empty cells of every column of every lake dataset."""
    datasets, lines = _lake(spark, root)
    cells = L.lake_cells(datasets, lines).withColumn("n", F.lit(1))
    return P.column_completeness(L.header_columns(datasets), cells)


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each non-null raw value occurs in each lake column."""
    names = L.header_columns(_lake(spark, root)[0])
    return (_freq(spark, root).where(F.col("value").isNotNull()).join(names, ["dataset_id", "column_pos"])
            .select("dataset_id", "column_pos", "column_name", "value", F.col("n").cast("bigint").alias("n")))


def frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent raw values of every lake column."""
    return P.frequent_values(_freq(spark, root), 5)


def distinct_lake_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null cell values of the whole lake."""
    datasets, lines = _lake(spark, root)
    return (L.lake_cells(datasets, lines).where(F.col("value").isNotNull())
            .select("value").distinct())


def cell_types(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct lake cell value with one data type and its parsed value."""
    typed = with_cell_types(distinct_lake_values(spark, root), "value")
    return typed.select("value", "data_type", "date_value", "int_value", "real_value")


def detect_dates(spark: SparkSession, root: str) -> DataFrame:
    """Lake cell values that are dates in one of the 15 layouts, with the layout used."""
    typed = with_cell_types(distinct_lake_values(spark, root), "value")
    return (typed.where(F.col("date_value").isNotNull())
            .select("value", "date_value", F.col("date_layout").alias("layout")))


def detect_integers(spark: SparkSession, root: str) -> DataFrame:
    """Lake cell values that are integers, parsed (dates are not excluded)."""
    vals = distinct_lake_values(spark, root).select(
        "value", integer_value(F.col("value")).alias("int_value"))
    return vals.where(F.col("int_value").isNotNull())


def detect_reals(spark: SparkSession, root: str) -> DataFrame:
    """Lake cell values that are finite decimal numbers, parsed as doubles."""
    vals = distinct_lake_values(spark, root).select(
        "value", real_value(F.col("value")).alias("real_value"))
    return vals.where(F.col("real_value").isNotNull())


def joinable_columns(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of lake columns of two datasets where one holds at least 90 % of the other's values."""
    datasets, lines = _lake(spark, root)
    names = L.header_columns(datasets)
    others = names.toDF("other_dataset_id", "other_column_pos", "other_column_name")
    found = C.joinable_columns(L.lake_cells(datasets, lines))
    return (found.join(names, P.COLUMN_KEY).join(others, ["other_dataset_id", "other_column_pos"])
            .select("dataset_id", "column_pos", "column_name", "other_dataset_id", "other_column_pos",
                    "other_column_name", "n_values", "n_shared", "share"))


def value_variants(spark: SparkSession, root: str) -> DataFrame:
    """Different spellings of one value within a lake column, and the most common of them."""
    texts = _typed(spark, root).where(F.col("data_type") == "Text").select(*P.COLUMN_KEY, "value", "n")
    names = L.header_columns(_lake(spark, root)[0])
    return (C.value_variants(texts).join(names, P.COLUMN_KEY)
            .select("dataset_id", "column_pos", "column_name", "value", F.col("n").cast("bigint").alias("n"),
                    "preferred"))


def composite_keys(spark: SparkSession, root: str) -> DataFrame:
    """The smallest sets of columns that together identify every row of a lake dataset."""
    datasets, lines = _lake(spark, root)
    names = L.gz_datasets(datasets).select("dataset_id", "header_names")
    return (D.composite_keys(L.lake_rows(datasets, lines)).join(names, "dataset_id")
            .select("dataset_id", F.array_join(F.col("columns").cast("array<string>"), ",").alias("column_positions"),
                    F.transform("columns", lambda p: F.get("header_names", p - 1)).alias("column_names"),
                    F.size("columns").alias("set_size")))


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose value settles another's, in every lake dataset and in the city gazetteer."""
    datasets, lines = _lake(spark, root)
    cities = read_table(spark, root, "city_gazetteer")
    city_id = F.lit("city_gazetteer").alias("dataset_id")
    rows = L.lake_rows(datasets, lines).select("dataset_id", "cells").unionByName(
        cities.select(city_id, F.array(*[F.col(c).cast("string") for c in cities.columns]).alias("cells")))
    names = L.header_columns(datasets).unionByName(spark.createDataFrame(
        [("city_gazetteer", i, c) for i, c in enumerate(cities.columns, 1)],
        "dataset_id string, column_pos int, column_name string"))
    others = names.toDF("dataset_id", "other_column_pos", "other_column_name")
    return (D.column_dependencies(rows).join(names, P.COLUMN_KEY).join(others, ["dataset_id", "other_column_pos"])
            .select("dataset_id", "column_pos", "column_name", "other_column_pos", "other_column_name",
                    "n_rows", "n_exceptions", "exception_share"))


def typed_lake_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every lake dataset as a table with typed columns, and tell each column's type and misfits.

    ``out`` is by default a new folder inside the session's checkpoint folder.
    """
    return write_typed_tables(*_lake(spark, root), out or fresh_work_path(spark, "typed-tables"))


def type_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cells of each data type in every lake column."""
    return P.type_histogram(_typed(spark, root))


def integer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of the Integer cells per column."""
    return P.integer_stats(_typed(spark, root))


def real_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of the Real cells per column."""
    return P.real_stats(_typed(spark, root))


def text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean length of the Text cells per column."""
    return P.text_stats(_typed(spark, root))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """Count and range of the Date/Time cells per column, as strings and as dates."""
    return P.date_range(_typed(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per column, numbers by value and dates and text by string."""
    datasets, _ = _lake(spark, root)
    return P.distinct_counts(L.header_columns(datasets), _typed(spark, root))


def longest_values(spark: SparkSession, root: str) -> DataFrame:
    """The five longest distinct Text values of every lake column."""
    return P.longest_values(_typed(spark, root), 5)


def shortest_values(spark: SparkSession, root: str) -> DataFrame:
    """The five shortest distinct Text values of every lake column."""
    return P.shortest_values(_typed(spark, root), 5)


def key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, all columns tied at the least gap between rows and distinct values."""
    datasets, lines = _lake(spark, root)
    columns = L.header_columns(datasets)
    nd = P.distinct_counts(columns, _typed(spark, root))
    return P.key_candidates(columns, L.dataset_row_counts(datasets, lines), nd)


def ragged_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per dataset, lines with fewer or more fields than the header.

    The offending lines (dataset, line number, field counts) are written as
    parquet to ``out`` for review; by default a new folder inside the
    session's checkpoint folder.
    """
    summary, offenders = L.ragged_line_report(*_lake(spark, root))
    offenders.write.mode("overwrite").parquet(out or fresh_work_path(spark, "ragged-lines"))
    return summary


def header_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every lake column name normalised into a compact matching key."""
    return keys_of_headers(L.header_columns(read_table(spark, root, "lake_datasets")))


def header_type_guess(spark: SparkSession, root: str) -> DataFrame:
    """Each lake column's likely real-world type, guessed from its name alone."""
    return guess_header_types(
        keys_of_headers(L.header_columns(read_table(spark, root, "lake_datasets"))))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raw values per lake column (bounded relative error)."""
    datasets, lines = _lake(spark, root)
    return approx_distinct(L.header_columns(datasets), L.lake_cells(datasets, lines))


def approx_frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """Heavy values of every lake column with bounded error on membership and counts."""
    datasets, lines = _lake(spark, root)
    return heavy_values(L.lake_cells(datasets, lines))


# Reference SQL (DuckDB) for the jobs above; the tests compare against it.
_CELLS_SQL = """
WITH ds AS (
  SELECT dataset_id, string_split(header, chr(9)) AS h
  FROM lake_datasets WHERE suffix(file_path, '.gz')),
cols AS (
  SELECT dataset_id, h, unnest(generate_series(1, len(h))) AS column_pos FROM ds),
cells AS (
  SELECT c.dataset_id, l.line_no, CAST(c.column_pos AS INTEGER) AS column_pos,
         c.h[c.column_pos] AS column_name,
         NULLIF(string_split(l.line, chr(9))[c.column_pos], '') AS value
  FROM lake_lines l JOIN cols c ON l.dataset_id = c.dataset_id)
"""

LAKE_CATALOG_SQL = """
SELECT split_part(string_split(file_path, '/')[-1], '.', 1) AS dataset,
       file_path AS path, size_bytes
FROM lake_datasets WHERE suffix(file_path, '.gz')
"""

DATASET_ROW_COUNTS_SQL = """
SELECT d.dataset_id, CAST(count(l.line_no) AS BIGINT) AS n_rows,
       CAST(len(string_split(any_value(d.header), chr(9))) AS INTEGER) AS n_columns
FROM lake_datasets d LEFT JOIN lake_lines l ON l.dataset_id = d.dataset_id
WHERE suffix(d.file_path, '.gz')
GROUP BY d.dataset_id
"""

COLUMN_COMPLETENESS_SQL = _CELLS_SQL + """
, heads AS (SELECT dataset_id, CAST(column_pos AS INTEGER) AS column_pos,
                   h[column_pos] AS column_name FROM cols)
SELECT h.dataset_id, h.column_pos, h.column_name,
       CAST(count(c.value) AS BIGINT) AS n_non_empty,
       CAST(count(c.line_no) - count(c.value) AS BIGINT) AS n_empty
FROM heads h LEFT JOIN cells c
  ON c.dataset_id = h.dataset_id AND c.column_pos = h.column_pos
GROUP BY h.dataset_id, h.column_pos, h.column_name
"""

FREQUENT_VALUES_SQL = _CELLS_SQL + """
, freq AS (
  SELECT dataset_id, column_pos, value, count(*) AS n
  FROM cells WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, column_pos
                               ORDER BY n DESC, value COLLATE "C" ASC) AS rank
  FROM freq)
SELECT dataset_id, column_pos, CAST(rank AS INTEGER) AS rank, value, CAST(n AS BIGINT) AS n
FROM ranked WHERE rank <= 5
"""

RAGGED_LINES_SQL = """
WITH ds AS (
  SELECT dataset_id, len(string_split(header, chr(9))) AS nh
  FROM lake_datasets WHERE suffix(file_path, '.gz')),
m AS (
  SELECT d.dataset_id, len(string_split(l.line, chr(9))) AS nf, d.nh
  FROM ds d JOIN lake_lines l ON l.dataset_id = d.dataset_id)
SELECT d.dataset_id,
       CAST(count(m.nf) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE m.nf < m.nh) AS BIGINT) AS n_short,
       CAST(count(*) FILTER (WHERE m.nf > m.nh) AS BIGINT) AS n_long,
       CAST(count(*) FILTER (WHERE m.nf = m.nh) AS BIGINT) AS n_ok
FROM ds d LEFT JOIN m ON m.dataset_id = d.dataset_id
GROUP BY d.dataset_id
"""

# Whitespace as the cell parsers see it (Unicode White_Space and \x1c-\x1f).
_SQL_WS = (r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
           r"\x{3000}\x{1c}-\x{1f}]")

DETECT_INTEGERS_SQL = _CELLS_SQL + f"""
SELECT DISTINCT value,
       CAST(regexp_extract(value, '^{_SQL_WS}*([+-]?[0-9]{{1,38}}){_SQL_WS}*$', 1)
            AS DECIMAL(38,0)) AS int_value
FROM cells
WHERE value IS NOT NULL
  AND regexp_matches(value, '^{_SQL_WS}*([+-]?[0-9]{{1,38}}){_SQL_WS}*$')
"""

DETECT_REALS_SQL = _CELLS_SQL + f"""
, reals AS (
  SELECT DISTINCT value,
         TRY_CAST(regexp_extract(value,
           '^{_SQL_WS}*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?){_SQL_WS}*$', 1)
           AS DOUBLE) AS real_value
  FROM cells
  WHERE value IS NOT NULL AND regexp_matches(value,
    '^{_SQL_WS}*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?){_SQL_WS}*$'))
SELECT value, real_value FROM reals WHERE isfinite(real_value)
"""

HEADER_KEYS_SQL = """
WITH ds AS (
  SELECT dataset_id, string_split(header, chr(9)) AS h
  FROM lake_datasets WHERE suffix(file_path, '.gz')),
cols AS (
  SELECT dataset_id, CAST(unnest(generate_series(1, len(h))) AS INTEGER) AS column_pos, h
  FROM ds)
SELECT dataset_id, column_pos, h[column_pos] AS column_name,
       lower(array_to_string(list_filter(
         string_split(regexp_replace(h[column_pos], '^""" + _SQL_WS + "+|" + _SQL_WS + """+$', '', 'g'), '_'),
         lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+(\\.[0-9]+)?')), '')) AS header_key
FROM cols
"""
