"""Semantic jobs: word lists, match forms, dictionary joins, detectors and reports.

Each job reads its tables under ``root``: ``column_extracts`` (per-column
value lists with counts), ``extract_manifest``, ``vocab_terms``,
``name_list`` and ``city_gazetteer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.functions.forms import is_missing
from lakelens.operators import detectors as D
from lakelens.operators import matching as M
from lakelens.operators import semantic as SEM
from lakelens.operators.profile import top_k, value_frequencies
from lakelens.sources import lake as L
from lakelens.sources import extracts as X
from lakelens.sources import vocab as V
from lakelens.session import cut_lineage, fresh_work_path
from lakelens.sources.tables import read_table


def _values(spark: SparkSession, root: str) -> DataFrame:
    return D.value_forms(read_table(spark, root, "column_extracts"))


def _vocab(spark: SparkSession, root: str) -> DataFrame:
    # Dictionaries are small and fixed; keeping them cached makes the size
    # checks and the many joins against them cheap.
    return V.load_vocabulary(read_table(spark, root, "vocab_terms")).cache()


def load_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Clean dictionaries: distinct lowercased terms per word list."""
    return _vocab(spark, root)


def load_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """City dictionary of the home state: distinct lowercased city names."""
    return V.load_gazetteer(read_table(spark, root, "city_gazetteer")).cache()


def load_name_list(spark: SparkSession, root: str) -> DataFrame:
    """Person-name dictionary: distinct lowercased given names."""
    return V.load_name_list(read_table(spark, root, "name_list")).cache()


def extract_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the extracts the manifest lists, tagged with dataset and column.

    Listed names without rows are written to a ``missing-extracts`` folder
    inside the session's checkpoint folder.
    """
    rows, missing = X.extract_frequencies(read_table(spark, root, "extract_manifest"),
                                          read_table(spark, root, "column_extracts"))
    missing.write.parquet(fresh_work_path(spark, "missing-extracts"))
    return rows


def missing_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Manifest names that have no extract rows."""
    _, missing = X.extract_frequencies(read_table(spark, root, "extract_manifest"),
                                       read_table(spark, root, "column_extracts"))
    return missing


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Which distinct extract values count as missing before any type rule runs."""
    return _values(spark, root).select("value", "is_missing")


def value_match_forms(spark: SparkSession, root: str) -> DataFrame:
    """The normalised forms of each distinct extract value that the rules compare."""
    return _non_null(spark, root).select("value", "plain", "person", "business", "college")


def _non_null(spark: SparkSession, root: str) -> DataFrame:
    return _values(spark, root).where(F.col("value").isNotNull())


def match_exact(spark: SparkSession, root: str) -> DataFrame:
    """Extract values whose plain form equals a term, for every word list."""
    return (M.match_exact(_non_null(spark, root), _vocab(spark, root), "plain",
                          ["semantic_type"])
            .select("value", "semantic_type").distinct())


def match_token(spark: SparkSession, root: str) -> DataFrame:
    """Extract values with a whitespace token equal to a term, for every word list."""
    return (M.match_token(_non_null(spark, root).select("value", "plain"),
                          _vocab(spark, root), "plain", ["semantic_type"])
            .select("value", "semantic_type").distinct())


def match_substring(spark: SparkSession, root: str) -> DataFrame:
    """Extract values containing a term, per word list, with the least such term."""
    values = _non_null(spark, root)
    pairs = M.containing_pairs(values, _vocab(spark, root), "plain", ["semantic_type"])
    best = M.best_term(pairs, ["plain", "semantic_type"], score=None)
    return values.join(best, "plain").select("value", "semantic_type", "term")


def match_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Per value and word list, the best partial-match term when it scores above 90."""
    values = _non_null(spark, root)
    pairs = M.fuzzy_pairs(values, _vocab(spark, root), D.FUZZY_THRESHOLD, "plain",
                          ["semantic_type"])
    best = M.best_term(pairs, ["plain", "semantic_type"])
    return values.join(best, "plain").select("value", "semantic_type", "term", "score")


def _detector(name: str, needs: str | None = "vocab"):
    fn = getattr(D, name)

    def job(spark: SparkSession, root: str) -> DataFrame:
        values = _values(spark, root)
        if needs == "vocab":
            return fn(values, _vocab(spark, root))
        if needs == "names":
            return fn(values, load_name_list(spark, root))
        if needs == "cities":
            return fn(values, load_gazetteer(spark, root))
        return fn(values)

    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


detect_person_name = _detector("detect_person_name", "names")
detect_city = _detector("detect_city", "cities")
detect_business_name = _detector("detect_business_name")
detect_lat_lon = _detector("detect_lat_lon", None)
detect_website = _detector("detect_website")
detect_borough = _detector("detect_borough")
detect_zip = _detector("detect_zip", None)
detect_phone = _detector("detect_phone", None)
detect_school_name = _detector("detect_school_name")
detect_park = _detector("detect_park")
detect_subject = _detector("detect_subject")
detect_school_level = _detector("detect_school_level")
detect_area_of_study = _detector("detect_area_of_study")
detect_color = _detector("detect_color")
detect_college = _detector("detect_college", None)
detect_vehicle_type = _detector("detect_vehicle_type")
detect_building_class = _detector("detect_building_class")
detect_location_type = _detector("detect_location_type")
detect_neighborhood = _detector("detect_neighborhood")
detect_car_make = _detector("detect_car_make")
detect_city_agency = _detector("detect_city_agency")
detect_address = _detector("detect_address")
detect_street = _detector("detect_street")


def classify_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct extract value with one real-world type label (``other`` if none).

    The distinct values and their forms are checkpointed once; every rule
    reads them from there.
    """
    values = cut_lineage(_values(spark, root))
    return SEM.classify_values(values, _vocab(spark, root),
                               load_name_list(spark, root), load_gazetteer(spark, root))


def semantic_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Values and cells of each real-world type in every column extract."""
    rows = read_table(spark, root, "column_extracts")
    return SEM.semantic_type_counts(rows, classify_values(spark, root), ["extract_file"])


def profile_extracts(manifest: DataFrame, extracts: DataFrame, vocab: DataFrame,
                     names: DataFrame, cities: DataFrame, out: str) -> DataFrame:
    """Per listed extract and type, the number of values and cells.

    ``vocab``, ``names`` and ``cities`` are loaded word lists. One report per
    extract is written to ``out`` as JSON lines in manifest order. Listed names
    without rows are written to a new folder inside the session's checkpoint folder.
    """
    key = ["manifest_pos", "extract_file", "dataset_id", "column_name"]
    rows, missing = X.extract_frequencies(manifest, extracts)
    missing.write.parquet(fresh_work_path(extracts.sparkSession, "missing-extracts"))
    labels = SEM.classify_values(cut_lineage(D.value_forms(extracts)), vocab, names, cities)
    counts = cut_lineage(SEM.semantic_type_counts(rows, labels, key))
    SEM.write_semantic_document(SEM.semantic_reports(counts, key), out)
    return counts


def semantic_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Profile the extracts of the tables under ``root`` (see ``profile_extracts``).

    ``out`` is by default a new folder inside the session's checkpoint folder.
    """
    return profile_extracts(read_table(spark, root, "extract_manifest"),
                            read_table(spark, root, "column_extracts"), _vocab(spark, root),
                            load_name_list(spark, root), load_gazetteer(spark, root),
                            out or fresh_work_path(spark, "semantic-profile"))


def semantic_profile_lake_columns(spark: SparkSession, root: str) -> DataFrame:
    """Real-world types of the cells of every lake column: values and cells per type.

    The lake's cells are reduced to value frequencies first, so each distinct
    value is labelled once and the labels are joined back by value. Both are
    checkpointed, so the lake is read once. Null cells are ``other``.
    """
    freq = cut_lineage(value_frequencies(L.lake_cells(
        read_table(spark, root, "lake_datasets"), read_table(spark, root, "lake_lines")), keep_null=True))
    labels = SEM.classify_values(cut_lineage(D.value_forms(freq)), _vocab(spark, root),
                                 load_name_list(spark, root), load_gazetteer(spark, root))
    labelled = freq.join(labels.withColumnRenamed("value", "labelled_value"),
                         F.col("value").eqNullSafe(F.col("labelled_value")), "left")
    return (labelled.groupBy("dataset_id", "column_pos",
                             F.coalesce("label", F.lit(SEM.OTHER)).alias("semantic_type"))
            .agg(F.count("value").alias("n_values"), F.sum("n").cast("bigint").alias("n_cells")))


def unlabelled_value_review(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each extract's ``k`` most common values that no rule recognises.

    Missing values are left out; ties go to the smaller value. The list
    shows which words a dictionary lacks.
    """
    rows = read_table(spark, root, "column_extracts")
    labels = classify_values(spark, root)
    other = (rows.join(labels, "value")
             .where((F.col("label") == SEM.OTHER) & ~is_missing(F.col("value")))
             .select("extract_file", "value",
                     F.coalesce(F.col("declared_count").cast("bigint"), F.lit(0)).alias("n")))
    per_value = other.groupBy("extract_file", "value").agg(F.sum("n").alias("n"))
    return top_k(per_value, [F.col("n").desc(), F.col("value")], k,
                 ["extract_file"]).select("extract_file", "rank", "value", "n")


def semantic_label_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall per type of the rule-based file type against hand labels.

    A file's rule-based type is the label held by most of its rows (ties to
    the smaller label). Only hand-labelled files count.
    """
    counts = semantic_type_counts(spark, root)
    predicted = (top_k(counts, [F.col("n_values").desc(), F.col("semantic_type")], 1,
                       ["extract_file"])
                 .select("extract_file", F.col("semantic_type").alias("predicted")))
    labels = read_table(spark, root, "extract_labels").select("extract_file",
                                                               "semantic_type").distinct()
    labelled_files = labels.select("extract_file").distinct()
    predicted = predicted.join(labelled_files, "extract_file", "left_semi")
    hits = (predicted.join(labels, (predicted["extract_file"] == labels["extract_file"])
                           & (predicted["predicted"] == labels["semantic_type"]))
            .groupBy(F.col("predicted").alias("semantic_type"))
            .agg(F.count(F.lit(1)).alias("n_correct")))
    n_pred = predicted.groupBy(F.col("predicted").alias("semantic_type")).agg(
        F.count(F.lit(1)).alias("n_predicted"))
    n_lab = labels.groupBy("semantic_type").agg(F.count(F.lit(1)).alias("n_labelled"))
    out = (n_lab.join(n_pred, "semantic_type", "full").join(hits, "semantic_type", "left")
           .select("semantic_type",
                   *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                     for c in ("n_labelled", "n_predicted", "n_correct")]))
    return out.select("*",
                      F.try_divide(F.col("n_correct"), F.col("n_predicted")).alias("precision"),
                      F.try_divide(F.col("n_correct"), F.col("n_labelled")).alias("recall"))


# Reference SQL (DuckDB) for the word-list jobs; the tests compare against it.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def _clean(col: str) -> str:
    return f"lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"


LOAD_VOCABULARY_SQL = f"""
SELECT DISTINCT semantic_type, {_clean('term')} AS term FROM vocab_terms
WHERE term IS NOT NULL AND {_clean('term')} <> ''
"""

LOAD_GAZETTEER_SQL = f"""
SELECT DISTINCT {_clean('city')} AS term FROM city_gazetteer
WHERE state_short = 'NY' AND city IS NOT NULL AND {_clean('city')} <> ''
"""

LOAD_NAME_LIST_SQL = f"""
SELECT DISTINCT {_clean('name')} AS term FROM name_list
WHERE name IS NOT NULL AND {_clean('name')} <> ''
"""

MISSING_VALUES_SQL = f"""
SELECT DISTINCT value,
       value IS NULL OR {_clean('value')} IN ('', 'null', '-') AS is_missing
FROM column_extracts
"""

_VALUES_SQL = f"""
WITH vals AS (
  SELECT DISTINCT value, {_clean('value')} AS plain FROM column_extracts
  WHERE value IS NOT NULL),
vocab AS (
  SELECT DISTINCT semantic_type, {_clean('term')} AS term FROM vocab_terms
  WHERE term IS NOT NULL AND {_clean('term')} <> '')
"""

MATCH_EXACT_SQL = _VALUES_SQL + """
SELECT DISTINCT v.value, d.semantic_type FROM vals v JOIN vocab d ON v.plain = d.term
"""


def _exact_detector_sql(list_name: str) -> str:
    return _VALUES_SQL + f"""
SELECT DISTINCT v.value FROM vals v JOIN vocab d ON v.plain = d.term
WHERE d.semantic_type = '{list_name}'
"""


DETECT_BOROUGH_SQL = _exact_detector_sql("borough")
DETECT_AREA_OF_STUDY_SQL = _exact_detector_sql("area_of_study")
DETECT_CITY_AGENCY_SQL = _exact_detector_sql("city_agency")

DETECT_ZIP_SQL = _VALUES_SQL + """
SELECT value FROM vals
WHERE length(plain) IN (5, 9) AND regexp_full_match(plain, '[+-]?[0-9]{1,38}')
"""

DETECT_PHONE_SQL = _VALUES_SQL + r"""
SELECT value FROM vals
WHERE regexp_matches(plain, '^\(?[0-9]{3}\)?[-. ]?[0-9]{3}[-. ]?[0-9]{4}')
"""

DETECT_COLLEGE_SQL = _VALUES_SQL + """
, forms AS (
  SELECT value, replace(replace(plain, ',', ' '), '&', '') AS c FROM vals
  WHERE plain NOT IN ('', 'null', '-'))
SELECT value FROM forms
WHERE contains(c, 'university') OR (contains(c, 'college') AND NOT contains(c, 'school'))
"""
