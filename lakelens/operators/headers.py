"""Column names: compact matching keys and a type guess from the name alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.functions.forms import strip
from lakelens.functions.similarity import partial_score

# Tokens that are numbers: optional sign, digits, optional point and digits.
NUMBER_TOKEN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# The type phrases a column name is compared with, as written.
TYPE_PHRASES = [
    "Person name (Last name, First name, Middle name, Full name)", "Business name",
    "Phone Number", "Address", "Street name", "City", "Neighborhood", "Latitude Longitude",
    "Zip", "Borough", "School name", "Color", "Car make", "City agency", "Areas of study",
    "Subjects", "School Levels", "College/University names", "Websites",
    "Building Classification", "Vehicle Type", "Type of location"]


def header_keys(columns: DataFrame) -> DataFrame:
    """Add ``header_key``: the trimmed name split at ``_``, number tokens dropped,
    the rest joined with no separator and lowercased (``Phone_Number_1`` -> ``phonenumber``).
    """
    parts = F.split(strip(F.col("column_name")), "_", -1)
    kept = F.filter(parts, lambda t: ~t.rlike(NUMBER_TOKEN))
    return columns.select("dataset_id", "column_pos", "column_name",
                          F.lower(F.array_join(kept, "")).alias("header_key"))


def guess_header_types(keys: DataFrame) -> DataFrame:
    """Best type phrase for each header key by the partial-match score; no threshold.

    The 22 phrases are a literal array scored inside one expression per key
    (``array_max`` over ``transform``), so no join is needed. Ties go to the
    greatest phrase string.
    """
    phrases = F.array(*[F.lit(p) for p in TYPE_PHRASES])
    scored = F.transform(phrases, lambda p: F.struct(
        partial_score(F.col("header_key"), F.lower(p)).alias("score"), p.alias("phrase")))
    return (keys.select("dataset_id", "column_pos", "header_key",
                        F.array_max(scored).alias("_b"))
            .select("dataset_id", "column_pos", "header_key",
                    F.col("_b.phrase").alias("guess"), F.col("_b.score").cast("int").alias("score")))
