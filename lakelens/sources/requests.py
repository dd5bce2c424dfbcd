"""The complaint feed: service requests with 12-hour request times.

``parse_service_requests`` turns the raw feed (all strings but the key and the
coordinates) into typed rows: the word ``null`` becomes a missing value and
the request times are parsed from ``MM/dd/yyyy hh:mm:ss a`` into wall-clock
``TIMESTAMP_NTZ`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakelens.sources.files import read_headed_files

# The layout of request times: two-digit month and day, four-digit year,
# hour 01-12, minutes and seconds, then AM or PM.
TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"

# The word that stands for a missing value in the feed.
NULL_TOKEN = "null"

REQUEST_COLUMNS = [
    "unique_key", "created_at", "closed_at", "agency", "complaint_type", "descriptor",
    "location_type", "incident_zip", "incident_address", "street_name", "city", "borough",
    "latitude", "longitude", "status"]


RAW_TEXTS = ["created_date", "closed_date", *[c for c in REQUEST_COLUMNS[3:] if c not in ("latitude", "longitude")]]


def parse_request_time(text: Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` into a ``TIMESTAMP_NTZ``; null if it does not fit.

    12 AM is midnight and 12 PM noon. The pattern is checked once and fixes the
    place of every field; 24-hour times, empty text and impossible days give null.
    """
    def part(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    hour = part(12) % 12 + F.when(F.substring(text, 21, 2) == "PM", 12).otherwise(0)
    return F.when(text.rlike(TIME_PATTERN), F.try_make_timestamp_ntz(
        part(7, 4), part(1), part(4), hour, part(15), part(18).cast("decimal(8,6)")))


def null_token_to_null(df: DataFrame, token: str = NULL_TOKEN) -> DataFrame:
    """Replace the exact string ``token`` with null in every string column."""
    return df.select(*[
        F.when(F.col(f.name) != token, F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def parse_service_requests(raw: DataFrame) -> DataFrame:
    """Typed complaint rows, one per input row (re-sent copies included)."""
    clean = null_token_to_null(raw)
    return clean.select(
        F.col("unique_key").cast("bigint").alias("unique_key"),
        parse_request_time(F.col("created_date")).alias("created_at"),
        parse_request_time(F.col("closed_date")).alias("closed_at"),
        "agency", "complaint_type", "descriptor", "location_type", "incident_zip",
        "incident_address", "street_name", "city", "borough",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"), "status")


def read_request_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed rows of a tab-separated complaint file or folder, compressed or not, with its ``line``.

    Columns are found by the headings of each file, whatever their order and
    case: ``Created Date`` is ``created_date``. Further columns are ignored,
    and a missing one is null. Quotes mean nothing, and text is kept exactly;
    an empty field is null. So is a number that can't be read, the key included.
    """
    headings = F.transform(F.split("header", "\t", -1), lambda h: F.replace(F.lower(F.trim(h)), F.lit(" "), F.lit("_")))
    places = {f"at_{c}": F.nullif(F.array_position(headings, F.lit(c)).cast("int"), F.lit(0)) - 1
              for c in ("unique_key", *RAW_TEXTS, "latitude", "longitude")}

    def field(name: str) -> Column:
        return F.nullif(F.get("fields", F.col(f"at_{name}")), F.lit(""))

    lines = read_headed_files(spark, path, of_header=places)[1]
    rows = lines.select("line", *places, F.split("line", "\t", -1).alias("fields"))
    key = field("unique_key")
    return rows.select(
        F.when(key.rlike(r"\A-?[0-9]+\z"), key.try_cast("bigint")).alias("unique_key"),
        *[field(c).alias(c) for c in RAW_TEXTS],
        *[field(c).try_cast("double").alias(c) for c in ("latitude", "longitude")], "line")
