"""Complaint-feed jobs: each reads ``service_requests`` under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators import cleaning, forecast, recurrence
from lakelens.operators import seasonal as S
from lakelens.session import cut_lineage, fresh_work_path
from lakelens.sources.requests import parse_service_requests as parse
from lakelens.sources.requests import read_request_file
from lakelens.sources.tables import read_table


def parse_service_requests(spark: SparkSession, root: str) -> DataFrame:
    """The feed as typed rows: 12-hour times parsed, the word null made missing."""
    return parse(read_table(spark, root, "service_requests"))


def load_request_file(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Typed complaint rows of a tab-separated file or folder with headings.

    Lines without a readable key are written as text to ``<out>/set_aside``,
    and the number of lines read to ``<out>/rows_read``. ``out`` is by default
    a new folder inside the session's checkpoint folder.
    """
    out = out or fresh_work_path(spark, "request-file")
    raw = read_request_file(spark, path)
    raw.where(F.col("unique_key").isNull()).select("line").write.mode("overwrite").text(f"{out}/set_aside")
    raw.agg(F.count(F.lit(1)).alias("rows_read")).write.mode("overwrite").json(f"{out}/rows_read")
    return parse(raw.where(F.col("unique_key").isNotNull()))


def requests_in_boroughs(spark: SparkSession, root: str) -> DataFrame:
    """Key, type, time and borough of the complaints of the five boroughs."""
    return _in_boroughs(spark, root).select("unique_key", "complaint_type", "created_at", "borough")


def _in_boroughs(spark: SparkSession, root: str) -> DataFrame:
    """Complaints of the five boroughs, matched exactly as written.

    The word ``null`` is not a borough, so the borough test runs on the raw
    column, where it reaches the parquet scan as a pushed filter.
    """
    raw = S.filter_by_area(read_table(spark, root, "service_requests"))
    return parse(raw)


def request_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each complaint's type, time and borough with the year and month it was made."""
    return S.with_calendar(parse_service_requests(spark, root)).select(
        "unique_key", "complaint_type", "created_at", "borough", "year", "month")


def request_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Each complaint with the season of its creation month, all years pooled."""
    return S.with_season(request_calendar(spark, root)).select(
        "unique_key", "complaint_type", "borough", "month", "season")


def _borough_seasons(spark: SparkSession, root: str) -> DataFrame:
    return S.with_season(S.with_calendar(requests_in_boroughs(spark, root)))


def category_counts_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Complaints of each type in each of the five boroughs."""
    return S.category_counts(requests_in_boroughs(spark, root), ["borough"]).select(
        "borough", "complaint_type", F.col("ct").cast("bigint").alias("ct"))


def category_counts_by_area_season(spark: SparkSession, root: str) -> DataFrame:
    """Complaints of each type in each borough and season (null seasons left out)."""
    events = _borough_seasons(spark, root).where(F.col("season").isNotNull())
    return S.category_counts(events, ["borough", "season"]).select(
        "borough", "season", "complaint_type", F.col("ct").cast("bigint").alias("ct"))


def _report(spark: SparkSession, root: str) -> DataFrame:
    return S.seasonal_report(_borough_seasons(spark, root))


def write_complaint_report(feed: DataFrame, out: str) -> DataFrame:
    """Complaint types ranked by count per borough, overall (``all``) and per season.

    ``feed`` holds raw complaint rows. Each ranking is also written as text
    lines under ``<out>/rankings``, and the number of feed rows read under
    ``<out>/rows_read``.
    """
    events = parse(S.filter_by_area(feed)).select("complaint_type", "created_at", "borough")
    report = cut_lineage(S.seasonal_report(S.with_season(S.with_calendar(events))))
    S.write_report_lines(S.report_lines(report), f"{out}/rankings")
    (feed.agg(F.count(F.lit(1)).alias("rows_read"))
     .write.mode("overwrite").json(f"{out}/rows_read"))
    return report


def seasonal_complaint_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank the complaints of the feed table under ``root`` (see ``write_complaint_report``).

    ``out`` is by default a new folder inside the session's checkpoint folder.
    """
    return write_complaint_report(read_table(spark, root, "service_requests"),
                                  out or fresh_work_path(spark, "complaint-report"))


def ranked_text_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The report as ``<type>, <count>`` lines, also written as text per borough and season.

    ``out`` is the folder to write; by default a new folder inside the
    session's checkpoint folder.
    """
    lines = S.report_lines(_report(spark, root))
    S.write_report_lines(lines, out or fresh_work_path(spark, "complaint-report"))
    return lines


def complaint_top5_per_borough(spark: SparkSession, root: str) -> DataFrame:
    """The five most common complaint types of each borough over all time."""
    report = _report(spark, root)
    return (report.where((F.col("season") == S.ALL_SEASONS) & (F.col("rank") <= 5))
            .select("borough", "rank", "complaint_type", "ct"))


def rank_categories(spark: SparkSession, root: str) -> DataFrame:
    """Complaint types ranked by count within each borough and year, with no limit."""
    events = S.with_calendar(requests_in_boroughs(spark, root)).where(F.col("year").isNotNull())
    counts = S.category_counts(events, ["borough", "year"])
    return (S.rank_within(counts, ["borough", "year"])
            .select("borough", "year", "rank", "complaint_type",
                    F.col("ct").cast("bigint").alias("ct")))


def requests_by_year_desc(spark: SparkSession, root: str) -> DataFrame:
    """Complaints with year and month, latest year first (no year last).

    A global sort. A year has only a few distinct values, so the request key
    is a second sort key: the range partitioner then cuts one year into many
    tasks instead of sending each year to a single task.
    """
    return request_calendar(spark, root).orderBy(F.col("year").desc_nulls_last(),
                                                 F.col("unique_key"))


def clean_service_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feed as a clean table of requests, each once, and return it.

    ``<out>/requests`` holds the clean rows, ``<out>/set_aside`` the requests
    without a usable creation time, as they were sent, and ``<out>/report`` how
    many rows were read, dropped as re-sent copies, and set aside. A rerun
    replaces all three. ``out`` is by default a new folder inside the session's
    checkpoint folder.
    """
    out = out or fresh_work_path(spark, "clean-requests")
    raw = read_table(spark, root, "service_requests")
    once = cut_lineage(cleaning.each_request_once(raw))  # read four times below
    cleaning.clean_requests(once).write.mode("overwrite").parquet(f"{out}/requests")
    cleaning.set_aside(once).write.mode("overwrite").parquet(f"{out}/set_aside")
    clean, aside = spark.read.parquet(f"{out}/requests"), spark.read.parquet(f"{out}/set_aside")
    read, kept, put_aside = raw.count(), clean.count(), aside.count()
    (spark.createDataFrame([(read, read - kept - put_aside, put_aside)],
                           "rows_read long, copies_dropped long, set_aside long")
     .coalesce(1).write.mode("overwrite").json(f"{out}/report"))
    return clean


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_requests(cleaning.each_request_once(read_table(spark, root, "service_requests")))


def complaint_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours until complaints of each type are closed in each borough: the median and the slow tail."""
    located = _clean(spark, root).where(F.col("borough").isNotNull())
    return cleaning.response_times(located, {"median_hours": (1, 2), "p90_hours": (9, 10)})


def complaint_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast the latest year's complaints per borough, season and type from the years before.

    Also writes the forecast of the year after (``<out>/next_year``), learned
    from all years, the model of the latest year's forecast (``<out>/model``)
    and its error beside that of repeating the year before (``<out>/errors``).
    ``out`` is by default a new folder inside the session's checkpoint folder.
    """
    out = out or fresh_work_path(spark, "complaint-forecast")
    requests = S.with_season(S.with_calendar(_clean(spark, root)))
    counts = cut_lineage(forecast.yearly_counts(requests))
    first, latest = counts.agg(F.min("year"), F.max("year")).first()
    counts = counts.where(F.col("borough").isNotNull() & F.col("complaint_type").isNotNull())
    if latest is None:
        return forecast.predict(forecast.fit(counts, 0, 0))
    forecast.fit(counts, first, latest).write.mode("overwrite").parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    forecast.errors(model, counts, latest).coalesce(1).write.mode("overwrite").json(f"{out}/errors")
    next_year = forecast.predict(forecast.fit(counts, first, latest + 1))
    next_year.write.mode("overwrite").parquet(f"{out}/next_year")
    return forecast.predict(model)


def complaint_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Complaints each agency opened, closed and still had open on every day of the feed."""
    return recurrence.daily_backlog(_clean(spark, root))


def repeat_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Problems that keep coming back: complaints of one type at one address within 30 days of each other."""
    return recurrence.repeat_series(_clean(spark, root))


def complaint_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Areas in which a complaint type has at least twice its share of all complaints."""
    return recurrence.hotspots(_clean(spark, root))


# Reference SQL (DuckDB) for the jobs above; the tests compare against it.
_TIME_SQL = """CASE WHEN regexp_full_match({c},
                   '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)')
              THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"""

_PARSED_SQL = """
WITH parsed AS (
  SELECT unique_key, NULLIF(complaint_type, 'null') AS complaint_type,
         NULLIF(borough, 'null') AS borough,
         """ + _TIME_SQL.format(c="created_date") + """ AS created_at
  FROM service_requests),
cal AS (
  SELECT *, CAST(year(created_at) AS INTEGER) AS year,
         CAST(month(created_at) AS INTEGER) AS month FROM parsed),
sea AS (
  SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
                 WHEN month IN (6, 7, 8) THEN 'summer' WHEN month IN (9, 10, 11) THEN 'fall'
            END AS season FROM cal),
boro AS (
  SELECT * FROM sea
  WHERE borough IN ('BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND', 'BRONX'))
"""

REQUEST_SEASONS_SQL = _PARSED_SQL + """
SELECT unique_key, complaint_type, borough, month, season FROM sea
"""

CATEGORY_COUNTS_BY_AREA_SQL = _PARSED_SQL + """
SELECT borough, complaint_type, CAST(count(complaint_type) AS BIGINT) AS ct
FROM boro GROUP BY borough, complaint_type
"""

CATEGORY_COUNTS_BY_AREA_SEASON_SQL = _PARSED_SQL + """
SELECT borough, season, complaint_type, CAST(count(complaint_type) AS BIGINT) AS ct
FROM boro WHERE season IS NOT NULL GROUP BY borough, season, complaint_type
"""

RANK_CATEGORIES_SQL = _PARSED_SQL + """
, counts AS (
  SELECT borough, year, complaint_type, count(complaint_type) AS ct
  FROM boro WHERE year IS NOT NULL GROUP BY borough, year, complaint_type)
SELECT borough, year,
       CAST(row_number() OVER (PARTITION BY borough, year
            ORDER BY ct DESC, complaint_type COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank,
       complaint_type, CAST(ct AS BIGINT) AS ct
FROM counts
"""

PARSE_SERVICE_REQUESTS_SQL = """
SELECT unique_key,
       """ + _TIME_SQL.format(c="NULLIF(created_date, 'null')") + """ AS created_at,
       """ + _TIME_SQL.format(c="NULLIF(closed_date, 'null')") + """ AS closed_at,
       NULLIF(agency, 'null') AS agency, NULLIF(complaint_type, 'null') AS complaint_type,
       NULLIF(descriptor, 'null') AS descriptor, NULLIF(location_type, 'null') AS location_type,
       NULLIF(incident_zip, 'null') AS incident_zip,
       NULLIF(incident_address, 'null') AS incident_address,
       NULLIF(street_name, 'null') AS street_name, NULLIF(city, 'null') AS city,
       NULLIF(borough, 'null') AS borough, latitude, longitude, NULLIF(status, 'null') AS status
FROM service_requests
"""

REQUEST_CALENDAR_SQL = _PARSED_SQL + """
SELECT unique_key, complaint_type, created_at, borough, year, month FROM cal
"""

SEASONAL_COMPLAINT_REPORT_SQL = _PARSED_SQL + """
, slices AS (
  SELECT borough, 'all' AS season, complaint_type FROM boro
  UNION ALL
  SELECT borough, season, complaint_type FROM boro WHERE season IS NOT NULL),
counts AS (
  SELECT borough, season, complaint_type, count(complaint_type) AS ct
  FROM slices GROUP BY ALL)
SELECT borough, season,
       CAST(row_number() OVER (PARTITION BY borough, season
            ORDER BY ct DESC, complaint_type COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank,
       complaint_type, CAST(ct AS BIGINT) AS ct
FROM counts
"""

COMPLAINT_TOP5_PER_BOROUGH_SQL = """
SELECT borough, rank, complaint_type, ct FROM (""" + SEASONAL_COMPLAINT_REPORT_SQL + """)
WHERE season = 'all' AND rank <= 5
"""
