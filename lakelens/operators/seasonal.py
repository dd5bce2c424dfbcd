"""Event categories by area and season.

All rankings come from one aggregate: each event is counted once for the
``all`` slice and once for its season (an ``explode`` of two labels, the same
expansion grouping sets use), then grouped by ``(area, season, category)``.
That is a single partial-then-final aggregate, so a category holding a large
share of the events costs one row per map task in the shuffle. The ranking
window is keyed by ``(area, season)`` and holds one row per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The five boroughs, written as the feed writes them; matching is exact.
BOROUGHS = ["BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND", "BRONX"]

# Months of each season; years are not considered (December and the
# following January are both winter).
SEASON_MONTHS = {"winter": (12, 1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8),
                 "fall": (9, 10, 11)}

ALL_SEASONS = "all"


def season_of(month: Column) -> Column:
    """Season name of a month number; null for a null month."""
    out = None
    for name, months in SEASON_MONTHS.items():
        hit = month.isin(*months)
        out = F.when(hit, F.lit(name)) if out is None else out.when(hit, F.lit(name))
    return out


def filter_by_area(events: DataFrame, area_col: str = "borough",
                   areas: list[str] | None = BOROUGHS) -> DataFrame:
    """Keep events whose area equals one of ``areas`` exactly (all when ``None``)."""
    if areas is None:
        return events
    return events.where(F.col(area_col).isin(*areas))


def with_calendar(events: DataFrame, ts_col: str = "created_at") -> DataFrame:
    """Add ``year`` and ``month`` of the event time (null when the time is null)."""
    return events.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col))


def with_season(events: DataFrame, month_col: str = "month") -> DataFrame:
    """Add ``season`` from the month number."""
    return events.withColumn("season", season_of(F.col(month_col)))


def category_counts(events: DataFrame, keys: list[str], category: str = "complaint_type",
                    ) -> DataFrame:
    """Events per ``keys`` and category; a null category is its own group with 0.

    ``ct`` counts the events whose category is not null, as SQL ``count(col)``.
    """
    return (events.groupBy(*keys, category)
            .agg(F.count(category).alias("ct")))


def rank_within(counts: DataFrame, slice_cols: list[str], category: str = "complaint_type",
                k: int | None = None) -> DataFrame:
    """Rank categories in each slice by ``ct`` descending, then name (null last)."""
    w = Window.partitionBy(*slice_cols).orderBy(F.col("ct").desc(),
                                                F.col(category).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def seasonal_counts(events: DataFrame, area: str = "borough", category: str = "complaint_type",
                    season: str = "season") -> DataFrame:
    """Counts per area, season (``all`` or a season name) and category.

    An event with a null season counts in ``all`` only.
    """
    expanded = (events.select(area, category,
                              F.explode(F.array(F.lit(ALL_SEASONS), F.col(season)))
                              .alias("slice"))
                .where(F.col("slice").isNotNull()))
    return (category_counts(expanded, [area, "slice"], category)
            .withColumnRenamed("slice", "season"))


def seasonal_report(events: DataFrame, area: str = "borough",
                    category: str = "complaint_type") -> DataFrame:
    """``(area, season, rank, category, ct)`` for every area, overall and per season."""
    counts = seasonal_counts(events, area, category)
    return (rank_within(counts, [area, "season"], category)
            .select(area, "season", "rank", category, "ct"))


def report_lines(report: DataFrame, category: str = "complaint_type") -> DataFrame:
    """Render each ranked row as ``<category>, <count>``; a null category as ``null``."""
    line = F.concat(F.coalesce(F.col(category), F.lit("null")), F.lit(", "),
                    F.col("ct").cast("string"))
    return report.select("borough", "season", "rank", line.alias("line"))


def write_report_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the lines as text, one folder per borough and season, in rank order.

    Rows are clustered by slice and sorted by rank within each task, so each
    slice's file lists its ranking in order. The whole folder is replaced, so a
    slice that has no rows any more leaves nothing behind.
    """
    (lines.repartition("borough", "season")
     .sortWithinPartitions("borough", "season", "rank")
     .select("borough", "season", "line")
     .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("borough", "season").text(path))
