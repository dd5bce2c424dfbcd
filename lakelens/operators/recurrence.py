"""How complaints pile up: the open backlog by day, problems that return, and local hotspots.

All functions take clean rows of :func:`lakelens.operators.cleaning.clean_requests`,
each request once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.operators.components import connected_components
from lakelens.session import cut_lineage

CLOSED = "closed"


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Requests opened, closed and still open per agency at the end of every day.

    The days run without gaps from the first to the last creation. Requests
    said to be closed, but without a closing time, are left out; so are those
    without an agency.
    """
    ended_unknown = F.col("closed_at").isNull() & F.coalesce(F.lower("status") == CLOSED, F.lit(False))
    events = requests.where(F.col("agency").isNotNull() & ~ended_unknown).select("agency", F.inline(F.array(
        F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date("closed_at").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    days = cut_lineage(events.where(F.col("day").isNotNull()).groupBy("agency", "day")
                       .agg(F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed")))
    first, last = days.where(F.col("n_opened") > 0).agg(F.min("day"), F.max("day")).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    every_day = days.select("agency").distinct().select("agency", calendar.alias("day"))
    so_far = Window.partitionBy("agency").orderBy("day")
    return (every_day.join(days, ["agency", "day"], "left").fillna(0, ["n_opened", "n_closed"])
            .withColumn("n_open", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far)))


def repeat_series(requests: DataFrame, days: int = 30) -> DataFrame:
    """Series of complaints of one type at one address, each at most ``days`` after the one before.

    Addresses are compared lowercased, with each run of spaces as one space.
    ``n_after_close`` counts the requests made after the earliest closing in
    the series. Single requests are no series.

    Requests in one span of ``days`` always follow each other closely enough.
    They are first summed per span, so the series are found from one row per
    span, however many requests an address has.
    """
    problem = ["borough", "complaint_type", "incident_address"]
    address = F.regexp_replace(F.lower("incident_address"), " +", " ")
    located = requests.withColumn("incident_address", address).dropna(subset=problem)
    since = (F.col("created_at") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    span = F.floor(since.cast("bigint") / (days * 86400))
    times = cut_lineage(located.groupBy(*problem, span.alias("span"), "created_at")
                        .agg(F.count(F.lit(1)).alias("n"), F.min("closed_at").alias("closed_at")))
    spans = times.groupBy(*problem, "span").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.sum("n").alias("n"), F.min("closed_at").alias("closed_at"))
    in_order = Window.partitionBy(*problem).orderBy("span")
    gap = F.col("first_at") - F.lag("last_at").over(in_order)
    starts = F.coalesce((gap > F.expr(f"interval '{days}' day")).cast("int"), F.lit(0))
    placed = spans.withColumn("starts", starts).withColumn("series", F.sum("starts").over(in_order))
    series = Window.partitionBy(*problem, "series")
    placed = (placed.withColumns({"n_requests": F.sum("n").over(series), "first_close": F.min("closed_at").over(series),
                                  "series_from": F.min("first_at").over(series),
                                  "series_to": F.max("last_at").over(series)})
              .where(F.col("n_requests") > 1)
              .select(*problem, "span", "series_from", "series_to", "n_requests", "first_close"))
    late = F.when(F.col("created_at") > F.col("first_close"), F.col("n")).otherwise(0)
    return (times.drop("closed_at").join(placed, [*problem, "span"])
            .groupBy(*problem, F.col("series_from").alias("first_at"), F.col("series_to").alias("last_at"), "n_requests")
            .agg(F.sum(late).alias("n_after_close")))


def map_cell(degrees: Column) -> Column:
    """Hundredths of a degree, rounded down, as the shortest decimal text of the number has them."""
    tiny = F.when(degrees < 0, -1).otherwise(0)  # too close to zero for the decimal's places
    return F.when(F.abs(degrees) < 0.001, tiny).otherwise(F.floor(degrees.cast("decimal(38,24)") * 100)).cast("int")


def hotspots(requests: DataFrame, times_usual: int = 2, min_requests: int = 3) -> DataFrame:
    """Adjoining map cells in which a complaint type has at least ``times_usual`` its overall share.

    A cell is a hundredth of a degree wide and high, and needs ``min_requests``
    requests of the type. Hot cells of a type that touch, corners included,
    form one hotspot, named by its least cell. ``ratio`` is the type's share in
    the hotspot over its share of all requests.

    Everything after the first count works on one row per type and cell.
    """
    located = requests.dropna(subset=["complaint_type", "latitude", "longitude"])
    counts = cut_lineage(located.groupBy("complaint_type", map_cell(F.col("latitude")).alias("lat"),
                                         map_cell(F.col("longitude")).alias("lon")).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    in_cell = counts.groupBy("lat", "lon").agg(F.sum("n").alias("n_cell"))
    of_type = counts.groupBy("complaint_type").agg(F.sum("n").alias("n_type"))

    def exact(x: Column) -> Column:  # products of two counts may exceed 64 bits
        return x.cast("decimal(18,0)")

    hot = cut_lineage(
        counts.where(F.col("n") >= min_requests).join(in_cell, ["lat", "lon"]).join(of_type, "complaint_type")
        .where(exact(F.col("n")) * exact(F.lit(total))
               >= exact(F.col("n_type") * times_usual) * exact(F.col("n_cell")))
        .withColumn("cell", F.struct("complaint_type", "lat", "lon")))
    ahead = F.array(*[F.struct("complaint_type", (F.col("lat") + a).alias("lat"), (F.col("lon") + b).alias("lon"))
                      for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    touching = (hot.select("cell", F.explode(ahead).alias("next"))
                .join(hot.select(F.col("cell").alias("next")), "next").select("cell", "next"))
    areas = connected_components(touching)
    ratio = (F.sum("n") / F.sum("n_cell")) / (F.first("n_type") / F.lit(total))
    return (hot.join(areas, F.col("cell") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "cell").alias("area"))
            .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_requests"), ratio.alias("ratio"))
            .select("area.complaint_type", F.col("area.lat").alias("cell_lat"), F.col("area.lon").alias("cell_lon"),
                    "n_cells", "n_requests", "ratio"))
