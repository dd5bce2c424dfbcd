"""Complaint feed: time parsing, seasons and the ranked report."""

import datetime as dt

from pyspark.sql import functions as F

from lakelens.operators import seasonal as S
from lakelens.sources.requests import parse_request_time


def test_request_times(spark):
    cases = {
        "01/02/2019 12:00:00 AM": dt.datetime(2019, 1, 2, 0, 0),
        "01/02/2019 12:30:05 PM": dt.datetime(2019, 1, 2, 12, 30, 5),
        "12/31/2018 11:59:59 PM": dt.datetime(2018, 12, 31, 23, 59, 59),
        "01/01/1900 12:00:00 AM": dt.datetime(1900, 1, 1),
        "01/02/2019 15:04:05": None, "01/02/2019 13:04:05 PM": None, "1/2/2019 01:00:00 AM": None,
        "02/30/2019 01:00:00 AM": None, "": None, "null": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_request_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_seasonal_report_example(spark):
    # Made-up complaints for the test.
    rows = [("Heat", dt.datetime(2018, 12, 5), "BRONX"), ("Heat", dt.datetime(2019, 2, 28), "BRONX"),
            ("Noise", dt.datetime(2019, 3, 1), "BRONX"), ("Noise", dt.datetime(2019, 11, 30), "BRONX"),
            ("Noise", None, "BRONX"), (None, dt.datetime(2019, 7, 4), "BRONX"),
            ("Noise", dt.datetime(2019, 7, 4), "Unspecified")]
    events = spark.createDataFrame(rows, "complaint_type string, created_at timestamp_ntz, borough string")
    events = S.with_season(S.with_calendar(S.filter_by_area(events)))
    report = S.seasonal_report(events).collect()
    got = {(r["season"], r["rank"]): (r["complaint_type"], r["ct"]) for r in report}
    assert got == {("all", 1): ("Noise", 3), ("all", 2): ("Heat", 2), ("all", 3): (None, 0),
                   ("winter", 1): ("Heat", 2), ("spring", 1): ("Noise", 1),
                   ("summer", 1): (None, 0), ("fall", 1): ("Noise", 1)}
    lines = {r["season"]: r["line"] for r in S.report_lines(S.seasonal_report(events))
             .where(F.col("rank") == 1).collect()}
    assert lines["all"] == "Noise, 3" and lines["summer"] == "null, 0"


def test_report_files(spark, sf001, tmp_path):
    from lakelens.plans import requests
    out = str(tmp_path / "report")
    lines = requests.ranked_text_lines(spark, sf001, out)
    written = spark.read.text(out).count()
    assert written == lines.count()
    top = requests.complaint_top5_per_borough(spark, sf001)
    assert top.groupBy("borough").count().where(F.col("count") > 5).count() == 0


def test_seasons_sum_to_overall(spark, sf001):
    from lakelens.plans import requests
    report = requests.seasonal_complaint_report(spark, sf001)
    timed = requests._borough_seasons(spark, sf001).where(F.col("season").isNotNull())
    overall = S.category_counts(timed, ["borough"])
    seasons = (report.where(F.col("season") != "all").groupBy("borough", "complaint_type")
               .agg(F.sum("ct").alias("ct")))
    a = sorted(map(tuple, overall.select("borough", "complaint_type", "ct").collect()), key=repr)
    b = sorted(map(tuple, seasons.collect()), key=repr)
    assert a == b


def test_year_order(spark, sf001):
    from lakelens.plans import requests
    years = [r["year"] for r in requests.requests_by_year_desc(spark, sf001).select("year").collect()]
    known = [y for y in years if y is not None]
    assert known == sorted(known, reverse=True)
    assert all(y is None for y in years[len(known):])


def test_request_times_are_matched_once():
    read = str(parse_request_time(F.col("t"))).lower()
    assert read.count("rlike") == 1 and "regexp_extract" not in read
