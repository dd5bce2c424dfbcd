"""Clean complaint rows, response times and the forecast against plain Python."""

import collections
import datetime as dt
import json
import math
import re

import pytest
from lakelens.plans import requests
from lakelens.sources.requests import parse_service_requests

FIELDS = ("unique_key long, created_date string, closed_date string, agency string, complaint_type string, "
          "descriptor string, location_type string, incident_zip string, incident_address string, "
          "street_name string, city string, status string, borough string, latitude double, longitude double")
BOROUGHS = {"BROOKLYN", "QUEENS", "MANHATTAN", "BRONX", "STATEN ISLAND"}


def clean_by_hand(raw):
    """``raw`` rows are dicts with parsed times; returns clean rows by key."""
    once = {r["unique_key"]: r for r in raw}
    no_time = dt.datetime(1900, 1, 1)

    def text(value):
        value = value.strip() if value is not None else None
        return None if value in ("", "null") else value

    spelt = collections.Counter(t for r in once.values() if (t := text(r["complaint_type"])))
    chosen = {}
    for spelling, n in sorted(spelt.items(), key=lambda x: (-x[1], x[0])):
        chosen.setdefault(spelling.lower(), spelling)
    out = {}
    for key, r in once.items():
        row = {c: text(v) if isinstance(v, str) else v for c, v in r.items()}
        for c in ("created_at", "closed_at"):
            row[c] = None if row[c] == no_time else row[c]
        if row["created_at"] is None:
            continue
        if row["closed_at"] and row["closed_at"] < row["created_at"]:
            row["closed_at"] = None
        row["complaint_type"] = chosen.get((row["complaint_type"] or "").lower())
        area = (row["borough"] or "").upper()
        row["borough"] = area if area in BOROUGHS else None
        code = re.fullmatch(r"([0-9]{5})(-?[0-9]{4})?", row["incident_zip"] or "")
        row["incident_zip"] = code and code[1]
        lat, lon = row["latitude"], row["longitude"]
        if not lat or not lon or not abs(lat) <= 90 or not abs(lon) <= 180:
            row["latitude"] = row["longitude"] = None
        out[key] = tuple(row.values())
    return out


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return [r.asDict() for r in requests.clean_service_requests(spark, sf001).collect()]


def test_clean_table_matches_plain_python(spark, sf001, clean_rows):
    raw = [r.asDict() for r in requests.parse_service_requests(spark, sf001).collect()]
    assert {r["unique_key"]: tuple(r.values()) for r in clean_rows} == clean_by_hand(raw)


def test_clean_table_rerun_replaces_its_output(spark, sf001, clean_rows, tmp_path):
    out = str(tmp_path / "clean")
    for _ in range(2):
        assert requests.clean_service_requests(spark, sf001, out).count() == len(clean_rows)
    report = json.loads(spark.read.text(f"{out}/report").first()[0])
    aside = spark.read.parquet(f"{out}/set_aside")
    assert report["set_aside"] == aside.count() > 0 and "created_date" in aside.columns
    assert report["rows_read"] == report["copies_dropped"] + report["set_aside"] + len(clean_rows)


def test_response_times_match_sorted_durations(spark, sf001, clean_rows):
    groups = collections.defaultdict(list)
    for r in clean_rows:
        if r["borough"]:
            groups[r["borough"], r["complaint_type"]].append(r["closed_at"] and (r["closed_at"] - r["created_at"]).total_seconds())
    got = {tuple(r)[:2]: tuple(r)[2:] for r in requests.complaint_response_times(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for key, times in groups.items():
        closed = sorted(t / 3600 for t in times if t is not None)
        want = [closed[math.ceil(len(closed) * a / b) - 1] if closed else None for a, b in ((1, 2), (9, 10))]
        assert got[key] == (len(times), len(closed), *want)
