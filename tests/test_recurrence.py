"""Backlog, returning problems and hotspots against plain Python."""

import collections
import datetime as dt
import math
import os
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lakelens.operators import recurrence
from lakelens.plans import requests

FIELDS = ("agency string, status string, created_at timestamp_ntz, closed_at timestamp_ntz, borough string, "
          "complaint_type string, incident_address string, latitude double, longitude double")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def clean_rows(spark, root):
    return requests.clean_service_requests(spark, root).collect()


def backlog_by_hand(rows):
    kept = [r for r in rows if r.agency is not None and not (r.closed_at is None and (r.status or "").lower() == "closed")]
    opened = collections.Counter((r.agency, r.created_at.date()) for r in kept)
    closed = collections.Counter((r.agency, r.closed_at.date()) for r in kept if r.closed_at)
    days = [d for _, d in opened]
    out = set()
    for agency in {r.agency for r in kept}:
        day, n_open = min(days), 0
        while day <= max(days):
            n_open += opened[agency, day] - closed[agency, day]
            out.add((agency, day, opened[agency, day], closed[agency, day], n_open))
            day += dt.timedelta(1)
    return out


def series_by_hand(rows):
    problems = collections.defaultdict(list)
    for r in rows:
        if r.borough and r.complaint_type and r.incident_address is not None:
            address = " ".join(w for w in r.incident_address.lower().split(" ") if w)
            problems[r.borough, r.complaint_type, address].append((r.created_at, r.closed_at))
    out = set()
    for key, times in problems.items():
        times.sort(key=lambda t: t[0])
        runs = [[times[0]]]
        for t in times[1:]:
            if t[0] - runs[-1][-1][0] <= dt.timedelta(days=30):
                runs[-1].append(t)
            else:
                runs.append([t])
        for run in runs:
            if len(run) > 1:
                close = min((c for _, c in run if c), default=None)
                out.add((*key, run[0][0], run[-1][0], len(run), sum(close is not None and t > close for t, _ in run)))
    return out


def hotspots_by_hand(rows):
    def cell(x):
        return math.floor(Decimal(repr(x)) * 100)
    at = collections.Counter((r.complaint_type, cell(r.latitude), cell(r.longitude)) for r in rows
                             if r.complaint_type is not None and r.latitude is not None and r.longitude is not None)
    in_cell, of_type = collections.Counter(), collections.Counter()
    for (kind, *place), n in at.items():
        in_cell[tuple(place)] += n
        of_type[kind] += n
    total = sum(at.values())
    hot = {k for k, n in at.items() if n >= 3 and Fraction(n, in_cell[k[1:]]) >= 2 * Fraction(of_type[k[0]], total)}
    out = {}
    while hot:
        area, ahead = [], [min(hot)]
        hot.remove(ahead[0])
        while ahead:
            kind, lat, lon = ahead.pop()
            area.append((kind, lat, lon))
            near = {(kind, lat + a, lon + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & hot
            hot -= near
            ahead += near
        n = sum(at[c] for c in area)
        ratio = Fraction(n, sum(in_cell[c[1:]] for c in area)) / Fraction(of_type[area[0][0]], total)
        out[min(area)] = (len(area), n, pytest.approx(float(ratio)))
    return out


def test_backlog_of_the_feed(spark, root, clean_rows):
    got = [tuple(r) for r in requests.complaint_backlog(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == backlog_by_hand(clean_rows)


def test_returning_problems_of_the_feed(spark, root, clean_rows):
    got = [tuple(r) for r in requests.repeat_complaints(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == series_by_hand(clean_rows)


def test_hotspots_of_the_feed(spark, root, clean_rows):
    rows = requests.complaint_hotspots(spark, root).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) and got == hotspots_by_hand(clean_rows)


def made_up_requests(spark):
    """Requests made up for the test: gaps of exactly 30 days, odd closings and cells around zero."""
    start = dt.datetime(1969, 11, 20, 12)
    rows = []
    for i, days in enumerate([0, 30, 60, 90.00002, 100, 100, 200, 229.5, 259.5, 400]):
        created = start + dt.timedelta(days=days)
        for address in ("1  Main ST", "1 main st")[: 1 + i % 2]:
            rows.append(("A" if i % 3 else "B", "CLOSED" if i % 4 == 0 else "Open", created,
                         created + dt.timedelta(days=5) if i % 3 == 1 else None, "BRONX", "Heat", address,
                         (i - 4) / 200, 40.58))
    rows += [("C", None, start, start, "BRONX", "Noise", None, -1e-30, 40.58), ("C", None, start, None, None, "Noise", "x", 1e-30, 40.58)] * 4
    rows += [(None, None, start, None, "BRONX", None, "x", 0.29, 1.0)] * 30 + [("D", "x", start, None, "BRONX", "Dirt", "y", 0.29, -73.941)] * 30
    return spark.createDataFrame(rows, FIELDS)


def test_edges_of_spans_and_cells(spark):
    df = made_up_requests(spark)
    rows = df.collect()
    assert {tuple(r) for r in recurrence.daily_backlog(df).collect()} == backlog_by_hand(rows)
    series = {tuple(r) for r in recurrence.repeat_series(df).collect()}
    assert series == series_by_hand(rows)
    assert sorted(s[5] for s in series if s[1] == "Heat") == [2, 4, 4, 5]
    spots = {tuple(r)[:3]: tuple(r)[3:] for r in recurrence.hotspots(df).collect()}
    assert spots == hotspots_by_hand(rows) and ("Noise", -1, 4058) in spots


def test_no_requests(spark):
    none = made_up_requests(spark).where(F.lit(False))
    for job in (recurrence.daily_backlog, recurrence.repeat_series, recurrence.hotspots):
        assert job(none).count() == 0
