"""Cell typing: hand cases and a brute-force check of the date layouts."""

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F

from lakelens.functions.types import DATE_LAYOUTS, with_cell_types


def _typed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = with_cell_types(df).collect()
    return {r["value"]: r for r in rows}


def test_fixture_cases(spark):
    cases = {
        "2019-03-07": "Date/Time", "7.3.2019": "Date/Time", "3/7/2019": "Date/Time",
        "25/12/2019": "Date/Time", "7 3 2019": "Date/Time", "201903": "Date/Time",
        "10001": "Date/Time", "1/2": "Date/Time", "12-25": "Date/Time",
        "10010": "Integer", "201913": "Integer", "2019": "Integer", "20190307": "Integer",
        "007": "Integer", "-5": "Integer", "1.0": "Real", ".5": "Real", "1e3": "Real",
        "5.": "Real", "2019-02-30": "Text", "29/2": "Text", "1-2-3": "Text",
        "2019-03-07 10:00:00": "Text", "1,000": "Text", "2F": "Text", " ": "Text",
        "1_000": "Text", "nan": "Text", "inf": "Text", "1d": "Text", "$5": "Text",
        "1" * 39: "Real", "1e400": "Text",
    }
    got = _typed(spark, list(cases))
    for value, kind in cases.items():
        assert got[value]["data_type"] == kind, value
    assert got["007"]["int_value"] == 7
    assert got["10001"]["date_value"] == dt.date(1000, 1, 1)
    assert got["25/12/2019"]["date_value"] == dt.date(2019, 12, 25)
    assert got["3/7/2019"]["date_value"] == dt.date(2019, 3, 7)
    assert got["7 3 2019"]["date_value"] == dt.date(2019, 3, 7)
    assert got["12-25"]["date_value"] == dt.date(1900, 12, 25)
    assert got["1.0"]["real_value"] == 1.0 and got["1.0"]["int_value"] is None


def _brute_force(value):
    """First layout (as strptime would read it, with the stated field widths)."""
    for layout in DATE_LAYOUTS:
        parts = []
        for ch in layout:
            if ch == "Y":
                parts.append("(?P<Y>[0-9]{4})")
            elif ch in "md":
                parts.append(f"(?P<{ch}>[0-9]{{1,2}})")
            elif ch == " ":
                parts.append(r"\s+")
            else:
                parts.append(re.escape(ch))
        pattern = "".join(parts)
        # A run-together layout can split its digits more than one way.
        for m in _all_matches(pattern, value):
            y = int(m.get("Y", 1900))
            try:
                day = dt.date(y, int(m["m"]), int(m.get("d", 1)))
            except ValueError:
                continue
            if y >= 1:
                return day, layout
    return None


def _all_matches(pattern, value):
    out = []
    m = re.fullmatch(pattern, value, flags=re.ASCII)
    if m:
        out.append(m.groupdict())
    return out


def test_dates_match_brute_force(spark):
    pieces = ["1", "01", "12", "13", "29", "31", "2019", "1900", "0000", "2000", "123"]
    seps = ["-", ".", "/", " ", "  "]
    values = set()
    for a, b in itertools.product(pieces, repeat=2):
        for s in seps:
            values.add(f"{a}{s}{b}")
            for c in ("2019", "1900", "7", "2000"):
                values.add(f"{a}{s}{b}{s}{c}")
                values.add(f"{c}{s}{a}{s}{b}")
        values.add(f"{a}{b}")
    values |= {"201902", "190002", "00011", "99999", "2019-3-07", "7.3.19", "1-2-2019 "}
    got = _typed(spark, sorted(values))
    for v in values:
        want = _brute_force(v)
        row = got[v]
        if want is None:
            assert row["date_value"] is None, v
        else:
            assert (row["date_value"], row["date_layout"]) == want, v


def test_nulls_are_untyped(spark):
    df = spark.createDataFrame([(None,), ("x",)], "value string")
    rows = {r["value"]: r["data_type"] for r in with_cell_types(df).collect()}
    assert rows[None] is None and rows["x"] == "Text"


def test_typing_stays_in_generated_code(spark):
    df = spark.createDataFrame([("1/2",)], "value string")
    plan = with_cell_types(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert with_cell_types(df).where(F.col("data_type") == "Date/Time").count() == 1
