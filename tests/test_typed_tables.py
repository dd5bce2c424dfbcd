"""Typed tables of the lake against a plain reading of the same lines."""

import datetime as dt
import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from lakelens.operators import typed_tables as T
from lakelens.plans import lake
from lakelens.sources.lake import lake_cells

LAYOUTS = {"Y-m-d": r"(?P<Y>\d{4})-(?P<m>\d\d?)-(?P<d>\d\d?)", "d.m.Y": r"(?P<d>\d\d?)\.(?P<m>\d\d?)\.(?P<Y>\d{4})",
           "d-m-Y": r"(?P<d>\d\d?)-(?P<m>\d\d?)-(?P<Y>\d{4})", "m-d-Y": r"(?P<m>\d\d?)-(?P<d>\d\d?)-(?P<Y>\d{4})",
           "m/d/Y": r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<Y>\d{4})", "d/m/Y": r"(?P<d>\d\d?)/(?P<m>\d\d?)/(?P<Y>\d{4})",
           "d m Y": r"(?P<d>\d\d?)\s+(?P<m>\d\d?)\s+(?P<Y>\d{4})", "m d Y": r"(?P<m>\d\d?)\s+(?P<d>\d\d?)\s+(?P<Y>\d{4})"}


def read_as(text, kind):
    """The cell as one type or date layout, or None."""
    if kind in ("BIGINT", "DOUBLE"):
        number = text.strip()
        if re.match(r"[+-]?0\d", number):
            return None
        if kind == "BIGINT":
            ok = re.fullmatch(r"[+-]?\d{1,38}", number, re.A) and -2**63 <= int(number) < 2**63
            return int(number) if ok else None
        ok = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number, re.A)
        return float(number) if ok and abs(float(number)) != float("inf") else None
    try:
        if kind == "TIMESTAMP":
            ok = re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M", text, re.A)
            return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p") if ok else None
        found = re.fullmatch(LAYOUTS[kind], text, re.A)
        return dt.date(*[int(found[f]) for f in "Ymd"]) if found else None
    except ValueError:
        return None


def type_by_hand(cells):
    """``(column_type, layout, n_converted, n_rejected, n_null)`` of a column's cells."""
    filled = [c for c in cells if c is not None]
    fits = {k: sum(read_as(c, k) is not None for c in filled) for k in ("BIGINT", "DOUBLE", "TIMESTAMP", *LAYOUTS)}
    layout = max(LAYOUTS, key=fits.get)
    for kind in ("BIGINT", "DOUBLE", "TIMESTAMP", layout):
        if filled and 20 * fits[kind] >= 19 * len(filled):
            kept = fits[kind]
            return ("DATE" if kind == layout else kind, layout if kind == layout else None, kept,
                    len(filled) - kept, len(cells) - len(filled))
    return "STRING", None, len(filled), 0, len(cells) - len(filled)


def test_names_of_tables():
    assert T.distinct_names(["a", "A", "", "a_2", " ", "b"]) == ["a", "A_2_", "column_3", "a_2", "column_5", "b"]
    assert T.distinct_names(["x", "x", "x_2", "X_2_"]) == ["x", "x_2__", "x_2", "X_2_"]


COLUMNS = {  # made up for the test: each column has 20 cells, of which one or two do not fit
    "whole": ["7"] * 18 + [" -12 ", "x"], "codes": ["007"] * 2 + ["8"] * 18, "too long": ["9" * 19] + ["1"] * 19,
    "mostly too long": ["9" * 19] * 2 + ["1"] * 18, "real": ["1.5"] * 19 + ["1e999"],
    "time": ["01/02/2020 12:00:00 AM"] * 19 + ["01/02/2020 13:00:00 AM"],
    "day first": ["13/01/2020"] + ["1/2/2020"] * 19, "either": ["1/2/2020"] * 19 + ["2/30/2020"],
    "two layouts": ["13/01/2020"] * 10 + ["01/13/2020"] * 10, "spaces": ["1  2 2020"] * 20,
    "month": ["202001"] * 20, "": [""] * 20, "whole ": [" "] * 2 + ["4"] * 18, "WHOLE": [""] * 19 + ["5"]}


def test_made_up_columns(spark, tmp_path):
    datasets = spark.createDataFrame(
        [("0071", "/lake/0071.tsv.gz", 10, dt.datetime(2025, 1, 1), "\t".join(COLUMNS)),
         ("bare", "/lake/bare.tsv.gz", 10, dt.datetime(2025, 1, 1), "a\ta")],
        "dataset_id string, file_path string, size_bytes long, modified_at timestamp, header string")
    lines = spark.createDataFrame([("0071", i, "\t".join(c)) for i, c in enumerate(zip(*COLUMNS.values()))],
                                  "dataset_id string, line_no long, line string")
    for _ in range(2):  # the second run replaces what the first wrote
        got = {(r.dataset_id, r.column_pos): r for r in T.write_typed_tables(datasets, lines, str(tmp_path)).collect()}
        assert len(got) == len(COLUMNS) + 2
        for i, cells in enumerate(COLUMNS.values(), 1):
            assert tuple(got["0071", i])[3:] == type_by_hand([c or None for c in cells]), cells
        assert [tuple(got["bare", i])[3:] for i in (1, 2)] == [("STRING", None, 0, 0, 0)] * 2
        bare = spark.read.parquet(f"{tmp_path}/tables/bare")
        assert bare.columns == ["a", "a_2"] and bare.count() == 0
        table = spark.read.parquet(f"{tmp_path}/tables/0071")
        assert table.count() == 20 and table.columns[-3:] == ["column_12", "whole ", "WHOLE_14"]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_tables_of_the_lake(spark, data_dir, tmp_path, name):
    root = os.path.join(data_dir, name)
    types = lake.typed_lake_tables(spark, root, str(tmp_path)).collect()
    read = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("lake_datasets", "lake_lines")]
    cells = sorted(tuple(r) for r in lake_cells(*read).select("dataset_id", "column_pos", "line_no", "value").collect())
    columns = {k: list(g) for k, g in itertools.groupby(cells, key=lambda c: c[:2])}
    rejected = set()
    for r in types:
        of_column = columns.get((r.dataset_id, r.column_pos), [])
        assert tuple(r)[3:] == type_by_hand([c[3] for c in of_column])
        if r.column_type != "STRING":
            kind = r.layout or r.column_type
            rejected |= {c for c in of_column if c[3] is not None and read_as(c[3], kind) is None}
    found = spark.read.parquet(f"{tmp_path}/rejected").select("dataset_id", "column_pos", "line_no", "value").collect()
    assert len(found) == len(rejected) and {tuple(r) for r in found} == rejected
    for dataset in {r.dataset_id for r in types}:
        heads = sorted((r for r in types if r.dataset_id == dataset), key=lambda r: r.column_pos)
        rows = zip(*[[c[3] if c[3] is None or h.column_type == "STRING" else read_as(c[3], h.layout or h.column_type)
                      for c in columns.get((dataset, h.column_pos), [])] for h in heads])
        table = spark.read.parquet(f"{tmp_path}/tables/{dataset}")
        assert sorted(map(repr, rows)) == sorted(repr(tuple(r)) for r in table.collect())


def test_dates_take_each_field_once(spark):
    days = {"2020-02-29": dt.date(2020, 2, 29), "2019-02-29": None, "0000-01-01": None, "0001-1-1": dt.date(1, 1, 1), "2019-13-01": None}
    day = T.typed_value(F.col("day"), "DATE", "Y-m-d")
    rows = spark.createDataFrame([(d,) for d in days], "day string").select("day", day.alias("read")).collect()
    assert {r.day: r.read for r in rows} == days
    assert str(day).lower().count("regexp_extract") == 3
