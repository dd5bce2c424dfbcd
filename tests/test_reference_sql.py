"""Each job that has reference SQL returns what DuckDB computes from the same tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from lakelens.plans import lake, profiling, requests, semantic
from lakelens.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "detect_integers": lake.detect_integers,
    "detect_reals": lake.detect_reals,
    "header_keys": lake.header_keys,
    "parse_service_requests": requests.parse_service_requests,
    "request_calendar": requests.request_calendar,
    "seasonal_complaint_report": requests.seasonal_complaint_report,
    "complaint_top5_per_borough": requests.complaint_top5_per_borough,
    "match_exact": semantic.match_exact,
    "detect_borough": semantic.detect_borough,
    "detect_area_of_study": semantic.detect_area_of_study,
    "detect_city_agency": semantic.detect_city_agency,
    "detect_zip": semantic.detect_zip,
    "detect_phone": semantic.detect_phone,
    "detect_college": semantic.detect_college,
    "lake_catalog": lake.lake_catalog,
    "dataset_row_counts": lake.dataset_row_counts,
    "column_completeness": lake.column_completeness,
    "frequent_values": lake.frequent_values,
    "ragged_lines": lake.ragged_lines,
    "pending_datasets": profiling.pending_datasets,
    "category_counts_by_area": requests.category_counts_by_area,
    "category_counts_by_area_season": requests.category_counts_by_area_season,
    "rank_categories": requests.rank_categories,
    "request_seasons": requests.request_seasons,
    "load_vocabulary": semantic.load_vocabulary,
    "load_gazetteer": semantic.load_gazetteer,
    "load_name_list": semantic.load_name_list,
    "missing_values": semantic.missing_values,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for sf in ("sf0.01", "odd"):
        con = duckdb.connect()
        for path in glob.glob(os.path.join(data_dir, sf, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cons[sf] = con
    return cons


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, duck, name, sf):
    df = JOBS[name](spark, os.path.join(data_dir, sf))
    cols = ", ".join(f'"{c}"' for c in df.columns)
    expected = duck[sf].execute(f"SELECT {cols} FROM ({REFERENCE_SQL[name]})").fetchall()
    assert _rows(df.collect()) == _rows(expected)
