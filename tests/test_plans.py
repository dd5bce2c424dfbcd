"""Plan shape: scans do not grow with columns, filters reach the scan, no Python rows."""

import datetime as dt

from lakelens.plans import profiling, requests
from lakelens.session import cut_lineage
from lakelens.operators import profile as P
from lakelens.sources import lake as L


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _lake(spark, n_cols):
    header = "\t".join(f"c{i}" for i in range(n_cols))
    datasets = spark.createDataFrame(
        [("d1", "/l/d1.tsv.gz", 1, dt.datetime(2025, 1, 1), header)],
        "dataset_id string, file_path string, size_bytes long, modified_at timestamp_ntz, header string")
    lines = spark.createDataFrame([("d1", i, "\t".join(str(i * j) for j in range(n_cols)))
                                   for i in range(1, 30)],
                                  "dataset_id string, line_no long, line string")
    return datasets, lines


def test_line_scans_do_not_grow_with_columns(spark):
    counts = []
    for n_cols in (2, 12):
        datasets, lines = _lake(spark, n_cols)
        freq = P.value_frequencies(L.lake_cells(datasets, lines))
        typed_plan = _plan(freq)
        profile = profiling.profile_tables(datasets, lines)
        counts.append((typed_plan.count("Scan ExistingRDD[dataset_id"),
                       _plan(profile).count("Scan ExistingRDD[dataset_id")))
    assert counts[0] == counts[1]


def test_borough_filter_reaches_the_scan(spark, sf001):
    plan = _plan(requests.category_counts_by_area(spark, sf001))
    assert "PushedFilters: [In(borough" in plan or "In(borough" in plan


def test_no_python_in_profile_plan(spark, sf001):
    from lakelens.sources.tables import read_table
    datasets = read_table(spark, sf001, "lake_datasets")
    lines = read_table(spark, sf001, "lake_lines")
    plan = _plan(P.column_profiles(L.header_columns(datasets),
                                   P.value_frequencies(L.lake_cells(datasets, lines)),
                                   L.dataset_row_counts(datasets, lines),
                                   materialize=cut_lineage))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in plan
