"""Column profiles on small made-up lakes, checked by hand and by laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelens.plans import profiling
from lakelens.sources import lake as L
from lakelens.operators import profile as P


def _lake(spark, files):
    """``files``: dataset id -> (header fields, list of lines as field lists)."""
    datasets = spark.createDataFrame(
        [(d, f"/lake/{d}.tsv.gz", 100, dt.datetime(2025, 1, 1), "\t".join(h))
         for d, (h, _) in files.items()] + [("notes", "/lake/notes.csv", 5, dt.datetime(2025, 1, 1), "a")],
        "dataset_id string, file_path string, size_bytes long, modified_at timestamp_ntz, header string")
    lines = spark.createDataFrame(
        [(d, i + 1, "\t".join(fields)) for d, (_, rows) in files.items()
         for i, fields in enumerate(rows)] + [("notes", 1, "x")],
        "dataset_id string, line_no long, line string")
    return datasets, lines


@pytest.fixture(scope="module")
def small(spark):
    v = ["7", "007", "10", "2.5", "12/01/2018", "01/15/2019", "abc", ""]
    rows = [[str(i + 1), x] for i, x in enumerate(v)]
    rows.append(["9"])  # a short line: the missing trailing field is a null cell
    files = {"ds1": (["id", "v"], rows), "empty": (["a.b", "a.b", ""], [])}
    datasets, lines = _lake(spark, files)
    prof = profiling.profile_tables(datasets, lines)
    return {(r["dataset_id"], r["column_pos"]): r for r in prof.collect()}


def test_small_profile(small):
    v = small[("ds1", 2)]
    assert (v["n_non_empty"], v["n_empty"]) == (7, 2)
    assert v["n_distinct"] == 6
    assert (v["int_count"], int(v["int_min"]), int(v["int_max"])) == (3, 7, 10)
    assert v["int_mean"] == pytest.approx(8.0)
    assert v["int_std_dev"] == pytest.approx(1.7320508, rel=1e-6)
    assert (v["real_count"], v["real_min"], v["real_std_dev"]) == (1, 2.5, None)
    assert (v["text_count"], v["text_average_length"]) == (1, 3.0)
    assert (v["date_count"], v["date_min_value"], v["date_max_value"]) == (2, "01/15/2019", "12/01/2018")
    assert (v["date_min"], v["date_max"]) == (dt.date(2018, 12, 1), dt.date(2019, 1, 15))
    assert v["longest_values"] == ["abc"] and v["shortest_values"] == ["abc"]
    assert v["frequent_values"][:2] == ["007", "01/15/2019"]
    assert small[("ds1", 1)]["is_key_candidate"] and not v["is_key_candidate"]


def test_header_only_dataset(small):
    cols = [small[("empty", i)] for i in (1, 2, 3)]
    assert [c["column_name"] for c in cols] == ["a.b", "a.b", ""]
    for c in cols:
        assert (c["n_non_empty"], c["n_empty"], c["n_distinct"]) == (0, 0, 0)
        assert c["is_key_candidate"] and c["frequent_values"] == []
    assert ("notes", 1) not in small


def test_laws_on_test_data(spark, sf001):
    from lakelens.plans import lake
    comp = lake.column_completeness(spark, sf001)
    rows = lake.dataset_row_counts(spark, sf001)
    joined = comp.join(rows, "dataset_id")
    assert joined.where(F.col("n_empty") + F.col("n_non_empty") != F.col("n_rows")).count() == 0
    hist = lake.type_histogram(spark, sf001).groupBy("dataset_id", "column_pos").agg(
        F.sum("n_cells").alias("typed"))
    bad = comp.join(hist, ["dataset_id", "column_pos"]).where(F.col("typed") != F.col("n_non_empty"))
    assert bad.count() == 0


def test_profile_store_reruns(spark, sf001, tmp_path):
    from lakelens.sources.tables import read_table
    datasets = read_table(spark, sf001, "lake_datasets")
    lines = read_table(spark, sf001, "lake_lines")
    runs = read_table(spark, sf001, "profile_runs")
    store = str(tmp_path / "store")
    first = profiling.run_lake_profile(spark, datasets, lines, runs, store)
    log1 = spark.read.parquet(store + "/runs").count()
    again = profiling.run_lake_profile(spark, datasets, lines, runs, store)
    assert spark.read.parquet(store + "/runs").count() == log1
    assert _rounded(first.collect()) == _rounded(again.collect())
    docs = spark.read.json(store + "/documents")
    assert docs.count() == L.lake_catalog(datasets).count()
    assert set(docs.columns) >= {"start time", "dataset_name", "columns", "key_column_candidates"}


def _rounded(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows),
                  key=repr)


def test_profile_dataset_equals_lake_rows(spark, sf001, tmp_path):
    from lakelens.sources.tables import read_table
    datasets = read_table(spark, sf001, "lake_datasets")
    lines = read_table(spark, sf001, "lake_lines")
    one = profiling.largest_dataset(datasets, lines)
    alone = profiling.profile_dataset(spark, datasets, lines, one, str(tmp_path / "one"))
    whole = profiling.profile_tables(datasets, lines).where(F.col("dataset_id") == one)
    assert _rounded(alone.collect()) == _rounded(whole.select(*P.PROFILE_COLUMNS).collect())


def test_summary_equals_separate_statistics(spark, sf001):
    from lakelens.plans import lake
    from lakelens.sources.tables import read_table
    datasets = read_table(spark, sf001, "lake_datasets")
    lines = read_table(spark, sf001, "lake_lines")
    prof = {(r["dataset_id"], r["column_pos"]): r
            for r in profiling.profile_tables(datasets, lines).collect()}
    checks = [(lake.integer_stats, "int"), (lake.real_stats, "real")]
    for job, prefix in checks:
        for r in job(spark, sf001).collect():
            p = prof[(r["dataset_id"], r["column_pos"])]
            assert p[f"{prefix}_count"] == r["count"]
            assert p[f"{prefix}_min"] == r["min_val"] and p[f"{prefix}_max"] == r["max_val"]
            assert p[f"{prefix}_mean"] == pytest.approx(r["mean"])
            assert (p[f"{prefix}_std_dev"] is None) == (r["std_dev"] is None)
            if r["std_dev"] is not None:
                assert p[f"{prefix}_std_dev"] == pytest.approx(r["std_dev"])
    for r in lake.date_range(spark, sf001).collect():
        p = prof[(r["dataset_id"], r["column_pos"])]
        assert (p["date_count"], p["date_min_value"], p["date_max_value"], p["date_min"],
                p["date_max"]) == (r["count"], r["min_value"], r["max_value"], r["min_date"],
                                   r["max_date"])
    for r in lake.text_stats(spark, sf001).collect():
        p = prof[(r["dataset_id"], r["column_pos"])]
        assert p["text_count"] == r["count"]
        assert p["text_average_length"] == pytest.approx(r["average_length"])
