"""Stored profiles survive later batches, and results have the columns users rely on."""

import datetime as dt
import os

import pytest

from lakelens.operators import matching
from lakelens.plans import lake, profiling, requests, semantic
from lakelens.session import checkpoint_root
from lakelens.sources import lake as lake_source


@pytest.fixture
def static_overwrite(spark):
    """A session without this library's write setting."""
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_batches_keep_each_others_profiles(spark, tmp_path, static_overwrite, monkeypatch):
    reads, lake_cells = [], lake_source.lake_cells
    monkeypatch.setattr(lake_source, "lake_cells", lambda *a: reads.append(a) or lake_cells(*a))
    day = dt.datetime(2025, 1, 1)
    datasets = spark.createDataFrame(
        [(f"00{n}", f"/lake/00{n}.tsv.gz", 10, day, "a\tb") for n in (71, 72)],
        "dataset_id string, file_path string, size_bytes long, modified_at timestamp, header string")
    lines = spark.createDataFrame([("0071", 1, "x\t1"), ("0072", 1, "y\t")], "dataset_id string, line_no long, line string")
    runs = spark.createDataFrame([], "dataset_id string, finished_at timestamp_ntz, status string")
    got = profiling.run_lake_profile(spark, datasets, lines, runs, str(tmp_path), batch_bytes=1).collect()
    assert sorted((r.dataset_id, r.column_pos, r.n_empty) for r in got) == [
        ("0071", 1, 0), ("0071", 2, 0), ("0072", 1, 0), ("0072", 2, 1)]
    assert len(reads) == 1  # both batches are profiled from one read of the lake
    assert {f for f in os.listdir(tmp_path / "documents") if "=" in f} == {"dataset_id=0071", "dataset_id=0072"}


def test_each_profile_is_one_file(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        day = dt.datetime(2025, 1, 1)
        datasets = spark.createDataFrame(
            [(x, f"/lake/{x}.tsv.gz", 10, day, "\t".join("abcdefgh")) for x in "xyz"],
            "dataset_id string, file_path string, size_bytes long, modified_at timestamp, header string")
        lines = spark.createDataFrame([(x, 1, "1\t2") for x in "xyz"], "dataset_id string, line_no long, line string")
        runs = spark.createDataFrame([], "dataset_id string, finished_at timestamp_ntz, status string")
        assert profiling.run_lake_profile(spark, datasets, lines, runs, str(tmp_path)).count() == 24
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [len(list((tmp_path / "profiles" / f"dataset_id={x}").glob("*.parquet"))) for x in "xyz"] == [1, 1, 1]


def test_low_threshold_keeps_matches_of_short_pieces(spark):
    values = spark.createDataFrame([("xtoyt",), ("toytx",)], "plain string")
    terms = spark.createDataFrame([("toyt",), ("wxyz",)], "term string")
    found = matching.fuzzy_pairs(values, terms, 70).collect()
    assert {(r.plain, r.term) for r in found} == {("xtoyt", "toyt"), ("toytx", "toyt")}


@pytest.mark.parametrize("job, columns", [
    (lake.type_histogram, "dataset_id column_pos data_type n_cells"),
    (lake.value_frequencies, "dataset_id column_pos column_name value n"),
    (requests.requests_in_boroughs, "unique_key complaint_type created_at borough"),
    (semantic.value_match_forms, "value plain person business college"),
])
def test_columns(spark, data_dir, job, columns):
    assert job(spark, os.path.join(data_dir, "sf0.001")).columns == columns.split()


def test_every_cell_of_a_lake_column_gets_one_type(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counts = semantic.semantic_profile_lake_columns(spark, root).groupBy("dataset_id", "column_pos").agg({"n_cells": "sum"})
    lines = {r.dataset_id: r.n for r in spark.read.parquet(f"{root}/lake_lines.parquet").groupBy("dataset_id")
             .count().withColumnRenamed("count", "n").collect()}
    rows = counts.collect()
    assert rows and all(r[2] == lines[r.dataset_id] for r in rows)


def test_report_writes_its_rankings(spark, data_dir, tmp_path):
    report = requests.seasonal_complaint_report(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path)).collect()
    assert sum(r.value.count(", ") >= 1 for r in spark.read.text(f"{tmp_path}/rankings").collect()) == len(report)
    assert spark.read.json(f"{tmp_path}/rows_read").first().rows_read > 0
    assert checkpoint_root(spark)
