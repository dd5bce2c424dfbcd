"""Streaming counts equal batch counts and survive a restart; sketches keep their bounds."""

import os

import pandas as pd
from pyspark.sql import functions as F

from lakelens.operators import sketches
from lakelens.plans import lake, requests, streams


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_completeness_stream_equals_batch_and_resumes(spark, sf001, tmp_path):
    folder = str(tmp_path / "completeness")
    first = streams.run_lake_completeness(spark, sf001, folder)
    batch = lake.column_completeness(spark, sf001)
    lined = lake.dataset_row_counts(spark, sf001).where(F.col("n_rows") > 0).select("dataset_id")
    expected = batch.join(lined, "dataset_id", "left_semi").select(
        "dataset_id", "column_pos", "n_non_empty", "n_empty")
    assert _rows(first) == _rows(expected)
    again = streams.run_lake_completeness(spark, sf001, folder)
    assert _rows(again) == _rows(expected)


def test_complaint_stream_counts_each_request_once(spark, sf001, tmp_path):
    folder = str(tmp_path / "complaints")
    got = streams.run_complaint_counts(spark, sf001, folder)
    events = (requests._borough_seasons(spark, sf001).dropDuplicates(["unique_key"]))
    from lakelens.operators import seasonal as S
    expected = S.seasonal_counts(events).select("borough", "season", "complaint_type",
                                                F.col("ct").cast("bigint"))
    assert _rows(got) == _rows(expected)
    assert _rows(streams.run_complaint_counts(spark, sf001, folder)) == _rows(expected)
    assert os.path.isdir(os.path.join(folder, "checkpoint"))


def test_approx_distinct_bounds(spark, sf001):
    est = lake.approx_distinct_counts(spark, sf001)
    exact = (lake.value_frequencies(spark, sf001).groupBy("dataset_id", "column_pos")
             .agg(F.count(F.lit(1)).alias("exact")))
    joined = est.join(exact, ["dataset_id", "column_pos"], "left").fillna(0, ["exact"])
    for r in joined.collect():
        err = abs(r["approx_distinct"] - r["exact"])
        assert err <= (2 if r["exact"] < 40 else 0.05 * r["exact"]), r


def test_heavy_value_bounds(spark, sf001):
    est = {(r[0], r[1], r[2]): r[3] for r in lake.approx_frequent_values(spark, sf001).collect()}
    freq = lake.value_frequencies(spark, sf001)
    totals = {(r[0], r[1]): r[2] for r in freq.groupBy("dataset_id", "column_pos")
              .agg(F.sum("n")).collect()}
    for r in freq.collect():
        key = (r["dataset_id"], r["column_pos"], r["value"])
        big_n = totals[key[:2]]
        if r["n"] >= 0.01 * big_n:
            assert key in est
        if r["n"] < 0.005 * big_n:
            assert key not in est
        if key in est:
            assert abs(est[key] - r["n"]) <= 0.001 * big_n


def test_heavy_value_summaries_stay_small():
    batches = [pd.DataFrame({"dataset_id": "d", "column_pos": 1, "value": ["often"] * 50 + [f"{i}-{j}" for j in range(50)]})
               for i in range(40)]
    sent = list(sketches._local_summaries(10, 200)(iter(batches)))
    assert len(sent) == 10 and max(map(len, sent)) <= 10
    counted = sum(s.loc[s["value"] == "often", "c"].sum() for s in sent)
    assert 2000 - 4000 / 11 <= counted <= 2000


def test_frequent_value_window_is_limited(spark, sf001):
    plan = lake.frequent_values(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "SinglePartition" not in plan
