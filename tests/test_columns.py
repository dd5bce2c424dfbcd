"""Joinable columns and value variants against brute force."""

import collections
import random
import re

import pytest

from lakelens.operators import columns as C
from lakelens.plans import lake


def brute_joinable(cells, min_share=0.9):
    sets = collections.defaultdict(set)
    for dataset, pos, value in cells:
        if value is not None:
            sets[dataset, pos].add(value)
    return {(*a, *b, len(x), len(x & y), len(x & y) / len(x)) for a, x in sets.items() for b, y in sets.items()
            if a[0] != b[0] and x & y and len(x & y) / len(x) >= min_share}


def found(df):
    return {(r.dataset_id, r.column_pos, r.other_dataset_id, r.other_column_pos, r.n_values, r.n_shared, r.share)
            for r in df.collect()}


@pytest.mark.parametrize("min_share", [0.9, 0.5, 1.0])
def test_joinable_columns_match_all_pairs(spark, min_share):
    pick = random.Random(3)
    pool = [f"v{i}" for i in range(60)] + ["0", "Yes", " ", "é" * 50, "é" * 49 + "e", "07", "7"]
    cells = [(f"d{i % 5}", i, None) for i in range(3)]
    for i in range(60):
        base = pick.sample(pool[:pick.choice([4, 12, 30, len(pool)])], pick.choice([1, 3, 4]))
        if i % 3 == 0:  # most of the pool, so that many columns nearly contain each other
            base = pick.sample(pool, 60)
        cells += [(f"d{i % 5}", i, v) for v in base + base[:2]]
    df = spark.createDataFrame(cells, "dataset_id string, column_pos int, value string")
    expected = brute_joinable(cells, min_share)
    assert expected and found(C.joinable_columns(df, min_share)) == expected
    assert C.joinable_columns(df.limit(0)).count() == 0


def test_joinable_columns_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(C, "GROUP_COLUMNS", 3)
    monkeypatch.setattr(C, "PAIRS_TOGETHER", 5)
    cells = [(f"d{i % 4}", i, f"v{v}") for i in range(20) for v in range(40) if (v * 7 + i) % 23 > i % 3]
    got = C.joinable_columns(spark.createDataFrame(cells, "dataset_id string, column_pos int, value string"))
    expected = brute_joinable(cells)
    assert expected and found(got) == expected
    # Shared values are counted in place: no row is made for a value and a pair of columns.
    assert not re.search(r"\bvalue#", got._jdf.queryExecution().analyzed().toString())


def test_joinable_lake_columns(spark, sf001):
    cells = [tuple(r) for r in lake.lake_cells(spark, sf001).select("dataset_id", "column_pos", "value").collect()]
    got = lake.joinable_columns(spark, sf001)
    assert found(got) == brute_joinable(cells)
    assert got.columns == ["dataset_id", "column_pos", "column_name", "other_dataset_id", "other_column_pos",
                           "other_column_name", "n_values", "n_shared", "share"]


def test_variant_examples(spark):
    rows = [("Smith, John", 2), ("JOHN SMITH", 2), ("john  smith!", 1), ("smith john john", 9), ("P.S. 12", 5),
            ("PS 12", 5), ("CAFÉ", 1), ("café", 3), ("cafe", 8), ("--", 3), ("...", 3), ("x-1", 1), ("1_X", 1), (None, 4)]
    df = spark.createDataFrame([("d", 1, v, n) for v, n in rows] + [("d", 2, "Smith John", 50)],
                               "dataset_id string, column_pos int, value string, n long")
    got = {r.value: r.preferred for r in C.value_variants(df).collect()}
    assert got == {"Smith, John": "JOHN SMITH", "JOHN SMITH": "JOHN SMITH", "john  smith!": "JOHN SMITH",
                   "CAFÉ": "café", "café": "café", "x-1": "1_X", "1_X": "1_X"}


def test_variants_of_lake_values(spark, sf001):
    texts = {r.value for r in lake.cell_types(spark, sf001).where("data_type = 'Text'").select("value").collect()}
    groups = collections.defaultdict(list)
    for r in lake.value_frequencies(spark, sf001).collect():
        words = sorted(w.lower() for w in re.findall(r"[^\W_]+", r.value)) if r.value in texts else []
        if words:
            groups[r.dataset_id, r.column_pos, r.column_name, tuple(words)].append((-r.n, r.value))
    expected = {(*key[:3], value, -n, min(spelt)[1]) for key, spelt in groups.items() if len(spelt) > 1
                for n, value in spelt}
    assert expected and {tuple(r) for r in lake.value_variants(spark, sf001).collect()} == expected
