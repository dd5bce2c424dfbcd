"""Composite keys and column dependencies against direct search."""

import collections
import itertools
import os
import random

import pytest
from lakelens.plans import lake
from lakelens.sources.lake import lake_rows


def keys_by_hand(tables):
    out = set()
    for name, rows in tables.items():
        rows = set(rows)
        usable = [i for i in range(len(next(iter(rows)))) if all(r[i] is not None for r in rows)]
        for size in range(1, len(usable) + 1):
            found = [s for s in itertools.combinations(usable, size)
                     if len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
            if found:
                out |= {(name, tuple(i + 1 for i in s)) for s in found}
                break
    return out


def rules_by_hand(tables):
    out = set()
    for name, rows in tables.items():
        rows = set(rows)
        for a, b in itertools.permutations(range(len(next(iter(rows)))), 2):
            groups = collections.defaultdict(collections.Counter)
            for r in rows:
                if r[a] is not None and r[b] is not None:
                    groups[r[a]][r[b]] += 1
            n = sum(sum(g.values()) for g in groups.values())
            if not n:
                continue
            broken = n - sum(max(g.values()) for g in groups.values())
            blind = n - max(sum(groups.values(), collections.Counter()).values())
            shared = sum(s for g in groups.values() if (s := sum(g.values())) > 1)
            if blind and 20 * broken <= blind and 2 * shared >= n:
                out.add((name, a + 1, b + 1, n, broken, broken / n))
    return out


def made_up_tables():
    """Tables made up for the test: keys of one to four columns, none at all, single rows and nulls."""
    pick = random.Random(5)
    tables = {"single": [("a", None, "b")], "repeats": [("x", "1"), ("x", "1")], "no key": [("a", None), ("a", "b")],
              "exact text": [("7", "a"), ("07", "a"), ("7 ", "a"), ("é" * 60, "a"), ("é" * 61, "a")],
              "joined": [('a","b', "c"), ("a", 'b","c')],
              "pair key": [(a, "z", b) for a, b in itertools.product("abc", "12")],
              "wide key": [tuple(bits) + ("z",) for bits in itertools.product("01", repeat=4)]}
    for t in range(12):
        width, code = pick.randint(2, 6), {}
        rows = [[pick.choice("abcdefgh"[: 2 + t % 6]) for _ in range(width)] for _ in range(40)]
        for i, r in enumerate(rows):
            r.append(code.setdefault(r[0], str(len(code) % 5)) if i % 37 else "odd")
            if t % 3 == 0:
                r.append(str(i))
            if t % 4 == 0 and i % 9 == 0:
                r[1] = None
        tables[f"t{t}"] = [tuple(r) for r in rows + rows[:5]]
    return tables


def frame(spark, tables):
    return spark.createDataFrame([(name, list(r)) for name, rows in tables.items() for r in rows],
                                 "dataset_id string, cells array<string>")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def lake_tables(spark, root):
    tables = collections.defaultdict(list)
    read = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("lake_datasets", "lake_lines")]
    for r in lake_rows(*read).collect():
        tables[r.dataset_id].append(tuple(r.cells))
    return tables


def test_keys_of_the_lake(spark, root):
    rows = lake.composite_keys(spark, root).collect()
    got = {(r.dataset_id, tuple(map(int, r.column_positions.split(",")))) for r in rows}
    assert len(got) == len(rows) and got == keys_by_hand(lake_tables(spark, root))
    assert all(r.set_size == len(r.column_names) for r in rows)


def test_rules_of_the_lake(spark, root):
    tables = lake_tables(spark, root)
    tables["city_gazetteer"] = [tuple(r) for r in spark.read.parquet(f"{root}/city_gazetteer.parquet").collect()]
    rows = lake.column_dependencies(spark, root).select(
        "dataset_id", "column_pos", "other_column_pos", "n_rows", "n_exceptions", "exception_share").collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == rules_by_hand(tables) != set()
