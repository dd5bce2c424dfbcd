"""Detectors, dictionary joins and the rule cascade on made-up word lists."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakelens.functions.similarity import partial_score
from lakelens.operators import detectors as D
from lakelens.operators import matching as M

# A made-up vocabulary holding the terms the cases below rely on.
VOCAB = {
    "school_keyword": ["academy", "school", "p.s."], "park_keyword": ["park", "green"],
    "subject": ["algebra"], "school_level": ["elementary", "k-8"],
    "area_of_study": ["culinary arts"], "color": ["magenta", "blue", "red"],
    "vehicle_type": ["sedan", "nypd", "minivan"], "building_class": ["r4", "gu"],
    "location_type": ["mosque", "street"], "neighborhood": ["tribeca"],
    "car_make": ["bmw", "toyt"], "city_agency": ["311", "dot"],
    "business_word": ["pizza", "grill"], "business_stem": ["bakery"],
    "street_suffix": ["avenue", "lane", "street", "road"],
    "website_marker": ["gov", "com", "org", "www", "http", "https"],
    "borough": ["bronx", "brooklyn", "manhattan", "queens", "staten island"],
}
NAMES = ["xiomara", "quentin"]
CITIES = ["schenectady", "poughkeepsie"]

CASES = {
    "Xiomara Diaz": "person_name", "Schenectady": "city", "Schenectedy": "city",
    "Joe's Pizza": "business_name", "(40.71, -74.00)": "lat_lon", "42": "lat_lon",
    "www.example.org": "website", "Bronx": "borough", "10001": "zip",
    "(212) 555-0147": "phone", "Lincoln Academy": "school_name", "High School": "school_name",
    "Central Park": "park", "Algebra": "subject", "Elementary": "school_level",
    "Culinary Arts": "area_of_study", "Magenta": "color", "Yale University": "college",
    "Sedan": "vehicle_type", "NYPD": "vehicle_type", "R4-CONDOMINIUM": "building_class",
    "Mosque": "location_type", "Tribeca": "neighborhood", "BMW": "car_make",
    "311": "city_agency", "PO Box 12": "address", "Fifth Avenue East": "address",
    "12 Oak Lane": "address", "10001-1234": "address", "Fifth Avenue": "street",
    "5 Avenue": "street", "zzzzzz": "other", "1234567": "other", "-": "other",
    " ": "other", "sandwich": "other", "(40.71, -740.0)": "other", None: "other",
}


@pytest.fixture(scope="module")
def words(spark):
    vocab = spark.createDataFrame([(k, t) for k, ts in VOCAB.items() for t in ts],
                                  "semantic_type string, term string")
    names = spark.createDataFrame([(t,) for t in NAMES], "term string")
    cities = spark.createDataFrame([(t,) for t in CITIES], "term string")
    return vocab, names, cities


def test_city_scores(spark, words):
    _, _, cities = words
    values = D.value_forms(spark.createDataFrame([("Schenectady",), ("Schenectedy",)], "value string"))
    got = {r["value"]: r["score"] for r in D.detect_city(values, cities).collect()}
    assert got == {"Schenectady": 100, "Schenectedy": 91}


def _brute(values, terms, threshold):
    out = {}
    for v in values:
        for t in terms:
            s, l = (v, t) if len(v) <= len(t) else (t, v)
            m = len(s)
            if m == 0:
                continue
            d = min(_lev(s, l[i:i + m]) for i in range(len(l) - m + 1))
            score = (200 * (m - d) + m) // (2 * m)
            if score > threshold:
                out[(v, t)] = score
    return out


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("threshold", [70, 90])
def test_blocked_joins_equal_all_pairs(spark, threshold, small):
    rng = random.Random(7)
    alphabet = "abcde "
    terms = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 24))) for _ in range(60)})
    values = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 30))) for _ in range(150)}
                    | {t[1:-1] for t in terms if len(t) > 12} | {t + "x" for t in terms[:10]})
    vdf = spark.createDataFrame([(v,) for v in values], "plain string")
    tdf = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {(r["plain"], r["term"]): r["score"]
           for r in M.fuzzy_pairs(vdf, tdf, threshold, "plain", info=(small, [1, 2, 3])).collect()}
    assert got == _brute([v for v in values if v], terms, threshold)
    inside = M.containing_pairs(vdf, tdf, "plain", info=(small, [1, 2, 3]))
    assert sorted(map(tuple, inside.collect())) == [(v, t) for v in values for t in terms if t in v]


@pytest.mark.parametrize("small", [True, False])
def test_no_shuffle_carries_a_gram_with_its_text(spark, small):
    values = spark.createDataFrame([("x" * 2000 + str(i),) for i in range(20)], "plain string")
    terms = spark.createDataFrame([("blue",), ("x7",), ("xxxxxxxx19",)], "term string")
    for pairs in (M.containing_pairs(values, terms, "plain", info=(small, [2, 3])),
                  M.fuzzy_pairs(values, terms, 90, "plain", info=(small, [2, 3]))):
        plan = pairs._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert shuffled and not any("_gram#" in x and ("_v#" in x or "term#" in x) for x in shuffled)
        assert {tuple(r)[:2] for r in pairs.collect()} == {("x" * 2000 + "7", "x7"), ("x" * 2000 + "19", "xxxxxxxx19")}


@pytest.mark.parametrize("small", [True, False])
def test_long_values_are_searched_in_bounded_parts(spark, small):
    rng = random.Random(5)
    terms = sorted({"".join(rng.choice("abcd") for _ in range(rng.randint(3, 14))) for _ in range(12)})
    values = ["".join(rng.choice("abcd") for _ in range(n)) for n in (13, 14, 15, 113, 114, 115, 214, 215, 700)]
    values += ["x" * n + t for t, n in zip(terms, range(95, 107))]
    vdf = spark.createDataFrame([(v,) for v in values], "plain string")
    tdf = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {(r["plain"], r["term"]): r["score"] for r in M.fuzzy_pairs(vdf, tdf, 70, "plain", info=(small, [3])).collect()}
    assert got == _brute(values, terms, 70)
    inside = M.containing_pairs(vdf, tdf, "plain", info=(small, [3])).collect()
    assert sorted(map(tuple, inside)) == sorted((v, t) for v in values for t in terms if t in v)
    parts = M._parts(vdf.withColumnRenamed("plain", "_v"), 14)
    assert parts.agg(F.max(F.length("_part"))).first()[0] == M.PART + 14


def test_score_expression(spark):
    df = spark.createDataFrame([("schenectedy", "schenectady"), ("blu", "blue"), ("", "x"),
                                ("abc", "xxabcxx")], "a string, b string")
    got = [r[0] for r in df.select(partial_score(F.col("a"), F.col("b"))).collect()]
    assert got == [91, 100, 0, 100]


def test_containing_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    terms = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(20)})
    values = sorted({"".join(rng.choice("abcd") for _ in range(rng.randint(0, 12))) for _ in range(80)})
    vdf = spark.createDataFrame([(v,) for v in values], "plain string")
    tdf = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {(r["plain"], r["term"]) for r in M.containing_pairs(vdf, tdf, "plain").collect()}
    assert got == {(v, t) for v in values for t in terms if t in v}
