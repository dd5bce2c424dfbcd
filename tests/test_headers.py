"""Header keys and the type guess from names, against a plain Python scorer."""

from lakelens.operators.headers import TYPE_PHRASES, guess_header_types, header_keys
from lakelens.plans import lake


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _score(a, b):
    s, l = (a, b) if len(a) <= len(b) else (b, a)
    m = len(s)
    if m == 0:
        return 0
    d = min(_lev(s, l[i:i + m]) for i in range(len(l) - m + 1))
    return (200 * (m - d) + m) // (2 * m)


def test_keys_by_hand(spark):
    cols = spark.createDataFrame(
        [("d", 1, "Phone_Number_1"), ("d", 2, "ZIP_2"), ("d", 3, ""), ("d", 4, " Street Name "),
         ("d", 5, "Area_-1.5_x")], "dataset_id string, column_pos int, column_name string")
    got = {r["column_pos"]: r["header_key"] for r in header_keys(cols).collect()}
    assert got == {1: "phonenumber", 2: "zip", 3: "", 4: "street name", 5: "areax"}


def test_guess_matches_python(spark, sf001):
    rows = lake.header_type_guess(spark, sf001).collect()
    assert rows
    for r in rows:
        best = max((_score(r["header_key"], p.lower()), p) for p in TYPE_PHRASES)
        assert (r["score"], r["guess"]) == best, r


def test_empty_key_scores_zero(spark):
    keys = spark.createDataFrame([("d", 1, "")], "dataset_id string, column_pos int, header_key string")
    r = guess_header_types(keys).first()
    assert r["score"] == 0 and r["guess"] == max(TYPE_PHRASES)
