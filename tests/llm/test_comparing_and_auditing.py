"""Fingerprints, tokenizer alignment and the filter audit against brute force on rows made up here."""

import collections
import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from lakelens.llm import filter_audit, fingerprints

ODD = [(1, None), (2, ""), (3, "  \n\t "), (3, "  \n\t "), (None, "one"), (None, None), (4, "Ünï — ☃ é"),
       (5, "a" * 1500), (6, "two  spaces\x1c and more ends "), (7, "龘 中文龘😀😀 x"), (8, "▁ has a mark"),
       (9, "<s> <0x0A> <|endoftext|> stay text"), (10, "\x00 don't\r\n\r\n  stop")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "tu", "é"], k=pick.randint(1, 3))) for _ in range(n))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_common_shingles(spark):
    base = prose(1, 900)
    pairs = [(base, base), (base, base[:2000] + prose(2, 400)), (base, prose(3, 900)), ("", ""), (None, "  "),
             ("", "a b"), ("one", "one"), ("one", "two"), ("A b c d e f", "a B c d e g"), (prose(4, 20000), prose(4, 19000))]
    rows = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], "id int, a string, b string, text string")
    found = fingerprints.document_fingerprints(rows, {"left": "a", "right": "b", "again": "a"})
    assert found.columns == ["id", "text", "left", "right", "again"]
    got = found.withColumn("near", fingerprints.likeness(F.col("left"), F.col("right"))).collect()
    assert len(got) == len(pairs)
    for row in got:
        a, b = map(shingles, pairs[row.id])
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert row.near == pytest.approx(exact, abs=0.12)
        assert row.left == row.again and (a != b or row.left == row.right)
        assert len(row.left) == (fingerprints.BINS * fingerprints.BITS // 8 if a else 0)
    nothing = found.select(fingerprints.likeness(F.lit(None).cast("binary"), F.col("left")).alias("near"))
    assert {r.near for r in nothing.collect()} == {None}


def whole_text_groups(tools, text):
    """Groups from encoding the text in one piece and placing every token by its bytes."""
    left = tools.a.encode(" " + text, add_special_tokens=False).ids if text else []
    right = tools.b.encode(text) if text else []
    sides = [[tools.a_bytes[i] for i in left], [tools.b_bytes[i] for i in right]]
    if any(b"".join(s) != (" " + text).encode() for s in sides):
        return []
    ends = [list(itertools.accumulate(map(len, s))) for s in sides]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [tuple([i for i, end in zip(ids, e) if a < end <= b] for ids, e in zip((left, right), ends))
            for a, b in itertools.pairwise(cuts)]


def test_filter_audit_matches_running_every_order(spark):
    pick = random.Random(5)
    long = [prose(i, 260) for i in range(6)]
    made = [*long, long[0], long[0], long[1], "SHOUT " * 300, "a & b", "", None, "", " ".join(map(str, range(250)))]
    docs = [(i, t, pick.choice(["web", "book", "", None])) for i, t in enumerate(made)]
    docs += [(7, long[0], "web"), (None, long[2], "web"), (0, long[0], "web")]  # repeated and missing ids
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 15, 2)] + [(2, 1, 0), (None, 1, 1)]
    known = collections.defaultdict(lambda: [False, False])
    for i, good, toxic in labels:
        if i is not None:
            known[i] = [known[i][0] or good == 1, known[i][1] or toxic == 1]

    def fails(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        found = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), copy]
        return {f for f, failed in zip("ABCDE", found) if failed}

    measured = [(part or "", fails(i, t), known[i] if i is not None else [False, False]) for i, t, part in docs]
    expected, shapley = {}, collections.Counter()
    for part in {m[0] for m in measured}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left, gone = [m for m in measured if m[0] == part], []
            for step, f in enumerate(order, 1):
                removed = [m for m in left if f in m[1]]
                redundant = sum(f in m[1] for m in gone)
                left, gone = [m for m in left if f not in m[1]], gone + removed
                shapley[part, f] += len(removed)
                expected[part, order, step] = (
                    len(left), len(removed), redundant, sum(m[0] == part and m[1] == {f} for m in measured),
                    sum(m[2][0] for m in removed), sum(m[2][1] for m in removed))
    table = spark.createDataFrame([(*d, 1, "y") for d in docs], "doc_id long, text string, source string, mask int, digest string")
    masks = filter_audit.failure_masks(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_interactions(masks).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
