"""Every pipeline stage on odd documents: missing and repeated ids, repeated rows, empty texts, no rows."""

import random

import pytest

import corpus_pipeline
from lakelens.llm import license_scan

COLUMNS = "text string, doc_id long, row_number string, source string"


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice("alpha beta gamma delta zeta theta".split()) + str(pick.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    (spark.createDataFrame([("b1", prose(50, 12)), ("b2", None)], "item_id string, text string")
     .write.parquet(f"{root}/benchmark.parquet"))
    # Made-up verdicts for the test: documents with the word "vile" are toxic.
    (spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(100, 160)], "doc_id long, quality int, toxic int")
     .write.parquet(f"{root}/labels.parquet"))
    return root


# The texts and their made-up key are for the test only.
PLAIN, LEAK, SECRET = prose(1, 60), prose(2, 30) + " " + prose(50, 12), prose(3, 40) + " password = abcdefgh12 end"
ROWS = [(PLAIN, None), (PLAIN, 7), (PLAIN, 7), (prose(4, 60), None), (prose(5, 60), 7), (LEAK, None), (LEAK, 8),
        (SECRET, 9), ("", 10), (None, 11), (None, None)]
BENIGN = [(prose(i, 40) + (" vile" if i % 2 else ""), i) for i in range(100, 160)]


def stage(spark, root, name, rows):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS)
    path = f"{root}/docs-{name.replace(' ', '-')}-{len(rows)}"
    docs.write.mode("overwrite").parquet(path)
    docs = spark.read.parquet(path)
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, root)
    assert name == "encoding" or out.columns == docs.columns
    return sorted(((r[0], r[1]) if name != "encoding" else r for r in out.collect()), key=str)


def test_one_document_of_each_group_stays(spark, side_tables):
    kept = [text for text, _ in stage(spark, side_tables, "near duplicates", ROWS)]
    assert sorted(t or "" for t in kept) == sorted({t or "" for t, _ in ROWS})


def test_documents_with_benchmark_passages_go(spark, side_tables):
    assert stage(spark, side_tables, "benchmark decontamination", ROWS) == sorted(
        (r for r in ROWS if r[0] != LEAK), key=str)


def test_secrets_are_masked_in_place(spark, side_tables):
    kept = stage(spark, side_tables, "secrets", ROWS)
    assert len(kept) == len(ROWS) and [r for r in kept if r[1] != 9] == sorted((r for r in ROWS if r[1] != 9), key=str)
    assert not any("abcdefgh12" in (text or "") for text, _ in kept)


def test_toxic_documents_go(spark, side_tables):
    kept = stage(spark, side_tables, "toxicity", ROWS + BENIGN + BENIGN[:3])
    assert kept == sorted((r for r in ROWS + BENIGN + BENIGN[:3] if not (r[0] or "").endswith("vile")), key=str)


def test_every_document_is_encoded(spark, side_tables):
    assert len(stage(spark, side_tables, "encoding", ROWS)) == len(ROWS)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table_passes(spark, side_tables, name):
    assert stage(spark, side_tables, name, []) == []


def test_notice_needs_its_key_phrases_but_not_its_rarest_words(texts):
    rows, expected = [], {}
    for number, (label, notice, keys) in enumerate(license_scan.NOTICES):
        body = " ".join(w.decode() for w in license_scan.words(notice.encode()))
        rows += [(10 * number, body), (10 * number + 1, body.replace(keys[0], ""))]
        if len(body.split()) > 40:
            mandatory = {w for key in keys for w in key.split()}
            free = [w for w in dict.fromkeys(body.split()) if w not in mandatory]
            lost = set(free[::6])
            rows.append((10 * number + 2, " ".join("changed" if w in lost else w for w in body.split())))
            expected[10 * number + 2] = label
        expected[10 * number] = label
    got = {r.doc_id: r.notices for r in license_scan.license_matches(texts(rows)).collect()}
    assert all(label in got[i] for i, label in expected.items())
    assert all(license_scan.NOTICES[i // 10][0] not in got[i] for i in got if i % 10 == 1)
