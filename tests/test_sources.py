"""Raw file sources: a lake folder of gzip TSVs, extract files, word-list files."""

import gzip
import os

from pyspark.sql import functions as F

from lakelens.plans import requests, semantic
from lakelens.sources import extracts as X
from lakelens.sources import lake as L
from lakelens.sources import vocab as V
from lakelens.sources.requests import read_request_file

REQUEST_FIELDS = ["unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
                  "location_type", "incident_zip", "incident_address", "street_name", "city", "status",
                  "borough", "latitude", "longitude"]


def _gz(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(text)


def test_lake_folder_round_trip(spark, tmp_path):
    root = str(tmp_path / "lake")
    # Made-up lake files for the test: a normal file, a header-only file in a
    # subfolder, a ragged file with quotes, and a file that is not gzip.
    _gz(f"{root}/ab12-cd34.tsv.gz", "id\tname\tnote\n1\tAnn\t\n2\t \tx\n1\tAnn\t\n")
    _gz(f"{root}/archive/ef56-gh78.tsv.gz", "Location.Coordinates\tZIP\n")
    _gz(f"{root}/ij90-kl12.tsv.gz", 'a\tb\n"q\n1\t2\t3\n')
    with open(f"{root}/notes.csv", "w") as fh:
        fh.write("x,y\n1,2\n")
    datasets, lines = L.read_lake_folder(spark, root)
    cat = {r["dataset_id"]: r for r in datasets.collect()}
    assert set(cat) == {"ab12-cd34", "ef56-gh78", "ij90-kl12"}
    assert cat["ef56-gh78"]["header"] == "Location.Coordinates\tZIP"
    assert cat["ab12-cd34"]["size_bytes"] > 0
    cells = {(r["dataset_id"], r["line_no"], r["column_pos"]): r["value"]
             for r in L.lake_cells(datasets, lines).collect()}
    assert cells[("ab12-cd34", 1, 2)] == "Ann" and cells[("ab12-cd34", 1, 3)] is None
    assert cells[("ab12-cd34", 2, 2)] == " " and cells[("ab12-cd34", 3, 1)] == "1"
    assert cells[("ij90-kl12", 1, 1)] == '"q' and cells[("ij90-kl12", 1, 2)] is None
    assert ("ij90-kl12", 2, 3) not in cells
    counts = {r["dataset_id"]: (r["n_rows"], r["n_columns"])
              for r in L.dataset_row_counts(datasets, lines).collect()}
    assert counts == {"ab12-cd34": (3, 3), "ef56-gh78": (0, 2), "ij90-kl12": (2, 2)}


def test_extract_files_and_manifest(spark, tmp_path):
    folder = str(tmp_path / "extracts")
    # Made-up extract files for the test.
    _gz(f"{folder}/ab12-cd34.Street_Name.txt.gz", 'Oak Lane\t5\n"Elm" Road\t\n\t3\n')
    _gz(f"{folder}/ab12-cd34.Agency.txt.gz", "DOT\t7\n")
    man = str(tmp_path / "manifest.txt")
    with open(man, "w") as fh:
        fh.write("ab12-cd34.Street_Name.txt.gz  \n\nab12-cd34.Missing.txt.gz\n"
                 "ab12-cd34.Street_Name.txt.gz\n")
    rows, missing = X.extract_frequencies(X.read_manifest(spark, man),
                                          X.read_extract_folder(spark, folder))
    got = sorted(((r["manifest_pos"], r["column_name"], r["value"], r["declared_count"])
                  for r in rows.collect()), key=repr)
    assert got == sorted([(1, "Street_Name", None, 3), (1, "Street_Name", '"Elm" Road', None),
                          (1, "Street_Name", "Oak Lane", 5)], key=repr)
    assert [r["extract_file"] for r in missing.collect()] == ["ab12-cd34.Missing.txt.gz"]


def test_word_list_files(spark, tmp_path):
    gaz = str(tmp_path / "places.txt")
    with open(gaz, "w") as fh:
        fh.write("City|State short|State full|County|City alias\n"
                 "Schenectady|NY|New York|Schenectady|Schenectady\n"
                 " Albany |NY|New York|Albany|Albany\nAlbany|GA|Georgia|Dougherty|Albany\n")
    names = str(tmp_path / "names.csv")
    with open(names, "w") as fh:
        fh.write("XIOMARA\n quentin \n\nAl\n")
    cities = V.load_gazetteer(V.read_gazetteer_file(spark, gaz))
    assert sorted(r["term"] for r in cities.collect()) == ["albany", "schenectady"]
    given = V.load_name_list(V.read_name_file(spark, names))
    assert sorted(r["term"] for r in given.collect()) == ["al", "quentin", "xiomara"]
    assert cities.where(F.col("term") == "").count() == 0


def test_jobs_run_on_raw_files(spark, data_dir, tmp_path):
    # Made-up extract and complaint files for the test.
    _gz(f"{tmp_path}/extracts/ab12-cd34.Area.txt.gz", "BROOKLYN\t5\nzzzzzz\t2\n")
    (tmp_path / "manifest.txt").write_text("ab12-cd34.Area.txt.gz\nab12-cd34.Missing.txt.gz\n")
    root = f"{data_dir}/sf0.001"
    counts = semantic.profile_extracts(
        X.read_manifest(spark, f"{tmp_path}/manifest.txt"), X.read_extract_folder(spark, f"{tmp_path}/extracts"),
        semantic.load_vocabulary(spark, root), semantic.load_name_list(spark, root),
        semantic.load_gazetteer(spark, root), f"{tmp_path}/profile").collect()
    assert {r.column_name for r in counts} == {"Area"} and sum(r.n_cells for r in counts) == 7
    assert ("other", 2) in {(r.semantic_type, r.n_cells) for r in counts}
    assert spark.read.json(f"{tmp_path}/profile").count() == 1

    names = [f.replace("_", " ").title() for f in REQUEST_FIELDS]
    row = dict.fromkeys(REQUEST_FIELDS, "null") | {"unique_key": "1", "created_date": "07/04/2018 12:00:00 AM",
                                                  "complaint_type": "Noise", "borough": "QUEENS"}
    (tmp_path / "feed.tsv").write_text("\n".join("\t".join(x) for x in (names, row.values())))
    report = requests.write_complaint_report(read_request_file(spark, f"{tmp_path}/feed.tsv"), f"{tmp_path}/report")
    assert {(r.borough, r.season, r.complaint_type, r.ct) for r in report.collect()} == {
        ("QUEENS", "all", "Noise", 1), ("QUEENS", "summer", "Noise", 1)}
    assert spark.read.json(f"{tmp_path}/report/rows_read").first().rows_read == 1


def test_request_file_by_headings(spark, tmp_path):
    # Made-up complaint files for the test: columns in another order, quotes, a bad key, a short line.
    head = "Borough\tUnique Key\tExtra\tComplaint Type\tCreated Date\tLatitude\tDescriptor"
    lines = ['QUEENS\t7\tx\t"loud" music\t06/01/2019 12:00:00 PM\t40.5\t"open\t', "null\t007\t\tnull\t\tnorth\t  ",
             "BRONX\tunknown\tx\ty\tz", "", "BRONX\t8"]
    _gz(f"{tmp_path}/feed/b.tsv.gz", "\n".join([head, *lines]) + "\n")
    (tmp_path / "feed/sub").mkdir()
    (tmp_path / "feed/sub/a.tsv").write_text("unique_key\tStatus\n9\tOpen\n9\tOpen\n")
    got = requests.load_request_file(spark, f"{tmp_path}/feed", f"{tmp_path}/out")
    columns = ["unique_key", "borough", "complaint_type", "latitude", "descriptor", "status"]
    assert sorted(map(tuple, got.select(*columns).collect()), key=str) == [
        (7, "QUEENS", '"loud" music', 40.5, '"open', None), (7, None, None, None, "  ", None),
        (8, "BRONX", None, None, None, None), (9, None, None, None, None, "Open"), (9, None, None, None, None, "Open")]
    assert got.where("created_at is not null").count() == 1
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/out/set_aside").collect()) == ["", lines[2]]
    assert spark.read.json(f"{tmp_path}/out/rows_read").first().rows_read == 7


def test_files_of_one_name_stay_apart(spark, tmp_path):
    # Made-up lake files for the test.
    root = f"{tmp_path}/my lake"
    _gz(f"{root}/a/same.tsv.gz", "x\ty\n1\t2\n\n1\t2\n")
    _gz(f"{root}/b/same.tsv.gz", "z\n5\t6\n")
    _gz(f"{root}/b/other.tsv.gz", "z\n7\n")
    cells = sorted(tuple(r) for r in L.read_folder_cells(spark, root).collect())
    assert [c[:4] + (c[4] or "",) for c in cells] == [
        ("a/same.tsv.gz", 1, 1, "x", "1"), ("a/same.tsv.gz", 1, 2, "y", "2"), ("a/same.tsv.gz", 2, 1, "x", ""),
        ("a/same.tsv.gz", 2, 2, "y", ""), ("a/same.tsv.gz", 3, 1, "x", "1"), ("a/same.tsv.gz", 3, 2, "y", "2"),
        ("b/other.tsv.gz", 1, 1, "z", "7"), ("b/same.tsv.gz", 1, 1, "z", "5")]
    datasets, lines = L.read_lake_folder(spark, root)
    assert {r.dataset_id for r in datasets.collect()} == {"a/same.tsv.gz", "b/same.tsv.gz", "other"}
    assert L.lake_cells(datasets, lines).count() == len(cells)
