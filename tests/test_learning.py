"""The learned type of held-out extract files meets the accuracy bar."""

import os

from lakelens.operators.learning import learn_and_predict
from lakelens.plans.semantic import classify_values
from lakelens.session import cut_lineage
from lakelens.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    rules = cut_lineage(classify_values(spark, root))
    labels = read_table(spark, root, "extract_labels")
    preds, accuracy, graded = learn_and_predict(read_table(spark, root, "column_extracts"),
                                                labels, str(tmp_path / "model"), rules)
    assert graded.count() > 0
    assert accuracy >= 0.8
    labelled = {r[0] for r in labels.select("extract_file").distinct().collect()}
    assert not labelled & {r[0] for r in preds.select("extract_file").collect()}
    assert os.path.isdir(str(tmp_path / "model" / "pipeline"))
