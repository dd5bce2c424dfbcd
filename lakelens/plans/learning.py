"""Learned semantic types: train on hand-labelled extracts, predict the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakelens.operators.learning import learn_and_predict
from lakelens.plans.semantic import classify_values
from lakelens.session import cut_lineage, fresh_work_path
from lakelens.sources.tables import read_table


def learn_semantic_type(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted type of every unlabelled extract file.

    The model is saved under ``out`` (by default a new folder inside the
    session's checkpoint folder), with the held-out accuracy beside it.
    """
    out = out or fresh_work_path(spark, "semantic-model")
    rule_labels = cut_lineage(classify_values(spark, root))
    preds, accuracy, _ = learn_and_predict(read_table(spark, root, "column_extracts"),
                                           read_table(spark, root, "extract_labels"),
                                           os.path.join(out, "model"), rule_labels)
    spark.createDataFrame([(float(accuracy),)], "held_out_accuracy double").write.mode(
        "overwrite").json(os.path.join(out, "accuracy"))
    return preds
