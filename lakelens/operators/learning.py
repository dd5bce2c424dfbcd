"""Learn the real-world type of a column extract from hand-labelled extracts.

Every non-missing value of a file labelled with exactly one type is a
training example of that type, weighted by its declared count. When a file's
values vote for its type, counts weigh on a log scale (``log1p``), so one very
common value cannot outweigh the rest of a column.
Values are featurised by their words, character trigrams and shape (digits
and letters classed, hashed), and a multinomial naive Bayes model is fitted
with Spark ML. A file's type is the label with the largest share of the
file's probability mass plus its share of the rule cascade's labels, so
types absent from training can still be named.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, NGram, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelens.functions.forms import is_missing, plain_form

HASH_FEATURES = 1 << 15


def training_rows(extracts: DataFrame) -> DataFrame:
    """Non-missing extract values with their text, their count ``w`` and their ``vote``."""
    count = F.greatest(F.coalesce(F.col("declared_count").cast("double"), F.lit(1.0)), F.lit(0.0))
    return (extracts.where(~is_missing(F.col("value")))
            .select("extract_file", "value", plain_form(F.col("value")).alias("text"),
                    count.alias("w"), F.log1p(count).alias("vote")))


def single_labels(labels: DataFrame) -> DataFrame:
    """Files with exactly one hand label, and that label."""
    return (labels.groupBy("extract_file")
            .agg(F.count(F.lit(1)).alias("n"), F.first("semantic_type").alias("semantic_type"))
            .where(F.col("n") == 1).select("extract_file", "semantic_type"))


def build_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", minTokenLength=1)
    chars = RegexTokenizer(inputCol="padded", outputCol="chars", pattern="", minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="f_words", numFeatures=HASH_FEATURES)
    tf_grams = HashingTF(inputCol="trigrams", outputCol="f_grams", numFeatures=HASH_FEATURES)
    tf_shape = HashingTF(inputCol="shape", outputCol="f_shape", numFeatures=HASH_FEATURES)
    features = VectorAssembler(inputCols=["f_words", "f_grams", "f_shape"], outputCol="features")
    nb = NaiveBayes(modelType="multinomial", weightCol="w", smoothing=1.0)
    return Pipeline(stages=[words, chars, trigrams, tf_words, tf_grams, tf_shape, features, nb])


def _shape_tokens(text) -> object:
    """Shape features: digits as ``9``, letters as ``a``, runs squeezed; per word,
    for the whole value, and the number of words (``12 Oak Lane`` -> ``9 a a``)."""
    squeezed = F.regexp_replace(F.regexp_replace(
        F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), r"\p{L}", "a"), "9+", "9"),
        "a+", "a")
    words = F.split(F.trim(squeezed), r"\s+")
    return F.concat(F.array(F.concat(F.lit("S:"), squeezed),
                            F.concat(F.lit("n:"), F.size(words).cast("string"))),
                    F.transform(words, lambda x: F.concat(F.lit("s:"), x)))


def _prepared(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("padded", F.concat(F.lit(" "), F.col("text"), F.lit(" ")))
            .withColumn("shape", _shape_tokens(F.col("text"))))


def balanced(examples: DataFrame) -> DataFrame:
    """Scale weights so that every type carries the same total weight.

    The per-type totals are one row per type (a fixed, small set), joined
    back by broadcast.
    """
    totals = examples.groupBy("semantic_type").agg(F.sum("w").alias("_total"))
    return (examples.join(F.broadcast(totals), "semantic_type")
            .withColumn("w", F.col("w") * F.lit(1000.0) / F.col("_total")).drop("_total"))


def fit(examples: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit the pipeline on ``(text, w, semantic_type)`` rows; return it and its labels.

    Labels are indexed before the pipeline, so predicting needs no label column.
    Weights are balanced across types first.
    """
    examples = balanced(examples)
    indexer = StringIndexer(inputCol="semantic_type", outputCol="label").fit(examples)
    model = build_pipeline().fit(_prepared(indexer.transform(examples)))
    return model, list(indexer.labelsArray[0])


def predict_files(fitted: tuple[PipelineModel, list[str]], rows: DataFrame,
                  rule_labels: DataFrame | None = None) -> DataFrame:
    """``(extract_file, predicted_type)`` for each file of ``rows``.

    Each label's score is its share of the file's probability mass (values
    weighted by ``vote``) plus, when ``rule_labels(value, label)`` is
    given, the share of the file's weight whose rule label it is (``other``
    aside). The rules can name types that no training file had.
    """
    model, labels = fitted
    scored = model.transform(_prepared(rows))
    names = F.array(*[F.lit(x) for x in labels])
    probs = scored.select("extract_file", "vote",
                          F.posexplode(vector_to_array("probability")).alias("k", "p"))
    model_votes = (probs.groupBy("extract_file", F.get(names, F.col("k")).alias("label"))
                   .agg(F.sum(F.col("p") * F.col("vote")).alias("s")))
    votes = model_votes
    if rule_labels is not None:
        ruled = (rows.join(rule_labels, "value")
                 .where(F.col("label") != "other")
                 .groupBy("extract_file", "label").agg(F.sum("vote").alias("s")))
        votes = votes.unionByName(ruled)
    totals = rows.groupBy("extract_file").agg(F.sum("vote").alias("total"))
    shares = (votes.join(totals, "extract_file")
              .groupBy("extract_file", "label").agg(F.sum(F.col("s") / F.col("total")).alias("s")))
    w = Window.partitionBy("extract_file").orderBy(F.col("s").desc(), F.col("label"))
    best = shares.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
    return best.select("extract_file", F.col("label").alias("predicted_type"))


def is_held_out(name) -> object:
    """Files whose name has an even sum of code points are held out for testing."""
    total = F.aggregate(F.split(name, ""), F.lit(0), lambda acc, c: acc + F.ascii(c))
    return total % 2 == 0


def learn_and_predict(extracts: DataFrame, labels: DataFrame, model_path: str | None = None,
                      rule_labels: DataFrame | None = None
                      ) -> tuple[DataFrame, float, DataFrame]:
    """Train on labelled files; predict unlabelled ones; measure held-out accuracy.

    Returns ``(predictions, accuracy, held_out_predictions)``. Accuracy uses
    a model trained without the held-out files; the returned predictions use
    a model trained on all single-label files, saved to ``model_path``.
    """
    rows = training_rows(extracts)
    single = single_labels(labels)
    examples = rows.join(single, "extract_file")
    test_files = single.where(is_held_out(F.col("extract_file")))
    train = examples.join(test_files.select("extract_file"), "extract_file", "left_anti")
    held_model = fit(train)
    held_pred = predict_files(held_model, rows.join(test_files.select("extract_file"),
                                                    "extract_file", "left_semi"), rule_labels)
    graded = held_pred.join(test_files, "extract_file")
    stats = graded.agg(F.count(F.lit(1)).alias("n"),
                       F.sum((F.col("predicted_type") == F.col("semantic_type")).cast("int"))
                       .alias("ok")).first()
    accuracy = (stats["ok"] or 0) / stats["n"] if stats["n"] else float("nan")
    model = fit(examples)
    if model_path:
        model[0].write().overwrite().save(model_path + "/pipeline")
        examples.sparkSession.createDataFrame([(i, x) for i, x in enumerate(model[1])],
                                              "label int, semantic_type string").write.mode(
            "overwrite").parquet(model_path + "/labels")
    unlabelled = rows.join(labels.select("extract_file").distinct(), "extract_file", "left_anti")
    return predict_files(model, unlabelled, rule_labels), accuracy, graded
