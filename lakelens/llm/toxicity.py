"""Toxicity scores from a chain of linear classifiers.

Each category has a column of labels. They are predicted in the order given,
and each model also sees the probabilities of the categories before it. In
training, these probabilities come from models that did not see the row, so
later models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.llm.rows import map_texts, stored

# Bound of what training gathers. The vocabulary follows from it: words of at least MIN_TEXTS of these rows.
MAX_TRAINING_ROWS = 20_000
MIN_TEXTS = 3
FOLDS = 3
# Texts of each class that every word is assumed to occur in besides the real
# ones; keeps words of a few texts from looking telling.
PRIOR = 2.0

_WORDS = re.compile(r"\w+").findall
# Stands for a label that a row lacks.
UNKNOWN = -1.0
_ROW = "fold int, features array<int>, labels array<double>, seen array<double>"


class Chain(NamedTuple):
    """A fitted chain; the last of its ``categories`` decides the verdict.

    ``weights`` has a column per category: a row per word of ``vocabulary``,
    then the weights of the earlier categories, then the intercept.
    """
    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    weights: np.ndarray
    threshold: float
    accuracy: float


def distinct_words(text: bytes) -> set[str]:
    """The lower-cased words of a text."""
    return set(_WORDS(text.decode().lower()))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(features: list[np.ndarray], seen: np.ndarray, label: np.ndarray, width: int,
                 steps: int = 200, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model on word sets and ``seen`` numbers, intercept last.

    Every word counts by its log ratio between the classes, which lets a few
    hundred rows tell telling words from frequent ones. Accelerated gradient
    steps over all rows, as long as the rows' mean square length allows.
    """
    column = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    inside = np.bincount(column, label[row], width)
    outside = np.bincount(column, minlength=width) - inside
    ratio = (np.log((inside + PRIOR) / (label.sum() + 2 * PRIOR))
             - np.log((outside + PRIOR) / (len(label) - label.sum() + 2 * PRIOR)))
    size = np.bincount(row, ratio[column] ** 2, len(label)) + (seen ** 2).sum(axis=1) + 1
    rate = 4 / max(size.mean(), 1.0) if len(label) else 1.0
    weights = ahead = np.zeros(width + seen.shape[1] + 1)
    for step in range(steps):
        score = np.bincount(row, (ratio * ahead[:width])[column], len(label)) + seen @ ahead[width:-1] + ahead[-1]
        miss = (_sigmoid(score) - label) / max(1, len(label))
        slope = np.concatenate([ratio * np.bincount(column, miss[row], width), miss @ seen, [miss.sum()]])
        slope[:-1] += decay * ahead[:-1]
        before, weights = weights, ahead - rate * slope
        ahead = weights + step / (step + 3) * (weights - before)
    return np.concatenate([ratio * weights[:width], weights[width:]])


def _training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                   label_cols: Sequence[str], max_rows: int) -> tuple[DataFrame, dict[str, int]]:
    """Word numbers and labels of the chosen rows, and the vocabulary that numbers them."""
    known = [F.coalesce(labels[c].cast("double"), F.lit(UNKNOWN)) for c in label_cols]
    # Rows with the last label come first, as only they can teach the verdict.
    chosen = (labels.select(labels[id_col].alias("id"), F.array(*known).alias("labels"))
              .dropna().filter(F.array_max("labels") > UNKNOWN)
              .orderBy(F.element_at("labels", -1) == UNKNOWN, F.xxhash64("id"), "id").limit(max_rows))
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    rows = rows.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.min("labels").alias("labels"))

    def split(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([sorted(distinct_words(t)) for t in texts.to_pylist()], pa.list_(pa.string()))]

    rows = stored(map_texts(rows, "text", [T.StructField("words", T.ArrayType(T.StringType()))], split), "labelled")
    common = (rows.select(F.explode("words").alias("word")).groupBy("word").count()
              .filter(F.col("count") >= MIN_TEXTS).select("word").orderBy("word"))
    vocabulary = {r["word"]: i for i, r in enumerate(common.collect())}

    def number(batches):
        for batch in batches:
            words = batch.column("words").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("fold"),
                 pa.array([[vocabulary[w] for w in text if w in vocabulary] for text in words], pa.list_(pa.int32())),
                 batch.column("labels"), pa.array([[]] * len(words), pa.list_(pa.float64()))],
                names=["fold", "features", "labels", "seen"])

    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    return stored(rows.select(fold.alias("fold"), "words", "labels").mapInArrow(number, _ROW), "word-sets"), vocabulary


def fit_chain(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_cols: Sequence[str] = ("toxic",), max_rows: int = MAX_TRAINING_ROWS) -> Chain:
    """Fit the chain on at most ``max_rows`` labelled rows, chosen by a hash of their id.

    Of rows that share an id, the least text is used, with its least labels.

    ``label_cols`` are columns of 0 and 1, a category each, in the order of the
    chain; the last one decides the verdict. Rows with a null id are not used,
    and a null label keeps its row out of that category's model only. Without
    labelled rows every probability is one half and nothing is rejected.
    For each category, one task per fold fits a model on the other folds and
    predicts its own; one more fits the final model on all rows.
    """
    rows, vocabulary = _training_rows(docs, labels, id_col, text_col, label_cols, max_rows)
    width, size = len(vocabulary), len(vocabulary) + len(label_cols)
    weights = np.zeros((size, len(label_cols)))
    for number, _ in enumerate(label_cols):
        def fit(group: pd.DataFrame) -> pd.DataFrame:
            out = int(group["model"].iloc[0])
            label = np.array([x[number] for x in group["labels"]])
            seen = np.array([list(x) for x in group["seen"]]).reshape(len(group), number)
            held_out = group["fold"].to_numpy() == out
            train = ~held_out & (label != UNKNOWN)
            features = group["features"].tolist()
            fitted = fit_logistic([f for f, t in zip(features, train) if t], seen[train], label[train], width)
            if out == FOLDS:
                return pd.DataFrame({"fold": [-1], "features": [None], "labels": [None], "seen": [fitted.tolist()]})
            rest = group[held_out].drop(columns="model")
            word_score = np.array([fitted[f.astype(np.int64)].sum() for f, t in zip(features, held_out) if t])
            chance = _sigmoid(word_score + seen[held_out] @ fitted[width:-1] + fitted[-1])
            return rest.assign(seen=[[*s, p] for s, p in zip(seen[held_out].tolist(), chance.tolist())])

        models = F.explode(F.array(*[F.lit(m) for m in range(FOLDS + 1)])).alias("model")
        step = stored(rows.select("*", models).groupBy("model").applyInPandas(fit, _ROW), "chain-step")
        for found in step.filter("fold = -1").select("seen").collect():
            weights[:width + number, number] = found["seen"][:-1]
            weights[-1, number] = found["seen"][-1]
        rows = step.filter("fold >= 0")
    return Chain(tuple(label_cols), vocabulary, weights, *_best_threshold(rows))


def _best_threshold(rows: DataFrame) -> tuple[float, float]:
    """The overall threshold with the best accuracy on held-out probabilities, and that accuracy."""
    bins = rows.filter(F.element_at("labels", -1) != UNKNOWN).groupBy(F.round(F.element_at("seen", -1), 2).alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.element_at("labels", -1)).alias("k")).collect()
    total = sum(r["n"] for r in bins)
    if not total:
        return 1.1, 0.0
    right = {cut / 100: sum(r["k"] if r["p"] >= cut / 100 else r["n"] - r["k"] for r in bins) / total
             for cut in range(5, 100)}
    best = max(right, key=lambda cut: (right[cut], -abs(cut - 0.5)))
    return best, right[best]


def toxicity_scores(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with a further column ``toxicity``.

    It is a struct of each category's probability and the verdict ``rejected``,
    true when the overall probability reaches the chain's threshold. Texts
    without words, null ones included, are never rejected. An existing column
    of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    fields = [T.StructField(c, T.DoubleType()) for c in chain.categories] + [T.StructField("rejected", T.BooleanType())]
    arrow = pa.struct([(c, pa.float64()) for c in chain.categories] + [("rejected", pa.bool_())])

    def work(texts: pa.Array) -> list[pa.Array]:
        categories, vocabulary, weights, threshold, _ = shared.value
        width, out = len(vocabulary), []
        for text in texts.to_pylist():
            words = distinct_words(text or b"")
            score = weights[[vocabulary[w] for w in words if w in vocabulary]].sum(axis=0) + weights[-1]
            chances: list[float] = []
            for number in range(len(categories)):
                chances.append(float(_sigmoid(score[number] + np.dot(chances, weights[width:width + number, number]))))
            out.append(dict(zip(categories, chances)) | {"rejected": bool(words) and chances[-1] >= threshold})
        return [pa.array(out, arrow)]

    return map_texts(docs.drop("toxicity"), text_col, [T.StructField("toxicity", T.StructType(fields))], work,
                     keep_text=True)
