"""Prepare a document corpus for training: filter, de-duplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, root)``: the documents that the stage before
kept, and the folder with the side tables. All but the last return documents
with their own columns, whatever others there are.

Documents are told apart by their place in the table, not by ``doc_id``: rows
without an id, or that share one, are judged one by one. A null text counts as
empty; an empty text is no reason to drop a document, but of several only one
stays, as they are copies. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm import bpe, decontamination, near_duplicates, secret_scan, toxicity
from lakelens.llm.rows import stored
from lakelens.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row, the same each time the stored table is read."""
    return docs.withColumn("row_number", F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the toxicity chain does not reject; each copy gets the same verdict."""
    chain = toxicity.fit_chain(docs, read_table(spark, root, "labels"), label_cols=("quality", "toxic"))
    return toxicity.toxicity_scores(docs, chain).filter(~F.col("toxicity.rejected")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, repeated rows included."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(rows, id_col="row_number")
    first = groups.filter(F.col("row_number") == F.col("component_id")).select("row_number")
    return rows.join(first, "row_number", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage, those without words included."""
    rows = _numbered(docs)
    found = decontamination.contamination(rows, read_table(spark, root, "benchmark"), id_col="row_number")
    hit = found.filter("n_hit > 0").select("row_number")
    return rows.join(hit, "row_number", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace the credentials in every document by a mark of their kind, and count its characters anew."""
    masked = secret_scan.redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn every document into token ids; an empty one has none."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents, each written out before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
