"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm import (alignment, bpe, chat_format, decontamination, filter_audit, language_model, license_scan,
                          near_duplicates, quality_rules, repeated_spans, secret_scan, toxicity)
from lakelens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 4-word shingles are within 4 bits."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Drop every byte inside a 400-byte string that the corpus holds twice or more."""
    found = repeated_spans.repeated_span_removal(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    found = secret_scan.secret_spans(read_table(spark, root, "documents"))

    def marks(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    base = F.filter("secrets", lambda s: s.kind.isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
                        F.sha2(marks(base), 256).alias("base_sha256"), marks(F.col("secrets")).alias("spans"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label every document with the licences it names or quotes."""
    found = license_scan.license_matches(read_table(spark, root, "documents"))
    names = F.transform("phrases", lambda p: p.label)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p.start)).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p.start)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, "notices")), ",").alias("labels"), "score")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the word-level tokenizer, decode it again, and digest both."""
    spec = bpe.read_tokenizer()
    encoded = bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), spec)
    encoded = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    return bpe.decode_ids(encoded, spec).select("doc_id", "n_tokens", "ids_sha256",
                                                F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find every benchmark window of 10 words in the documents."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document, judge its host, and say which documents to keep."""
    return quality_rules.quality_verdicts(read_table(spark, root, "documents"))


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Drop chat snapshots that a longer log contains and render the rest."""
    return chat_format.maximal_conversations(read_table(spark, root, "conversations"))


def whole_chats(spark: SparkSession, root: str) -> DataFrame:
    """Recover each help-desk chat once from a log that stores it again after every turn."""
    found = chat_format.collapse_snapshots(read_table(spark, root, "chat_snapshots"))
    return found.select("snapshot_id", F.col("logged_at").cast("timestamp_ntz").alias("logged_at"), "messages",
                        "n_snapshots")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Learn toxicity categories from the labelled documents and score every document."""
    docs = read_table(spark, root, "documents")
    chain = toxicity.fit_chain(docs, read_table(spark, root, "labels"), label_cols=("quality", "toxic"))
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), chain).select(
        "doc_id", "toxicity.*", F.lit(chain.accuracy).alias("held_out_accuracy"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by the word pairs of all the others."""
    return language_model.backoff_scores(read_table(spark, root, "documents"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of two public tokenizers and weigh their links over the corpus."""
    documents = read_table(spark, root, "documents")
    return alignment.link_support(alignment.align_tokens(documents, alignment.read_tokenizers(), compact=True))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Count what five quality filters remove per source, in every order they could run in."""
    masks = filter_audit.failure_masks(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return filter_audit.filter_interactions(masks)
