"""Document quality rules with a verdict on whole hosts.

Documents are measured one by one. Hosts are judged by the share of their
documents that fail, pulled towards the corpus average by an empirical beta
prior, so a host with few documents is not condemned by one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.llm.rows import stored
from lakelens.operators.sizing import broadcast_if_small

_SPACE = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8


def text_measures(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by the counts the rules need; other columns stay.

    ``n_words`` and ``word_chars`` count words and their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier line, and ``n_repeat_words`` the words inside an
    8-word window that the text holds twice or more. A null text has no words.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c != text_col]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = rows.select(*kept, text.alias("\0text"))
    lines = F.filter(F.split("\0text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(*kept, "\0text", F.array_remove(F.split("\0text", _SPACE), "").alias("\0words"),
                       lines.alias("\0lines"))
    starts = F.when(F.size("\0words") >= REPEAT_WINDOW,
                    F.sequence(F.lit(1), F.size("\0words") - (REPEAT_WINDOW - 1))).otherwise(
                        F.array().cast("array<int>"))
    rows = rows.select(
        *kept, F.size("\0words").cast("long").alias("n_words"),
        F.length(F.array_join("\0words", "")).cast("long").alias("word_chars"),
        (F.length("\0text") - F.length(F.regexp_replace("\0text", r"[#*$%&|<>]+", F.lit("")))).cast("long")
        .alias("n_symbols"),
        F.size("\0lines").cast("long").alias("n_lines"),
        (F.size("\0lines") - F.size(F.array_distinct("\0lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("\0words", i, REPEAT_WINDOW))).alias("\0windows"))
    return _with_repeated_words(rows, kept + [F.col(c) for c in
                                              ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")])


def _with_repeated_words(rows: DataFrame, kept: list[Column]) -> DataFrame:
    """Count the words under repeated windows: sort the window hashes, keep equal neighbours, merge."""
    order = F.array_sort(F.transform("\0windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size("\0windows") > F.size(F.array_distinct("\0windows"))
    rows = rows.select(*kept, F.when(some, order).alias("\0order"))
    twice = F.filter("\0order", lambda e, j: (e.h == F.get("\0order", j - 1).h) | (e.h == F.get("\0order", j + 1).h))
    rows = rows.select(*kept, F.array_sort(F.transform(twice, lambda e: e.i)).alias("\0at"))
    added = F.transform("\0at", lambda p, j: F.least(F.lit(REPEAT_WINDOW),
                                                     F.coalesce(F.get("\0at", j + 1) - p, F.lit(REPEAT_WINDOW))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.select(*kept, F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words"))


def judge_hosts(marks: DataFrame, limit: float = 0.5) -> DataFrame:
    """``(host, n, rate, bad)`` from rows ``(host, failed)``.

    The prior's mean and weight are fitted to the hosts' own rates by their
    first two moments. A host is bad if its shrunk rate exceeds ``limit``.
    """
    hosts = marks.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    hosts = hosts.withColumn("raw", F.col("k") / F.col("n"))
    fit = hosts.agg(F.sum("k") / F.sum("n"), F.var_pop("raw"), F.avg(1 / F.col("n"))).first()
    mean, spread, noise = fit[0] or 0.0, fit[1] or 0.0, fit[2] or 0.0
    within = mean * (1 - mean)
    between = max(spread - within * noise, 1e-6)  # what sampling alone does not explain
    weight = min(max(within / between - 1, 1.0), 1e6)
    rate = (F.col("k") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.select("host", "n", rate.alias("rate"), (rate > limit).alias("bad"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     host_limit: float = 0.5) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    A document fails by itself if it has under 20 words or if repeated windows
    cover over 30 % of them. One with over a fifth of symbols, or mostly
    repeated lines, counts against its host too. ``kept`` is false for
    documents that fail by themselves and for all documents of a bad host. Rows
    with a null host are judged together.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[host_col].alias("host"), docs[text_col].alias("text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    against = failed | (5 * F.col("n_symbols") > F.col("word_chars")) | (2 * F.col("n_dup_lines") > F.col("n_lines"))
    marks = stored(text_measures(rows).withColumn("base_failed", failed).withColumn("failed", against),
                   "quality-marks")
    bad = judge_hosts(marks, host_limit).filter("bad").select(F.col("host").alias("bad_host"), "rate")
    bad = broadcast_if_small(bad, F.length(F.coalesce(F.col("bad_host").cast("string"), F.lit(""))) + 32)
    joined = marks.join(bad, marks["host"].eqNullSafe(bad["bad_host"]), "left")
    return joined.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & F.col("rate").isNull()).alias("kept"))
