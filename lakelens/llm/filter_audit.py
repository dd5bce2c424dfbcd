"""Audit how document filters interact: what each removes in every order they could run in.

A document's failures are one bit mask. Documents with the same mask meet the
same fate in every order, so they are counted first, and each count is then
folded over all orders of the filters. Nothing but counts is folded.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.llm.rows import stored

WORD_BREAKS = r"[\x20\x09-\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails each of four quality filters.

    A: under 200 words; B: fewer than half of the words are distinct; C: more
    than 2 % of the characters are capitals; D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, good, toxic)`` per document: bit i of the mask tells that filter i fails.

    The fifth filter, E, fails texts that a smaller ``doc_id`` has as well. A
    null text is empty. A document without an id never fails E, and rows that
    share an id don't fail because of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failures = text_failures(F.col("text"))
    bits = sum((failed.cast("int") * (1 << i) for i, failed in enumerate(failures.values())), F.lit(0))
    measured = stored(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
        .select("doc_id", "part", bits.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-masks")
    # The least id of each text is joined by id, so copies of one text are spread over all tasks.
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    copied = (F.col("first").isNull() & F.col("doc_id").isNotNull()).cast("int")
    return (measured.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
            .select("part", (F.col("mask") + copied * (1 << len(failures))).alias("mask"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def filter_interactions(masks: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Fold documents over all orders of ``filters``: one row per part, order and step.

    ``masks`` has a row per document as :func:`failure_masks` returns them;
    ``filters`` names the bits from the lowest. A row tells for the filter at
    that step how many documents of the part are left after it (``kept``), it
    removed, fail it but were removed before (``redundant``), fail it alone
    (``unique_fails``), and how many labelled good or toxic it removed.
    ``shapley`` sums its removals over all orders.

    Every part has all rows, zeros included. Without documents there are none.
    """
    orders = ["".join(o) for o in permutations(filters)]
    bit = {f: 1 << i for i, f in enumerate(filters)}
    order_array = F.array(*[F.array(*[F.lit(bit[f]) for f in o]) for o in orders])
    cells = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))

    def step(state, filter_bit):
        """Apply one filter to a cell: it removes all of the cell's documents that are left, or none."""
        fails = F.col("mask").bitwiseAND(filter_bit) != 0
        removes = fails & ~state["gone"]
        zero = F.lit(0).cast("long")

        def n(condition, column="n"):
            return F.when(condition, F.col(column)).otherwise(zero)

        counts = F.struct(
            n(~fails & ~state["gone"]).alias("kept"), n(removes).alias("removed"),
            n(fails & state["gone"]).alias("redundant"), n(F.col("mask") == filter_bit).alias("unique_fails"),
            n(removes, "n_good").alias("good_lost"), n(removes, "n_toxic").alias("toxic_lost"))
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    counts_type = "array<struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS) + ">>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(counts_type).alias("steps"))
    folded = F.flatten(F.transform(order_array, lambda order: F.aggregate(order, start, step, lambda s: s["steps"])))
    merged = (cells.select("part", F.posexplode(folded).alias("at", "counts"))
              .groupBy("part", "at").agg(*[F.sum(f"counts.{c}").alias(c) for c in _COUNTS]))
    size = len(filters)
    order = F.element_at(F.array(*map(F.lit, orders)), (F.floor(F.col("at") / size) + 1).cast("int"))
    placed = merged.select("part", order.alias("filter_order"), (F.col("at") % size + 1).cast("int").alias("step"), *_COUNTS)
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return placed.withColumn("shapley", F.sum("removed").over(same_filter))
