"""Find benchmark passages in a corpus with a positional inverted index.

Each window of a benchmark item is looked up by the words that are rarest in
the corpus, one more than a near match may change, so that at least one of them
is left in every near match. Postings of these words, with their places, are
the index. A posting less its word's place in the item gives the offset at which
the item would lie in the document, and the neighbouring words are compared at
that offset.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.llm.rows import keyed, same_row, stored
from lakelens.operators.sizing import MAX_BROADCAST_BYTES, broadcast_if_small

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _run_length(left: Column, right: Column) -> Column:
    """How many leading elements of two arrays agree."""
    same = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, F.lit(False)).cast("int")
    return F.when(first == 0, F.size(same)).otherwise(first - 1)


def _agreeing(left: Column, right: Column) -> Column:
    """How many elements of two arrays agree place by place."""
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), lambda same: same))


def _anchors(rows: DataFrame, benchmark: DataFrame, item_col: str, text_col: str, window: int,
             looked_up: int) -> DataFrame:
    """The ``looked_up`` rarest words of every item window, with the words before and after each."""
    words = text_words(F.coalesce(benchmark[text_col].cast("string"), F.lit("")))
    items = (benchmark.select(benchmark[item_col].alias("item"), words.alias("body")).filter(F.size("body") > 0)
             .distinct())
    terms = stored(items.select("item", "body", F.posexplode("body").alias("place", "term")), "benchmark-terms")
    # The outer form of explode keeps Spark from splitting each text twice to
    # test for emptiness.
    counts = (rows.select(F.explode_outer(text_words(F.col("text"))).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n"))
              .join(broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"))
    ahead = Window.partitionBy("item", "body").orderBy("place").rowsBetween(0, window - 1)
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "place", "term")).over(ahead)), 1, looked_up)
    # A word that the corpus lacks is changed in every match, so it needs no
    # other word in its stead.
    found = (terms.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
             .withColumn("rarest", rarest)
             .filter((F.col("place") == 0) | (F.col("place") <= F.size("body") - window))
             .select("item", "body", F.explode("rarest").alias("rarest")).filter("rarest.n > 0")
             .select("item", "body", "rarest.term", "rarest.place").distinct())
    around = window - 1
    return found.select(
        "term", "item", F.least(F.size("body"), F.lit(window)).alias("least"),
        F.reverse(F.slice("body", F.greatest(F.col("place") + 1 - around, F.lit(1)),
                          F.least(F.col("place"), F.lit(around)))).alias("before"),
        F.slice("body", F.col("place") + 2, around).alias("after"))


def _postings(rows: DataFrame, anchors: DataFrame, around: int, near_words: int) -> DataFrame:
    """Places of the looked-up words in the documents, with up to ``around`` words on both sides.

    Places where too few words agree for any match are left out before their
    words are copied, as common words have very many of them.
    Words beyond the item's ends are cut off; they are no mismatches.
    """
    words = (rows.select("id", "text_key", text_words(F.col("text")).alias("body"))
             .select("id", "text_key", "body", F.posexplode_outer("body").alias("at", "term")))
    before = F.reverse(F.slice("body", F.greatest(F.col("at") + 1 - around, F.lit(1)),
                               F.least(F.col("at"), F.lit(around))))
    after = F.slice("body", F.col("at") + 2, around)
    # Plain comparisons are compiled, unlike functions over arrays.
    pairs = [pair for j in range(around) for pair in (
        (F.get("body", F.col("at") - 1 - j), F.get("before", F.lit(j))),
        (F.get("body", F.col("at") + 1 + j), F.get("after", F.lit(j))))]
    agreeing = reduce(Column.__add__, [F.coalesce((a == b).cast("int"), F.lit(0)) for a, b in pairs], F.lit(1))
    met = words.join(F.broadcast(anchors), "term").filter(agreeing >= F.least("least", F.lit(near_words)))
    return met.select(
        "id", "text_key", "item", "at", "least", "before", "after",
        F.slice(before, 1, F.size("before")).alias("doc_before"),
        F.slice(after, 1, F.size("after")).alias("doc_after"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      window: int = 10, near_words: int = 8) -> DataFrame:
    """Places where documents hold words of benchmark items.

    One row ``(id, text_key, item, start, stop, exact)`` per looked-up place;
    ``start`` and ``stop`` count words from 0, ``stop`` exclusive. Exact rows
    hold at least ``window`` consecutive words of the item (all of a shorter
    item). The others are near matches: at least ``near_words`` of the words
    around the place stand at the same distance in the item. No window of which
    ``near_words`` words stand in place is missed.

    The looked-up words are broadcast in blocks of bounded size, so a large
    benchmark costs more passes and never more memory.
    """
    rows = keyed(docs, id_col, text_col)
    anchors = stored(_anchors(rows, benchmark, item_col, item_text_col, window,
                              max(1, window - near_words + 1)), "benchmark-anchors")
    size = anchors.agg(F.coalesce(F.sum(F.length(F.to_json(F.struct("*")))), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(2 * size / MAX_BROADCAST_BYTES))
    index = reduce(DataFrame.unionByName, [
        _postings(rows, anchors if blocks == 1 else
                  anchors.filter(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block), window - 1, near_words)
        for block in range(blocks)])
    met = stored(index, "token-postings").select(
        "id", "text_key", "item", "at", "least",
        _run_length(F.col("doc_before"), F.col("before")).alias("back"),
        _run_length(F.col("doc_after"), F.col("after")).alias("ahead"),
        (_agreeing(F.col("doc_before"), F.col("before"))
         + _agreeing(F.col("doc_after"), F.col("after")) + 1).alias("agreeing"))
    exact = F.col("back") + F.col("ahead") + 1 >= F.col("least")
    return met.filter(exact | (F.col("agreeing") >= near_words)).select(
        "id", "text_key", "item", (F.col("at") - F.col("back")).alias("start"),
        (F.col("at") + F.col("ahead") + 1).alias("stop"), exact.alias("exact"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``(<id_col>, n_words, n_hit, items, near_items)`` for every row of ``docs``.

    ``n_hit`` counts words inside any exact match, ``items`` and ``near_items``
    are the sorted ids, as strings, of items matched exactly or only nearly. A
    null text has no words. Items without words are ignored. Rows with a null
    or repeated id each keep their own row.
    """
    rows = keyed(docs, id_col, text_col)
    found = benchmark_matches(docs, benchmark, id_col, text_col, item_col, item_text_col, window)
    found = found.groupBy("id", "text_key", "start", "exact").agg(
        F.max("stop").alias("stop"), F.collect_set(F.col("item").cast("string")).alias("items"))
    earlier = (Window.partitionBy("id", "text_key", "exact").orderBy("start")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.coalesce(F.max("stop").over(earlier), F.lit(0))
    new = F.greatest(F.col("stop") - F.greatest("start", covered), F.lit(0))
    hits = found.withColumn("new", new).groupBy("id", "text_key").agg(
        F.sum(F.when(F.col("exact"), F.col("new"))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("exact"), F.col("items")))))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(~F.col("exact"), F.col("items"))))))
        .alias("near"))
    counted = rows.select("id", "text_key",
                          F.size(F.array_remove(F.split("text", _BETWEEN_WORDS), "")).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return counted.join(hits, same_row(counted, hits), "left").select(
        counted["id"].alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce(F.array_except("near", "items"), none).alias("near_items"))
