"""Collapse logged chat snapshots and render the conversations that remain.

A chat logged after every turn leaves many rows of snapshots, each a prefix of
the next. Each turn carries a rolling hash of the conversation up to it. A
conversation whose last hash occurs inside a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.llm.rows import stored

# Turns numbered in one block; a long conversation is spread over many tasks.
BLOCK_TURNS = 1000


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's place, the number of turns, and two hashes of all turns up to it."""
    block = F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / BLOCK_TURNS)
    turns = turns.withColumn("block", block)
    in_order = Window.partitionBy("conv", "block").orderBy("turn", "role", "text")
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv", "block").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("conv", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(Window.partitionBy("conv")).alias("n_turns"))
    placed = turns.join(sizes, ["conv", "block"]).withColumn("place", F.row_number().over(in_order) + F.col("before"))
    for name, seed in (("a", 1), ("b", 2)):
        placed = placed.withColumn(name, F.xxhash64(F.lit(seed), "place", "role", "text"))
    placed = stored(placed.drop("before"), "chat-turns")
    sums = placed.groupBy("conv", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    zero = F.lit(0).cast("long")
    sums = sums.select("conv", "block", *[F.coalesce(F.bit_xor(c).over(earlier), zero).alias(f"{c}_before")
                                          for c in ("a", "b")])
    so_far = Window.partitionBy("conv", "block").orderBy("place")
    return placed.join(sums, ["conv", "block"]).select(
        "conv", "turn", "role", "text", "place", "n_turns",
        *[F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in ("a", "b")])


def render_turn(role: Column, text: Column) -> Column:
    """One turn of the chat template."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("\n<|end|>\n"))


def maximal_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                          role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render every conversation that is not a prefix of a longer one.

    Returns ``(<conv_col>, part, n_turns, rendered)``. Conversations of up to
    1,000 turns are one row; longer ones continue in further parts, so no row
    grows without bound. Of equal conversations, the one with the least id
    stays. Turns are ordered by number, then role and text; exact repeats of a
    row count once. Null roles and texts read as empty, and turns without a
    conversation id form one conversation.
    """
    rows = turns.select(F.struct(turns[conv_col].alias("id")).alias("conv"), turns[turn_col].cast("long").alias("turn"),
                        F.coalesce(turns[role_col].cast("string"), F.lit("")).alias("role"),
                        F.coalesce(turns[text_col].cast("string"), F.lit("")).alias("text")).distinct()
    hashed = stored(_prefix_hashes(rows), "chat-prefixes")
    whole = (hashed.filter("place = n_turns").groupBy("a", "b", "n_turns").agg(F.min("conv").alias("conv")))
    inside = hashed.filter("place < n_turns").select("a", "b", F.col("place").alias("n_turns")).distinct()
    kept = whole.join(inside, ["a", "b", "n_turns"], "left_anti").select("conv")
    part = F.floor((F.col("place") - 1) / BLOCK_TURNS).cast("int")
    lines = F.sort_array(F.collect_list(F.struct("place", render_turn(F.col("role"), F.col("text")).alias("line"))))
    return (hashed.join(kept, "conv", "left_semi").withColumn("part", part).groupBy("conv", "part")
            .agg(F.count(F.lit(1)).alias("n_turns"), F.array_join(F.transform(lines, lambda t: t.line), "").alias("rendered"))
            .select(F.col("conv.id").alias(conv_col), "part", "n_turns", "rendered"))


def collapse_snapshots(snapshots: DataFrame, id_col: str = "snapshot_id", messages_col: str = "messages") -> DataFrame:
    """Keep one snapshot of every chat that no other snapshot continues, and count those it stands for.

    Each row holds a whole chat so far, as a list of messages with ``role`` and
    ``text``. A snapshot continues another if it has more messages and begins
    with all of the other's. Of equal snapshots the least id stays. Nulls equal
    nulls but not empty text, a null message equals one without role and text,
    and null or empty lists are ignored. Ids must be filled and unique.

    Returns the rows that stay, with all their columns, and ``n_snapshots``: how
    many snapshots have exactly these messages or an earlier part of them.
    Messages travel as digests, so no text is shuffled until the rows are known.
    """
    digests = F.transform(messages_col, lambda m: F.md5(F.to_json(F.struct(
        m["role"].alias("role"), m["text"].alias("text")))))
    turns = snapshots.select(F.col(id_col).alias("conv"), F.posexplode(digests).alias("turn", "text"))
    parts = stored(_prefix_hashes(turns.withColumn("role", F.lit(""))), "chat-snapshots").select(
        "conv", "a", "b", "place", "n_turns")
    key = ["a", "b", "place"]
    lists = stored(parts.where("place = n_turns").groupBy(*key)
                   .agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n")), "chat-lists")
    last = lists.join(parts.where("place < n_turns").select(*key).distinct(), key, "left_anti").select("conv")
    counts = (parts.join(last, "conv", "left_semi").join(lists.drop("conv"), key)
              .groupBy("conv").agg(F.sum("n").alias("n_snapshots")))
    return snapshots.join(counts.withColumnRenamed("conv", id_col), id_col)
