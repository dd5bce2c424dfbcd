"""SimHash near-duplicates by meeting in the middle.

Two fingerprints that differ in at most ``2h`` bits have a common variant
within ``h`` bits of each. So every distinct fingerprint stands for the ball
of its variants within half the radius, variants are shuffled to buckets, and
fingerprints that meet on one variant are linked.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.llm.rows import map_texts
from lakelens.operators.components import connected_components
from lakelens.session import cut_lineage

BITS = 64
# Variants that one bucket expands in memory; the number of buckets follows from it.
VARIANTS_PER_BUCKET = 2_000_000


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Majority vote of the hash bits of a text's word shingles, as a signed long.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 15):  # keeps the unpacked bits of long texts small
        block = hashes[part:part + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(rows: DataFrame, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """Replace the text column by ``fingerprint``, its SimHash as a signed long."""
    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64())]
    return map_texts(rows, text_col, [T.StructField("fingerprint", T.LongType())], work)


def _ball(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for k in range(radius + 1)
                     for bits in combinations(range(BITS), k)], np.uint64)


def _fold(values: np.ndarray, bits: int) -> np.ndarray:
    """XOR of the ``bits``-wide chunks: fold(a ^ b) = fold(a) ^ fold(b)."""
    out = np.zeros_like(values)
    for shift in range(0, BITS, bits):
        out ^= values >> np.uint64(shift)
    return out & np.uint64((1 << bits) - 1)


def _forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Least node each of ``size`` nodes reaches through the links, by label passing."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], least)
        np.minimum.at(after, root[right], least)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def link_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(left, right)`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` has one column ``fingerprint`` without repeats. The distance
    must be even, so that members of one variant's group are all within it.

    A variant's bucket is the XOR of its chunks, so a fingerprint knows which
    few buckets its variants fall in. It is sent once to each, and the bucket
    expands the variants there. Buckets multiply with the input, which keeps
    the variants of each below a fixed number. In a bucket, the links are
    thinned to a spanning forest, so large groups of near copies stay linear.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even and not negative")
    ball = _ball(max_distance // 2)
    variants = distinct.count() * len(ball)
    bits = min(32, max(1, math.ceil(math.log2(max(2, variants / VARIANTS_PER_BUCKET)))))
    folded = _fold(ball, bits)
    masks = {int(k): ball[folded == k] for k in np.unique(folded)}
    own = reduce(lambda a, b: a.bitwiseXOR(b),
                 [F.shiftrightunsigned("fingerprint", s) for s in range(0, BITS, bits)])
    sent = distinct.select("fingerprint", F.explode(F.array(*[F.lit(k) for k in masks])).alias("to"))
    sent = sent.select("fingerprint",
                       own.bitwiseAND(F.lit((1 << bits) - 1)).bitwiseXOR(F.col("to")).alias("bucket"))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["fingerprint"].to_numpy().view(np.uint64)
        reach = _fold(prints, bits) ^ np.uint64(group["bucket"].iloc[0])
        values, owners = [], []
        for k in np.unique(reach):
            at, own_masks = np.flatnonzero(reach == k), masks[int(k)]
            values.append((prints[at][:, None] ^ own_masks[None, :]).ravel())
            owners.append(np.repeat(at, len(own_masks)))
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        met = np.flatnonzero(value[1:] == value[:-1])
        left, right = owner[met], owner[met + 1]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_distance
        root = _forest(left[near], right[near], len(prints))
        moved = np.flatnonzero(root != np.arange(len(prints)))
        return pd.DataFrame({"left": prints[moved].view(np.int64),
                             "right": prints[root[moved]].view(np.int64)})

    return sent.groupBy("bucket").applyInPandas(meet, "left long, right long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the least id reachable over links between fingerprints
    of at most ``max_distance`` differing bits. A null or empty text has the
    fingerprint 0 and is linked like any other; repeated rows keep their
    repeats; a null id is never a component's name unless the whole component
    has none.
    """
    rows = docs.select(docs[id_col].alias("id"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    marked = cut_lineage(fingerprints(rows, "text", shingle_words))
    least = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    roots = connected_components(link_fingerprints(least.select("fingerprint"), max_distance))
    placed = least.join(roots, least["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")
