"""Remove long byte strings that occur more than once in a corpus.

A radix sort of all suffixes, cut off at the threshold length and run from
the most significant digit down. A suffix that is alone in its bucket after
any digit cannot start a repeated string and drops out. Neighbouring suffixes
share their first digit, so one row stands for a whole run of them:

1. The first digit of a suffix is the least-hashed half-length gram inside
   its first ``length`` bytes.
2. The second digit is the text of the whole run. Runs equal in it repeat
   with all their suffixes.
3. Only runs that share the first digit but not the second are taken apart,
   first into short runs that are compared in the same way, and where these
   differ too, into single suffixes, whose last digit is the hash of all
   ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelens.llm.rows import keyed, stored
from lakelens.llm.windows import BLOCK, mix, sliding_least, window_hashes

# Suffixes in a short run.
PART = 16
RUNS = "text_key long, start int, suffixes int, digit long, run long"


def _runs(text: bytes, length: int) -> list[np.ndarray]:
    """Start, number of suffixes, first digit and run hash of each run of a text."""
    parts = []
    gram = length // 2
    for block in range(0, len(text) - length + 1, BLOCK):  # long texts go block by block
        data = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - block), block)
        grams, whole = window_hashes(data, (gram, length))
        least = sliding_least(grams, length - gram + 1)
        start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        end = np.append(start[1:], len(least))
        run = mix(whole[start], whole[end - 1]) + (end - start).astype(np.uint64)
        parts.append([start + block, end - start, grams[least[start]].view(np.int64), run.view(np.int64)])
    return [np.concatenate(column) for column in zip(*parts)]


def _run_batch(found: list[list[np.ndarray]], keys: list[np.ndarray]) -> pa.RecordBatch:
    start, count, digit, run = (np.concatenate(c) for c in zip(*found))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(keys)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
         pa.array(digit), pa.array(run)], names=["text_key", "start", "suffixes", "digit", "run"])


def _suffix_runs(rows: DataFrame, length: int) -> DataFrame:
    """One row per run of neighbouring suffixes that share their first digit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, keys = [], []
            texts = batch.column("text").cast(pa.binary())
            for key, text in zip(batch.column("text_key").to_pylist(), texts):
                if len(text.as_buffer()) >= length:
                    found.append(_runs(text.as_py(), length))
                    keys.append(np.full(len(found[-1][0]), key, np.int64))
            if found:
                yield _run_batch(found, keys)
    return rows.select("text_key", "text").mapInArrow(run, RUNS)


def _hulls(runs: list[dict]) -> Iterator[tuple[int, list[dict]]]:
    """Runs of one text in order, in groups that lie within one block, with each group's start."""
    group: list[dict] = []
    for run in sorted(runs, key=lambda r: r["start"]):
        if group and run["start"] + run["suffixes"] - group[0]["start"] > BLOCK:
            yield group[0]["start"], group
            group = []
        group.append(run)
    if group:
        yield group[0]["start"], group


def _parts(text: bytes, runs: list[dict], length: int, size: int) -> list[np.ndarray]:
    """Take runs apart into shorter runs of up to ``size`` suffixes, each with its own digit.

    Shorter runs are cut at fixed distances from the least gram, so that equal
    suffixes of two texts fall into runs with the same digit.
    """
    out, gram = [], length // 2
    for base, group in _hulls(runs):
        end = group[-1]["start"] + group[-1]["suffixes"] + length - 1
        data = np.frombuffer(text, np.uint8, end - base, base)
        grams, whole = window_hashes(data, (gram, length))
        least = sliding_least(grams, length - gram + 1)
        at = np.concatenate([np.arange(r["start"] - base, r["start"] - base + r["suffixes"]) for r in group])
        part = (least[at] - at) // size
        cut = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (np.diff(at) != 1)
                                             | (least[at[1:]] != least[at[:-1]]))))
        stop = np.append(cut[1:], len(at))
        first, last = at[cut], at[stop - 1]
        digit = whole[first] if size == 1 else mix(grams[least[first]], part[cut].astype(np.uint64))
        run = mix(whole[first], whole[last]) + (stop - cut).astype(np.uint64)
        out.append([first + base, stop - cut, digit.view(np.int64), run.view(np.int64)])
    return [np.concatenate(column) for column in zip(*out)]


def _take_apart(rows: DataFrame, wanted: DataFrame, length: int, size: int) -> DataFrame:
    """The wanted runs as shorter runs, with ``n`` like runs, ``alike`` and ``first`` of each kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found, keys = [], []
            for key, text, runs in zip(batch.column("text_key").to_pylist(), batch.column("text"),
                                       batch.column("runs").to_pylist()):
                if key != last:  # copies of one text arrive together; one of them is enough
                    found.append(_parts(text.cast(pa.binary()).as_py(), runs, length, size))
                    keys.append(np.full(len(found[-1][0]), key, np.int64))
                last = key
            if found:
                yield _run_batch(found, keys)

    listed = wanted.groupBy("text_key").agg(F.collect_list(F.struct("start", "suffixes")).alias("runs"))
    parts = rows.join(listed.hint("merge"), "text_key").mapInArrow(run, RUNS)
    digit, kind = Window.partitionBy("digit"), Window.partitionBy("digit", "run")
    return parts.select(
        "text_key", "start", "suffixes", F.count(F.lit(1)).over(kind).alias("n"),
        (F.min("run").over(digit) == F.max("run").over(digit)).alias("alike"),
        (F.row_number().over(kind.orderBy("text_key", "start")) == 1).alias("first"))


def _cut(text: bytes, spans: list[dict], length: int) -> tuple[int, int, bytes]:
    """Bytes removed, number of maximal removed spans, and what is left."""
    removed = count = end = 0
    kept = []
    for span in sorted(spans, key=lambda s: s["start"]):
        start, stop = span["start"], span["start"] + span["suffixes"] + length - 1
        if start > end or not count:
            kept.append(text[end:start])
            count, end = count + 1, start
        if stop > end:
            removed, end = removed + stop - end, stop
    return removed, count, b"".join([*kept, text[end:]])


def repeated_span_removal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 400) -> DataFrame:
    """Texts without the bytes covered by a ``length``-byte string that starts twice or more.

    Returns ``(<id_col>, n_bytes, n_removed, n_spans, kept)`` per row, ``kept``
    being the remaining bytes. Strings are compared within and across texts as
    UTF-8 bytes and may overlap themselves; they never cross texts. A null
    text counts as empty, and texts shorter than ``length`` stay whole.
    Repeated rows are copies of each other, so both lose what they share.
    ``length`` must be at least 16.
    """
    rows = keyed(docs, id_col, text_col)
    runs = stored(_suffix_runs(rows, length), "suffix-runs")
    digits = (runs.groupBy("digit").agg(F.count(F.lit(1)).alias("n"), F.min("run").alias("low"),
                                        F.max("run").alias("high"))
              .filter("n > 1").select("digit", (F.col("low") == F.col("high")).alias("alike")))
    shared = stored(runs.join(digits, "digit"), "shared-runs")

    split = shared.filter(~F.col("alike"))
    kinds = split.groupBy("digit", "run").agg(F.count(F.lit(1)).alias("n"),
                                              F.min("text_key").alias("text_key"))
    whole = shared.filter("alike").select("text_key", "start", "suffixes").unionByName(
        split.join(kinds.filter("n > 1").select("digit", "run"), ["digit", "run"])
        .select("text_key", "start", "suffixes"))

    wanted = (split.join(kinds.select("digit", "run", "text_key"), ["digit", "run", "text_key"])
              .groupBy("text_key", "start").agg(F.max("suffixes").alias("suffixes")))
    parts = _take_apart(rows, wanted, length, PART)
    single = _take_apart(rows, parts.filter("first AND NOT alike"), length, 1)

    columns = ["text_key", "start", "suffixes"]
    repeated = whole.unionByName(parts.filter("n > 1").select(columns)).unionByName(
        single.filter("n > 1").select(columns))
    spans = (repeated.groupBy("text_key", "start").agg(F.max("suffixes").alias("suffixes"))
             .groupBy("text_key").agg(F.collect_list(F.struct("start", "suffixes")).alias("spans")))

    id_field = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            cuts = [_cut(t, s or [], length) for t, s in zip(texts, batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([c[0] for c in cuts], pa.int64()), pa.array([c[1] for c in cuts], pa.int64()),
                 pa.array([c[2] for c in cuts], pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = rows.join(spans.hint("merge"), "text_key", "left").mapInArrow(
        cut, f"id {id_field}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)
