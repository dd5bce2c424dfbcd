"""Score texts by a bigram language model of the corpus itself, with stupid backoff.

Texts are kept in blocks of a few megabytes. Each block sends every n-gram it
holds once, with its count, to the task that the n-gram's hash names. There the
n-grams are exploded and joined to their totals. Totals that other blocks add to
go back to the block in compressed lists, and log scores are summed per text. A
very common word or a text with many copies thus costs one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.llm.rows import keyed, stored

BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
# Words whose n-grams one task counts, and the most tasks to use (as a power of two);
# beyond that, tasks sort on disk.
TASK_WORDS = 1_000_000
MAX_TASK_BITS = 16
# Totals that a task holds before it sends them back.
TOTALS_HELD = 2_000_000


def _squeezed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes before all their second ones."""
    width = numbers.dtype.itemsize
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, width).T), "zstd", asbytes=True)


def _unsqueezed(data: pa.Buffer, n: int, kind: type = np.int32) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * n, "zstd"), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: their ids, word counts, words as numbers, and the hash of each number.

    Number 0 stands for the start of a text.
    """
    block, held = TaskContext.get().partitionId() << 32, 0
    ids, sizes, numbers, known = [], [], [], {None: 0}

    def packed() -> pa.RecordBatch:
        hashes = [xxhash.xxh64_intdigest(w) if w is not None else 0 for w in known]
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([ids], pa.list_(id_type)), pa.array([sizes], pa.list_(pa.int32())),
             pa.array([sum(sizes)], pa.int64()), pa.array([_squeezed(np.concatenate(numbers))]),
             pa.array([np.array(hashes, np.uint64).view(np.int64)], pa.list_(pa.int64()))],
            names=["block", "ids", "sizes", "n_words", "numbers", "hashes"])

    for batch in batches:
        id_type = batch.schema.field("id").type
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            words = text.cast(pa.binary()).as_py().lower().split()
            ids.append(key)
            sizes.append(len(words))
            numbers.append(np.array([known.setdefault(w, len(known)) for w in words], np.int32))
            held += text.as_buffer().size
            if held >= BLOCK_BYTES:
                yield packed()
                block, held = block + 1, 0
                ids, sizes, numbers, known = [], [], [], {None: 0}
    if ids:
        yield packed()


def _arrays(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """The lists and word numbers of every block of a batch, as arrays."""
    for at in range(batch.num_rows):
        row = {name: batch.column(name)[at].values.to_numpy(zero_copy_only=False) for name in ("sizes", "hashes")}
        yield row | {"numbers": _unsqueezed(batch.column("numbers")[at].as_buffer(), int(row["sizes"].sum()))}


def _ngrams(row: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of a block as sorted hashes, their counts, and where they stand.

    The third array numbers the n-gram of every place: first the word pairs,
    then the single words. The fourth holds the first place of every text.
    """
    sizes, word = row["sizes"].astype(np.int64), row["numbers"]
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    context = np.roll(word, 1)
    context[starts] = 0
    hashes = row["hashes"].view(np.uint64)
    pair = hashes[context] * np.uint64(0x9E3779B97F4A7C15)
    pair = ((pair ^ (pair >> np.uint64(32))) + hashes[word]) * np.uint64(0xD6E8FEB86659FD93)
    found = np.concatenate([pair ^ (pair >> np.uint64(32)), hashes[word]])
    grams, place, n = np.unique(found, return_inverse=True, return_counts=True)
    return grams, n, place, starts


def _score(row: dict[str, np.ndarray], answers: pa.ListScalar, n_texts: int, n_words: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed log score of every text of a block, given the totals of its n-grams."""
    sizes = row["sizes"].astype(np.int64)
    if not sizes.any():
        return sizes, np.zeros(len(sizes))
    _, totals, place, starts = _ngrams(row)
    for answer in answers if answers.is_valid else ():
        n = answer["n"].as_py()
        totals[np.cumsum(_unsqueezed(answer["steps"].as_buffer(), n))] = _unsqueezed(
            answer["totals"].as_buffer(), n, np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    _, own, n_own = np.unique(np.tile(text, 2) * len(totals) + place, return_inverse=True, return_counts=True)
    pair, word = (totals[place] - n_own[own]).reshape(2, -1)
    # The start of a text is a context as often as there are texts.
    context = np.roll(word, 1)
    context[starts] = n_texts - 1
    score = np.where(pair > 0, np.log(np.maximum(pair, 1) / np.maximum(context, 1)),
                     np.log(BACKOFF * np.maximum(word, 1) / n_words))
    return sizes, np.bincount(text, score, len(sizes))


def _sent_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress ``(block, place, total)`` rows to a list of places and totals per block."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        block, place, total = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
        order = np.lexsort((place, block))
        block, place, total = block[order], place[order], total[order]
        blocks, starts = np.unique(block, return_index=True)
        rows = [{"n": len(p), "steps": _squeezed(np.diff(p, prepend=np.int32(0))), "totals": _squeezed(t)}
                for p, t in zip(np.split(place, starts[1:]), np.split(total, starts[1:]))]
        kind = pa.struct([("n", pa.int32()), ("steps", pa.binary()), ("totals", pa.binary())])
        return pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(rows, kind)], names=["block", "answer"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= TOTALS_HELD:
            yield packed()
            held, size = [], 0
    if size:
        yield packed()


def _ngram_totals(blocks: DataFrame, n_words: int) -> DataFrame:
    """``(block, answers)``: corpus counts of the n-grams that other blocks hold as well.

    An answer lists places, as steps from one to the next, and their totals.
    Places count the block's n-grams in the order of their hashes. An n-gram is
    known by its task and 48 more bits of its hash.
    """
    bits = min(MAX_TASK_BITS, math.ceil(math.log2(n_words // TASK_WORDS + 2)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row in (pair for b in batches for pair in zip(b.column("block").to_pylist(), _arrays(b))):
            grams, n, _, _ = _ngrams(row)
            tasks, starts = np.unique(grams >> np.uint64(64 - bits), return_index=True)
            rest = ((grams << np.uint64(bits)) >> np.uint64(16)).view(np.int32).reshape(-1, 2)
            ends = pa.array(np.append(starts, len(grams)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(values)))
                     for values in (rest[:, 1].astype(np.int16), rest[:, 0], n.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(tasks), block)), pa.array(tasks.astype(np.int32)),
                 pa.array(starts.astype(np.int32)), *lists],
                names=["block", "task", "first", "high", "low", "n"])

    sent = blocks.filter("n_words > 0").select("block", "sizes", "numbers", "hashes").mapInArrow(
        send, "block long, task int, first int, high array<smallint>, low array<int>, n array<int>")
    exploded = sent.repartitionById(1 << bits, "task").select(
        "block", "task", "first", F.posexplode(F.arrays_zip("high", "low", "n")).alias("at", "gram")).select(
        "block", "task", (F.col("first") + F.col("at")).alias("place"), "gram.*")
    # One shuffle counts the n-grams and joins the totals to them: equal n-grams are in one task.
    counted = exploded.withColumn("total", F.sum("n").over(Window.partitionBy("task", "high", "low")))
    back = counted.filter("total > n").select("block", "place", "total").mapInArrow(
        _sent_back, "block long, answer struct<n: int, steps: binary, totals: binary>")
    return back.groupBy("block").agg(F.collect_list("answer").alias("answers"))


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, log_score, mean_log_score)`` for every row of ``docs``.

    A word scores the share of its context's occurrences that it follows. If
    no other text has the pair, it scores 0.4 times its share of all words. A
    text's own words are left out of the counts it is scored by, but exact
    copies in other rows count. Words that no other text has count once. A
    text without words, null ones included, scores 0 and has no mean.
    N-grams are told apart by 64-bit hashes.
    """
    id_type = docs.schema[id_col].dataType
    layout = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("sizes", T.ArrayType(T.IntegerType())), T.StructField("n_words", T.LongType()),
        T.StructField("numbers", T.BinaryType()), T.StructField("hashes", T.ArrayType(T.LongType()))])
    blocks = stored(keyed(docs, id_col, text_col).select("id", "text").mapInArrow(_blocks, layout), "text-blocks")
    n_texts, n_words = blocks.agg(F.coalesce(F.sum(F.size("sizes")), F.lit(0)),
                                  F.coalesce(F.sum("n_words"), F.lit(0))).first()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, answers, row in zip(batch.column("ids"), batch.column("answers"), _arrays(batch)):
                sizes, scores = _score(row, answers, n_texts, n_words)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(sizes), pa.array(scores)],
                                                 names=["id", "n_words", "log_score"])

    answered = blocks.join(_ngram_totals(blocks, n_words), "block", "left").select(
        "ids", "sizes", "numbers", "hashes", "answers")
    scored = answered.mapInArrow(score, T.StructType([
        T.StructField("id", id_type), T.StructField("n_words", T.LongType()),
        T.StructField("log_score", T.DoubleType())]))
    return scored.select(F.col("id").alias(id_col), "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
