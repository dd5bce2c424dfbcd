"""Document fingerprints by one-permutation MinHash, and how alike two of them are.

Every word shingle of a text is hashed once. The high bits of the hash choose
one of many bins, and a bin keeps its least hash. Bins without a shingle borrow
from a random filled bin (optimal densification), so texts with few shingles
are compared in all bins too. Of each bin only the low-order bits are stored.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.llm.rows import SLICE_ROWS
from lakelens.llm.windows import mix

SHINGLE_WORDS = 5
# Bins of a fingerprint; a power of two. The standard error of a likeness is about 0.02.
BINS = 512
# Stored bits of a bin: two bins fit one byte.
BITS = 4
_BIN_NUMBERS = np.arange(BINS, dtype=np.uint64)


@lru_cache(maxsize=256)
def _donors(part: int) -> np.ndarray:
    """The bins that each bin asks in turn when it is empty; later parts hold more tries."""
    rounds = 8 << min(part, 5)
    asks = np.uint64(part << 32) + np.arange(rounds * BINS, dtype=np.uint64)
    return (mix(asks, asks) >> np.uint64(20)).astype(np.int64).reshape(rounds, BINS) % BINS


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Packed fingerprint of one UTF-8 text; empty if the text has no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return b""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    hashes = single[:count]
    for i in range(1, width):
        hashes = mix(hashes, single[i:i + count])
    hashes = np.sort(mix(hashes, hashes))
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    filled = np.zeros(BINS, bool)
    least = np.zeros(BINS, np.uint64)
    filled[bins[first]] = True
    least[bins[first]] = hashes[first]
    empty, part = np.flatnonzero(~filled), 0
    while len(empty):
        asked = _donors(part)[:, empty]
        answers = filled[asked]
        donor = asked[answers.argmax(axis=0), np.arange(len(empty))]
        lucky = filled[donor]
        least[empty[lucky]] = least[donor[lucky]]
        empty, part = empty[~lucky], part + 1
    # Hashing the bin in keeps bins that borrowed one hash from agreeing by chance together.
    low = (mix(least, _BIN_NUMBERS) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes()


def document_fingerprints(rows: DataFrame, columns: dict[str, str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a binary fingerprint of each text column: ``columns`` maps new names to text columns.

    The text columns are dropped, all others kept. Null texts count as empty;
    a text without words has an empty fingerprint. Equal texts have equal
    fingerprints, and a text that several columns or neighbouring rows hold is
    fingerprinted once.
    """
    sources = list(dict.fromkeys(columns.values()))
    kept = [f for f in rows.schema.fields if f.name not in sources]
    schema = T.StructType(kept + [T.StructField(name, T.BinaryType()) for name in columns])

    def run(batches):
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            column = {name: batch.column(batch.schema.get_field_index(name)) for name in batch.schema.names}
            texts = {c: [t or b"" for t in column[c].cast(pa.binary()).to_pylist()] for c in sources}
            prints = {t: fingerprint(t, shingle_words) for t in set().union(*texts.values())}
            made = [pa.array([prints[t] for t in texts[c]], pa.binary()) for c in columns.values()]
            yield pa.RecordBatch.from_arrays([column[f.name] for f in kept] + made, names=schema.names)

    return rows.mapInArrow(run, schema)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles (Jaccard similarity, 0 to 1) of two fingerprinted texts.

    Low-order bits of different hashes agree by chance in one of ``2**BITS``
    bins, which is corrected. Two texts without words are alike, and a text
    without words is unlike any other. Null fingerprints give null.
    """
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.where(a.isna() | b.isna(), np.nan, (a == b).astype(float))
        both = np.flatnonzero([bool(x) and bool(y) for x, y in zip(a, b)])
        if len(both):
            x, y = (np.frombuffer(b"".join(s.iloc[both]), np.uint8).reshape(len(both), -1) for s in (a, b))
            differ = x ^ y
            equal = ((differ >> BITS == 0).sum(axis=1) + (differ & (1 << BITS) - 1 == 0).sum(axis=1)) / BINS
            chance = 2.0 ** -BITS
            out[both] = np.clip((equal - chance) / (1 - chance), 0, 1)
        return pd.Series(out).astype(object).where(~np.isnan(out), None)

    return compare(left, right)
