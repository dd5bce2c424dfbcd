"""Small helpers the corpus operators share: row keys and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.session import fresh_work_path


SLICE_ROWS = 1000


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_key, text)`` of every row, whatever other columns it has.

    ``text_key`` is a hash of the text. Together with the id it tells rows
    apart even when ids repeat or are null; rows equal in both are copies and
    get the same result.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("text_key"),
                       text.alias("text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the keys of :func:`keyed`; a null id equals a null id."""
    return left["id"].eqNullSafe(right["id"]) & (left["text_key"] == right["text_key"])


def text_mapper(columns: T.StructType, text_col: str, fields: list[T.StructField],
                work: Callable[[pa.Array], list[pa.Array]], keep_text: bool = False, slice_rows: int = SLICE_ROWS,
                ) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], T.StructType]:
    """The function that :func:`map_texts` runs on Arrow batches of ``columns``, and the schema it gives."""
    kept = [f for f in columns.fields if keep_text or f.name != text_col]
    schema = T.StructType(kept + fields)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Short slices keep few texts and results in memory at once.
        for batch in (b.slice(at, slice_rows) for b in batches for at in range(0, b.num_rows, slice_rows)):
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary())
            others = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays(others + work(texts), names=names)

    return run, schema


def map_texts(rows: DataFrame, text_col: str, fields: list[T.StructField],
              work: Callable[[pa.Array], list[pa.Array]], keep_text: bool = False) -> DataFrame:
    """Add columns computed from whole batches of UTF-8 texts.

    ``work`` gets one Arrow array of binary texts and returns an array per
    field. Every other column is kept; the text column only if asked for.
    """
    return rows.mapInArrow(*text_mapper(rows.schema, text_col, fields, work, keep_text))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Cuts the lineage of wide intermediate tables in a compressed form that
    every executor can read, so losing one costs nothing.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
