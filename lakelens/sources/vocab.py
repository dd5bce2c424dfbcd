"""Dictionaries of real-world types: word lists, place names and given names.

Every dictionary is a DataFrame ``(semantic_type, term)`` (or ``(term)``) of
distinct terms stripped of outer whitespace and lowercased, with null and
empty terms dropped. Dictionaries are read once and joined to the values,
never collected into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.forms import strip

# Home state whose places make up the city dictionary.
HOME_STATE = "NY"


def clean_term(col: Column) -> Column:
    """Strip outer whitespace and lowercase; empty results become null."""
    stripped = F.lower(strip(col))
    return F.when(stripped != "", stripped)


def load_vocabulary(vocab: DataFrame) -> DataFrame:
    """Distinct ``(semantic_type, term)`` of the raw word lists, cleaned."""
    return (vocab.select("semantic_type", clean_term(F.col("term")).alias("term"))
            .where(F.col("term").isNotNull())
            .distinct())


def load_gazetteer(gazetteer: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Distinct cleaned city names of one state (the ``city`` column, not aliases)."""
    return (gazetteer.where(F.col("state_short") == state)
            .select(clean_term(F.col("city")).alias("term"))
            .where(F.col("term").isNotNull())
            .distinct())


def load_name_list(names: DataFrame) -> DataFrame:
    """Distinct cleaned given names."""
    return (names.select(clean_term(F.col("name")).alias("term"))
            .where(F.col("term").isNotNull())
            .distinct())


def terms_of(vocabulary: DataFrame, semantic_type: str) -> DataFrame:
    """The ``term`` column of one list of a cleaned vocabulary."""
    return vocabulary.where(F.col("semantic_type") == semantic_type).select("term")


def read_gazetteer_file(spark, path: str) -> DataFrame:
    """A pipe-separated place file with a header as the gazetteer columns.

    The header names ``City`` and ``State short`` (any case and spacing) are
    mapped to ``city`` and ``state_short``; other columns are kept renamed
    the same way (lowercase, spaces to ``_``).
    """
    raw = spark.read.options(sep="|", header="true", quote="", escape="").csv(path)
    return raw.toDF(*[c.strip().lower().replace(" ", "_") for c in raw.columns])


def read_name_file(spark, path: str) -> DataFrame:
    """A headerless one-column file of given names as ``(name)``."""
    return spark.read.schema("name string").option("quote", "").csv(path)
