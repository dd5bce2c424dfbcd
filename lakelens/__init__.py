"""lakelens: profile a lake of messy tables, label values with real-world types,
and rank event categories by area and season, all as Spark DataFrame jobs.

Subpackages:

- ``sources``: readers that turn raw inputs (lake catalog and lines, column
  extracts, word lists, the complaint feed) into typed DataFrames.
- ``functions``: Column expressions (cell types, date layouts, match forms,
  the partial-match score) that stay inside Spark's code generation.
- ``operators``: DataFrame -> DataFrame building blocks (frequencies, typed
  statistics, top-k, dictionary joins, detectors, rankings, sketches).
- ``plans``: end-to-end jobs that read tables under a root folder and chain
  operators; each takes ``(spark, root)`` and returns a DataFrame.
- ``streaming``: Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"
