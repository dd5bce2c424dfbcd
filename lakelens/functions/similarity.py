"""The partial-match score of two strings, as a Spark expression.

score(a, b): ``s`` is the shorter string (``a`` when both have the same
length), ``l`` the other and ``m`` the length of ``s`` in code points. The
score is 0 when ``m`` is 0, else ``100 * (m - d) / m`` rounded half up, where
``d`` is the least Levenshtein distance between ``s`` and any ``m``-character
substring of ``l``. Containment either way scores 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_edits(m: int | Column, threshold: int) -> int | Column:
    """Most edits ``d`` a shorter string of length ``m`` may need to score above ``threshold``.

    ``score > T`` means ``200 * (m - d) + m >= 2 * m * (T + 1)``, that is
    ``d <= m * (199 - 2T) / 200``.
    """
    if isinstance(m, int):
        return (m * (199 - 2 * threshold)) // 200
    return F.floor(m * F.lit(199 - 2 * threshold) / F.lit(200)).cast("int")


def score_from_distance(m: Column, d: Column) -> Column:
    """``round_half_up(100 * (m - d) / m)`` in integers; 0 when ``m`` is 0."""
    return F.when(m == 0, F.lit(0)).otherwise(
        F.floor((F.lit(200) * (m - d) + m) / (F.lit(2) * m)).cast("int"))


def window_distance(s: Column, l: Column) -> Column:
    """Least Levenshtein distance between ``s`` and the ``len(s)``-windows of ``l``.

    ``l`` must be at least as long as ``s``.
    """
    m = F.length(s)
    starts = F.sequence(F.lit(1), F.length(l) - m + 1)
    return F.array_min(F.transform(starts, lambda i: F.levenshtein(s, l.substr(i, m))))


def partial_score(a: Column, b: Column) -> Column:
    """The partial-match score of ``a`` and ``b`` (0 to 100)."""
    a_short = F.length(a) <= F.length(b)
    s = F.when(a_short, a).otherwise(b)
    l = F.when(a_short, b).otherwise(a)
    m = F.length(s)
    return F.when(m == 0, F.lit(0)).otherwise(score_from_distance(m, window_distance(s, l)))
