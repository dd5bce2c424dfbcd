"""Rendering values as text the way profiles show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(x: Column) -> Column:
    """A double as its shortest round-trip decimal text, in the common notation.

    Numbers whose leading digit has a decimal exponent from -4 to 15 are
    written plainly with at least one fractional digit (``0.0``,
    ``40.758535``, ``10000000.0``, ``0.0001``); others in scientific form with
    a signed exponent of at least two digits (``1e+16``, ``1.5e-05``,
    ``1e+300``). The digits are those of Spark's own text, which are the
    shortest round-trip digits except for a few extreme subnormals on JVMs
    before version 19; only its ``E`` notation is rewritten.
    """
    s = x.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mant.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mant, "[-.]", ""), "0+$", "")
    frac = F.substring(digits, exp + 2, 1000)
    plain_big = F.concat(F.rpad(digits, exp + 1, "0"), F.lit("."),
                         F.when(frac == "", F.lit("0")).otherwise(frac))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, plain_big).otherwise(plain_small)
    tail = F.when(F.length(digits) > 1, F.concat(F.lit("."), F.substring(digits, 2, 1000)))
    sci = F.concat(F.substring(digits, 1, 1), F.coalesce(tail, F.lit("")), F.lit("e"),
                   F.when(exp >= 0, F.lit("+")).otherwise(F.lit("-")),
                   F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string")))
                   .otherwise(F.abs(exp).cast("string")))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(~s.contains("E"), s)
            .when(exp.between(-4, 15), F.concat(sign, plain))
            .otherwise(F.concat(sign, sci)))
