"""Per-cell data types as Column expressions: Date/Time, Integer, Real, Text.

Everything here is a built-in Spark expression (regular expressions, casts,
integer arithmetic), so typing runs inside whole-stage code generation. A
pattern decides the type; the cast only converts, because Spark's casts
accept forms such as ``1d`` or ``0x1p3`` that are not numbers here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.forms import strip

# Whitespace that is stripped around numbers (as ``str.isspace`` sees it).
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# An integer: optional sign and 1 to 38 ASCII digits, with outer whitespace.
INTEGER_PATTERN = rf"^{_WS}*([+-]?[0-9]{{1,38}}){_WS}*$"

# A real: optional sign, digits with an optional point and digits (or a point
# and digits), then an optional exponent; outer whitespace allowed.
REAL_PATTERN = rf"^{_WS}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}*$"

# The date layouts, in the order they are tried. Y is four ASCII digits, m and
# d one or two; a space stands for any run of whitespace.
DATE_LAYOUTS = ["Y-m-d", "d.m.Y", "Ym", "d-m-Y", "m-d-Y", "m/d/Y", "d/m/Y", "d m Y",
                "m d Y", "d/m", "m/d", "d-m", "m-d", "d m", "m d"]

# The layouts that give year, month and day.
FULL_DATE_LAYOUTS = [layout for layout in DATE_LAYOUTS if set("Ymd") <= set(layout)]

# Year used by layouts without a year.
DEFAULT_YEAR = 1900

# Values that can be dates: digit fields joined by separators, or a digit run.
_DATE_SHAPE = rf"^[0-9]+(([-./]|{_WS}+)[0-9]+){{0,2}}$"

# Widths a field may have: a four-digit year, one- or two-digit month and day.
_WIDTHS = {"Y": (4,), "m": (1, 2), "d": (1, 2)}


def _layout_spec(layout: str) -> tuple[str, str]:
    """Separator and field order of a layout: ``m/d/Y`` -> ``("/", "mdY")``."""
    fields = "".join(ch for ch in layout if ch in "Ymd")
    seps = {ch for ch in layout if ch not in "Ymd"}
    return (seps.pop() if seps else ""), fields


def _shape_table(layouts: list[str]) -> dict[str, list[tuple[str, int, int, int]]]:
    """Shape signature -> layouts that fit it, in order, with field slots.

    A signature writes each digit as ``d`` and each whitespace run as one
    space. Slots are 1-based positions of year, month and day among the
    value's digit fields (0 when the layout has no such field).
    """
    from itertools import product
    table: dict[str, list[tuple[str, int, int, int]]] = {}
    for layout in layouts:
        sep, order = _layout_spec(layout)
        for widths in product(*[_WIDTHS[f] for f in order]):
            sig = sep.join("d" * w for w in widths)
            slot = {f: order.index(f) + 1 if f in order else 0 for f in "Ymd"}
            table.setdefault(sig, []).append((layout, slot["Y"], slot["m"], slot["d"]))
    return table


def _is_real_day(y: Column, m: Column, d: Column) -> Column:
    """True when year ``y`` >= 1, month ``m`` and day ``d`` name a real day."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    return (y >= 1) & m.between(1, 12) & (d >= 1) & (d <= days)


def with_date_candidate(df: DataFrame, value_col: str, out_col: str,
                        layouts: list[str] | None = None) -> DataFrame:
    """Add struct ``out_col`` = ``(date_value, layout)`` for the first layout
    naming a real day, else null.

    A value's shape signature (``12/5/2019`` -> ``dd/d/dddd``) is joined to a
    small table, built from the layouts, that lists the layouts fitting each
    shape in order. Only those few candidates are checked for a
    real day, in integer arithmetic, and the first one is built into a date.
    Run-together layouts (``Ym``) take fixed-width fields from the start.
    """
    # The shape table has one row per shape the layouts allow (a few dozen),
    # so broadcasting it is bounded by the layout list, not by the data.
    shapes = F.broadcast(df.sparkSession.createDataFrame(
        list(_shape_table(layouts or DATE_LAYOUTS).items()),
        "_sig string, _layouts array<struct<layout: string, y: int, m: int, d: int>>"))
    value = F.col(value_col)
    sig = F.regexp_replace(F.regexp_replace(value, "[0-9]", "d"), f"{_WS}+", " ")
    staged = (df.select("*", F.when(value.rlike(_DATE_SHAPE), sig).alias("_vsig"))
              .join(shapes, F.col("_vsig") == F.col("_sig"), "left"))
    run_together = F.array(F.substring(value, 1, 4), F.substring(value, 5, 2))
    fields = F.when(value.rlike("[^0-9]"), F.split(value, "[^0-9]+", -1)).otherwise(run_together)

    def day(c: Column) -> Column:
        y, m, d = [F.coalesce(F.get("_fields", c[slot] - 1), F.lit(default))
                   for slot, default in (("y", DEFAULT_YEAR), ("m", 0), ("d", 1))]
        return F.struct(F.when(_is_real_day(y, m, d), F.make_date(y, m, d)).alias("date_value"),
                        c["layout"].alias("layout"))

    # Values without a date's shape, such as long texts, are not split. Checking the layouts as a
    # list keeps the generated code short enough for the JVM to compile it.
    found = F.filter(F.transform("_layouts", day), lambda hit: hit["date_value"].isNotNull())
    return (staged.withColumn("_fields", F.when(F.col("_sig").isNotNull(), fields.cast("array<int>")))
            .select(*df.columns, F.get(found, F.lit(0)).alias(out_col)))


def date_in_layout(value: Column, layout: str) -> Column:
    """The real day a value names in one of ``FULL_DATE_LAYOUTS``, else null."""
    sep, order = _layout_spec(layout)
    fields = ["((?!0000)[0-9]{4})" if f == "Y" else "([0-9]{1,2})" for f in order]
    pattern = r"\A" + (f"{_WS}+" if sep == " " else re.escape(sep)).join(fields) + r"\z"
    y, m, d = [F.regexp_extract(value, pattern, order.index(f) + 1).try_cast("int") for f in "Ymd"]
    # The day's midnight is null for a day that no calendar has.
    midnight = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(value.rlike(pattern), midnight.cast("date"))


def is_padded_number(value: Column) -> Column:
    """Whether a value starts like a number with a zero before another digit, as codes such as ``007`` do."""
    return value.rlike(rf"\A{_WS}*[+-]?0[0-9]")


def integer_value(value: Column) -> Column:
    """Parsed ``DECIMAL(38,0)`` of an integer cell, else null."""
    return F.when(value.rlike(INTEGER_PATTERN), strip(value).try_cast("decimal(38,0)"))


def real_value(value: Column) -> Column:
    """Nearest double of a finite real cell, else null."""
    parsed = strip(value).try_cast("double")
    finite = ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(value.rlike(REAL_PATTERN), F.when(finite, parsed))


def with_cell_types(df: DataFrame, value_col: str = "value",
                    layouts: list[str] | None = None) -> DataFrame:
    """Add ``data_type, date_value, int_value, real_value`` to ``df``.

    Precedence is Date/Time, Integer, Real, Text; the parsed value of a type
    is filled only when the cell has that type. Null cells get a null type.
    """
    v = F.col(value_col)
    picked = with_date_candidate(df, value_col, "_date", layouts).select(
        "*", integer_value(v).alias("_int"), real_value(v).alias("_real"))
    data_type = (F.when(v.isNull(), F.lit(None).cast("string"))
                 .when(F.col("_date").isNotNull(), "Date/Time")
                 .when(F.col("_int").isNotNull(), "Integer")
                 .when(F.col("_real").isNotNull(), "Real")
                 .otherwise("Text"))
    out = picked.select(
        "*", data_type.alias("data_type"),
        F.col("_date.date_value").alias("date_value"),
        F.col("_date.layout").alias("date_layout"))
    out = out.select(
        *[c for c in df.columns], "data_type", "date_value", "date_layout",
        F.when(F.col("data_type") == "Integer", F.col("_int")).alias("int_value"),
        F.when(F.col("data_type") == "Real", F.col("_real")).alias("real_value"),
        F.col("_int").alias("any_int_value"), F.col("_real").alias("any_real_value"))
    return out

