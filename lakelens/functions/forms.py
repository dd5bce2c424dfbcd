"""Match forms of a value: the normalised strings that type rules compare.

- ``plain``: outer whitespace removed, lowercased.
- ``person``: lowercased; ``&`` removed; the word ``and`` removed where it
  stands alone; ``/`` turned into a space; ``-`` removed; outer whitespace
  removed.
- ``business``: ``plain`` without dots.
- ``college``: ``plain`` with commas turned into spaces and ``&`` removed.

A value counts as missing when it is null or its ``plain`` form is empty,
``null`` or ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain forms that stand for a missing value.
MISSING_TOKENS = ["", "null", "-"]

# Whitespace as ``str.isspace`` sees it: the Unicode White_Space characters
# (no-break space included) and the four ASCII separator controls.
WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# The same characters, one by one.
WHITESPACE_CHARACTERS = "".join(map(chr, [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# ``and`` as a whole word: no letter, digit or underscore touching it.
_AND_WORD = r"(?<![\p{L}\p{N}_])and(?![\p{L}\p{N}_])"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace (tabs and newlines included)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARACTERS))


def plain_form(value: Column) -> Column:
    return F.lower(strip(value))


def person_form(value: Column) -> Column:
    lowered = F.lower(value)
    no_amp = F.regexp_replace(lowered, "&", "")
    no_and = F.regexp_replace(no_amp, _AND_WORD, "")
    spaced = F.regexp_replace(no_and, "/", " ")
    return strip(F.regexp_replace(spaced, "-", ""))


def business_form(value: Column) -> Column:
    return F.regexp_replace(plain_form(value), r"\.", "")


def college_form(value: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(plain_form(value), ",", " "), "&", "")


def is_missing(value: Column) -> Column:
    """True for null values and for plain forms that mean missing."""
    return value.isNull() | plain_form(value).isin(*MISSING_TOKENS)


def tokens(col: Column) -> Column:
    """Non-empty pieces of a string between runs of whitespace."""
    return F.filter(F.split(col, f"{WHITESPACE}+", -1), lambda t: t != "")
