"""Find credentials in texts.

One keyword automaton passes over the whole text. A regular expression is
anchored only where a keyword of its kind was hit. Token formats that carry a
checksum must also pass it.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.llm.rows import map_texts

_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _base62_crc(body: str) -> str:
    """CRC-32 of a token's random part, as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _ALPHABET[digit] + digits
    return digits


def _long_value(m: re.Match) -> bool:
    return len(m[2]) >= 8


def _long_key(m: re.Match) -> bool:
    return len(m[0]) >= 16


def _checksum(m: re.Match) -> bool:
    return _base62_crc(m[1][:-6]) == m[1][-6:]


# Kind, keywords in lower case, pattern anchored at the keyword, and the test
# a match must pass. Texts are matched as UTF-8 bytes, one character each.
KINDS = (
    ("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
     re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                re.IGNORECASE | re.ASCII), _long_value),
    ("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), _long_key),
    # Hexadecimal runs have no keyword, so this pattern looks for itself.
    ("hex", (), re.compile(r"[0-9a-f]{32,}"), bool),
    ("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
     re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checksum),
)
BASE_KINDS = ("assign", "access", "hex")


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (_, keywords, _, _) in enumerate(KINDS):
        for word in keywords:
            found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def find_secrets(data: bytes) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, by start and then in the order of the kinds.

    Matches of one kind do not overlap, the leftmost first; those that fail
    their test are dropped after they have taken their place.
    """
    text = data.decode("latin-1")
    spans = []
    free = [0] * len(KINDS)
    hits = sorted((end + 1 - size, kind) for end, (size, kind) in
                  _keywords().iter(data.lower().decode("latin-1")))
    for start, kind in hits:
        if start >= free[kind]:
            _, _, pattern, passes = KINDS[kind]
            match = pattern.match(text, start)
            if match:
                free[kind] = match.end()
                if passes(match):
                    spans.append((start, kind, match.end()))
    for kind, (_, keywords, pattern, passes) in enumerate(KINDS):
        if not keywords:
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if passes(m)]
    spans.sort()
    if spans and not data.isascii():
        points, at, count = {}, 0, 0
        for edge in sorted({p for start, _, end in spans for p in (start, end)}):
            count += len(data[at:edge].decode())
            points[edge], at = count, edge
        return [(points[a], points[b], KINDS[k][0]) for a, k, b in spans]
    return [(a, b, KINDS[k][0]) for a, k, b in spans]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, secrets)`` per row: an array of ``(start, end, kind)`` in code points.

    A null or empty text has none. Repeated rows and null ids keep their rows.
    """
    found = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType()),
                                      T.StructField("kind", T.StringType())]))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t)]
                          for t in texts.to_pylist()], kind)]

    rows = docs.select(id_col, F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("\0text"))
    return map_texts(rows, "\0text", [T.StructField("secrets", found)], work)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every secret in the text replaced by ``[kind]``.

    Overlapping secrets become one mark that names the first. Null texts stay
    null, and all columns keep their names and order.
    """
    def mask(data: bytes) -> str:
        text, out, at = data.decode(), [], 0
        for start, end, kind in find_secrets(data):
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([None if t is None else mask(t) for t in texts.to_pylist()], pa.string())]

    return map_texts(docs, text_col, [T.StructField(text_col, T.StringType())], work).select(
        *[f"`{c}`" for c in docs.columns])
