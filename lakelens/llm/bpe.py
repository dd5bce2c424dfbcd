"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

Every prefix of a word has one encoding, so it has one last token. For each
prefix, an automaton over the vocabulary lists the tokens that end there. The
last token is the one that merging would leave beside the last token of the
prefix before it. Back-pointers from the end give the ids. No merge is ever
replayed.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.llm.rows import map_texts

# Pieces of text remembered per worker; when full, the memory starts afresh.
REMEMBERED = 400_000
# Pairs of neighbouring tokens remembered in the same way.
REMEMBERED_PAIRS = 500_000
_NEVER = 1 << 60
# Python counts these as white space when splitting; Unicode does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder for a tokenizer file with byte-level words and an end-of-word suffix."""

    def __init__(self, spec: str):
        tokenizer = json.loads(spec)
        model = tokenizer["model"]
        self.suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.tokens = {i: t for t, i in vocab.items()}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens.update({i: t for t, i in special.items()})
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        split = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        letters = _byte_letters()
        self.letters = {b: letters[b] for b in range(256)}

        self.rank, self.parts = {}, {}
        self.born = dict.fromkeys(vocab.values(), -1)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.rank[pair] = rank
            self.parts[whole], self.born[whole] = pair, rank
        self.automaton = ahocorasick.Automaton()
        reached = set()
        for token, i in sorted(vocab.items(), key=lambda item: self.born[item[1]]):
            pair = self.parts.get(i)
            if pair is None or (reached.issuperset(pair) and self._apart(*pair, self.born[i])):
                reached.add(i)
                self.automaton.add_word(self._marked(token), (len(self._marked(token)), i))
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.neighbours: dict[int, bool] = {}

    def _marked(self, token: str) -> str:
        """A token's letters, the last one shifted out of range if it ends a word."""
        if token.endswith(self.suffix) and token != self.suffix:
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + 512)
        return token

    def _apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether merges ranked below ``until`` leave two neighbours unjoined.

        Undoes the latest merge on either side of the border, step by step. Of
        two tokens that touched the border, a merge across it would have come
        first if it ranks before the merge that used one of them up; at equal
        rank, the one further left comes first.
        """
        born, parts, rank = self.born, self.parts, self.rank
        ties = False
        while True:
            across = rank.get((left, right), _NEVER)
            if across < until or (ties and across == until):
                return False
            a, b = born[left], born[right]
            if a > b:
                left, until, ties = parts[left][1], a, False
            elif b >= 0:
                right, until, ties = parts[right][0], b, True
            else:
                return True

    def _word(self, word: str) -> list[int]:
        """Ids of one word given in byte letters."""
        word = word[:-1] + chr(ord(word[-1]) + 512)
        last: list[int | None] = [None] * len(word)
        width = [0] * len(word)
        neighbours = self.neighbours
        if len(neighbours) >= REMEMBERED_PAIRS:
            neighbours.clear()
        for end, (size, token) in self.automaton.iter(word):
            if last[end] is None:
                before = end - size
                if before >= 0:
                    left = last[before]
                    if left is None:
                        continue
                    pair = left << 32 | token
                    apart = neighbours.get(pair)
                    if apart is None:
                        apart = neighbours[pair] = self._apart(left, token)
                    if not apart:
                        continue
                last[end], width[end] = token, size
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(last[at])
            at -= width[at]
        return ids[::-1]

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of text without white space, as little-endian 32-bit integers."""
        text = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        ids: list[int] = []
        for word in self.pieces(text.lower()):
            ids += self._word(word if word.isalnum() and word.isascii() else
                              "".join(map(self.letters.__getitem__, word.encode())))
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.special_pattern and "<" in text:
            parts = self.special_pattern.split(text)
            if len(parts) > 1:
                return b"".join(self.special.get(p) or self._plain(p) for p in parts)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        pieces = (regex.split(r"\p{White_Space}+", text) if _SEPARATORS.search(text) else text.split())
        known = self.known
        out = []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = self._piece(piece)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(piece) <= 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordBpe:
    return WordBpe(spec)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, spec: str, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``n_tokens`` and ``ids``; other columns stay.

    ``spec`` is a tokenizer file's content (see :func:`read_tokenizer`).
    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text
    has no tokens. A clashing ``ids`` or ``n_tokens`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def work(texts: pa.Array) -> list[pa.Array]:
        encode = _encoder(shared.value).encode
        ids = [encode(t) for t in texts.cast(pa.string()).to_pylist()]
        return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]

    rows = docs.drop("ids", "n_tokens").withColumn(text_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return map_texts(rows, text_col, [T.StructField("n_tokens", T.LongType()),
                                      T.StructField("ids", T.BinaryType())], work)


def decode_ids(encoded: DataFrame, spec: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Replace the ids column by the decoded text ``to``; null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def work(ids: pa.Array) -> list[pa.Array]:
        decode = _encoder(shared.value).decode
        return [pa.array([decode(i) for i in ids.to_pylist()], pa.string())]

    rows = encoded.withColumn(ids_col, F.coalesce(ids_col, F.lit(b"")))
    return map_texts(rows, ids_col, [T.StructField(to, T.StringType())], work)
