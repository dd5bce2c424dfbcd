"""Recognise licence notices by a positional index of their rare words.

The index maps each licence word to its places in the templates. Per file, the
licence words that are rarest in the corpus are looked up. Places that agree on
the offset between file and template mark an alignment, which counts once the
template's key phrases stand where they must.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.llm.rows import map_texts

# Short names that mark a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, notice text, and the key phrases that a file must hold in place.
NOTICES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
     and associated documentation files, to deal in the Software without restriction""",
     ("permission is hereby granted free of charge", "without restriction")),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
     fee is hereby granted""", ("permission to use copy modify", "is hereby granted")),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met""",
     ("redistribution and use in source and binary forms", "are permitted provided")),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the
     License at http://www.apache.org/licenses/LICENSE-2.0""",
     ("except in compliance with the license", "apache org licenses")),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation""",
     ("free software you can redistribute it", "gnu general public license")),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0""",
     ("subject to the terms of the mozilla public license",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
)

# Words an alignment may drift by, for words added or lost inside a notice.
DRIFT = 3
# Rarest words of a notice looked up among those that a file holds, and the share of them that must agree.
RARE_WORDS = 6
AGREEING = 0.5

# Maps A-Z to lower case and every other ASCII sign to a space.
_LETTERS = bytes(b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                 for b in range(256))


def words(data: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return data.translate(_LETTERS).split()


class Template(NamedTuple):
    """A phrase or notice as words; a notice also has mandatory key phrases at their places."""
    label: str
    words: list[bytes]
    keys: tuple[tuple[int, list[bytes]], ...]


def _place(part: list[bytes], whole: list[bytes]) -> int:
    return next(i for i in range(len(whole)) if whole[i:i + len(part)] == part)


def templates() -> tuple[list[Template], list[Template]]:
    """The phrases and the notices."""
    notices = []
    for label, text, keys in NOTICES:
        body = words(text.encode())
        notices.append(Template(label, body, tuple((_place(words(k.encode()), body), words(k.encode()))
                                                   for k in keys)))
    return [Template(label, words(p.encode()), ()) for p, label in PHRASES.items()], notices


class Index:
    """Postings of the words of every template, by how rare they are in the corpus."""

    def __init__(self, frequency: dict[bytes, int]):
        self.phrases, self.notices = templates()

        def rarest_first(template: Template) -> list[bytes]:
            return sorted(set(template.words), key=lambda w: (frequency.get(w, 0), w))

        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, phrase in enumerate(self.phrases):
            word = rarest_first(phrase)[0]
            self.postings[word] += [(number, place) for place, w in enumerate(phrase.words) if w == word]
        self.rarest = [rarest_first(notice) for notice in self.notices]
        self.mandatory = [frozenset(w for _, key in notice.keys for w in key) for notice in self.notices]
        self.wanted = frozenset(self.postings).union(*self.rarest)

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, int, str]], list[str], float]:
        """Phrase places ``(start, end, label)``, labels of verified notices, and the best match share."""
        held, found = self.wanted.intersection(text), set()
        # A notice is looked up by the rarest of its words that this file holds.
        notices = {n: set([w for w in words if w in held][:RARE_WORDS])
                   for n, words in enumerate(self.rarest) if self.mandatory[n] <= held}
        sought = held.intersection(self.postings).union(*notices.values())
        places = defaultdict(list)
        for at, word in enumerate(text) if sought else ():
            if word in sought:
                places[word].append(at)
        for word in held.intersection(self.postings):
            for number, place in self.postings[word]:
                phrase = self.phrases[number]
                for start in (at - place for at in places[word] if at >= place):
                    if text[start:start + len(phrase.words)] == phrase.words:
                        found.add((start, start + len(phrase.words), phrase.label))
        labels, score = set(), 1.0 if found else 0.0
        for number, rare in notices.items():
            share = self._aligned(self.notices[number], rare, places, text)
            if share:
                labels.add(self.notices[number].label)
                score = max(score, share)
        return sorted(found), sorted(labels), score

    @staticmethod
    def _aligned(notice: Template, rare: set[bytes], places: dict[bytes, list[int]], text: list[bytes]) -> float:
        """Share of the notice's words near the best place where its rare words and all key phrases agree."""
        sought = [(place, word) for place, word in enumerate(notice.words) if word in rare]
        votes = Counter(at - place for place, word in sought for at in places[word])
        best = 0.0
        for start in votes:
            near = sum(votes.get(start + d, 0) for d in range(-DRIFT, DRIFT + 1))
            if near >= AGREEING * len(sought) and all(
                    any(text[at:at + len(key)] == key
                        for at in range(max(0, start + place - DRIFT), start + place + DRIFT + 1))
                    for place, key in notice.keys):
                here = set(text[max(0, start - DRIFT):max(0, start + len(notice.words) + DRIFT)])
                best = max(best, sum(w in here for w in notice.words) / len(notice.words))
        return best


def word_frequency(rows: DataFrame, text_col: str) -> dict[bytes, int]:
    """In how many texts of the corpus each licence word occurs.

    The result has one entry per word of the fixed templates, so it is small
    however large the corpus.
    """
    phrases, notices = templates()
    wanted = frozenset(w for t in phrases + notices for w in t.words)

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(wanted.intersection(words(text)))
        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": pa.array(seen.values(), pa.int64())})

    counts = rows.select(text_col).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, phrases, notices, score)`` per row.

    ``phrases`` holds ``(start, end, label)`` word positions from 0 of every
    licence name; ``notices`` the labels of verified notices; ``score`` the
    best share of a template found, from 0 to 1. A null or empty text has no
    words and no match.
    """
    rows = docs.select(id_col, F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("\0text"))
    index = Index(word_frequency(rows, "\0text"))
    place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))

    def work(texts: pa.Array) -> list[pa.Array]:
        counts, phrases, notices, scores = [], [], [], []
        for data in texts.to_pylist():
            text = words(data)
            found, labels, score = index.scan(text)
            counts.append(len(text))
            phrases.append([{"start": a, "end": b, "label": n} for a, b, n in found])
            notices.append(labels)
            scores.append(score)
        return [pa.array(counts, pa.int64()), pa.array(phrases, place),
                pa.array(notices, pa.list_(pa.string())), pa.array(scores, pa.float64())]

    fields = T.StructType.fromDDL("n_words long, phrases array<struct<start: long, end: long, label: string>>, "
                                  "notices array<string>, score double").fields
    return map_texts(rows, "\0text", fields, work)
