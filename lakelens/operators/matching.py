"""Dictionary joins: exact, token, substring and fuzzy matches of values to terms.

Values are the (growing) side and are never broadcast. Dictionaries are
broadcast after their size is measured, and every join is an equi-join, so
no pairing of every value with every term is ever formed.

Substring and fuzzy matches use partition-based blocking (Li et al.,
"Pass-Join", PVLDB 2011): if the shorter string ``s`` (length ``m``) is within
``e`` edits of some window of the longer string ``l``, then cutting ``s`` into
``e + 1`` pieces leaves at least one piece intact inside ``l``. Each piece's
first few characters are equi-joined to the same-length grams of the other
side; the surviving pairs are verified (``instr``) and scored exactly. The
budget ``e`` follows from the score threshold and ``m``, so no match above the
threshold is lost.

Long values are searched in overlapping parts, so that the work grows with the
length of a value and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.forms import tokens
from lakelens.functions.similarity import max_edits, partial_score
from lakelens.operators.columns import compared_text
from lakelens.operators.sizing import broadcast_when, is_small_counts

# Length of the grams pieces are joined on (shorter pieces join on themselves).
GRAM = 3

# Characters from the start of one part of a long value to the start of the next.
PART = 100


DictionaryInfo = tuple[bool, list[int]]


def dictionary_info(terms: DataFrame) -> DictionaryInfo:
    """``(small, gram_lengths)`` of a dictionary, from one aggregate.

    ``small``: the dictionary and every frame derived from it (up to ``GRAM``
    grams or one piece per character of a term, each row carrying the term)
    may be broadcast. ``gram_lengths``: the lengths of the first grams of
    its pieces, ``min(GRAM, length)`` over the terms.
    """
    n = F.length("term")
    row = terms.agg(F.count(F.lit(1)).alias("rows"),
                    F.sum(F.coalesce(n * (n + 48) * GRAM, F.lit(0)) + 64).alias("bytes"),
                    F.collect_set(F.least(n, F.lit(GRAM))).alias("lens")).first()
    small = is_small_counts(row["rows"] or 0, row["bytes"] or 0)
    return small, sorted(x for x in row["lens"] if x and x > 0)


def combine_info(*infos: DictionaryInfo) -> DictionaryInfo:
    """Info of a dictionary made of the given ones: small if all are, all their lengths."""
    lengths = sorted({x for _, lens in infos for x in lens})
    return all(small for small, _ in infos), lengths


def _term_side(terms: DataFrame, groups: list[str], info: DictionaryInfo | None) -> DataFrame:
    small = (info or dictionary_info(terms))[0]
    return broadcast_when(terms.select(*groups, "term").distinct(), small)


def match_exact(values: DataFrame, terms: DataFrame, form: str = "plain",
                groups: list[str] | None = None, info: DictionaryInfo | None = None
                ) -> DataFrame:
    """Rows of ``values`` whose ``form`` equals a term, with the term's groups.

    ``info`` (from ``dictionary_info`` of the source dictionary) spares
    measuring a dictionary derived from it.
    """
    groups = groups or []
    dic = _term_side(terms, groups, info)
    return values.join(dic, F.col(form) == F.col("term")).drop("term")


def match_token(values: DataFrame, terms: DataFrame, form: str = "plain",
                groups: list[str] | None = None, info: DictionaryInfo | None = None
                ) -> DataFrame:
    """Rows of ``values`` with a whitespace-separated token equal to a term.

    Tokens are exploded and deduplicated per value before a broadcast
    equi-join; one row per value and group.
    """
    groups = groups or []
    dic = _term_side(terms, groups, info)
    keyed = values.select("*", F.explode(F.array_distinct(tokens(F.col(form)))).alias("_tok"))
    hits = keyed.join(dic, F.col("_tok") == F.col("term"))
    return hits.drop("_tok", "term").distinct()


def _pieces(df: DataFrame, text: str, edits: Column, keep: list[str]) -> DataFrame:
    """Cut ``text`` into ``edits + 1`` near-equal pieces; keep each piece's gram."""
    m = F.length(text)
    k = edits + 1
    exploded = df.select(*keep, text, m.alias("_m"), k.alias("_k"),
                         F.explode(F.sequence(F.lit(0), edits)).alias("_i"))
    start = F.floor(F.col("_i") * F.col("_m") / F.col("_k")).cast("int")
    end = F.floor((F.col("_i") + 1) * F.col("_m") / F.col("_k")).cast("int")
    piece = F.col(text).substr(start + 1, end - start)
    return (exploded.select(*keep, text, piece.alias("_piece"))
            .select(*keep, text, "_piece",
                    F.col("_piece").substr(F.lit(1), F.least(F.lit(GRAM), F.length("_piece")))
                    .alias("_gram")))


def _grams(df: DataFrame, text: str, lengths: list[int], keep: list[str]) -> DataFrame:
    """Distinct substrings of ``text`` of the given lengths, one row each.

    Repeats are dropped within the row, so nothing is shuffled here.
    """
    def of_length(q: int) -> Column:
        starts = F.when(F.length(text) >= q, F.sequence(F.lit(1), F.length(text) - q + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda p: F.col(text).substr(p, F.lit(q)))

    grams = F.array_distinct(F.concat(*map(of_length, lengths)))
    return df.select(*keep, text, F.explode(grams).alias("_gram"))


def _longest(terms: DataFrame) -> int:
    """Characters of the longest term."""
    return terms.agg(F.max(F.length("term"))).first()[0] or 0


def _parts(forms: DataFrame, longest: int) -> DataFrame:
    """``(_key, _part)``: the texts ``_v`` cut into overlapping parts, with a key for each text.

    Every window of up to ``longest`` characters lies whole in some part. A
    text of up to ``longest`` characters is its own only part; the parts of a
    longer text are longer than that.
    """
    last = F.greatest(F.ceil((F.length("_v") - longest) / PART) - 1, F.lit(0)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last),
                        lambda i: F.col("_v").substr(i * PART + 1, F.lit(PART + longest)))
    return forms.select(compared_text(F.col("_v")).alias("_key"), F.explode(parts).alias("_part"))


def _of_whole_texts(found: DataFrame, parts: DataFrame, forms: DataFrame, form: str) -> DataFrame:
    """What was ``found`` in parts ``_v``, once for each text that has such a part."""
    texts = forms.select(compared_text(F.col("_v")).alias("_key"), F.col("_v").alias(form))
    keyed = found.join(parts, F.col("_v") == F.col("_part")).drop("_v", "_part")
    others = [c for c in keyed.columns if c not in ("_key", "score")]
    if "score" in keyed.columns:
        keyed = keyed.groupBy("_key", *others).agg(F.max("score").alias("score"))
    return keyed.distinct().join(texts, "_key").select(form, *[c for c in found.columns if c != "_v"])


def _candidates(left: DataFrame, right: DataFrame, forms: DataFrame, terms: DataFrame, groups: list[str],
                small: bool, check: Column) -> DataFrame:
    """``(_v, *groups, term)`` of the values and terms that share a gram.

    A small dictionary is broadcast, the texts stay where they are, and only
    pairs that pass ``check`` are kept. Else only hashes travel with the grams,
    the texts are joined to the pairs found, and the caller's score or
    containment test is the check.
    """
    pair = ["_v", *groups, "term"]
    if small:
        return left.join(F.broadcast(right), "_gram").where(check).select(*pair).distinct()
    value, term = F.xxhash64("_v").alias("_value_id"), F.xxhash64("term", *groups).alias("_term_id")
    ids = (left.select(value, "_gram").join(right.select(term, "_gram"), "_gram")
           .select("_value_id", "_term_id").distinct())
    return (ids.join(forms.select("_v", value), "_value_id")
            .join(terms.select(*groups, "term", term), "_term_id").select(*pair).distinct())


def containing_pairs(values: DataFrame, terms: DataFrame, form: str = "plain",
                     groups: list[str] | None = None, info: DictionaryInfo | None = None,
                     name_terms: bool = True) -> DataFrame:
    """``(form, *groups, term)`` for every term found inside a value's ``form``.

    Without ``name_terms``, one row ``(form, *groups)`` for all terms of a group.

    The term's first gram is equi-joined to the grams of the values, then the
    containment is checked. Values are keyed by their distinct forms.
    """
    groups = groups or []
    forms = values.select(F.col(form).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    dic = terms.select(*groups, "term").distinct()
    pieces = _pieces(dic, "term", F.lit(0), groups)
    small, lengths = info or dictionary_info(terms)
    named = [*groups, "term"] if name_terms else groups
    if not lengths:
        return forms.select(F.col("_v").alias(form), *[F.lit(None).cast("string").alias(g)
                                                      for g in named]).limit(0)
    parts = _parts(forms, _longest(terms))
    texts = parts.select(F.col("_part").alias("_v")).distinct()
    grams = _grams(texts, "_v", lengths, [])
    contains = F.instr(F.col("_v"), F.col("term")) > 0
    found = _candidates(grams, pieces, texts, dic, groups, small, contains).where(contains)
    return _of_whole_texts(found.select("_v", *named).distinct(), parts, forms, form)


def fuzzy_pairs(values: DataFrame, terms: DataFrame, threshold: int, form: str = "plain",
                groups: list[str] | None = None, info: DictionaryInfo | None = None,
                name_terms: bool = True) -> DataFrame:
    """``(form, *groups, term, score)`` for every pair scoring above ``threshold``.

    Without ``name_terms``, one row ``(form, *groups)`` for all terms of a group.

    Both directions are blocked: a value shorter than (or as long as) a term
    is cut into pieces joined to the term's grams, and a term shorter than a
    value is cut into pieces joined to the value's grams. Pairs whose shorter
    string needs no edit are containments and score 100 without a distance;
    the rest are scored with the sliding-window distance.
    """
    groups = groups or []
    forms = (values.select(F.col(form).alias("_v")).where(F.length("_v") > 0).distinct())
    dic = terms.select(*groups, "term").where(F.length("term") > 0).distinct()

    # Direction 1: the value is the shorter string.
    # The dictionary's grams of every length up to GRAM are few, so they are
    # built without first scanning the values for the lengths in use.
    small, lengths = info or dictionary_info(terms)
    longest = _longest(terms)
    parts = _parts(forms, longest)
    texts = parts.select(F.col("_part").alias("_v")).distinct()
    v_pieces = _pieces(texts.where(F.length("_v") <= longest), "_v", max_edits(F.length("_v"), threshold), [])
    t_grams = _grams(dic, "term", list(range(1, GRAM + 1)), groups)
    shorter = F.length("_v") <= F.length("term")
    cands = [_candidates(v_pieces, t_grams, texts, dic, groups, small,
                         shorter & (F.instr(F.col("term"), F.col("_piece")) > 0)).where(shorter)]
    # Direction 2: the term is the shorter string.
    t_pieces = _pieces(dic, "term", max_edits(F.length("term"), threshold), groups)
    if lengths:
        # A low threshold cuts terms into pieces shorter than any whole term.
        lengths = sorted(r["n"] for r in t_pieces.select(F.length("_gram").alias("n")).distinct().collect() if r["n"])
        v_grams = _grams(texts, "_v", lengths, [])
        cands.append(_candidates(v_grams, t_pieces, texts, dic, groups, small,
                                 ~shorter & (F.instr(F.col("_v"), F.col("_piece")) > 0)).where(~shorter))
    pairs = cands[0] if len(cands) == 1 else cands[0].unionByName(cands[1])
    pairs = pairs.distinct()
    least = F.least(F.length("_v"), F.length("term"))
    contained = (F.instr(F.col("_v"), F.col("term")) > 0) | (F.instr(F.col("term"), F.col("_v")) > 0)
    score = F.when(contained, F.lit(100)).when(
        max_edits(least, threshold) == 0, F.lit(0)).otherwise(
        partial_score(F.col("_v"), F.col("term")))
    found = pairs.select("_v", *groups, "term", score.alias("score")).where(F.col("score") > threshold)
    return _of_whole_texts(found if name_terms else found.select("_v", *groups).distinct(), parts, forms, form)


def best_term(pairs: DataFrame, keys: list[str], score: str | None = "score") -> DataFrame:
    """One row per ``keys``: the best-scoring term, ties to the least term."""
    if score is None:
        return pairs.groupBy(*keys).agg(F.min("term").alias("term"))
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col("term").alias("term")))
    return (pairs.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b.term").alias("term"),
                    (-F.col("_b.neg")).cast("int").alias(score)))
