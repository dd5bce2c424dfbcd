"""Detectors of real-world types, each a DataFrame operator over distinct values.

``values`` is the frame from ``value_forms``: one row per distinct value with
its match forms and missing flag. A detector returns the values that meet its
rule, with the matched term and score where there is one. Rules that are
expressions on a value (phone, ZIP, coordinates, college, address shapes)
stay column expressions; rules against word lists are joins on the distinct
forms of the values, which are then joined back to the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.functions.forms import (business_form, college_form, is_missing, person_form,
                                      plain_form, tokens)
from lakelens.functions.types import INTEGER_PATTERN, real_value
from lakelens.operators import matching as M
from lakelens.sources.vocab import terms_of

# Score a fuzzy match must exceed, per detector.
FUZZY_THRESHOLD = 90
CAR_MAKE_THRESHOLD = 70
# Longest plain form that can be a car make code.
CAR_MAKE_MAX_LENGTH = 5

# First tokens that mark a business name (articles).
BUSINESS_ARTICLES = ["the", "le", "la"]
# Text inside a token that marks a business name.
BUSINESS_TOKEN_MARK = "burger"
# First tokens that mark a postal box or care-of address.
ADDRESS_FIRST_TOKENS = ["po", "p.o.", "co"]
# Text anywhere in a value that marks an address.
ADDRESS_MARKS = ["c/o", "#"]

_WORD = r"[\p{L}\p{N}_]"
# ``and`` as a whole word with a word character somewhere before and after it.
BUSINESS_AND = rf"(?s){_WORD}.*(?<!{_WORD})and(?!{_WORD}).*{_WORD}"
# ``by`` between spaces.
BUSINESS_BY = r" by "
# A possessive: a word character followed by ``'s``.
BUSINESS_POSSESSIVE = rf"{_WORD}'s"
# Starts like a ten-digit phone number.
PHONE_PATTERN = r"^\(?[0-9]{3}\)?[-. ]?[0-9]{3}[-. ]?[0-9]{4}"
# Lengths of a ZIP code (five digits, or nine without the dash).
ZIP_LENGTHS = [5, 9]


def value_forms(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Distinct values (null included) with ``plain, person, business, college, is_missing``."""
    v = F.col("value")
    return (values.select(F.col(value_col).alias("value")).distinct()
            .select("value", plain_form(v).alias("plain"), person_form(v).alias("person"),
                    business_form(v).alias("business"), college_form(v).alias("college"),
                    is_missing(v).alias("is_missing")))


def _present(values: DataFrame) -> DataFrame:
    return values.where(F.col("value").isNotNull() & ~F.col("is_missing"))


def _not_null(values: DataFrame) -> DataFrame:
    return values.where(F.col("value").isNotNull())


def _fuzzy(values: DataFrame, terms: DataFrame, form: str, threshold: int,
           info: M.DictionaryInfo | None = None) -> DataFrame:
    pairs = M.fuzzy_pairs(values, terms, threshold, form, info=info)
    best = M.best_term(pairs, [form])
    return values.join(best, form).select("value", "term", "score")


def detect_person_name(values: DataFrame, names: DataFrame) -> DataFrame:
    """Person form scores above 90 against the name list."""
    return _fuzzy(_present(values), names, "person", FUZZY_THRESHOLD)


def detect_city(values: DataFrame, cities: DataFrame) -> DataFrame:
    """Plain form scores above 90 against the home state's cities."""
    return _fuzzy(_present(values), cities, "plain", FUZZY_THRESHOLD)


def detect_color(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Plain form scores above 90 against the colour list."""
    return _fuzzy(_present(values), terms_of(vocab, "color"), "plain", FUZZY_THRESHOLD,
                  M.dictionary_info(vocab))


def detect_vehicle_type(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Plain form scores above 90 against the vehicle list."""
    return _fuzzy(_present(values), terms_of(vocab, "vehicle_type"), "plain", FUZZY_THRESHOLD,
                  M.dictionary_info(vocab))


def detect_car_make(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Short plain forms (5 characters at most) scoring above 70 against make codes."""
    short = _present(values).where(F.length("plain") <= CAR_MAKE_MAX_LENGTH)
    return _fuzzy(short, terms_of(vocab, "car_make"), "plain", CAR_MAKE_THRESHOLD,
                  M.dictionary_info(vocab))


def _containing(values: DataFrame, terms: DataFrame, form: str = "plain",
                info: M.DictionaryInfo | None = None) -> DataFrame:
    pairs = M.containing_pairs(values, terms, form, info=info)
    best = M.best_term(pairs, [form], score=None)
    return values.join(best, form).select("value", "term")


def detect_school_name(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _containing(_present(values), terms_of(vocab, "school_keyword"),
                       info=M.dictionary_info(vocab)).select("value")


def detect_park(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _containing(_present(values), terms_of(vocab, "park_keyword"),
                       info=M.dictionary_info(vocab)).select("value")


def detect_subject(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _containing(_present(values), terms_of(vocab, "subject"),
                       info=M.dictionary_info(vocab)).select("value")


def detect_school_level(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _containing(_present(values), terms_of(vocab, "school_level"),
                       info=M.dictionary_info(vocab)).select("value")


def detect_building_class(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _containing(_present(values), terms_of(vocab, "building_class"),
                       info=M.dictionary_info(vocab)).select("value")


def detect_location_type(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _containing(_present(values), terms_of(vocab, "location_type"),
                       info=M.dictionary_info(vocab)).select("value")


def detect_neighborhood(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Plain form contains a neighbourhood name; ``term`` is the least such name."""
    return _containing(_present(values), terms_of(vocab, "neighborhood"),
                       info=M.dictionary_info(vocab))


def _exact(values: DataFrame, terms: DataFrame, info: M.DictionaryInfo | None = None
           ) -> DataFrame:
    return M.match_exact(values, terms, "plain", info=info).select("value").distinct()


def detect_borough(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _exact(_not_null(values), terms_of(vocab, "borough"), M.dictionary_info(vocab))


def detect_area_of_study(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _exact(_not_null(values), terms_of(vocab, "area_of_study"), M.dictionary_info(vocab))


def detect_city_agency(values: DataFrame, vocab: DataFrame) -> DataFrame:
    return _exact(_not_null(values), terms_of(vocab, "city_agency"), M.dictionary_info(vocab))


def detect_website(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """A piece of plain, split at every ``.`` and ``/``, equals a marker word."""
    pieces = (_present(values)
              .select("value", F.explode(F.array_distinct(F.split("plain", "[./]", -1)))
                      .alias("piece")))
    return M.match_exact(pieces, terms_of(vocab, "website_marker"), "piece",
                         info=M.dictionary_info(vocab)).select("value").distinct()


def lat_lon_rule(plain: Column) -> Column:
    """Two comma parts that are a latitude and longitude, or one coordinate number."""
    parts = F.split(F.regexp_replace(plain, r"[()]", ""), ",", -1)
    first = real_value(F.get(parts, 0))
    second = real_value(F.get(parts, 1))
    pair = (F.size(parts) >= 2) & first.between(-90, 90) & second.between(-180, 180)
    lone = (F.size(parts) == 1) & first.between(-180, 180)
    return F.coalesce(pair | lone, F.lit(False))


def is_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def zip_rule(plain: Column) -> Column:
    return F.length(plain).isin(*ZIP_LENGTHS) & is_integer(plain)


def phone_rule(plain: Column) -> Column:
    return plain.rlike(PHONE_PATTERN)


def college_rule(college: Column) -> Column:
    return college.contains("university") | (college.contains("college")
                                             & ~college.contains("school"))


def business_rule(business: Column) -> Column:
    """The business-name rules that need no word list."""
    first = F.get(F.split(business, " ", -1), 0)
    return (first.isin(*BUSINESS_ARTICLES) | business.rlike(BUSINESS_AND)
            | business.contains(BUSINESS_BY) | business.rlike(BUSINESS_POSSESSIVE)
            | business.contains(BUSINESS_TOKEN_MARK))


def detect_lat_lon(values: DataFrame) -> DataFrame:
    return _present(values).where(lat_lon_rule(F.col("plain"))).select("value")


def detect_zip(values: DataFrame) -> DataFrame:
    return _not_null(values).where(zip_rule(F.col("plain"))).select("value")


def detect_phone(values: DataFrame) -> DataFrame:
    return _not_null(values).where(phone_rule(F.col("plain"))).select("value")


def detect_college(values: DataFrame) -> DataFrame:
    return _present(values).where(college_rule(F.col("college"))).select("value")


def _business_by_words(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Values whose business form has a token equal to a trade word or holding a stem."""
    with_tokens = values.select("value", "business",
                                F.explode(F.array_distinct(F.split("business", " ", -1)))
                                .alias("tok"))
    info = M.dictionary_info(vocab)
    words = M.match_exact(with_tokens, terms_of(vocab, "business_word"), "tok",
                          info=info).select("value")
    stems = M.containing_pairs(with_tokens, terms_of(vocab, "business_stem"), "tok", info=info)
    by_stem = with_tokens.join(stems.select("tok").distinct(), "tok").select("value")
    return words.unionByName(by_stem).distinct()


def detect_business_name(values: DataFrame, vocab: DataFrame) -> DataFrame:
    present = _present(values)
    by_rule = present.where(business_rule(F.col("business"))).select("value")
    return by_rule.unionByName(_business_by_words(present, vocab)).distinct()


def street_word_tokens(tokens_df: DataFrame, vocab: DataFrame, tok: str = "tok") -> DataFrame:
    """Distinct tokens that contain, or are contained in, a street suffix.

    Both directions are equi-joins: suffixes found inside a token by the
    gram join, and tokens that are a substring of a suffix by joining to the
    (small) set of all substrings of the suffixes.
    """
    suffixes = terms_of(vocab, "street_suffix")
    toks = tokens_df.select(F.col(tok).alias("tok")).where(F.col("tok").isNotNull()).distinct()
    inside = M.containing_pairs(toks, suffixes, "tok",
                                info=M.dictionary_info(vocab)).select("tok")
    n = F.length("term")
    subs = (suffixes.select("term", F.explode(F.sequence(F.lit(1), n)).alias("i"))
            .select("term", "i", F.explode(F.sequence(F.lit(1), n - F.col("i") + 1)).alias("len"))
            .select(F.col("term").substr(F.col("i"), F.col("len")).alias("tok"))
            .distinct())
    within = M.match_exact(toks, subs.withColumnRenamed("tok", "term"), "tok").select("tok")
    return inside.unionByName(within).distinct()


def address_parts(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per value: address rules (a), (b), (c) and the street rule, as booleans.

    Only non-missing values whose plain form is not an integer are kept.
    """
    base = (_present(values).where(~is_integer(F.col("plain")))
            .select("value", "plain", tokens(F.col("plain")).alias("toks")))
    base = base.select("value", "plain", "toks", F.size("toks").alias("n_tok"),
                       F.get("toks", 0).alias("first"), F.get("toks", 1).alias("second"))
    streetish = street_word_tokens(base.select(F.col("second").alias("tok")), vocab)
    flagged = base.join(streetish.select(F.col("tok").alias("second"),
                                         F.lit(True).alias("street_word")), "second", "left")
    street_word = F.coalesce(F.col("street_word"), F.lit(False))
    rule_a = (F.col("first").isin(*ADDRESS_FIRST_TOKENS)
              | F.exists(F.array(*[F.lit(m) for m in ADDRESS_MARKS]),
                         lambda m: F.instr(F.col("plain"), m) > 0))
    rule_b = (F.col("n_tok") >= 3) & street_word
    rule_c = is_integer(F.substring_index(F.col("first"), "-", 1))
    street = (F.col("n_tok") == 2) & street_word
    return flagged.select("value",
                          F.coalesce(rule_a, F.lit(False)).alias("rule_a"),
                          F.coalesce(rule_b, F.lit(False)).alias("rule_b"),
                          F.coalesce(rule_c, F.lit(False)).alias("rule_c"),
                          F.coalesce(street, F.lit(False)).alias("is_street"))


def detect_address(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Address hits with the first rule that holds (``a``, ``b`` or ``c``)."""
    parts = address_parts(values, vocab)
    rule = (F.when(F.col("rule_a"), "a").when(F.col("rule_b"), "b")
            .when(F.col("rule_c"), "c"))
    return parts.select("value", rule.alias("rule")).where(F.col("rule").isNotNull())


def detect_street(values: DataFrame, vocab: DataFrame) -> DataFrame:
    """Exactly two tokens, the second a street word."""
    return address_parts(values, vocab).where(F.col("is_street")).select("value")
