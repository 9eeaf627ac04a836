"""Parsers for the raw catalog text: prices, dates, years, counts, tag lists
and requirement dictionaries written as Python literals.

Nothing here evaluates data: list and dict literals are validated with a
regular expression, split into quoted tokens and decoded as JSON strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludus.functions.text import is_blank, utrim

# English month abbreviations accepted in "MMM d, yyyy" dates.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

PRICE_TYPE = "decimal(10,2)"

# One quoted Python string token, single or double quoted, with backslash escapes.
# Repetitions are possessive: they never backtrack, so long texts need no deep stack.
QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_S = r"\s*"
LIST_LITERAL = rf"^\[{_S}(?:(?:{QUOTED}){_S}(?:,{_S}(?:{QUOTED}){_S})*+,?{_S})?\]$"
_PAIR = rf"(?:{QUOTED}){_S}:{_S}(?:{QUOTED})"
DICT_LITERAL = rf"^\{{{_S}{_PAIR}{_S}(?:,{_S}{_PAIR}{_S})*+,?{_S}\}}$"

_JSON_OPTIONS = {"allowUnquotedControlChars": "true", "mode": "PERMISSIVE"}


def parse_price(raw: Column) -> Column:
    """``free`` in any case → 0; else drop every ``$`` and accept digits with an
    optional point and one or two decimals; anything else → NULL."""
    t = utrim(raw)
    no_dollar = F.regexp_replace(t, r"\$", "")
    return (
        F.when(F.lower(t) == "free", F.lit(0).cast(PRICE_TYPE))
        .when(no_dollar.rlike(r"^[0-9]+(\.[0-9]{1,2})?$"), no_dollar.try_cast(PRICE_TYPE))
        .otherwise(F.lit(None).cast(PRICE_TYPE))
    )


def parse_release_date(raw: Column) -> Column:
    """A real calendar date written ``MMM d, yyyy`` or ``yyyy-MM-dd``, else NULL."""
    t = utrim(raw)
    return (
        F.when(t.rlike(rf"^({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}$"), F.try_to_date(t, "MMM d, yyyy"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def strict_year(raw: Column) -> Column:
    """Text with a comma: the year of its ``MMM d, yyyy`` date after removing
    double quotes; else trimmed text of exactly four digits; else NULL."""
    t = utrim(raw)
    us_date = utrim(F.regexp_replace(raw, '"', ""))
    return (
        F.when(
            raw.contains(","),
            F.when(
                us_date.rlike(rf"^({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}$"),
                F.year(F.try_to_date(us_date, "MMM d, yyyy")),
            ),
        )
        .when(t.rlike(r"^[0-9]{4}$"), t.cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def loose_year(raw: Column) -> Column:
    """The first run of four ASCII digits anywhere in the text, else NULL."""
    digits = F.regexp_extract(F.coalesce(raw, F.lit("")), r"([0-9]{4})", 1)
    return F.when(digits != "", digits.cast("int")).otherwise(F.lit(None).cast("int"))


def parse_popularity(raw: Column) -> Column:
    """Unsigned decimal text (``120`` or ``120.0``) → its integer part, else NULL."""
    t = utrim(raw)
    return F.when(
        t.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint")
    ).otherwise(F.lit(None).cast("bigint"))


def parse_metacritic(raw: Column) -> Column:
    t = utrim(raw)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int")).otherwise(F.lit(None).cast("int"))


def parse_flag(raw: Column) -> Column:
    """True exactly when the trimmed text is ``true`` in any case; NULL is false."""
    return F.coalesce(F.lower(utrim(raw)) == "true", F.lit(False))


def _python_to_json_body(inner: Column) -> Column:
    """Rewrite the body of a Python string literal as the body of a JSON string.

    Escaped backslashes are parked first so that every remaining backslash starts
    exactly one escape. ``\\'`` loses its backslash, quotes are escaped for JSON,
    ``\\xNN`` becomes ``\\u00NN`` and unknown escapes keep their backslash, as in
    Python.
    """
    s = F.regexp_replace(inner, r"\\\\", "\u0000")
    s = F.regexp_replace(s, r"\\([^'\"xnrtbfuU])", "\u0000$1")
    s = F.regexp_replace(s, r"\\'", "'")
    s = F.regexp_replace(s, r'\\"', "\u0001")
    s = F.regexp_replace(s, '"', r'\\"')
    s = F.regexp_replace(s, "\u0001", r'\\"')
    s = F.regexp_replace(s, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    s = F.regexp_replace(s, "\u0000", r"\\\\")
    return s


def decode_quoted_tokens(tokens: Column) -> Column:
    """Decode an array of quoted Python string tokens into their string values.

    The whole array becomes NULL when any token is not decodable."""
    bodies = F.transform(
        tokens,
        lambda tok: F.concat(
            F.lit('"'), _python_to_json_body(tok.substr(F.lit(2), F.length(tok) - 2)), F.lit('"')
        ),
    )
    return F.from_json(F.concat(F.lit("["), F.array_join(bodies, ","), F.lit("]")), "array<string>", _JSON_OPTIONS)


def parse_tag_list(raw: Column) -> Column:
    """Genre or category text → array of tags.

    NULL or blank → empty. A bracketed list of quoted strings gives those that are not empty.
    Any other text: drop ``[``/``]``, split on commas and line breaks, trim each
    piece, remove surrounding quote characters and drop empty pieces.
    """
    t = utrim(raw)
    tokens = F.regexp_extract_all(t, F.lit(QUOTED), 0)
    literal = F.filter(decode_quoted_tokens(tokens), lambda tag: tag != "")
    pieces = F.split(F.regexp_replace(t, r"[\[\]]", ""), r",|\r\n|\n|\r")
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(utrim(p), r"^['\"]+|['\"]+$", ""))
    loose = F.filter(cleaned, lambda p: p != "")
    empty = F.array().cast("array<string>")
    return (
        F.when(is_blank(raw), empty)
        .when(t.rlike(LIST_LITERAL), F.coalesce(literal, empty))
        .otherwise(loose)
    )


ENTRY_TYPE = "array<struct<key:string,value:string>>"


def dedupe_entries_keep_last(entries: Column) -> Column:
    """Drop array entries whose ``key`` occurs again later in the array.

    A single fold: each entry replaces any earlier entry with its key. The
    lambda only refers to the fold's own variables, so the input array is
    evaluated once."""
    return F.aggregate(
        entries,
        F.array().cast(ENTRY_TYPE),
        lambda acc, e: F.concat(F.filter(acc, lambda o: o["key"] != e["key"]), F.array(e)),
    )


def parse_requirement_dict(raw: Column) -> Column:
    """A complete Python dict literal of quoted strings → map, the last value of a
    repeated key winning. ``{}``, blank, NULL and any other text → NULL."""
    t = utrim(raw)
    values = decode_quoted_tokens(F.regexp_extract_all(t, F.lit(QUOTED), 0))
    keys = F.filter(values, lambda v, i: i % 2 == 0)
    vals = F.filter(values, lambda v, i: i % 2 == 1)
    entries = F.transform(
        F.arrays_zip(keys.alias("key"), vals.alias("value")),
        lambda z: F.struct(z["key"].alias("key"), z["value"].alias("value")),
    )
    mapped = F.map_from_entries(dedupe_entries_keep_last(entries))
    return F.when(t.rlike(DICT_LITERAL) & values.isNotNull(), mapped).otherwise(
        F.lit(None).cast("map<string,string>")
    )
