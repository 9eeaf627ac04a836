"""Text expressions: trimming, blank tests, review markup and noise rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four ASCII separators U+001C–U+001F, which
# Python's str.split() also treats as white space.
WS_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

# The text that replaces a masked review.
MASK_PLACEHOLDER = "[内容已过滤]"

# Longest review text kept, in code points, before the noise tests run.
MAX_REVIEW_CHARS = 500


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, which may use it many
    times. Filters on a derived column otherwise get the column's expression
    inlined once per use, which re-runs expensive text work per reference."""
    return F.transform(F.array(value), body).getItem(0)


def utrim(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return c.isNull() | (utrim(c) == "")


def null_if_missing(c: Column) -> Column:
    """NULL for blank text and the crawler's ``N/A`` marker, else the text unchanged."""
    return F.when(is_blank(c) | (utrim(c) == "N/A"), F.lit(None).cast("string")).otherwise(c)


def strip_markup(c: Column) -> Column:
    """Remove ``[tag]``/``[/tag]`` markup (ASCII letters or digits as the name),
    collapse white-space runs to one space and trim. NULL gives empty text."""
    no_tags = F.regexp_replace(F.coalesce(c, F.lit("")), r"\[/?[A-Za-z0-9]+\]", "")
    collapsed = F.regexp_replace(no_tags, rf"{WS_CLASS}+", " ")
    return F.regexp_replace(collapsed, r"^ +| +$", "")


def is_meaningless(text: Column) -> Column:
    """A stripped review is meaningless when it has at most 5 code points, has no
    letter or digit, or is one unit repeated 4 or more times in full.

    The repetition test uses the smallest period of the text: it is the first
    position at which the text occurs again inside itself doubled.
    """
    n = F.length(text)
    period = F.instr(F.substring(F.concat(text, text), 2, 2147483647), text)
    repeated = (n > 0) & (n >= period * 4) & (n % period == 0)
    return (n <= 5) | ~text.rlike(r"[\p{L}\p{N}]") | repeated


def noise_mask(text: Column) -> Column:
    """True when the (already cut) text holds an emoji from U+1F300–1F64F or
    U+1F680–1F6FF, 11+ equal characters in a row (line feeds excepted), 10+
    characters in a row from ``.-_=+*#@``, or 10 spaces in a row."""
    emoji = r"[\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"
    same_run = r"([^\n])\1{10}"
    art_run = r"[.\-_=+*#@]{10}"
    spaces = r" {10}"
    return text.rlike(f"{emoji}|{same_run}|{art_run}|{spaces}")


def cut_review(text: Column) -> Column:
    return F.substring(F.coalesce(text, F.lit("")), 1, MAX_REVIEW_CHARS)
