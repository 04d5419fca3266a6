"""Text scrubbing and counting.

Java's default character classes are ASCII-only, while the cleaning rules
speak of Unicode whitespace, letters and numbers, so the classes are spelled
out here once and reused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII space controls, Z-class separators, \x1c-\x1f and NEL.
WS = r"[\s\p{Z}\x1c-\x1f\x85]"
NON_WS = r"[^\s\p{Z}\x1c-\x1f\x85]"
# Everything clean_text deletes: not a letter, number, underscore, space or . , ! ? ' -
JUNK = r"[^\p{L}\p{N}_ .,!?'\-]"
# Maximal letter runs and non-letter runs, for title casing.
LETTER_RUNS = r"\p{L}+|\P{L}+"
# Phone characters that survive cleaning: decimal digits, + - ( ) and whitespace.
PHONE_DROP = r"[^\p{Nd}+\-()\s\p{Z}\x1c-\x1f\x85]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The same whitespace as WS, listed: \t \n \v \f \r, \x1c-\x1f, space, NEL, and the
# Z-class separators U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(_c(col), F.lit(WS_CHARS))


def clean_text(col: Column | str) -> Column:
    """NULL to '', trim, collapse whitespace runs to one space, delete symbols.

    Symbols are deleted after whitespace is collapsed, so 'a @ b' keeps two
    spaces; the result never holds tabs, newlines or deleted symbols.
    """
    collapsed = F.regexp_replace(F.coalesce(_c(col), F.lit("")), f"{WS}+", " ")
    return F.regexp_replace(F.trim(collapsed), JUNK, "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every letter run and lower-case the rest."""
    runs = F.regexp_extract_all(_c(col), F.lit(LETTER_RUNS), 0)
    return F.array_join(F.transform(runs, F.initcap), "")


def clean_name(col: Column | str) -> Column:
    return strip_ws(title_case(col))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First, one space, last; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def clean_email(col: Column | str) -> Column:
    return strip_ws(F.lower(_c(col)))


def email_domain(clean: Column | str) -> Column:
    """The second '@'-separated piece of a cleaned email, NULL without '@'."""
    return F.get(F.split(_c(clean), "@"), 1)


def clean_phone(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), PHONE_DROP, "")


def code_points(col: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.length(_c(col))


def word_count(col: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters (0 for '')."""
    return F.regexp_count(_c(col), F.lit(f"{NON_WS}+"))
