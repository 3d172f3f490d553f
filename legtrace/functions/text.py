"""Text cleaning expressions.

Exports are investigator-edited spreadsheets: quotes, repeated white space,
no-break spaces and blank cells are common. These helpers give every stage the
same notion of "trimmed" and "empty".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends by trim: ASCII white space (tab, newline,
# vertical tab, form feed, carriage return, space) and every Unicode space
# separator: no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Runs collapsed to one space inside labels: space, tab, newline, carriage
# return and form feed.
_INNER_SPACE = r"[ \t\n\r\f]+"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim ASCII and Unicode white space at both ends."""
    return F.trim(_c(c), F.lit(EDGE_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is empty."""
    c = _c(c)
    return F.when(c != "", c)


def clean_text(c: Column | str) -> Column:
    """Trimmed text, NULL when empty."""
    return blank_to_null(trim_ws(c))


def clean_hash(c: Column | str) -> Column:
    """Address or transaction hash: quotes removed, trimmed, NULL when empty."""
    return clean_text(F.translate(_c(c), '"', ""))


def collapse_spaces(c: Column) -> Column:
    """Tabs, newlines, carriage returns and form feeds become spaces; runs of spaces become one.

    The regular expression only runs on text that holds two spaces in a row
    after the translation, which most labels do not.
    """
    t = F.translate(c, "\t\n\r\f", "    ")
    return F.when(t.contains("  "), F.regexp_replace(t, " {2,}", " ")).otherwise(t)


def collapse_label(c: Column | str) -> Column:
    """Label as exports keep it: quotes removed, white-space runs collapsed, trimmed."""
    return clean_text(collapse_spaces(F.translate(_c(c), '"', "")))


def clean_label(c: Column | str) -> Column:
    """Label as every label parser expects it.

    Quotes are removed, braces become brackets (``{HOT}`` reads as ``[HOT]``),
    white-space runs collapse to one space and the result is trimmed; an empty
    result is NULL. Case is kept.
    """
    return clean_text(collapse_spaces(F.translate(_c(c), '{}"', "[]")))


def upper_trim(c: Column | str) -> Column:
    """Upper-cased trimmed text, NULL when empty (asset symbols)."""
    return F.upper(clean_text(c))


def lower_trim(c: Column | str) -> Column:
    """Lower-cased trimmed text, NULL when empty (directions, keys)."""
    return F.lower(clean_text(c))


def initcap_first(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased; NULL reads as ''."""
    c = F.coalesce(_c(c), F.lit(""))
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
