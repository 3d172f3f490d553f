"""Number reading for export cells and label text.

Exports hold numbers as text: thousands commas, a dollar sign, blanks and
placeholders such as ``N/A`` or ``-``. A number is an optional sign, digits
(commas allowed after the first digit) and an optional fraction, or a bare
fraction. Spark's own cast is more lenient (it reads ``5d`` as 5.0), so every
cast is guarded by this pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legtrace.functions.text import _c, trim_ws

# The number pattern of export cells and label values.
NUMBER = r"[-+]?(?:[0-9][0-9,]*(?:\.[0-9]+)?|\.[0-9]+)"
WHOLE_NUMBER = r"^" + NUMBER + r"$"
LEADING_NUMBER = r"^(" + NUMBER + r")"


def number_token_to_double(token: Column) -> Column:
    """A token that matched NUMBER, commas removed, as DOUBLE (NULL stays NULL)."""
    return F.translate(token, ",", "").try_cast("double")


def parse_number(c: Column | str) -> Column:
    """The whole trimmed cell read as a number, else NULL."""
    t = trim_ws(_c(c))
    return F.when(t.rlike(WHOLE_NUMBER), number_token_to_double(t))


def parse_usd(c: Column | str) -> Column:
    """A USD cell: dollar signs dropped, then read as parse_number."""
    return parse_number(F.translate(_c(c), "$", ""))


def first_number(c: Column | str) -> Column:
    """The first number anywhere in the text (commas removed), else NULL."""
    tok = F.regexp_extract(_c(c), "(" + NUMBER + ")", 1)
    return F.when(tok != "", number_token_to_double(tok))
