"""The stablecoin list.

A missing USD value of a dollar-pegged asset is taken as equal to the native
value. The list is a text file, one symbol per line; ``#`` starts a comment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.functions.text import trim_ws


class EmptyStablecoinList(ValueError):
    """The stablecoin list yields no symbol."""


def stablecoin_set(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct upper-cased symbol of the non-comment, non-blank lines."""
    t = trim_ws(F.col(line_col))
    return (
        lines.select(t.alias("_t"))
        .filter((F.col("_t") != "") & ~F.col("_t").startswith("#"))
        .select(F.upper("_t").alias("asset"))
        .distinct()
    )


def collect_symbols(symbols: DataFrame) -> list[str]:
    """The symbols as a Python list, checked to be non-empty. The list names currencies, not rows of a case."""
    rows = symbols.collect()
    if not rows:
        raise EmptyStablecoinList("the stablecoin list yields no symbol")
    return sorted(r["asset"] for r in rows)
