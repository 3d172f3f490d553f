"""Preference examples from pairs of conversations that part at some turn.

The turns that the chosen and the rejected conversation share from the start are
rendered once, as the prompt. What follows in each is its completion, with a mask
that covers the assistant's words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_START, HEADER_END, TURN_END = "<|", "|>\n", "<|end|>\n"
"""A turn is rendered as ``<|role|>``, a line break, its text and ``<|end|>``."""


def _header(turn: Column) -> Column:
    return F.concat(F.lit(HEADER_START), turn["role"], F.lit(HEADER_END))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_END))), "")


def _mask(turns: Column) -> Column:
    """Start and length in characters of what the model learns: each assistant turn's text and its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(_header(t))
        length = F.length(t["text"]) + len(TURN_END)
        own = F.when(t["role"] == "assistant", F.array(F.struct(begin.alias("start"), length.alias("length")))).otherwise(F.array().cast("array<struct<start:int,length:int>>"))
        return F.struct((begin + length).alias("at"), F.concat(state["spans"], own).alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: pair_id, prompt_turns, prompt, chosen, rejected, chosen_mask, rejected_mask.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text.
    Turns are taken in the order of turn, role and text; null roles and texts are
    empty. If one conversation is the start of the other, its completion is empty;
    if they are equal, both are. A side without rows is an empty conversation. Rows
    with a null pair_id form one pair; other sides and columns are ignored. A
    pair is one row of the result, so its two conversations must fit in one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.collect_list(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(side("chosen"), side("rejected"))
    parted = F.filter(
        F.transform(F.arrays_zip("chosen", "rejected"), lambda z, i: F.when(
            z["chosen"]["role"].eqNullSafe(z["rejected"]["role"]) & z["chosen"]["text"].eqNullSafe(z["rejected"]["text"]), F.lit(None)).otherwise(i)),
        lambda i: i.isNotNull(),
    )
    pairs = pairs.withColumn("prompt_turns", F.coalesce(F.get(parted, F.lit(0)), F.size("chosen")))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0)))
    return pairs.select(
        "pair_id", "prompt_turns", _render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _render(rest("chosen")).alias("chosen"), _render(rest("rejected")).alias("rejected"), _mask(rest("chosen")).alias("chosen_mask"), _mask(rest("rejected")).alias("rejected_mask"),
    )
