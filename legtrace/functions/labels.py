"""The label mini-language, as column expressions.

Investigators annotate addresses and transfers with free text of the form
``[types/actions] Counterparty (Value Asset)``, where every part is optional:
``[D] OKX (0.5 BTC)``, ``[Theft/W] (2 USDT)``, ``[CC:12:OUT/D] (3,137.18 USDT)``,
a bare ``0.25`` or ``Change``. Keywords are separated by ``/`` or ``\\`` and
compared case-insensitively.

All functions take an already cleaned label (see ``text.clean_label``) and
return Columns, so parsing runs inside Spark's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from legtrace.functions.numbers import LEADING_NUMBER, NUMBER, number_token_to_double
from legtrace.functions.text import _c, clean_text, trim_ws

_BRACKET = r"^\[([^\]]+)\]"
_BRACKET_PREFIX = r"^\[[^\]]+\][ \t\n\r\f]*"
_FINAL_PAREN = r"\(([^)]*)\)[ \t\n\r\f]*\z"
_FINAL_PAREN_SUFFIX = r"[ \t\n\r\f]*\([^)]*\)[ \t\n\r\f]*\z"
_PLAIN_NUMBER = r"^[ \t\n\r\f]*" + NUMBER + r"[ \t\n\r\f]*\z"
_CROSS_CHAIN = r"(^|[/\\])cc:([0-9]+):(in|out)($|[/\\])"


def has_item(types: Column, item_regex: str) -> Column:
    """True when the lower-cased keyword list holds the item (``/`` or ``\\`` separated).

    A NULL list holds nothing (false, never NULL).
    """
    return F.lower(F.coalesce(types, F.lit(""))).rlike(r"(^|[/\\])(?:" + item_regex + r")(\z|[/\\])")


def has_item_slash_exact(types: Column, item: str) -> Column:
    """Case-sensitive item test with ``/`` as the only separator (report surfaces).

    ``[da]`` or ``[DA\\HOT]`` do not count as ``DA`` here.
    """
    return F.concat(F.lit("/"), F.coalesce(types, F.lit("")), F.lit("/")).contains("/" + item + "/")


def leading_types(label: Column) -> Column:
    """Trimmed text of a leading ``[...]`` (no ``]`` inside), NULL when absent or empty."""
    return clean_text(F.regexp_extract(F.coalesce(label, F.lit("")), _BRACKET, 1))


def counterparty_raw(label: Column) -> Column:
    """Label without its leading bracket part and final parenthesis, trimmed; NULL when empty."""
    body = trim_ws(F.regexp_replace(F.coalesce(label, F.lit("")), _BRACKET_PREFIX, ""))
    return clean_text(F.regexp_replace(body, _FINAL_PAREN_SUFFIX, ""))


def with_letter(text: Column) -> Column:
    """The text when it holds an ASCII letter, else NULL."""
    return F.when(text.rlike("[A-Za-z]"), text)


def final_paren(label: Column) -> Column:
    """Trimmed body of a final ``(...)`` at the end of the label, NULL when absent or empty."""
    return clean_text(F.regexp_extract(F.coalesce(label, F.lit("")), _FINAL_PAREN, 1))


def value_token(paren: Column) -> Column:
    """Leading number of a parenthesis body, NULL when it does not start with one."""
    return clean_text(F.regexp_extract(F.coalesce(paren, F.lit("")), LEADING_NUMBER, 1))


def token_tail(paren: Column, token: Column) -> Column:
    """What follows the leading number inside the parenthesis, trimmed; NULL when empty."""
    rest = F.substring(F.coalesce(paren, F.lit("")), F.length(token) + 1, 1 << 30)
    return F.when(token.isNotNull(), clean_text(rest))


def is_plain_number(text: Column) -> Column:
    """True when the whole text is one number (surrounding spaces allowed)."""
    return F.coalesce(text, F.lit("")).rlike(_PLAIN_NUMBER)


@dataclass(frozen=True)
class AddressParse:
    """Parsed parts of an address label."""

    types: Column
    counterparty: Column
    dormant_value: Column
    dormant_asset: Column
    status: Column
    is_ve: Column
    is_da: Column
    is_ta: Column
    is_cc: Column
    is_va: Column


def parse_address_label(label: Column, asset_context: Column) -> AddressParse:
    """Parse an address label into types, counterparty, dormant holding and status.

    ``[TA] Example (0.4 BTC)`` records a dormant holding of 0.4 BTC; ``(5)`` takes
    the leg's asset. A parenthesis without a leading number is malformed.
    """
    types = leading_types(label)
    cp_raw = counterparty_raw(label)
    cp = with_letter(cp_raw)
    paren = final_paren(label)
    token = value_token(paren)
    tail = token_tail(paren, token)
    value = number_token_to_double(token)
    asset = F.when(token.isNull(), F.lit(None).cast("string")).when(tail.isNull(), asset_context).otherwise(F.upper(tail))
    status = (
        F.when(label.isNull(), F.lit("unlabeled"))
        .when(paren.isNotNull() & token.isNull(), F.lit("malformed"))
        .when(token.isNotNull() & tail.isNull(), F.lit("parsed_inferred_asset"))
        .when(types.isNotNull() | cp.isNotNull() | value.isNotNull(), F.lit("parsed"))
        .otherwise(F.lit("malformed"))
    )
    return AddressParse(
        types=types,
        counterparty=cp,
        dormant_value=value,
        dormant_asset=asset,
        status=status,
        is_ve=has_item(types, "ve"),
        is_da=has_item(types, "da"),
        is_ta=has_item(types, "ta"),
        is_cc=has_item(types, "cc"),
        is_va=has_item(types, "va"),
    )


def with_address_parse(df, label: str, asset: str, prefix: str):
    """Add the address-label parse of column ``label`` as ``<prefix>_*`` columns.

    The parse is added in stages so every shared intermediate (bracket text,
    parenthesis body, value token) is computed once per row; Catalyst keeps
    such multi-use expressions as their own projection instead of inlining them.
    Adds types, counterparty, dormant_value, dormant_asset, label_status and
    is_ve / is_da / is_ta / is_cc / is_va.
    """
    lbl = F.col(label)
    p = prefix
    df = df.withColumns(
        {
            f"{p}_types": leading_types(lbl),
            f"{p}_counterparty": with_letter(counterparty_raw(lbl)),
            f"_{p}_paren": final_paren(lbl),
        }
    )
    df = df.withColumn(f"_{p}_token", value_token(F.col(f"_{p}_paren")))
    token = F.col(f"_{p}_token")
    df = df.withColumns(
        {
            f"_{p}_tail": token_tail(F.col(f"_{p}_paren"), token),
            f"{p}_dormant_value": number_token_to_double(token),
        }
    )
    tail, value, types = F.col(f"_{p}_tail"), F.col(f"{p}_dormant_value"), F.col(f"{p}_types")
    paren, cp = F.col(f"_{p}_paren"), F.col(f"{p}_counterparty")
    low_types = F.lower(F.coalesce(types, F.lit("")))
    df = df.withColumns(
        {
            f"{p}_dormant_asset": F.when(token.isNull(), F.lit(None).cast("string")).when(tail.isNull(), F.col(asset)).otherwise(F.upper(tail)),
            f"{p}_label_status": F.when(lbl.isNull(), F.lit("unlabeled"))
            .when(paren.isNotNull() & token.isNull(), F.lit("malformed"))
            .when(token.isNotNull() & tail.isNull(), F.lit("parsed_inferred_asset"))
            .when(types.isNotNull() | cp.isNotNull() | value.isNotNull(), F.lit("parsed"))
            .otherwise(F.lit("malformed")),
            # The keyword items, split once: '/' and '\' both separate.
            f"_{p}_low_types": F.split(low_types, r"[/\\]"),
        }
    )
    lt = F.col(f"_{p}_low_types")
    flags = {f"{p}_is_{k}": F.array_contains(lt, k) for k in ("ve", "da", "ta", "cc", "va")}
    return df.withColumns(flags).drop(f"_{p}_paren", f"_{p}_token", f"_{p}_tail", f"_{p}_low_types")


def with_entry_parse(df, entry: str, asset: str, fmt: str):
    """Add the transfer-entry parse of column ``entry`` in stages (see ``with_address_parse``).

    Adds actions, counterparty, entry_value, entry_asset, status, has_deposit,
    has_withdrawal, has_theft, is_cross_chain, cc_id, cc_direction, scope and
    side_hint.
    """
    e = F.col(entry)
    df = df.withColumn("_e_text", trim_ws(F.coalesce(e, F.lit(""))))
    text = F.col("_e_text")
    df = df.withColumns(
        {
            "actions": leading_types(text),
            "counterparty": with_letter(counterparty_raw(text)),
            "_e_paren": final_paren(text),
            "_e_plain": F.when(is_plain_number(text), clean_text(text)),
        }
    )
    df = df.withColumn("_e_token", value_token(F.col("_e_paren")))
    token, paren = F.col("_e_token"), F.col("_e_paren")
    df = df.withColumns(
        {
            "_e_tail": token_tail(paren, token),
            "_e_token_value": number_token_to_double(token),
            "_e_plain_value": number_token_to_double(F.col("_e_plain")),
            "_e_low": F.lower(F.coalesce(F.col("actions"), F.lit(""))),
        }
    )
    tail, plain_value, low = F.col("_e_tail"), F.col("_e_plain_value"), F.col("_e_low")
    cc_regex = _CROSS_CHAIN.replace("($|", r"(\z|")
    df = df.withColumns(
        {
            "entry_value": F.coalesce(F.col("_e_token_value"), plain_value),
            "entry_asset": F.when(token.isNotNull(), F.when(tail.isNull(), F.col(asset)).otherwise(F.upper(tail))).when(
                plain_value.isNotNull(), F.col(asset)
            ),
            "has_deposit": low.rlike(r"(^|[/\\])d(\z|[/\\])"),
            "has_withdrawal": low.rlike(r"(^|[/\\])w(\z|[/\\])"),
            "has_theft": low.rlike(r"(^|[/\\])theft(\z|[/\\])"),
            "is_cross_chain": low.rlike(cc_regex),
            "cc_id": F.when(low.rlike(cc_regex), F.regexp_extract(low, cc_regex, 2).try_cast("int")),
            "cc_direction": F.upper(clean_text(F.regexp_extract(low, cc_regex, 3))),
        }
    )
    actions, cp, value = F.col("actions"), F.col("counterparty"), F.col("entry_value")
    utxo_cc = (F.col(fmt) == "qlue_utxo") & F.col("is_cross_chain")
    df = df.withColumns(
        {
            "status": F.when(e.isNull(), F.lit("unlabeled"))
            .when(paren.isNotNull() & token.isNull() & plain_value.isNull(), F.lit("malformed"))
            .when(plain_value.isNotNull(), F.lit("parsed_inferred_asset"))
            .when(
                actions.isNotNull() | cp.isNotNull() | value.isNotNull(),
                F.when(token.isNotNull() & tail.isNull(), F.lit("parsed_inferred_asset")).otherwise(F.lit("parsed")),
            )
            .otherwise(F.lit("malformed")),
            "scope": F.when(utxo_cc, F.lit("utxo_side")).otherwise(F.lit("leg")),
            "side_hint": F.when(utxo_cc, F.lower(F.col("cc_direction"))).when(F.col("has_withdrawal"), F.lit("in")).otherwise(F.lit("out")),
        }
    )
    return df.drop("_e_text", "_e_paren", "_e_plain", "_e_token", "_e_tail", "_e_token_value", "_e_plain_value", "_e_low")
