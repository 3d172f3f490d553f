"""The transfer base: one row per leg with ids, cleaned labels and parsed address labels.

Everything here is a per-row expression except the transaction leg counts,
which aggregate by transaction hash first (map-side partial counts) and join
back, so a transaction holding a large share of all legs never has to fit into
one window buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legtrace.functions.labels import parse_address_label, with_address_parse
from legtrace.functions.text import clean_label, lower_trim, upper_trim
from legtrace.operators.common import count_if
from legtrace.operators.numbering import number_rows


def leg_format(vendor: Column | str = "vendor", tx_model: Column | str = "tx_model") -> Column:
    """'trm' for vendor trm, else vendor_model ('qlue_account', 'qlue_utxo')."""
    v = F.col(vendor) if isinstance(vendor, str) else vendor
    m = F.col(tx_model) if isinstance(tx_model, str) else tx_model
    return F.when(v == "trm", F.lit("trm")).otherwise(F.concat_ws("_", v, m))


def stable_usd(symbols: list[str]) -> Column:
    """USD after the stablecoin fill: a NULL usd of a stablecoin asset takes the native value."""
    return F.when(F.col("usd").isNull() & upper_trim("asset").isin(*symbols), F.col("value")).otherwise(F.col("usd"))


def leg_sort_order() -> list[tuple[Column, bool, bool]]:
    """The fixed order that defines transfer_row_id.

    Time (NULLs last), hash, file, direction, from, to, asset, amount; NULL text
    sorts as '' and a NULL amount as 0. Strings compare in binary order.
    """
    return [
        (F.col("time"), True, True),
        (F.col("tx"), True, True),
        (F.col("source_file"), True, True),
        (F.coalesce(lower_trim("direction"), F.lit("")), True, True),
        (F.coalesce(F.col("source_address"), F.lit("")), True, True),
        (F.coalesce(F.col("destination_address"), F.lit("")), True, True),
        (F.coalesce(upper_trim("asset"), F.lit("")), True, True),
        (F.coalesce(F.col("value"), F.lit(0.0)), True, True),
    ]


def number_legs(legs: DataFrame, symbols: list[str], store) -> DataFrame:
    """Every leg with a dense global ``transfer_row_id`` and all that follows from the leg alone, stored once.

    These are the columns of the transfer base but for the leg counts of its transaction.
    """
    rows = number_rows(legs, leg_sort_order(), "transfer_row_id", store, "numbered_legs", lambda df: leg_columns(df, symbols))
    owner = F.when(F.col("format") == "qlue_utxo", F.concat(F.lit("utxo:"), F.col("tx_hash"))).otherwise(
        F.concat(F.lit("row:"), F.col("transfer_row_id").cast("string"))
    )
    return rows.withColumn("transfer_row_id", F.col("transfer_row_id").cast("long")).withColumn("row_label_owner_id", owner)


def leg_numbering(numbered: DataFrame) -> DataFrame:
    """The numbering keys and the number of each leg."""
    return numbered.select("transfer_row_id", "ts", "tx_hash", "source_file", "direction", "from_address", "to_address", "asset", "amount_value")


def label_text_cleaning(legs: DataFrame) -> DataFrame:
    """Every distinct label text of the legs with its cleaned form."""
    raw = legs.select(F.explode(F.array("tx_label", "source_label", "destination_label")).alias("label_raw"))
    return raw.filter(F.col("label_raw").isNotNull()).distinct().select("label_raw", clean_label("label_raw").alias("label_clean"))


def address_label_parse(legs: DataFrame) -> DataFrame:
    """Distinct (cleaned address label, leg asset) pairs with their parse."""
    asset = upper_trim("asset")
    sides = legs.select(
        F.explode(
            F.array(
                F.struct(clean_label("source_label").alias("label"), asset.alias("asset_context")),
                F.struct(clean_label("destination_label").alias("label"), asset.alias("asset_context")),
            )
        ).alias("_s")
    ).select("_s.label", "_s.asset_context")
    sides = sides.filter(F.col("label").isNotNull()).distinct()
    p = parse_address_label(F.col("label"), F.col("asset_context"))
    return sides.select(
        "label",
        "asset_context",
        p.types.alias("types"),
        p.counterparty.alias("counterparty"),
        p.dormant_value.alias("dormant_value"),
        p.dormant_asset.alias("dormant_asset"),
        p.status.alias("label_status"),
        p.is_ve.alias("is_ve"),
        p.is_da.alias("is_da"),
        p.is_ta.alias("is_ta"),
    )


def tx_leg_counts(legs: DataFrame, tx_col: str = "tx", direction_col: str = "direction") -> DataFrame:
    """Legs, input legs and output legs per transaction hash across all sources."""
    d = lower_trim(direction_col)
    return legs.groupBy(F.col(tx_col).alias("tx_hash")).agg(
        F.count(F.lit(1)).alias("legs"),
        count_if(d == "in").alias("input_legs"),
        count_if(d == "out").alias("output_legs"),
    )


def field_statuses(time: Column, value: Column, asset: Column, usd_filled: Column) -> tuple[Column, Column, Column]:
    """time_status, amount_status, usd_status of a leg."""
    time_status = F.when(time.isNull(), F.lit("missing")).otherwise(F.lit("parsed"))
    amount_status = F.when(value.isNull(), F.lit("missing_value")).when(asset.isNull(), F.lit("missing_asset")).otherwise(F.lit("parsed"))
    usd_status = F.when(usd_filled.isNull(), F.lit("missing")).otherwise(F.lit("parsed"))
    return time_status, amount_status, usd_status


def leg_field_status_profile(legs: DataFrame, symbols: list[str]) -> DataFrame:
    """Leg counts by format and by time, amount and USD field status."""
    ts, am, us = field_statuses(F.col("time"), F.col("value"), upper_trim("asset"), stable_usd(symbols))
    return (
        legs.select(leg_format().alias("format"), ts.alias("time_status"), am.alias("amount_status"), us.alias("usd_status"))
        .groupBy("format", "time_status", "amount_status", "usd_status")
        .agg(F.count(F.lit(1)).alias("legs"))
    )


TRANSFER_BASE_COLUMNS = [
    "transfer_row_id", "row_label_owner_id", "vendor", "tx_model", "format", "chain", "ts", "tx_hash",
    "from_address", "to_address", "from_label", "to_label", "address_label", "direction", "asset",
    "amount_value", "amount_usd_value", "transfer_label", "source_file",
    "from_types", "from_counterparty", "from_dormant_value", "from_dormant_asset", "from_label_status",
    "to_types", "to_counterparty", "to_dormant_value", "to_dormant_asset", "to_label_status",
    "time_status", "amount_status", "usd_status",
    "from_counterparty_norm", "to_counterparty_norm", "from_label_lower", "to_label_lower",
    "tx_input_leg_count", "tx_output_leg_count", "from_is_ve", "to_is_da", "to_is_ta",
]

# Extra address-type flags kept on the stored base for report filters.
BASE_EXTRA_COLUMNS = ["from_is_da", "from_is_ta", "from_is_cc", "to_is_cc", "from_is_va", "to_is_va", "to_is_ve"]


def leg_columns(legs: DataFrame, symbols: list[str]) -> DataFrame:
    """Format, cleaned labels, address-label parses and statuses of sorted legs (see ``number_rows``)."""
    fmt = leg_format()
    asset = upper_trim("asset")
    from_label = clean_label("source_label")
    to_label = clean_label("destination_label")
    b = legs.select(
        "_range",
        "_pos",
        "vendor",
        "tx_model",
        fmt.alias("format"),
        F.col("blockchain").alias("chain"),
        F.col("time").alias("ts"),
        F.col("tx").alias("tx_hash"),
        F.col("source_address").alias("from_address"),
        F.col("destination_address").alias("to_address"),
        from_label.alias("from_label"),
        to_label.alias("to_label"),
        F.lit(None).cast("string").alias("address_label"),
        lower_trim("direction").alias("direction"),
        asset.alias("asset"),
        F.col("value").alias("amount_value"),
        stable_usd(symbols).alias("amount_usd_value"),
        clean_label("tx_label").alias("transfer_label"),
        "source_file",
    )
    b = with_address_parse(b, "from_label", "asset", "from")
    b = with_address_parse(b, "to_label", "asset", "to")
    ts, am, us = field_statuses(F.col("ts"), F.col("amount_value"), F.col("asset"), F.col("amount_usd_value"))
    b = b.select(
        "*",
        ts.alias("time_status"),
        am.alias("amount_status"),
        us.alias("usd_status"),
        F.lower(F.coalesce(F.trim(F.col("from_counterparty")), F.lit(""))).alias("from_counterparty_norm"),
        F.lower(F.coalesce(F.trim(F.col("to_counterparty")), F.lit(""))).alias("to_counterparty_norm"),
        F.lower(F.coalesce(F.col("from_label"), F.lit(""))).alias("from_label_lower"),
        F.lower(F.coalesce(F.col("to_label"), F.lit(""))).alias("to_label_lower"),
    )
    made = {"transfer_row_id", "row_label_owner_id", "tx_input_leg_count", "tx_output_leg_count"}
    return b.select("_range", "_pos", *[c for c in [*TRANSFER_BASE_COLUMNS, *BASE_EXTRA_COLUMNS] if c not in made])


def transfer_base(numbered: DataFrame) -> DataFrame:
    """One row per leg: the columns of ``number_legs`` and the leg counts of its transaction."""
    counts = tx_leg_counts(numbered, "tx_hash", "direction").select(
        "tx_hash",
        F.col("input_legs").alias("tx_input_leg_count"),
        F.col("output_legs").alias("tx_output_leg_count"),
    )
    return numbered.join(counts, "tx_hash", "left").select(*TRANSFER_BASE_COLUMNS, *BASE_EXTRA_COLUMNS)
