"""The older exposure path, kept for continuity of earlier reports.

Before label entries were matched to legs, traced amounts were read straight
from the end of each transfer label: a trailing number is the stolen amount
(``... 0.5``), ``#12`` names the theft, and anything else counts the whole
leg. Exposure was then summed per deposit service. These tables reproduce that
path on the normalized legs with the patterns it intended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legtrace.functions.numbers import NUMBER
from legtrace.functions.text import clean_text, trim_ws, upper_trim
from legtrace.operators.base import leg_format, stable_usd

# A number ending the label: a digit, digits or commas, an optional '.', digits, then only white space.
_TRAILING_NUMBER = r"([0-9][0-9,]*\.?[0-9]*)[ \t\n\r\f]*\z"
_THEFT_ID = r"#([0-9]+)"
# '(number asset)' with white space between and an asset of letters, digits, '.', '_' or '-'.
_VALUE_ASSET = r"\((" + NUMBER + r")[ \t\n\r\f]+([A-Za-z0-9._-]+)\)"

LEGACY_COLUMNS = [
    "vendor", "format", "chain", "ts", "tx_hash", "from_address", "to_address", "from_label", "to_label", "direction",
    "asset", "amount_native", "amount_usd", "transfer_label", "theft_id", "stolen_amount_native", "stolen_amount_usd",
    "source_file",
]


def legacy_leg_stolen(legs: DataFrame, symbols: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """Per leg: the theft id and stolen amounts read from the end of the transfer label. ``carry`` names columns to keep."""
    label = F.col("tx_label")
    theft = F.regexp_extract(F.coalesce(label, F.lit("")), _THEFT_ID, 1)
    token = F.regexp_extract(F.coalesce(label, F.lit("")), _TRAILING_NUMBER, 1)
    native = F.col("value")
    usd = stable_usd(symbols)
    stolen = F.when(token != "", F.regexp_replace(token, ",", "").try_cast("double")).otherwise(native)
    out = legs.select(
        "vendor",
        leg_format().alias("format"),
        F.col("blockchain").alias("chain"),
        F.col("time").alias("ts"),
        F.col("tx").alias("tx_hash"),
        F.col("source_address").alias("from_address"),
        F.col("destination_address").alias("to_address"),
        F.col("source_label").alias("from_label"),
        F.col("destination_label").alias("to_label"),
        "direction",
        upper_trim("asset").alias("asset"),
        native.alias("amount_native"),
        usd.alias("amount_usd"),
        label.alias("transfer_label"),
        F.when(theft != "", theft.try_cast("int")).alias("theft_id"),
        stolen.alias("stolen_amount_native"),
        "source_file",
        *carry,
    )
    a_usd, a_nat, s_nat = F.col("amount_usd"), F.col("amount_native"), F.col("stolen_amount_native")
    stolen_usd = (
        F.when(a_usd.isNull(), F.lit(None).cast("double"))
        .when(a_nat.isNull() | (a_nat == 0), a_usd)
        .otherwise(a_usd * (s_nat / F.when(a_nat != 0, a_nat)))
    )
    return out.withColumn("stolen_amount_usd", stolen_usd).select(*LEGACY_COLUMNS, *carry)


def _types(label: Column) -> Column:
    return clean_text(F.regexp_extract(trim_ws(F.coalesce(label, F.lit(""))), r"^\[([^\]]+)\]", 1))


def _counterparty(label: Column) -> Column:
    body = trim_ws(F.regexp_replace(trim_ws(F.coalesce(label, F.lit(""))), r"^\[[^\]]+\][ \t\n\r\f]*", ""))
    return clean_text(F.regexp_replace(body, r"[ \t\n\r\f]*\([^)]*\)[ \t\n\r\f]*\z", ""))


def _value(label: Column) -> Column:
    tok = F.regexp_extract(trim_ws(F.coalesce(label, F.lit(""))), _VALUE_ASSET, 1)
    return F.when(tok != "", F.regexp_replace(tok, ",", "").try_cast("double"))


def _asset(label: Column) -> Column:
    return F.upper(clean_text(F.regexp_extract(trim_ws(F.coalesce(label, F.lit(""))), _VALUE_ASSET, 2)))


def legacy_parsed_labels(stolen: DataFrame) -> DataFrame:
    """Legacy parse of transfer and address labels: types, counterparties, traced and dormant value."""
    t, f, to = F.col("transfer_label"), F.col("from_label"), F.col("to_label")
    return stolen.select(
        "*",
        _types(t).alias("tx_actions"),
        _types(f).alias("from_types"),
        _types(to).alias("to_types"),
        _counterparty(t).alias("tx_counterparty"),
        _counterparty(f).alias("from_counterparty"),
        _counterparty(to).alias("to_counterparty"),
        _value(t).alias("tx_traced_value_native"),
        _asset(t).alias("tx_traced_value_asset"),
        _value(to).alias("to_dormant_value_native"),
        _asset(to).alias("to_dormant_value_asset"),
    )


def _exposure(df: DataFrame, service: Column, asset: Column) -> DataFrame:
    return df.groupBy(service.alias("service"), asset.alias("asset")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount_native").alias("gross_amount_native"),
        F.sum("stolen_amount_native").alias("stolen_amount_native"),
        F.sum("amount_usd").alias("gross_amount_usd"),
        F.sum("stolen_amount_usd").alias("stolen_amount_usd"),
    )


def exposure_by_service_asset(parsed: DataFrame) -> DataFrame:
    """Legacy exposure: legs to deposit-address types (DA, any case; '/', ':' or '\\' separated), per service and asset."""
    da = F.coalesce(F.col("to_types"), F.lit("")).rlike(r"(?i)(^|[/:\\])DA(\z|[/:\\])")
    rows = parsed.filter(da & (F.coalesce(F.col("to_counterparty"), F.lit("")) != ""))
    return _exposure(rows, F.col("to_counterparty"), F.coalesce("tx_traced_value_asset", "asset"))


def deposit_address_exposure(stolen: DataFrame) -> DataFrame:
    """Legacy exposure read from 'Deposit Address (Service)' recipient labels."""
    svc = F.regexp_extract(F.col("to_label"), r"^Deposit Address \(([^)]*)\)", 1)
    rows = stolen.filter(F.col("to_label").startswith("Deposit Address (")).withColumn("_svc", svc).filter(F.col("_svc") != "")
    return _exposure(rows, F.col("_svc"), F.col("asset"))


def daily_flows(stolen: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per chain, day and asset (and the columns in ``by``): legs, gross USD and legacy stolen USD."""
    return (
        stolen.filter(F.col("ts").isNotNull())
        .groupBy("chain", F.to_date("ts").cast("timestamp_ntz").alias("day"), "asset", *by)
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.sum("amount_usd").alias("gross_usd"),
            F.sum("stolen_amount_usd").alias("stolen_usd"),
        )
    )
