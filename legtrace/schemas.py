"""Column lists and types of the tables the pipeline exchanges."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()

# The normalized transfer leg: one row per transfer leg, whatever the vendor or layout.
LEG_FIELDS = [
    ("vendor", S), ("tx_model", S), ("source_file", S), ("blockchain", S),
    ("time", T.TimestampNTZType()), ("tx", S), ("tx_label", S),
    ("source_address", S), ("source_label", S), ("source_group", S), ("source_group_description", S),
    ("destination_address", S), ("destination_label", S), ("destination_group", S), ("destination_group_description", S),
    ("direction", S), ("asset", S), ("value", D), ("usd", D),
]
LEG_COLUMNS = [n for n, _ in LEG_FIELDS]
LEG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEG_FIELDS])

# Required export columns per layout, as snake-case names of the CSV headers.
ACCOUNT_REQUIRED = [
    "time_text", "transfer_label", "transaction_hash",
    "source_address_label", "source_address_hash", "source_group", "source_group_description",
    "recipient_address_label", "recipient_address_hash", "recipient_group", "recipient_group_description",
    "crypto_value", "crypto_asset", "usd",
]
UTXO_REQUIRED = [
    "time_text", "transaction_label", "transaction_hash", "address_label", "address_hash",
    "crypto_value", "token_policy", "usd", "direction",
    "source_group", "source_group_description", "recipient_group", "recipient_group_description",
]
MIXED_REQUIRED = [
    "row_type", "chain", "address", "entity_urn", "name", "categories", "notes", "txn_hash",
    "txn_timestamp", "from_address", "to_address", "asset", "value_text", "value_usd",
]
REQUIRED_BY_LAYOUT = {"qlue_account": ACCOUNT_REQUIRED, "qlue_utxo": UTXO_REQUIRED, "trm": MIXED_REQUIRED}
