"""Transfer label entries.

A leg's transfer label is one entry owned by that leg, except for vendor "qlue"
UTXO transactions: their label is the transaction's label, repeated on every
row, and may hold several comma-separated entries (``[D] A (0.1 BTC), Change``).
Those entries are owned by the transaction (``utxo:<hash>``) and are matched
to its legs later. Entries get a global id in (owner, text) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.functions.labels import with_entry_parse as add_entry_parse
from legtrace.functions.text import clean_text
from legtrace.operators.numbering import number_rows

# A comma followed by white space separates entries; '3,137.18' stays whole.
ENTRY_SEPARATOR = r",[ \t\n\f\r]+"

ENTRY_COLUMNS = [
    "entry_id", "entry_index", "label_owner_id", "owner_transfer_row_id", "tx_hash", "format", "chain", "entry_raw",
    "actions", "counterparty", "entry_value", "entry_asset", "status", "has_deposit", "has_withdrawal", "has_theft",
    "is_cross_chain", "cc_id", "cc_direction", "scope", "side_hint",
]


def utxo_labels(base: DataFrame) -> DataFrame:
    """Distinct (transaction, label) of vendor "qlue" UTXO legs with chain and asset context."""
    return (
        base.filter((F.col("format") == "qlue_utxo") & F.col("transfer_label").isNotNull())
        .groupBy("tx_hash", "transfer_label")
        .agg(F.min("chain").alias("chain"), F.min("asset").alias("asset_context"))
    )


def utxo_label_pieces(base: DataFrame) -> DataFrame:
    """The comma-separated pieces of each UTXO transaction label (one row per piece, not yet indexed)."""
    return (
        utxo_labels(base)
        .select("tx_hash", "chain", "asset_context", F.explode(F.split("transfer_label", ENTRY_SEPARATOR)).alias("_p"))
        .select("tx_hash", "chain", "asset_context", clean_text("_p").alias("entry_raw"))
        .filter(F.col("entry_raw").isNotNull())
        .withColumn("label_owner_id", F.concat(F.lit("utxo:"), F.col("tx_hash")))
    )


def utxo_label_entries(entries: DataFrame) -> DataFrame:
    """The pieces of each UTXO transaction label with their index within the transaction."""
    return entries.filter(F.col("owner_transfer_row_id").isNull()).select("label_owner_id", "tx_hash", "entry_raw", "entry_index")


def label_entry_sources(base: DataFrame) -> DataFrame:
    """Every entry before numbering: owner, index, text, context and, for leg owners, the leg's facts."""
    row_owned = base.filter((F.col("format") != "qlue_utxo") & F.col("transfer_label").isNotNull()).select(
        F.concat(F.lit("row:"), F.col("transfer_row_id").cast("string")).alias("label_owner_id"),
        F.col("transfer_row_id").alias("owner_transfer_row_id"),
        "tx_hash",
        "format",
        "chain",
        F.col("transfer_label").alias("entry_raw"),
        F.col("asset").alias("asset_context"),
        F.col("amount_value").alias("_owner_amount"),
        F.col("ts").alias("_owner_ts"),
        F.col("direction").alias("_owner_direction"),
    )
    utxo = utxo_label_pieces(base).select(
        "label_owner_id",
        F.lit(None).cast("long").alias("owner_transfer_row_id"),
        "tx_hash",
        F.lit("qlue_utxo").alias("format"),
        "chain",
        "entry_raw",
        "asset_context",
        F.lit(None).cast("double").alias("_owner_amount"),
        F.lit(None).cast("timestamp_ntz").alias("_owner_ts"),
        F.lit(None).cast("string").alias("_owner_direction"),
    )
    return row_owned.unionByName(utxo)


def with_entry_parse(df: DataFrame) -> DataFrame:
    """Add the parsed columns of ``entry_raw`` given ``asset_context`` and ``format``."""
    return add_entry_parse(df, "entry_raw", "asset_context", "format")


def label_entry_parse(base: DataFrame) -> DataFrame:
    """Distinct (entry text, format, asset context) with their parse."""
    src = label_entry_sources(base).select("entry_raw", "format", "asset_context").distinct()
    return with_entry_parse(src).select(
        "entry_raw", "format", "asset_context", "actions", "counterparty", "entry_value", "entry_asset", "status",
        "has_deposit", "has_withdrawal", "has_theft", "cc_id", "cc_direction", "scope", "side_hint",
    )


def number_entries(base: DataFrame, store) -> DataFrame:
    """All entries with their global ``entry_id``, index within the owner and parse, stored once.

    Ids follow (owner, text) in binary order; equal texts of one owner take
    consecutive ids. A leg owns one entry. Because a transaction's entries are
    consecutive, the index within it is the id minus its first id plus one: no
    window over owners is needed, so an owner with very many entries costs nothing
    special. Internal columns ``asset_context``, ``_owner_amount``, ``_owner_ts``
    and ``_owner_direction`` stay on the stored table so leg-owned entries never
    look their leg up again.
    """
    src = label_entry_sources(base)
    order = [(F.col("label_owner_id"), True, True), (F.col("entry_raw"), True, True)]
    numbered = number_rows(src, order, "entry_id", store, "label_entries", with_entry_parse)
    of_legs = numbered.where(F.col("owner_transfer_row_id").isNotNull()).withColumn("entry_index", F.lit(1).cast("long"))
    of_txs = numbered.where(F.col("owner_transfer_row_id").isNull())
    first = of_txs.groupBy("label_owner_id").agg(F.min("entry_id").alias("_first"))
    of_txs = of_txs.join(first, "label_owner_id").withColumn("entry_index", (F.col("entry_id") - F.col("_first") + F.lit(1)).cast("long"))
    return of_legs.unionByName(of_txs.drop("_first"))


def label_entries(entries: DataFrame) -> DataFrame:
    """The public columns of the entry table."""
    return entries.select(*ENTRY_COLUMNS)
