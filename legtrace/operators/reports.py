"""Report tables over the final case table.

These are what investigators read: deposits by service, dormant holdings,
theft legs, victim legs, per-chain listings and one-row summaries. Keyword
tests differ by report on purpose: the deposit and theft reports read the
address type list case-sensitively with '/' as the only separator, as the case
site always did, while review checks are case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.functions.labels import has_item_slash_exact, parse_address_label
from legtrace.functions.text import clean_label, initcap_first, lower_trim, trim_ws, upper_trim
from legtrace.operators.base import leg_format, stable_usd
from legtrace.operators.common import count_if, with_placeholder
from legtrace.operators.matching import owner_counts


def _nonblank(c):
    t = F.trim(c)
    return F.when(t != "", t)


def recipient_service(tx: DataFrame):
    """Trimmed recipient counterparty, else the primary entry's counterparty, else NULL."""
    return F.coalesce(_nonblank(F.col("to_counterparty")), _nonblank(F.col("tx_label_counterparty")))


def deposit_legs(tx: DataFrame) -> DataFrame:
    """Legs sent to deposit addresses (recipient type list holds DA)."""
    return tx.filter(has_item_slash_exact(F.col("to_types"), "DA"))


def deposit_transactions(tx: DataFrame) -> DataFrame:
    """Deposit legs with recipient service, primary entry and gross and stolen amounts."""
    return deposit_legs(tx).select(
        "transfer_row_id", "tx_hash", "ts", "chain", "format", "direction", "transfer_label",
        "tx_label_entry_raw", "tx_label_actions", "tx_label_counterparty", "tx_label_leg_applies",
        "from_address", "from_label", "from_types", "from_counterparty", "to_address", "to_label", "to_types",
        recipient_service(tx).alias("recipient_service"),
        "asset", "amount_value", "amount_usd_value", "stolen_amount_value", "stolen_amount_usd_value", "source_file",
    )


def deposit_exposure_by_service(tx: DataFrame) -> DataFrame:
    """Per chain, recipient service and asset: deposit legs, transactions, gross and stolen sums."""
    d = deposit_legs(tx).select(
        "chain", F.coalesce(recipient_service(tx), F.lit("Unknown")).alias("recipient_service"), "asset", "tx_hash",
        "amount_value", "amount_usd_value", "stolen_amount_value", "stolen_amount_usd_value",
    )
    return d.groupBy("chain", "recipient_service", "asset").agg(
        F.count(F.lit(1)).alias("transfer_rows"),
        F.countDistinct("tx_hash").alias("distinct_transactions"),
        F.sum("amount_value").alias("gross_amount_value"),
        F.sum("amount_usd_value").alias("gross_amount_usd_value"),
        F.sum("stolen_amount_value").alias("stolen_amount_value"),
        F.sum("stolen_amount_usd_value").alias("stolen_amount_usd_value"),
    )


def approx_distinct_tx_by_service(tx: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per chain and recipient service: exact leg count and an estimate of distinct transactions.

    The estimate is an Apache DataSketches HLL sketch with 2^16 registers: it
    counts exactly while a group is small (the sketch keeps the hashes
    themselves) and stays within a fraction of a percent beyond that. Sketches
    are mergeable, so a dashboard can keep them per day and combine any range.
    """
    d = deposit_legs(tx).select("chain", F.coalesce(recipient_service(tx), F.lit("Unknown")).alias("recipient_service"), "tx_hash")
    g = d.groupBy("chain", "recipient_service").agg(
        F.count(F.lit(1)).alias("transfer_rows"),
        F.hll_sketch_agg("tx_hash", lg_config_k).alias("_sketch"),
    )
    return g.select(
        "chain", "recipient_service", "transfer_rows", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_distinct_transactions")
    )


DORMANT_COLUMNS = [
    "transfer_row_id", "tx_hash", "ts", "chain", "format", "side", "address", "label", "types", "counterparty",
    "dormant_value", "dormant_asset", "source_file",
]


def dormant_locations(tx: DataFrame) -> DataFrame:
    """Every address side of a leg whose label records a dormant holding."""
    sides = tx.select(
        "transfer_row_id", "tx_hash", "ts", "chain", "format", "source_file",
        F.explode(
            F.array(
                F.struct(
                    F.lit("from").alias("side"), F.col("from_address").alias("address"), F.col("from_label").alias("label"),
                    F.col("from_types").alias("types"), F.col("from_counterparty").alias("counterparty"),
                    F.col("from_dormant_value").alias("dormant_value"), F.col("from_dormant_asset").alias("dormant_asset"),
                ),
                F.struct(
                    F.lit("to").alias("side"), F.col("to_address").alias("address"), F.col("to_label").alias("label"),
                    F.col("to_types").alias("types"), F.col("to_counterparty").alias("counterparty"),
                    F.col("to_dormant_value").alias("dormant_value"), F.col("to_dormant_asset").alias("dormant_asset"),
                ),
            )
        ).alias("_s"),
    )
    return sides.select("*", "_s.*").drop("_s").filter(F.col("dormant_value").isNotNull()).select(*DORMANT_COLUMNS)


def dormant_asset_locations(tx: DataFrame) -> DataFrame:
    """Dormant holdings with a typed placeholder row when there are none."""
    return with_placeholder(dormant_locations(tx))


def theft_transactions(tx: DataFrame) -> DataFrame:
    """Legs of theft transactions and legs touching theft addresses."""
    ta = has_item_slash_exact(F.col("from_types"), "TA") | has_item_slash_exact(F.col("to_types"), "TA")
    return tx.filter(F.col("tx_is_theft") | ta).select(
        "transfer_row_id", "tx_hash", "ts", "chain", "format", "direction", "transfer_label", "tx_label_entry_raw",
        "tx_label_actions", "tx_label_counterparty", "tx_is_theft", "theft_id", "from_address", "from_label",
        "from_types", "from_counterparty", "to_address", "to_label", "to_types", "to_counterparty", "asset",
        "amount_value", "amount_usd_value", "stolen_amount_value", "stolen_amount_usd_value", "source_file",
    )


def victim_transactions(legs: DataFrame, symbols: list[str]) -> DataFrame:
    """Legs touching a victim address: a label starting 'va ' or 'va#' or containing 'victim address'."""
    f = clean_label("source_label")
    t = clean_label("destination_label")

    def victim(lbl):
        low = F.lower(trim_ws(lbl))
        return F.coalesce(low.startswith("va ") | low.startswith("va#") | low.contains("victim address"), F.lit(False))

    return legs.filter(victim(f) | victim(t)).select(
        F.col("time").alias("time"),
        clean_label("tx_label").alias("transfer_label"),
        F.col("tx").alias("transaction"),
        f.alias("source_address_label"),
        F.col("source_address").alias("source_address_hash"),
        t.alias("recipient_address_label"),
        F.col("destination_address").alias("recipient_address_hash"),
        F.col("value").alias("crypto_value"),
        upper_trim("asset").alias("crypto_asset"),
        stable_usd(symbols).alias("usd"),
    )


def chain_picker(legs: DataFrame) -> DataFrame:
    """'all' plus each chain present, with a display label."""
    spark = legs.sparkSession
    chains = legs.filter(F.col("blockchain").isNotNull()).select(F.lower("blockchain").alias("value")).distinct()
    chains = chains.select("value", initcap_first(F.col("value")).alias("label"))
    return spark.createDataFrame([("all", "All")], "value string, label string").unionByName(chains)


def select_chain(tx: DataFrame, chain_filter: str = "all") -> DataFrame:
    """Legs of one chain (lower-case name) or of all chains for 'all'."""
    if chain_filter == "all":
        return tx
    return tx.filter(F.lower(F.col("chain")) == F.lit(chain_filter))


LEGS_BY_CHAIN_COLUMNS = [
    "chain", "transfer_row_id", "tx_hash", "direction", "transfer_label", "tx_label_entry_raw", "tx_label_scope",
    "tx_label_actions", "tx_label_counterparty", "tx_label_value", "tx_label_asset", "tx_label_status",
    "tx_label_assignment_status", "tx_label_entry_count", "tx_label_assigned_entry_count", "tx_label_leg_applies",
    "tx_label_applicable_leg_count", "ts", "from_label", "to_label", "asset", "amount_value", "stolen_amount_value",
    "source_file",
]


def legs_by_chain(tx: DataFrame, chain_filter: str = "all") -> DataFrame:
    """The legs of one chain, or of all, with primary entry, statuses and stolen amount."""
    t = select_chain(tx, chain_filter)
    return t.withColumn("chain", initcap_first(F.col("chain"))).select(*LEGS_BY_CHAIN_COLUMNS)


def qa_summary(tx: DataFrame, chain_filter: str = "all") -> DataFrame:
    """One-row summary of legs, transactions, theft and cross-chain legs and label problems."""
    t = select_chain(tx, chain_filter)
    theft = F.col("tx_is_theft")
    return t.agg(
        F.count(F.lit(1)).alias("transfer_rows"),
        F.countDistinct("tx_hash").alias("distinct_tx_hashes"),
        count_if(theft).alias("theft_rows"),
        F.countDistinct(F.when(theft, F.col("tx_hash"))).alias("theft_tx_hashes"),
        count_if(F.col("tx_is_cross_chain")).alias("cross_chain_rows"),
        count_if(F.col("tx_label_assignment_status") != "applied").alias("rows_not_assigned"),
        count_if(F.col("tx_label_status").startswith("malformed")).alias("malformed_label_rows"),
    )


def owner_coverage(resolution: DataFrame, legs: DataFrame) -> DataFrame:
    """Per label owner: transaction, chain, direction, label and entry counts.

    ``resolution`` has each entry's chain and its owner leg's direction. For a leg that owns
    its label, that is all there is to tell, so only labels of transactions are looked up
    in ``legs``. These repeat on each leg, and equal ones are dropped before they are sorted.
    """
    own = F.col("label_owner_id").startswith("row:")
    columns = [
        "label_owner_id", "tx_hash", "chain", "direction", "raw_tx_label", "entry_count",
        F.col("resolved_entry_count").alias("assigned_entry_count"),
        "ambiguous_entry_count", "unmatched_entry_count", "malformed_entry_count",
    ]
    context = resolution.withColumnsRenamed({"_owner_direction": "direction", "entry_raw": "raw_tx_label"})
    of_legs = owner_counts(context.where(own), ("tx_hash", "chain", "direction", "raw_tx_label"))
    txs = legs.where(F.col("format") == "qlue_utxo").select(F.col("row_label_owner_id").alias("label_owner_id"), "tx_hash", "chain", "transfer_label").distinct()
    txs = txs.groupBy("label_owner_id").agg(
        F.min("tx_hash").alias("tx_hash"), F.min("chain").alias("chain"), F.lit(None).cast("string").alias("direction"), F.min("transfer_label").alias("raw_tx_label")
    )
    of_txs = owner_counts(resolution.where(~own)).join(txs, "label_owner_id", "left")
    return of_legs.select(*columns).unionByName(of_txs.select(*columns))


def resolution_exceptions(resolution: DataFrame) -> DataFrame:
    """Entries that did not resolve to exactly one clear assignment."""
    return resolution.filter(
        (F.col("entry_resolution_status") != "assigned") | (F.col("ambiguous_row_count") > 0) | (F.col("assigned_row_count") == 0)
    )


def service_flow_timeline(tx: DataFrame) -> DataFrame:
    """Per chain, recipient service, asset and day: deposit legs, transactions and gross and stolen sums.

    Shows when traced value reached each deposit service. Legs without a time
    are left out (they have no day); sums skip NULLs and are NULL when every
    value is NULL.
    """
    d = deposit_legs(tx).filter(F.col("ts").isNotNull()).select(
        "chain",
        F.coalesce(recipient_service(tx), F.lit("Unknown")).alias("recipient_service"),
        "asset",
        F.to_date("ts").cast("timestamp_ntz").alias("day"),
        "tx_hash", "amount_value", "amount_usd_value", "stolen_amount_value", "stolen_amount_usd_value",
    )
    return d.groupBy("chain", "recipient_service", "asset", "day").agg(
        F.count(F.lit(1)).alias("transfer_rows"),
        F.countDistinct("tx_hash").alias("distinct_transactions"),
        F.sum("amount_value").alias("gross_amount_value"),
        F.sum("amount_usd_value").alias("gross_amount_usd_value"),
        F.sum("stolen_amount_value").alias("stolen_amount_value"),
        F.sum("stolen_amount_usd_value").alias("stolen_amount_usd_value"),
    )


def unpriced_stablecoin_legs(unfilled: DataFrame, symbols: list[str]) -> DataFrame:
    """Stablecoin legs without a USD value of their own, which take the native value, with the asset's price on other legs.

    ``unfilled`` are normalized legs as exported, before any stablecoin is priced.
    """
    legs = unfilled.withColumn("asset", upper_trim("asset")).filter(F.col("asset").isin(*symbols) & F.col("value").isNotNull())
    priced = legs.filter(F.col("usd").isNotNull()).groupBy("asset").agg(F.count(F.lit(1)).alias("priced_legs"), F.sum("usd").alias("_usd"), F.sum("value").alias("_value"))
    price = F.when(F.col("_value") != 0, F.col("_usd") / F.col("_value"))
    return legs.filter(F.col("usd").isNull()).join(priced, "asset", "left").select(
        "source_file", "vendor", F.col("blockchain").alias("chain"), F.col("time").alias("ts"), F.col("tx").alias("tx_hash"), lower_trim("direction").alias("direction"),
        F.col("source_address").alias("from_address"), F.col("destination_address").alias("to_address"), "asset",
        F.col("value").alias("amount_value"), F.col("value").alias("amount_usd_value"),
        F.coalesce("priced_legs", F.lit(0)).cast("long").alias("priced_legs"), price.alias("usd_per_unit"),
    )
