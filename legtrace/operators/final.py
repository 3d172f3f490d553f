"""The final case table: one row per leg with its label outcome and traced amounts.

Facts are aggregated at two grains before they meet the legs: per leg (its
assignments, and the counts of the entry it owns) and per transaction (legs
with assignments, theft, and the counts of a UTXO transaction's entries). Each
is one aggregation with map-side partial results, and the legs are joined to
each once, so the leg table moves through two joins in total, with only the
columns that the reader of the result uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.operators.common import count_if
from legtrace.operators.numbering import number_rows

PRIMARY_FIELDS = [
    "entry_id", "entry_raw", "scope", "actions", "counterparty", "entry_value", "entry_asset", "status",
    "candidate_score", "candidate_reason",
]

_OWNER_COUNTS = ["entry_count", "resolved_entry_count", "ambiguous_entry_count", "unmatched_entry_count", "malformed_entry_count"]


def _scope_rank():
    return F.when(F.col("scope") == "leg", 0).when(F.col("scope") == "utxo_side", 1).otherwise(2)


def _resolution_counts(prefix: str):
    s = F.col("entry_resolution_status")
    return [
        F.lit(1).cast("long").alias(f"{prefix}entry_count"),
        (s == "assigned").cast("long").alias(f"{prefix}resolved_entry_count"),
        (s == "ambiguous").cast("long").alias(f"{prefix}ambiguous_entry_count"),
        (s == "unmatched").cast("long").alias(f"{prefix}unmatched_entry_count"),
        (s == "malformed").cast("long").alias(f"{prefix}malformed_entry_count"),
    ]


def leg_facts(assignments: DataFrame, resolution: DataFrame) -> DataFrame:
    """Per leg: assignment totals, cross-chain tags, primary entry and owned-entry counts."""
    is_cc = F.col("is_cross_chain")
    primary = F.struct(
        _scope_rank().alias("_rank"),
        (-F.col("candidate_score")).alias("_neg_score"),
        *[F.col(c) for c in PRIMARY_FIELDS],
    )
    a = assignments.select(
        "transfer_row_id",
        F.lit(1).cast("long").alias("_assigned"),
        F.coalesce(F.col("allocated"), F.lit(0.0)).alias("_allocated"),
        is_cc.alias("_cc"),
        F.col("has_theft").alias("_theft"),
        F.when(is_cc, F.col("cc_id")).alias("_cc_id"),
        F.when(is_cc, F.col("cc_direction")).alias("_cc_dir"),
        F.col("exceeds_capacity").alias("_exceeds"),
        primary.alias("_primary"),
        *[F.lit(0).cast("long").alias(f"_o_{c}") for c in _OWNER_COUNTS],
    )
    owned = resolution.filter(F.col("label_owner_id").startswith("row:")).select(
        F.substring_index("label_owner_id", ":", -1).cast("long").alias("transfer_row_id"),
        F.lit(0).cast("long").alias("_assigned"),
        F.lit(0.0).alias("_allocated"),
        F.lit(None).cast("boolean").alias("_cc"),
        F.lit(None).cast("boolean").alias("_theft"),
        F.lit(None).cast("int").alias("_cc_id"),
        F.lit(None).cast("string").alias("_cc_dir"),
        F.lit(None).cast("boolean").alias("_exceeds"),
        F.lit(None).cast(a.schema["_primary"].dataType).alias("_primary"),
        *_resolution_counts("_o_"),
    )
    u = a.unionByName(owned)
    return u.groupBy("transfer_row_id").agg(
        F.sum("_assigned").alias("assigned_entry_count"),
        F.sum("_allocated").alias("allocated_sum"),
        F.bool_or("_cc").alias("any_cross_chain"),
        F.bool_or("_theft").alias("any_theft"),
        F.min("_cc_id").alias("min_cc_id"),
        F.max("_cc_id").alias("max_cc_id"),
        F.min("_cc_dir").alias("min_cc_direction"),
        F.max("_cc_dir").alias("max_cc_direction"),
        F.bool_or("_exceeds").alias("any_exceeds"),
        F.min("_primary").alias("primary"),
        *[F.sum(f"_o_{c}").alias(f"row_owner_{c}") for c in _OWNER_COUNTS],
    )


def tx_facts(assignments: DataFrame, resolution: DataFrame) -> DataFrame:
    """Per transaction hash: legs with assignments, theft facts and UTXO-owner entry counts."""
    per_leg = assignments.groupBy("tx_hash", "transfer_row_id").agg(
        F.bool_or("has_theft").alias("_theft"),
        F.min("ts").alias("_ts"),
    )
    a = per_leg.select(
        "tx_hash",
        F.lit(1).cast("long").alias("_applicable"),
        F.col("_theft"),
        F.when(F.col("_theft"), F.col("_ts")).alias("_theft_ts"),
        *[F.lit(0).cast("long").alias(f"_o_{c}") for c in _OWNER_COUNTS],
    )
    owned = resolution.filter(F.col("label_owner_id").startswith("utxo:")).select(
        "tx_hash",
        F.lit(0).cast("long").alias("_applicable"),
        F.lit(None).cast("boolean").alias("_theft"),
        F.lit(None).cast("timestamp_ntz").alias("_theft_ts"),
        *_resolution_counts("_o_"),
    )
    return a.unionByName(owned).groupBy("tx_hash").agg(
        F.sum("_applicable").alias("applicable_leg_count"),
        F.coalesce(F.bool_or("_theft"), F.lit(False)).alias("is_theft_tx"),
        F.min("_theft_ts").alias("theft_first_ts"),
        *[F.sum(f"_o_{c}").alias(f"utxo_owner_{c}") for c in _OWNER_COUNTS],
    )


def theft_numbering(facts: DataFrame, store) -> DataFrame:
    """Theft transactions numbered 1..n by first theft time (NULLs last), then hash."""
    thefts = facts.filter(F.col("is_theft_tx")).select("tx_hash", F.col("theft_first_ts").alias("first_ts"))
    order = [(F.col("first_ts"), True, True), (F.col("tx_hash"), True, True)]
    return number_rows(thefts, order, "theft_id", store, "theft_transactions").select("tx_hash", "first_ts", "theft_id")


TRANSACTION_COLUMNS = [
    "transfer_row_id", "row_label_owner_id", "vendor", "format", "chain", "ts", "tx_hash", "from_address", "to_address",
    "from_label", "to_label", "address_label", "direction", "asset", "amount_value", "amount_usd_value", "transfer_label",
    "theft_id", "stolen_amount_value", "source_file", "tx_label_entry_raw", "tx_label_scope", "tx_label_actions",
    "tx_label_counterparty", "tx_label_value", "tx_label_asset", "tx_label_status", "tx_label_assignment_status",
    "tx_label_entry_count", "tx_label_assigned_entry_count", "tx_label_additional_entry_count", "from_types",
    "from_counterparty", "from_dormant_value", "from_dormant_asset", "from_label_status", "to_types", "to_counterparty",
    "to_dormant_value", "to_dormant_asset", "to_label_status", "tx_is_theft", "tx_is_cross_chain", "tx_cc_id",
    "tx_cc_direction", "cc_match_side", "cc_match_eligible", "tx_input_leg_count", "tx_output_leg_count",
    "tx_label_leg_applies", "tx_label_leg_match_reason", "tx_label_applicable_leg_count", "time_status",
    "amount_status", "usd_status", "tx_label_value_exceeds_capacity", "stolen_amount_usd_value",
]

# Columns kept on the stored table for reports; not part of the published schema.
TRANSACTION_EXTRA_COLUMNS = [
    "tx_model", "tx_label_entry_id", "tx_label_entry_status", "from_is_ve", "from_is_da", "from_is_ta", "from_is_cc",
    "from_is_va", "to_is_ve", "to_is_da", "to_is_ta", "to_is_cc", "to_is_va",
]


def transactions(base: DataFrame, legs: DataFrame, txs: DataFrame, thefts: DataFrame) -> DataFrame:
    """Join the leg and transaction facts onto the base and derive statuses and stolen amounts."""
    t = txs.join(thefts.select("tx_hash", "theft_id"), "tx_hash", "left")
    j = base.join(t, "tx_hash", "left").join(legs, "transfer_row_id", "left")  # the base comes arranged by transaction
    n = F.coalesce(F.col("assigned_entry_count"), F.lit(0)).cast("long")
    utxo = F.col("format") == "qlue_utxo"

    def owner(c: str):
        return F.coalesce(F.when(utxo, F.col(f"utxo_owner_{c}")).otherwise(F.col(f"row_owner_{c}")), F.lit(0)).cast("long")

    o_entries, o_res, o_amb, o_unm, o_mal = (owner(c) for c in _OWNER_COUNTS)
    p = F.col("primary")
    label = F.col("transfer_label")
    label_status = (
        F.when(p.isNotNull(), p["status"])
        .when(label.isNull(), F.lit("unlabeled"))
        .when((o_mal > 0) & (o_res == 0), F.lit("malformed"))
        .when((o_amb > 0) | (o_unm > 0), F.lit("unresolved"))
        .when(o_res > 0, F.lit("not_applicable_to_leg"))
        .otherwise(F.lit("unlabeled"))
    )
    assignment_status = (
        F.when(label.isNull(), F.lit("no_tx_label"))
        .when(n > 0, F.lit("applied"))
        .when(o_amb > 0, F.lit("ambiguous"))
        .when(o_unm > 0, F.lit("unmatched"))
        .when(o_mal > 0, F.lit("malformed"))
        .when(o_res > 0, F.lit("not_applicable_to_leg"))
        .otherwise(F.lit("unassigned"))
    )
    amount = F.col("amount_value")
    alloc = F.col("allocated_sum")
    stolen = (
        F.when(n > 0, F.when(amount.isNull(), alloc).otherwise(F.least(amount, alloc)))
        .when(label.isNull(), amount)
        .otherwise(F.lit(0.0))
    )
    cc = F.coalesce(F.col("any_cross_chain"), F.lit(False))
    usd = F.col("amount_usd_value")
    j = j.select(
        "*",
        label_status.alias("tx_label_status"),
        assignment_status.alias("tx_label_assignment_status"),
        o_entries.alias("tx_label_entry_count"),
        n.alias("tx_label_assigned_entry_count"),
        F.greatest(n - 1, F.lit(0).cast("long")).alias("tx_label_additional_entry_count"),
        stolen.alias("stolen_amount_value"),
        p["entry_raw"].alias("tx_label_entry_raw"),
        p["scope"].alias("tx_label_scope"),
        p["actions"].alias("tx_label_actions"),
        p["counterparty"].alias("tx_label_counterparty"),
        p["entry_value"].alias("tx_label_value"),
        p["entry_asset"].alias("tx_label_asset"),
        p["entry_id"].alias("tx_label_entry_id"),
        p["status"].alias("tx_label_entry_status"),
        F.coalesce(F.col("any_theft"), F.lit(False)).alias("tx_is_theft"),
        cc.alias("tx_is_cross_chain"),
        F.when(cc & (F.col("min_cc_id") == F.col("max_cc_id")), F.col("min_cc_id")).alias("tx_cc_id"),
        F.when(cc & (F.col("min_cc_direction") == F.col("max_cc_direction")), F.col("min_cc_direction")).alias("tx_cc_direction"),
        F.when(cc & utxo, F.lower(F.coalesce(F.col("direction"), F.lit("")))).when(cc, F.lit("transaction")).alias("cc_match_side"),
        cc.alias("cc_match_eligible"),
        (n > 0).alias("tx_label_leg_applies"),
        F.coalesce(p["candidate_reason"], F.lit("no_assigned_entry")).alias("tx_label_leg_match_reason"),
        F.coalesce(F.col("applicable_leg_count"), F.lit(0)).cast("long").alias("tx_label_applicable_leg_count"),
        F.coalesce(F.col("any_exceeds"), F.lit(False)).alias("tx_label_value_exceeds_capacity"),
    )
    stolen_c = F.col("stolen_amount_value")
    stolen_usd = F.when(amount.isNull() | usd.isNull() | (amount == 0), F.lit(None).cast("double")).otherwise(
        F.least(usd, usd * (stolen_c / F.when(amount != 0, amount)))
    )
    j = j.withColumn("stolen_amount_usd_value", stolen_usd)
    return j.select(*TRANSACTION_COLUMNS, *TRANSACTION_EXTRA_COLUMNS)


def primary_entry_per_leg(legs: DataFrame) -> DataFrame:
    """For each leg with assignments, the entry that describes it best."""
    p = F.col("primary")
    return legs.filter(F.col("assigned_entry_count") > 0).select(
        "transfer_row_id",
        p["entry_id"].alias("entry_id"),
        p["entry_raw"].alias("entry_raw"),
        p["scope"].alias("scope"),
        p["actions"].alias("actions"),
        p["counterparty"].alias("counterparty"),
        p["entry_value"].alias("entry_value"),
        p["entry_asset"].alias("entry_asset"),
        p["status"].alias("status"),
        p["candidate_score"].alias("candidate_score"),
    )


def stolen_value_per_leg(tx: DataFrame) -> DataFrame:
    """Per leg: amounts, assigned entries and the stolen native and USD amounts."""
    return tx.select(
        "transfer_row_id", "tx_hash", "amount_value", "amount_usd_value",
        F.col("tx_label_assigned_entry_count").alias("assigned_entry_count"),
        "stolen_amount_value", "stolen_amount_usd_value",
    )


def leg_label_status(tx: DataFrame) -> DataFrame:
    """Per leg: label status, assignment status and entry counts."""
    return tx.select(
        "transfer_row_id", "tx_label_status", "tx_label_assignment_status",
        F.col("tx_label_entry_count").alias("entry_count"),
        F.col("tx_label_assigned_entry_count").alias("assigned_entry_count"),
        F.col("tx_label_additional_entry_count").alias("additional_entry_count"),
    )
