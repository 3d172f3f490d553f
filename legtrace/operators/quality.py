"""Quality checks over the final case table.

Each check is a small, shippable query an analyst runs after a build: counts
that must agree, fields that must not be missing, keyword searches that must
find the same legs two ways, and previews of the rows behind a report. Checks
that show "the latest N" or "the first N" rows keep that limit as their
purpose; everything else covers every leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.functions.labels import has_item, is_plain_number
from legtrace.operators.common import count_if

def _latest_order():
    """Newest first (NULL times last), then hash, then direction (NULLs first)."""
    return [F.col("ts").desc_nulls_last(), F.col("tx_hash").asc_nulls_last(), F.col("direction").asc_nulls_first()]


def qa_row_counts(tx: DataFrame) -> DataFrame:
    """Leg, transaction, label, theft, cross-chain and multi-leg counts in one row."""
    per_tx = tx.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("_legs"),
        F.bool_or(F.col("theft_id").isNotNull()).alias("_theft"),
        F.bool_or(F.col("tx_is_cross_chain")).alias("_cc"),
        count_if(F.col("tx_label_actions").isNotNull()).alias("_actions"),
        count_if(F.col("transfer_label").isNotNull()).alias("_labelled"),
    )
    return per_tx.agg(
        F.coalesce(F.sum("_legs"), F.lit(0)).cast("long").alias("transfer_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_tx_hashes"),
        F.coalesce(F.sum("_actions"), F.lit(0)).cast("long").alias("rows_with_tx_label_actions"),
        F.coalesce(F.sum("_labelled"), F.lit(0)).cast("long").alias("rows_with_transfer_label"),
        count_if(F.col("_theft")).alias("distinct_theft_tx_hashes"),
        count_if(F.col("_cc")).alias("distinct_cross_chain_tx_hashes"),
        F.coalesce(F.sum(F.when(F.col("_legs") > 1, F.col("_legs"))), F.lit(0)).cast("long").alias("rows_in_multi_transfer_transactions"),
        count_if(F.col("_legs") > 1).alias("multi_transfer_transaction_hashes"),
    )


def qa_null_profile(tx: DataFrame) -> DataFrame:
    """Missing core fields over all legs, by layout where it matters."""
    fmt, d = F.col("format"), F.col("direction")
    return tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("ts").isNull()).alias("null_ts"),
        count_if(F.col("tx_hash").isNull()).alias("null_tx_hash"),
        count_if(F.col("asset").isNull()).alias("null_asset"),
        count_if(F.col("amount_value").isNull()).alias("null_amount_value"),
        count_if(F.col("amount_usd_value").isNull()).alias("null_amount_usd_value"),
        count_if((fmt == "qlue_account") & F.col("from_address").isNull()).alias("account_rows_null_from_address"),
        count_if((fmt == "qlue_account") & F.col("to_address").isNull()).alias("account_rows_null_to_address"),
        count_if((fmt == "qlue_utxo") & (d == "in") & F.col("from_address").isNull()).alias("utxo_in_rows_null_from_address"),
        count_if((fmt == "qlue_utxo") & (d == "out") & F.col("to_address").isNull()).alias("utxo_out_rows_null_to_address"),
    )


def qa_multi_leg_summary(tx: DataFrame, top: int = 200) -> DataFrame:
    """The transactions with the most legs (more than one), with side counts and time range."""
    g = tx.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("transfer_leg_count"),
        count_if(F.col("direction") == "in").alias("input_leg_count"),
        count_if(F.col("direction") == "out").alias("output_leg_count"),
        F.min("chain").alias("chain"),
        F.min("format").alias("format"),
        F.min("ts").alias("first_seen_ts"),
        F.max("ts").alias("last_seen_ts"),
    )
    return g.filter(F.col("transfer_leg_count") > 1).orderBy(F.col("transfer_leg_count").desc(), F.col("tx_hash").asc()).limit(top)


def qa_timestamp_quality(tx: DataFrame) -> DataFrame:
    """Missing transfer times and the time range of all legs."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("ts").isNull()).alias("null_ts"),
        count_if(F.col("time_status") != "parsed").alias("non_parsed_time_status_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def _da(tx: DataFrame):
    return has_item(F.col("to_types"), "da")


def qa_failed_service_extraction(tx: DataFrame) -> DataFrame:
    """Deposit-address legs whose service name could not be read from the recipient label."""
    d = tx.filter(_da(tx))
    cp = F.col("to_counterparty")
    return d.agg(
        F.count(F.lit(1)).alias("matching_rows"),
        count_if(cp.isNull()).alias("null_extracts"),
        count_if(cp.isNull() | (F.trim(cp) == "")).alias("blank_extracts"),
    )


def qa_totals_by_asset(tx: DataFrame) -> DataFrame:
    """Gross and stolen totals and leg counts per asset."""
    return tx.groupBy("asset").agg(
        F.sum("amount_value").alias("total_amount_value"),
        F.sum("amount_usd_value").alias("total_amount_usd_value"),
        F.sum("stolen_amount_value").alias("total_stolen_amount_value"),
        F.sum("stolen_amount_usd_value").alias("total_stolen_amount_usd_value"),
        F.count(F.lit(1)).alias("transfer_rows"),
    )


def qa_known_hash_validation(tx: DataFrame, reported: DataFrame) -> DataFrame:
    """Legs of transactions named in reported hashes (exact match), once per leg."""
    known = reported.filter(F.col("tx_hash").isNotNull()).select("tx_hash").distinct()
    return tx.join(known, "tx_hash", "left_semi").select(
        "ts", "tx_hash", "direction", "from_label", "from_address", "to_label", "to_address", "asset", "amount_value",
        "amount_usd_value", "transfer_label", "tx_label_actions", "tx_cc_id", "tx_cc_direction",
    )


def qa_service_da_dropdown(tx: DataFrame) -> DataFrame:
    """'all' plus each deposit service name (case folded), labelled by its smallest spelling."""
    cp = F.col("to_counterparty")
    d = tx.filter(_da(tx) & cp.isNotNull() & (F.trim(cp) != ""))
    names = d.groupBy(F.lower(cp).alias("value")).agg(F.min(cp).alias("label"))
    return tx.sparkSession.createDataFrame([("all", "All")], "value string, label string").unionByName(names)


def qa_raw_vs_parsed_deposit_counts(tx: DataFrame) -> DataFrame:
    """Deposit legs by a raw bracket search on the recipient label versus by parsed types."""
    lbl = F.coalesce(F.col("to_label"), F.lit(""))
    first_bracket = F.regexp_extract(lbl, r"^\[([^\]]*)\]", 1)
    raw = lbl.startswith("[") & first_bracket.contains("DA")
    return tx.agg(count_if(raw).alias("raw_matching_rows"), count_if(_da(tx)).alias("parsed_matching_rows"))


def qa_theft_id_validation(tx: DataFrame) -> DataFrame:
    """Per theft id and transaction: legs, time range and an example label."""
    return tx.filter(F.col("theft_id").isNotNull()).groupBy("theft_id", "tx_hash").agg(
        F.count(F.lit(1)).alias("transfer_rows_for_tx"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("transfer_label").alias("example_transfer_label"),
    )


def qa_theft_id_summary(tx: DataFrame) -> DataFrame:
    """Theft numbering at a glance: theft legs, transactions, ids and id range."""
    t = F.col("theft_id")
    return tx.agg(
        F.count(F.lit(1)).alias("total_transfer_rows"),
        count_if(t.isNotNull()).alias("theft_transfer_rows"),
        F.countDistinct(F.when(t.isNotNull(), F.col("tx_hash"))).alias("theft_transaction_hashes"),
        F.countDistinct(t).alias("distinct_theft_ids"),
        F.min(t).alias("min_theft_id"),
        F.max(t).alias("max_theft_id"),
    )


def qa_distinct_label_values(tx: DataFrame, top: int = 200) -> DataFrame:
    """The first distinct transfer labels with how they were parsed."""
    return (
        tx.filter(F.col("transfer_label").isNotNull())
        .select("transfer_label", "tx_label_actions", "tx_label_counterparty", "tx_label_value", "tx_label_asset", "tx_label_status")
        .distinct()
        .orderBy(F.col("transfer_label").asc())
        .limit(top)
    )


def qa_service_da_preview(tx: DataFrame, top: int = 100) -> DataFrame:
    """The latest deposit-address legs as evidence for the deposit report."""
    return tx.filter(_da(tx)).orderBy(*_latest_order()).limit(top).select(
        F.col("ts").alias("time"), F.col("tx_hash").alias("transaction"), "direction",
        F.col("to_counterparty").alias("service"),
        F.col("from_label").alias("source_address_label"), F.col("from_address").alias("source_address_hash"),
        F.col("to_label").alias("recipient_address_label"), F.col("to_address").alias("recipient_address_hash"),
        F.col("amount_value").alias("crypto_value"), F.col("asset").alias("crypto_asset"),
        F.col("amount_usd_value").alias("usd"), "stolen_amount_value", "stolen_amount_usd_value", "transfer_label", "theft_id",
    )


def qa_cross_chain_rows(tx: DataFrame, top: int = 200) -> DataFrame:
    """The first cross-chain legs by id, with tags, match side and primary label."""
    return (
        tx.filter(F.col("tx_is_cross_chain"))
        .orderBy(F.col("tx_cc_id").asc_nulls_last(), F.col("tx_hash").asc_nulls_last(), F.col("direction").asc_nulls_first(), F.col("ts").asc_nulls_last())
        .limit(top)
        .select(
            "ts", "tx_hash", "chain", "format", "direction", "cc_match_side", "cc_match_eligible", "from_label", "to_label",
            "asset", "amount_value", "amount_usd_value", "transfer_label", "tx_label_actions", "tx_label_counterparty",
            "tx_cc_id", "tx_cc_direction",
        )
    )


def qa_cross_chain_address_labels(tx: DataFrame) -> DataFrame:
    """Legs per address label typed as a cross-chain address, per side."""
    f = tx.filter(has_item(F.col("from_types"), "cc")).groupBy(F.col("from_label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    t = tx.filter(has_item(F.col("to_types"), "cc")).groupBy(F.col("to_label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return f.select(F.lit("from").alias("side"), "label", "n").unionByName(t.select(F.lit("to").alias("side"), "label", "n"))


def qa_cross_chain_label_groups(tx: DataFrame) -> DataFrame:
    """Cross-chain legs grouped by primary actions, counterparty, id and direction."""
    return (
        tx.filter(F.col("tx_is_cross_chain"))
        .groupBy("tx_label_actions", "tx_label_counterparty", "tx_cc_id", "tx_cc_direction")
        .agg(F.count(F.lit(1)).alias("transfer_rows"))
    )


def qa_deposit_label_groups(tx: DataFrame) -> DataFrame:
    """Deposit-address legs per recipient label and what was parsed from it."""
    parts = tx.filter(_da(tx)).select(F.col("to_types").alias("recipient_types"), F.col("to_counterparty").alias("recipient_service"), F.col("to_label").alias("recipient_label"))
    return parts.groupBy("recipient_types", "recipient_service", "recipient_label").agg(F.count(F.lit(1)).alias("n"))


def qa_cross_chain_hash_groups(tx: DataFrame) -> DataFrame:
    """Cross-chain legs per id, direction and transaction, those with conflicting tags included."""
    return tx.filter(F.col("tx_is_cross_chain")).groupBy("tx_cc_id", "tx_cc_direction", "tx_hash").agg(
        F.count(F.lit(1)).alias("transfer_rows"),
        count_if(F.col("cc_match_eligible")).alias("eligible_rows"),
        F.min("transfer_label").alias("example_transfer_label"),
    )


def _latest(tx: DataFrame, cond, cols: list[str], top: int) -> DataFrame:
    return tx.filter(cond).orderBy(*_latest_order()).limit(top).select(*cols)


def qa_victim_type_rows(tx: DataFrame, top: int = 100) -> DataFrame:
    """The latest legs touching a victim address or victim exchange by address type."""
    cond = has_item(F.col("from_types"), "va|ve") | has_item(F.col("to_types"), "va|ve")
    cols = ["ts", "tx_hash", "direction", "from_label", "from_types", "to_label", "to_types", "asset", "amount_value", "transfer_label"]
    return _latest(tx, cond, cols, top)


def qa_theft_address_rows(tx: DataFrame, top: int = 100) -> DataFrame:
    """The latest legs touching a theft address by address type."""
    cond = has_item(F.col("from_types"), "ta") | has_item(F.col("to_types"), "ta")
    cols = ["ts", "tx_hash", "direction", "from_label", "from_types", "to_label", "to_types", "asset", "amount_value", "transfer_label"]
    return _latest(tx, cond, cols, top)


def qa_dormant_rows(tx: DataFrame, top: int = 100) -> DataFrame:
    """The latest legs whose address labels record dormant holdings."""
    cond = F.col("from_dormant_value").isNotNull() | F.col("to_dormant_value").isNotNull()
    cols = [
        "ts", "tx_hash", "direction", "from_label", "from_dormant_value", "from_dormant_asset", "to_label",
        "to_dormant_value", "to_dormant_asset", "asset", "amount_value", "transfer_label",
    ]
    return _latest(tx, cond, cols, top)


def qa_parenthetical_labels(tx: DataFrame, top: int = 150) -> DataFrame:
    """The latest legs whose transfer label has a parenthesis."""
    cond = F.coalesce(F.col("transfer_label").contains("("), F.lit(False))
    cols = [
        "ts", "tx_hash", "direction", "transfer_label", "asset", "amount_value", "tx_label_value", "tx_label_asset",
        "stolen_amount_value", "amount_usd_value", "stolen_amount_usd_value", "tx_label_status",
    ]
    return _latest(tx, cond, cols, top)


def qa_partial_stolen_rows(tx: DataFrame, top: int = 150) -> DataFrame:
    """The latest legs whose stolen amount differs from the transferred amount."""
    a, s = F.col("amount_value"), F.col("stolen_amount_value")
    cond = a.isNotNull() & s.isNotNull() & (a != s)
    cols = [
        "ts", "tx_hash", "direction", "transfer_label", "asset", "amount_value", "tx_label_value", "tx_label_asset",
        "stolen_amount_value", "amount_usd_value", "stolen_amount_usd_value", "theft_id",
    ]
    return _latest(tx, cond, cols, top)


def qa_bare_number_labels(tx: DataFrame, top: int = 200) -> DataFrame:
    """The first legs whose label or primary entry is just a number."""
    cond = is_plain_number(F.col("transfer_label")) | is_plain_number(F.col("tx_label_entry_raw"))
    return (
        tx.filter(cond)
        .orderBy(F.col("ts").asc_nulls_last(), F.col("tx_hash").asc_nulls_last(), F.col("transfer_row_id").asc())
        .limit(top)
        .select(
            "tx_hash", "direction", "transfer_label", "tx_label_entry_raw", "tx_label_scope", "tx_label_value",
            "tx_label_asset", "tx_label_status", "tx_label_assignment_status", "asset", "amount_value", "stolen_amount_value",
        )
    )


def qa_stolen_overflow(tx: DataFrame, top: int = 100) -> DataFrame:
    """Legs whose stolen amount or stolen USD exceeds the transferred amount (a correct build has none)."""
    a, s, au, su = (F.col(c) for c in ("amount_value", "stolen_amount_value", "amount_usd_value", "stolen_amount_usd_value"))
    cond = F.coalesce(s > a, F.lit(False)) | F.coalesce(su > au, F.lit(False))
    cols = [
        "ts", "tx_hash", "direction", "transfer_label", "asset", "amount_value", "stolen_amount_value",
        "amount_usd_value", "stolen_amount_usd_value", "cc_match_eligible",
    ]
    return _latest(tx, cond, cols, top)


def qa_utxo_entry_allocations(entries: DataFrame, resolution: DataFrame, assignments: DataFrame, top: int = 400) -> DataFrame:
    """The first UTXO label entries with resolution and, per assigned leg, the allocation."""
    e = entries.filter(F.col("label_owner_id").startswith("utxo:")).select(
        "entry_id", "tx_hash", "entry_index", "entry_raw", "scope", "actions", "counterparty", "entry_value", "entry_asset", "status"
    )
    r = resolution.select("entry_id", "entry_resolution_status", "candidate_row_count", "assigned_row_count")
    a = assignments.select("entry_id", "transfer_row_id", "allocated")
    return (
        e.join(r, "entry_id")
        .join(a, "entry_id", "left")
        .orderBy(F.col("tx_hash").asc_nulls_last(), F.col("entry_index").asc_nulls_last(), F.col("transfer_row_id").asc_nulls_last())
        .limit(top)
        .select(
            "tx_hash", "entry_index", "entry_raw", "scope", "actions", "counterparty", "entry_value", "entry_asset", "status",
            "entry_resolution_status", "candidate_row_count", "assigned_row_count", "transfer_row_id", "allocated",
        )
    )


def qa_utxo_leg_resolution(tx: DataFrame, top: int = 300) -> DataFrame:
    """The first labelled vendor "qlue" UTXO legs with their entry, statuses and counts."""
    return (
        tx.filter((F.col("format") == "qlue_utxo") & F.col("transfer_label").isNotNull())
        .orderBy(F.col("ts").asc_nulls_last(), F.col("tx_hash").asc_nulls_last(), F.col("transfer_row_id").asc())
        .limit(top)
        .select(
            "transfer_row_id", "tx_hash", "direction", "transfer_label", "tx_label_entry_raw", "tx_label_scope",
            "tx_label_actions", "tx_label_counterparty", "tx_label_value", "tx_label_asset", "tx_label_status",
            "tx_label_assignment_status", "tx_label_entry_count", "tx_label_assigned_entry_count", "tx_label_leg_applies",
            "tx_label_applicable_leg_count", "to_label", "from_label", "amount_value", "stolen_amount_value",
        )
    )
