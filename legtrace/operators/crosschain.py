"""Cross-chain movement: conflicts, per-transaction sides, IN/OUT pairing, review rows.

A cross-chain movement is tagged ``[CC:n:OUT]`` on the transaction leaving one
chain and ``[CC:n:IN]`` on the transaction arriving on another. Each
transaction's side is summarized per (id, direction, hash); pairs then read at
most one IN and one OUT side per id and judge the pairing and its timing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.operators.common import count_if, with_placeholder

CONFLICT_COLUMNS = [
    "tx_hash", "cc_row_count", "eligible_row_count", "cc_id_count", "cc_direction_count", "min_cc_id", "max_cc_id",
    "min_cc_direction", "max_cc_direction", "cc_conflict_status",
]


def _tagged(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("tx_is_cross_chain") & F.col("tx_cc_id").isNotNull())


def conflicts(tx: DataFrame) -> DataFrame:
    """Transactions whose legs carry more than one cross-chain id or direction."""
    g = _tagged(tx).groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("cc_row_count"),
        count_if(F.col("cc_match_eligible")).alias("eligible_row_count"),
        F.countDistinct("tx_cc_id").alias("cc_id_count"),
        F.countDistinct("tx_cc_direction").alias("cc_direction_count"),
        F.min("tx_cc_id").alias("min_cc_id"),
        F.max("tx_cc_id").alias("max_cc_id"),
        F.min("tx_cc_direction").alias("min_cc_direction"),
        F.max("tx_cc_direction").alias("max_cc_direction"),
    )
    g = g.filter((F.col("cc_id_count") > 1) | (F.col("cc_direction_count") > 1))
    status = F.when(F.col("cc_id_count") > 1, F.lit("multiple_cc_ids_per_tx_hash")).otherwise(F.lit("multiple_cc_directions_per_tx_hash"))
    return g.withColumn("cc_conflict_status", status).select(*CONFLICT_COLUMNS)


def conflicts_report(found: DataFrame) -> DataFrame:
    """Conflicts with the typed placeholder row readers expect when there are none."""
    return with_placeholder(found)


TX_LEG_COLUMNS = [
    "tx_cc_id", "tx_cc_direction", "tx_hash", "ts", "chain", "format", "tx_label_counterparty", "tx_label_value",
    "tx_label_asset", "tx_label_scope", "cc_match_side", "eligible_transfer_rows", "cc_match_amount_value",
    "cc_match_amount_usd_value", "asset_example",
]


def cross_chain_tx_legs(tx: DataFrame, found_conflicts: DataFrame) -> DataFrame:
    """Each transaction's side of each cross-chain id, conflicted transactions excluded."""
    rows = _tagged(tx).filter(F.col("cc_match_eligible")).join(found_conflicts.select("tx_hash"), "tx_hash", "left_anti")
    usd = F.col("amount_usd_value")
    return (
        rows.groupBy("tx_cc_id", "tx_cc_direction", "tx_hash")
        .agg(
            F.min("ts").alias("ts"),
            F.min("chain").alias("chain"),
            F.min("format").alias("format"),
            F.min("tx_label_counterparty").alias("tx_label_counterparty"),
            F.max("tx_label_value").alias("tx_label_value"),
            F.max("tx_label_asset").alias("tx_label_asset"),
            F.min("tx_label_scope").alias("tx_label_scope"),
            F.min("cc_match_side").alias("cc_match_side"),
            F.count(F.lit(1)).alias("eligible_transfer_rows"),
            F.sum(F.coalesce(F.col("amount_value"), F.lit(0.0))).alias("cc_match_amount_value"),
            F.when(F.count(usd) > 0, F.sum(F.coalesce(usd, F.lit(0.0)))).alias("cc_match_amount_usd_value"),
            F.min("asset").alias("asset_example"),
        )
        .select(*TX_LEG_COLUMNS)
    )


PAIR_SIDE = [
    ("tx_hash", "tx_hash"), ("chain", "chain"), ("asset", "asset_example"), ("amount_value", "cc_match_amount_value"),
    ("amount_usd_value", "cc_match_amount_usd_value"), ("label_value", "tx_label_value"), ("label_asset", "tx_label_asset"),
]

PAIR_COLUMNS = ["tx_cc_id", "in_tx_count", "out_tx_count"] + [
    f"{s}_{c}"
    for s in ("in", "out")
    for c in (
        "tx_hash", "chain", "asset", "amount_value", "amount_usd_value", "label_value", "label_asset",
        "effective_match_value", "effective_match_asset", "counterparty", "match_side", "label_scope", "transfer_rows", "ts",
    )
] + ["cc_pair_status", "cc_timing_status", "cc_timing_delta_hours"]


def _side(legs: DataFrame, direction: str, prefix: str) -> DataFrame:
    s = legs.filter(F.col("tx_cc_direction") == direction)
    return s.select(
        "tx_cc_id",
        F.col("tx_hash").alias(f"{prefix}_tx_hash"),
        F.col("chain").alias(f"{prefix}_chain"),
        F.col("asset_example").alias(f"{prefix}_asset"),
        F.col("cc_match_amount_value").alias(f"{prefix}_amount_value"),
        F.col("cc_match_amount_usd_value").alias(f"{prefix}_amount_usd_value"),
        F.col("tx_label_value").alias(f"{prefix}_label_value"),
        F.col("tx_label_asset").alias(f"{prefix}_label_asset"),
        F.coalesce("tx_label_value", "cc_match_amount_value").alias(f"{prefix}_effective_match_value"),
        F.coalesce("tx_label_asset", "asset_example").alias(f"{prefix}_effective_match_asset"),
        F.col("tx_label_counterparty").alias(f"{prefix}_counterparty"),
        F.col("cc_match_side").alias(f"{prefix}_match_side"),
        F.col("tx_label_scope").alias(f"{prefix}_label_scope"),
        F.col("eligible_transfer_rows").alias(f"{prefix}_transfer_rows"),
        F.col("ts").alias(f"{prefix}_ts"),
    )


def minutes_between(a, b):
    """Minute boundaries crossed from a to b, signed; both are wall-clock times, so no time zone plays a part."""
    def minute(t):
        return F.datediff(t, F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)

    return minute(b) - minute(a)


def cross_chain_pairs(legs: DataFrame) -> DataFrame:
    """One row per cross-chain id with its IN and OUT sides, pairing and timing status."""
    counts = legs.groupBy("tx_cc_id").agg(
        count_if(F.col("tx_cc_direction") == "IN").alias("in_tx_count"),
        count_if(F.col("tx_cc_direction") == "OUT").alias("out_tx_count"),
    )
    ins = _side(legs, "IN", "in").withColumnRenamed("tx_cc_id", "_in_id")
    outs = _side(legs, "OUT", "out").withColumnRenamed("tx_cc_id", "_out_id")
    p = counts.join(ins, (counts.tx_cc_id == ins._in_id) & (counts.in_tx_count == 1), "left").drop("_in_id")
    p = p.join(outs, (p.tx_cc_id == outs._out_id) & (p.out_tx_count == 1), "left").drop("_out_id")
    pair = (
        F.when(F.col("in_tx_count") == 0, F.lit("missing_in"))
        .when(F.col("out_tx_count") == 0, F.lit("missing_out"))
        .when((F.col("in_tx_count") > 1) & (F.col("out_tx_count") > 1), F.lit("duplicate_in_and_out"))
        .when(F.col("in_tx_count") > 1, F.lit("duplicate_in"))
        .when(F.col("out_tx_count") > 1, F.lit("duplicate_out"))
        .otherwise(F.lit("paired"))
    )
    i, o = F.col("in_ts"), F.col("out_ts")
    m = minutes_between(i, o)
    timing = (
        F.when(i.isNull() | o.isNull(), F.lit("missing_timestamp"))
        .when(o < i, F.lit("out_before_in"))
        .when(m > 720, F.lit("delta_gt_12h"))
        .otherwise(F.lit("ok"))
    )
    delta = F.when(i.isNull() | o.isNull(), F.lit(None).cast("double")).otherwise(F.abs(m) / F.lit(60.0))
    return p.select("*", pair.alias("cc_pair_status"), timing.alias("cc_timing_status"), delta.alias("cc_timing_delta_hours")).select(*PAIR_COLUMNS)


def _needs_attention(pairs: DataFrame) -> DataFrame:
    return pairs.filter((F.col("cc_pair_status") != "paired") | ~F.coalesce(F.col("cc_timing_status") == "ok", F.lit(False)))


def cross_chain_warnings(pairs: DataFrame) -> DataFrame:
    """Pairs that are not cleanly paired or whose timing is not ok."""
    return _needs_attention(pairs)


def cross_chain_outliers(pairs: DataFrame) -> DataFrame:
    """Warnings without the side counts, with a typed placeholder row when there are none."""
    return with_placeholder(_needs_attention(pairs).drop("in_tx_count", "out_tx_count"))


def cross_chain_summary(pairs: DataFrame) -> DataFrame:
    """Overview of every cross-chain id."""
    return pairs.select(
        "tx_cc_id", "in_chain", "out_chain", "in_tx_hash", "out_tx_hash", "in_asset", "out_asset",
        "in_effective_match_value", "out_effective_match_value", "cc_timing_status", "cc_timing_delta_hours",
    )


ISSUE_COLUMNS = [
    "transfer_row_id", "tx_hash", "chain", "direction", "transfer_label", "tx_label_status", "amount_value",
    "stolen_amount_value", "cc_conflict_status", "cc_timing_status", "issue_flags",
]


def issue_rows(tx: DataFrame, found_conflicts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Legs that need review, with their review flags joined by '|'."""
    cc = found_conflicts.select("tx_hash", "cc_conflict_status")
    late = pairs.filter(F.col("cc_timing_status") != "ok")
    warn = (
        late.select(F.col("in_tx_hash").alias("tx_hash"), "cc_timing_status")
        .unionByName(late.select(F.col("out_tx_hash").alias("tx_hash"), "cc_timing_status"))
        .filter(F.col("tx_hash").isNotNull())
        .groupBy("tx_hash")
        .agg(F.min("cc_timing_status").alias("cc_timing_status"))
    )
    t = tx.join(cc, "tx_hash", "left").join(warn, "tx_hash", "left")
    flags = [
        (F.col("tx_label_status") == "malformed", "tx_label_malformed"),
        (F.col("tx_label_status") == "unresolved", "tx_label_unresolved"),
        (F.col("tx_label_assignment_status") == "ambiguous", "tx_label_ambiguous"),
        (F.col("tx_label_assignment_status") == "unmatched", "tx_label_unmatched"),
        (F.col("tx_label_assigned_entry_count") > 1, "multiple_tx_label_entries_assigned"),
        (F.col("tx_label_value_exceeds_capacity"), "label_value_exceeds_capacity"),
        (F.col("from_label_status") == "malformed", "from_label_malformed"),
        (F.col("to_label_status") == "malformed", "to_label_malformed"),
        (F.col("time_status") != "parsed", "time_issue"),
        (F.col("amount_status") != "parsed", "amount_issue"),
        (F.col("cc_conflict_status").isNotNull(), "cross_chain_conflict"),
        (F.col("cc_timing_status").isNotNull(), "cross_chain_timing_warning"),
    ]
    joined = F.concat_ws("|", *[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for c, name in flags])
    return t.withColumn("issue_flags", joined).filter(F.col("issue_flags") != "").select(*ISSUE_COLUMNS)


def issue_report(issues: DataFrame) -> DataFrame:
    """Review rows with a typed placeholder row when no leg needs review."""
    return with_placeholder(issues)
