"""Who paid whom: address-to-address edges of each chain with amounts, USD and time range.

A leg with both addresses is one payment between them. In a UTXO transaction inputs
and outputs aren't matched, so each output is divided among the input addresses in
proportion to what they put in. Outputs are summed by receiver before they are
divided, so a payout transaction gives one row per pair of addresses, however many
legs it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE = ["chain", "from_address", "to_address", "asset"]


def _sums(rows: DataFrame, keys: list[str], legs) -> DataFrame:
    return rows.groupBy(*keys).agg(
        legs.cast("long").alias("legs"), F.sum("amount_value").alias("amount_value"), F.sum("amount_usd_value").alias("amount_usd_value"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )


def leg_flow_graph(base: DataFrame) -> DataFrame:
    """One row per (chain, from_address, to_address, asset) with legs, transactions, summed amounts and the first and last time.

    ``legs`` counts the legs that gave the edge a part, for UTXO transactions the
    outputs. Amounts are NULL where no leg has one. A NULL chain or asset is a group of
    its own; legs without an address on a side that matters give nothing.
    """
    legs = base.withColumns({"first_ts": F.col("ts"), "last_ts": F.col("ts")})
    direct = _sums(legs.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull()), [*EDGE, "tx_hash"], F.count("*"))

    utxo = legs.where(F.col("format") == "qlue_utxo")
    ins = utxo.where((F.col("direction") == "in") & F.col("from_address").isNotNull())
    ins = ins.groupBy(F.col("chain").alias("in_chain"), F.col("tx_hash").alias("in_tx"), F.col("from_address").alias("payer")).agg(F.sum(F.coalesce("amount_value", F.lit(0.0))).alias("paid_in"))
    totals = ins.groupBy(F.col("in_chain").alias("of_chain"), F.col("in_tx").alias("of_tx")).agg(F.sum("paid_in").alias("total"), F.count("*").alias("payers"))
    share = F.when(F.col("total") > 0, F.col("paid_in") / F.col("total")).otherwise(1 / F.col("payers"))
    shares = ins.join(totals, F.col("in_chain").eqNullSafe(F.col("of_chain")) & (F.col("in_tx") == F.col("of_tx"))).select("in_chain", "in_tx", "payer", share.alias("share"))
    outs = _sums(utxo.where((F.col("direction") == "out") & F.col("to_address").isNotNull()), ["chain", "tx_hash", "to_address", "asset"], F.count("*"))
    parts = outs.join(shares, F.col("chain").eqNullSafe(F.col("in_chain")) & (F.col("tx_hash") == F.col("in_tx"))).select(
        "chain", F.col("payer").alias("from_address"), "to_address", "asset", "tx_hash", "legs",
        (F.col("amount_value") * F.col("share")).alias("amount_value"), (F.col("amount_usd_value") * F.col("share")).alias("amount_usd_value"), "first_ts", "last_ts",
    )
    by_tx = _sums(direct.unionByName(parts), [*EDGE, "tx_hash"], F.sum("legs"))
    return by_tx.groupBy(*EDGE).agg(
        F.sum("legs").alias("legs"), F.count("tx_hash").alias("transactions"), F.sum("amount_value").alias("amount_value"),
        F.sum("amount_usd_value").alias("amount_usd_value"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
    )
