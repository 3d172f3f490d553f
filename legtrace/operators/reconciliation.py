"""What became of each export file's rows, and what came in more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legtrace.functions.text import clean_hash, clean_text, lower_trim, upper_trim
from legtrace.operators.base import stable_usd
from legtrace.operators.common import count_if, union_all


def export_ingest_reconciliation(account: DataFrame, utxo: DataFrame, mixed: DataFrame, entries: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per manifest entry, and per file without any, with its raw rows, dropped rows and legs.

    ``entries`` are checked manifest entries with their unit (see ``plans.incremental``),
    ``loaded`` the stored legs with theirs. Equal entries share a unit, so each has its part of the unit's legs.
    """
    no_hash = lambda rows, kind, missing: rows.groupBy("source_file").agg(F.count("*").alias("rows"), count_if(missing).alias("dropped")).withColumn("kind", F.lit(kind))
    files = union_all([
        no_hash(account, "qlue_account", clean_hash("transaction_hash").isNull()), no_hash(utxo, "qlue_utxo", clean_hash("transaction_hash").isNull()),
        no_hash(mixed, "trm", (lower_trim("row_type") == "transfer") & clean_text("txn_hash").isNull()),
    ]).groupBy("source_file").agg(F.sum("rows").alias("raw_rows"), F.map_from_entries(F.collect_list(F.struct("kind", "dropped"))).alias("dropped"))  # at most three rows a file
    legs = loaded.groupBy("unit").agg(F.count("*").alias("legs"), count_if(F.col("time").isNull()).alias("legs_without_time"), count_if(F.col("value").isNull()).alias("legs_without_value"))
    ok = F.col("status") == "ok"
    copies = F.count("*").over(Window.partitionBy("unit"))
    rows = entries.withColumn("copies", copies).join(files, "source_file", "left").join(legs, "unit", "left")
    of_ok = lambda c, name: F.when(ok, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(name)
    registered = rows.select(
        "file_id", "source_file", "status", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"), of_ok(F.try_element_at("dropped", F.col("export_type")), "rows_without_hash"),
        *[of_ok(F.expr(f"{c} div copies"), c) for c in ("legs", "legs_without_time", "legs_without_value")],
    )
    others = files.join(entries, "source_file", "left_anti").select(
        F.lit(None).cast("string").alias("file_id"), "source_file", F.lit("unregistered").alias("status"), "raw_rows",
        *[F.lit(0).cast("long").alias(c) for c in ("rows_without_hash", "legs", "legs_without_time", "legs_without_value")],
    )
    return registered.unionByName(others)


def double_counted_transactions(loaded: DataFrame, symbols: list[str]) -> DataFrame:
    """Transactions with legs that several loads brought in: how many legs, and how much USD, totals count too often.

    ``loaded`` are the stored legs with their unit, one for each load. Equal legs of one
    load are no surplus: it holds as many as the largest load less than all of them.
    """
    legs = loaded.select(
        "unit", F.col("blockchain").alias("chain"), F.col("tx").alias("tx_hash"), lower_trim("direction").alias("direction"), upper_trim("asset").alias("asset"),
        F.col("source_address").alias("from_address"), F.col("destination_address").alias("to_address"), F.col("value").alias("amount"), stable_usd(symbols).alias("usd"),
    )
    same = ["chain", "tx_hash", "direction", "asset", "from_address", "to_address", "amount"]
    in_load = legs.groupBy(*same, "unit").agg(F.count("*").alias("n"), F.max("usd").alias("usd"))
    sets = in_load.groupBy(*same).agg(F.sum("n").alias("legs"), (F.sum("n") - F.max("n")).alias("surplus"), F.max("usd").alias("usd"))
    found = sets.groupBy("chain", "tx_hash").agg(F.sum("legs").alias("legs"), F.sum("surplus").alias("surplus_legs"), F.sum(F.when(F.col("surplus") > 0, F.col("surplus") * F.col("usd"))).alias("surplus_usd")).where("surplus_legs > 0")
    loads = legs.select(F.col("chain").alias("_chain"), F.col("tx_hash").alias("_tx"), "unit").distinct().groupBy("_chain", "_tx").agg(F.count("*").alias("loads"))
    found = found.join(loads, F.col("chain").eqNullSafe(F.col("_chain")) & (F.col("tx_hash") == F.col("_tx")))
    return found.select("chain", "tx_hash", "loads", "legs", "surplus_legs", "surplus_usd")
