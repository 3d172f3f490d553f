"""Reports with one row per address: its activity and attribution, and the wallet that it belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.operators.common import count_if
from legtrace.operators.components import connected_components
from legtrace.plans.storage import StageStore


def address_sides(base: DataFrame) -> DataFrame:
    """One row per leg side with an address: chain, address, sent, ts, label, name, is_ve, is_da, is_ta.

    A joined list of addresses gives a side for each; they are unlabelled if there are several.
    """
    side = lambda p: F.struct(
        (F.lit(p) == "from").alias("sent"), F.col(f"{p}_address").alias("address"), F.col(f"{p}_label").alias("label"), F.lower(f"{p}_counterparty").alias("name"),
        *[F.coalesce(F.col(f"{p}_is_{t}"), F.lit(False)).alias(f"is_{t}") for t in ("ve", "da", "ta")],
    )
    joined = (F.col("vendor") == "trm") & (F.col("tx_model") == "utxo")
    sides = base.select("chain", "ts", "format", "direction", joined.alias("joined"), F.explode(F.array(side("from"), side("to"))).alias("s")).select("chain", "ts", "format", "direction", "joined", "s.*")
    sides = sides.where(F.col("address").isNotNull()).withColumn("listed", F.when(F.col("joined"), F.split("address", r" \| ")).otherwise(F.array("address")))
    single = F.size("listed") == 1
    own = {c: F.when(single, F.col(c)) for c in ("label", "name")} | {c: single & F.col(c) for c in ("is_ve", "is_da", "is_ta")}
    return sides.withColumns(own).withColumn("address", F.explode("listed")).drop("listed")


def commonest(rows: DataFrame, keys: list[str], name: str, times) -> DataFrame:
    """Per key, the ``name`` with the highest ``times`` (the smallest in binary order among equals) and how many names there are."""
    counted = rows.where(F.col(name).isNotNull()).groupBy(*keys, name).agg(times.alias("times"))
    return counted.groupBy(*keys).agg(F.min(F.struct((-F.col("times")).alias("least"), F.col(name).alias("name")))["name"].alias("name"), F.count("*").alias("name_count"))


def _same(keys: list[str], left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on keys of which NULLs are equal, too."""
    renamed = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed, on, "left").drop(*[f"_{k}" for k in keys])


def address_book(base: DataFrame) -> DataFrame:
    """One row per (chain, address): sides, times, the name on most labelled sides, types, and how well the labels agree."""
    sides, key = address_sides(base), ["chain", "address"]
    sums = sides.groupBy(*key).agg(
        count_if(F.col("sent")).alias("sent_legs"), count_if(~F.col("sent")).alias("received_legs"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count("label").alias("labelled_sides"), *[F.max(c).alias(c) for c in ("is_ve", "is_da", "is_ta")],
    )
    book = _same(key, sums, commonest(sides, key, "name", F.count("*"))).withColumn("name_count", F.coalesce("name_count", F.lit(0)).cast("long"))
    status = (
        F.when(F.col("labelled_sides") == 0, "unlabelled").when(F.col("name_count") > 1, "conflicting")
        .when(F.col("labelled_sides") < F.col("sent_legs") + F.col("received_legs"), "partial").otherwise("consistent")
    )
    return book.select(*key, "sent_legs", "received_legs", "first_ts", "last_ts", "labelled_sides", "name", "name_count", "is_ve", "is_da", "is_ta", status.alias("attribution_status"))


def utxo_wallet_clusters(base: DataFrame, store: StageStore) -> DataFrame:
    """Addresses that paid into the same UTXO transaction, directly or through others, as one wallet with its commonest name.

    Each payer is linked with the transaction's first payer only, so a transaction of
    thousands of inputs gives as many links, not pairs.
    """
    sides = base.where((F.col("format") == "qlue_utxo") & (F.col("direction") == "in") | (F.col("vendor") == "trm") & (F.col("tx_model") == "utxo"))
    paid = address_sides(sides.withColumn("to_address", F.lit(None).cast("string")).withColumn("direction", F.col("tx_hash")))  # the hash travels in the direction's place
    node = F.concat(F.coalesce(F.concat(F.lit("1"), "chain"), F.lit("0")), F.lit("\0"), "address")
    paid = store.write(paid.select("chain", "address", F.col("direction").alias("tx_hash"), F.when(~F.col("joined"), F.col("name")).alias("name"), node.alias("node")).distinct(), "wallet-payers")
    first = paid.groupBy(F.col("chain").alias("_chain"), F.col("tx_hash").alias("_tx")).agg(F.min("node").alias("b"))
    links = paid.join(first, F.col("chain").eqNullSafe(F.col("_chain")) & (F.col("tx_hash") == F.col("_tx"))).select(F.col("node").alias("a"), "b").distinct()
    wallets = connected_components(links, store, "wallets")
    of = paid.select("node", "chain", "address", "name").distinct().join(wallets, "node")
    sizes = of.groupBy("label").agg(F.countDistinct("node").alias("wallet_addresses"))
    names = commonest(of, ["label"], "name", F.countDistinct("node")).withColumnsRenamed({"name": "counterparty", "name_count": "counterparty_count"})
    found = of.select("chain", "address", "label").distinct().join(sizes, "label").join(names, "label", "left")
    wallet = F.substring_index("label", "\0", -1)
    return found.select("chain", "address", wallet.alias("wallet_id"), "wallet_addresses", "counterparty", F.coalesce("counterparty_count", F.lit(0)).cast("long").alias("counterparty_count"))
