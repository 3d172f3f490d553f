"""Normalize vendor exports into transfer legs.

Each export layout gets its own rule; all rules produce the same 19 columns
(``schemas.LEG_COLUMNS``), one row per transfer leg:

* vendor "qlue", account layout: one leg per raw row.
* vendor "qlue", UTXO layout: one leg per input or output row; the address sits
  on the source side for inputs and on the destination side for outputs.
* vendor "trm", account model: distinct transfer rows, labelled from the same
  file's address rows.
* vendor "trm", UTXO model: one leg per transaction, with the distinct addresses
  and their attributions of each side joined into ``' | '`` lists.

Only files with an ``ok`` manifest entry are read, and an entry listed twice
contributes its file twice. Every rule is a set of column expressions plus, for
the "trm" layouts, aggregations keyed by (file, transaction) or (file, address),
so the work spreads over the cluster by those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legtrace.functions.numbers import NUMBER, first_number, parse_number, parse_usd
from legtrace.functions.text import clean_hash, clean_text, collapse_label, lower_trim, trim_ws, upper_trim
from legtrace.functions.times import _ISO_LIKE, with_export_time
from legtrace.operators.common import broadcast_if_small, null_of, union_all
from legtrace.schemas import LEG_COLUMNS, REQUIRED_BY_LAYOUT


class MissingColumns(ValueError):
    """An export lacks columns its layout requires."""

    def __init__(self, layout: str, missing: list[str]):
        self.layout = layout
        self.missing = sorted(missing)
        super().__init__(f"{layout} export is missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, layout: str) -> DataFrame:
    """Fail with the sorted list of missing names when ``df`` lacks a required column."""
    have = {c.strip().lower() for c in df.columns}
    missing = [c for c in REQUIRED_BY_LAYOUT[layout] if c not in have]
    if missing:
        raise MissingColumns(layout, missing)
    return df


def parse_iso_time(c: Column | str) -> Column:
    """A standard date-time text read with its wall clock kept (zone ignored), else NULL."""
    t = trim_ws(c if isinstance(c, Column) else F.col(c))
    return F.when(t.rlike(_ISO_LIKE), F.regexp_replace(t, r" ?UTC$", "").try_cast("timestamp_ntz"))


def _small(df: DataFrame, known_small: bool) -> DataFrame:
    """Broadcast a manifest-derived frame: without a count when its size was already checked."""
    return F.broadcast(df) if known_small else broadcast_if_small(df)


def _stable_fill(usd: Column, asset: Column, value: Column, symbols: list[str]) -> Column:
    return F.when(usd.isNull() & asset.isin(*symbols), value).otherwise(usd)


def _entries_of(entries: DataFrame, export_type: str) -> DataFrame:
    return entries.filter(F.col("export_type") == export_type)


def normalize_account_rows(
    rows: DataFrame, entries: DataFrame, symbols: list[str], carry: tuple[str, ...] = (), known_small: bool = False
) -> DataFrame:
    """Vendor "qlue" account-layout rows to legs (one leg per row with a hash).

    ``carry`` names manifest columns to keep on every leg (for example a unit key).
    """
    require_columns(rows, "qlue_account")
    ent = _small(_entries_of(entries, "qlue_account").select("source_file", "blockchain", *carry), known_small)
    rows = rows.withColumn("_tx", clean_hash("transaction_hash")).filter(F.col("_tx").isNotNull()).join(ent, "source_file")
    rows = with_export_time(rows, "time_text", "_time")
    rows = rows.withColumns(
        {
            "_asset": upper_trim("crypto_asset"),
            "_value": parse_number("crypto_value"),
            "_usd": parse_usd("usd"),
        }
    )
    asset, value = F.col("_asset"), F.col("_value")
    return rows.select(
        F.lit("qlue").alias("vendor"),
        F.lit("account").alias("tx_model"),
        "source_file",
        "blockchain",
        F.col("_time").alias("time"),
        F.col("_tx").alias("tx"),
        collapse_label("transfer_label").alias("tx_label"),
        clean_hash("source_address_hash").alias("source_address"),
        collapse_label("source_address_label").alias("source_label"),
        clean_text("source_group").alias("source_group"),
        clean_text("source_group_description").alias("source_group_description"),
        clean_hash("recipient_address_hash").alias("destination_address"),
        collapse_label("recipient_address_label").alias("destination_label"),
        clean_text("recipient_group").alias("destination_group"),
        clean_text("recipient_group_description").alias("destination_group_description"),
        null_of("string").alias("direction"),
        asset.alias("asset"),
        value.alias("value"),
        _stable_fill(F.col("_usd"), asset, value, symbols).alias("usd"),
        *carry,
    )


def utxo_direction(c: Column | str) -> Column:
    """'in' / 'out' from the direction synonyms of UTXO exports, else NULL."""
    d = lower_trim(c)
    return F.when(d.isin("in", "input", "incoming"), F.lit("in")).when(d.isin("out", "output", "outgoing"), F.lit("out"))


def normalize_utxo_rows(
    rows: DataFrame, entries: DataFrame, symbols: list[str], carry: tuple[str, ...] = (), known_small: bool = False
) -> DataFrame:
    """Vendor "qlue" UTXO-layout rows (one per input or output) to legs."""
    require_columns(rows, "qlue_utxo")
    ent = _small(_entries_of(entries, "qlue_utxo").select("source_file", "blockchain", *carry), known_small)
    rows = rows.withColumn("_tx", clean_hash("transaction_hash")).filter(F.col("_tx").isNotNull()).join(ent, "source_file")
    rows = with_export_time(rows, "time_text", "_time")
    rows = rows.withColumns(
        {
            "_d": utxo_direction("direction"),
            "_cv": clean_text("crypto_value"),
            "_policy": upper_trim("token_policy"),
            "_usd": parse_usd("usd"),
            "_addr": clean_hash("address_hash"),
            "_label": collapse_label("address_label"),
        }
    )
    cv = F.col("_cv")
    ticker = F.upper(clean_text(F.regexp_replace(F.regexp_replace(cv, r"^[ \t\n\r\f]*" + NUMBER + r"[ \t\n\r\f]*", ""), r"[ \t\n\r\f]+", " ")))
    rows = rows.withColumns({"_asset": F.coalesce(F.col("_policy"), ticker), "_value": first_number(cv)})
    asset, value, d = F.col("_asset"), F.col("_value"), F.col("_d")
    is_in = d == "in"
    is_out = d == "out"
    addr, label = F.col("_addr"), F.col("_label")
    return rows.select(
        F.lit("qlue").alias("vendor"),
        F.lit("utxo").alias("tx_model"),
        "source_file",
        "blockchain",
        F.col("_time").alias("time"),
        F.col("_tx").alias("tx"),
        collapse_label("transaction_label").alias("tx_label"),
        F.when(is_in, addr).alias("source_address"),
        F.when(is_in, label).alias("source_label"),
        F.when(is_in, clean_text("source_group")).alias("source_group"),
        F.when(is_in, clean_text("source_group_description")).alias("source_group_description"),
        F.when(is_out, addr).alias("destination_address"),
        F.when(is_out, label).alias("destination_label"),
        F.when(is_out, clean_text("recipient_group")).alias("destination_group"),
        F.when(is_out, clean_text("recipient_group_description")).alias("destination_group_description"),
        d.alias("direction"),
        asset.alias("asset"),
        value.alias("value"),
        _stable_fill(F.col("_usd"), asset, value, symbols).alias("usd"),
        *carry,
    )


def _row_kind(c: str = "row_type") -> Column:
    return lower_trim(c)


def mixed_address_lookup(rows: DataFrame, files: DataFrame) -> DataFrame:
    """One attribution per (file, address key) from the address rows of vendor "trm" files.

    ``files`` holds the ``source_file`` values to read. Maxima skip NULLs and
    compare in binary order; keys never match across files.
    """
    key = F.lower(clean_text("address"))
    return (
        rows.join(files, "source_file", "left_semi")
        .filter((_row_kind() == "address") & key.isNotNull())
        .groupBy("source_file", key.alias("address_key"))
        .agg(
            F.max(clean_text("name")).alias("label"),
            F.max(clean_text("entity_urn")).alias("grp"),
            F.max(clean_text("categories")).alias("grp_desc"),
            F.max(parse_number("risk_score") if "risk_score" in rows.columns else F.lit(None).cast("double")).alias("risk_score"),
        )
    )


def _trm_transfers(rows: DataFrame, files: DataFrame) -> DataFrame:
    tx = clean_text("txn_hash")
    return rows.join(files, "source_file", "left_semi").filter((_row_kind() == "transfer") & tx.isNotNull())


def _trm_files(entries: DataFrame, model: str, known_small: bool) -> DataFrame:
    ent = entries.filter((F.col("export_type") == "trm") & (F.col("tx_model") == model))
    return _small(ent.select("source_file").distinct(), known_small)


def _replicate_per_entry(
    legs: DataFrame, entries: DataFrame, model: str, carry: tuple[str, ...] = (), known_small: bool = False
) -> DataFrame:
    """Repeat each file's legs once per ok entry that registers the file, keeping ``carry`` columns."""
    ent = entries.filter((F.col("export_type") == "trm") & (F.col("tx_model") == model))
    return legs.join(_small(ent.select("source_file", *carry), known_small), "source_file")


def normalize_mixed_account_rows(
    rows: DataFrame, entries: DataFrame, carry: tuple[str, ...] = (), known_small: bool = False
) -> DataFrame:
    """Vendor "trm" account-model transfer rows to legs, labelled from the file's address rows."""
    require_columns(rows, "trm")
    files = _trm_files(entries, "account", known_small)
    lookup = mixed_address_lookup(rows, files)
    transfers = _trm_transfers(rows, files).select(
        "source_file",
        clean_text("chain").alias("blockchain"),
        parse_iso_time("txn_timestamp").alias("time"),
        clean_text("txn_hash").alias("tx"),
        clean_text("notes").alias("tx_label"),
        clean_text("from_address").alias("source_address"),
        clean_text("to_address").alias("destination_address"),
        clean_text("asset").alias("asset"),
        parse_number("value_text").alias("value"),
        parse_usd("value_usd").alias("usd"),
    ).distinct()
    src = lookup.select(
        "source_file",
        F.col("address_key").alias("_skey"),
        F.col("label").alias("source_label"),
        F.col("grp").alias("source_group"),
        F.col("grp_desc").alias("source_group_description"),
    )
    dst = lookup.select(
        "source_file",
        F.col("address_key").alias("_dkey"),
        F.col("label").alias("destination_label"),
        F.col("grp").alias("destination_group"),
        F.col("grp_desc").alias("destination_group_description"),
    )
    legs = (
        transfers.withColumn("_skey", F.lower(F.col("source_address")))
        .withColumn("_dkey", F.lower(F.col("destination_address")))
        .join(src, ["source_file", "_skey"], "left")
        .join(dst, ["source_file", "_dkey"], "left")
        .select(
            F.lit("trm").alias("vendor"),
            F.lit("account").alias("tx_model"),
            "source_file", "blockchain", "time", "tx", "tx_label",
            "source_address", "source_label", "source_group", "source_group_description",
            "destination_address", "destination_label", "destination_group", "destination_group_description",
            null_of("string").alias("direction"),
            "asset", "value", "usd",
        )
    )
    return _replicate_per_entry(legs, entries, "account", carry, known_small).select(*LEG_COLUMNS, *carry)


def _joined_list(c: Column) -> Column:
    """Distinct non-NULL values sorted in binary order and joined with ' | '; NULL when none."""
    s = F.array_join(F.array_sort(F.collect_set(c)), " | ")
    return F.when(s != "", s)


def normalize_mixed_utxo_rows(
    rows: DataFrame, entries: DataFrame, carry: tuple[str, ...] = (), known_small: bool = False
) -> DataFrame:
    """Vendor "trm" UTXO-model transfer rows to one leg per (file, transaction)."""
    require_columns(rows, "trm")
    files = _trm_files(entries, "utxo", known_small)
    lookup = mixed_address_lookup(rows, files)
    transfers = _trm_transfers(rows, files).select(
        "source_file",
        clean_text("txn_hash").alias("tx"),
        "chain", "txn_timestamp", "notes", "asset", "value_text", "value_usd", "from_address", "to_address",
    )
    scalars = transfers.groupBy("source_file", "tx").agg(
        F.max(clean_text("chain")).alias("blockchain"),
        parse_iso_time(F.max(clean_text("txn_timestamp"))).alias("time"),
        F.max(clean_text("notes")).alias("tx_label"),
        F.max(clean_text("asset")).alias("asset"),
        F.max(parse_number("value_text")).alias("value"),
        F.max(parse_usd("value_usd")).alias("usd"),
    )
    sides = transfers.select(
        "source_file", "tx",
        F.explode(
            F.array(
                F.struct(F.lit("from").alias("side"), clean_text("from_address").alias("address")),
                F.struct(F.lit("to").alias("side"), clean_text("to_address").alias("address")),
            )
        ).alias("_s"),
    ).select("source_file", "tx", "_s.side", "_s.address").filter(F.col("address").isNotNull()).distinct()
    sides = sides.withColumn("address_key", F.lower("address")).join(lookup, ["source_file", "address_key"], "left")
    is_from = F.col("side") == "from"
    is_to = F.col("side") == "to"
    lists = sides.groupBy("source_file", "tx").agg(
        _joined_list(F.when(is_from, F.col("address"))).alias("source_address"),
        _joined_list(F.when(is_from, F.col("label"))).alias("source_label"),
        _joined_list(F.when(is_from, F.col("grp"))).alias("source_group"),
        _joined_list(F.when(is_from, F.col("grp_desc"))).alias("source_group_description"),
        _joined_list(F.when(is_to, F.col("address"))).alias("destination_address"),
        _joined_list(F.when(is_to, F.col("label"))).alias("destination_label"),
        _joined_list(F.when(is_to, F.col("grp"))).alias("destination_group"),
        _joined_list(F.when(is_to, F.col("grp_desc"))).alias("destination_group_description"),
    )
    legs = scalars.join(lists, ["source_file", "tx"], "left").select(
        F.lit("trm").alias("vendor"),
        F.lit("utxo").alias("tx_model"),
        "source_file", "blockchain", "time", "tx", "tx_label",
        "source_address", "source_label", "source_group", "source_group_description",
        "destination_address", "destination_label", "destination_group", "destination_group_description",
        null_of("string").alias("direction"),
        "asset", "value", "usd",
    )
    return _replicate_per_entry(legs, entries, "utxo", carry, known_small).select(*LEG_COLUMNS, *carry)


def normalize_exports(
    account_rows: DataFrame,
    utxo_rows: DataFrame,
    mixed_rows: DataFrame,
    ok_manifest: DataFrame,
    symbols: list[str],
    carry: tuple[str, ...] = (),
    known_small: bool = False,
) -> DataFrame:
    """All registered exports as one bag of legs with the fixed 19-column schema (plus ``carry``).

    ``known_small`` says the manifest's size was already checked against the
    broadcast bound, so its frames are broadcast without counting them again.
    """
    cols = [*LEG_COLUMNS, *carry]
    k = known_small
    return union_all(
        [
            normalize_account_rows(account_rows, ok_manifest, symbols, carry, k).select(*cols),
            normalize_utxo_rows(utxo_rows, ok_manifest, symbols, carry, k).select(*cols),
            normalize_mixed_account_rows(mixed_rows, ok_manifest, carry, k).select(*cols),
            normalize_mixed_utxo_rows(mixed_rows, ok_manifest, carry, k).select(*cols),
        ]
    )


def export_time_quality(account_rows: DataFrame, utxo_rows: DataFrame) -> DataFrame:
    """Per vendor "qlue" export file: blank, parsed and unparsable time cells, and the parsed range."""
    raw = account_rows.select("source_file", "time_text").unionByName(utxo_rows.select("source_file", "time_text"))
    blank = F.col("time_text").isNull() | (trim_ws("time_text") == "")
    return (
        with_export_time(raw, "time_text", "_t")
        .select("source_file", blank.alias("_blank"), "_t")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_blank"), 1)).alias("blank_rows"),
            F.count(F.when(~F.col("_blank") & F.col("_t").isNotNull(), 1)).alias("parsed_rows"),
            F.count(F.when(~F.col("_blank") & F.col("_t").isNull(), 1)).alias("unparsed_rows"),
            F.min("_t").alias("min_time"),
            F.max("_t").alias("max_time"),
        )
    )


def chain_from_file_name(account_rows: DataFrame, utxo_rows: DataFrame) -> DataFrame:
    """The chain an older load path guessed from each vendor "qlue" file name.

    Account files: ``eth`` in the name means ethereum, else ``trx`` means tron.
    Only UTXO files whose name contains ``btc`` (case-sensitive) were read, as
    bitcoin.
    """
    low = F.lower("source_file")
    acct = account_rows.select("source_file").distinct().select(
        "source_file",
        F.lit("account").alias("layout"),
        F.when(low.contains("eth"), F.lit("ethereum")).when(low.contains("trx"), F.lit("tron")).alias("chain"),
    )
    utxo = utxo_rows.select("source_file").distinct().filter(F.col("source_file").contains("btc")).select(
        "source_file", F.lit("utxo").alias("layout"), F.lit("bitcoin").alias("chain")
    )
    return acct.unionByName(utxo)
