"""The evidence manifest: which raw export file is which.

Every export file of a case is registered with its vendor (``source_system``),
export type, transaction model (account or UTXO) and chain. Entries written by
older tools fill only legacy aliases (``vendor``, ``format``, ``chain``,
``filename``); both generations are resolved here into one set of columns and
checked. Only entries whose status is ``ok`` are normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.functions.text import clean_text

SUPPORTED_EXPORT_TYPES = ("trm", "qlue_account", "qlue_utxo")

MANIFEST_COLUMNS = ["file_id", "source_system", "export_type", "tx_model", "blockchain", "source_file", "sha256", "status"]


def check_manifest(entries: DataFrame) -> DataFrame:
    """Resolve and validate each manifest entry.

    One row per entry with the resolved vendor, export type, model, chain and
    source file, plus ``status``: the first failing check
    (``missing_model``, ``missing_blockchain``, ``missing_source_file``,
    ``missing_stored_path``, ``unsupported_export_type``) or ``ok``.
    """
    system = F.lower(F.coalesce(clean_text("source_system"), clean_text("vendor")))
    legacy = F.lower(clean_text("format"))
    legacy_type = F.when(legacy == "trm_multi", F.lit("trm")).otherwise(legacy)
    raw_type = F.coalesce(F.lower(clean_text("export_type")), legacy_type)
    export_type = (
        F.when((raw_type == "account") & (system == "qlue"), F.lit("qlue_account"))
        .when((raw_type == "utxo") & (system == "qlue"), F.lit("qlue_utxo"))
        .when(raw_type.isin("account", "utxo") & (system == "trm"), F.lit("trm"))
        .otherwise(raw_type)
    )
    model = F.lower(clean_text("tx_model"))
    resolved = entries.select(
        clean_text("file_id").alias("file_id"),
        system.alias("source_system"),
        export_type.alias("export_type"),
        model.alias("_model"),
        F.coalesce(clean_text("blockchain"), clean_text("chain")).alias("blockchain"),
        F.coalesce(clean_text("source_file"), clean_text("filename")).alias("source_file"),
        clean_text("sha256").alias("sha256"),
        (F.col("stored_paths").isNull() | clean_text(F.col("stored_paths.vendor")).isNull()).alias("_no_path"),
    )
    tx_model = F.coalesce(
        F.col("_model"),
        F.when(F.col("export_type") == "qlue_account", F.lit("account")).when(F.col("export_type") == "qlue_utxo", F.lit("utxo")),
    )
    resolved = resolved.withColumn("tx_model", tx_model)
    status = (
        F.when((F.col("export_type") == "trm") & ~F.coalesce(F.col("tx_model").isin("account", "utxo"), F.lit(False)), F.lit("missing_model"))
        .when((F.col("source_system") == "qlue") & F.col("blockchain").isNull(), F.lit("missing_blockchain"))
        .when(F.col("source_file").isNull(), F.lit("missing_source_file"))
        .when(F.col("_no_path"), F.lit("missing_stored_path"))
        .when(~F.coalesce(F.col("export_type").isin(*SUPPORTED_EXPORT_TYPES), F.lit(False)), F.lit("unsupported_export_type"))
        .otherwise(F.lit("ok"))
    )
    return resolved.withColumn("status", status).select(*MANIFEST_COLUMNS)


def ok_entries(checked: DataFrame) -> DataFrame:
    """Entries that may be normalized."""
    return checked.filter(F.col("status") == "ok")


def manifest_problems(checked: DataFrame) -> DataFrame:
    """Entries that are not ok, for the run report."""
    return checked.filter(F.col("status") != "ok")
