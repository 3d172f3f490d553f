"""Keeping the legs table current as the manifest changes, without renormalizing everything.

The legs table (see ``sources.units``) has one unit per valid manifest entry,
named by a hash of everything that decides the entry's legs. A refresh
normalizes only the entries whose unit isn't finished yet: new files, and files
whose content, registration or stablecoin list changed. Reading the table with
the current manifest leaves out units that are no longer wanted. Full builds,
refreshes and streams share this table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legtrace.operators.normalize import normalize_exports
from legtrace.schemas import LEG_SCHEMA
from legtrace.sources.units import UNIT, add_units, finished_units, read_units

RULES = "1"
"""Raise this when normalization changes, so that stored legs are made anew."""

PARTITIONS = ("vendor", "tx_model")
"""Columns by which the legs table is partitioned."""

_PARTS = ["file_id", "sha256", "export_type", "tx_model", "blockchain", "source_file"]


def with_units(ok_manifest: DataFrame, symbols: list[str]) -> DataFrame:
    """Manifest entries with the unit of each. Equal entries share a unit, whose name also tells how many they are."""
    listed = hashlib.sha1("|".join([RULES, *sorted(symbols)]).encode("utf-8")).hexdigest()
    parts = [F.coalesce(F.col(c), F.lit("")) for c in _PARTS]
    copies = F.count(F.lit(1)).over(Window.partitionBy(*_PARTS)).cast("string")
    return ok_manifest.withColumn(UNIT, F.sha1(F.concat_ws("|", F.lit(listed), copies, *parts)))


def refresh_legs(
    spark: SparkSession,
    table: str,
    account_rows: DataFrame,
    utxo_rows: DataFrame,
    mixed_rows: DataFrame,
    ok_manifest: DataFrame,
    symbols: list[str],
    known_small: bool = False,
) -> DataFrame:
    """Bring the legs table at ``table`` up to date with ``ok_manifest``; return its content."""
    entries = with_units(ok_manifest, symbols)
    missing = entries.join(finished_units(spark, table), UNIT, "left_anti")
    if not missing.isEmpty():
        legs = normalize_exports(account_rows, utxo_rows, mixed_rows, missing, symbols, carry=(UNIT,), known_small=known_small)
        add_units(missing, legs, table, PARTITIONS)
    return read_units(spark, table, LEG_SCHEMA, entries)
