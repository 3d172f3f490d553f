"""The incrementally kept legs table through manifest changes, against full normalization."""

from __future__ import annotations

import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legtrace.operators.normalize import normalize_exports
from legtrace.plans import build
from legtrace.plans.case import Case
from legtrace.plans.incremental import refresh_legs, with_units
from legtrace.sources import manifest as M
from legtrace.sources import stablecoins
from legtrace.sources import tables as Tables
from legtrace.sources.units import add_units, read_units
from legtrace.streaming import flows


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_follows_manifest_changes(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    raw = {t: Tables.read_table(spark, root, t) for t in Tables.EXPORT_TABLES}
    symbols = stablecoins.collect_symbols(stablecoins.stablecoin_set(Tables.read_table(spark, root, Tables.STABLECOIN_LINES)))
    checked = spark.createDataFrame(M.check_manifest(Tables.read_table(spark, root, Tables.EVIDENCE_FILES)).collect())
    ok = M.ok_entries(checked)
    table = posixpath.join(scratch, "legs")

    def refresh(entries):
        return refresh_legs(spark, table, raw[Tables.ACCOUNT_EXPORT], raw[Tables.UTXO_EXPORT], raw[Tables.MIXED_EXPORT], entries, symbols)

    def full(entries):
        return normalize_exports(raw[Tables.ACCOUNT_EXPORT], raw[Tables.UTXO_EXPORT], raw[Tables.MIXED_EXPORT], entries, symbols)

    first = ok.filter(~F.col("file_id").contains("reexport"))
    assert _bag(refresh(first)) == _bag(full(first))
    # new files arrive
    assert _bag(refresh(ok)) == _bag(full(ok))
    # running again changes nothing
    assert _bag(refresh(ok)) == _bag(full(ok))
    # one file's content changes (new hash) and one entry is withdrawn
    changed = ok.withColumn("sha256", F.when(F.col("file_id").startswith("utxo_btc_batch"), F.lit("0" * 64)).otherwise(F.col("sha256")))
    changed = changed.filter(~F.col("file_id").startswith("acct_bsc"))
    assert _bag(refresh(changed)) == _bag(full(changed))


def test_case_build_matches_its_own_legs(spark, data_dir):
    case = Case(spark, f"{data_dir}/sf0.001")
    assert case.transactions.count() == case.legs.count()


def test_build_needs_legs_and_writes_plain_parquet(spark, data_dir, scratch, monkeypatch):
    case = Case(spark, f"{data_dir}/sf0.001")
    monkeypatch.setattr(Case, "home", scratch)
    with pytest.raises(build.LegsTableMissing):
        build.build_case_tables(case, posixpath.join(scratch, "early"))
    legs = case.legs.count()
    counts = {r.dataset: r.row_count for r in build.build_case_tables(case, posixpath.join(scratch, "build")).collect()}
    assert counts["transactions"] == counts["transfer_base"] == legs
    assert spark.read.parquet(posixpath.join(scratch, "build", "transactions")).count() == legs
    assert not spark.read.parquet(posixpath.join(scratch, "build", "url_indicators")).isEmpty()


def test_rows_of_a_stopped_run_are_not_read(spark, scratch):
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "unit string, x int")
    assert read_units(spark, scratch, schema).isEmpty()
    rows.write.parquet(posixpath.join(scratch, "rows", "run=r0"))  # stopped before it listed its units
    add_units(rows, rows, scratch)
    add_units(rows.where("unit = 'b'"), rows.where("unit = 'b'"), scratch)  # finished twice
    assert sorted(r.x for r in read_units(spark, scratch, schema).collect()) == [1, 1, 2]
    assert [r.x for r in read_units(spark, scratch, schema, rows.where("unit = 'b'")).collect()] == [2]


def test_flow_updates_survive_a_stop_between_the_two_writes(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    case = Case(spark, root)
    entries = with_units(case.ok_manifest, case.symbols)
    batch = Tables.read_table(spark, root, Tables.ACCOUNT_EXPORT)
    flows.add_sums(spark, "qlue_account", batch, entries, case.symbols, scratch)
    assert flows.flow_updates(spark, scratch).isEmpty()
    for _ in range(2):  # the batch is replayed
        flows.add_sums(spark, "qlue_account", batch, entries, case.symbols, scratch)
        flows.add_updates(spark, "qlue_account", batch, entries, scratch)
    updates = flows.flow_updates(spark, scratch).drop("updated_at")
    assert updates.count() > 0
    key = lambda df: Counter((r.chain, r.day, r.asset, r.tx_count) for r in df.collect())
    assert key(updates) == key(flows.current_flows(spark, scratch))
