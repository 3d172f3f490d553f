"""The label mini-language: address labels and transfer entries parsed by column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from legtrace.functions.labels import with_address_parse, with_entry_parse
from legtrace.functions.text import clean_label

# (label, leg asset) -> (types, counterparty, dormant value, dormant asset, status)
ADDRESS_CASES = [
    ("[DA] OKX", "BTC", ("DA", "OKX", None, None, "parsed")),
    ("[TA] Example Theft Address (0.4 BTC)", "ETH", ("TA", "Example Theft Address", 0.4, "BTC", "parsed")),
    ("[VE] Coinbase (100 USDC)", "USDC", ("VE", "Coinbase", 100.0, "USDC", "parsed")),
    ("{HOT} X", None, ("HOT", "X", None, None, "parsed")),
    ("(5)", "TRX", (None, None, 5.0, "TRX", "parsed_inferred_asset")),
    ("[D] OKX (unknown)", "BTC", ("D", "OKX", None, None, "malformed")),
    ("Change", "BTC", (None, "Change", None, None, "parsed")),
    ("12345", "BTC", (None, None, None, None, "malformed")),
    ("[DA/HOT] Pellucid Trade (3,137.18 usdt)", "USDT", ("DA/HOT", "Pellucid Trade", 3137.18, "USDT", "parsed")),
    ("  \"[CC]  Span Relay\"  ", None, ("CC", "Span Relay", None, None, "parsed")),
    ("()", "BTC", (None, None, None, None, "malformed")),
]


def test_address_labels(spark):
    rows = [(lbl, asset) for lbl, asset, _ in ADDRESS_CASES]
    df = spark.createDataFrame(rows, "raw string, asset string").withColumn("label", clean_label("raw"))
    out = with_address_parse(df, "label", "asset", "a").collect()
    for r, (_, _, want) in zip(out, ADDRESS_CASES):
        got = (r["a_types"], r["a_counterparty"], r["a_dormant_value"], r["a_dormant_asset"], r["a_label_status"])
        assert got == want, r["raw"]


def test_keyword_flags_split_on_both_slashes(spark):
    df = spark.createDataFrame([("[ta\\DA] X",), ("[TAX] Y",), ("[cc/ve] Z",)], "raw string").withColumn("label", clean_label("raw"))
    out = with_address_parse(df, "label", "label", "a").select("a_is_ta", "a_is_da", "a_is_ve", "a_is_cc").collect()
    assert [tuple(r) for r in out] == [(True, True, False, False), (False, False, False, False), (False, False, True, True)]


# (entry, format, asset context) -> (actions, counterparty, value, asset, status, cc id, cc direction, scope, hint)
ENTRY_CASES = [
    ("[D] OKX (0.02458389 BTC)", "qlue_utxo", "BTC", ("D", "OKX", 0.02458389, "BTC", "parsed", None, None, "leg", "out")),
    ("[Theft/W] (0.02458728 BTC)", "qlue_utxo", "BTC", ("Theft/W", None, 0.02458728, "BTC", "parsed", None, None, "leg", "in")),
    ("0.02458389", "qlue_utxo", "BTC", (None, None, 0.02458389, "BTC", "parsed_inferred_asset", None, None, "leg", "out")),
    ("[CC:2:OUT/D] (3,137.188604 USDT)", "qlue_account", "USDT", ("CC:2:OUT/D", None, 3137.188604, "USDT", "parsed", 2, "OUT", "leg", "out")),
    ("[CC:12:IN]", "qlue_utxo", "BTC", ("CC:12:IN", None, None, None, "parsed", 12, "IN", "utxo_side", "in")),
    ("[D] OKX (unknown)", "trm", "ETH", ("D", "OKX", None, None, "malformed", None, None, "leg", "out")),
    ("(7)", "trm", "ETH", (None, None, 7.0, "ETH", "parsed_inferred_asset", None, None, "leg", "out")),
    ("Change", "qlue_utxo", "BTC", (None, "Change", None, None, "parsed", None, None, "leg", "out")),
    ("[D] A (1 ETH), Change", "qlue_account", "ETH", ("D", "A (1 ETH), Change", None, None, "parsed", None, None, "leg", "out")),
]


def test_entries(spark):
    rows = [(e, f, a) for e, f, a, _ in ENTRY_CASES]
    df = spark.createDataFrame(rows, "entry_raw string, format string, asset_context string")
    out = with_entry_parse(df, "entry_raw", "asset_context", "format").collect()
    for r, (_, _, _, want) in zip(out, ENTRY_CASES):
        got = (
            r["actions"], r["counterparty"], r["entry_value"], r["entry_asset"], r["status"], r["cc_id"],
            r["cc_direction"], r["scope"], r["side_hint"],
        )
        assert got == want, r["entry_raw"]


@pytest.mark.parametrize(
    "raw,clean",
    [
        ('  "[D]   OKX\n(1 BTC)"  ', "[D] OKX (1 BTC)"),
        ("{HOT}\tX", "[HOT] X"),
        ("  va #2  ", "va #2"),
        ("   ", None),
    ],
)
def test_clean_label(spark, raw, clean):
    assert spark.range(1).select(clean_label(F.lit(raw)).alias("c")).first()["c"] == clean
