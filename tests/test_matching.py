"""Label matching scenarios: one made-up transaction per case."""

from __future__ import annotations

import pytest
from legs import leg, legs_frame
from pyspark.sql import functions as F
from legtrace.operators.reports import owner_coverage
from legtrace.plans.case import Case


@pytest.fixture(scope="module")
def case(spark):
    rows = [
        # counterparty match: the label names the output's address label
        leg("cp", label="[D] Alpha (0.5 BTC)", src="i1", direction="in", value=2.0),
        leg("cp", label="[D] Alpha (0.5 BTC)", dst="o1", dst_label="Alpha hot wallet", direction="out", value=0.7),
        leg("cp", label="[D] Alpha (0.5 BTC)", dst="o2", dst_label="Other", direction="out", value=1.3),
        # type match: deposit to a DA address
        leg("ty", label="[D] (1 BTC)", dst="o3", dst_label="[DA] Svc", direction="out", value=3.0),
        leg("ty", label="[D] (1 BTC)", dst="o4", dst_label="Plain", direction="out", value=4.0),
        # value match only
        leg("va", label="2.5", dst="o5", direction="out", value=2.5),
        leg("va", label="2.5", dst="o6", direction="out", value=9.0),
        # two equal best candidates: ambiguous
        leg("am", label="[D] Nobody (1 BTC)", dst="o7", direction="out", value=5.0),
        leg("am", label="[D] Nobody (1 BTC)", dst="o8", direction="out", value=6.0),
        # withdrawal reads the input side; the only output is the wrong side
        leg("ws", label="[W] Zed", dst="o9", direction="out", value=1.0),
        # malformed entry
        leg("mf", label="[D] OKX (unknown)", dst="p1", direction="out", value=1.0),
        # cross-chain side entry spread over the output side pro rata, value above the side total
        leg("cc", label="[CC:7:OUT] (10 BTC), Change", src="q0", direction="in", value=9.0),
        leg("cc", label="[CC:7:OUT] (10 BTC), Change", dst="q1", direction="out", value=2.0),
        leg("cc", label="[CC:7:OUT] (10 BTC), Change", dst="q2", direction="out", value=6.0),
        # account leg: owns its label; value above the leg amount caps at the amount
        leg("ac", vendor="qlue", model="account", chain="ethereum", label="[Theft] (5 ETH)", src="a", dst="b", asset="ETH", value=3.0),
        # account leg without label counts fully
        leg("ad", vendor="qlue", model="account", chain="ethereum", src="a", dst="c", asset="ETH", value=4.0),
    ]
    return Case.from_legs(spark, legs_frame(spark, rows), ["USDT"])


def _by_tx(case):
    tx = case.transactions.select("tx_hash", "to_address", "from_address", "tx_label_assignment_status", "stolen_amount_value",
                                  "tx_label_entry_raw", "tx_label_status").collect()
    out = {}
    for r in tx:
        out.setdefault(r.tx_hash, {})[r.to_address or r.from_address] = r
    return out


def test_counterparty_type_and_value_matches(case):
    t = _by_tx(case)
    assert t["cp"]["o1"].tx_label_assignment_status == "applied"
    assert t["cp"]["o2"].tx_label_assignment_status == "not_applicable_to_leg"
    assert t["cp"]["o1"].stolen_amount_value == pytest.approx(0.5)
    assert t["ty"]["o3"].tx_label_assignment_status == "applied"
    assert t["va"]["o5"].tx_label_assignment_status == "applied"
    assert t["va"]["o6"].stolen_amount_value == 0.0


def test_tie_is_ambiguous_and_wrong_side_unmatched(case):
    t = _by_tx(case)
    assert {r.tx_label_assignment_status for r in t["am"].values()} == {"ambiguous"}
    assert t["ws"]["o9"].tx_label_assignment_status == "unmatched"
    assert t["ws"]["o9"].tx_label_status == "unresolved"
    assert t["mf"]["p1"].tx_label_assignment_status == "malformed"


def test_cross_chain_side_is_pro_rata_and_flags_excess(case):
    a = case.assignments.filter(F.col("tx_hash") == "cc").filter(F.col("scope") == "utxo_side").collect()
    assert len(a) == 2
    assert sum(r.allocated for r in a) == pytest.approx(8.0)
    assert {round(r.allocated, 6) for r in a} == {2.0, 6.0}
    assert all(r.exceeds_capacity for r in a)
    t = _by_tx(case)
    assert t["cc"]["q1"].tx_label_entry_raw == "[CC:7:OUT] (10 BTC)"


def test_account_owner_and_unlabelled_legs(case):
    t = _by_tx(case)
    assert t["ac"]["b"].stolen_amount_value == 3.0
    assert t["ad"]["c"].stolen_amount_value == 4.0
    assert t["ad"]["c"].tx_label_assignment_status == "no_tx_label"


def test_invariants(case):
    tx = case.transactions
    assert tx.count() == case.legs.count()
    bad = tx.filter((F.col("stolen_amount_value") > F.col("amount_value")) | (F.col("stolen_amount_usd_value") > F.col("amount_usd_value")))
    assert bad.count() == 0
    leg_scope = case.assignments.filter(F.col("scope") == "leg").groupBy("entry_id").count().filter(F.col("count") > 1)
    assert leg_scope.count() == 0
    thefts = case.thefts.collect()
    assert sorted(r.theft_id for r in thefts) == list(range(1, len(thefts) + 1))
