"""Cross-chain pairing and timing on made-up account transactions."""

from __future__ import annotations

import pytest
from legs import leg, legs_frame

from legtrace.operators import crosschain, final
from legtrace.plans.build import built_tables
from legtrace.plans.case import Case


def acct(tx, label, time, chain="ethereum"):
    return leg(tx, vendor="qlue", model="account", chain=chain, label=label, time=time, src="s-" + tx, dst="d-" + tx, asset="ETH", value=1.0)


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [
        acct("in1", "[CC:1:IN]", "2025-01-01 00:00:59"), acct("out1", "[CC:1:OUT]", "2025-01-01 12:01:00", "tron"),
        acct("in2", "[CC:2:IN]", "2025-01-01 00:00:00"), acct("out2", "[CC:2:OUT]", "2025-01-01 12:00:59", "tron"),
        acct("in3", "[CC:3:IN]", "2025-01-02 00:00:00"),
        acct("out4", "[CC:4:OUT]", "2025-01-02 00:00:00"),
        acct("in5a", "[CC:5:IN]", "2025-01-02 00:00:00"), acct("in5b", "[CC:5:IN]", "2025-01-02 00:00:00"),
        acct("out5", "[CC:5:OUT]", "2025-01-02 00:00:00"),
        acct("in6", "[CC:6:IN]", "2025-01-03 00:00:00"), acct("out6", "[CC:6:OUT]", "2025-01-02 00:00:00"),
        acct("in7", "[CC:7:IN]", None), acct("out7", "[CC:7:OUT]", "2025-01-02 00:00:00"),
    ]
    case = Case.from_legs(spark, legs_frame(spark, rows), ["USDT"])
    return {r.tx_cc_id: r for r in case.pairs.collect()}


def test_minute_boundaries(pairs):
    assert (pairs[1].cc_timing_status, pairs[1].cc_timing_delta_hours) == ("delta_gt_12h", pytest.approx(721 / 60))
    assert (pairs[2].cc_timing_status, pairs[2].cc_timing_delta_hours) == ("ok", pytest.approx(12.0))


def test_pair_statuses(pairs):
    assert pairs[1].cc_pair_status == "paired"
    assert pairs[3].cc_pair_status == "missing_out"
    assert pairs[4].cc_pair_status == "missing_in"
    assert (pairs[5].cc_pair_status, pairs[5].in_tx_hash, pairs[5].out_tx_hash) == ("duplicate_in", None, "out5")
    assert pairs[6].cc_timing_status == "out_before_in"
    assert pairs[7].cc_timing_status == "missing_timestamp"


def test_conflicting_ids_are_excluded(spark):
    rows = [
        leg("mix", label="[CC:8:IN], [CC:9:IN]", src="x", direction="in", value=1.0),
        leg("mix", label="[CC:8:IN], [CC:9:IN]", dst="y", direction="out", value=1.0),
        leg("mix2", label="[CC:10:IN]", src="z", direction="in", value=1.0),
        leg("mix2", label="[CC:10:OUT]", dst="w", direction="out", value=1.0),
    ]
    case = Case.from_legs(spark, legs_frame(spark, rows), ["USDT"])
    found = {r.tx_hash: r.cc_conflict_status for r in case.conflicts.collect()}
    assert found == {"mix2": "multiple_cc_directions_per_tx_hash"}
    rep = crosschain.conflicts_report(case.conflicts).collect()
    assert len(rep) == 1 and rep[0]["__placeholder_row"] is False
    assert "mix2" not in {r.tx_hash for r in case.cc_tx_legs.collect()}


def test_minutes_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # clocks went forward in New York during this night
        row = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-08 20:00:00' a, TIMESTAMP_NTZ'2025-03-09 08:30:00' b")
        assert row.select(crosschain.minutes_between(row.a, row.b)).first()[0] == 750
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_review_rows_and_conflicts_are_stored(spark):
    case = Case.from_legs(spark, legs_frame(spark, [leg("t", label="[D] Alpha (unknown)", dst="a", direction="out")]), ["USDT"])
    assert case.issues.count() == 1
    assert all("/issue_rows/" in f for f in case.issues.inputFiles())
    assert all("/cross_chain_conflicts/" in f for f in case.conflicts.inputFiles())


def test_case_tables_share_one_final_table(spark, monkeypatch):
    made, build_table = [], final.transactions
    monkeypatch.setattr(final, "transactions", lambda *frames: made.append(1) or build_table(*frames))
    case = Case.from_legs(spark, legs_frame(spark, [leg("t", label="[D] Alpha", dst="a", direction="out")]), ["USDT"])
    assert built_tables(case)["transactions"].count() == 1
    assert len(made) == 1
