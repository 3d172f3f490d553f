"""Fund trails, wallets, the address book and load accounting against brute force on made-up legs."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import random

import pytest
from legs import leg, legs_frame

from legtrace.operators import addresses, reconciliation, reports
from legtrace.operators.components import connected_components
from legtrace.plans.case import Case
from legtrace.plans.storage import StageStore


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(11)
    names = ["[DA] Harbor", "harbor (2 ETH)", "[TA] Mole", "[VE] Pier/x", "123", None, None]
    a = lambda: rng.choice([f"w{i}" for i in range(14)] + [None])
    day = lambda: rng.choice([None, *[f"2025-01-{d:02}" for d in range(1, 9)]])
    rows = [leg(f"t{i}", model="account", chain=rng.choice(["tron", "tron", None]), time=day(), src=a(), src_label=rng.choice(names), dst=a(), dst_label=rng.choice(names), asset="TRX") for i in range(70)]
    for i in range(12):
        when = day()
        rows += [leg(f"u{i}", time=when, src=a(), src_label=rng.choice(names), direction="in", label="[Theft] (1 BTC)" if i < 2 else None) for _ in range(rng.randint(1, 4))]
        rows += [leg(f"u{i}", time=day(), dst=a(), direction="out", label="[Theft] (1 BTC)" if i < 2 else None) for _ in range(rng.randint(1, 3))]
    rows += [leg(f"m{i}", vendor="trm", src=s, src_label="Dock", dst="w1", dst_label="Dock", time=day()) for i, s in enumerate(["w1 | x1", "x1 | x2", "x3"])]
    rows += [leg("big", src=f"b{i:04}", direction="in") for i in range(1500)] + [leg("big2", src=s, direction="in") for s in ("b0700", "w3")]
    return Case.from_legs(spark, legs_frame(spark, rows), ["USDT"])


def _commonest(names):
    return min(names, key=lambda n: (-names[n], n)) if names else None


def test_address_book_equals_counting_every_side(case):
    book = {}
    for r in case.base.collect():
        for side in ("from", "to"):
            if r[f"{side}_address"] is None:
                continue
            own = r[f"{side}_address"].split(" | ") if r.format == "trm" else [r[f"{side}_address"]]
            for a in own:
                label = r[f"{side}_label"] if len(own) == 1 else None
                book.setdefault((r.chain, a), []).append((side, r.ts, label, (r[f"{side}_counterparty"] or "").lower() if label else "", [label is not None and bool(r[f"{side}_is_{t}"]) for t in ("ve", "da", "ta")]))
    want = {}
    for key, sides in book.items():
        names, times = collections.Counter(s[3] for s in sides if s[3]), [s[1] for s in sides if s[1]]
        labelled = sum(s[2] is not None for s in sides)
        status = "unlabelled" if not labelled else "conflicting" if len(names) > 1 else "partial" if labelled < len(sides) else "consistent"
        sent = sum(s[0] == "from" for s in sides)
        want[key] = (sent, len(sides) - sent, min(times, default=None), max(times, default=None), labelled, _commonest(names), len(names), *[any(s[4][i] for s in sides) for i in range(3)], status)
    got = {(r.chain, r.address): tuple(r)[2:] for r in addresses.address_book(case.base).collect()}
    assert got == want and {w[-1] for w in want.values()} == {"unlabelled", "conflicting", "partial", "consistent"}


def test_wallets_join_all_payers_of_a_transaction(case):
    payers, names = collections.defaultdict(set), collections.defaultdict(set)
    for r in case.base.collect():
        own = r.from_address.split(" | ") if r.format == "trm" else [r.from_address] if r.format == "qlue_utxo" and r.direction == "in" and r.from_address else []
        payers[r.tx_hash].update(own)
        if r.format == "qlue_utxo" and own and r.from_counterparty:
            names[own[0]].add(r.from_counterparty.lower())
    wallet = {a: {a} for p in payers.values() for a in p}
    for p in payers.values():
        if p:
            merged = set().union(*[wallet[a] for a in p])
            for a in merged:
                wallet[a] = merged
    want = {}
    for a, w in wallet.items():
        found = collections.Counter(n for b in w for n in names[b])
        want["bitcoin", a] = (min(w), len(w), _commonest(found), len(found))
    assert {(r.chain, r.address): tuple(r)[2:] for r in addresses.utxo_wallet_clusters(case.base, case.store).collect()} == want
    assert max(w[1] for w in want.values()) > 1500


def test_surplus_is_what_other_loads_repeat(spark):
    one = leg("x", model="account", chain=None, src="p", dst="q", asset="USDT", value=5.0)
    other = leg("x", model="account", chain=None, src="p", dst="r", asset="TRX", value=2.0, usd=3.0)
    alone = leg("y", model="account", chain="tron", src="p", dst="q", asset="TRX")
    rows = [(*one, "a")] * 3 + [(*one, "b")] * 2 + [(*one, "c"), (*other, "b"), (*alone, "a"), (*alone, "a")]
    loaded = spark.createDataFrame(rows, legs_frame(spark, []).schema.add("unit", "string"))
    got = [tuple(r) for r in reconciliation.double_counted_transactions(loaded, ["USDT"]).collect()]
    assert got == [(None, "x", 3, 7, 3, 15.0)]


def test_every_row_of_an_export_is_accounted_for(spark):
    account = spark.createDataFrame([("a.csv", "h1"), ("a.csv", " "), ("a.csv", None), ("b.csv", "h2"), ("lost.csv", "h3")], "source_file string, transaction_hash string")
    mixed = spark.createDataFrame([("m.csv", " Transfer", None), ("m.csv", "address", None), ("m.csv", "transfer", "h"), ("a.csv", "transfer", None)], "source_file string, row_type string, txn_hash string")
    entries = [("1", "a.csv", "qlue_account", "ok", "ua"), ("2", "m.csv", "trm", "ok", "um"), ("3", "b.csv", "qlue_account", "missing_blockchain", "ub"), ("4", None, "trm", "missing_source_file", "un"), ("5", "empty.csv", "trm", "ok", "ue")]
    entries = spark.createDataFrame(entries, "file_id string, source_file string, export_type string, status string, unit string")
    loaded = spark.createDataFrame([("ua", None, 1.0), ("um", dt.datetime(2025, 1, 1), None)], "unit string, time timestamp_ntz, value double")
    found = reconciliation.export_ingest_reconciliation(account, account.where("false"), mixed, entries, loaded).collect()
    assert {tuple(r) for r in found} == {
        ("1", "a.csv", "ok", 4, 2, 1, 1, 0), ("2", "m.csv", "ok", 3, 1, 1, 0, 1), ("3", "b.csv", "missing_blockchain", 1, 0, 0, 0, 0),
        ("4", None, "missing_source_file", 0, 0, 0, 0, 0), ("5", "empty.csv", "ok", 0, 0, 0, 0, 0), (None, "lost.csv", "unregistered", 1, 0, 0, 0, 0),
    }


def test_stablecoins_without_a_price(spark):
    rows = [leg("a", asset=" usdt", value=5.0), leg("b", asset="USDT", value=4.0, usd=3.0), leg("c", asset="usdt", value=6.0, usd=6.0), leg("d", asset="DAI", value=1.0),
            leg("e", asset="USDT", value=None), leg("f", asset="BTC", value=1.0), leg("a", asset="USDT", value=5.0)]
    got = [(r.tx_hash, r.asset, r.amount_usd_value, r.priced_legs, r.usd_per_unit) for r in reports.unpriced_stablecoin_legs(legs_frame(spark, rows), ["USDT", "DAI"]).collect()]
    assert sorted(got, key=str) == [("a", "USDT", 5.0, 2, 0.9), ("a", "USDT", 5.0, 2, 0.9), ("d", "DAI", 1.0, 0, None)]


def test_a_long_chain_of_links_is_joined_in_few_steps(spark):
    class Counted(StageStore):
        written = 0

        def write(self, df, name):
            self.written += 1
            return super().write(df, name)

    names = [hashlib.md5(str(i).encode()).hexdigest() for i in range(3000)]  # made up for the test, in no order along the chain
    links = [*zip(names, names[1:]), ("alone", "alone"), ("pair 1", "pair 2")]
    store = Counted(spark)
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a string, b string"), store, "chain").collect()}
    assert got == {n: min(names) for n in names} | {"alone": "alone", "pair 1": "pair 1", "pair 2": "pair 1"}
    assert store.written < 40
