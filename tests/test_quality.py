"""Quality checks and listings against plain Python over the final table's rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from legtrace import jobs
from legtrace.sources import tables as T


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def tx(spark, folder):
    return jobs.transactions(spark, folder).collect()


def _one(df):
    return tuple(df.first())


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _has(text, *items):
    return text is not None and any(i in re.split(r"[/\\]", text.lower()) for i in items)


def _latest(r):
    return (r.ts is None, -r.ts.timestamp() if r.ts else 0, r.tx_hash, r.direction is not None, r.direction or "")


def _groups(rows, *columns):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[c] for c in columns)].append(r)
    return out


def _total(values):
    values = [v for v in values if v is not None]
    return pytest.approx(sum(values)) if values else None


def test_one_row_counts(spark, folder, tx):
    by_tx = _groups(tx, "tx_hash").values()
    several = [g for g in by_tx if len(g) > 1]
    assert _one(jobs.qa_row_counts(spark, folder)) == (
        len(tx), len(by_tx), sum(r.tx_label_actions is not None for r in tx), sum(r.transfer_label is not None for r in tx),
        sum(any(r.theft_id is not None for r in g) for g in by_tx), sum(any(r.tx_is_cross_chain for r in g) for g in by_tx), sum(map(len, several)), len(several),
    )
    null = lambda c, rows=tx: sum(r[c] is None for r in rows)
    account, utxo = ([r for r in tx if r.format == f"qlue_{k}"] for k in ("account", "utxo"))
    assert _one(jobs.qa_null_profile(spark, folder)) == (
        len(tx), *map(null, ("ts", "tx_hash", "asset", "amount_value", "amount_usd_value")), null("from_address", account), null("to_address", account),
        null("from_address", [r for r in utxo if r.direction == "in"]), null("to_address", [r for r in utxo if r.direction == "out"]),
    )
    theft = [r for r in tx if r.tx_is_theft]
    assert _one(jobs.qa_summary(spark, folder)) == (
        len(tx), len(by_tx), len(theft), len({r.tx_hash for r in theft}), sum(r.tx_is_cross_chain for r in tx),
        sum(r.tx_label_assignment_status != "applied" for r in tx), sum(r.tx_label_status.startswith("malformed") for r in tx),
    )
    tron = [r for r in tx if r.chain and r.chain.lower() == "tron"]
    assert 0 < _one(jobs.qa_summary(spark, folder, "tron"))[0] == len(tron) == jobs.legs_by_chain(spark, folder, "tron").count()


def test_deposit_checks(spark, folder, tx):
    deposits = [r for r in tx if _has(r.to_types, "da")]
    missing = sum(r.to_counterparty is None for r in deposits)
    assert _one(jobs.qa_failed_service_extraction(spark, folder)) == (len(deposits), missing, missing)
    raw = sum(bool(re.match(r"\[[^\]]*DA[^\]]*\]", r.to_label or "")) for r in tx)
    assert _one(jobs.qa_raw_vs_parsed_deposit_counts(spark, folder)) == (raw, len(deposits))
    names = defaultdict(set)
    for r in deposits:
        if r.to_counterparty and r.to_counterparty.strip():
            names[r.to_counterparty.lower()].add(r.to_counterparty)
    assert _bag(jobs.qa_service_da_dropdown(spark, folder)) == Counter({("all", "All"): 1} | {(k, min(v)): 1 for k, v in names.items()})
    assert _bag(jobs.qa_deposit_label_groups(spark, folder)) == Counter({(*k, len(g)): 1 for k, g in _groups(deposits, "to_types", "to_counterparty", "to_label").items()})
    exact = {r.transfer_row_id for r in tx if r.to_types and "DA" in r.to_types.split("/")}
    assert {r.transfer_row_id for r in jobs.deposit_transactions(spark, folder).collect()} == exact


def test_totals_and_groups(spark, folder, tx):
    for r in jobs.qa_totals_by_asset(spark, folder).collect():
        own = [x for x in tx if x.asset == r.asset]
        sums = [_total(x[c] for x in own) for c in ("amount_value", "amount_usd_value", "stolen_amount_value", "stolen_amount_usd_value")]
        assert list(r)[1:] == [*sums, len(own)]
    times = lambda g, f: f((r.ts for r in g if r.ts), default=None)
    thefts = _groups([r for r in tx if r.theft_id is not None], "theft_id", "tx_hash")
    want = {(*k, len(g), times(g, min), times(g, max), min((r.transfer_label for r in g if r.transfer_label is not None), default=None)): 1 for k, g in thefts.items()}
    assert _bag(jobs.qa_theft_id_validation(spark, folder)) == Counter(want)
    crossing = [r for r in tx if r.tx_is_cross_chain]
    keys = ("tx_label_actions", "tx_label_counterparty", "tx_cc_id", "tx_cc_direction")
    assert _bag(jobs.qa_cross_chain_label_groups(spark, folder)) == Counter({(*k, len(g)): 1 for k, g in _groups(crossing, *keys).items()})
    want = {(*k, len(g), sum(bool(r.cc_match_eligible) for r in g), min((r.transfer_label for r in g if r.transfer_label is not None), default=None)): 1 for k, g in _groups(crossing, "tx_cc_id", "tx_cc_direction", "tx_hash").items()}
    assert _bag(jobs.qa_cross_chain_hash_groups(spark, folder)) == Counter(want)
    sides = Counter((s, r[f"{s}_label"]) for r in tx for s in ("from", "to") if _has(r[f"{s}_types"], "cc"))
    assert _bag(jobs.qa_cross_chain_address_labels(spark, folder)) == Counter({(*k, n): 1 for k, n in sides.items()})
    several = sorted(([-len(g), k[0]] for k, g in _groups(tx, "tx_hash").items() if len(g) > 1))[:200]
    assert [[-r.transfer_leg_count, r.tx_hash] for r in jobs.qa_multi_leg_summary(spark, folder).collect()] == several


PLAIN = re.compile(r"[-+]?(?:[0-9][0-9,]*(?:\.[0-9]+)?|\.[0-9]+)")


@pytest.mark.parametrize("name, top, wanted", [
    ("qa_victim_type_rows", 100, lambda r: _has(r.from_types, "va", "ve") or _has(r.to_types, "va", "ve")),
    ("qa_theft_address_rows", 100, lambda r: _has(r.from_types, "ta") or _has(r.to_types, "ta")),
    ("qa_dormant_rows", 100, lambda r: r.from_dormant_value is not None or r.to_dormant_value is not None),
    ("qa_parenthetical_labels", 150, lambda r: "(" in (r.transfer_label or "")),
    ("qa_partial_stolen_rows", 150, lambda r: None not in (r.amount_value, r.stolen_amount_value) and r.amount_value != r.stolen_amount_value),
    ("qa_service_da_preview", 100, lambda r: _has(r.to_types, "da")),
])
def test_latest_rows(spark, folder, tx, name, top, wanted):
    got = getattr(jobs, name)(spark, folder)
    rows = sorted(filter(wanted, tx), key=_latest)[:top]
    key = ["time", "transaction", "direction"] if "time" in got.columns else ["ts", "tx_hash", "direction"]
    assert rows and [tuple(r) for r in got.select(*key).collect()] == [(r.ts, r.tx_hash, r.direction) for r in rows]
    shared = [c for c in got.columns if c in tx[0]]
    every = Counter(tuple(r[c] for c in shared) for r in tx if wanted(r))
    assert not _bag(got.select(*shared)) - every


def test_first_rows(spark, folder, tx):
    plain = [r for r in tx if PLAIN.fullmatch(r.transfer_label or "") or PLAIN.fullmatch(r.tx_label_entry_raw or "")]
    order = lambda r: (r.ts is None, r.ts.timestamp() if r.ts else 0, r.tx_hash, r.transfer_row_id)
    assert [(r.tx_hash, r.transfer_label) for r in jobs.qa_bare_number_labels(spark, folder).collect()] == [(r.tx_hash, r.transfer_label) for r in sorted(plain, key=order)[:200]]
    labelled = [r for r in tx if r.format == "qlue_utxo" and r.transfer_label is not None]
    assert [r.transfer_row_id for r in jobs.qa_utxo_leg_resolution(spark, folder).collect()] == [r.transfer_row_id for r in sorted(labelled, key=order)[:300]]
    labels = sorted({r.transfer_label.encode() for r in tx if r.transfer_label is not None})
    got = [r.transfer_label.encode() for r in jobs.qa_distinct_label_values(spark, folder).collect()]
    assert sorted(set(got)) == labels[:len(set(got))] and len(got) == min(200, len(labels)) or len(got) == 200


def test_known_hashes_and_chains(spark, folder, tx):
    known = {r.tx_hash for r in T.read_table(spark, folder, T.REPORTED_HASHES).collect()}
    got = jobs.qa_known_hash_validation(spark, folder)
    assert _bag(got) == Counter(tuple(r[c] for c in got.columns) for r in tx if r.tx_hash in known)
    chains = {r.chain.lower() for r in tx if r.chain}
    assert _bag(jobs.chain_picker(spark, folder)) == Counter({("all", "All"): 1} | {(c, c[:1].upper() + c[1:]): 1 for c in chains})
    issues = jobs.issue_rows(spark, folder)
    assert _bag(jobs.issue_rows(spark, folder, "tron")) == _bag(issues.where("lower(chain) = 'tron'"))


def test_dormant_and_theft_listings(spark, folder, tx):
    dormant = Counter((r.transfer_row_id, s, r[f"{s}_address"], r[f"{s}_dormant_value"], r[f"{s}_dormant_asset"]) for r in tx for s in ("from", "to") if r[f"{s}_dormant_value"] is not None)
    got = jobs.dormant_asset_locations(spark, folder)
    assert dormant and _bag(got.select("transfer_row_id", "side", "address", "dormant_value", "dormant_asset")) == dormant
    exact = lambda types: types is not None and "TA" in types.split("/")
    assert {r.transfer_row_id for r in jobs.theft_transactions(spark, folder).collect()} == {r.transfer_row_id for r in tx if r.tx_is_theft or exact(r.from_types) or exact(r.to_types)}
    victim = lambda label: label is not None and (label.lower().startswith(("va ", "va#")) or "victim address" in label.lower())
    assert jobs.victim_transactions(spark, folder).count() == sum(victim(r.from_label) or victim(r.to_label) for r in tx)


def test_resolution_counts(spark, folder):
    entries = {r.entry_id: r for r in jobs.label_entries(spark, folder).collect()}
    candidates = _groups(jobs.label_candidates(spark, folder).collect(), "entry_id")
    resolved = jobs.label_resolution(spark, folder).collect()
    assert {r.entry_id for r in resolved} == set(entries)
    for r in resolved:
        own = candidates.get((r.entry_id,), [])
        assert r.assigned_row_count == sum(c.assignment_status == "assigned" for c in own) and r.ambiguous_row_count == sum(c.assignment_status == "ambiguous" for c in own)
    odd = {r.entry_id for r in resolved if r.entry_resolution_status != "assigned" or r.ambiguous_row_count or not r.assigned_row_count}
    assert {r.entry_id for r in jobs.resolution_exceptions(spark, folder).collect()} == odd
    owners = _groups(resolved, "label_owner_id")
    count = lambda g, status: sum(r.entry_resolution_status == status for r in g)
    want = {k[0]: (len(g), count(g, "assigned"), count(g, "ambiguous"), count(g, "unmatched"), count(g, "malformed")) for k, g in owners.items()}
    cols = ["entry_count", "resolved_entry_count", "ambiguous_entry_count", "unmatched_entry_count", "malformed_entry_count"]
    assert {r.label_owner_id: tuple(r[c] for c in cols) for r in jobs.label_owner_summary(spark, folder).collect()} == want
    cols[1] = "assigned_entry_count"
    assert {r.label_owner_id: tuple(r[c] for c in cols) for r in jobs.owner_coverage(spark, folder).collect()} == want
