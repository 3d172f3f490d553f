"""Report tables against brute-force recomputation from the final table's rows."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from legtrace import jobs
from legtrace.operators import quality
from legtrace.plans import build
from legtrace.plans.case import Case


def _deposit_rows(spark, folder):
    tx = jobs.transactions(spark, folder).collect()
    return tx, [r for r in tx if "/DA/" in "/" + (r.to_types or "") + "/"]


def _service(r):
    for v in (r.to_counterparty, r.tx_label_counterparty):
        if v is not None and v.strip():
            return v.strip()
    return "Unknown"


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


def test_deposit_exposure_by_service(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, dep = _deposit_rows(spark, folder)
    groups = collections.defaultdict(list)
    for r in dep:
        groups[(r.chain, _service(r), r.asset)].append(r)
    got = {(r.chain, r.recipient_service, r.asset): r for r in jobs.deposit_exposure_by_service(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        g = got[k]
        assert g.transfer_rows == len(rows)
        assert g.distinct_transactions == len({r.tx_hash for r in rows})
        for col in ("amount_value", "stolen_amount_usd_value"):
            want = _sum(getattr(r, col) for r in rows)
            have = getattr(g, {"amount_value": "gross_amount_value"}.get(col, col))
            assert (want is None and have is None) or have == pytest.approx(want)


def test_service_flow_timeline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, dep = _deposit_rows(spark, folder)
    groups = collections.defaultdict(list)
    for r in dep:
        if r.ts is not None:
            day = dt.datetime(r.ts.year, r.ts.month, r.ts.day)
            groups[(r.chain, _service(r), r.asset, day)].append(r)
    got = {(r.chain, r.recipient_service, r.asset, r.day): r for r in jobs.service_flow_timeline(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        assert got[k].transfer_rows == len(rows)
        want = _sum(r.stolen_amount_value for r in rows)
        assert (want is None and got[k].stolen_amount_value is None) or got[k].stolen_amount_value == pytest.approx(want)


def test_theft_numbering_is_dense_and_time_ordered(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.theft_numbering(spark, folder).collect()
    ids = sorted(r.theft_id for r in rows)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.theft_id)
    keys = [(r.first_ts is None, r.first_ts or dt.datetime.min, r.tx_hash) for r in ordered]
    assert keys == sorted(keys)


def test_quality_checks_hold(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert jobs.qa_stolen_overflow(spark, folder).count() == 0
    s = jobs.qa_theft_id_summary(spark, folder).first()
    assert s.distinct_theft_ids == s.theft_transaction_hashes == (s.max_theft_id or 0)
    t = jobs.qa_timestamp_quality(spark, folder).first()
    assert t.null_ts == t.non_parsed_time_status_rows


def test_approximate_counts_are_exact_for_small_groups(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, dep = _deposit_rows(spark, folder)
    exact = collections.defaultdict(set)
    for r in dep:
        exact[(r.chain, _service(r))].add(r.tx_hash)
    for r in jobs.approx_distinct_tx_by_service(spark, folder).collect():
        n = len(exact[(r.chain, r.recipient_service)])
        if n < 100:
            assert r.approx_distinct_transactions == n
        else:
            assert abs(r.approx_distinct_transactions - n) <= 0.02 * n


def test_a_report_moves_only_the_columns_that_it_uses(spark, data_dir):
    case = Case(spark, f"{data_dir}/sf0.001")
    totals = quality.qa_totals_by_asset(case.report_rows)
    lines = totals._jdf.queryExecution().optimizedPlan().toString().split("\n")
    plan = "\n".join(line for line in lines if "Relation [" not in line)  # what is read, without what the files hold
    assert "transactions" not in case.__dict__ and "stolen_amount_value" in plan
    assert not any(c in plan for c in ("to_label", "from_types", "source_file"))
    key = lambda df: sorted((r.asset or "", r.transfer_rows, round(r.total_stolen_amount_value or 0, 6)) for r in df.collect())
    assert key(totals) == key(quality.qa_totals_by_asset(case.transactions))


def test_review_files_are_compressed_and_whole(spark, data_dir, scratch):
    case = Case(spark, f"{data_dir}/sf0.001")
    [row] = build.review_export(case, scratch, "tables").collect()
    folder = f"{scratch}/tables/normalized_legs"
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert parts and all(f.endswith(".csv.gz") for f in parts)
    assert row.row_count == case.legs.count() == spark.read.options(header=True, multiLine=True, escape='"').csv(folder).count()
