"""Taint reachability against a brute-force search on a made-up graph."""

from __future__ import annotations

import collections
import random

from legs import leg, legs_frame

from legtrace.operators.taint import address_taint_share, taint_hop_reachability
from legtrace.plans.case import Case
from legtrace.plans.storage import StageStore


def _graph_legs(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    addrs = [f"a{i}" for i in range(40)]
    for i in range(90):
        s, d = rng.choice(addrs), rng.choice(addrs)
        lbl = "[TA] thief" if s in ("a0", "a1") else None
        rows.append(leg(f"t{i}", vendor="qlue", model="account", chain="ethereum", src=s, src_label=lbl, dst=d, asset="ETH"))
    # UTXO transactions: every input reaches every output in one hop
    for j in range(15):
        ins = rng.sample(addrs, 2)
        outs = rng.sample(addrs, 3)
        for a in ins:
            rows.append(leg(f"u{j}", src=a, src_label="[ta] x" if a == "a2" else None, direction="in"))
        for a in outs:
            rows.append(leg(f"u{j}", dst=a, direction="out"))
    # another chain with the same address names never mixes with the first
    rows.append(leg("z", vendor="qlue", model="account", chain="tron", src="a5", src_label="[TA] y", dst="a0", asset="TRX"))
    return rows


def _brute(rows):
    import legtrace.schemas as S

    idx = {c: i for i, c in enumerate(S.LEG_COLUMNS)}
    adj = collections.defaultdict(set)
    seeds = set()
    tx_in = collections.defaultdict(set)
    tx_out = collections.defaultdict(set)
    for r in rows:
        chain, src, dst = r[idx["blockchain"]], r[idx["source_address"]], r[idx["destination_address"]]
        for lbl, addr in ((r[idx["source_label"]], src), (r[idx["destination_label"]], dst)):
            if lbl and addr and "ta" in lbl.lower().split("]")[0].strip("[").split("/"):
                seeds.add((chain, addr))
        if src and dst:
            adj[(chain, src)].add(dst)
        if r[idx["vendor"]] == "qlue" and r[idx["tx_model"]] == "utxo":
            if r[idx["direction"]] == "in" and src:
                tx_in[(chain, r[idx["tx"]])].add(src)
            if r[idx["direction"]] == "out" and dst:
                tx_out[(chain, r[idx["tx"]])].add(dst)
    for (chain, tx), ins in tx_in.items():
        for a in ins:
            adj[(chain, a)] |= tx_out.get((chain, tx), set())
    best = {}
    reach = collections.defaultdict(set)
    for chain, s in seeds:
        dist = {s: 0}
        q = collections.deque([s])
        while q:
            u = q.popleft()
            for v in adj.get((chain, u), ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, d in dist.items():
            best[(chain, v)] = min(best.get((chain, v), d), d)
            reach[(chain, v)].add(s)
    return {k: (best[k], len(reach[k])) for k in best}


def test_reachability_matches_brute_force(spark):
    rows = _graph_legs()
    case = Case.from_legs(spark, legs_frame(spark, rows), ["USDT"])
    got = {(r.chain, r.address): (r.hops, r.seed_count) for r in taint_hop_reachability(case.flow_edges, case.seeds, case._write).collect()}
    assert got == _brute(rows)


def test_shares_solve_the_flow_equations(spark):
    # a0 steals; funds circle between b and c with little loss, and among d and e without any thief.
    pay = [("a0", "b", 1), ("clean", "b", 9), ("c", "b", 990), ("b", "c", 500), ("b", "b", 40), ("c", "f", 3), ("x", "f", 1), ("d", "e", 5), ("e", "d", 5), ("b", "a0", 7), ("g", "h", None), ("a0", "h", None)]
    rows = [leg(f"t{i}", model="account", chain="tron", src=s, src_label="[TA] thief" if s == "a0" else None, dst=d, asset="TRX", usd=u and float(u)) for i, (s, d, u) in enumerate(pay)]
    rng = random.Random(5)
    more = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}", rng.randint(1, 99)) for _ in range(200)] + [("a0", "n1", 5)]
    rows += [leg(f"m{i}", model="account", chain="tron", src=s, dst=d, asset="TRX", usd=u and float(u)) for i, (s, d, u) in enumerate(more)]
    case = Case.from_legs(spark, legs_frame(spark, rows), ["USDT"])
    got = {r.address: (r.taint_share, r.incoming_usd, r.tainted_usd) for r in address_taint_share(case.flow_edges, case.seeds, case._write).collect()}

    usd = collections.defaultdict(float)
    for s, d, u in pay + more:
        usd[s, d] += u or 0
    into = collections.defaultdict(float)
    for (_, d), u in usd.items():
        into[d] += u
    share = dict.fromkeys({a for e in usd for a in e}, 0.0) | {"a0": 1.0}
    for _ in range(20_000):
        new = dict.fromkeys(share, 0.0)
        for (s, d), u in usd.items():
            if u:
                new[d] += share[s] * u / into[d]
        share = new | {"a0": 1.0}
    want = {a: s for a, s in share.items() if s > 1e-9}
    assert got.keys() == want.keys() and "d" not in got and "h" not in got
    assert all(abs(got[a][0] - s) < 1e-6 and got[a][1] == into[a] and abs(got[a][2] - s * into[a]) < 1e-3 for a, s in want.items())


def test_outputs_are_divided_by_what_each_input_paid(spark):
    rows = [leg("u1", src=s, direction="in", value=v) for s, v in (("a", 1.0), ("a", 2.0), ("b", 1.0), ("c", None))]
    rows += [leg("u1", dst=d, direction="out", value=v, usd=u, time=t) for d, v, u, t in (("x", 2.0, 20.0, None), ("x", 1.0, None, "2025-03-01"), ("a", 0.5, None, "2025-01-05"))]
    rows += [leg("u2", src=s, direction="in", value=0.0) for s in ("a", "b")] + [leg("u2", dst="x", direction="out", value=4.0, chain="bitcoin", time="2025-02-01")]
    rows += [leg("d1", model="account", chain=None, src="p", dst="p", asset=" ", value=None)] * 2
    case = Case.from_legs(spark, legs_frame(spark, rows), ["USDT"])
    got = {(r.chain, r.from_address, r.to_address, r.asset): r for r in case.flow_edges.collect()}
    assert {k[1:3] for k in got} == {(s, d) for s in "abc" for d in "xa"} | {("p", "p")}
    ax = got["bitcoin", "a", "x", "BTC"]
    assert (ax.legs, ax.transactions, ax.amount_value, ax.amount_usd_value, str(ax.first_ts), str(ax.last_ts)) == (3, 2, 0.75 * 3 + 2, 15.0, "2025-02-01 00:00:00", "2025-03-01 00:00:00")
    pp = got[None, "p", "p", None]
    assert (pp.legs, pp.transactions, pp.amount_value) == (2, 1, None)
    assert sum(r.amount_value for k, r in got.items() if k[0]) == 3.0 + 0.5 + 4.0


def test_pairs_that_meet_at_a_hub_are_counted_not_listed(spark, scratch):
    edges = [("c", f"a{i}", "hub") for i in range(200)] + [("c", "hub", f"a{i}") for i in range(200)]
    seeds = spark.createDataFrame([("c", f"a{i}") for i in range(150)] + [(None, "x")], "chain string, address string")
    store, listed = StageStore(spark, scratch), []

    def write(df, name):
        stored = store.write(df, name)
        if name.startswith("taint_round"):
            listed.append(stored.where("chain IS NOT NULL").count())
        return stored

    got = taint_hop_reachability(spark.createDataFrame(edges, "chain string, from_address string, to_address string"), seeds, write).collect()
    want = {("c", f"a{i}"): (0 if i < 150 else 2, 150) for i in range(200)} | {("c", "hub"): (1, 150), (None, "x"): (0, 1)}
    assert {(r.chain, r.address): (r.hops, r.seed_count) for r in got} == want and len(got) == len(want)
    assert sum(listed) == 0


def test_each_step_towards_the_shares_is_stored_once(spark, scratch):
    # Twelve addresses in a circle, each also paid from outside; one of these payers is a thief.
    edges = [("c", f"a{i}", f"a{(i + 1) % 12}", 9.0 + i) for i in range(12)] + [("c", "thief" if i == 3 else f"x{i}", f"a{i}", 1.0) for i in range(12)]
    seeds = spark.createDataFrame([("c", "thief")], "chain string, address string")
    store, names = StageStore(spark, scratch), []

    def write(df, name):
        names.append(name)
        return store.write(df, name)

    got = address_taint_share(spark.createDataFrame(edges, "chain string, from_address string, to_address string, amount_usd_value double"), seeds, write).collect()
    share = [0.0] * 12
    for _ in range(2_000):
        share = [(share[i - 1] * (9.0 + (i - 1) % 12) + (i == 3)) / (10.0 + (i - 1) % 12) for i in range(12)]
    assert {r.address for r in got} == {f"a{i}" for i in range(12)} | {"thief"}
    assert all(abs(r.taint_share - share[int(r.address[1:])]) < 1e-6 for r in got if r.address != "thief")
    assert len(names) <= 30  # 18 steps, and what comes before and after them
