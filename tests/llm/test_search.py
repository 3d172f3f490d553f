"""Ranked search and Merkle proofs against plain versions, and personal data against the patterns it starts from."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from corpus import documents, lower
from pyspark.sql import functions as F

from legtrace.llm import dataset_manifest, lexical_search, personal_data, segments
from legtrace.llm.ball_tree import BallTree

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _ranked(docs, text, k):
    """The best documents of one query by scoring every document."""
    docs = [(i, c, sum(c.values())) for i, c in ((i, Counter(re.findall(TERM, lower(t)))) for i, t in docs) if c]
    n, total = len(docs), sum(d[2] for d in docs)
    found = []
    for doc_id, c, size in docs:
        score = 0
        for term, times in Counter(re.findall(TERM, lower(text))).items():
            df = sum(term in other for _, other, _ in docs)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            score += times * weight * (10 ** 9 * c[term] // (1000 * c[term] + 12 * (75 + 25 * size * n // total)))
        if score:
            found.append((-score, doc_id is not None, doc_id))
    return [(r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(found, key=lambda f: f[:2] + (f[2] or 0,))[:k])]


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_ranked_documents_equal_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    texts = [t for _, t in rows if t]
    items = {0: texts[20][:200], 1: texts[-8][:900], 2: "", 3: None, 4: "no-such-term", 5: "one ONE one", 6: texts[30]}
    queries = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string").withColumn("score", F.lit("x"))
    got = {i: [] for i in items}
    for r in lexical_search.rank_documents(spark, docs, queries, 7).orderBy("item_id", "rank").collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert got == {i: _ranked(rows, t, 7) for i, t in items.items()}


def test_ranking_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    query = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert lexical_search.rank_documents(spark, none, query).isEmpty()
    assert lexical_search.rank_documents(spark, documents(spark), query.where("false")).isEmpty()


def test_ball_tree_skips_groups_but_no_result():
    rng = np.random.default_rng(3)
    n, kinds = 4000, 40
    text = np.repeat(np.arange(n), 12)
    term = (text % kinds) * 12 + np.tile(np.arange(12), n)  # groups of alike texts
    value = rng.integers(1, 1000, len(text))
    tree = BallTree(n, text, term, value)
    weight = np.zeros(term.max() + 1, np.int64)
    weight[12:24] = rng.integers(1, 50, 12)
    scores = np.bincount(text, weight[term] * value, n).astype(int)
    opened = []
    scored = tree.edges
    tree.edges = type("Counted", (), {"__getitem__": lambda self, i: opened.append(np.size(i)) or scored[i]})()
    found, got = tree.search(np.arange(12, 24), weight[12:24], 5)
    assert sorted(got)[-5:] == sorted(scores)[-5:] and all(scores[found] == got)
    assert max(opened) < len(scored) / 4


def _digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """Root of the nodes and, for each, what stands before and after on the way up."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for a in range(0, len(nodes), 16):
            for k, members in enumerate(groups[a:a + 16]):
                for i in members:
                    paths[i].append(("".join(nodes[a:a + k]), "".join(nodes[a + k + 1:a + 16])))
        groups = [sum(groups[a:a + 16], []) for a in range(0, len(groups), 16)]
        nodes = [_digest(*nodes[a:a + 16]) for a in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [1, 1, 17], [300, 16, 1, 33], [2] * 20])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(None if i == 0 else i, None if s == 0 else f"ß{s:02}", _digest(f"{s}/{i}"), "x") for s, n in enumerate(sizes) for i in range(n)]
    manifest = dataset_manifest.build_manifest(spark, spark.createDataFrame(rows, "doc_id long, source string, leaf string, parent string").repartition(5))
    found = dataset_manifest.prove(spark, manifest, manifest.leaves.select("tree", "rank", "leaf"))
    found = found.select("leaf", "subroot", dataset_manifest.proof_digest(F.col("path")).alias("proof"), dataset_manifest.folded_root(F.col("leaf"), F.col("path")).alias("root"))
    trees = [_tree([_digest(f"{s}/{i}") for i in range(n)]) for s, n in enumerate(sizes)]
    root, above = _tree([t[0] for t in trees])
    want = {(_digest(f"{s}/{i}"), trees[s][0], _digest(*[a + b for a, b in trees[s][1][i] + above[s]]), root) for s, n in enumerate(sizes) for i in range(n)}
    assert {tuple(r) for r in found.collect()} == want and manifest.root == root
    # A changed leaf gives another root, and a single request is answered alone.
    last = manifest.leaves.orderBy(F.desc("tree"), F.desc("rank")).limit(1).select("tree", "rank")
    one = dataset_manifest.prove(spark, manifest, last).select(dataset_manifest.folded_root(F.lit("0" * 64), F.col("path")).alias("r")).collect()
    assert len(one) == 1 and one[0].r != root


def test_repeated_and_missing_rows_in_a_manifest(spark):
    twice = spark.createDataFrame([(1, "a", "f" * 64)] * 40, "doc_id long, source string, leaf string")
    manifest = dataset_manifest.build_manifest(spark, twice)
    found = dataset_manifest.prove(spark, manifest, manifest.leaves.select("tree", "rank", "leaf"))
    assert found.where(dataset_manifest.folded_root(F.col("leaf"), F.col("path")) == manifest.root).count() == 40
    empty = dataset_manifest.build_manifest(spark, twice.where("false"))
    assert empty.root is None and dataset_manifest.prove(spark, empty, empty.leaves.select("tree", "rank")).isEmpty()


def test_record_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(None, "é-", 12)], "a string, b string, c long")
    assert row.select(dataset_manifest.record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == _digest("-", "3:é-", "2:12")


# Made-up addresses and numbers.
CONTACTS = ["mail a.b+c@mail.example.org, or x@y", "@@a@b.c@d.e.f g@h.i", "at 10.0.0.1 or 256.1.1.1 or 1.2.3.4.5.6.7.8 or 001.2.3.4", "card 4539 1488 0343 6467, 4539-1488-0343-6468, 4539148803436467 9",
            "+49 (30) 555-1234.", "+1+12345678+ 1 +1234567", "1" * 5000 + "." + "2" * 5000, "a" * 5000 + "@", "", None, "no data"]


def _patterns(text):
    """The patterns as they are, without regard to time."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(len(p) < 10 and int(p) < 256 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(d) <= 19 and (sum(d[::2]) + sum(2 * x - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_usual_forms_follow_the_patterns():
    for text in CONTACTS:
        assert personal_data.usual_forms(text or "") == _patterns(text or "")


def test_personal_data_in_other_forms_is_added(spark):
    usual = [f"write to user{i}@mail{i % 7}.example.org or +1 ({200 + i}) 555-{1000 + i} from 10.{i}.0.{i}" for i in range(60)]
    hidden = {100: "user7 (at) mail (dot) example (dot) org", 101: "(312) 555-0199", 102: "10[.]1[.]2[.]3"}
    plain = {200: "in 2024-03-15 10:45 at home", 201: "1 234 567.89 of 12.500.000"}
    texts = [*enumerate(usual), *((i, f"so {t} it is") for i, t in hidden.items()), *plain.items(), (None, None), (5, usual[5])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("kind", F.lit("x"))
    rows = personal_data.find_personal_data(spark, docs).collect()
    assert len(rows) == len(texts)
    found = {r.doc_id: r for r in rows}
    for i, text in enumerate(usual):
        assert [tuple(s) for s in found[i].usual] == [tuple(s) for s in found[i].spans] == _patterns(text)
    assert all(not found[i].usual and [(s.start, s.end) for s in found[i].spans] == [(3, 3 + len(t))] for i, t in hidden.items())
    assert all(not found[i].spans for i in [*plain, None])
    assert personal_data.find_personal_data(spark, docs.where("false")).isEmpty()


def test_best_division_is_the_best_of_all():
    examples = [(f"so {t} is", [("phone", 3, 3 + len(t))]) for t in ("(312) 555-0199", "(415) 555 0100")] + [("so 12345678 is", [])]
    model = segments.train(examples)
    text = "a (312) 555-0199 (415) 555 0100 12345678 b"
    scored = [(a, z, k, model.score(k, f)) for part in segments.stretches(text) for a, z, k, f in segments.candidates(text, *part)]

    def best(after):
        return max([(0.0, [])] + [(s + rest[0], [(k, a, z), *rest[1]]) for a, z, k, s in scored if a >= after and s > 0 for rest in [best(z)]])

    assert [e for part in segments.stretches(text) for e in model.find(text, *part)] == best(0)[1]
