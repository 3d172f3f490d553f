"""Operators over whole texts against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import math
import pickle
import re
import tracemalloc
from collections import Counter, defaultdict

import corpus as C
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from legtrace.llm import decontamination, fingerprints, language_model, near_dedup, quality, toxicity
from legtrace.llm import words as W


def test_words_are_those_of_a_regular_expression():
    found = [len(h) and np.diff(b).tolist() for _, h, b in W.hashed_words(pa.array(C.texts()))]
    assert found == [[len(C.words(t)) for t in C.texts()]]
    assert W.word_hash("ABCdefghij") == W.word_hash("abcdefghij") != W.word_hash("abcdefghi")


def _groups(rows, width, percent=80):
    sets = []
    for _, t in rows:
        w = C.words(t)
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(spark, width):
    docs = C.documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_dedup.near_duplicates(spark, docs, width).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _groups(rows, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(spark, C.documents(spark, [])).count() == 0


def test_contamination_matches_a_scan(spark):
    rows = list(enumerate(C.texts()))
    long = rows[-1][1].split()
    items = [("q1", " ".join(long[50:75])), ("q1", " ".join(long[50:75])), ("q2", " ".join(long[900:904])), ("q3", None), ("q4", "never seen words"), (None, "one"), ("q5", "ONE")]
    docs = C.documents(spark, rows)
    got = decontamination.find_contamination(spark, docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", C.lower(t))
    windows = defaultdict(set)
    for i, t in items:
        w = cut(t)
        for k in range(max(1, len(w) - 9)) if w and i else []:
            windows[tuple(w[k:k + 10])].add(i)
    want = Counter()
    for r in docs.collect():
        w, hit, found = cut(r.text), set(), set()
        for x, ids in windows.items():
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k:k + len(x)]) == x:
                    hit |= set(range(k, k + len(x)))
                    found |= ids
        want[r.doc_id, len(w), tuple(sorted(hit)), tuple(sorted(found))] += 1
    assert Counter((r.doc_id, r.n_words, tuple(r.hits), tuple(r["items"])) for r in got) == want
    assert all(set(r["items"]) <= set(r.near_items) for r in got)
    assert decontamination.find_contamination(spark, docs, spark.createDataFrame([], "item_id string, text string")).where(F.size("hits") > 0).count() == 0


def test_language_model_matches_direct_counts(spark):
    docs = C.documents(spark)
    got = language_model.score_corpus(spark, docs, F.col("doc_id") % 4 != 0).collect()
    rows = [(r.doc_id, [*C.words(r.text), "</s>"]) for r in docs.collect()]
    one, two, after = Counter(), Counter(), defaultdict(set)
    for i, w in rows:
        if i is not None and i % 4:
            one.update(w)
            two.update(zip(w, w[1:]))
            for a, b in zip(w, w[1:]):
                after[a].add(b)
    n, v, once = sum(one.values()), len(one), sum(c == 1 for c in one.values())
    d = min(max(once / v, 0.1), 0.9)
    p = lambda w: (one[w] - d if one[w] else d * v) / n
    assert math.isclose(sum(p(w) for w in one) + p("unknown word"), 1)
    score = lambda w: math.log10(p(w[0])) + sum(
        math.log10((max(two[a, b] - 0.75, 0) / one[a] if one[a] else 0) + (0.75 * len(after[a]) / one[a] if one[a] else 1) * p(b)) for a, b in zip(w, w[1:])
    )
    base = lambda w: sum(math.log10((one[x] + 1) / (n + v + 1)) for x in w)
    want = sorted((str(i), len(w), sum(x in one for x in w), round(base(w), 4), score(w)) for i, w in rows)
    have = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4), r.score) for r in got)
    assert [x[:4] for x in have] == [x[:4] for x in want]
    assert all(abs(a[4] - b[4]) <= 0.025 * a[1] for a, b in zip(have, want)), "codes round to a 25th of a digit"
    assert {r.train_tokens for r in got} == {n}


def test_language_model_without_training_texts(spark):
    got = language_model.score_corpus(spark, C.documents(spark), F.lit(False)).collect()
    assert {(r.n_known, r.base_score, r.score) for r in got} == {(0, 0.0, 0.0)}


def test_fingerprints_of_edits(spark):
    docs = C.documents(spark)
    got = fingerprints.edited_neighbours(docs, 5).collect()
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    want = Counter()
    for k, (i, t) in enumerate(rows):
        half = len(t) // 2
        want[i, len(t), hashlib.sha256((t[:len(t) - half] + rows[(k + 1) % len(rows)][1][:half]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    assert len({r.fingerprint for r in got}) == len({t for _, t in rows})
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    pair = spark.createDataFrame([("a b.\nc d\n\ne f", "a b.\nc x\n\ne f")], "a string, b string")
    places = pair.select(fingerprints.changed_paragraphs(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("p")).first().p
    assert [(p.section, p.paragraph) for p in places] == [(0, 1)]


@pytest.mark.parametrize("letters", ["abcehiklmnoprtuw ", "的一是不了人我在有他这中大来上国", "のにはをたがでてとしれさ", "กขคงจชดตนบปมยรลวสห", "0123456789"])
def test_an_edit_leaves_most_phrases_in_any_script(spark, letters):
    # Random characters made up for the test, without punctuation.
    rng = np.random.default_rng(7)
    text = "".join(rng.choice(list(letters), 600))
    edited = text[:300] + "X" + text[301:]
    pair = spark.createDataFrame([(text, edited, text[::-1])], "a string, b string, c string")
    mark = lambda c: fingerprints.fingerprint(F.col(c))
    same, other = pair.select(fingerprints.likeness(mark("a"), mark("b")), fingerprints.likeness(mark("a"), mark("c"))).first()
    assert 0.8 < same < 1 and other < 0.5


def test_quality_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    features = quality.document_statistics(docs).cache()
    train = labels.where("doc_id % 5 != 0").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(features, quality.fit(features, train)).join(labels.where("doc_id % 5 = 0"), "doc_id")
    assert scored.where("(score >= 0.3) = (quality = 1)").count() >= 0.97 * scored.count()
    odd = quality.document_statistics(C.documents(spark))
    empty = quality.fit(odd, spark.createDataFrame([], "doc_id long, label int"))
    assert quality.score(odd, empty).where("score between 0 and 1").count() == odd.count()


def test_toxicity_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    index = toxicity.fit(spark, docs, labels.where("doc_id % 3 != 1").select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity.score(docs, index).join(labels.where("doc_id % 3 = 1"), "doc_id")
    assert scored.where("(score >= 0.7) = (toxic = 1)").count() >= 0.95 * scored.count()
    odd = C.documents(spark)
    assert toxicity.score(odd, toxicity.fit(spark, odd, spark.createDataFrame([], "doc_id long, label int"))).where("score between 0 and 1").count() == odd.count()


def test_nearest_profiles_are_exact():
    rng = np.random.default_rng(5)
    idf = {t: 1.0 + t % 7 for t in range(40)}
    examples = [(i, int(rng.integers(2)), {int(t): int(rng.integers(1, 4)) for t in rng.choice(40, rng.integers(1, 6), replace=False)}) for i in range(900)]
    cut = lambda times: (np.array(sorted(times)), np.array([times[t] for t in sorted(times)]))
    index = toxicity.BlockMaxIndex(np.arange(40), np.array([idf[t] for t in range(40)]), 1.0, [(i, v, *cut(times)) for i, v, times in examples])
    vector = lambda times: np.array([(1 + math.log(times[t])) * idf[t] if t in times else 0.0 for t in range(40)])
    unit = lambda v: v / np.linalg.norm(v)
    profiles = [unit(vector(dict(p))) for p in {tuple(sorted(e[2].items())) for e in examples}]
    for _, _, times in examples[:60]:
        best = sorted((round(float(unit(vector(times)) @ p), 6) for p in profiles), reverse=True)[:toxicity.NEIGHBOURS]
        assert [round(c, 6) for c, _ in index.nearest(np.zeros(len(times), int), *cut(times), 1)[0]] == [b for b in best if b > 0]


def test_toxicity_of_rare_words_and_of_long_clean_texts(spark):
    # Texts made up for the test: each toxic example has a slur of its own, which two texts share.
    rng = np.random.default_rng(3)
    clean = lambda n: " ".join(f"w{int(x)}" for x in rng.zipf(1.3, n) % 5000)
    rows = [(i, clean(40) + (f" slur{i // 2} vile{i // 2}" if i < 300 else "")) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (5000, clean(2000) + " vile9"), (5001, clean(30) + " slur9 vile9")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i, _ in rows if i % 2 == 0], "doc_id long, label int")
    index = toxicity.fit(spark, docs, labels)
    scores = {r.doc_id: r for r in toxicity.score(docs, index).collect()}
    assert np.mean([scores[i].evidence[0] == i - 1 for i in range(1, 300, 2)]) > 0.9
    assert scores[5000].score < scores[5001].score


def test_an_opened_toxicity_index_keeps_no_bytes_and_needs_little_memory():
    rng = np.random.default_rng(3)
    terms = np.arange(4_000)
    examples = [(i, i % 2, np.sort(rng.choice(terms, 1_000, replace=False)), np.ones(1_000, np.int32)) for i in range(2_000)]
    stored = toxicity.StoredIndex(pickle.dumps(toxicity.BlockMaxIndex(terms, rng.random(4_000) + 1, 1.0, examples)))
    index = pickle.loads(pickle.dumps(stored)).opened
    tracemalloc.start()
    weight = index.weight
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(weight) == 2_000_000 and peak < 2 * weight.nbytes
    assert np.allclose(np.bincount(index.profile, weight ** 2)[:2_000], 1)
    assert stored.opened.doc_ids == index.doc_ids and stored.content is None
    assert pickle.loads(pickle.dumps(stored)).opened.doc_ids == index.doc_ids
