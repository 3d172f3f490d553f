"""Dense global numbering against a brute-force sort, with ties and NULL keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from legtrace.operators import numbering
from legtrace.operators.numbering import apply_offsets, assign_ranges, ranges_for
from legtrace.plans.storage import StageStore


def test_numbering_matches_a_full_sort(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        a = rng.choice([None, 1, 2, 3, 4, 5])
        b = rng.choice(["x", "y", "z", "yy", "Y"])
        rows.append((a, b, i))
    df = spark.createDataFrame(rows, "a int, b string, payload int").repartition(7)
    store = StageStore(spark)
    order = [(F.col("a"), True, True), (F.col("b"), True, True)]
    numbered = apply_offsets(store.write(assign_ranges(df, order, partitions=5), "n"), "rid").collect()
    ids = sorted(r.rid for r in numbered)
    assert ids == list(range(1, len(rows) + 1))

    def key(r):
        return (r.a is None, r.a if r.a is not None else 0, r.b.encode("utf-8"))

    by_id = sorted(numbered, key=lambda r: r.rid)
    keys = [key(r) for r in by_id]
    assert keys == sorted(keys), "ids follow the sort order, NULLs last, strings in binary order"
    # rows with equal keys take consecutive ids
    first_seen = {}
    for r in by_id:
        first_seen.setdefault(key(r), []).append(r.rid)
    for ids_ in first_seen.values():
        assert ids_ == list(range(ids_[0], ids_[0] + len(ids_)))


def test_ids_are_stable_when_read_again(spark):
    df = spark.range(0, 500).select((F.col("id") % 17).alias("k"), F.col("id").alias("v"))
    store = StageStore(spark)
    stored = store.write(assign_ranges(df, [(F.col("k"), False, True)], partitions=4), "s")
    a = {r.v: r.rid for r in apply_offsets(stored, "rid").collect()}
    b = {r.v: r.rid for r in apply_offsets(stored, "rid").collect()}
    assert a == b


def test_ranges_follow_the_size_of_the_input():
    assert ranges_for(10, cores=8) == 8
    assert ranges_for(100 * 10**12, cores=4000) == 93133


def test_ranges_allow_for_rows_that_grow_when_they_are_read(spark, monkeypatch):
    rows = StageStore(spark).write(spark.range(0, 200_000, 1, 1).selectExpr("sha1(string(id)) AS h"), "hashes")
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    monkeypatch.setattr(numbering, "ranges_for", lambda size, cores: size)
    assert numbering.range_count(rows) >= 4 * size
