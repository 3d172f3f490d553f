"""The corpus pipeline on a folder of small made-up tables with planted cases."""

from __future__ import annotations

import os

import corpus as C

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    good = [" ".join(f"word{(i * 37 + k * (i + 3)) % 997}" for k in range(60)) + "." for i in range(80)]
    toxic = [t + " vile wretch scoundrel" for t in good[:20]]
    poor = [" ".join("&&& %%% $$$ !!" for _ in range(12 + i)) for i in range(20)]
    benchmark = "the quick test asks which of these ten or more words leak"
    rows = good[20:] + toxic + poor + [good[30] + " x", good[31], benchmark + " here", None, ""]
    labels = [(i, int(not 80 <= i < 100), int(60 <= i < 80)) for i in range(100)]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([("b1", benchmark)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        gone.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()})
        docs = kept
    assert gone[0] == set(range(60, 80)), "toxic"
    assert set(range(80, 100)) <= gone[1] and not gone[1] & set(range(60)), "poor"
    assert gone[2] == {100, 101}, "near copies of earlier documents"
    assert gone[3] <= {102} and 102 in gone[1] | gone[3], "benchmark"
    packed = corpus_pipeline.pack(spark, docs, scratch)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_repeated_rows_leave_one(spark, scratch):
    docs = C.documents(spark)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.where("text is not null").collect() if r.text.strip()]
    assert len(texts) == len(set(texts))


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_by_themselves(spark, scratch):
    # Texts made up for the test.
    good = [" ".join(f"word{(i * 37 + k * (i + 3)) % 997}" for k in range(60)) + "." for i in range(80)]
    toxic = [t + " vile wretch scoundrel" for t in good[:20]]
    poor = [" ".join("&&& %%% $$$ !!" for _ in range(12 + i)) for i in range(20)]
    leak = "the quick test asks which of these ten or more words leak"
    labelled = [*enumerate(good[20:] + toxic + poor)]
    bad = {"toxicity": toxic[0], "quality": poor[0], "near duplicates": good[30] + " x", "benchmark decontamination": good[50] + " " + leak}
    clean = [" ".join(f"other{(i * 41 + k * (i + 5)) % 991}" for k in range(60)) + "." for i in range(6)]
    spark.createDataFrame([(i, int(i < 80), int(60 <= i < 80)) for i, _ in labelled], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([("b1", leak)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = labelled + [(i, t) for i in (None, 500) for t in [bad[name], *clean[:3]]] + [(None, clean[3]), (7, clean[4]), (7, clean[4] + " y")]
        left = {(r.doc_id, r.text) for r in stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()}
        assert not {(None, bad[name]), (500, bad[name])} & left, name
        assert {(500, t) for t in clean[:3]} | {(None, clean[3])} <= left, name
        assert {(7, clean[4]), (7, clean[4] + " y")} & left, name
        if name != "near duplicates":
            assert {(None, t) for t in clean[:3]} <= left, name


def test_short_benchmark_items_only_remove_documents_made_of_them(spark, scratch):
    spark.createDataFrame([("a", "yes"), ("b", "one two three four five six seven eight nine ten eleven")], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    texts = ["well yes that is a clean text", "Yes", "two three four five six seven eight nine ten ELEVEN and much more text follows here", None, ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row_key long")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns and {(r.doc_id, r.row_key) for r in kept.collect()} == {(0, 0), (3, 3), (4, 4)}
