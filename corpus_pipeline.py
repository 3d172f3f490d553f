"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; it reads its
labels and benchmark from ``folder``. All but the last return the columns of
``docs``. Between stages the rows are written and read again, so a lost executor
costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.llm import decontamination, near_dedup, packing, quality, toxicity
from legtrace.llm.jobs import END_ID, table, tokenizer
from legtrace.plans.storage import StageStore

MOST_TOXIC = 0.7
"""Documents with at least this toxicity score go."""

LEAST_QUALITY = 0.3
"""Documents below this quality score go."""


WINDOW = 10
"""Words of a benchmark passage that no document may hold."""

def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` as stored rows, each with a key of its own, since doc_id may be missing or repeated; and the key's name."""
    key = "row_key"
    while key in docs.columns:
        key = f"_{key}"
    return StageStore(spark).write(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def _by_row(rows: DataFrame, key: str) -> DataFrame:
    """The texts with the row's key as doc_id, so that an operator's result tells rows apart."""
    return rows.select(F.col(key).alias("doc_id"), "text")


def _without(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """The rows whose key isn't a doc_id of ``rejected``, without their keys."""
    return rows.join(rejected.select(F.col("doc_id").alias(key)), key, "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that labelled toxic examples resemble.

    Rows without a text are judged by such examples; repeated rows alike; other columns stay as they are.
    """
    rows, key = _keyed(spark, docs)
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(_by_row(rows, key), toxicity.fit(spark, rows, labels)).select("doc_id", "score")
    return _without(rows, key, StageStore(spark).write(scores, "toxicity").where(F.col("score") >= MOST_TOXIC))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those of poor quality.

    Rows without a text are judged as empty ones; repeated rows alike; other columns stay as they are.
    """
    rows, key = _keyed(spark, docs)
    features = StageStore(spark).write(quality.document_statistics(_by_row(rows, key)), "statistics")
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = rows.select("doc_id", key).join(labels, "doc_id").select(F.col(key).alias("doc_id"), "label")
    return _without(rows, key, quality.score(features, quality.fit(features, labels)).where(F.col("score") < LEAST_QUALITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is alike in at least 80 per cent of its five-word shingles, and one of equal rows.

    The row with the smallest doc_id stays; one without an id stays only if its group has no other.
    """
    rows, key = _keyed(spark, docs)
    groups = near_dedup.near_duplicates(spark, _by_row(rows, key)).select(F.col("doc_id").alias(key), "n_shingles", "component_id")
    blank = F.when(F.col("n_shingles") == 0, F.struct("id", "same_text"))
    ids = rows.select(key, F.col("doc_id").alias("id"), F.xxhash64("text").alias("same_text"))
    members = groups.join(ids, key).select(key, "id", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component"), blank.alias("blank"))
    members = StageStore(spark).write(members, "groups")
    stays = members.groupBy("component", "blank").agg(F.min(F.struct(F.col("id").isNull(), "id", key)).alias("first")).select(f"first.{key}")
    return rows.join(stays, key, "left_semi").drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that hold ten words in a row of a benchmark item, or consist mostly of shorter items.

    Null and empty texts hold nothing and stay; repeated rows are judged alike; other columns stay as they are.
    """
    rows, key = _keyed(spark, docs)
    benchmark = table(spark, folder, "benchmark")
    long = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= WINDOW
    found = decontamination.find_contamination(spark, _by_row(rows, key), benchmark.where(long)).where(F.size("hits") > 0).select("doc_id")
    short = benchmark.where(~long)
    if not short.isEmpty():
        mostly = decontamination.find_contamination(spark, _by_row(rows, key), short).where(2 * F.size("hits") > F.col("n_words"))
        found = found.unionByName(mostly.select("doc_id"))
    return _without(rows, key, found)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of training sequences. Null texts are empty; repeated rows are packed one by one; other columns go."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs, store = table(spark, sf_dir, "documents"), StageStore(spark)
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
