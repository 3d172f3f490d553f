"""One query per operator over a folder of training tables: each takes (spark, folder) and returns a DataFrame.

A folder holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text) and ``pages.parquet``
(page_id, url, html). Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.llm import dataset_manifest, decontamination, fingerprints, language_model, lexical_search, licenses, near_dedup, packing, personal_data, quality, token_files, toxicity
from legtrace.plans.storage import StageStore

END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in a token file of all documents, from the file's decoded blocks."""
    path = StageStore(spark).path("token-file")
    token_files.write_token_file(table(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_documents(spark.read.parquet(path))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and in those of which items."""
    found = decontamination.find_contamination(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), END_ID)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of documents whose word pairs are at least 80 per cent alike, through any chain of links."""
    return near_dedup.near_duplicates(spark, table(spark, folder, "documents"), width=2)


def _held_out(parts: int, part: int):
    """Whether a document belongs to the part that nothing is learnt from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts)) == part


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the probability of good quality, learnt from four fifths of the labelled documents."""
    features = StageStore(spark).write(quality.document_statistics(table(spark, folder, "documents")), "statistics")
    labels = table(spark, folder, "labels").where(~_held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(features, quality.fit(features, labels))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the share of toxic votes of its nearest examples, learnt from two thirds of the labelled documents."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~_held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(documents, toxicity.fit(spark, documents, labels))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability by a word-pair model and by single words, learnt from six sevenths of the documents."""
    scored = language_model.score_corpus(spark, table(spark, folder, "documents"), ~_held_out(7, 2))
    return scored.select("doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and how alike those of an edit of it and of the next document are."""
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.edited_neighbours(table(spark, folder, "documents"), parts)


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawled page, the licence that it states or that its site's directories agree on.

    A page's path is its URL without scheme, query and fragment; its lines are the texts between tags.
    """
    pages = table(spark, folder, "pages")
    path = F.regexp_replace(F.regexp_replace(F.trim("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://(www\.)?", ""), r"[?#].*$|/+$", "")
    files = pages.select("page_id", path.alias("path"), F.regexp_replace("html", "<[^>]*>", "\n").alias("text"))
    found = licenses.scan_licenses(spark, files.select("path", "text"))
    return files.select("page_id", "path").join(found, "path", "left").select("page_id", "path", "licence", "cosine", "declared", "directory")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its proof in the dataset's Merkle manifest, checked against the text as it is now.

    To show that the check works, a fifth of the documents is checked with a text
    whose letters A-Z were lowered after the manifest was built.
    """
    documents = table(spark, folder, "documents")
    fields = lambda text: dataset_manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = documents.select("doc_id", "source", fields(F.col("text")).alias("leaf"), F.when(_held_out(5, 0), fields(lowered)).alias("changed"))
    manifest = dataset_manifest.build_manifest(spark, rows)
    found = dataset_manifest.prove(spark, manifest, manifest.leaves.select("tree", "rank", "doc_id", "leaf", "changed"))
    folded = dataset_manifest.folded_root(F.coalesce("changed", "leaf"), F.col("path"))
    found = found.select("doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), dataset_manifest.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"), 20)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its personal data: counts and digest of what is in its usual form, and all places found."""
    found = personal_data.find_personal_data(spark, table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(F.col("usual")).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
