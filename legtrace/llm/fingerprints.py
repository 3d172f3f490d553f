"""Merkle fingerprints of texts: sections of paragraphs of phrases.

A fingerprint is a text: the root, a colon, then the leaves. Sections are parted
by ``/``, their paragraphs by ``;`` and the phrases of a paragraph by ``,``. A
paragraph is hashed whole, a section is the hash of its paragraphs' hashes, and
the root that of its sections', so two texts are equal if their roots are.
Phrases end where a hash of the last two bytes says so, in every script and
style of text, so an edit changes only the leaves that it touches. Everything is
a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BYTES = ["".join(rf"\x{c:02x}" for c in range(k, 256, 4)) for k in (0, 3)]

PHRASE_END = rf"(?<=[{_BYTES[0]}][{_BYTES[1]}])(?![\n]|\z)"
"""Places after two bytes that are 0 and 3 modulo 4: one in 16 of evenly spread bytes. The bytes of every script have such pairs."""

_MARK = "\u0100"
"""Set at the end of phrases; no byte reads as this character."""

_ROOT = 64


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    digest = F.transform(sections, lambda s: F.md5(F.array_join(F.transform(F.split(s, "\n"), lambda p: F.md5(p.cast("binary"))), "").cast("binary")))
    by_byte = F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1")
    marked = F.split(F.regexp_replace(by_byte, PHRASE_END, _MARK), "\n\n")
    phrase = lambda p: F.transform(F.split(p, _MARK), lambda x: F.substring(F.hex(F.xxhash64(x)), -6, 6))
    leaves = F.transform(marked, lambda s: F.array_join(F.transform(F.split(s, "\n"), lambda p: F.array_join(phrase(p), ",")), ";"))
    return F.concat(F.sha2(F.array_join(digest, "").cast("binary"), 256), F.lit(":"), F.array_join(leaves, "/"))


def likeness(a: Column, b: Column) -> Column:
    """Share of phrases that two fingerprints have in common, 0 to 1; 1 if the roots are equal."""
    one, two = (F.array_distinct(F.split(F.substring(x, _ROOT + 2, 1 << 30), "[,;/]")) for x in (a, b))
    share = 2.0 * F.size(F.array_intersect(one, two)) / (F.size(one) + F.size(two))
    return F.when(F.substring(a, 1, _ROOT) == F.substring(b, 1, _ROOT), F.lit(1.0)).otherwise(share)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Places (section, paragraph, from 0) of the paragraphs of ``a`` whose leaves ``b`` doesn't have in the same section."""
    sections = lambda x: F.split(F.substring(x, _ROOT + 2, 1 << 30), "/")
    other = F.transform(sections(b), lambda s: F.split(s, ";"))
    places = F.transform(sections(a), lambda s, i: F.filter(
        F.transform(F.split(s, ";"), lambda p, j: F.when(~F.coalesce(F.array_contains(F.get(other, i), p), F.lit(False)), F.struct(i.alias("section"), j.alias("paragraph")))),
        lambda x: x.isNotNull(),
    ))
    return F.flatten(places)


def with_next(rows: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """``next_<column>`` of the row that follows in ascending doc_id (nulls first, ties by text); after the last comes the first.

    Rows are spread over ``parts`` equal ranges of doc_id. Each range also gets a
    copy of the row that follows its last one, so only one shuffle moves texts.
    """
    ends = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    low, high = ends[0] or 0, ends[1] or 0
    width = max(1, -(-(high - low + 1) // parts))
    rows = rows.withColumn("range", F.coalesce(F.floor((F.col("doc_id") - low) / width), F.lit(-1)))
    order = Window.orderBy("range")
    firsts = rows.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.select("range", F.coalesce(F.lead("range").over(order), F.min("range").over(order)).alias("next_range"), "doc_id")
    starts = firsts.select(F.col("doc_id").alias("first_id"))
    edge = rows.join(F.broadcast(starts), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").groupBy("range").agg(F.min(F.struct("text", *[c for c in columns if c != "text"])).alias("row"))
    edge = edge.withColumnRenamed("range", "next_range").join(firsts.select("range", "next_range"), "next_range").select("range", F.lit(None).cast("long").alias("doc_id"), "row.*", F.lit(True).alias("copy"))
    every = rows.select("range", "doc_id", "text", *[c for c in columns if c != "text"], F.lit(False).alias("copy")).unionByName(edge.select("range", "doc_id", "text", *[c for c in columns if c != "text"], "copy"))
    follow = Window.partitionBy("range").orderBy("copy", "doc_id", "text")
    return every.select("*", *[F.lead(c).over(follow).alias(f"next_{c}") for c in columns]).where(~F.col("copy")).drop("copy", "range")


def edited_neighbours(documents: DataFrame, parts: int) -> DataFrame:
    """Each document's fingerprint beside that of an edit of it and of the next document.

    The edit replaces the text's second half by as many characters from the
    start of the next document's text. Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (see ``likeness``).

    Null texts are empty. Repeated rows give a row each; a single row follows
    itself. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"], parts)
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.select("*", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_fingerprint"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
