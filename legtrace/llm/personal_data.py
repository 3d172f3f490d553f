"""Personal data in texts: strict patterns, and a segment model for what is written in other ways.

1. E-mail addresses, IP addresses, payment cards and phone numbers in their usual form
   are found by patterns. Parts of the remaining text that could hold more are stored.
2. A bounded number of the found entities is written in other ways, as people do to
   avoid being found (``name (at) host dot org``), and teaches the segment model.
3. The model looks through the stored parts. What it finds is added.

Places are in characters from 0, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.llm import segments
from legtrace.plans.storage import StageStore

KINDS = ("email", "ip", "card", "phone")

MOST_EXAMPLES = 60
"""Found entities of each kind that teach the model, chosen by a hash of their text."""

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

EVERYDAY = (
    "2024-03-15", "2024-03-15 10:45", "2024-03-15 10:45:12", "15.03.2024 10:45", "03/15/2024 - 04/02/2024", "2019-2023", "1 234 567.89", "12.500.000", "978-3-16-148410-0", "1.2.3.4567",
    "10 20 30 40 50 60", "2001 2002 2003 2004", "3.14159265", "20240315104500", "1234567890123", "12345678", "10 20 30 40", "0.5 1.25 2.75 3.5", "100-200-300", "see you at example.org", "at home dot dot dot",
)
"""Numbers and words of everyday texts that are nobody's data."""


def usual_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each entity in its usual form, by kind and then by place.

    The patterns are applied from left to right without overlap within a kind. What
    matches but fails its check (byte values, check digit, number of digits) is left out.
    """
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        last = host.end() if host else at + 1
        if host:
            found.append(("email", start, last))
        at = text.find("@", last)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() > 15 else ""
        if 16 <= len(digits) <= 19 and segments.luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append(("phone", *m.span()))
    return found


def without(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with its known entities blacked out, so that all places stay."""
    parts, last = [], 0
    for start, end in sorted(s[1:] for s in spans):
        if end > last:
            parts += [text[last:max(start, last)], "\0" * (end - max(start, last))]
            last = end
    return "".join([*parts, text[last:]])


def scan(documents: DataFrame) -> DataFrame:
    """doc_id, the entities in their usual form with their text, and the parts to look through, each with two characters more on both sides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first in range(0, len(b), 1000):
                out = []
                for text in b.column("text").slice(first, 1000):
                    text = text.as_py() or ""
                    known = usual_forms(text)
                    rest = without(text, known) if known else text
                    parts = [{"start": a, "text": rest[max(0, a - 2):z + 2], "before": min(a, 2), "length": z - a} for a, z in segments.stretches(rest)]
                    out.append(([{"kind": k, "start": a, "end": z, "text": text[a:z][:100]} for k, a, z in known], parts))
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").slice(first, 1000), pa.array([k for k, _ in out], KNOWN), pa.array([p for _, p in out], PARTS)], ["doc_id", "known", "parts"]
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, known array<struct<kind:string,start:long,end:long,text:string>>, parts array<struct<start:long,text:string,before:long,length:long>>")


KNOWN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))
PARTS = pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string()), ("before", pa.int64()), ("length", pa.int64())]))


def rewritten(kind: str, text: str) -> list[str]:
    """An entity as people might write it who don't use its usual form."""
    if kind == "email":
        name, host = text.split("@", 1)
        forms = [(" at ", " dot "), (" (at) ", " (dot) "), ("(at)", "."), ("[at]", "[dot]"), (" [at] ", " [dot] "), (" @ ", " . "), ("{at}", "{dot}"), ("(at)", "(dot)")]
        return [name + at + host.replace(".", dot) for at, dot in forms]
    if kind == "ip":
        return [text.replace(".", dot) for dot in ("[.]", " . ", "(dot)", "[dot]", " dot ")]
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return [between.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for between in (".", "/", "  ", " - ")]
    own = text[1:]
    return [own, own.partition(" ")[2] or own, "00" + own, "00 " + own, own.replace("-", "."), re.sub("[()]", "", own), f"(+{own.replace(' ', ') ', 1)}"]


def fit(scanned: DataFrame, most: int = MOST_EXAMPLES) -> segments.SegmentModel:
    """Learn from up to ``most`` found entities of each kind, rewritten, from as many parts without any, and from ``EVERYDAY``."""
    entities = scanned.select(F.explode("known").alias("e")).select("e.kind", "e.text").distinct()
    parts = scanned.select(F.explode("parts").alias("p")).select(F.lit(None).cast("string").alias("kind"), "p.text").where(F.length("text") < 100).where(~F.col("text").rlike("(?i)at|dot|@|[+(]")).distinct()
    sampled = []
    for rows in [*[entities.where(F.col("kind") == k) for k in KINDS], parts]:
        sampled += rows.orderBy(F.xxhash64("text"), "text").limit(most).collect()
    examples = [(f"so {t} is", []) for t in EVERYDAY for _ in range(4)]
    for kind, text in sampled:
        if kind is None:
            examples.append((text, []))
            continue
        for own in rewritten(kind, text):
            examples.append((f"so {own} is", [(kind, 3, 3 + len(own))]))
            if kind == "card":  # with another last digit it is no card number
                examples.append((f"so {own[:-1]}{(int(own[-1]) + 1) % 10} is", []))
    return segments.train(examples)


def find_personal_data(spark: SparkSession, documents: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """doc_id, ``usual`` and ``spans`` of each document: entities in their usual form, and these with those that the model adds.

    Both are lists of (kind, start, end), in the order of ``KINDS`` and then of places.
    Null texts are empty. Repeated rows give a row each; other columns are ignored.
    """
    scanned = StageStore(spark).write(scan(documents), "scanned")
    model = fit(scanned, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            usual, spans = [], []
            for known, parts in zip(b.column("known").to_pylist(), b.column("parts").to_pylist()):
                own = [(e["kind"], e["start"], e["end"]) for e in known]
                more = [(k, a + p["start"] - p["before"], z + p["start"] - p["before"]) for p in parts for k, a, z in model.find(p["text"], p["before"], p["before"] + p["length"])]
                usual.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(own + more, key=lambda s: (KINDS.index(s[0]), s[1]))])
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(usual, SPANS), pa.array(spans, SPANS)], ["doc_id", "usual", "spans"])

    return scanned.mapInArrow(run, "doc_id long, usual array<struct<kind:string,start:long,end:long>>, spans array<struct<kind:string,start:long,end:long>>")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
