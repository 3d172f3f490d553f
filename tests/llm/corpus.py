"""Small made-up texts for the tests of the training-data operators."""

from __future__ import annotations

import random
import re

ODD = [None, "", " \n\t ", "One", "one", "Zwei Wörter", "x" * 3000, "a  b\n\n\nc!! don't", "naïve café – “ok” 日本 é", "<|endoftext|> end"]


def texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """Odd texts, random ones, and exact and near copies of some."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeiorst") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    out = list(ODD)
    for _ in range(n):
        out.append(" ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(rng.randint(3, 90))))
    long = " ".join(rng.choice(words) for _ in range(400))
    copies = [re.sub(r"\S+$", w, long) for w in ("end1", "end2", "end3")]
    return out + out[-5:] + [long, long + " more", *copies, " ".join(rng.choice(words) for _ in range(20_000))]


def documents(spark, rows=None):
    """Documents with a null and a repeated doc_id, a repeated row and columns that operators also use as names."""
    rows = list(enumerate(texts())) if rows is None else rows
    rows = [*rows, (None, "a text without an id"), rows[3], (rows[4][0], "another text of the same id")] if len(rows) > 4 else rows
    return spark.createDataFrame([(i, t, "s", 1.0, "x") for i, t in rows], "doc_id long, text string, source string, score double, label string").repartition(3)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))
