"""Licences of files: declared by their own text, or inherited from the nearest directory that has one.

Each line of a file, and the whole text of a licence file, is compared with short
licence notices by the cosine of TF-IDF vectors. A directory has the licence of
its licence files; without one, that which all its declaring files agree on. A
file that declares nothing takes the licence of its nearest ancestor directory.
Everything is joins and aggregations of DataFrames.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOTICES = [  # (SPDX licence id, words by which files state it)
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("LicenseRef-Proprietary", "All rights reserved. Proprietary and confidential"),
]

LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice|unlicense)[^/]*$"

LEAST_COSINE = 0.7
"""Cosine from which a passage states a licence."""

_TERM = "[a-z0-9]+"

STOP = "a all and any by code for form free from into is of person software source style subject terms the this to under use".split()
"""Terms that other texts are full of; they count neither in notices nor in passages."""

VERSIONS = {"0", "1", "2", "3", "4", "v", "version"}
"""Terms that tell licences apart but mark a passage only where a notice has nothing better."""


def notice_weights() -> tuple[dict[str, float], list[tuple[int, str, float]], list[str]]:
    """(idf by term, (notice, term, unit-length weight), marks).

    Marks are terms such that a passage without any of them is below
    ``LEAST_COSINE`` for every notice, since the notice's other terms weigh too little.
    """
    terms = [Counter(t for t in re.findall(_TERM, text.lower()) if t not in STOP) for _, text in NOTICES]
    frequency = Counter(t for c in terms for t in c)
    idf = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in frequency.items()}
    weights, marks = [], set()
    for k, c in enumerate(terms):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in c.items()))
        own = sorted(((n * idf[t] / norm, t) for t, n in c.items()), key=lambda x: (x[1] in VERSIONS, -x[0], x[1]))
        weights += [(k, t, w) for w, t in own]
        rest = 1.0
        for w, t in own:
            if rest < LEAST_COSINE ** 2 - 1e-9:
                break
            marks.add(t)
            rest -= w * w
    return idf, weights, sorted(marks)


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def declared_licenses(spark: SparkSession, files: DataFrame) -> DataFrame:
    """path, licence and cosine of each path with a passage that states a licence; the best passage counts."""
    idf, weights, marks = notice_weights()
    marked = rf"(?i)\b({'|'.join(marks)})\b"
    texts = files.where(F.col("text").rlike(marked))
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    passages = texts.select("path", F.explode(F.array_distinct(F.concat(F.split("text", r"[\r\n]+"), whole))).alias("passage")).where(F.col("passage").rlike(marked))
    counted = passages.select("path", F.xxhash64("passage").alias("passage"), F.explode(_terms(F.col("passage"))).alias("term")).where(~F.col("term").isin(STOP)).groupBy("path", "passage", "term").count()
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    notices = F.broadcast(spark.createDataFrame([(NOTICES[k][0], k, t, w) for k, t, w in weights], "licence string, notice int, term string, share double"))
    weighed = counted.join(known, "term", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(math.log(1 + len(NOTICES)) + 1)))
    norms = weighed.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = weighed.join(notices, "term").groupBy("path", "passage", "licence", "notice").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    cosine = F.round(F.col("dot") / F.col("norm"), 6)
    found = dots.join(norms, ["path", "passage"]).withColumn("cosine", cosine).where(F.col("cosine") >= LEAST_COSINE)
    return found.groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("path", "best.licence", "best.cosine")


def _ancestors(path: Column) -> Column:
    """Directories of a path, nearest first."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def scan_licenses(spark: SparkSession, files: DataFrame) -> DataFrame:
    """path, licence, cosine, declared (false: inherited) and directory (from which it was inherited), a row per distinct path.

    ``files`` has path (parts parted by ``/``) and text. Files of one path count as
    one file. A null path has no row; null and empty texts declare nothing. Without
    any licence in the file or above it, licence is null. The directory of a path
    without ``/`` is the empty path. Other columns are ignored.
    """
    files = files.select("path", F.col("text").cast("string").alias("text")).where(F.col("path").isNotNull())
    declared = declared_licenses(spark, files)
    placed = declared.select("licence", F.element_at(_ancestors(F.col("path")), 1).alias("directory"), F.col("path").rlike(LICENCE_FILE).alias("by_file"))
    by_file = lambda f: F.when(F.col("by_file"), F.col("licence")) if f else F.col("licence")
    directories = placed.groupBy("directory").agg(*[g(by_file(f)).alias(n) for f, g, n in ((True, F.min, "a"), (True, F.max, "b"), (False, F.min, "c"), (False, F.max, "d"))])
    agreed = F.when(F.col("a").isNotNull(), F.when(F.col("a") == F.col("b"), F.col("a"))).when(F.col("c") == F.col("d"), F.col("c"))
    directories = directories.select("directory", agreed.alias("inherited")).where("inherited is not null")
    paths = files.select("path").distinct().join(declared, "path", "left")
    open_paths = paths.where("licence is null").select("path", F.posexplode(_ancestors(F.col("path"))).alias("steps", "directory"))
    nearest = open_paths.join(directories, "directory").groupBy("path").agg(F.min(F.struct("steps", "directory", "inherited")).alias("from"))
    return paths.join(nearest, "path", "left").select(
        "path", F.coalesce("licence", "from.inherited").alias("licence"), "cosine", F.when(F.col("licence").isNotNull(), True).when(F.col("from").isNotNull(), False).alias("declared"), "from.directory",
    )
