"""Merkle manifest of a dataset: a content-addressed tree of record digests, and proofs read from it.

Each record's digest is a leaf. The leaves of one source, in ascending order of
their id, form a tree of up to 16 children a node; the sources' roots, in the
order of their names, form another whose root stands for the whole dataset.

The tree is kept as records of a digest and the digests of its children. To prove
a leaf, its rank is written in base 16: each digit picks a child on the way down
from the root, and the children not picked are kept. Read from the leaf back to
the root, they are the proof. Requests that share digits go down as one row, so
no node, the root included, is joined with more than its 16 children.

Everything is a DataFrame operation. A source may hold most of the rows: leaves
are ranked by a range partition, and grouped by 16 neighbours, never by source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.operators.numbering import number_rows
from legtrace.plans.storage import StageStore

FANOUT = 16


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts' UTF-8 bytes, one after the other."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its UTF-8 byte count, a colon and its value, or ``-`` if null."""
    text = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


@dataclass
class Manifest:
    """A stored tree.

    ``records``: digest and its children. ``leaves``: the rows it was built from, with
    tree (number of the source, from 0) and rank (place in the source, from 0).
    ``trees``: tree, subroot and height (levels of nodes above its leaves). ``root``
    and ``height`` are those of the tree over the subroots; ``root`` is None without rows.
    """

    records: DataFrame
    leaves: DataFrame
    trees: DataFrame
    root: str | None
    height: int


def _grow(store: StageStore, leaves: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Records of each level above ``leaves`` (tree, rank, digest), and each tree's root and height."""
    sizes = store.write(leaves.groupBy("tree").agg(F.count("*").alias("nodes")), f"{name}-sizes")
    most = sizes.agg(F.max("nodes")).first()[0] or 0
    nodes = leaves.select("tree", "rank", "digest")
    roots = nodes.join(sizes.where("nodes = 1"), "tree", "left_semi").select("tree", "digest", F.lit(0).alias("height"))
    levels, height = [], 0
    while most > FANOUT ** height:
        height += 1
        runs = nodes.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("run")).agg(F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children"))
        growing = sizes.where(F.col("nodes") > FANOUT ** (height - 1)).select("tree", (F.col("nodes") <= FANOUT ** height).alias("top"))
        level = runs.join(growing, "tree").select("tree", F.col("run").alias("rank"), digest(F.array_join("children", "")).alias("digest"), "children", "top")
        level = store.write(level, f"{name}-level-{height}")
        levels.append(level.select("digest", "children"))
        roots = roots.unionByName(level.where("top").select("tree", "digest", F.lit(height).alias("height")))
        nodes = level.select("tree", "rank", "digest")
    return levels, roots


def build_manifest(spark: SparkSession, rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> Manifest:
    """The manifest of ``rows``, which hold their record's digest in ``leaf``; their other columns are kept beside the leaves.

    Sources and ids are in ascending order with nulls first, sources by UTF-8 bytes and
    rows of equal ids by their digest. Repeated rows are leaves of their own.
    """
    store = StageStore(spark)
    numbered = number_rows(rows, [(F.col(source), True, False), (F.col(order), True, False), (F.col(leaf), True, False)], "_n", store.write, "leaves")
    firsts = store.write(numbered.groupBy(F.col(source).alias("_source")).agg(F.min("_n").alias("_first")), "sources")
    trees = number_rows(firsts, [(F.col("_first"), True, False)], "_tree", store.write, "source-ranks")
    leaves = numbered.join(trees, F.col(source).eqNullSafe(F.col("_source"))).withColumns({"tree": F.col("_tree") - 1, "rank": F.col("_n") - F.col("_first")})
    leaves = store.write(leaves.drop("_n", "_source", "_first", "_tree"), "ranked")
    levels, roots = _grow(store, leaves.select("tree", "rank", F.col(leaf).alias("digest")), "source")
    roots = store.write(roots.withColumnRenamed("digest", "subroot"), "subroots")
    top, root = _grow(store, roots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), F.col("subroot").alias("digest")), "top")
    found = root.first()
    records = spark.createDataFrame([], "digest string, children array<string>")
    for level in [*levels, *top]:
        records = records.unionByName(level)
    records = store.write(records.groupBy("digest").agg(F.first("children").alias("children")), "records")
    return Manifest(records, leaves, roots, found and found["digest"], found["height"] if found else 0)


def _step(nodes: DataFrame, records: DataFrame, wanted: DataFrame) -> DataFrame:
    """One level down: ``nodes`` (tree, rank, digest, path) to those of their children that ``wanted`` (tree, rank) names."""
    opened = nodes.join(records, "digest").select("tree", F.col("rank").alias("parent"), "children", "path")
    picks = wanted.withColumn("parent", F.floor(F.col("rank") / FANOUT))
    digit = F.pmod("rank", F.lit(FANOUT)).cast("int")
    return picks.join(opened, ["tree", "parent"]).select("tree", "rank", F.get("children", digit).alias("digest"), _passed(F.col("path"), F.col("children"), digit).alias("path"))


def _passed(path: Column, children: Column, digit: Column) -> Column:
    """``path`` with the children before and after the one at ``digit``, each side as one text."""
    before, after = F.slice(children, F.lit(1), digit), F.slice(children, digit + 2, F.lit(FANOUT))
    return F.concat(path, F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))))


def prove(spark: SparkSession, manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, rank and any others) with subroot and ``path``: what stands before and after each node from the leaf up to the root.

    A request without a leaf of that tree and rank gives no row.
    """
    store = StageStore(spark)
    runs = requests.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("run")).agg(F.collect_list(F.struct(*[c for c in requests.columns if c != "tree"])).alias("asked"))
    runs = store.write(runs, "asked")
    none = F.array().cast("array<struct<before:string,after:string>>")
    # From the root to the sources' roots.
    asked = [store.write(runs.select(F.col("tree").alias("rank")).distinct().withColumn("tree", F.lit(0)), "asked-trees")]
    for _ in range(1, manifest.height):
        asked.append(asked[-1].select("tree", F.floor(F.col("rank") / FANOUT).alias("rank")).distinct())
    nodes = spark.createDataFrame([(0, 0, manifest.root)], "tree int, rank long, digest string").withColumn("path", none)
    for wanted in reversed(asked[:manifest.height]):
        nodes = _step(nodes, manifest.records, wanted)
    starts = store.write(nodes.select(F.col("rank").alias("tree"), "path").join(manifest.trees, "tree"), "starts")
    # From there to the nodes right above the leaves; a source of one leaf has none.
    highest = starts.agg(F.max("height")).first()[0] or 0
    asked = [runs.select("tree", F.col("run").alias("rank"))]
    for _ in range(2, highest):
        asked.append(asked[-1].select("tree", F.floor(F.col("rank") / FANOUT).alias("rank")).distinct())
    begin = lambda h: starts.where(F.col("height") == h).select("tree", F.lit(0).cast("long").alias("rank"), F.col("subroot").alias("digest"), "path")
    nodes = begin(highest)
    for height in range(highest - 1, 0, -1):
        nodes = store.write(_step(nodes, manifest.records, asked[height - 1]).unionByName(begin(height)), f"height-{height}")
    opened = nodes.join(manifest.records, "digest").select("tree", F.col("rank").alias("run"), "children", "path")
    opened = opened.unionByName(begin(0).select("tree", F.col("rank").alias("run"), F.lit(None).cast("array<string>").alias("children"), "path"))
    found = runs.join(opened, ["tree", "run"]).join(manifest.trees.select("tree", "subroot"), "tree")
    each = found.select("tree", "subroot", "children", "path", F.explode("asked").alias("_asked")).select("tree", "subroot", "children", "path", "_asked.*")
    digit = F.pmod("rank", F.lit(FANOUT)).cast("int")
    each = each.where((digit < F.size("children")) | (F.col("children").isNull() & (F.col("rank") == 0)))
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(_passed(F.col("path"), F.col("children"), digit))
    return each.withColumn("path", F.reverse(path)).drop("children")


def proof_digest(path: Column) -> Column:
    """Digest of the siblings of a path, from the leaf up to the root."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))
