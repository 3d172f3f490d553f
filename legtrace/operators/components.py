"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legtrace.plans.storage import StageStore


def connected_components(links: DataFrame, store: StageStore, name: str) -> DataFrame:
    """node and ``label`` (the smallest node reachable) of every node in ``links`` (a, b).

    Each step joins every node to one neighbour, or to itself, and goes on with the
    links between the joined nodes. The choice follows an order that is drawn anew for
    each step, so a fixed share of the nodes goes away whatever the graph looks like:
    long chains take few steps, and all steps together move little more than the first.
    """
    ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    live = store.write(ends.distinct(), f"{name}-links")
    nodes = live.select(F.col("a").alias("node")).distinct()
    live, steps = live.where("a != b"), []
    while not live.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("rank"), F.col(c).alias("node"))
        chosen = live.groupBy("a").agg(F.min(drawn("b")).alias("near")).select(F.col("a").alias("node"), F.least("near", drawn("a"))["node"].alias("into"))
        chosen = store.write(chosen, f"{name}-joined-{len(steps)}")
        a, b = (chosen.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into")) for c in ("a", "b"))
        joined = live.join(a, "a").select("a_into", "b").distinct().join(b, "b")
        live = store.write(joined.select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).where("a != b").distinct(), f"{name}-links-{len(steps)}")
        steps.append(chosen)
    found = nodes.withColumn("end", F.col("node"))
    if steps:
        last = steps.pop().withColumnRenamed("into", "end")
        for chosen in reversed(steps):
            last = chosen.join(last.withColumnRenamed("node", "into"), "into", "left").select("node", F.coalesce("end", "into").alias("end"))
        found = nodes.join(last, "node", "left").withColumn("end", F.coalesce("end", "node"))
    found = store.write(found, f"{name}-ends")
    return store.write(found.join(found.groupBy("end").agg(F.min("node").alias("label")), "end").select("node", "label"), name)
