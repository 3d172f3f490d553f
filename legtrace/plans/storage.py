"""Where stored stages live.

Row ids must never be recomputed: a re-evaluated ``row_number`` may order ties
differently. Stages that carry ids are therefore written once as Parquet and
read back, which also cuts the lineage. They are written under the shared
folder the cluster names in ``spark.checkpoint.dir``, so a lost executor never
loses them. Each run writes into a folder of its own and never deletes
anything it did not create in the same run.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder and runs on a cluster."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored stages.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh temporary folder, since a local
    session is one machine; a cluster session without one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="legtrace-")
        spark.sparkContext.setCheckpointDir(root)
    return root


class StageStore:
    """Writes stages as Parquet datasets under one run folder and reads them back."""

    def __init__(self, spark: SparkSession, folder: str | None = None, compression: str | None = None):
        self.spark = spark
        self.options = {"compression": compression} if compression else {}
        self.folder = folder or posixpath.join(checkpoint_root(spark), "legtrace-stages", uuid.uuid4().hex)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a DataFrame reading the written copy.

        The write's Spark jobs carry the stage name as their description, so
        event logs and monitoring show which stage a job belongs to.
        """
        sc = self.spark.sparkContext
        previous = sc.getLocalProperty("spark.job.description")
        sc.setJobDescription(f"legtrace stage {name}")
        try:
            df.write.mode("error").options(**self.options).parquet(self.path(name))
        finally:
            sc.setJobDescription(previous)
        return self.spark.read.schema(df.schema).parquet(self.path(name))  # a given schema saves a job that looks for it
