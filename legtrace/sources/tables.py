"""Reading the raw tables of a case.

A case folder holds one Parquet dataset per raw table (``<name>.parquet``).
Export tables keep every column as text, exactly as the vendor's CSV held it;
nothing is inferred.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_EXPORT = "account_export_rows"
UTXO_EXPORT = "utxo_export_rows"
MIXED_EXPORT = "mixed_export_rows"
EVIDENCE_FILES = "evidence_files"
STABLECOIN_LINES = "stablecoin_lines"
URL_OBSERVATIONS = "url_observations"
REPORTED_HASHES = "reported_hashes"

EXPORT_TABLES = (ACCOUNT_EXPORT, UTXO_EXPORT, MIXED_EXPORT)
CASE_TABLES = EXPORT_TABLES + (EVIDENCE_FILES, STABLECOIN_LINES)


def table_path(root: str, name: str) -> str:
    """Location of one raw table inside a case folder."""
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of a case folder."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's cores when its scan yields fewer partitions than that.

    A small export stored as one Parquet row group is read by a single task,
    and normalization is per-row CPU work; an even round-robin spread lets
    every core share it. Inputs already split into at least as many
    partitions as there are cores (every large input) are returned unchanged,
    so no shuffle is added where it would not pay.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Cheap identity of a set of input datasets: file names, sizes and modification times.

    Listing goes through Hadoop's file system API, so it works for any store
    Spark can read. Used to decide whether stored stages of a case are current.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    parts.sort()
    import hashlib

    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:16]
