"""Normalizing export files as they arrive.

Each export layout lands in its own folder as files (one file per export, in
the order the manifest registered them). A file stream per folder reads whole
files, as many per micro-batch as have arrived up to a size, so a file is never
divided: the address rows of a mixed-layout file label the transfer rows of the
same file.

Each micro-batch is normalized with the static manifest and stablecoin list and
added to the legs table as the units of its files' manifest entries. A file whose
units are finished is skipped, so neither a replayed batch nor a new streaming
checkpoint repeats it, and no time cut-off drops late re-exported files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legtrace.operators import normalize
from legtrace.plans.incremental import PARTITIONS, with_units
from legtrace.schemas import LEG_COLUMNS, LEG_SCHEMA
from legtrace.sources.units import UNIT, add_units, finished_units, read_units


BATCH_BYTES = 4 << 30
"""Size of the arrived files that one micro-batch takes together. A backlog of thousands of small files then costs a few batches."""


def normalize_batch(layout: str, rows: DataFrame, entries: DataFrame, symbols: list[str]) -> DataFrame:
    """Legs, with their units, of one micro-batch of raw export rows of ``layout``."""
    carry = (UNIT,)
    if layout == "qlue_account":
        return normalize.normalize_account_rows(rows, entries, symbols, carry).select(*LEG_COLUMNS, UNIT)
    if layout == "qlue_utxo":
        return normalize.normalize_utxo_rows(rows, entries, symbols, carry).select(*LEG_COLUMNS, UNIT)
    return normalize.normalize_mixed_account_rows(rows, entries, carry).unionByName(
        normalize.normalize_mixed_utxo_rows(rows, entries, carry)
    )


def open_entries(spark: SparkSession, layout: str, batch: DataFrame, entries: DataFrame, table: str) -> DataFrame:
    """The manifest entries of a batch's files whose units ``table`` hasn't finished."""
    own = entries.filter(F.col("export_type") == layout).join(batch.select("source_file").distinct(), "source_file", "left_semi")
    return own.join(finished_units(spark, table), UNIT, "left_anti")


def raw_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A file stream over a landing folder, oldest file first, up to ``BATCH_BYTES`` per micro-batch.

    A landing folder that nothing has arrived in yet is created empty, so the
    stream can start before the first file of its layout.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("latestFirst", False)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def start_leg_ingest(
    spark: SparkSession,
    landing: dict[str, str],
    raw_schemas: dict[str, object],
    ok_manifest: DataFrame,
    symbols: list[str],
    legs_table: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start one stream per layout that normalizes arriving files into ``legs_table``.

    ``landing`` and ``raw_schemas`` map a layout to its landing folder and raw
    schema. With ``available_now`` the streams process what has arrived and stop.
    """
    entries = with_units(ok_manifest, symbols)
    queries = []
    for layout, folder in landing.items():

        def handle(batch: DataFrame, batch_id: int, layout: str = layout) -> None:
            todo = open_entries(spark, layout, batch, entries, legs_table)
            if not todo.isEmpty():
                add_units(todo, normalize_batch(layout, batch, todo, symbols), legs_table, PARTITIONS)

        w = raw_stream(spark, folder, raw_schemas[layout]).writeStream.foreachBatch(handle)
        w = w.option("checkpointLocation", posixpath.join(checkpoint, layout))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        queries.append(w.queryName(f"legs_{layout}").start())
    return queries


def read_ingested_legs(spark: SparkSession, legs_table: str) -> DataFrame:
    """Everything the legs table holds, all layouts together."""
    return read_units(spark, legs_table, LEG_SCHEMA)
