"""Daily flows kept current while export files stream in.

Every micro-batch (the export files that have arrived) is normalized, each leg's
legacy stolen USD is read from its label, and the legs are summed per (chain, day,
asset). These partial sums are added to a table as the units of the files'
manifest entries, so no file counts twice. Then the new totals of exactly the
groups that the files touched are added to a table of updates, including old days
reached by late re-exported files; no watermark drops anything. Each table lists
its own finished units: a job stopped between the two writes adds the missing
updates when the batch is replayed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legtrace.operators import legacy
from legtrace.plans.incremental import with_units
from legtrace.sources.units import UNIT, add_units, read_units
from legtrace.streaming.ingest import normalize_batch, open_entries, raw_stream

KEYS = ["chain", "day", "asset"]
FLOW_SCHEMA = T.StructType(
    [
        T.StructField("chain", T.StringType()),
        T.StructField("day", T.TimestampNTZType()),
        T.StructField("asset", T.StringType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("gross_usd", T.DoubleType()),
        T.StructField("stolen_usd", T.DoubleType()),
    ]
)
UPDATE_SCHEMA = T.StructType([*FLOW_SCHEMA.fields, T.StructField("updated_at", T.TimestampType())])


def totals(partials: DataFrame) -> DataFrame:
    """Current totals per (chain, day, asset) from partial sums (NULL sums stay NULL)."""
    return partials.groupBy(*KEYS).agg(
        F.sum("tx_count").cast("long").alias("tx_count"),
        F.sum("gross_usd").alias("gross_usd"),
        F.sum("stolen_usd").alias("stolen_usd"),
    )


def add_sums(spark: SparkSession, layout: str, batch: DataFrame, entries: DataFrame, symbols: list[str], table: str) -> None:
    """Add a batch's partial sums, unless they are there."""
    partials = posixpath.join(table, "partials")
    todo = open_entries(spark, layout, batch, entries, partials)
    if not todo.isEmpty():
        legs = normalize_batch(layout, batch, todo, symbols)
        add_units(todo, legacy.daily_flows(legacy.legacy_leg_stolen(legs, symbols, (UNIT,)), (UNIT,)), partials)


def add_updates(spark: SparkSession, layout: str, batch: DataFrame, entries: DataFrame, table: str) -> None:
    """Add the new totals of the groups that a batch's sums touched, unless they are there."""
    partials, updates = posixpath.join(table, "partials"), posixpath.join(table, "updates")
    todo = open_entries(spark, layout, batch, entries, updates)
    first = todo.agg(F.min(UNIT)).first()[0]
    if first is None:
        return
    touched = read_units(spark, partials, FLOW_SCHEMA, todo).select(*[F.col(k).alias(f"own_{k}") for k in KEYS]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in KEYS]
    changed = totals(read_units(spark, partials, FLOW_SCHEMA).join(touched, same, "left_semi"))
    add_units(todo, changed.withColumns({"updated_at": F.current_timestamp(), UNIT: F.lit(first)}), updates)


def start_daily_flows(
    spark: SparkSession,
    landing: dict[str, str],
    raw_schemas: dict[str, object],
    ok_manifest: DataFrame,
    symbols: list[str],
    table: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start one stream per layout that keeps daily flow totals in ``table``.

    ``table``/partials holds the partial sums of each file; ``table``/updates
    receives, per micro-batch, the refreshed totals of the groups that it touched.
    """
    entries = with_units(ok_manifest, symbols)
    queries = []
    for layout, folder in landing.items():

        def handle(batch: DataFrame, batch_id: int, layout: str = layout) -> None:
            add_sums(spark, layout, batch, entries, symbols, table)
            add_updates(spark, layout, batch, entries, table)

        w = raw_stream(spark, folder, raw_schemas[layout]).writeStream.foreachBatch(handle)
        w = w.option("checkpointLocation", posixpath.join(checkpoint, layout))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        queries.append(w.queryName(f"daily_flows_{layout}").start())
    return queries


def current_flows(spark: SparkSession, table: str) -> DataFrame:
    """Current daily flow totals."""
    return totals(read_units(spark, posixpath.join(table, "partials"), FLOW_SCHEMA))


def flow_updates(spark: SparkSession, table: str) -> DataFrame:
    """Every refreshed total with the time of its update; the newest row of a group is its current total."""
    return read_units(spark, posixpath.join(table, "updates"), UPDATE_SCHEMA)
