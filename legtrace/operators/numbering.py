"""Dense global numbering without a single-partition sort.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned on the sort keys (equal keys always land in
the same range), sorted inside each range, and given a position within their
range. That frame is written once. Row counts per range (one small row per
range) give each range its offset; id = offset + position + 1. Because the
numbered frame is stored before counting, the count and the ids see the same
rows in the same order, and ids never change when read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of input per range. A range is sorted by one task, spilling if it must; 100 TB give 100,000 ranges.
TARGET_RANGE_BYTES = 1 << 30

# Rows being sorted take about 12 times the bytes that they take as stored Parquet. Counting them three times as large
# leaves room in a task that has less than a whole range's memory, so that it needn't spill.
IN_MEMORY = 36


def ranges_for(size: int, cores: int, target_bytes: int = TARGET_RANGE_BYTES) -> int:
    """How many ranges to cut ``size`` bytes into: one per ``target_bytes``, and one per core for small inputs."""
    return max(cores, -(-size // target_bytes))


def range_count(df: DataFrame) -> int:
    """Ranges for ``df`` by Catalyst's size estimate, which is exact for stored Parquet stages.

    Adaptive execution merges small shuffle partitions but never splits range
    partitions, so the count must follow the data.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    # An input without statistics has the largest size there is; its number of partitions is then the better guide.
    if size >= 1 << 62:
        size = df.rdd.getNumPartitions() * (128 << 20)
    return ranges_for(size * IN_MEMORY, df.sparkSession.sparkContext.defaultParallelism)


def assign_ranges(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``; add ``_range`` and ``_pos`` columns.

    ``order`` holds sort expressions with explicit null ordering. They are worked out
    where rows are compared, not moved as columns beside the rows. The two new columns
    are only meaningful once the frame is stored.
    """
    sort = []
    for expr, asc, nulls_last in order:
        if asc:
            sort.append(expr.asc_nulls_last() if nulls_last else expr.asc_nulls_first())
        else:
            sort.append(expr.desc_nulls_last() if nulls_last else expr.desc_nulls_first())
    ranged = df.repartitionByRange(partitions or range_count(df), *sort)
    pid = F.spark_partition_id()
    return (
        ranged.sortWithinPartitions(*sort)
        .withColumn("_range", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    )


def apply_offsets(stored: DataFrame, id_col: str) -> DataFrame:
    """Turn stored ``_range``/``_pos`` into a dense 1..n BIGINT id."""
    counts = stored.groupBy("_range").count().collect()
    offsets, running = [], 0
    for r in sorted(counts, key=lambda r: r["_range"]):
        offsets.append((int(r["_range"]), running))
        running += int(r["count"])
    spark = stored.sparkSession
    schema = T.StructType([T.StructField("_range", T.IntegerType(), False), T.StructField("_offset", T.LongType(), False)])
    off = spark.createDataFrame(offsets, schema)
    return (
        stored.join(F.broadcast(off), "_range")
        .withColumn(id_col, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_range", "_pos", "_offset")
    )


def number_rows(
    df: DataFrame,
    order: list[tuple[Column, bool, bool]],
    id_col: str,
    store: Callable[[DataFrame, str], DataFrame],
    name: str,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Number all rows 1..n by ``order``, storing the frame through ``store``.

    ``order`` is a list of (expression, ascending, nulls_last). Rows equal in all
    keys take consecutive numbers in an unspecified but stored order. ``derive``
    works out further columns of the sorted rows before they are stored, so they
    are neither moved nor stored a second time; it keeps ``_range`` and ``_pos``.
    """
    stored = store(derive(assign_ranges(df, order)), name)
    return apply_offsets(stored, id_col)
