"""Small helpers shared by operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task after its row count was checked.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hinted ``df`` when it holds at most ``max_rows`` rows, else ``df`` as is.

    The count reads only up to ``max_rows + 1`` rows, so the check is cheap.
    Beyond the bound the join stays a shuffle join that adaptive execution may
    still turn into a broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_of(type_name: str) -> Column:
    """A typed NULL literal."""
    return F.lit(None).cast(type_name)


def count_if(cond: Column) -> Column:
    """Number of rows where the condition is true, as BIGINT."""
    return F.count(F.when(cond, F.lit(1))).cast("long")


def with_placeholder(actual: DataFrame, flag: str = "__placeholder_row") -> DataFrame:
    """The rows of ``actual`` flagged false, or one all-NULL row flagged true when it is empty.

    Report readers expect a typed table that is never empty. The placeholder is
    added by a join against the presence of any real row, so the decision runs
    inside Spark without a separate count.
    """
    spark = actual.sparkSession
    real = actual.withColumn(flag, F.lit(False))
    exists = actual.select(F.lit(1).alias("_k")).limit(1)
    one = spark.range(1).select(F.lit(1).alias("_k"))
    empty_marker = one.join(exists, "_k", "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in actual.schema.fields]
    placeholder = empty_marker.select(*nulls, F.lit(True).alias(flag))
    return real.unionByName(placeholder)
