"""Parquet tables that grow by whole units, such as the legs of one registered export file.

A table is a folder with two plain Parquet datasets, both partitioned by ``run``:

* ``rows``: the data, each row with the unit it belongs to; reading this folder directly
  also gives the rows of stopped runs and of replaced files, so use ``read_units``;
* ``units``: which units each run has finished, written after their rows.

A run stopped before it lists its units leaves rows that no reader takes, and the
next run writes those units again. Nothing is overwritten or deleted. If two runs
finish the same unit, the first by name counts.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIT = "unit"
_KEY = [T.StructField(UNIT, T.StringType()), T.StructField("run", T.StringType())]


def _read(spark: SparkSession, path: str, fields: list[T.StructField]) -> DataFrame:
    """The dataset at ``path``; empty if nothing was written there yet."""
    schema = T.StructType(fields)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_units(units: DataFrame, rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` (with a ``unit`` column), then list every unit of ``units`` as finished, those without rows too.

    All runs of a table have the same ``partition_by``; readers that filter by these columns read only their folders.
    """
    run = f"run=r{uuid.uuid4().hex}"
    rows.write.mode("error").option("compression", "zstd").partitionBy(*partition_by).parquet(posixpath.join(table, "rows", run))
    units.select(UNIT).distinct().write.mode("error").parquet(posixpath.join(table, "units", run))


def finished_units(spark: SparkSession, table: str) -> DataFrame:
    """Each finished unit with the run whose rows count."""
    return _read(spark, posixpath.join(table, "units"), _KEY).groupBy(UNIT).agg(F.min("run").alias("run"))


def read_units(spark: SparkSession, table: str, schema: T.StructType, wanted: DataFrame | None = None) -> DataFrame:
    """The rows of all finished units, or of those in ``wanted``."""
    units = finished_units(spark, table)
    if wanted is not None:
        units = units.join(wanted.select(UNIT).distinct(), UNIT, "left_semi")
    rows = _read(spark, posixpath.join(table, "rows"), [*schema.fields, *[k for k in _KEY if k.name not in schema.fieldNames()]])
    return rows.join(units, [UNIT, "run"], "left_semi").select(*schema.fieldNames())
