"""Changelog tables written by streaming ``foreachBatch`` sinks.

Each micro-batch writes the rows it changed to ``<path>/batch_id=<n>``, replacing that
folder if the batch is replayed after a failure, so a replay is idempotent. The current
table is the newest row per key across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mothcast.sources.sinks import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] | str = ()) -> None:
    """Write one batch's changed rows, replacing a previous attempt of the same batch."""
    df.write.mode("overwrite").partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by)).parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches in ``path``. With a ``schema``, a changelog that has no batch yet is an empty table."""
    if schema is None:
        return spark.read.option("basePath", path).parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key (by batch_id)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
