"""Reading the stored tables.

Every table lives as Parquet under one folder, one sub-path per table. Reads use the
explicit schemas of :mod:`mothcast.schemas`, so column pruning and filter pushdown reach
the scan, and NaN measurements are turned into SQL NULL on entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mothcast import schemas
from mothcast.sources import snapshots
from mothcast.sources.sinks import path_exists

#: Start of a root that names a catalog database instead of a folder.
CATALOG = "catalog:"


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    path = f"{root.rstrip('/')}/{name}"
    return f"{path}.parquet" if path_exists(spark, f"{path}.parquet") else path


def _null_nan(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast("double")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema; doubles have NaN as NULL.

    ``root`` is a folder, or ``catalog:<database>`` for tables of a catalog.
    """
    schema = schemas.TABLES.get(name)
    if root.startswith(CATALOG):
        df = spark.table(f"`{root.removeprefix(CATALOG)}`.`{name}`")
    else:
        df = snapshots.read(spark, table_path(spark, root, name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return _null_nan(df)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).weather``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]


def weather_days(weather: DataFrame) -> DataFrame:
    """Weather with repeated (station_id, day) rows counted once.

    Repeats are exact copies, so any of them is kept. The window's exchange and sort by station serve every later window by station
    or (station, year) and joins on station_id. A table bucketed by station needs none, see :func:`publish_tables`.
    """
    before = F.lag("day").over(Window.partitionBy("station_id").orderBy("day"))
    return weather.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("day"))).drop("_before")


def publish_tables(spark: SparkSession, root: str, database: str, buckets: int = 200) -> None:
    """Save the tables of the folder ``root`` in a catalog database, which must not have them yet.

    Weather is bucketed by station and sorted by day, so that jobs over ``catalog:<database>`` start their windows without
    moving it between executors. A bucket should fit into a task.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in schemas.TABLES:
        if path_exists(spark, table_path(spark, root, name)):
            table = read_table(spark, root, name)
            writer = table.write
            if name == "weather":
                # one task per bucket, so each bucket is one file
                writer = table.repartition(buckets, "station_id").write.bucketBy(buckets, "station_id").sortBy("station_id", "day")
            writer.format("parquet").saveAsTable(f"`{database}`.`{name}`")


def day_lit(day) -> Column:
    """A DATE literal from a ``datetime.date`` or ISO text."""
    return F.lit(str(day)).cast("date")
