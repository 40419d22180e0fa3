"""Streaming loads of station responses, forecast responses and hand-keyed captures.

* Station responses: a stateful streaming aggregation keeps, per (station, day), the
  winning response of each request group as ``max(struct(requested_at, request_id,
  readings))``. The state lives in the query's checkpoint, so a response that arrives
  after a newer one changes nothing, and a restart resumes from the committed state.
  Each trigger's changed (station, day) rows are pivoted and written to a changelog.
* Forecast responses: the same with one winner per municipality.
* Captures: each batch is appended to a capture store; pressure and labels are
  recomputed only for the capture days within 3 capture days of a new row, the only
  ones a late row can change, with 6 capture days of context on each side. The store is
  kept by month, and an index of capture days tells which months hold these days, so a
  batch reads no others.

Invalid responses go to a quarantine table through an exactly-once file sink.
Everything is kept under one folder per stream inside the session's checkpoint
directory unless a folder is given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mothcast import schemas
from mothcast.operators import captures as cap
from mothcast.sources import sinks
from mothcast.sources.forecast_payloads import forecast_days, parse_forecast_payloads
from mothcast.sources.station_payloads import parse_station_payloads, pivot_daily, reading_rows
from mothcast.sources.tables import read_table, table_path
from mothcast.streaming import changelog

REQUEST_GROUPS = ["T_TS", "Hr", "P_Rg", "VV"]
WEATHER_SCHEMA = "station_id bigint, day date, " + ", ".join(f"{m} double" for m in schemas.WEATHER_MEASURES) + \
    ", present boolean, batch_id int"
FORECAST_SCHEMA = "municipality_id bigint, day date, " + ", ".join(
    f"{m} double" for m in schemas.FORECAST_MEASURES) + ", batch_id int"
FORECAST_VERSION_SCHEMA = "municipality_id bigint, request_id bigint, batch_id int"
# Capture days around a new row whose pressure or label can change, and the context they need.
AFFECTED = 3
CONTEXT = 6
STORE_SCHEMA = "capture_id bigint, trap_id bigint, day date, moths bigint, month string, batch_id int"
CAPTURE_DAY_SCHEMA = "municipality_id bigint, day date, batch_id int"
PRESSURE_SCHEMA = "capture_id bigint, municipality_id bigint, day date, pressure int, label int, batch_id int"


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a stream's checkpoint, state and outputs for a given source."""
    root = sinks.require_checkpoint_dir(spark)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/streams/{name}-{tag}"


def _source(spark: SparkSession, path: str, schema, files_per_trigger: int | None, name_filter: str | None = None):
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(path)


def table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream table ``name``: a folder of files, or one file."""
    path = table_path(spark, tables_dir, name)
    if sinks.is_file(spark, path):
        return tuple(path.rsplit("/", 1))
    return path, None


# ---------------------------------------------------------------- station responses

def start_weather_stream(spark: SparkSession, source_path: str, root: str, files_per_trigger: int | None = None,
                         available_now: bool = True, name_filter: str | None = None):
    """Start the station-response stream; returns the two streaming queries."""
    parsed = parse_station_payloads(_source(spark, source_path, schemas.STATION_PAYLOADS, files_per_trigger,
                                            name_filter))
    quarantine = parsed.where(F.col("reason").isNotNull()).select("request_id", "station_id", "reason")
    # a request whose days run backwards covers none
    valid = parsed.where(F.col("reason").isNull() & (F.col("date_from") <= F.col("date_to")))
    per_day = valid.select(
        "station_id", "request_group", "requested_at", "request_id", "readings",
        F.explode(F.sequence("date_from", "date_to")).alias("day"),
    ).select(
        "station_id", "day", "request_group",
        F.struct("requested_at", "request_id",
                 F.filter("readings", lambda r: F.to_date(r["fecha"]) == F.col("day")).alias("readings")).alias("w"),
    )
    winners = per_day.groupBy("station_id", "day").agg(
        *[F.max(F.when(F.col("request_group") == g, F.col("w"))).alias(g) for g in REQUEST_GROUPS])

    out = f"{root}/weather"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        readings = batch.select(
            "station_id", "day",
            F.explode(F.flatten(F.array(*[F.coalesce(F.col(f"{g}.readings"), F.array()) for g in REQUEST_GROUPS]))
                      ).alias("r"))
        rows = readings.select("station_id", "day", *reading_rows(None))
        wide = pivot_daily(rows, keep_empty=True)
        # Keys whose winners hold no reading at all lose their row.
        gone = batch.select("station_id", "day").join(wide.select("station_id", "day"), ["station_id", "day"],
                                                      "left_anti")
        tomb = gone.select("station_id", "day", *[F.lit(None).cast("double").alias(m)
                                                  for m in schemas.WEATHER_MEASURES], F.lit(False).alias("present"))
        changelog.write_batch(wide.unionByName(tomb), out, batch_id)

    writer_opts = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q1 = quarantine.writeStream.format("parquet").option("checkpointLocation", f"{root}/_ckpt_quarantine") \
        .trigger(**writer_opts).start(f"{root}/quarantine")
    q2 = winners.writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", f"{root}/_ckpt_weather").trigger(**writer_opts).start()
    return q1, q2


def weather_table(spark: SparkSession, root: str) -> DataFrame:
    """The current daily weather rows kept by the stream."""
    changes = changelog.read_batches(spark, f"{root}/weather", WEATHER_SCHEMA)
    cur = changelog.latest(changes, ["station_id", "day"])
    return cur.where(F.col("present")).select("station_id", "day", *schemas.WEATHER_MEASURES)


def weather_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the station-response stream over the landed table and return the daily rows."""
    source, name_filter = table_source(spark, tables_dir, "station_payloads")
    root = root or stream_root(spark, "weather", f"{source}/{name_filter}")
    for q in start_weather_stream(spark, source, root, name_filter=name_filter):
        q.awaitTermination()
    return weather_table(spark, root)


# ---------------------------------------------------------------- forecast responses

def start_forecast_stream(spark: SparkSession, source_path: str, root: str, files_per_trigger: int | None = None,
                          available_now: bool = True, name_filter: str | None = None):
    """Start the forecast-response stream; returns the two streaming queries."""
    parsed = parse_forecast_payloads(_source(spark, source_path, schemas.FORECAST_PAYLOADS, files_per_trigger,
                                             name_filter))
    quarantine = parsed.where(F.col("reason").isNotNull()).select("request_id", "municipality_id", "reason")
    valid = parsed.where(F.col("reason").isNull())
    winners = valid.groupBy("municipality_id").agg(
        F.max(F.struct("requested_at", "request_id", "days")).alias("w"))
    out = f"{root}/forecasts"
    versions = f"{root}/versions"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        resp = batch.select("municipality_id", F.col("w.request_id").alias("request_id"), F.col("w.days").alias("days"))
        changelog.write_batch(forecast_days(resp).drop("request_id"), out, batch_id)
        changelog.write_batch(resp.select("municipality_id", "request_id"), versions, batch_id)

    writer_opts = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q1 = quarantine.writeStream.format("parquet").option("checkpointLocation", f"{root}/_ckpt_quarantine") \
        .trigger(**writer_opts).start(f"{root}/quarantine")
    q2 = winners.writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", f"{root}/_ckpt_forecasts").trigger(**writer_opts).start()
    return q1, q2


def forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's rows from the batch that last replaced its forecast."""
    ver = changelog.latest(changelog.read_batches(spark, f"{root}/versions", FORECAST_VERSION_SCHEMA),
                           ["municipality_id"]).select("municipality_id", "batch_id")
    rows = changelog.read_batches(spark, f"{root}/forecasts", FORECAST_SCHEMA)
    return rows.join(ver, ["municipality_id", "batch_id"], "left_semi").select(
        "municipality_id", "day", *schemas.FORECAST_MEASURES)


def forecast_stream_latest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the forecast-response stream over the landed table and return the forecasts."""
    source, name_filter = table_source(spark, tables_dir, "forecast_payloads")
    root = root or stream_root(spark, "forecasts", f"{source}/{name_filter}")
    for q in start_forecast_stream(spark, source, root, name_filter=name_filter):
        q.awaitTermination()
    return forecast_table(spark, root)


# ---------------------------------------------------------------- captures

def start_capture_stream(spark: SparkSession, source_path: str, traps: DataFrame, root: str,
                         files_per_trigger: int | None = None, available_now: bool = True,
                         name_filter: str | None = None):
    """Start the capture stream: store new rows, recompute the touched municipalities."""
    src = _source(spark, source_path, schemas.CAPTURES, files_per_trigger, name_filter)
    store, index = f"{root}/store", f"{root}/days"
    out = f"{root}/pressure"
    trap_map = traps.where(F.col("municipality_id").isNotNull()).select("trap_id", "municipality_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("capture_id", "trap_id", "day", "moths").where(F.col("day").isNotNull())
        changelog.write_batch(batch.withColumn("month", F.date_format("day", "yyyy-MM")), store, batch_id, partition_by="month")
        new = batch.join(trap_map, "trap_id").select("municipality_id", "day").distinct()
        changelog.write_batch(new, index, batch_id)
        # A new row changes pressure and labels at most 3 rows away; each day holds at least one
        # row, so the days within 3 capture days are recomputed with 6 days of context around.
        known = changelog.read_batches(spark, index, CAPTURE_DAY_SCHEMA).where(F.col("batch_id") <= batch_id)
        days = known.select("municipality_id", "day").distinct().withColumn(
            "_i", F.row_number().over(Window.partitionBy("municipality_id").orderBy("day")))
        touched = known.where(F.col("batch_id") == batch_id).select("municipality_id", "day").join(days, ["municipality_id", "day"])
        reach = touched.select("municipality_id", "_i", F.explode(F.sequence(F.lit(-CONTEXT), F.lit(CONTEXT)))
                               .alias("_off")).select("municipality_id", (F.col("_i") + F.col("_off")).alias("_i"),
                                                      (F.abs("_off") <= AFFECTED).alias("_emit"))
        scope = sinks.materialise(days.join(reach, ["municipality_id", "_i"]).groupBy("municipality_id", "day").agg(
            F.max("_emit").alias("_emit")), "capture-days")
        months = [r["month"] for r in scope.select(F.date_format("day", "yyyy-MM").alias("month")).distinct().collect()]
        stored = changelog.read_batches(spark, store, STORE_SCHEMA).where(F.col("month").isin(months) & (F.col("batch_id") <= batch_id))
        # spread once by day: the copies of a row, the rows in scope and the neighbours within a day are all found there
        rows = cap.capture_rows(stored.select("capture_id", "trap_id", "day", "moths"), traps).repartition("municipality_id", "day")
        rows = rows.dropDuplicates(["municipality_id", "day", "trap_id", "capture_id"]).join(scope, ["municipality_id", "day"])
        series = cap.pressure_and_label(rows).where("_emit")
        changelog.write_batch(series.select("capture_id", "municipality_id", "day", "pressure", "label"), out,
                              batch_id)

    writer_opts = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return src.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_ckpt_captures") \
        .trigger(**writer_opts).start()


def pressure_table(spark: SparkSession, root: str) -> DataFrame:
    cur = changelog.latest(changelog.read_batches(spark, f"{root}/pressure", PRESSURE_SCHEMA), ["capture_id"])
    return cur.select("capture_id", "municipality_id", "day", "pressure", "label")


def capture_stream_pressure(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the capture stream over the captures table and return pressure and labels."""
    source, name_filter = table_source(spark, tables_dir, "captures")
    root = root or stream_root(spark, "captures", f"{source}/{name_filter}")
    q = start_capture_stream(spark, source, read_table(spark, tables_dir, "traps"), root, name_filter=name_filter)
    q.awaitTermination()
    return pressure_table(spark, root)
