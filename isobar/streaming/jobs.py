"""Structured Streaming jobs over newly landed station lines and landed files.

Every job reads a landing folder as a file stream (new Parquet files are new
input), keeps its progress in a checkpoint folder, and writes through a sink
that makes a replayed micro-batch harmless:

* file sinks (append, exactly once through the sink's own log);
* ``foreachBatch`` appends to the fact table that write a batch once and then
  move its files into place (see :func:`append_once`);
* ``foreachBatch`` writers that overwrite a partition named by the batch id,
  or upsert by key, so writing the same batch twice gives the same table.

Stopping a job and starting it again with the same checkpoint neither loses
nor repeats input.  ``run_until_caught_up`` processes everything available and
stops, which is how batch schedulers drive these jobs; a long-running
deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from isobar.operators.decode import OBSERVATION_COLUMNS, bad_line_reason, decode_observations, is_kept_type
from isobar.operators.pressure import MART_COLUMNS, pressure_mart
from isobar.plans import upsert as up
from isobar.plans import warehouse as wh_plan
from isobar.plans.mart import station_part


def landed_stream(spark: SparkSession, folder: str, schema: StructType, bytes_per_batch: int = 4 * 2**30) -> DataFrame:
    """Files landing in ``folder`` as a stream of rows, oldest files first.

    A batch is bounded by bytes, not by files: jobs that revisit stored rows
    with every batch then do so a few times, however many files have landed.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(folder)
    )


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Process all input available now, then stop (used with ``availableNow`` triggers)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ------------------------------------------------------------------ decode and append

def append_once(rows: DataFrame, wh: wh_plan.Warehouse, folder: str, loaded_at: _dt.datetime | None = None) -> None:
    """Append decoded rows to the fact table; a further call with the same ``folder`` adds nothing.

    The rows get their ids and load time when they are written to ``folder``.
    From there each file is moved into its month of the fact table, so a run
    that stops between two moves goes on with the files that are left.
    """
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(wh.facts).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(wh.facts))
    if not fs.exists(path(f"{folder}/_SUCCESS")):
        wh_plan.with_load_columns(rows, wh, loaded_at).write.mode("overwrite").partitionBy(*wh_plan.PARTITIONS).parquet(folder)
    left, files = fs.listFiles(path(folder), True), []
    while left.hasNext():
        files.append(left.next().getPath())
    for file in files:
        if file.getName().startswith("part-"):
            month = file.getParent()
            target = path(f"{wh.facts}/{month.getParent().getName()}/{month.getName()}")
            fs.mkdirs(target)
            if not fs.rename(file, path(target, file.getName())):
                raise OSError(f"could not move {file} into {target}")


def start_decode_append(
    spark: SparkSession, source: str, schema: StructType, wh: wh_plan.Warehouse, quarantine_path: str, checkpoint: str,
    loaded_at: _dt.datetime | None = None,
) -> list[StreamingQuery]:
    """Decode newly landed kept lines and append them to the warehouse's fact table.

    The rows are facts like any others: with ids and a load time, seen by
    readers, and replaced when their month is reloaded.  Undecodable kept lines
    go to the quarantine table.  Each line lands once per occurrence, also when
    a batch is run again after a stop.
    """
    lines = landed_stream(spark, source, schema)
    kept = lines.where(is_kept_type()).withColumn("_reason", bad_line_reason())
    good = decode_observations(kept.where(F.col("_reason").isNull()))
    bad = kept.where(F.col("_reason").isNotNull()).select("file_path", "STATION", "DATE", F.col("_reason").alias("reason"))

    def append(batch: DataFrame, batch_id: int) -> None:
        append_once(batch, wh, f"{checkpoint}/batches/{batch_id}", loaded_at)

    q1 = (
        good.writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{checkpoint}/facts")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine_path)
    )
    return [q1, q2]


# ------------------------------------------------------------------ latest reading per station

LATEST_COLUMNS = ("station", "date", "report_type", "slp", "tmp", "prp", "landed_at")


def _latest_rank(df: DataFrame):
    """Ordering of candidate rows: greatest date, then latest landing, FM-15 before FM-12, smallest slp."""
    return F.struct(
        F.col("date"), F.col("landed_at"), (F.col("report_type") == "FM-15").cast("int"), -F.col("slp")
    )


def latest_per_station(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("station").agg(F.max_by(F.struct(*LATEST_COLUMNS[1:]), _latest_rank(rows)).alias("_b"))
    return best.select("station", *[F.col(f"_b.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def start_latest_station_reading(
    spark: SparkSession, source: str, schema: StructType, table_path: str, checkpoint: str, parts: int = 16,
) -> list[StreamingQuery]:
    """Keep an upserted table with each station's latest decoded reading.

    Each micro-batch is reduced to its best row per station, then merged by
    station into the stored table, keeping the better of the stored and the
    new row; a late line with an older date never replaces a newer one.
    """
    lines = landed_stream(spark, source, schema)
    obs = decode_observations(lines, keep=("landed_at",)).select(*LATEST_COLUMNS)
    staging = f"{checkpoint}/staging"

    def merge(batch: DataFrame, batch_id: int) -> None:
        best = latest_per_station(batch)
        up.upsert(
            batch.sparkSession, table_path, best, "station", parts, staging,
            resolve=lambda old, new: latest_per_station(old.unionByName(new)),
        )

    q = (
        obs.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/latest")
        .trigger(availableNow=True)
        .start()
    )
    return [q]


# ------------------------------------------------------------------ hourly counts

def start_hourly_report_counts(
    spark: SparkSession, source: str, schema: StructType, deltas_path: str, checkpoint: str,
) -> list[StreamingQuery]:
    """Count kept reports per station and observation hour as lines arrive, late ones included.

    Each micro-batch writes its partial counts to the partition of its batch
    id (a replay overwrites the same partition); :func:`hourly_report_counts`
    folds the partials into the current counts, so windows already reported
    are updated when late lines arrive.
    """
    from isobar.functions.times import parse_obs_time, truncate_to_hour

    lines = landed_stream(spark, source, schema).where(is_kept_type())
    rows = lines.select(
        F.col("STATION").alias("station"),
        truncate_to_hour(parse_obs_time("DATE")).alias("hour"),
        "landed_at",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("station", "hour").agg(
            F.count(F.lit(1)).alias("reports"), F.max("landed_at").alias("last_landed")
        )
        (
            part.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(deltas_path)
        )

    q = (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/hourly")
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def hourly_report_counts(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Current counts per station and hour from the partial counts of all batches."""
    return (
        spark.read.parquet(deltas_path)
        .groupBy("station", "hour")
        .agg(F.sum("reports").cast("long").alias("reports"), F.max("last_landed").alias("last_landed"))
    )


# ------------------------------------------------------------------ incremental pressure mart

def start_pressure_mart(
    spark: SparkSession, source: str, schema: StructType, locations: DataFrame, regions: DataFrame,
    facts_path: str, mart_path: str, checkpoint: str, parts: int = 16,
) -> list[StreamingQuery]:
    """Maintain the pressure-change mart from streaming lines, recomputing only touched stations.

    Each micro-batch appends its decoded rows to a streamed fact store laid out
    by station part and batch id (a replay overwrites its own partitions, so it
    is harmless).  Then only the stations the batch touched are recomputed,
    from their whole history: the fact store is pruned to their hash parts and
    semi-joined to the batch's stations.  The new rows are staged and upserted
    into the mart by station, so only the parts holding those stations are
    rewritten.  A late line thus corrects the lags of every later row of its
    station, and adding lines never removes a station's mart rows.
    """
    lines = landed_stream(spark, source, schema)
    obs = decode_observations(lines)
    staging = f"{checkpoint}/staging"

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        staged_batch = batch.withColumn("station_part", station_part("station", parts)).withColumn(
            "batch_id", F.lit(batch_id)
        )
        (
            staged_batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("station_part", "batch_id")
            .parquet(facts_path)
        )
        # A first batch without kept lines leaves no file to take the schema from.
        held = s.read.schema(staged_batch.schema).parquet(facts_path)
        mine = held.where(F.col("batch_id") == batch_id)
        touched = [r[0] for r in mine.select("station_part").distinct().collect()]
        if not touched:
            return
        stations = mine.select("station").distinct()
        # Partition pruning to the touched parts, then only the touched stations.
        scope = (
            held.where(F.col("station_part").isin(touched))
            .join(stations, "station", "left_semi")
            .drop("station_part", "batch_id")
        )
        with up.staged(pressure_mart(scope, locations, regions), staging) as rows:
            up.upsert(s, mart_path, rows, "station", parts, f"{staging}/upsert")

    q = (
        obs.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/mart")
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def read_streamed_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    return up.read_keyed(spark, mart_path).select(*MART_COLUMNS)


# ------------------------------------------------------------------ unloaded file watch

def start_unloaded_file_watch(
    spark: SparkSession, source: str, schema: StructType, sink_path: str, checkpoint: str,
) -> list[StreamingQuery]:
    """Collect the (year, station) of every station file as it lands.

    :func:`unloaded_list` compares them with the fact table when it is read, so
    a file loaded after it arrived leaves the list.
    """
    from isobar.operators.audit import landed_inventory

    files = landed_stream(spark, source, schema)
    q = (
        landed_inventory(files).select("year", "station").writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/unloaded")
        .trigger(availableNow=True)
        .start(sink_path)
    )
    return [q]


def unloaded_list(spark: SparkSession, sink_path: str, facts: DataFrame) -> DataFrame:
    """The station files landed so far whose (year, station) has no row in ``facts``, with their total."""
    from isobar.operators.audit import without_facts

    return without_facts(spark.read.schema("year string, station string").parquet(sink_path), facts)


# ------------------------------------------------------------------ late-line month reloads

def start_late_line_reloads(
    spark: SparkSession, source: str, schema: StructType, warehouse_root: str, log_path: str, checkpoint: str,
    loaded_at=None,
) -> list[StreamingQuery]:
    """Reload a month of the fact table when lines for an already loaded month arrive late.

    For each micro-batch, the months its kept lines belong to that already
    have rows in the fact table and that the lines reached after the month
    ended are reloaded from every line landed so far; each reload is logged
    (batch id, year, month, late lines, status).  A month whose lines cannot
    all be decoded is left as it is and logged as ``blocked``; the stream goes on.
    """
    from isobar.functions.keys import year_folder_of_path
    from isobar.functions.times import parse_obs_time
    from isobar.plans import warehouse as wh_plan

    wh = wh_plan.Warehouse(warehouse_root)
    lines = landed_stream(spark, source, schema)

    def react(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        t = parse_obs_time("DATE")
        late = batch.where(is_kept_type()).select(
            F.year(t).alias("year"), F.month(t).alias("month"), "landed_at",
            year_folder_of_path("file_path").alias("folder"),
        ).where(F.col("landed_at") >= F.add_months(F.make_date("year", "month", F.lit(1)), 1))
        late = late.where(F.col("folder") == F.col("year").cast("string"))
        months = late.groupBy("year", "month").agg(F.count(F.lit(1)).alias("late_lines"))
        loaded = (
            s.read.parquet(wh.facts).select(
                F.col("obs_year").alias("year"), F.col("obs_month").alias("month")
            ).distinct()
        )
        todo = months.join(loaded, ["year", "month"], "left_semi").orderBy("year", "month").collect()
        landed = s.read.schema(schema).parquet(source)
        result = wh_plan.replace_months(
            s, wh, landed, [(r.year, r.month) for r in todo], loaded_at, skip_blocked=True
        )
        blocked = set(result["blocked"])
        log = s.createDataFrame(
            [(batch_id, r.year, r.month, r.late_lines, "blocked" if (r.year, r.month) in blocked else "reloaded")
             for r in todo],
            "batch_id long, year int, month int, late_lines long, status string",
        )
        log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            log_path
        )

    q = (
        lines.writeStream.foreachBatch(react)
        .option("checkpointLocation", f"{checkpoint}/reloads")
        .trigger(availableNow=True)
        .start()
    )
    return [q]


__all__ = [
    "OBSERVATION_COLUMNS",
    "start_decode_append",
    "start_latest_station_reading",
    "start_hourly_report_counts",
    "hourly_report_counts",
    "start_pressure_mart",
    "read_streamed_mart",
    "start_unloaded_file_watch",
    "unloaded_list",
    "start_late_line_reloads",
    "run_until_caught_up",
]
