"""Continuous ingest of the landing folder with Structured Streaming.

The landing area is a folder of CSV exports (``.csv`` or ``.csv.gz``), one per
delivery, that grows as files arrive. Files are picked up in modification-time
order, whole files per micro-batch, and parsed by the same rules as a folder that is
read in one go.

* :func:`start_ingest` appends every new file's records to a RAW folder with the
  file sink. The sink commits each micro-batch's files to its metadata log and the
  checkpoint records which input files each batch took, so a stopped and restarted
  job neither loses nor repeats a file. RAW is partitioned by the delivering file
  (``archivo_id=<id>``), which keeps provenance without adding a data column.
  With ``available_now=True`` the same job is a restartable batch ingest: it loads
  every pending file and stops.
* :func:`start_raw_append` appends them to the RAW table of a store instead, which
  :func:`update_mart` then rebuilds the mart from.
* :func:`start_arrival_counts` keeps per-file line counts as streaming state and
  republishes records and files per arrival day after each batch.
* :func:`start_person_totals` keeps per-person running totals as streaming state
  and logs the changed totals of each batch; :func:`person_totals` reads the latest.
* :func:`start_export_day_counts` counts records per export day, discarding files
  that arrive more than a lateness limit after their export date; the watermark on
  the export day lets Spark drop finished days from its state.

Every sink write is keyed by the micro-batch id, so a replayed batch overwrites its
own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from aulamart.activity import RAW_COLUMNS
from aulamart.functions.casts import strict_measure
from aulamart.functions.csvline import is_blank, line_text
from aulamart.plans.landing_audit import export_date, utc_date, utc_midnight
from aulamart.plans.mart import rebuild_mart
from aulamart.sources import tables
from aulamart.sources.landing import file_lines, file_records

FILE_ID_PATTERN = r"archivo_id=(\d+)"
LATENESS_DAYS = 30


def file_id(path_column) -> "F.Column":
    """The delivering file's id, taken from its ``archivo_id=<id>`` folder."""
    return F.regexp_extract(path_column, FILE_ID_PATTERN, 1).cast("bigint")


def read_landing_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the landing folder's lines: texto, first (line 1 of its file) and archivo_id.

    Without ``max_files_per_trigger`` a micro-batch takes all files that wait.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return file_lines(reader.text(folder)).withColumn("archivo_id", file_id(F.col("path")))


def read_landing_records(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of RAW records of the landing folder, with their file id."""
    records = file_records(read_landing_text(spark, folder, max_files_per_trigger))
    return records.select(*RAW_COLUMNS, file_id(F.col("path")).alias("archivo_id"))


def start_ingest(
    spark: SparkSession,
    folder: str,
    raw_location: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the records of every new landing file to the RAW folder, exactly once."""
    records = read_landing_records(spark, folder, max_files_per_trigger)
    writer = (
        records.writeStream.format("parquet")
        .option("path", raw_location)
        .option("checkpointLocation", checkpoint)
        .partitionBy("archivo_id")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def start_raw_append(
    spark: SparkSession, folder: str, store: tables.Store, checkpoint: str, name: str = "landing", max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append the records of all waiting landing files to the RAW table that rebuilds read, then stop.

    Each micro-batch has its own folder in the table, named by the stream and the batch. A batch that is
    repeated after a stop replaces what it wrote before, so every file is in RAW exactly once. Two
    streams into one table need different names.
    """
    tables.provision(spark, store)

    def put(batch: DataFrame, batch_id: int) -> None:
        tables.put_raw_batch(spark, store, f"{name}-{batch_id:012d}", batch)

    records = read_landing_records(spark, folder, max_files_per_trigger)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(put)
    return writer.trigger(availableNow=True).start()


def update_mart(spark: SparkSession, folder: str, store: tables.Store, checkpoint: str, name: str = "landing") -> DataFrame:
    """Take in the landing files that wait and rebuild the mart from RAW; the written tables' rows.

    Run again whenever files may have arrived; it goes on from its checkpoint.
    """
    start_raw_append(spark, folder, store, checkpoint, name).awaitTermination()
    return rebuild_mart(spark, store)


def read_raw(spark: SparkSession, raw_location: str) -> DataFrame:
    """The committed RAW rows of a streamed RAW folder, 18 text columns."""
    return spark.read.parquet(raw_location).select(*RAW_COLUMNS)


def loaded_per_file(spark: SparkSession, raw_location: str) -> DataFrame:
    """RAW rows per delivering file of a streamed RAW folder."""
    return spark.read.parquet(raw_location).groupBy("archivo_id").agg(F.count(F.lit(1)).alias("n_loaded"))


def _epoch_writer(location: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{location}/epoch={batch_id:012d}")

    return write


def latest_epoch(spark: SparkSession, location: str) -> DataFrame:
    """The output of the last completed micro-batch under ``location``."""
    try:
        epochs = spark.read.parquet(location)
    except AnalysisException:
        return None
    last = epochs.agg(F.max("epoch")).collect()[0][0]
    return epochs.where(F.col("epoch") == last).drop("epoch")


def start_arrival_counts(
    spark: SparkSession,
    folder: str,
    files: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Records and files per UTC arrival day, republished after every batch.

    Per-file line counts are streaming state (one row per file); each batch rolls
    them up per day, which is a small batch job over that state.
    """
    lines = read_landing_text(spark, folder, max_files_per_trigger)
    is_record = ~F.col("first") & ~is_blank(line_text(F.col("texto")))
    per_file = lines.groupBy("archivo_id").agg(F.count_if(is_record).alias("n_records"))
    arrivals = files.select("archivo_id", utc_date(F.col("llegada")).alias("dia"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_day = (
            batch.join(arrivals, "archivo_id")
            .groupBy("dia")
            .agg(
                F.count(F.lit(1)).alias("n_files"),
                F.sum("n_records").alias("n_records"),
            )
        )
        _epoch_writer(output)(per_day, batch_id)

    return (
        per_file.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def start_person_totals(
    spark: SparkSession, folder: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Per-person running totals of records and CREA days, as streaming state."""
    records = read_landing_records(spark, folder, max_files_per_trigger)
    crea = strict_measure("crea_dias_ingreso")
    totals = records.groupBy("id_persona").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(crea).alias("crea_dias"))

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/epoch={batch_id:012d}")

    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log_changes)
        .trigger(availableNow=True)
        .start()
    )


def person_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest running totals per person from the change log."""
    log = spark.read.parquet(output)
    latest = Window.partitionBy("id_persona").orderBy(F.desc("epoch"))
    return (
        log.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("id_persona", "n_rows", "crea_dias")
    )


def start_export_day_counts(
    spark: SparkSession,
    folder: str,
    files: DataFrame,
    output: str,
    checkpoint: str,
    lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Records per export day, without files that arrived more than ``lateness_days`` late."""
    listing = files.select(
        "archivo_id",
        export_date(F.col("nombre")).alias("dia_export"),
        utc_midnight(export_date(F.col("nombre"))).alias("export_ts"),
        "llegada",
    ).where(F.col("export_ts").isNotNull())
    on_time = listing.where(F.col("llegada") <= F.col("export_ts") + F.expr(f"INTERVAL {lateness_days} DAYS"))
    records = read_landing_records(spark, folder, max_files_per_trigger).select("archivo_id")
    counted = (
        records.join(on_time, "archivo_id")
        .withWatermark("export_ts", f"{lateness_days} days")
        .groupBy("export_ts", "dia_export")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("dia_export", "n_records").write.mode("overwrite").parquet(
            f"{output}/epoch={batch_id:012d}"
        )

    return (
        counted.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def export_day_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count per export day from the change log."""
    log = spark.read.parquet(output)
    latest = Window.partitionBy("dia_export").orderBy(F.desc("epoch"))
    return log.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).select("dia_export", "n_records")
