"""Ingest jobs: landing files into the append-only RAW table of a store.

Every job provisions the store first (both namespaces and the empty RAW table when
absent, never touching existing rows). Records are appended by position with one
Spark write, whose output committer publishes the new files only when every task has
succeeded, so a malformed record fails the load and leaves RAW unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.activity import RAW_COLUMNS
from aulamart.functions.casts import strict_year
from aulamart.plans.landing_audit import redeliveries
from aulamart.plans.mart import rebuild_mart, scratch_store
from aulamart.sources import tables
from aulamart.session import run_token, scratch_path
from aulamart.sources.files import read_table, table_path
from aulamart.sources.landing import parse_landing_lines, split_landing_lines

QUARANTINE_TABLE = "cuarentena_landing"
UNDATED_TABLE = "landing_sin_anio"


def ingest_landing(spark: SparkSession, store: tables.Store, lines: DataFrame) -> int:
    """Append every landing record to RAW and return RAW's total rows afterwards."""
    tables.provision(spark, store)
    tables.append_raw(spark, store, parse_landing_lines(lines))
    return tables.raw_rows(spark, store)


def ingest_with_quarantine(spark: SparkSession, store: tables.Store, lines: DataFrame) -> tuple[int, DataFrame]:
    """Append well-formed records; set malformed lines aside in a quarantine table.

    Returns RAW's total rows and the quarantine table ``(archivo_id, linea, texto, motivo)``.
    """
    tables.provision(spark, store)
    good, bad = split_landing_lines(lines)
    # The files of a load name its folder, so a load that is tried again lists its lines once.
    files = lines.select("archivo_id").distinct().agg(F.sum(F.xxhash64("archivo_id").cast("decimal(38,0)")))
    location = f"{store.root}/raw/{QUARANTINE_TABLE}"
    bad.write.mode("overwrite").parquet(f"{location}/files-{files.first()[0]}")
    tables.append_raw(spark, store, good)
    quarantine = tables.register_table(
        spark,
        f"{store.raw_db}.{QUARANTINE_TABLE}",
        location,
        "archivo_id BIGINT, linea BIGINT, texto STRING, motivo STRING",
    )
    return tables.raw_rows(spark, store), quarantine


def reload_years(spark: SparkSession, store: tables.Store, files: DataFrame, lines: DataFrame) -> None:
    """Put the landing records in place of all RAW rows of their school years.

    Each delivery counts once. Years compare as integers. RAW rows of other years, or without a year,
    stay; landing records without a year are published as a table of their own and not loaded. RAW
    changes only when its new rows are complete, and a second run changes nothing.
    """
    tables.provision(spark, store)
    folder = scratch_path(spark, "reload")
    parse_landing_lines(first_deliveries(files, lines)).withColumn("_year", strict_year()).write.parquet(folder)
    records = spark.read.parquet(folder)
    tables.publish(spark, store, {UNDATED_TABLE: records.where("_year IS NULL").drop("_year")})
    # One row per school year.
    years = records.where("_year IS NOT NULL").select("_year").distinct()
    if years.isEmpty():
        return
    old = tables.raw(spark, store).withColumn("_year", strict_year())
    kept = old.join(F.broadcast(years), "_year", "left_anti")
    new = records.where("_year IS NOT NULL")
    tables.replace_raw(spark, store, kept.select(*RAW_COLUMNS).union(new.select(*RAW_COLUMNS)))


def reset_and_reload(spark: SparkSession, store: tables.Store, lines: DataFrame) -> DataFrame:
    """Empty RAW, then ingest every landing file; running it twice gives the same RAW."""
    tables.reset_raw(spark, store)
    ingest_landing(spark, store, lines)
    return tables.raw(spark, store)


def first_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Landing lines of the files that are not re-deliveries of an earlier file."""
    copies = redeliveries(files, lines).select("archivo_id")
    return lines.join(copies, "archivo_id", "left_anti")


def ingest_skipping_redeliveries(spark: SparkSession, store: tables.Store, files: DataFrame, lines: DataFrame) -> int:
    """Append the records of first deliveries only; records repeated inside a file are kept."""
    return ingest_landing(spark, store, first_deliveries(files, lines))


def full_run(spark: SparkSession, store: tables.Store, lines: DataFrame) -> DataFrame:
    """Ingest all landing files, then rebuild the mart from the new RAW, in one session.

    Returns RAW's total and each mart table's rows. If the ingest fails nothing is
    rebuilt; if the rebuild fails RAW keeps the appended rows and the old mart stays.
    """
    raw_total = ingest_landing(spark, store, lines)
    counts = rebuild_mart(spark, store)
    return spark.createDataFrame([("raw", raw_total)], "table_name string, n_rows bigint").unionByName(counts)


def raw_reset_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset a fresh RAW and reload every landing file into it; the RAW rows afterwards."""
    store = scratch_store(spark, "reload")
    return reset_and_reload(spark, store, read_table(spark, tables_dir, "landing_lineas")).select(*RAW_COLUMNS)


def ingest_skip_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only first deliveries into a fresh RAW; the loaded rows."""
    store = scratch_store(spark, "firsts")
    files = read_table(spark, tables_dir, "landing_archivos")
    lines = read_table(spark, tables_dir, "landing_lineas")
    ingest_skipping_redeliveries(spark, store, files, lines)
    return tables.raw(spark, store).select(*RAW_COLUMNS)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the RAW table under a qualified name and read it by that name from a new session."""
    name = f"raw_{run_token()}.actividad_estudiantes"
    tables.register_table(spark, name, table_path(tables_dir, "actividad_estudiantes"))
    return tables.table(spark.newSession(), name).select(*[F.col(c) for c in RAW_COLUMNS])
