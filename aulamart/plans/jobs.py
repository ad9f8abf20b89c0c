"""The three run modes of the ELT: ingest only, rebuild only, or both in one session.

Landing input is either a folder of CSV exports (``.csv`` / ``.csv.gz``) or a Parquet
table of landing lines ``(archivo_id, linea, texto)``. Each mode returns its row counts
as a small DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aulamart.plans.ingest import ingest_landing
from aulamart.plans.mart import rebuild_mart
from aulamart.sources import tables
from aulamart.sources.landing import read_landing_folder


def ingest_folder(spark: SparkSession, store: tables.Store, folder: str) -> int:
    """Append every CSV file of a landing folder to RAW; RAW's total rows afterwards.

    The append writes all 18 columns, so every record is parsed in full and a record
    with a wrong field count fails the load before anything is committed.
    """
    tables.provision(spark, store)
    tables.append_raw(spark, store, read_landing_folder(spark, folder))
    return tables.raw_rows(spark, store)


def run(
    spark: SparkSession,
    store: tables.Store,
    mode: str = "full",
    landing_folder: str | None = None,
    landing_lines: str | None = None,
) -> DataFrame:
    """Run one mode: ``ingest``, ``rebuild`` or ``full`` (ingest, then rebuild)."""
    counts = []
    if mode in ("ingest", "full"):
        if landing_folder:
            total = ingest_folder(spark, store, landing_folder)
        elif landing_lines:
            total = ingest_landing(spark, store, spark.read.parquet(landing_lines))
        else:
            raise ValueError("ingest needs a landing folder or a landing-lines table")
        counts.append(("raw", total))
    result = spark.createDataFrame(counts, "table_name string, n_rows bigint")
    if mode in ("rebuild", "full"):
        tables.provision(spark, store)
        result = result.unionByName(rebuild_mart(spark, store))
    if mode not in ("ingest", "rebuild", "full"):
        raise ValueError(f"unknown mode {mode!r}")
    return result
