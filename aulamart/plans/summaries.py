"""Small stored summaries that tell how many different students any mix of groups has.

Each (school year, department, subsystem) keeps a HyperLogLog sketch of its person ids and its number
of rows. Sketches merge without counting a person twice, so any roll-up, and the summaries after
new records, come from what is stored; no record is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.activity import DIM_GEOGRAPHY, RAW_TABLE, YEAR
from aulamart.functions.casts import typed_staging
from aulamart.functions.recode import apply_recodes
from aulamart.plans.mart import scratch_store
from aulamart.sources import tables
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines

SUMMARY_TABLE = "resumen_estudiantes"
GROUP = (YEAR, "departamento", "subsistema")
#: A sketch has 2 ** 14 registers: a standard error of 0.8 %, in at most 16 KB.
SKETCH_BITS = 14


def summarize_students(staging: DataFrame) -> DataFrame:
    """One row per group of staging rows: the group, a sketch of its non-NULL person ids, and n_rows."""
    rows = apply_recodes(staging.select("id_persona", *GROUP), DIM_GEOGRAPHY.recodes[:1])
    return rows.groupBy(*GROUP).agg(F.hll_sketch_agg("id_persona", SKETCH_BITS).alias("ids"), F.count("*").alias("n_rows"))


def extend_summaries(spark: SparkSession, store: tables.Store, staging: DataFrame) -> None:
    """Publish the stored summaries together with those of new rows; the first call starts them."""
    summaries = summarize_students(staging)
    if SUMMARY_TABLE in (stored := tables.committed_locations(spark, store)):
        both = spark.read.parquet(stored[SUMMARY_TABLE]).union(summaries)
        summaries = both.groupBy(*GROUP).agg(F.hll_union_agg("ids").alias("ids"), F.sum("n_rows").alias("n_rows"))
    tables.publish(spark, store, {SUMMARY_TABLE: summaries})


def student_counts(summaries: DataFrame) -> DataFrame:
    """Persons and rows for every combination of the group's columns, rolled up or not.

    ``mask`` adds 4, 2 and 1 for a rolled-up year, department and subsystem.
    """
    counts = summaries.cube(*GROUP).agg(
        F.grouping_id().cast("int").alias("mask"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_ids_approx"),
        F.sum("n_rows").alias("n_rows"),
    )
    return counts.select("mask", *GROUP, "n_ids_approx", "n_rows")


def student_count_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student counts at every level, from summaries of RAW that the landing records then extended."""
    store = scratch_store(spark, "summaries")
    extend_summaries(spark, store, typed_staging(read_table(spark, tables_dir, RAW_TABLE)))
    landed = parse_landing_lines(read_table(spark, tables_dir, "landing_lineas"))
    extend_summaries(spark, store, typed_staging(landed))
    return student_counts(tables.table(spark, store.mart_name(SUMMARY_TABLE)))
