"""Engagement segments: group persons by platform use in a school year for targeted support.

A person-year's engagement is its days active on the three platforms (CREA, Matific,
library), summed over its rows. Person-years without any use form ``sin_uso``; the
others split into ``bajo``, ``medio`` and ``alto`` at the approximate terciles of the
active person-years of the same school year. The terciles are one small row per year,
so joining them back is a broadcast of a bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.activity import RAW_TABLE, YEAR
from aulamart.functions.casts import typed_staging
from aulamart.sources.files import read_table

DAYS = ("crea_dias_ingreso", "matific_dias_ingreso", "biblioteca_dias_ingreso")


def engagement_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and school year: days active, platforms used and an engagement segment."""
    staging = typed_staging(read_table(spark, tables_dir, RAW_TABLE))
    rows = staging.where(F.col("id_persona").isNotNull() & F.col(YEAR).isNotNull())
    days = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in DAYS), F.lit(0.0))
    per_person = rows.groupBy("id_persona", YEAR).agg(
        F.sum(days).alias("dias_activos"),
        *[F.max(F.col(c) > 0).alias(f"_uses_{i}") for i, c in enumerate(DAYS)],
    )
    platforms = sum((F.coalesce(F.col(f"_uses_{i}"), F.lit(False)).cast("int") for i in range(len(DAYS))), F.lit(0))
    per_person = per_person.withColumn("plataformas", platforms.cast("int")).drop(
        *[f"_uses_{i}" for i in range(len(DAYS))]
    )
    cuts = (
        per_person.where(F.col("dias_activos") > 0)
        .groupBy(YEAR)
        .agg(F.percentile_approx("dias_activos", [1 / 3, 2 / 3], 10_000).alias("_cuts"))
    )
    joined = per_person.join(F.broadcast(cuts), YEAR, "left")
    segment = (
        F.when(F.col("dias_activos") <= 0, F.lit("sin_uso"))
        .when(F.col("dias_activos") <= F.col("_cuts")[0], F.lit("bajo"))
        .when(F.col("dias_activos") <= F.col("_cuts")[1], F.lit("medio"))
        .otherwise(F.lit("alto"))
    )
    return joined.select("id_persona", YEAR, "dias_activos", "plataformas", segment.alias("segmento"))
