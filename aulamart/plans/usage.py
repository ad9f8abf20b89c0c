"""Analyses of typed RAW rows per person, year and measure.

They read the typed staging view (integer year, double measures, repeats included)
and need no surrogate keys. Per-person work is aggregated first -- partial
aggregation combines a hot id before any shuffle -- and windows run over the small
per-(person, year) or per-group results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.activity import MEASURES, RAW_TABLE, YEAR
from aulamart.functions.casts import typed_staging
from aulamart.sources.files import read_table, spread_groups

TOP_STUDENTS = 3
QUANTILE_ACCURACY = 10_000


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_staging(read_table(spark, tables_dir, RAW_TABLE))


def crea_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per school year and ten-day bin of CREA days active."""
    staging = _staging(spark, tables_dir)
    bin_start = (F.floor(F.col("crea_dias_ingreso") / 10) * 10).cast("int")
    return staging.groupBy(YEAR, bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_rows"))


CREA_DAYS_HISTOGRAM_SQL = """
SELECT CAST(anio_lectivo AS INTEGER) AS anio_lectivo,
       CAST(10 * floor(CAST(crea_dias_ingreso AS DOUBLE) / 10) AS INTEGER) AS bin_start, count(*) AS n_rows
FROM actividad_estudiantes GROUP BY 1, 2
"""


def not_applicable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subsystem, cycle and measure: rows where it does not apply (NULL), is zero, or positive."""
    staging = _staging(spark, tables_dir)
    counts = []
    for m in MEASURES:
        counts += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__null"),
            F.count_if(F.col(m) == 0).alias(f"{m}__zero"),
            F.count_if(F.col(m) > 0).alias(f"{m}__pos"),
        ]
    grouped = staging.groupBy("subsistema", "ciclo").agg(*counts)
    stacked = ", ".join(f"'{m}', `{m}__null`, `{m}__zero`, `{m}__pos`" for m in MEASURES)
    return grouped.select(
        "subsistema",
        "ciclo",
        F.expr(f"stack({len(MEASURES)}, {stacked}) AS (medida, n_null, n_zero, n_positive)"),
    )


NOT_APPLICABLE_SHARE_SQL = "\nUNION ALL\n".join(
    f"""SELECT subsistema, ciclo, '{m}' AS medida,
       count(*) FILTER (WHERE {m} IS NULL) AS n_null,
       count(*) FILTER (WHERE CAST({m} AS DOUBLE) = 0) AS n_zero,
       count(*) FILTER (WHERE CAST({m} AS DOUBLE) > 0) AS n_positive
FROM actividad_estudiantes GROUP BY subsistema, ciclo"""
    for m in MEASURES
)


def measure_quantiles_by_subsystem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of CREA days and actions per stored subsystem."""
    staging = _staging(spark, tables_dir)
    dias = F.percentile_approx("crea_dias_ingreso", [0.5, 0.9], QUANTILE_ACCURACY)
    acciones = F.percentile_approx("crea_acciones_totales", [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = staging.groupBy("subsistema").agg(
        F.count("crea_dias_ingreso").alias("n_dias"),
        F.count("crea_acciones_totales").alias("n_acciones"),
        dias.alias("_dias"),
        acciones.alias("_acciones"),
    )
    return grouped.select(
        "subsistema",
        "n_dias",
        "n_acciones",
        F.col("_dias")[0].alias("crea_dias_p50"),
        F.col("_dias")[1].alias("crea_dias_p90"),
        F.col("_acciones")[0].alias("crea_acciones_p50"),
        F.col("_acciones")[1].alias("crea_acciones_p90"),
    )


def _known_person_years(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("id_persona").isNotNull() & F.col(YEAR).isNotNull())


def student_rank_within_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three persons by CREA actions within each school year, subsystem and grade.

    The ranking window is followed by a limit on its row number, which Catalyst turns
    into a per-task group limit before the shuffle, so a large group never sends all
    its persons to one task.
    """
    staging = _staging(spark, tables_dir)
    group = [YEAR, "subsistema", "grado"]
    rows = _known_person_years(staging).select(*group, "id_persona", "crea_acciones_totales")
    rows = spread_groups(rows, staging.count(), *group, "id_persona")
    per_person = rows.groupBy(*group, "id_persona").agg(F.sum("crea_acciones_totales").alias("acciones"))
    order = Window.partitionBy(*group).orderBy(F.desc_nulls_last("acciones"), F.asc_nulls_last("id_persona"))
    ranked = per_person.withColumn("rango", F.row_number().over(order)).where(F.col("rango") <= TOP_STUDENTS)
    return ranked.select(*group, F.col("rango").cast("int"), "id_persona", "acciones")


STUDENT_RANK_WITHIN_GRADE_SQL = """
SELECT anio_lectivo, subsistema, grado, CAST(rango AS INTEGER) AS rango, id_persona, acciones FROM (
  SELECT *, row_number() OVER (PARTITION BY anio_lectivo, subsistema, grado
                               ORDER BY acciones DESC NULLS LAST, id_persona ASC NULLS LAST) AS rango
  FROM (SELECT CAST(anio_lectivo AS INTEGER) AS anio_lectivo, subsistema, grado, id_persona,
               sum(CAST(crea_acciones_totales AS DOUBLE)) AS acciones
        FROM actividad_estudiantes WHERE id_persona IS NOT NULL AND anio_lectivo IS NOT NULL
        GROUP BY 1, 2, 3, 4)
) WHERE rango <= 3
"""


def _crea_days_per_person_year(staging: DataFrame) -> DataFrame:
    return _known_person_years(staging).groupBy("id_persona", YEAR).agg(F.sum("crea_dias_ingreso").alias("crea_dias"))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and year: CREA days, the previous recorded year, its CREA days and the change."""
    per_year = _crea_days_per_person_year(_staging(spark, tables_dir))
    history = Window.partitionBy("id_persona").orderBy(YEAR)
    out = per_year.select(
        "id_persona",
        YEAR,
        "crea_dias",
        F.lag(YEAR).over(history).alias("prev_anio"),
        F.lag("crea_dias").over(history).alias("prev_crea_dias"),
    )
    return out.withColumn("delta", F.col("crea_dias") - F.col("prev_crea_dias"))


YEAR_OVER_YEAR_CHANGE_SQL = """
SELECT id_persona, anio_lectivo, crea_dias,
       lag(anio_lectivo) OVER w AS prev_anio, lag(crea_dias) OVER w AS prev_crea_dias,
       crea_dias - lag(crea_dias) OVER w AS delta
FROM (SELECT id_persona, CAST(anio_lectivo AS INTEGER) AS anio_lectivo, sum(CAST(crea_dias_ingreso AS DOUBLE)) AS crea_dias
      FROM actividad_estudiantes WHERE id_persona IS NOT NULL AND anio_lectivo IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY id_persona ORDER BY anio_lectivo)
"""


def student_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per school year: persons present, persons also present the next year, and persons gone."""
    present = _known_person_years(_staging(spark, tables_dir)).select("id_persona", YEAR).distinct()
    following = present.select("id_persona", (F.col(YEAR) - 1).alias(YEAR), F.lit(True).alias("_next"))
    joined = present.join(following, ["id_persona", YEAR], "left")
    out = joined.groupBy(YEAR).agg(F.count(F.lit(1)).alias("n_ids"), F.count("_next").alias("n_next"))
    return out.withColumn("n_gone", F.col("n_ids") - F.col("n_next"))


STUDENT_RETENTION_SQL = """
WITH present AS (
  SELECT DISTINCT id_persona, CAST(anio_lectivo AS INTEGER) AS anio_lectivo
  FROM actividad_estudiantes WHERE id_persona IS NOT NULL AND anio_lectivo IS NOT NULL
)
SELECT p.anio_lectivo, count(*) AS n_ids, count(n.id_persona) AS n_next, count(*) - count(n.id_persona) AS n_gone
FROM present p LEFT JOIN present n ON p.id_persona = n.id_persona AND n.anio_lectivo = p.anio_lectivo + 1
GROUP BY p.anio_lectivo
"""


def inactive_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose every row in a school year shows no platform use (each measure NULL or 0)."""
    rows = _known_person_years(_staging(spark, tables_dir))
    active = F.lit(False)
    for m in MEASURES:
        active = active | F.coalesce(F.col(m) != 0, F.lit(False))
    grouped = rows.groupBy("id_persona", YEAR).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(active.cast("int")).alias("_active")
    )
    return grouped.where(F.col("_active") == 0).select("id_persona", YEAR, "n_rows")


INACTIVE_STUDENTS_SQL = """
SELECT id_persona, CAST(anio_lectivo AS INTEGER) AS anio_lectivo, count(*) AS n_rows
FROM actividad_estudiantes WHERE id_persona IS NOT NULL AND anio_lectivo IS NOT NULL
GROUP BY 1, 2
HAVING bool_and(""" + " AND ".join(f"coalesce(CAST({m} AS DOUBLE) = 0, true)" for m in MEASURES) + """)
"""


PLATFORM_DAYS = ("crea_dias_ingreso", "matific_dias_ingreso", "biblioteca_dias_ingreso")


def platform_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per school year and stored subsystem by how many platforms they used (0 to 3).

    A person uses a platform in a year and subsystem when some row shows at least one
    day active on it; NULL and 0 both mean no use. Persons are aggregated first, so a
    hot id is combined map-side before the shuffle.
    """
    rows = _known_person_years(_staging(spark, tables_dir))
    per_person = rows.groupBy("id_persona", YEAR, "subsistema").agg(
        *[F.max(F.coalesce(F.col(c) > 0, F.lit(False)).cast("int")).alias(f"_u{i}") for i, c in enumerate(PLATFORM_DAYS)]
    )
    used = sum((F.col(f"_u{i}") for i in range(len(PLATFORM_DAYS))), F.lit(0))
    return (
        per_person.groupBy(YEAR, "subsistema", used.cast("int").alias("n_plataformas"))
        .agg(F.count(F.lit(1)).alias("n_personas"))
    )


PLATFORM_OVERLAP_SQL = """
SELECT anio_lectivo, subsistema, CAST(u0 + u1 + u2 AS INTEGER) AS n_plataformas, count(*) AS n_personas
FROM (SELECT id_persona, CAST(anio_lectivo AS INTEGER) AS anio_lectivo, subsistema,
             max(CASE WHEN CAST(crea_dias_ingreso AS DOUBLE) > 0 THEN 1 ELSE 0 END) AS u0,
             max(CASE WHEN CAST(matific_dias_ingreso AS DOUBLE) > 0 THEN 1 ELSE 0 END) AS u1,
             max(CASE WHEN CAST(biblioteca_dias_ingreso AS DOUBLE) > 0 THEN 1 ELSE 0 END) AS u2
      FROM actividad_estudiantes WHERE id_persona IS NOT NULL AND anio_lectivo IS NOT NULL
      GROUP BY 1, 2, 3)
GROUP BY 1, 2, 3
"""
