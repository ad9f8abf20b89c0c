"""Analyses over the star schema: platform use by year, subsystem, geography and more.

Every analysis takes a published mart (see ``load_mart``) or a folder of tables, from whose
RAW it builds the part of the mart that it uses. It reads either the way a mart user would: each fact row takes dimension attributes through its keys
(NULL where the key is NULL, so no fact is dropped), sums skip NULLs and are NULL when
all values are NULL, means skip NULLs, and repeated facts count. Only the dimensions
an analysis uses are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.activity import RAW_TABLE
from aulamart.operators.star import star_query, with_attributes
from aulamart.plans.mart import Mart, build_mart
from aulamart.sources.files import read_table

TOP_DEPARTMENTS = 5


def _mart(spark: SparkSession, source: str | Mart, attributes: Sequence[str], keys: Sequence[str] = ()) -> Mart:
    """A published mart as it is; from a folder of tables, a mart with only what is asked for."""
    if isinstance(source, Mart):
        return source
    return build_mart(read_table(spark, source, RAW_TABLE), attributes=attributes, keys=keys)


def use_by_year_subsystem(spark: SparkSession, source: str | Mart) -> DataFrame:
    """Platform use by school year and subsystem: facts, CREA days, mean Matific episodes."""
    group = ["anio_lectivo", "subsistema"]
    mart = _mart(spark, source, group)
    return star_query(
        mart.wide,
        mart.dims,
        mart.star,
        group,
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("crea_dias_ingreso").alias("crea_dias"),
            F.avg("matific_episodios").alias("matific_episodios_avg"),
        ],
    )


USE_BY_YEAR_SUBSYSTEM_SQL = """
SELECT t.anio_lectivo, c.subsistema, count(*) AS n_rows,
       sum(f.crea_dias_ingreso) AS crea_dias, avg(f.matific_episodios) AS matific_episodios_avg
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_contexto c ON f.sk_contexto = c.sk_contexto
GROUP BY t.anio_lectivo, c.subsistema
"""


def use_by_department_zone(spark: SparkSession, source: str | Mart) -> DataFrame:
    """CREA, Matific and library use by department and zone for each school year."""
    mart = _mart(spark, source, ["anio_lectivo", "departamento", "zona"])
    return star_query(
        mart.wide,
        mart.dims,
        mart.star,
        ["anio_lectivo", "departamento", "zona"],
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("crea_dias_ingreso").alias("crea_dias"),
            F.sum("matific_dias_ingreso").alias("matific_dias"),
            F.sum("biblioteca_prestamos").alias("biblioteca_prestamos"),
        ],
    )


USE_BY_DEPARTMENT_ZONE_SQL = """
SELECT t.anio_lectivo, g.departamento, g.zona, count(*) AS n_rows,
       sum(f.crea_dias_ingreso) AS crea_dias, sum(f.matific_dias_ingreso) AS matific_dias,
       sum(f.biblioteca_prestamos) AS biblioteca_prestamos
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_geografica g ON f.sk_geografica = g.sk_geografica
GROUP BY t.anio_lectivo, g.departamento, g.zona
"""


def use_by_context_quintile(spark: SparkSession, source: str | Mart) -> DataFrame:
    """Primary-school (DGEIP) platform use by vulnerability quintile and school year."""
    mart = _mart(spark, source, ["anio_lectivo", "contexto", "subsistema"])
    return star_query(
        mart.wide,
        mart.dims,
        mart.star,
        ["anio_lectivo", "contexto"],
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("crea_dias_ingreso").alias("crea_dias_avg"),
            F.avg("matific_episodios").alias("matific_episodios_avg"),
            F.avg("biblioteca_prestamos").alias("biblioteca_prestamos_avg"),
        ],
        where=F.col("subsistema") == F.lit("DGEIP"),
        where_uses=["subsistema"],
    )


USE_BY_CONTEXT_QUINTILE_SQL = """
SELECT t.anio_lectivo, c.contexto, count(*) AS n_rows,
       avg(f.crea_dias_ingreso) AS crea_dias_avg, avg(f.matific_episodios) AS matific_episodios_avg,
       avg(f.biblioteca_prestamos) AS biblioteca_prestamos_avg
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_contexto c ON f.sk_contexto = c.sk_contexto
WHERE c.subsistema = 'DGEIP'
GROUP BY t.anio_lectivo, c.contexto
"""


def use_by_grade(spark: SparkSession, source: str | Mart) -> DataFrame:
    """CREA activity by subsystem, cycle and grade across all years."""
    mart = _mart(spark, source, ["subsistema", "ciclo", "grado"])
    return star_query(
        mart.wide,
        mart.dims,
        mart.star,
        ["subsistema", "ciclo", "grado"],
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("crea_entregas_tareas").alias("crea_entregas"),
            F.sum("crea_comentarios").alias("crea_comentarios"),
            F.sum("crea_acciones_totales").alias("crea_acciones"),
            F.avg("crea_acciones_totales").alias("crea_acciones_avg"),
        ],
    )


USE_BY_GRADE_SQL = """
SELECT c.subsistema, c.ciclo, c.grado, count(*) AS n_rows,
       sum(f.crea_entregas_tareas) AS crea_entregas, sum(f.crea_comentarios) AS crea_comentarios,
       sum(f.crea_acciones_totales) AS crea_acciones, avg(f.crea_acciones_totales) AS crea_acciones_avg
FROM fact_actividad f
LEFT JOIN dim_contexto c ON f.sk_contexto = c.sk_contexto
GROUP BY c.subsistema, c.ciclo, c.grado
"""


def use_by_sex(spark: SparkSession, source: str | Mart) -> DataFrame:
    """Platform use by the recorded sex of each fact's student member and school year."""
    mart = _mart(spark, source, ["anio_lectivo", "sexo"])
    return star_query(
        mart.wide,
        mart.dims,
        mart.star,
        ["anio_lectivo", "sexo"],
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("crea_dias_ingreso").alias("crea_dias_avg"),
            F.avg("matific_dias_ingreso").alias("matific_dias_avg"),
            F.avg("biblioteca_dias_ingreso").alias("biblioteca_dias_avg"),
        ],
    )


USE_BY_SEX_SQL = """
SELECT t.anio_lectivo, e.sexo, count(*) AS n_rows,
       avg(f.crea_dias_ingreso) AS crea_dias_avg, avg(f.matific_dias_ingreso) AS matific_dias_avg,
       avg(f.biblioteca_dias_ingreso) AS biblioteca_dias_avg
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_estudiante e ON f.sk_estudiante = e.sk_estudiante
GROUP BY t.anio_lectivo, e.sexo
"""


def platform_reach_by_year(spark: SparkSession, source: str | Mart) -> DataFrame:
    """Distinct students per year and subsystem, and how many used each platform at least one day."""
    group = ["anio_lectivo", "subsistema"]
    mart = _mart(spark, source, group, keys=["sk_estudiante"])
    platforms = ["crea", "matific", "biblioteca"]
    used = [F.max(F.col(f"{p}_dias_ingreso") > 0).alias(p) for p in platforms]
    students = star_query(mart.wide, mart.dims, mart.star, [*group, "sk_estudiante"], used)
    known = F.col("sk_estudiante").isNotNull()
    return students.groupBy(*group).agg(
        F.count("sk_estudiante").alias("n_students"), *[F.count_if(known & F.col(p)).alias(f"{p}_users") for p in platforms]
    )


PLATFORM_REACH_BY_YEAR_SQL = """
SELECT t.anio_lectivo, c.subsistema,
       count(DISTINCT f.sk_estudiante) AS n_students,
       count(DISTINCT CASE WHEN f.crea_dias_ingreso > 0 THEN f.sk_estudiante END) AS crea_users,
       count(DISTINCT CASE WHEN f.matific_dias_ingreso > 0 THEN f.sk_estudiante END) AS matific_users,
       count(DISTINCT CASE WHEN f.biblioteca_dias_ingreso > 0 THEN f.sk_estudiante END) AS biblioteca_users
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_contexto c ON f.sk_contexto = c.sk_contexto
GROUP BY t.anio_lectivo, c.subsistema
"""


def rollup_year_subsystem_cycle(spark: SparkSession, source: str | Mart) -> DataFrame:
    """CREA days by year, subsystem and cycle with subtotals at each level and a grand total."""
    mart = _mart(spark, source, ["anio_lectivo", "subsistema", "ciclo"])
    rows = with_attributes(mart.wide, mart.dims, mart.star, ["anio_lectivo", "subsistema", "ciclo"])
    rolled = rows.rollup("anio_lectivo", "subsistema", "ciclo").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("crea_dias_ingreso").alias("crea_dias"),
    )
    # grouping_id sets one bit per rolled-up column; a rollup's levels are 0, 1, 3, 7.
    nivel = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(nivel.cast("int").alias("nivel"), "anio_lectivo", "subsistema", "ciclo", "n_rows", "crea_dias")


ROLLUP_YEAR_SUBSYSTEM_CYCLE_SQL = """
SELECT CAST(CASE grouping_id(t.anio_lectivo, c.subsistema, c.ciclo) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS nivel,
       t.anio_lectivo, c.subsistema, c.ciclo, count(*) AS n_rows, sum(f.crea_dias_ingreso) AS crea_dias
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_contexto c ON f.sk_contexto = c.sk_contexto
GROUP BY ROLLUP (t.anio_lectivo, c.subsistema, c.ciclo)
"""


def cube_department_zone_year(spark: SparkSession, source: str | Mart) -> DataFrame:
    """Facts and Matific episodes over every subset of department, zone and year."""
    mart = _mart(spark, source, ["departamento", "zona", "anio_lectivo"])
    rows = with_attributes(mart.wide, mart.dims, mart.star, ["departamento", "zona", "anio_lectivo"])
    cubed = rows.cube("departamento", "zona", "anio_lectivo").agg(
        F.grouping_id().cast("int").alias("mask"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("matific_episodios").alias("matific_episodios"),
    )
    return cubed.select("mask", "departamento", "zona", "anio_lectivo", "n_rows", "matific_episodios")


CUBE_DEPARTMENT_ZONE_YEAR_SQL = """
SELECT CAST(grouping_id(g.departamento, g.zona, t.anio_lectivo) AS INTEGER) AS mask,
       g.departamento, g.zona, t.anio_lectivo, count(*) AS n_rows, sum(f.matific_episodios) AS matific_episodios
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_geografica g ON f.sk_geografica = g.sk_geografica
GROUP BY CUBE (g.departamento, g.zona, t.anio_lectivo)
"""


def top_departments_by_crea_days(spark: SparkSession, source: str | Mart) -> DataFrame:
    """For each school year, the five departments with the most CREA days."""
    mart = _mart(spark, source, ["anio_lectivo", "departamento"], keys=["sk_geografica", "sk_tiempo"])
    facts = mart.wide.where(F.col("sk_geografica").isNotNull() & F.col("sk_tiempo").isNotNull())
    totals = star_query(
        facts, mart.dims, mart.star, ["anio_lectivo", "departamento"], [F.sum("crea_dias_ingreso").alias("crea_dias")]
    )
    order = Window.partitionBy("anio_lectivo").orderBy(F.desc_nulls_last("crea_dias"), F.asc_nulls_last("departamento"))
    ranked = totals.withColumn("rango", F.row_number().over(order)).where(F.col("rango") <= TOP_DEPARTMENTS)
    return ranked.select("anio_lectivo", F.col("rango").cast("int"), "departamento", "crea_dias")


TOP_DEPARTMENTS_BY_CREA_DAYS_SQL = """
SELECT anio_lectivo, CAST(rango AS INTEGER) AS rango, departamento, crea_dias FROM (
  SELECT anio_lectivo, departamento, crea_dias,
         row_number() OVER (PARTITION BY anio_lectivo ORDER BY crea_dias DESC NULLS LAST, departamento ASC NULLS LAST) AS rango
  FROM (
    SELECT t.anio_lectivo, g.departamento, sum(f.crea_dias_ingreso) AS crea_dias
    FROM fact_actividad f
    JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
    JOIN dim_geografica g ON f.sk_geografica = g.sk_geografica
    GROUP BY t.anio_lectivo, g.departamento
  )
) WHERE rango <= 5
"""


def platform_correlation(spark: SparkSession, source: str | Mart) -> DataFrame:
    """Pearson correlation of CREA and Matific days active per school year and subsystem."""
    mart = _mart(spark, source, ["anio_lectivo", "subsistema"])
    pairs = mart.wide.where(F.col("crea_dias_ingreso").isNotNull() & F.col("matific_dias_ingreso").isNotNull())
    stats = star_query(
        pairs,
        mart.dims,
        mart.star,
        ["anio_lectivo", "subsistema"],
        [
            F.count(F.lit(1)).alias("n_pairs"),
            F.try_divide(
                F.covar_pop("crea_dias_ingreso", "matific_dias_ingreso"),
                F.stddev_pop("crea_dias_ingreso") * F.stddev_pop("matific_dias_ingreso"),
            ).alias("_corr"),
            (F.min("crea_dias_ingreso") < F.max("crea_dias_ingreso")).alias("_vx"),
            (F.min("matific_dias_ingreso") < F.max("matific_dias_ingreso")).alias("_vy"),
        ],
    )
    corr = F.when((F.col("n_pairs") >= 2) & F.col("_vx") & F.col("_vy"), F.col("_corr"))
    return stats.select("anio_lectivo", "subsistema", "n_pairs", corr.alias("corr"))


PLATFORM_CORRELATION_SQL = """
SELECT t.anio_lectivo, c.subsistema, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND min(f.crea_dias_ingreso) < max(f.crea_dias_ingreso)
                 AND min(f.matific_dias_ingreso) < max(f.matific_dias_ingreso)
            THEN corr(f.crea_dias_ingreso, f.matific_dias_ingreso) END AS corr
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_contexto c ON f.sk_contexto = c.sk_contexto
WHERE f.crea_dias_ingreso IS NOT NULL AND f.matific_dias_ingreso IS NOT NULL
GROUP BY t.anio_lectivo, c.subsistema
"""


def primary_use_by_department(spark: SparkSession, source: str | Mart) -> DataFrame:
    """A star query with a filter: primary-cycle CREA and library use by year and department.

    The filter names a context attribute and the grouping names time and geography,
    so exactly those three dimensions are joined; the student dimension is not.
    """
    mart = _mart(spark, source, ["anio_lectivo", "departamento", "ciclo"])
    return star_query(
        mart.wide,
        mart.dims,
        mart.star,
        ["anio_lectivo", "departamento"],
        [
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("crea_dias_ingreso").alias("crea_dias"),
            F.avg("biblioteca_prestamos").alias("biblioteca_prestamos_avg"),
        ],
        where=F.col("ciclo") == F.lit("Primaria"),
        where_uses=["ciclo"],
    )


PRIMARY_USE_BY_DEPARTMENT_SQL = """
SELECT t.anio_lectivo, g.departamento, count(*) AS n_rows, sum(f.crea_dias_ingreso) AS crea_dias,
       avg(f.biblioteca_prestamos) AS biblioteca_prestamos_avg
FROM fact_actividad f
LEFT JOIN dim_tiempo t ON f.sk_tiempo = t.sk_tiempo
LEFT JOIN dim_geografica g ON f.sk_geografica = g.sk_geografica
LEFT JOIN dim_contexto c ON f.sk_contexto = c.sk_contexto
WHERE c.ciclo = 'Primaria'
GROUP BY t.anio_lectivo, g.departamento
"""
