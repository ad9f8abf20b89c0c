"""RAW-level views and member listings: projection, casts, recodes, distinct members, keys.

These are the building blocks of the mart exposed on their own, each over the whole
RAW table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.activity import ACTIVITY, DIM_CONTEXT, DIM_GEOGRAPHY, MEASURES, RAW_TABLE, YEAR
from aulamart.functions.casts import strict_measure, strict_year, typed_staging
from aulamart.functions.recode import recoded
from aulamart.operators.keys import key_order, range_keys
from aulamart.sources.files import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW projected to the student attributes, every row kept."""
    return _raw(spark, tables_dir).select("id_persona", "sexo")


def cast_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct year text with its strict integer reading and its rows."""
    counted = _raw(spark, tables_dir).groupBy(F.col(YEAR).alias("anio_texto")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select("anio_texto", strict_year("anio_texto").alias(YEAR), "n_rows")


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight measures as 64-bit floats, NULL kept as 'does not apply'."""
    return _raw(spark, tables_dir).select(*[strict_measure(m) for m in MEASURES])


def recode_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department and zone with the plural geography sentinel recoded, row by row."""
    return _raw(spark, tables_dir).select(*[recoded(c, DIM_GEOGRAPHY.recodes) for c in DIM_GEOGRAPHY.attributes])


def typed_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed staging view of RAW."""
    return typed_staging(_raw(spark, tables_dir))


def distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct educational-context tuples, NULL a value."""
    return _raw(spark, tables_dir).select(*DIM_CONTEXT.attributes).distinct()


def sorted_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw (department, zone) pairs in ascending binary order with their position.

    The pairs are bounded by the country's departments and zones (and their spelling
    variants), not by the number of rows, so one window numbers them; member sets that
    grow with the data are numbered by range partitioning instead (see ``surrogate_keys``).
    """
    pairs = _raw(spark, tables_dir).select("departamento", "zona").distinct()
    order = key_order(["departamento", "zona"])
    listed = pairs.withColumn("posicion", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return listed.select("posicion", "departamento", "zona").orderBy("posicion")


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free keys over all distinct person ids in text order, without a single-task window."""
    ids = _raw(spark, tables_dir).select("id_persona").distinct()
    numbered, _ = range_keys(ids, "sk", ["id_persona"])
    return numbered.select("sk", "id_persona")




PROJECT_COLUMNS_SQL = "SELECT id_persona, sexo FROM actividad_estudiantes"
CAST_YEAR_SQL = """
SELECT anio_lectivo AS anio_texto, CAST(anio_lectivo AS INTEGER) AS anio_lectivo, count(*) AS n_rows
FROM actividad_estudiantes GROUP BY 1
"""
CAST_MEASURES_SQL = "SELECT " + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES) + " FROM actividad_estudiantes"
RECODE_SENTINELS_SQL = """
SELECT CASE WHEN departamento = 'Sin Datos' THEN 'Sin Dato' ELSE departamento END AS departamento,
       CASE WHEN zona = 'Sin Datos' THEN 'Sin Dato' ELSE zona END AS zona
FROM actividad_estudiantes
"""
TYPED_STAGING_SQL = (
    "SELECT id_persona, sexo, departamento, zona, subsistema, ciclo, grado, contexto, "
    "CAST(anio_lectivo AS INTEGER) AS anio_lectivo, "
    + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES)
    + " FROM actividad_estudiantes"
)
DISTINCT_MEMBERS_SQL = "SELECT DISTINCT subsistema, ciclo, grado, contexto FROM actividad_estudiantes"
SORTED_MEMBERS_SQL = """
SELECT row_number() OVER (ORDER BY departamento NULLS LAST, zona NULLS LAST) AS posicion, departamento, zona
FROM (SELECT DISTINCT departamento, zona FROM actividad_estudiantes)
"""
SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY id_persona NULLS LAST) AS sk, id_persona
FROM (SELECT DISTINCT id_persona FROM actividad_estudiantes)
"""
