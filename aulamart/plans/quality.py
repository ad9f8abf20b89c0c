"""Data-quality audits of RAW before a rebuild: profiles, sentinels, variants, repeats,
cast failures, conflicting attributes and skew.

They aggregate with partial (map-side) aggregation, so a hot value such as the placeholder
person id is combined before it is shuffled. Only whole rows, which hardly repeat, are shuffled first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.activity import DIM_GEOGRAPHY, MEASURES, RAW_COLUMNS, RAW_TABLE, YEAR
from aulamart.functions.recode import recoded
from aulamart.functions.casts import is_number_text, measure_value, typed_staging, year_value
from aulamart.functions.text import folded
from aulamart.sources.files import read_table, spread_groups

SENTINEL_COLUMNS = ("sexo", "departamento", "zona", "contexto")
VARIANT_COLUMNS = ("sexo", "departamento", "subsistema", "ciclo", "grado", "zona", "contexto")
TOP_IDS = 20


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def _unpivot(df: DataFrame, columns, keep=()) -> DataFrame:
    """One row per (row, column): column_name and its value as text."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.select(*keep, F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, valor)"))


def _distinct_count_with_null(column: str) -> Column:
    """Distinct values of ``column``, NULL counting as one more value."""
    return F.count_distinct(F.col(column)) + F.max(F.col(column).isNull().cast("int"))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per RAW column: rows, NULLs, distinct non-NULL values, text lengths and blank values."""
    values = _unpivot(_raw(spark, tables_dir), RAW_COLUMNS)
    per_value = values.groupBy("column_name", "valor").agg(F.count(F.lit(1)).alias("n"))
    length = F.length("valor")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("valor").cast("bigint").alias("n_distinct"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
        F.coalesce(F.sum(F.when(F.trim("valor") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("n_blank"),
    )


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null,
       count(DISTINCT {c}) AS n_distinct, CAST(min(length({c})) AS INTEGER) AS min_len,
       CAST(max(length({c})) AS INTEGER) AS max_len, count(*) FILTER (WHERE trim({c}, ' ') = '') AS n_blank
FROM actividad_estudiantes"""
    for c in RAW_COLUMNS
)


def sentinel_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentinel markers and NULLs per descriptive column and stored subsystem."""
    values = _unpivot(_raw(spark, tables_dir), SENTINEL_COLUMNS, keep=["subsistema"])
    return values.groupBy("column_name", "subsistema").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("valor") == "Sin Dato").alias("n_sin_dato"),
        F.count_if(F.col("valor") == "Sin Datos").alias("n_sin_datos"),
        F.count_if(F.col("valor").isNull()).alias("n_null"),
    )


SENTINEL_VALUE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, subsistema, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} = 'Sin Dato') AS n_sin_dato,
       count(*) FILTER (WHERE {c} = 'Sin Datos') AS n_sin_datos,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null
FROM actividad_estudiantes GROUP BY subsistema"""
    for c in SENTINEL_COLUMNS
)


def text_variant_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored values that fold (NFC, trimmed, lower case) onto another stored value."""
    values = _unpivot(_raw(spark, tables_dir), VARIANT_COLUMNS).where(F.col("valor").isNotNull())
    distinct_values = values.groupBy("column_name", "valor").agg(F.count(F.lit(1)).alias("n_rows"))
    with_fold = distinct_values.withColumn("plegado", folded(F.col("valor")))
    group = Window.partitionBy("column_name", "plegado")
    shared = with_fold.withColumn("_variants", F.count(F.lit(1)).over(group)).where(F.col("_variants") >= 2)
    return shared.select("column_name", "valor", "plegado", "n_rows")


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW rows repeated exactly (NULL equal to NULL), with their number of copies."""
    raw = _raw(spark, tables_dir)
    counted = spread_groups(raw, raw.count(), *RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.where(F.col("n_copies") > 1)


DUPLICATE_RAW_ROWS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}, count(*) AS n_copies
FROM actividad_estudiantes GROUP BY ALL HAVING count(*) > 1
"""


def validate_raw_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW values whose year or measure text would fail the strict numeric reading."""
    raw = _raw(spark, tables_dir)
    values = _unpivot(raw, (YEAR,) + MEASURES, keep=["id_persona", F.col(YEAR).alias("_anio")])
    parsed = F.when(F.col("column_name") == YEAR, year_value(F.col("valor")).cast("double")).otherwise(
        measure_value(F.col("valor"))
    )
    bad = F.col("valor").isNotNull() & (~is_number_text(F.col("valor")) | parsed.isNull())
    return values.where(bad).select("id_persona", F.col("_anio").alias(YEAR), "column_name", "valor")


def conflicting_student_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids recorded with two or more sex values (NULL counting), the cause of repeated facts."""
    raw = _raw(spark, tables_dir).where(F.col("id_persona").isNotNull())
    per_id = raw.groupBy("id_persona").agg(
        _distinct_count_with_null("sexo").cast("bigint").alias("n_sexos"), F.count(F.lit(1)).alias("n_rows")
    )
    return per_id.where(F.col("n_sexos") >= 2)


CONFLICTING_STUDENT_SEX_SQL = """
SELECT id_persona, count(DISTINCT sexo) + max(CASE WHEN sexo IS NULL THEN 1 ELSE 0 END) AS n_sexos, count(*) AS n_rows
FROM actividad_estudiantes WHERE id_persona IS NOT NULL GROUP BY id_persona
HAVING count(DISTINCT sexo) + max(CASE WHEN sexo IS NULL THEN 1 ELSE 0 END) >= 2
"""


def top_student_ids_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 person ids with most RAW rows (NULL a group), exposing placeholders and skew."""
    per_id = _raw(spark, tables_dir).groupBy("id_persona").agg(
        F.count(F.lit(1)).alias("n_rows"), _distinct_count_with_null("sexo").cast("bigint").alias("n_sexos")
    )
    order = [F.desc("n_rows"), F.asc_nulls_last("id_persona")]
    top = per_id.orderBy(*order).limit(TOP_IDS)
    ranked = top.withColumn("rango", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rango", "id_persona", "n_rows", "n_sexos")


TOP_STUDENT_IDS_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, id_persona ASC NULLS LAST) AS INTEGER) AS rango, id_persona, n_rows, n_sexos
FROM (SELECT id_persona, count(*) AS n_rows,
             count(DISTINCT sexo) + max(CASE WHEN sexo IS NULL THEN 1 ELSE 0 END) AS n_sexos
      FROM actividad_estudiantes GROUP BY id_persona)
ORDER BY n_rows DESC, id_persona ASC NULLS LAST LIMIT 20
"""


def students_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct person ids and rows per school year and stored subsystem."""
    staging = typed_staging(_raw(spark, tables_dir))
    return staging.groupBy(YEAR, "subsistema").agg(
        F.count_distinct("id_persona").alias("n_ids"), F.count(F.lit(1)).alias("n_rows")
    )


STUDENTS_PER_YEAR_SQL = """
SELECT CAST(anio_lectivo AS INTEGER) AS anio_lectivo, subsistema, count(DISTINCT id_persona) AS n_ids, count(*) AS n_rows
FROM actividad_estudiantes GROUP BY 1, 2
"""


def approx_students_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct persons per school year and recoded department (HyperLogLog++)."""
    staging = typed_staging(_raw(spark, tables_dir))
    grouped = staging.select(YEAR, recoded("departamento", DIM_GEOGRAPHY.recodes), "id_persona")
    return grouped.groupBy(YEAR, "departamento").agg(
        F.approx_count_distinct("id_persona", rsd=0.01).cast("bigint").alias("n_ids_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )
