"""The student-activity model: RAW layout and the star built from it.

RAW is a faithful all-text copy of the exported CSV: 18 nullable strings bound by
position. The mart has four dimensions (school year, geography, educational context,
student) and one fact with four surrogate keys and eight platform measures.
"""

from __future__ import annotations

from pyspark.sql import types as T

from aulamart.model import Dimension, Recode, Star

# RAW columns in file order; fields bind by position, so this order is the contract.
RAW_COLUMNS: tuple[str, ...] = (
    "id_persona",
    "sexo",
    "rol",
    "departamento",
    "subsistema",
    "ciclo",
    "grado",
    "zona",
    "contexto",
    "anio_lectivo",
    "crea_dias_ingreso",
    "crea_entregas_tareas",
    "crea_comentarios",
    "crea_acciones_totales",
    "matific_dias_ingreso",
    "matific_episodios",
    "biblioteca_dias_ingreso",
    "biblioteca_prestamos",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
RAW_DDL = ", ".join(f"{c} STRING" for c in RAW_COLUMNS)

YEAR = "anio_lectivo"

# Platform measures: four for CREA, two for Matific, two for the digital library.
MEASURES: tuple[str, ...] = RAW_COLUMNS[10:]

# Descriptive text columns kept by the typed staging view (rol is dropped).
STAGING_TEXT: tuple[str, ...] = (
    "id_persona",
    "sexo",
    "departamento",
    "zona",
    "subsistema",
    "ciclo",
    "grado",
    "contexto",
)
STAGING_COLUMNS: tuple[str, ...] = STAGING_TEXT + (YEAR,) + MEASURES

# Geography outside the primary subsystem arrives as the plural sentinel; members use the singular.
SENTINEL_PLURAL = "Sin Datos"
SENTINEL = "Sin Dato"

DIM_TIME = Dimension(table="dim_tiempo", key="sk_tiempo", attributes=(YEAR,))
DIM_GEOGRAPHY = Dimension(
    table="dim_geografica",
    key="sk_geografica",
    attributes=("departamento", "zona"),
    recodes=(
        Recode("departamento", SENTINEL_PLURAL, SENTINEL),
        Recode("zona", SENTINEL_PLURAL, SENTINEL),
    ),
)
DIM_CONTEXT = Dimension(
    table="dim_contexto",
    key="sk_contexto",
    attributes=("subsistema", "ciclo", "grado", "contexto"),
)
DIM_STUDENT = Dimension(
    table="dim_estudiante",
    key="sk_estudiante",
    attributes=("id_persona", "sexo"),
    lookup_on=("id_persona",),
    large=True,
)

ACTIVITY = Star(
    fact_table="fact_actividad",
    dimensions=(DIM_TIME, DIM_GEOGRAPHY, DIM_CONTEXT, DIM_STUDENT),
    measures=MEASURES,
    dimension_order=("dim_estudiante", "dim_tiempo", "dim_geografica", "dim_contexto"),
)

# Build and report order of the mart tables.
MART_TABLES: tuple[str, ...] = ("dim_tiempo", "dim_geografica", "dim_contexto", "dim_estudiante", "fact_actividad")

RAW_TABLE = "actividad_estudiantes"
