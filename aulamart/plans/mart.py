"""Building, publishing and auditing the student-activity mart.

:func:`build_mart` types RAW, builds the four dimensions (the three bounded ones in a
single pass, the student dimension with range-partitioned numbering) and composes the
fact lazily. :func:`rebuild_mart` writes all five tables into a new run and publishes
them together, so a failed rebuild leaves the previous mart readable.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulamart.activity import ACTIVITY, MART_TABLES, RAW_TABLE
from aulamart.functions.casts import typed_staging
from aulamart.model import ALL_CORRECTIONS, FactOptions, Star
from aulamart.operators.dimension import BuiltDimension, build_dimensions
from aulamart.operators.fact import build_fact, lookup_dimension, lookup_is_unique
from aulamart.session import run_token, scratch_path
from aulamart.sources import tables
from aulamart.sources.files import read_table


@dataclass(frozen=True)
class Mart:
    """Dimensions with measured sizes, and the fact.

    ``wide`` is the fact, with the attributes of its members where it was just built from RAW;
    ``fact`` is its projection to keys and measures, as stored.
    """

    dims: dict[str, BuiltDimension]
    wide: DataFrame
    star: Star = ACTIVITY

    @property
    def fact(self) -> DataFrame:
        return self.wide.select(*self.star.fact_columns)

    def dimension(self, table: str) -> DataFrame:
        return self.dims[table].frame


def build_mart(
    raw: DataFrame,
    options: FactOptions = FactOptions(),
    star: Star = ACTIVITY,
    attributes: Collection[str] | None = None,
    keys: Collection[str] = (),
) -> Mart:
    """Dimensions and fact of ``raw`` under the given lookup rules.

    With ``attributes``, the mart has only the dimensions that own them or ``keys``, and those
    whose lookup repeats facts. The rows of the fact stay the same. A dimension that grows with
    the data is then numbered only if its key is among ``keys``.
    """
    staging = typed_staging(raw)
    if attributes is None:
        dims = build_dimensions(staging, star.dimensions)
        return Mart(dims, build_fact(staging, dims, star, options, wide=True), star)
    keyed = {d.table for d in star.dimensions if d.key in keys}
    shown = keyed | {star.owner_of(a).table for a in attributes}
    used = [d for d in star.dimensions if d.table in shown or not lookup_is_unique(d, options)]
    dims = build_dimensions(staging, used, unnumbered={d.table for d in used if d.large} - keyed)
    return Mart(dims, build_fact(staging, dims, star, options, wide=True, tables=shown), star)


def load_mart(
    spark: SparkSession, store: tables.Store, star: Star = ACTIVITY, locations: dict[str, str] | None = None
) -> Mart:
    """The mart of the last complete rebuild, all five tables from one run. RAW is not read.

    With ``locations``, the mart whose tables lie there, published or not.
    """
    locations = locations or tables.latest_run(spark, store, [star.fact_table, *star.dimension_order])
    frames = {name: spark.read.parquet(location) for name, location in locations.items()}
    dims = {d.table: BuiltDimension(d, frames[d.table], frames[d.table].count()) for d in star.dimensions}
    return Mart(dims, frames[star.fact_table], star)


def scratch_store(spark: SparkSession, label: str) -> tables.Store:
    """A fresh store with its own namespaces below the checkpoint folder."""
    token = run_token()
    return tables.Store(root=scratch_path(spark, label), raw_db=f"raw_{token}", mart_db=f"mart_{token}")


def write_mart(spark: SparkSession, store: tables.Store, raw: DataFrame | Mart | None = None) -> tuple[str, dict[str, str], DataFrame]:
    """Build the mart of RAW, or take a built one, and write its five tables to a new run that nobody sees yet.

    Returns the run, the tables' locations, and one row per table with its row count.
    """
    mart = raw if isinstance(raw, Mart) else build_mart(tables.raw(spark, store) if raw is None else raw)
    frames = {t: mart.dimension(t) for t in MART_TABLES if t != ACTIVITY.fact_table}
    frames[ACTIVITY.fact_table] = mart.fact
    run = tables.new_run_id()
    locations = tables.write_run(store, run, frames)
    counts = [(t, mart.dims[t].rows) for t in MART_TABLES if t != ACTIVITY.fact_table]
    counts.append((ACTIVITY.fact_table, spark.read.parquet(locations[ACTIVITY.fact_table]).count()))
    return run, locations, spark.createDataFrame(counts, "table_name string, n_rows bigint")


def rebuild_mart(spark: SparkSession, store: tables.Store, raw: DataFrame | Mart | None = None) -> DataFrame:
    """Fully rebuild the four dimensions and the fact from RAW and publish them together.

    Returns one row per written table with its row count. A non-numeric year or
    measure fails the job before anything is published.
    """
    run, locations, counts = write_mart(spark, store, raw)
    tables.commit_run(spark, store, run, locations)
    return counts


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def _published(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Build one dimension of the given RAW, publish it as ``table`` and read it back by name.

    Bounded dimensions are built together in their single pass; the student dimension
    on its own.
    """
    staging = typed_staging(_raw(spark, tables_dir))
    dim = ACTIVITY.dimension(table)
    group = [dim] if dim.large else [d for d in ACTIVITY.dimensions if not d.large]
    built = build_dimensions(staging, group)[table]
    store = scratch_store(spark, table)
    tables.publish(spark, store, {table: built.frame})
    return tables.table(spark, store.mart_name(table))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School-year dimension, written as table dim_tiempo."""
    return _published(spark, tables_dir, "dim_tiempo")


def dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography dimension of recoded pairs, written as table dim_geografica."""
    return _published(spark, tables_dir, "dim_geografica")


def dim_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Educational-context dimension, written as table dim_contexto."""
    return _published(spark, tables_dir, "dim_contexto")


def dim_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student dimension of (id, sex) pairs, written as table dim_estudiante."""
    return _published(spark, tables_dir, "dim_estudiante")


def rebuild_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the mart from the given RAW into a fresh store; one row per table with its count."""
    store = scratch_store(spark, "rebuild")
    return rebuild_mart(spark, store, _raw(spark, tables_dir))


def fact_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity fact, rebuilt with its dimensions and read back as table fact_actividad."""
    store = scratch_store(spark, "fact")
    rebuild_mart(spark, store, _raw(spark, tables_dir))
    return tables.table(spark, store.mart_name(ACTIVITY.fact_table))


def fact_partitioned_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity fact stored with one folder per school-year key, read back in the fact's order.

    Year filters on the stored table read only their folders (partition pruning); a
    NULL key is a folder of its own. Rows are range-partitioned on (year key, student
    key) before the write, so a year -- a large share of all rows -- spreads over many
    tasks while each task still writes about one file, clustered by student.
    """
    fact = build_mart(_raw(spark, tables_dir)).fact
    store = scratch_store(spark, "by_year")
    location = f"{store.root}/mart/fact_actividad_por_anio"
    clustering = [F.asc_nulls_last("sk_tiempo"), F.asc_nulls_last("sk_estudiante")]
    fact.repartitionByRange(*clustering).write.partitionBy("sk_tiempo").parquet(location)
    schema = T.StructType([T.StructField(c, fact.schema[c].dataType, True) for c in fact.columns])
    return spark.read.schema(schema).parquet(location).select(*fact.columns)


def fact_activity_recode_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact whose geography lookup recodes the sentinel on the fact side too."""
    return build_mart(_raw(spark, tables_dir), FactOptions(recode_lookups=True)).fact


def fact_activity_match_all_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact whose student lookup matches id and sex null-safely: one fact per RAW row."""
    return build_mart(_raw(spark, tables_dir), FactOptions(match_all_attributes=True)).fact


def fact_activity_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact whose lookups compare NULL equal to NULL."""
    return build_mart(_raw(spark, tables_dir), FactOptions(null_safe=True)).fact


def fact_activity_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact with all three corrections: exactly one fact per RAW row, no NULL key."""
    return build_mart(_raw(spark, tables_dir), ALL_CORRECTIONS).fact


def _lookup(spark: SparkSession, tables_dir: str, table: str, shown: list) -> DataFrame:
    staging = typed_staging(_raw(spark, tables_dir))
    dim = ACTIVITY.dimension(table)
    group = [dim] if dim.large else [d for d in ACTIVITY.dimensions if not d.large]
    built = build_dimensions(staging, group)[table]
    return lookup_dimension(staging, built, FactOptions()).select(*shown, dim.key)


def lookup_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student key by id alone; ids with several sex values repeat their rows."""
    return _lookup(spark, tables_dir, "dim_estudiante", ["id_persona", "sexo"])


def lookup_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School-year key by integer year; a NULL year gets a NULL key."""
    return _lookup(spark, tables_dir, "dim_tiempo", ["anio_lectivo"])


def lookup_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography key by the unrecoded pair; sentinel and NULL rows get a NULL key."""
    return _lookup(spark, tables_dir, "dim_geografica", ["departamento", "zona"])


def lookup_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context key on all four attributes."""
    return _lookup(spark, tables_dir, "dim_contexto", ["subsistema", "ciclo", "grado", "contexto"])


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of RAW and the five mart tables after a full rebuild."""
    raw = _raw(spark, tables_dir)
    store = scratch_store(spark, "counts")
    counts = rebuild_mart(spark, store, raw)
    raw_count = spark.createDataFrame([("raw", raw.count())], "table_name string, n_rows bigint")
    return raw_count.unionByName(counts)


def fact_null_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows lacking each dimension key, with the total fact rows."""
    fact = build_mart(_raw(spark, tables_dir)).fact
    keys = [ACTIVITY.dimension(t).key for t in ACTIVITY.dimension_order]
    totals = fact.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(k).isNull()).alias(k) for k in keys],
    )
    stacked = ", ".join(f"'{k}', `{k}`" for k in keys)
    return totals.select(
        F.expr(f"stack({len(keys)}, {stacked}) AS (key_name, n_null)"), F.col("n_rows")
    ).select("key_name", F.col("n_null").cast("bigint"), F.col("n_rows").cast("bigint"))


def fact_inflation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW against fact: row counts and CREA-days sums, exposing the student-lookup inflation."""
    raw = _raw(spark, tables_dir)
    fact = build_mart(raw, attributes=()).wide
    raw_side = typed_staging(raw).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.sum("crea_dias_ingreso").alias("raw_crea_dias")
    )
    fact_side = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("crea_dias_ingreso").alias("fact_crea_dias"))
    return raw_side.crossJoin(fact_side).select(
        F.col("raw_rows").cast("bigint"), F.col("fact_rows").cast("bigint"), "raw_crea_dias", "fact_crea_dias"
    )


def key_use(mart: Mart) -> DataFrame:
    """Each key of a dimension or of the facts: table_name, sk, member, n_members and n_facts.

    ``member`` holds the attributes as text. The fact is read once for all dimensions, and its
    keys are counted before they meet the members, so that no task sorts facts.
    """
    keys = [F.struct(F.lit(t).alias("table_name"), F.col(d.spec.key).alias("sk")) for t, d in mart.dims.items()]
    used = mart.fact.select(F.inline(F.array(*keys))).where("sk IS NOT NULL")
    used = used.groupBy("table_name", "sk").agg(F.count("*").alias("n_facts"))
    both = used.selectExpr("table_name", "sk", "CAST(NULL AS STRING) AS member", "0 AS n_members", "n_facts")
    for table, built in mart.dims.items():
        texts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in built.spec.attributes]
        members = built.frame.select(
            F.lit(table).alias("table_name"),
            F.col(built.spec.key).alias("sk"),
            F.concat_ws("|", *texts).alias("member"),
            F.lit(1).alias("n_members"),
            F.lit(0).alias("n_facts"),
        )
        both = both.unionByName(members)
    sums = [F.sum(c).alias(c) for c in ("n_members", "n_facts")]
    return both.groupBy("table_name", "sk").agg(F.max("member").alias("member"), *sums)


def check_references(mart: Mart) -> DataFrame:
    """Per dimension: member count, key range, distinct keys, and facts whose key has no member."""
    known = F.col("n_members") > 0
    found = key_use(mart).groupBy("table_name").agg(
        F.sum("n_members").alias("n_members"),
        F.min(F.when(known, F.col("sk"))).alias("min_sk"),
        F.max(F.when(known, F.col("sk"))).alias("max_sk"),
        F.count_if(known).alias("n_distinct_sk"),
        F.sum(F.when(~known, F.col("n_facts"))).alias("n_dangling"),
    )
    names = mart.wide.sparkSession.createDataFrame([(t,) for t in mart.dims], "table_name string")
    return names.join(found, "table_name", "left").na.fill(0, ["n_members", "n_distinct_sk", "n_dangling"])


def orphan_members(mart: Mart) -> DataFrame:
    """Dimension members no fact row points to, with their attributes as text."""
    return key_use(mart).where("n_members > 0 AND n_facts = 0").select("table_name", "sk", "member")


def referential_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The references of a mart that is published and then read back from its tables."""
    store = scratch_store(spark, "references")
    rebuild_mart(spark, store, _raw(spark, tables_dir))
    return check_references(load_mart(spark, store))


def orphan_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension members of the given RAW that no fact row points to."""
    return orphan_members(build_mart(_raw(spark, tables_dir)))


def activity_at_stated_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts collapsed to one row per student, year, context and geography key."""
    fact = build_mart(_raw(spark, tables_dir)).fact
    keys = ["sk_estudiante", "sk_tiempo", "sk_contexto", "sk_geografica"]
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_facts"), *[F.sum(m).alias(m) for m in ACTIVITY.measures]
    )


# The mart as SQL over the RAW table actividad_estudiantes, for checking the Spark
# build against an independent engine: each dimension is its distinct members
# numbered in binary order, NULLs last, and the fact joins them by the original rules.
MART_SQL = """
WITH dim_tiempo AS (
  SELECT row_number() OVER (ORDER BY anio_lectivo NULLS LAST) AS sk_tiempo, anio_lectivo
  FROM (SELECT DISTINCT CAST(anio_lectivo AS INTEGER) AS anio_lectivo FROM actividad_estudiantes)
), dim_geografica AS (
  SELECT row_number() OVER (ORDER BY departamento NULLS LAST, zona NULLS LAST) AS sk_geografica, departamento, zona
  FROM (SELECT DISTINCT
          CASE WHEN departamento = 'Sin Datos' THEN 'Sin Dato' ELSE departamento END AS departamento,
          CASE WHEN zona = 'Sin Datos' THEN 'Sin Dato' ELSE zona END AS zona
        FROM actividad_estudiantes)
), dim_contexto AS (
  SELECT row_number() OVER (ORDER BY subsistema NULLS LAST, ciclo NULLS LAST, grado NULLS LAST, contexto NULLS LAST)
           AS sk_contexto, subsistema, ciclo, grado, contexto
  FROM (SELECT DISTINCT subsistema, ciclo, grado, contexto FROM actividad_estudiantes)
), dim_estudiante AS (
  SELECT row_number() OVER (ORDER BY id_persona NULLS LAST, sexo NULLS LAST) AS sk_estudiante, id_persona, sexo
  FROM (SELECT DISTINCT id_persona, sexo FROM actividad_estudiantes)
), fact_actividad AS (
  SELECT e.sk_estudiante, t.sk_tiempo, g.sk_geografica, c.sk_contexto,
         CAST(r.crea_dias_ingreso AS DOUBLE) AS crea_dias_ingreso,
         CAST(r.crea_entregas_tareas AS DOUBLE) AS crea_entregas_tareas,
         CAST(r.crea_comentarios AS DOUBLE) AS crea_comentarios,
         CAST(r.crea_acciones_totales AS DOUBLE) AS crea_acciones_totales,
         CAST(r.matific_dias_ingreso AS DOUBLE) AS matific_dias_ingreso,
         CAST(r.matific_episodios AS DOUBLE) AS matific_episodios,
         CAST(r.biblioteca_dias_ingreso AS DOUBLE) AS biblioteca_dias_ingreso,
         CAST(r.biblioteca_prestamos AS DOUBLE) AS biblioteca_prestamos
  FROM actividad_estudiantes r
  LEFT JOIN dim_estudiante e ON r.id_persona = e.id_persona
  LEFT JOIN dim_tiempo t ON CAST(r.anio_lectivo AS INTEGER) = t.anio_lectivo
  LEFT JOIN dim_geografica g ON r.departamento = g.departamento AND r.zona = g.zona
  LEFT JOIN dim_contexto c ON r.subsistema = c.subsistema AND r.ciclo = c.ciclo
                          AND r.grado = c.grado AND r.contexto = c.contexto
)
"""


DIM_TIME_SQL = "SELECT sk_tiempo, anio_lectivo FROM dim_tiempo"
DIM_GEOGRAPHY_SQL = "SELECT sk_geografica, departamento, zona FROM dim_geografica"
DIM_CONTEXT_SQL = "SELECT sk_contexto, subsistema, ciclo, grado, contexto FROM dim_contexto"
DIM_STUDENT_SQL = "SELECT sk_estudiante, id_persona, sexo FROM dim_estudiante"
FACT_ACTIVITY_SQL = "SELECT * FROM fact_actividad"

LOOKUP_STUDENT_SQL = """
SELECT r.id_persona, r.sexo, e.sk_estudiante
FROM actividad_estudiantes r LEFT JOIN dim_estudiante e ON r.id_persona = e.id_persona
"""
LOOKUP_TIME_SQL = """
SELECT CAST(r.anio_lectivo AS INTEGER) AS anio_lectivo, t.sk_tiempo
FROM actividad_estudiantes r LEFT JOIN dim_tiempo t ON CAST(r.anio_lectivo AS INTEGER) = t.anio_lectivo
"""
LOOKUP_GEOGRAPHY_SQL = """
SELECT r.departamento, r.zona, g.sk_geografica
FROM actividad_estudiantes r LEFT JOIN dim_geografica g ON r.departamento = g.departamento AND r.zona = g.zona
"""
LOOKUP_CONTEXT_SQL = """
SELECT r.subsistema, r.ciclo, r.grado, r.contexto, c.sk_contexto
FROM actividad_estudiantes r LEFT JOIN dim_contexto c
  ON r.subsistema = c.subsistema AND r.ciclo = c.ciclo AND r.grado = c.grado AND r.contexto = c.contexto
"""

_MEASURES_SQL = ", ".join(f"CAST(r.{m} AS DOUBLE) AS {m}" for m in ACTIVITY.measures)

FACT_ACTIVITY_CORRECTED_SQL = f"""
SELECT e.sk_estudiante, t.sk_tiempo, g.sk_geografica, c.sk_contexto, {_MEASURES_SQL}
FROM actividad_estudiantes r
LEFT JOIN dim_estudiante e ON r.id_persona IS NOT DISTINCT FROM e.id_persona AND r.sexo IS NOT DISTINCT FROM e.sexo
LEFT JOIN dim_tiempo t ON CAST(r.anio_lectivo AS INTEGER) IS NOT DISTINCT FROM t.anio_lectivo
LEFT JOIN dim_geografica g
  ON (CASE WHEN r.departamento = 'Sin Datos' THEN 'Sin Dato' ELSE r.departamento END) IS NOT DISTINCT FROM g.departamento
 AND (CASE WHEN r.zona = 'Sin Datos' THEN 'Sin Dato' ELSE r.zona END) IS NOT DISTINCT FROM g.zona
LEFT JOIN dim_contexto c ON r.subsistema IS NOT DISTINCT FROM c.subsistema AND r.ciclo IS NOT DISTINCT FROM c.ciclo
  AND r.grado IS NOT DISTINCT FROM c.grado AND r.contexto IS NOT DISTINCT FROM c.contexto
"""

FACT_ACTIVITY_NULL_SAFE_SQL = f"""
SELECT e.sk_estudiante, t.sk_tiempo, g.sk_geografica, c.sk_contexto, {_MEASURES_SQL}
FROM actividad_estudiantes r
LEFT JOIN dim_estudiante e ON r.id_persona IS NOT DISTINCT FROM e.id_persona
LEFT JOIN dim_tiempo t ON CAST(r.anio_lectivo AS INTEGER) IS NOT DISTINCT FROM t.anio_lectivo
LEFT JOIN dim_geografica g ON r.departamento IS NOT DISTINCT FROM g.departamento AND r.zona IS NOT DISTINCT FROM g.zona
LEFT JOIN dim_contexto c ON r.subsistema IS NOT DISTINCT FROM c.subsistema AND r.ciclo IS NOT DISTINCT FROM c.ciclo
  AND r.grado IS NOT DISTINCT FROM c.grado AND r.contexto IS NOT DISTINCT FROM c.contexto
"""

FACT_ACTIVITY_MATCH_ALL_ATTRIBUTES_SQL = f"""
SELECT e.sk_estudiante, t.sk_tiempo, g.sk_geografica, c.sk_contexto, {_MEASURES_SQL}
FROM actividad_estudiantes r
LEFT JOIN dim_estudiante e ON r.id_persona IS NOT DISTINCT FROM e.id_persona AND r.sexo IS NOT DISTINCT FROM e.sexo
LEFT JOIN dim_tiempo t ON CAST(r.anio_lectivo AS INTEGER) = t.anio_lectivo
LEFT JOIN dim_geografica g ON r.departamento = g.departamento AND r.zona = g.zona
LEFT JOIN dim_contexto c ON r.subsistema = c.subsistema AND r.ciclo = c.ciclo
  AND r.grado = c.grado AND r.contexto = c.contexto
"""

FACT_ACTIVITY_RECODE_LOOKUPS_SQL = f"""
SELECT e.sk_estudiante, t.sk_tiempo, g.sk_geografica, c.sk_contexto, {_MEASURES_SQL}
FROM actividad_estudiantes r
LEFT JOIN dim_estudiante e ON r.id_persona = e.id_persona
LEFT JOIN dim_tiempo t ON CAST(r.anio_lectivo AS INTEGER) = t.anio_lectivo
LEFT JOIN dim_geografica g
  ON (CASE WHEN r.departamento = 'Sin Datos' THEN 'Sin Dato' ELSE r.departamento END) = g.departamento
 AND (CASE WHEN r.zona = 'Sin Datos' THEN 'Sin Dato' ELSE r.zona END) = g.zona
LEFT JOIN dim_contexto c ON r.subsistema = c.subsistema AND r.ciclo = c.ciclo
  AND r.grado = c.grado AND r.contexto = c.contexto
"""

ROW_COUNTS_SQL = """
SELECT 'raw' AS table_name, count(*) AS n_rows FROM actividad_estudiantes
UNION ALL SELECT 'dim_tiempo', count(*) FROM dim_tiempo
UNION ALL SELECT 'dim_geografica', count(*) FROM dim_geografica
UNION ALL SELECT 'dim_contexto', count(*) FROM dim_contexto
UNION ALL SELECT 'dim_estudiante', count(*) FROM dim_estudiante
UNION ALL SELECT 'fact_actividad', count(*) FROM fact_actividad
"""

REBUILD_MART_SQL = """
SELECT 'dim_tiempo' AS table_name, count(*) AS n_rows FROM dim_tiempo
UNION ALL SELECT 'dim_geografica', count(*) FROM dim_geografica
UNION ALL SELECT 'dim_contexto', count(*) FROM dim_contexto
UNION ALL SELECT 'dim_estudiante', count(*) FROM dim_estudiante
UNION ALL SELECT 'fact_actividad', count(*) FROM fact_actividad
"""

FACT_NULL_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_name, count(*) - count({k}) AS n_null, count(*) AS n_rows FROM fact_actividad"
    for k in ("sk_estudiante", "sk_tiempo", "sk_geografica", "sk_contexto")
)

FACT_INFLATION_AUDIT_SQL = """
SELECT (SELECT count(*) FROM actividad_estudiantes) AS raw_rows,
       (SELECT count(*) FROM fact_actividad) AS fact_rows,
       (SELECT sum(CAST(crea_dias_ingreso AS DOUBLE)) FROM actividad_estudiantes) AS raw_crea_dias,
       (SELECT sum(crea_dias_ingreso) FROM fact_actividad) AS fact_crea_dias
"""

ACTIVITY_AT_STATED_GRAIN_SQL = """
SELECT sk_estudiante, sk_tiempo, sk_contexto, sk_geografica, count(*) AS n_facts,
       sum(crea_dias_ingreso) AS crea_dias_ingreso, sum(crea_entregas_tareas) AS crea_entregas_tareas,
       sum(crea_comentarios) AS crea_comentarios, sum(crea_acciones_totales) AS crea_acciones_totales,
       sum(matific_dias_ingreso) AS matific_dias_ingreso, sum(matific_episodios) AS matific_episodios,
       sum(biblioteca_dias_ingreso) AS biblioteca_dias_ingreso, sum(biblioteca_prestamos) AS biblioteca_prestamos
FROM fact_actividad GROUP BY 1, 2, 3, 4
"""

REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_members, (SELECT min({k}) FROM {t}) AS min_sk,
       (SELECT max({k}) FROM {t}) AS max_sk, (SELECT count(DISTINCT {k}) FROM {t}) AS n_distinct_sk,
       (SELECT count(*) FROM fact_actividad f WHERE f.{k} IS NOT NULL AND f.{k} NOT IN (SELECT {k} FROM {t})) AS n_dangling"""
    for t, k in (
        ("dim_tiempo", "sk_tiempo"),
        ("dim_geografica", "sk_geografica"),
        ("dim_contexto", "sk_contexto"),
        ("dim_estudiante", "sk_estudiante"),
    )
)

ORPHAN_DIMENSION_MEMBERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {k} AS sk, concat_ws('|', {", ".join(f"coalesce(CAST({a} AS VARCHAR), 'NULL')" for a in attrs)}) AS member
FROM {t} WHERE {k} NOT IN (SELECT {k} FROM fact_actividad WHERE {k} IS NOT NULL)"""
    for t, k, attrs in (
        ("dim_tiempo", "sk_tiempo", ("anio_lectivo",)),
        ("dim_geografica", "sk_geografica", ("departamento", "zona")),
        ("dim_contexto", "sk_contexto", ("subsistema", "ciclo", "grado", "contexto")),
        ("dim_estudiante", "sk_estudiante", ("id_persona", "sexo")),
    )
)
