"""Students over the years: their placements, their latest records, and the risk that they leave.

The dimensions describe what a record says; these jobs follow a person from one school year to the
next. The placeholder id is a person like any other except where a job says otherwise. It holds a
large share of all rows, so rows are summed per person and year before anything is ordered, and
lookups by person split hot ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.activity import DIM_CONTEXT, DIM_GEOGRAPHY, MEASURES, RAW_TABLE, STAGING_COLUMNS, YEAR
from aulamart.functions.casts import typed_staging
from aulamart.functions.recode import apply_recodes
from aulamart.operators.joins import find_hot_keys, left_lookup, may_broadcast
from aulamart.operators.keys import key_order
from aulamart.plans.landing_audit import export_date
from aulamart.plans.mart import scratch_store
from aulamart.sources import tables
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines

PERSON = "id_persona"
PLACEHOLDER = "00000000"
PLACEMENT = ("subsistema", *DIM_GEOGRAPHY.attributes)
HISTORY_TABLE = "dim_estudiante_historia"
#: Columns whose equality makes two records describe the same activity.
ACTIVITY_KEY = (PERSON, YEAR, *DIM_CONTEXT.attributes, *DIM_GEOGRAPHY.attributes)
#: A group of students counts as if so many more had left at the rate of the group around it.
PRIOR_STUDENTS = 200


def placement_history(staging: DataFrame) -> DataFrame:
    """The spans of successive recorded years that each person spent in the same placement.

    A year's placement is the one that most of the person's rows hold, ties going to the first in
    binary order, NULLs last. Returns id_persona, desde, hasta, subsistema, departamento, zona,
    vigente and ``anios``, the recorded years of the span. Rows without a person or year are left out.
    """
    placed = apply_recodes(staging.select(PERSON, YEAR, *PLACEMENT), DIM_GEOGRAPHY.recodes).dropna(subset=[PERSON, YEAR])
    counted = placed.groupBy(PERSON, YEAR, *PLACEMENT).agg(F.count("*").alias("n")).repartition(PERSON)
    most = Window.partitionBy(PERSON, YEAR).orderBy(F.desc("n"), *key_order(PLACEMENT))
    yearly = counted.withColumn("place", F.row_number().over(most)).where("place = 1")
    yearly = yearly.select(PERSON, YEAR, F.struct(*PLACEMENT).alias("placement"))

    person = Window.partitionBy(PERSON)
    in_order = person.orderBy(YEAR)
    moved = ~F.col("placement").eqNullSafe(F.lag("placement").over(in_order))
    numbered = yearly.withColumns({"moved": moved.cast("int"), "last": F.max(YEAR).over(person)})
    numbered = numbered.withColumn("span", F.sum("moved").over(in_order))
    spans = numbered.groupBy(PERSON, "span").agg(
        F.min(YEAR).alias("desde"),
        F.max(YEAR).alias("hasta"),
        F.any_value("placement").alias("placement"),
        F.any_value("last").alias("last"),
        F.collect_list(YEAR).alias("anios"),
    )
    vigente = (F.col("hasta") == F.col("last")).alias("vigente")
    return spans.select(PERSON, "desde", "hasta", "placement.*", vigente, "anios")


def activity_with_history(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Every staging row with the span of its person that holds its year; without one, NULL."""
    columns = {c: f"of_span_{c}" for c in ("desde", *PLACEMENT)}
    years = history.withColumn(YEAR, F.explode("anios"))
    on, rows = (PERSON, YEAR), years.count()
    hot = None if may_broadcast(staging, rows) else find_hot_keys(staging.select(*on), on, include_null=False)
    found = left_lookup(staging, years, None, on, member_rows=rows, hot=hot, carry=columns)
    return found.select(*on, *[F.col(new).alias(c) for c, new in columns.items()], *MEASURES)


def latest_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Of the records that describe the same activity, the one exported last, whole.

    ``records`` are parsed landing records with archivo_id and linea, ``files`` the listing. Files
    without an export date in their name are oldest; then the later arrival, file id and line win.
    Records without a person, or with the placeholder id, replace nothing and all stay.
    """
    typed = apply_recodes(typed_staging(records, keep=["archivo_id", "linea"]), DIM_GEOGRAPHY.recodes)
    listed = files.select("archivo_id", "llegada", export_date(F.col("nombre")).alias("exported"))
    nobody = F.col(PERSON).isNull() | (F.col(PERSON) == PLACEHOLDER)
    # A record of nobody is a group of its own, which also keeps the placeholder from filling one task.
    own = F.when(nobody, F.struct("archivo_id", "linea"))
    newest = [F.desc_nulls_last("exported"), F.desc("llegada"), F.desc("archivo_id"), F.desc("linea")]
    order = Window.partitionBy(*ACTIVITY_KEY, "own").orderBy(*newest)
    ranked = typed.join(listed, "archivo_id").withColumn("own", own).withColumn("place", F.row_number().over(order))
    return ranked.where("place = 1").select("archivo_id", "linea", *STAGING_COLUMNS)


def leaving_risk(staging: DataFrame) -> DataFrame:
    """For the students of the last two school years, the estimated risk of being gone the year after.

    The estimate for a year comes from the students of the latest earlier year that has any, and
    whether they were there one year later. It is the share that left among those with as many
    earlier years (three or more count alike), then among those also in the same grade; small groups
    lean on the group around them. So nothing recorded after a year bears on its estimates.
    """
    known = staging.dropna(subset=[PERSON, YEAR])
    years = known.groupBy(PERSON, YEAR).agg(F.max("grado").alias("grado")).repartition(PERSON)
    in_order = Window.partitionBy(PERSON).orderBy(YEAR)
    before = F.least(F.row_number().over(in_order) - 1, F.lit(3))
    gone = ~F.coalesce(F.lead(YEAR).over(in_order) == F.col(YEAR) + 1, F.lit(False))
    years = years.withColumns({"before": before, "gone": gone.cast("int")})

    groups = years.groupBy(YEAR, "before", "grado").agg(F.count("*").alias("n"), F.sum("gone").alias("left"))
    # One row per school year: the year whose students tell about it.
    by_year = groups.select(YEAR).distinct()
    last = by_year.agg(F.max(YEAR).alias("last"))
    earlier = by_year.withColumn("learned", F.lag(YEAR).over(Window.orderBy(YEAR)))
    scored = earlier.join(F.broadcast(last), F.col(YEAR) >= F.col("last") - 1).select(YEAR, "learned")

    learned = groups.withColumnRenamed(YEAR, "learned")
    share, around = None, []
    for level in ([], ["before"], ["before", "grado"]):
        window = Window.partitionBy("learned", *level)
        n, left = F.sum("n").over(window), F.sum("left").over(window)
        share = left / n if share is None else (left + PRIOR_STUDENTS * F.col(around[-1])) / (n + PRIOR_STUDENTS)
        around.append(f"share_{len(level)}")
        learned = learned.withColumn(around[-1], share)
    # A group that the earlier year lacks takes the share of the group around it.
    whole = learned.groupBy("learned").agg(F.any_value("share_0").alias("share_0"))
    some = learned.groupBy("learned", "before").agg(F.any_value("share_1").alias("share_1"))
    students = years.join(F.broadcast(scored), YEAR).join(whole, "learned", "left").join(some, ["learned", "before"], "left")
    exact = learned.select(*[F.col(c).alias(f"of_{c}") for c in ("learned", "before", "grado")], "share_2")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("learned", "before", "grado")]
    students = students.join(exact, same, "left")
    return students.select(PERSON, YEAR, F.coalesce("share_2", "share_1", "share_0").alias("riesgo"))


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_staging(read_table(spark, tables_dir, RAW_TABLE))


def _stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = scratch_store(spark, "history")
    tables.publish(spark, store, {HISTORY_TABLE: placement_history(_staging(spark, tables_dir))})
    return tables.table(spark, store.mart_name(HISTORY_TABLE))


def student_placement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """During which school years each student stayed in the same subsystem, department and zone."""
    return placement_history(_staging(spark, tables_dir)).drop("anios")


def fact_activity_student_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity record with the placement that its student had in that school year.

    The history is published as a dimension of its own and read back from there.
    """
    return activity_with_history(_staging(spark, tables_dir), _stored_history(spark, tables_dir))


def upsert_latest_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per student, school year, context and geography, from all landing files."""
    records = parse_landing_lines(read_table(spark, tables_dir, "landing_lineas"))
    return latest_records(records, read_table(spark, tables_dir, "landing_archivos"))


def dropout_early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk that each student of the last two school years does not reappear in the next one."""
    return leaving_risk(_staging(spark, tables_dir))


_RECODED = ", ".join(f"CASE WHEN {c} = 'Sin Datos' THEN 'Sin Dato' ELSE {c} END AS {c}" for c in DIM_GEOGRAPHY.attributes)
STUDENT_PLACEMENT_HISTORY_SQL = f"""
WITH placed AS (
  SELECT id_persona, CAST(anio_lectivo AS INTEGER) AS anio, subsistema, {_RECODED}
  FROM actividad_estudiantes WHERE id_persona IS NOT NULL AND anio_lectivo IS NOT NULL
), yearly AS (
  SELECT * FROM (SELECT id_persona, anio, subsistema, departamento, zona, count(*) AS n FROM placed GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY id_persona, anio
    ORDER BY n DESC, subsistema NULLS LAST, departamento NULLS LAST, zona NULLS LAST) = 1
), moves AS (
  SELECT *, row_number() OVER w = 1 OR subsistema IS DISTINCT FROM lag(subsistema) OVER w
    OR departamento IS DISTINCT FROM lag(departamento) OVER w OR zona IS DISTINCT FROM lag(zona) OVER w AS moved
  FROM yearly WINDOW w AS (PARTITION BY id_persona ORDER BY anio)
), spans AS (
  SELECT *, sum(moved::INTEGER) OVER (PARTITION BY id_persona ORDER BY anio) AS span FROM moves
), history AS (
  SELECT id_persona, min(anio) AS desde, max(anio) AS hasta, subsistema, departamento, zona,
         max(span) = max(max(span)) OVER (PARTITION BY id_persona) AS vigente
  FROM spans GROUP BY id_persona, span, subsistema, departamento, zona
)
SELECT * FROM history
"""
_MEASURES_SQL = ", ".join(f"CAST(r.{m} AS DOUBLE) AS {m}" for m in MEASURES)
FACT_ACTIVITY_STUDENT_HISTORY_SQL = STUDENT_PLACEMENT_HISTORY_SQL.replace("SELECT * FROM history\n", f"""
SELECT r.id_persona, CAST(r.anio_lectivo AS INTEGER) AS anio_lectivo, h.desde, h.subsistema, h.departamento, h.zona, {_MEASURES_SQL}
FROM actividad_estudiantes r LEFT JOIN history h
  ON r.id_persona = h.id_persona AND CAST(r.anio_lectivo AS INTEGER) BETWEEN h.desde AND h.hasta
""")
