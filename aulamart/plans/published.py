"""Jobs over published marts: reading them, comparing rebuilds, and letting only complete ones through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.activity import ACTIVITY, MART_TABLES, MEASURES, RAW_COLUMNS, RAW_TABLE, YEAR
from aulamart.functions.casts import typed_staging
from aulamart.functions.recode import apply_recodes
from aulamart.functions.text import folded
from aulamart.model import ALL_CORRECTIONS, FactOptions
from aulamart.operators.dimension import BuiltDimension, all_members
from aulamart.operators.fact import build_fact
from aulamart.operators.joins import find_hot_keys, left_lookup, may_broadcast
from aulamart.operators.star import with_attributes
from aulamart.plans.incremental import new_members
from aulamart.plans.mart import Mart, build_mart, load_mart, rebuild_mart, scratch_store, write_mart
from aulamart.plans.quality import VARIANT_COLUMNS
from aulamart.session import ensure_checkpointing
from aulamart.sources import tables
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines

ATTRIBUTES = (*ACTIVITY.dimension("dim_estudiante").attributes, YEAR, "departamento", "zona", "subsistema", "ciclo", "grado", "contexto")
DRIFT_ATTRIBUTES = (YEAR, "departamento", "zona", "subsistema", "ciclo", "grado", "contexto", "id_persona", "sexo")
SPELLINGS_TABLE = "grafias_unificadas"
BY_STUDENT = {"dim_estudiante": "estudiantes_por_clave", "fact_actividad": "actividad_por_estudiante"}


def readable_facts(mart: Mart) -> DataFrame:
    """One row per fact: the attributes of the members that its keys point to, then its measures."""
    return with_attributes(mart.fact, mart.dims, mart.star, ATTRIBUTES).select(*ATTRIBUTES, *MEASURES)


def member_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The dimension members that only one of two versions of RAW has.

    Returns table_name, all attributes (NULL where they belong to another dimension) and ``cambio``:
    ``alta`` for members of the later version alone, ``baja`` for those of the earlier.
    """
    sides = []
    for raw, is_later in ((earlier, False), (later, True)):
        members, ids = all_members(typed_staging(raw), ACTIVITY.dimensions)
        table = F.coalesce(*[F.when(F.col(members.columns[-1]) == i, F.lit(t)) for t, i in ids.items()])
        sides.append(members.select(table.alias("table_name"), *DRIFT_ATTRIBUTES, F.lit(is_later).alias("later")))
    # Grouping takes NULL as equal to NULL, which a join on equality would not.
    found = sides[0].union(sides[1]).groupBy("table_name", *DRIFT_ATTRIBUTES)
    found = found.agg(F.min("later").alias("first"), F.max("later").alias("last")).where("first = last")
    return found.select("table_name", *DRIFT_ATTRIBUTES, F.when(F.col("last"), "alta").otherwise("baja").alias("cambio"))


def refresh_published(
    spark: SparkSession, store: tables.Store, rows: DataFrame, options: FactOptions = ALL_CORRECTIONS, most_runs: int = 50
) -> DataFrame:
    """Extend the published mart with the facts and members of new RAW rows; older RAW rows are not read.

    Only what is new is written: published members keep their keys, and published facts stay where
    they are. After ``most_runs`` refreshes a table is written whole again, so that it never lies
    in more folders than that. All five tables change for readers together, or none does if a write
    fails. One refresh runs at a time, and rows given twice count twice. Returns table_name and
    n_rows, the rows that each table gained.
    """
    published = tables.latest_run(spark, store, MART_TABLES)
    mart, staging, run = load_mart(spark, store, locations=published), typed_staging(rows), tables.new_run_id()
    locations, gained = {}, []

    def add(table: str, new: DataFrame) -> DataFrame:
        if published[table].count(",") + 1 < most_runs:
            written = tables.write_run(store, run, {table: new})[table]
            locations[table] = tables.extended_location(store, published[table], run, table)
            return spark.read.parquet(written)
        old = spark.read.parquet(published[table])
        locations[table] = tables.write_run(store, run, {table: old.unionByName(new)})[table]
        return new

    dims = {}
    for table, dim in mart.dims.items():
        members, n_new = new_members(dim, staging)
        add(table, members)
        gained.append((table, n_new))
        dims[table] = BuiltDimension(dim.spec, spark.read.parquet(locations[table]), dim.rows + n_new)
    facts = build_fact(staging, dims, mart.star, options)
    gained.append((mart.star.fact_table, add(mart.star.fact_table, facts).count()))
    tables.commit_run(spark, store, run, locations)
    return spark.createDataFrame(gained, "table_name string, n_rows bigint")


def _facts_by_year(mart: Mart, name: str) -> DataFrame:
    counted = mart.fact.groupBy("sk_tiempo").agg(F.count("*").alias("n"))
    years = counted.join(mart.dimension("dim_tiempo"), "sk_tiempo", "left")
    columns = [F.col("n") if c == name else F.lit(0).cast("long") for c in ("n_publicado", "n_nuevo")]
    return years.select(YEAR, *[c.alias(n) for c, n in zip(columns, ("n_publicado", "n_nuevo"), strict=True)])


def publish_if_complete(spark: SparkSession, store: tables.Store) -> DataFrame:
    """Rebuild the mart from RAW, and publish it only if no school year has fewer facts than before.

    Readers see nothing of the rebuild until it is accepted, and a rejected one leaves the
    published mart as it was. Returns each year's n_publicado and n_nuevo, and ``publicado``.
    """
    run, locations, _ = write_mart(spark, store)
    both = _facts_by_year(load_mart(spark, store), "n_publicado")
    both = both.union(_facts_by_year(load_mart(spark, store, locations=locations), "n_nuevo"))
    years = both.groupBy(YEAR).agg(F.sum("n_publicado").alias("n_publicado"), F.sum("n_nuevo").alias("n_nuevo")).collect()
    complete = all(row["n_nuevo"] >= row["n_publicado"] for row in years)
    if complete:
        tables.commit_run(spark, store, run, locations)
    rows = [(*row, complete) for row in years]
    return spark.createDataFrame(rows, f"{YEAR} int, n_publicado bigint, n_nuevo bigint, publicado boolean")


def remaining_rebuilds(spark: SparkSession, store: tables.Store) -> DataFrame:
    """The stored rebuilds with the rows of each mart table, and whether readers get them by the usual name."""
    current = tables.latest_run(spark, store, MART_TABLES)
    rows = [
        (row["number"], row["table_name"], spark.read.parquet(row["location"]).count(), row["location"] == current[row["table_name"]])
        for row in tables.published_runs(spark, store).where(F.col("table_name").isin(*MART_TABLES)).collect()
    ]
    return spark.createDataFrame(rows, "rebuild int, table_name string, n_rows bigint, vigente boolean")


def common_spellings(rows: DataFrame) -> DataFrame:
    """The values to replace in each descriptive column: column_name, valor, nuevo.

    Values that differ only by case, edge spaces or Unicode form are spellings of one value. All become
    the one that most rows hold, ties going to the first in binary order.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("valor")) for c in VARIANT_COLUMNS]))
    counted = rows.select(values.alias("v")).groupBy("v.column_name", "v.valor").agg(F.count("*").alias("n"))
    # Without the checkpoint, Spark folds the value of every row to find those that a join could match.
    ensure_checkpointing(rows.sparkSession)
    counted = counted.where("valor IS NOT NULL").checkpoint().withColumn("plegado", folded(F.col("valor")))
    best = counted.groupBy("column_name", "plegado").agg(F.min(F.struct(-F.col("n"), "valor"))["valor"].alias("nuevo"))
    return counted.join(best, ["column_name", "plegado"]).where("valor <> nuevo").select("column_name", "valor", "nuevo")


def publish_unified(spark: SparkSession, store: tables.Store, raw: DataFrame) -> Mart:
    """Publish a mart of ``raw`` in which each descriptive value has one spelling, and the replaced ones.

    Every RAW row gives one fact. RAW itself keeps its text.
    """
    raw = apply_recodes(raw, ACTIVITY.dimension("dim_geografica").recodes)
    tables.publish(spark, store, {SPELLINGS_TABLE: common_spellings(raw)})
    spellings = tables.table(spark, store.mart_name(SPELLINGS_TABLE))
    rows = {row["column_name"]: row["n"] for row in spellings.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    for column, n in rows.items():
        members = spellings.where(F.col("column_name") == column).select(F.col("valor").alias(column), "nuevo")
        hot = None if may_broadcast(raw, n) else find_hot_keys(raw.select(column), [column], include_null=False)
        raw = left_lookup(raw, members, "nuevo", [column], member_rows=n, hot=hot)
        raw = raw.withColumn(column, F.coalesce("nuevo", column)).drop("nuevo")
    # A rebuild reads its rows twice. Stored once, they are looked up once.
    unified = tables.write_run(store, tables.new_run_id(), {RAW_TABLE: raw.select(*RAW_COLUMNS)})[RAW_TABLE]
    rebuild_mart(spark, store, build_mart(spark.read.parquet(unified), ALL_CORRECTIONS))
    return load_mart(spark, store)


def store_by_student(spark: SparkSession, store: tables.Store, mart: Mart, buckets: int | None = None) -> None:
    """Store students and their facts in buckets of the student key, so that neither is shuffled to meet.

    A student with more facts than an even share of a bucket has them in several ``parte``, from 1;
    all others are in part 0. Facts without a student are dealt over the parts too.
    """
    key = ACTIVITY.dimension("dim_estudiante").key
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = find_hot_keys(mart.fact.select(key), [key], include_null=False)
    splits = hot.columns[-1]
    part = F.pmod(F.xxhash64(*MEASURES, "sk_tiempo", "sk_geografica", "sk_contexto"), F.coalesce(splits, F.lit(buckets)))
    dealt = F.when(F.col(splits).isNotNull() | F.col(key).isNull(), part + 1).otherwise(0).cast("int")
    facts = mart.fact.join(F.broadcast(hot), key, "left").withColumn("parte", dealt).drop(splits)
    students = mart.dimension("dim_estudiante").withColumn("parte", F.lit(0))
    run = tables.new_run_id()
    for table, frame in (("dim_estudiante", students), ("fact_actividad", facts)):
        name = BY_STUDENT[table]
        writer = frame.repartition(buckets, key, "parte").write.bucketBy(buckets, key, "parte").sortBy(key)
        writer.option("path", store.run_location(run, name)).saveAsTable(store.mart_name(name), format="parquet", mode="overwrite")


def lifetime_use(spark: SparkSession, store: tables.Store, years: DataFrame) -> DataFrame:
    """Each student's facts, first and last school year and summed measures, from the stored buckets.

    Facts meet their students bucket by bucket. Only the sums of students with several parts are shuffled.
    """
    student = ACTIVITY.dimension("dim_estudiante")
    facts = spark.table(store.mart_name(BY_STUDENT["fact_actividad"])).join(F.broadcast(years), "sk_tiempo", "left")
    totals = [F.count("*").alias("n_facts"), F.min(YEAR).alias("desde"), F.max(YEAR).alias("hasta"), *[F.sum(m).alias(m) for m in MEASURES]]
    names = ["n_facts", "desde", "hasta", *MEASURES]
    one = facts.where("parte = 0").groupBy(student.key, "parte").agg(*totals)
    # No more students than shares of the fact have several parts.
    several = facts.where(f"parte > 0 AND {student.key} IS NOT NULL").groupBy(student.key).agg(*totals)
    several = several.select(student.key, F.struct(*names).alias("several"))
    students = spark.table(store.mart_name(BY_STUDENT["dim_estudiante"]))
    found = students.join(one, [student.key, "parte"], "left").join(F.broadcast(several), student.key, "left")
    sums = {n: F.when(F.col("several").isNotNull(), F.col("several")[n]).otherwise(F.col(n)) for n in names}
    sums["n_facts"] = F.coalesce(sums["n_facts"], F.lit(0))
    return found.select(student.key, *student.attributes, *[c.alias(n) for n, c in sums.items()])


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE)


def read_published_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable row per fact, joined in a new session from the five stored tables alone."""
    store = scratch_store(spark, "published")
    rebuild_mart(spark, store, _raw(spark, tables_dir))
    return readable_facts(load_mart(spark.newSession(), store))


def refresh_published_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable row per fact of a stored mart that another session extended with the landed files alone."""
    store = scratch_store(spark, "refreshed")
    rebuild_mart(spark, store, build_mart(_raw(spark, tables_dir), ALL_CORRECTIONS))
    later = spark.newSession()
    refresh_published(later, store, parse_landing_lines(read_table(later, tables_dir, "landing_lineas")))
    return readable_facts(load_mart(spark, store))


def dimension_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension members that appear or disappear when RAW is reloaded from the landing area."""
    return member_drift(_raw(spark, tables_dir), parse_landing_lines(read_table(spark, tables_dir, "landing_lineas")))


def mart_with_unified_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable row per RAW row from a mart without spelling variants."""
    store = scratch_store(spark, "spellings")
    return readable_facts(publish_unified(spark, store, _raw(spark, tables_dir)))


def student_lifetime_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's platform use over all school years, from tables stored by student."""
    store = scratch_store(spark, "by-student")
    rebuild_mart(spark, store, _raw(spark, tables_dir))
    mart = load_mart(spark, store)
    store_by_student(spark, store, mart)
    return lifetime_use(spark, store, mart.dimension("dim_tiempo"))


_SUMS = ", ".join(f"sum(f.{m}) AS {m}" for m in MEASURES)
_KEPT = ", ".join(f"f.{m}" for m in MEASURES)
READ_PUBLISHED_MART_SQL = f"""
SELECT e.id_persona, e.sexo, t.anio_lectivo, g.departamento, g.zona, c.subsistema, c.ciclo, c.grado, c.contexto, {_KEPT}
FROM fact_actividad f LEFT JOIN dim_estudiante e USING (sk_estudiante) LEFT JOIN dim_tiempo t USING (sk_tiempo)
LEFT JOIN dim_geografica g USING (sk_geografica) LEFT JOIN dim_contexto c USING (sk_contexto)
"""
STUDENT_LIFETIME_USE_SQL = f"""
SELECT e.sk_estudiante, e.id_persona, e.sexo, count(f.sk_estudiante) AS n_facts,
       min(t.anio_lectivo) AS desde, max(t.anio_lectivo) AS hasta, {_SUMS}
FROM dim_estudiante e LEFT JOIN fact_actividad f USING (sk_estudiante) LEFT JOIN dim_tiempo t USING (sk_tiempo)
GROUP BY ALL
"""
