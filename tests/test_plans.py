"""Physical plans: built-in expressions only, no single-task numbering, only used joins."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from aulamart.activity import ACTIVITY, DIM_STUDENT, RAW_COLUMNS, RAW_SCHEMA
from aulamart.functions.casts import typed_staging
from aulamart.operators.dimension import build_dimension
from aulamart.operators.star import star_query
from aulamart.plans import analytics, mart, published, quality, staging, usage
from aulamart.plans.mart import build_mart
from aulamart.sources import files
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, folder):
    return read_table(spark, folder, "actividad_estudiantes").select(*RAW_COLUMNS)


def test_fact_runs_without_python(spark, sf0001):
    plan = _plan(build_mart(_raw(spark, sf0001)).fact)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_student_numbering_has_no_single_partition_exchange(spark, sf0001):
    built = build_dimension(typed_staging(_raw(spark, sf0001)), DIM_STUDENT)
    plan = _plan(built.frame)
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_star_query_joins_only_the_dimensions_it_uses(spark, sf0001, scratch):
    built = build_mart(_raw(spark, sf0001))
    built.fact.write.parquet(f"{scratch}/fact")
    stored = spark.read.parquet(f"{scratch}/fact")
    out = star_query(stored, built.dims, ACTIVITY, ["anio_lectivo", "subsistema"], [F.count(F.lit(1)).alias("n")])
    plan = _plan(out)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_projection_reads_only_its_columns(spark, sf0001):
    df = staging.project_columns(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id_persona:string,sexo:string>" in text


def test_top_students_are_limited_per_task_before_the_shuffle(spark, sf0001):
    df = usage.student_rank_within_grade(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


@pytest.mark.parametrize(
    "analysis",
    [
        analytics.use_by_year_subsystem,
        analytics.use_by_department_zone,
        analytics.use_by_context_quintile,
        analytics.use_by_grade,
        analytics.use_by_sex,
        analytics.rollup_year_subsystem_cycle,
        analytics.cube_department_zone_year,
        analytics.top_departments_by_crea_days,
        analytics.platform_correlation,
        analytics.primary_use_by_department,
        mart.fact_inflation_audit,
    ],
)
def test_analyses_number_no_students(spark, sf0001, monkeypatch, analysis):
    def refuse(*_):
        raise AssertionError("students were numbered")

    monkeypatch.setattr("aulamart.operators.dimension.range_keys", refuse)
    assert "sk_estudiante" not in _plan(analysis(spark, sf0001))


def test_orphans_take_one_pass_over_raw(spark, sf0001):
    assert _plan(mart.orphan_dimension_members(spark, sf0001)).count("FileScan parquet") == 1


def test_reach_does_not_multiply_facts(spark, sf0001):
    assert "Expand" not in _plan(analytics.platform_reach_by_year(spark, sf0001))


def _few_rows(spark):
    return spark.createDataFrame([[str(k)] * len(RAW_COLUMNS) for k in range(5)], RAW_SCHEMA)


def test_orphans_are_found_without_sorting_facts(spark):
    facts = _plan(mart.orphan_members(build_mart(_few_rows(spark)))).split("Union", 1)[1]
    assert "HashAggregate" in facts and "SortAggregate" not in facts


def test_code_for_typed_facts_is_small_enough_to_compile(spark, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        build_mart(_few_rows(spark)).fact.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM never compiles a method of more than 8000 bytes.
    assert sizes and max(sizes) < 8000, sizes


def _activity(spark, folder, rows):
    """A RAW table in one file: ``rows`` students of one grade, each with two equal rows."""
    ids = spark.range(rows).select(F.explode(F.array(F.lit(0), F.lit(1))), F.col("id").cast("string").alias("id_persona"))
    given = {"id_persona": F.col("id_persona"), "anio_lectivo": F.lit("2024"), "crea_acciones_totales": F.col("id_persona")}
    columns = [given.get(c, F.lit("x") if c == "grado" else F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS]
    ids.select(*columns).coalesce(1).write.parquet(f"{folder}/actividad_estudiantes.parquet")


def test_no_task_groups_many_whole_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "GROUPED_ROWS", 20)
    _activity(spark, scratch, 1000)
    found = quality.duplicate_raw_rows(spark, scratch)
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1000 and max(per_task) <= 40
    assert {r["n_copies"] for r in found.collect()} == {2}


def test_students_are_ranked_from_small_groups_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "GROUPED_ROWS", 20)
    _activity(spark, scratch, 1000)
    ranked = usage.student_rank_within_grade(spark, scratch)
    assert re.search(r"hashpartitioning\(.*, 100\), REPARTITION_BY_NUM", _plan(ranked))
    assert [(r["rango"], r["id_persona"], r["acciones"]) for r in ranked.orderBy("rango").collect()] == [
        (1, "999", 1998.0), (2, "998", 1996.0), (3, "997", 1994.0)
    ]


def test_stored_fact_joins_students_without_descriptive_text(spark, sf0001):
    spark.conf.set("aulamart.broadcast.maxRows", "200")
    try:
        plan = build_mart(_raw(spark, sf0001)).fact._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("aulamart.broadcast.maxRows")
    hashed = re.findall(r"xxhash64\(([^)]*)", plan)
    assert hashed and not any("departamento" in h or "_member_" in h for h in hashed)


def test_spellings_are_folded_once_per_value(spark):
    # Python must run above the counted values, not on each row that is exploded into its values.
    plan = _plan(published.common_spellings(_few_rows(spark)))
    assert "EvalPython" in plan and "Generate" not in plan


def test_landing_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([(1, 2, ",".join(["1"] * len(RAW_COLUMNS)))], "archivo_id long, linea long, texto string")
    assert _plan(parse_landing_lines(lines)).count("from_csv(") == 1
