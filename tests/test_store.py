"""The table store: provisioning, reset, append, safe publish and re-attachment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulamart.activity import MART_TABLES, RAW_COLUMNS, RAW_SCHEMA
from aulamart.plans import analytics, ingest
from aulamart.plans.mart import build_mart, check_references, load_mart, orphan_members, rebuild_mart
from aulamart.session import run_token
from aulamart.sources import tables
from aulamart.sources.landing import parse_landing_lines
from tests import edge


@pytest.fixture()
def store(scratch):
    token = run_token()
    return tables.Store(root=scratch, raw_db=f"raw_{token}", mart_db=f"mart_{token}")


def test_provision_is_idempotent_and_keeps_rows(spark, store):
    tables.provision(spark, store)
    assert spark.table(store.raw_name).schema == RAW_SCHEMA
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    tables.provision(spark, store)
    tables.provision(spark, store)
    assert tables.raw_rows(spark, store) == 10


def test_ingest_twice_appends_again(spark, store):
    assert ingest.ingest_landing(spark, store, edge.landing_lines(spark)) == 10
    assert ingest.ingest_landing(spark, store, edge.landing_lines(spark)) == 20
    counts = dict(rebuild_mart(spark, store).collect())
    assert counts["fact_actividad"] == 24
    assert counts["dim_estudiante"] == 8


def test_reset_then_ingest(spark, store):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    tables.reset_raw(spark, store)
    assert tables.raw_rows(spark, store) == 0
    assert list(spark.table(store.raw_name).columns) == list(RAW_COLUMNS)
    assert ingest.ingest_landing(spark, store, edge.landing_lines(spark)) == 10


def test_malformed_record_leaves_raw_unchanged(spark, store):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    bad = edge.EDGE_CSV + ",".join(["9"] * 17) + "\n"
    with pytest.raises(Exception):
        ingest.ingest_landing(spark, store, edge.landing_lines(spark, bad))
    assert tables.raw_rows(spark, store) == 10


def test_failed_rebuild_keeps_previous_mart(spark, store):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    first = dict(rebuild_mart(spark, store).collect())
    bad_year = edge.EDGE_CSV.replace(",2024,8,1,0,80", ",abc,8,1,0,80")
    ingest.ingest_landing(spark, store, edge.landing_lines(spark, bad_year, archivo_id=2))
    with pytest.raises(Exception, match="not a number"):
        rebuild_mart(spark, store)
    for name, n in first.items():
        assert spark.table(store.mart_name(name)).count() == n


def test_rebuild_twice_and_from_a_new_session_is_identical(spark, store):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    rebuild_mart(spark, store)
    before = edge.sorted_rows(spark.table(store.mart_name("fact_actividad")))
    rebuild_mart(spark, store)
    fresh = spark.newSession()
    tables.attach_mart(fresh, store)
    assert edge.sorted_rows(fresh.table(store.mart_name("fact_actividad"))) == before
    assert edge.sorted_rows(fresh.table(store.mart_name("dim_estudiante"))) == sorted(edge.DIM_ESTUDIANTE, key=repr)


def test_new_student_shifts_later_keys(spark, store):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    rebuild_mart(spark, store)
    extra = "h\n" + ",".join(["0", "Femenino"] + ["x"] * 7 + ["2025"] + ["1"] * 8) + "\n"
    ingest.ingest_landing(spark, store, edge.landing_lines(spark, extra, archivo_id=3))
    rebuild_mart(spark, store)
    keys = {(r["id_persona"], r["sexo"]): r["sk_estudiante"] for r in spark.table(store.mart_name("dim_estudiante")).collect()}
    assert keys[("0", "Femenino")] == 1
    assert keys[("1", "Femenino")] == 2 and keys[(None, "Femenino")] == 9


def test_publish_failure_keeps_old_content(spark, store):
    tables.publish(spark, store, {"t": spark.range(5).select(F.col("id").cast("string").alias("v"))})
    failing = spark.createDataFrame([("1",), ("x",)], "v string").select(
        F.when(F.col("v") == "x", F.raise_error(F.lit("boom"))).otherwise(F.col("v")).alias("v")
    )
    with pytest.raises(Exception, match="boom"):
        tables.publish(spark, store, {"t": failing})
    assert spark.table(store.mart_name("t")).count() == 5


def test_header_only_file_gives_empty_tables(spark, store):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark, "h1\n"))
    counts = dict(rebuild_mart(spark, store).collect())
    assert set(counts.values()) == {0}
    assert spark.table(store.mart_name("fact_actividad")).columns[:4] == [
        "sk_estudiante",
        "sk_tiempo",
        "sk_geografica",
        "sk_contexto",
    ]


def test_quarantine_keeps_good_records(spark, store):
    body = edge.EDGE_CSV + ",".join(["9"] * 19) + "\n"
    total, quarantine = ingest.ingest_with_quarantine(spark, store, edge.landing_lines(spark, body))
    assert total == 10
    assert [(r["linea"], r["motivo"]) for r in quarantine.collect()] == [(12, "field_count")]


ANALYSES = [
    analytics.use_by_year_subsystem,
    analytics.use_by_department_zone,
    analytics.use_by_sex,
    analytics.platform_reach_by_year,
    analytics.cube_department_zone_year,
    analytics.top_departments_by_crea_days,
    analytics.primary_use_by_department,
]


def test_a_published_mart_answers_in_a_new_session_without_raw(spark, store):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    expected = [edge.sorted_rows(a(spark, build_mart(tables.raw(spark, store)))) for a in ANALYSES]
    rebuild_mart(spark, store)
    tables.reset_raw(spark, store)
    fresh = spark.newSession()
    mart = load_mart(fresh, store)
    assert [edge.sorted_rows(a(fresh, mart)) for a in ANALYSES] == expected


def test_no_published_mart(spark, store):
    with pytest.raises(LookupError, match="no published run"):
        load_mart(spark, store)


def test_dangling_keys_and_orphans_are_reported(spark, store):
    mart = build_mart(parse_landing_lines(edge.landing_lines(spark)))
    frames = {t: mart.fact if t == "fact_actividad" else mart.dimension(t) for t in MART_TABLES}
    lost = mart.fact.where("sk_tiempo = 1").count()
    years = frames["dim_tiempo"].where("sk_tiempo <> 1").union(spark.sql("SELECT 77L, 1999"))
    tables.publish(spark, store, frames | {"dim_tiempo": years})
    stored = load_mart(spark, store)
    dangling = {r["table_name"]: r["n_dangling"] for r in check_references(stored).collect()}
    assert lost > 0
    assert dangling == {"dim_tiempo": lost, "dim_geografica": 0, "dim_contexto": 0, "dim_estudiante": 0}
    assert ("dim_tiempo", 77, "1999") in [tuple(r) for r in orphan_members(stored).collect()]


def test_the_run_that_commits_last_is_read(spark, store):
    frame = lambda v: {"t": spark.sql(f"SELECT {v} AS v")}
    early, late = tables.new_run_id(), tables.new_run_id()
    first = tables.write_run(store, early, frame(1))
    second = tables.write_run(store, late, frame(2))
    tables.commit_run(spark, store, late, second)
    tables.commit_run(spark, store, early, first)
    assert tables.latest_run(spark, store, ["t"]) == first
    assert tables.attach_mart(spark, store) == first
    assert spark.table(store.mart_name("t")).first()["v"] == 1


def test_a_failure_between_names_does_not_mix_runs(spark, store, monkeypatch):
    ingest.ingest_landing(spark, store, edge.landing_lines(spark))
    rebuild_mart(spark, store)
    extra = "h\n" + ",".join(["0", "Femenino"] + ["x"] * 7 + ["2025"] + ["1"] * 8) + "\n"
    ingest.ingest_landing(spark, store, edge.landing_lines(spark, extra, archivo_id=3))
    point = tables._point_views

    def point_one(spark, store, locations):
        point(spark, store, dict(list(locations.items())[:1]))
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "_point_views", point_one)
    with pytest.raises(RuntimeError, match="stopped"):
        rebuild_mart(spark, store)
    expected = build_mart(tables.raw(spark, store))
    mart = load_mart(spark, store)
    assert edge.sorted_rows(mart.fact) == edge.sorted_rows(expected.fact)
    assert edge.sorted_rows(mart.dimension("dim_estudiante")) == edge.sorted_rows(expected.dimension("dim_estudiante"))
