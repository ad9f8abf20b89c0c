"""Jobs over published marts and stored RAW: drift, gates, removal, spellings, reloads and streams."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aulamart.activity import MART_TABLES, RAW_COLUMNS
from aulamart.functions.text import fold_text
from aulamart.model import ALL_CORRECTIONS
from aulamart.plans import analytics, ingest, published
from aulamart.plans.mart import build_mart, load_mart, rebuild_mart, scratch_store, write_mart
from aulamart.plans.quality import VARIANT_COLUMNS
from aulamart.sources import tables
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines
from aulamart.streaming import landing_stream


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "actividad_estudiantes")


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "landing_lineas")


@pytest.fixture(scope="module")
def files(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "landing_archivos")


@pytest.fixture()
def store(spark, raw):
    made = scratch_store(spark, "published-test")
    tables.append_raw(spark, made, raw)
    return made


def rows_of(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def test_drift_lists_members_of_one_side_and_swaps(spark, raw, lines):
    landed = parse_landing_lines(lines)
    there = rows_of(published.member_drift(raw, landed))
    back = rows_of(published.member_drift(landed, raw))
    assert there and {(*r[:-1], {"alta": "baja", "baja": "alta"}[r[-1]]): n for r, n in there.items()} == back
    assert published.member_drift(raw, raw.union(raw)).count() == 0
    sides = [build_mart(side) for side in (raw, landed)]
    for table in MART_TABLES[:-1]:
        old, new = (set(map(tuple, m.dimension(table).drop(m.dims[table].spec.key).collect())) for m in sides)
        changes = Counter(r[-1] for r in there if r[0] == table)
        assert (changes["alta"], changes["baja"]) == (len(new - old), len(old - new))


def test_published_mart_is_read_without_raw(spark, store, raw):
    rebuild_mart(spark, store)
    expected = rows_of(published.readable_facts(build_mart(raw)))
    tables.reset_raw(spark, store)
    assert rows_of(published.readable_facts(load_mart(spark.newSession(), store))) == expected


@pytest.mark.parametrize("most_runs", [50, 2])
def test_refreshed_mart_equals_a_rebuild_and_keeps_its_keys(spark, store, raw, lines, most_runs):
    landed = parse_landing_lines(lines).select(*RAW_COLUMNS)
    rebuild_mart(spark, store, build_mart(raw, ALL_CORRECTIONS))
    before = {table: rows_of(load_mart(spark, store).dimension(table)) for table in MART_TABLES[:-1]}
    tables.reset_raw(spark, store)
    halves = [landed.where(F.coalesce(F.crc32("id_persona") % 2, F.lit(0)) == k) for k in (0, 1)]
    for half in halves:
        gained = dict(published.refresh_published(spark.newSession(), store, half, most_runs=most_runs).collect())
        assert gained["fact_actividad"] == half.count()
    mart = load_mart(spark, store)
    assert rows_of(published.readable_facts(mart)) == rows_of(published.readable_facts(build_mart(raw.unionByName(landed), ALL_CORRECTIONS)))
    for table, members in before.items():
        now = rows_of(mart.dimension(table))
        assert members <= now and len({row[0] for row in now}) == now.total() == mart.dims[table].rows
    tables.remove_runs(spark, store, keep=1)
    assert load_mart(spark, store).fact.count() == raw.count() + landed.count()
    assert spark.table(store.mart_name("fact_actividad")).count() == raw.count() + landed.count()
    # A refresh without rows changes nothing.
    assert {n for _, n in published.refresh_published(spark, store, landed.limit(0)).collect()} == {0}


def test_incomplete_rebuild_is_never_seen(spark, store, lines):
    rebuild_mart(spark, store)
    before = tables.latest_run(spark, store, MART_TABLES)
    ingest.reset_and_reload(spark, store, lines)
    assert {r["publicado"] for r in published.publish_if_complete(spark, store).collect()} == {False}
    assert tables.latest_run(spark, store, MART_TABLES) == before
    assert spark.table(store.mart_name("fact_actividad")).count() == spark.read.parquet(before["fact_actividad"]).count()


def test_removal_keeps_the_last_two_rebuilds(spark, store):
    for _ in range(2):
        rebuild_mart(spark, store)
    assert tables.remove_runs(spark, store) == []
    rebuild_mart(spark, store)
    failed, _, _ = write_mart(spark, store)
    facts = spark.table(store.mart_name("fact_actividad")).count()
    assert len(gone := tables.remove_runs(spark, store)) == 2 and failed in gone
    assert len(os.listdir(f"{store.root}/mart/runs")) == 2
    assert tables.remove_runs(spark, store) == []
    left = published.remaining_rebuilds(spark.newSession(), store).collect()
    assert {(r["rebuild"], r["vigente"]) for r in left} == {(2, False), (3, True)} and len(left) == 10
    assert spark.table(store.mart_name("fact_actividad")).count() == facts


def test_each_value_keeps_one_spelling(spark, data_root):
    raw = read_table(spark, f"{data_root}/odd", "actividad_estudiantes")
    store = scratch_store(spark, "spellings-test")
    found = published.readable_facts(published.publish_unified(spark, store, raw)).collect()
    assert len(found) == raw.count()
    counts = Counter((c, "Sin Dato" if c in ("departamento", "zona") and r[c] == "Sin Datos" else r[c]) for r in raw.collect() for c in VARIANT_COLUMNS)
    best = {}
    for (column, value), n in counts.items():
        if value is not None:
            key = column, fold_text(value)
            best[key] = min(best.get(key, (0, "")), (-n, value))
    for column in VARIANT_COLUMNS:
        expected = Counter()
        for (c, value), n in counts.items():
            if c == column:
                expected[value and best[c, fold_text(value)][1]] += n
        assert Counter(r[column] for r in found) == expected


def test_reload_replaces_whole_years_and_repeats_safely(spark, store, raw, files, lines):
    firsts = parse_landing_lines(ingest.first_deliveries(files, lines)).select(*RAW_COLUMNS).collect()
    years = {int(float(r["anio_lectivo"])) for r in firsts if r["anio_lectivo"]}
    expected = Counter(tuple(r) for r in firsts if r["anio_lectivo"])
    expected += Counter(tuple(r) for r in raw.collect() if not r["anio_lectivo"] or int(float(r["anio_lectivo"])) not in years)
    for _ in range(2):
        ingest.reload_years(spark, store, files, lines)
        assert rows_of(tables.raw(spark, store)) == expected
    undated = tables.table(spark, store.mart_name(ingest.UNDATED_TABLE))
    assert undated.count() == sum(not r["anio_lectivo"] for r in firsts)
    ingest.reload_years(spark, store, files, lines.limit(0))
    assert rows_of(tables.raw(spark, store)) == expected
    # Appends, streamed batches and a table registered anew find the new version.
    tables.append_raw(spark, store, raw.limit(3))
    tables.put_raw_batch(spark, store, "x", raw.limit(4))
    spark.sql(f"DROP TABLE {store.raw_name}")
    tables.provision(spark, store)
    assert tables.raw_rows(spark, store) == expected.total() + 7
    tables.reset_raw(spark, store)
    assert tables.raw_rows(spark, store) == 0


def test_failed_reload_leaves_raw_whole(spark, store, raw):
    broken = raw.withColumn("rol", F.raise_error(F.lit("a made-up failure")).cast("string"))
    with pytest.raises(Exception, match="a made-up failure"):
        tables.replace_raw(spark, store, broken)
    assert tables.raw_rows(spark, store) == raw.count()


def test_streamed_mart_equals_a_full_run(spark, store, raw, lines, scratch):
    folder = f"{scratch}/landing"
    ids = [r[0] for r in lines.select("archivo_id").distinct().orderBy("archivo_id").limit(6).collect()]
    text = lines.where(F.col("archivo_id").isin(ids)).orderBy("archivo_id", "linea")

    def deliver(file: int) -> None:
        os.makedirs(f"{folder}/archivo_id={file}")
        with open(f"{folder}/archivo_id={file}/a.csv", "w", encoding="utf-8", newline="") as out:
            out.writelines(f"{r['texto']}\n" for r in text.where(F.col("archivo_id") == file).collect())

    for file in ids[:-1]:
        deliver(file)
    landing_stream.start_raw_append(spark, folder, store, f"{scratch}/ckpt", max_files_per_trigger=2).awaitTermination()
    rebuild_mart(spark, store)
    # A batch whose commit was lost is done again and must not double its records.
    last = max(int(name) for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{scratch}/ckpt/commits/{name}")
    deliver(ids[-1])
    landing_stream.update_mart(spark, folder, store, f"{scratch}/ckpt")
    other = scratch_store(spark, "full")
    tables.append_raw(spark, other, raw)
    ingest.full_run(spark, other, text)
    streamed, whole = (rows_of(analytics.use_by_year_subsystem(spark, load_mart(spark, s))) for s in (store, other))
    assert streamed == whole


def test_students_meet_their_facts_without_a_shuffle(spark, store):
    rebuild_mart(spark, store)
    mart = load_mart(spark, store)
    published.store_by_student(spark, store, mart, buckets=16)
    found = published.lifetime_use(spark, store, mart.dimension("dim_tiempo"))
    assert found.agg(F.sum("n_facts")).first()[0] == mart.fact.where("sk_estudiante IS NOT NULL").count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The one exchange holds the sums of students whose facts are split over several parts.
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    parts = spark.table(store.mart_name(published.BY_STUDENT["fact_actividad"]))
    assert parts.where("parte > 0").count() > 0
