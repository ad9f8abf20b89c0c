"""Placement spans, latest records, leaving risk, count summaries and the adjusted comparison against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulamart.activity import RAW_COLUMNS, RAW_SCHEMA
from aulamart.functions.casts import typed_staging
from aulamart.operators.joins import BROADCAST_ROWS_CONF, SHARES_CONF
from aulamart.plans import comparison, students, summaries
from aulamart.plans.mart import scratch_store
from aulamart.sources import tables
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines


def record(**values) -> tuple:
    return tuple(values.get(c) for c in RAW_COLUMNS)


def raw_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def recoded(value):
    return "Sin Dato" if value == "Sin Datos" else value


@pytest.fixture(scope="module")
def activity(spark, data_root) -> list:
    return typed_staging(read_table(spark, f"{data_root}/odd", "actividad_estudiantes")).collect()


def test_return_to_an_old_placement_starts_a_new_span(spark):
    # Made-up students: one who moves away and back with a gap of years, one tie, one placeholder.
    places = {2019: "Rocha", 2020: "Rocha", 2021: "Salto", 2024: "Rocha"}
    rows = [record(id_persona="7", anio_lectivo=str(y), subsistema="DGEIP", departamento=d, zona="Rural") for y, d in places.items()]
    rows += [record(id_persona="8", anio_lectivo="2020", subsistema="DGES", departamento=d) for d in ("Salto", None, "Rocha")]
    rows += [record(id_persona=None, anio_lectivo="2020"), record(id_persona="9", anio_lectivo=None)]
    found = students.placement_history(typed_staging(raw_frame(spark, rows))).drop("anios").collect()
    assert sorted(map(tuple, found), key=repr) == [
        ("7", 2019, 2020, "DGEIP", "Rocha", "Rural", False),
        ("7", 2021, 2021, "DGEIP", "Salto", "Rural", False),
        ("7", 2024, 2024, "DGEIP", "Rocha", "Rural", True),
        ("8", 2020, 2020, "DGES", "Rocha", None, True),
    ]


def test_history_lookup_splits_hot_students(spark, data_root):
    staging = typed_staging(read_table(spark, f"{data_root}/sf0.001", "actividad_estudiantes"))
    history = students.placement_history(staging)
    broadcast = students.activity_with_history(staging, history).collect()
    spark.conf.set(BROADCAST_ROWS_CONF, "10")
    spark.conf.set(SHARES_CONF, "40")
    try:
        shuffled = students.activity_with_history(staging, history).collect()
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
        spark.conf.unset(SHARES_CONF)
    assert Counter(broadcast) == Counter(shuffled)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_latest_records_equal_a_plain_upsert(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "landing_lineas")
    files = read_table(spark, f"{data_root}/{folder}", "landing_archivos")
    listed = {}
    for row in files.collect():
        date = re.search(r"\d{4}-\d{2}-\d{2}", row["nombre"])
        listed[row["archivo_id"]] = (date[0] if date else "", row["llegada"])
    latest, nobody = {}, []
    typed = typed_staging(parse_landing_lines(lines), keep=["archivo_id", "linea"]).collect()
    random.Random(1).shuffle(typed)
    for row in typed:
        new = row.asDict() | {c: recoded(row[c]) for c in ("departamento", "zona")}
        if row["id_persona"] in (None, "00000000"):
            nobody.append(tuple(new.values()))
            continue
        key = tuple(new[c] for c in students.ACTIVITY_KEY)
        rank = (*listed[row["archivo_id"]], row["archivo_id"], row["linea"])
        if key not in latest or latest[key][0] < rank:
            latest[key] = (rank, tuple(new.values()))
    # A line that comes twice in the table is still one record.
    expected = {*nobody, *(values for _, values in latest.values())}
    found = students.latest_records(parse_landing_lines(lines.repartition(7)), files).collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_later_years_do_not_change_earlier_estimates(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "actividad_estudiantes")
    staging = typed_staging(raw)
    last = staging.agg(F.max("anio_lectivo")).first()[0]
    whole = {(r[0], r[1]): r[2] for r in students.leaving_risk(staging).collect()}
    cut = {(r[0], r[1]): r[2] for r in students.leaving_risk(staging.where(F.col("anio_lectivo") < last)).collect()}
    same = [key for key in whole if key[1] == last - 1]
    assert same and all(whole[key] == pytest.approx(cut[key], abs=1e-12) for key in same)

    present = {(r[0], r[1]) for r in staging.select("id_persona", "anio_lectivo").distinct().dropna().collect()}
    assert set(whole) == {(i, y) for i, y in present if y >= last - 1}
    gone = [float((i, last) not in present) for i, _ in same]
    before = [float((i, last - 1) not in present) for i, y in present if y == last - 2]
    error = np.mean([(whole[key] - g) ** 2 for key, g in zip(same, gone, strict=True)])
    assert error <= 1.05 * np.mean([(np.mean(before) - g) ** 2 for g in gone])


def test_risk_without_an_earlier_year_is_null(spark):
    rows = [record(id_persona=str(i), anio_lectivo="2024", grado="1") for i in range(3)]
    assert {r["riesgo"] for r in students.leaving_risk(typed_staging(raw_frame(spark, rows))).collect()} == {None}


def test_summaries_count_persons_once_at_every_level(spark, activity, data_root):
    store = scratch_store(spark, "summaries-test")
    staging = typed_staging(read_table(spark, f"{data_root}/odd", "actividad_estudiantes"))
    half = F.crc32("id_persona") % 2 == 0
    for part in (staging.where(half), staging.where(~half | half.isNull()), staging.where("anio_lectivo = 2024")):
        summaries.extend_summaries(spark, store, part)
    persons, rows = defaultdict(set), Counter()
    for row in activity:
        group = (row["anio_lectivo"], recoded(row["departamento"]), row["subsistema"])
        for kept in (k for n in range(4) for k in combinations(range(3), n)):
            key = (7 - sum(4 >> i for i in kept), *[group[i] if i in kept else None for i in range(3)])
            persons[key].update({row["id_persona"]} - {None})
            rows[key] += 1 + (row["anio_lectivo"] == 2024)
    found = summaries.student_counts(tables.table(spark, store.mart_name(summaries.SUMMARY_TABLE))).collect()
    assert {tuple(r[:4]): r["n_rows"] for r in found} == rows
    assert all(abs(r["n_ids_approx"] - len(persons[tuple(r[:4])])) <= max(2, 0.05 * len(persons[tuple(r[:4])])) for r in found)


def test_adjusted_use_solves_the_least_squares(spark, activity, data_root):
    rows = [r for r in activity if r["subsistema"] == "DGEIP" and r["crea_dias_ingreso"] is not None]
    values = [[(f, recoded(r[f]) if f in ("zona", "departamento") else r[f]) for f in comparison.FACTORS] for r in rows]
    names = sorted({v for row in values for v in row}, key=repr)
    design = np.zeros((len(rows) + len(names), 1 + len(names)))
    design[: len(rows), 0] = 1
    for i, row in enumerate(values):
        design[i, [1 + names.index(v) for v in row]] = 1
    # The penalty as further rows, so that this is a plain least-squares problem.
    design[len(rows) :, 1:] = np.eye(len(names))
    days = np.array([r["crea_dias_ingreso"] for r in rows])
    effects = np.linalg.lstsq(design, np.concatenate([days, np.zeros(len(names))]), rcond=None)[0]
    fitted = design[: len(rows)] @ effects
    own = np.array([effects[1 + names.index(row[-1])] for row in values])
    expected = {}
    for name in {row[-1] for row in values}:
        mine = np.array([row[-1] == name for row in values])
        expected[name[1]] = (int(mine.sum()), days[mine].mean(), float(np.mean(fitted - own + effects[1 + names.index(name)])))
    found = comparison.department_use_adjusted(spark, f"{data_root}/odd").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {k: pytest.approx(v, rel=1e-9) for k, v in expected.items()}
    assert comparison.adjusted_use(typed_staging(raw_frame(spark, []))).count() == 0
