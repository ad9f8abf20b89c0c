"""Queries without reference SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import csv
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aulamart.activity import MEASURES, RAW_COLUMNS
from aulamart.plans import incremental, ingest, landing_audit, quality, segments, usage
from aulamart.sources.files import read_table


def _landing(spark, folder):
    files = read_table(spark, folder, "landing_archivos").toPandas()
    lines = read_table(spark, folder, "landing_lineas").toPandas().sort_values(["archivo_id", "linea"])
    return files, lines


def _parse(text):
    line = text[:-1] if text.endswith("\r") else text
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=True))
    return tuple(None if f == "" else f for f in fields)


def _records(lines):
    out = []
    for row in lines.itertuples():
        body = row.texto[:-1] if row.texto.endswith("\r") else row.texto
        if row.linea == 1 or body == "":
            continue
        out.append((row.archivo_id, row.linea) + _parse(row.texto))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_csv_scan_round_trip(spark, folder):
    _, lines = _landing(spark, folder)
    expected = _records(lines)
    assert all(len(r) == 20 for r in expected)
    got = landing_audit.csv_scan(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_csv_empty_as_null(spark, folder):
    _, lines = _landing(spark, folder)
    records = _records(lines)
    expected = {c: sum(1 for r in records if r[2 + i] is None) for i, c in enumerate(RAW_COLUMNS)}
    got = {r["column_name"]: r["n_null"] for r in landing_audit.csv_empty_as_null(spark, folder).collect()}
    assert got == expected


def _content_groups(files, lines):
    content = {a: tuple(g["texto"]) for a, g in lines.groupby("archivo_id")}
    order = files.sort_values(["llegada", "archivo_id"])
    first = {}
    copies = {}
    for a in order["archivo_id"]:
        if a not in content:
            continue
        c = content[a]
        if c in first:
            copies[a] = (first[c], len(c))
        else:
            first[c] = a
    return copies


def test_duplicate_file_deliveries(spark, folder):
    files, lines = _landing(spark, folder)
    expected = _content_groups(files, lines)
    got = {r["archivo_id"]: (r["original_id"], r["n_lines"]) for r in landing_audit.duplicate_file_deliveries(spark, folder).collect()}
    assert got == expected


def test_skip_redeliveries_loads_first_deliveries_only(spark, folder):
    files, lines = _landing(spark, folder)
    copies = _content_groups(files, lines)
    expected = Counter(r[2:] for r in _records(lines) if r[0] not in copies)
    got = Counter(tuple(r) for r in ingest.ingest_skip_redeliveries(spark, folder).collect())
    assert got == expected


def test_reset_reload_holds_exactly_the_records(spark, folder):
    _, lines = _landing(spark, folder)
    expected = Counter(r[2:] for r in _records(lines))
    assert Counter(tuple(r) for r in ingest.raw_reset_reload(spark, folder).collect()) == expected


def test_table_scan_returns_every_row(spark, folder):
    expected = Counter(tuple(r) for r in read_table(spark, folder, "actividad_estudiantes").collect())
    assert Counter(tuple(r) for r in ingest.table_scan(spark, folder).collect()) == expected


def _exact_ids(spark, folder):
    raw = read_table(spark, folder, "actividad_estudiantes").toPandas()
    ids = defaultdict(set)
    rows = Counter()
    for r in raw.itertuples():
        year = None if r.anio_lectivo is None else int(round(float(r.anio_lectivo)))
        dep = "Sin Dato" if r.departamento == "Sin Datos" else r.departamento
        rows[(year, dep)] += 1
        if r.id_persona is not None:
            ids[(year, dep)].add(r.id_persona)
    return ids, rows


def test_approx_students_per_department_within_tolerance(spark, folder):
    ids, rows = _exact_ids(spark, folder)
    got = quality.approx_students_per_department(spark, folder).collect()
    assert {(r["anio_lectivo"], r["departamento"]) for r in got} == set(rows)
    for r in got:
        key = (r["anio_lectivo"], r["departamento"])
        exact = len(ids.get(key, ()))
        assert r["n_rows"] == rows[key]
        assert abs(r["n_ids_approx"] - exact) <= max(2, 0.05 * exact)


def test_measure_quantiles_within_rank_tolerance(spark, folder):
    raw = read_table(spark, folder, "actividad_estudiantes").collect()
    got = {r["subsistema"]: r for r in usage.measure_quantiles_by_subsystem(spark, folder).collect()}
    groups = defaultdict(list)
    for r in raw:
        groups[r["subsistema"]].append(r)
    assert set(groups) == set(got)
    for sub, group in groups.items():
        row = got[sub]
        for measure, prefix, count in (("crea_dias_ingreso", "crea_dias", "n_dias"), ("crea_acciones_totales", "crea_acciones", "n_acciones")):
            values = sorted(float(r[measure]) for r in group if r[measure] is not None)
            n = len(values)
            assert row[count] == n
            for q, suffix in ((0.5, "p50"), (0.9, "p90")):
                value = row[f"{prefix}_{suffix}"]
                if n == 0:
                    assert value is None
                    continue
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_text_variant_census(spark, folder):
    raw = read_table(spark, folder, "actividad_estudiantes").toPandas()
    expected = set()
    for c in quality.VARIANT_COLUMNS:
        counts = Counter(v for v in raw[c] if v is not None)
        folds = defaultdict(set)
        for v in counts:
            folds[unicodedata.normalize("NFC", v).strip().lower()].add(v)
        for fold, values in folds.items():
            if len(values) >= 2:
                expected |= {(c, v, fold, counts[v]) for v in values}
    got = {tuple(r) for r in quality.text_variant_census(spark, folder).collect()}
    assert got == expected


def test_validate_raw_casts_lists_every_bad_value(spark, scratch):
    # Rows made up for the test: dirty year and measure texts next to clean ones.
    values = ["12", " 4.5 ", ".5", "1e3", "-2", "abc", "1,5", "NaN", "Infinity", "1d", "", "0x10"]
    rows = []
    for i, v in enumerate(values):
        row = [f"p{i}"] + ["x"] * 8 + ["2025"] + ["1"] * 8
        row[10] = v
        rows.append(tuple(row))
    rows.append(tuple([f"y"] + ["x"] * 8 + ["99999999999"] + ["1"] * 8))
    rows.append(tuple([f"z"] + ["x"] * 8 + ["02025"] + [None] * 8))
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.parquet(f"{scratch}/actividad_estudiantes.parquet")
    got = sorted((r["id_persona"], r["column_name"], r["valor"]) for r in quality.validate_raw_casts(spark, scratch).collect())
    bad = {"abc", "1,5", "NaN", "Infinity", "1d", "", "0x10"}
    expected = sorted([(f"p{i}", "crea_dias_ingreso", v) for i, v in enumerate(values) if v in bad] + [("y", "anio_lectivo", "99999999999")])
    assert got == expected


def test_incremental_student_keys_keep_previous_keys(spark, folder):
    from aulamart.plans.incremental import CUTOFF

    files, lines = _landing(spark, folder)
    cutoff = CUTOFF.timestamp()
    early = {r.archivo_id for r in files.itertuples() if _utc_seconds(r.llegada) < cutoff}
    records = _records(lines)

    def order(pair):
        return tuple((v is None, (v or "").encode("utf-8")) for v in pair)

    previous = sorted({(r[2], r[3]) for r in records if r[0] in early}, key=order)
    expected = {pair: i + 1 for i, pair in enumerate(previous)}
    fresh = sorted({(r[2], r[3]) for r in records if r[0] not in early} - set(expected), key=order)
    expected.update({pair: len(previous) + i + 1 for i, pair in enumerate(fresh)})
    got = {(r["id_persona"], r["sexo"]): r["sk_estudiante"] for r in incremental.incremental_student_keys(spark, folder).collect()}
    assert got == expected


def _utc_seconds(ts):
    import datetime as dt

    value = ts.to_pydatetime()
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.timestamp()


def test_engagement_segments_cover_every_person_year(spark, folder):
    raw = read_table(spark, folder, "actividad_estudiantes")
    expected = raw.where(F.col("id_persona").isNotNull() & F.col("anio_lectivo").isNotNull()).select(
        "id_persona", F.col("anio_lectivo").cast("decimal(38,0)").cast("int")
    ).distinct().count()
    seg = segments.engagement_segments(spark, folder)
    rows = seg.collect()
    assert len(rows) == expected
    assert {r["segmento"] for r in rows} <= {"sin_uso", "bajo", "medio", "alto"}
    assert all((r["segmento"] == "sin_uso") == (r["dias_activos"] <= 0) for r in rows)


def test_incremental_refresh_appends_only_new_facts(spark, folder):
    _, lines = _landing(spark, folder)
    records = _records(lines)
    refreshed = incremental.incremental_mart_refresh(spark, folder)
    rows = refreshed.collect()
    assert len(rows) == len(records)
    assert all(r["sk_estudiante"] is not None for r in rows)
    students = {(r["id_persona"], r["sexo"]) for r in incremental.incremental_student_keys(spark, folder).collect()}
    assert {r["sk_estudiante"] for r in rows} <= set(range(1, len(students) + 1))
