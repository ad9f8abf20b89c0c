"""Golden tables of the edge CSV: RAW, the four dimensions, the fact and the flagship query."""

from __future__ import annotations

import gzip
import os

import pytest

from aulamart.activity import RAW_COLUMNS
from aulamart.plans.mart import build_mart
from aulamart.sources.landing import parse_landing_lines, read_landing_folder
from aulamart.operators.star import star_query
from pyspark.sql import functions as F

from tests import edge


@pytest.fixture(scope="module")
def raw(spark):
    return parse_landing_lines(edge.landing_lines(spark)).select(*RAW_COLUMNS)


@pytest.fixture(scope="module")
def mart(raw):
    return build_mart(raw)


def test_raw_binds_by_position(raw):
    rows = raw.collect()
    assert len(rows) == 10
    assert rows[2]["ciclo"] == "Media, básica"
    assert rows[3]["matific_dias_ingreso"] is None and rows[3]["biblioteca_dias_ingreso"] is None
    assert rows[5]["anio_lectivo"] == "02025"
    assert rows[9]["id_persona"] is None


def test_dimensions(mart):
    assert edge.sorted_rows(mart.dimension("dim_tiempo")) == sorted(edge.DIM_TIEMPO, key=repr)
    assert edge.sorted_rows(mart.dimension("dim_geografica")) == sorted(edge.DIM_GEOGRAFICA, key=repr)
    assert edge.sorted_rows(mart.dimension("dim_contexto")) == sorted(edge.DIM_CONTEXTO, key=repr)
    assert edge.sorted_rows(mart.dimension("dim_estudiante")) == sorted(edge.DIM_ESTUDIANTE, key=repr)


def test_fact(mart):
    assert edge.sorted_rows(mart.fact) == sorted(edge.FACT_ACTIVIDAD, key=repr)
    totals = mart.fact.agg(F.count(F.lit(1)), F.sum("crea_dias_ingreso")).collect()[0]
    assert (totals[0], totals[1]) == (12, 73.0)


def test_flagship(mart):
    out = star_query(
        mart.fact,
        mart.dims,
        mart.star,
        ["anio_lectivo", "subsistema"],
        [F.count(F.lit(1)), F.sum("crea_dias_ingreso"), F.avg("matific_episodios")],
    )
    got = sorted(((a, b, c, d, None if e is None else round(e, 6)) for a, b, c, d, e in out.collect()), key=repr)
    assert got == sorted(edge.FLAGSHIP, key=repr)


def test_wide_fact_matches_join_back(mart):
    attrs = ["anio_lectivo", "departamento", "zona", "subsistema", "ciclo", "grado", "contexto", "id_persona", "sexo"]
    from aulamart.operators.star import with_attributes

    joined = with_attributes(mart.fact, mart.dims, mart.star, attrs).select(*mart.star.fact_columns, *attrs)
    assert edge.sorted_rows(joined) == edge.sorted_rows(mart.wide.select(*mart.star.fact_columns, *attrs))


def _write_files(folder, crlf=False, bom=False, compress=False, copies=1):
    text = edge.EDGE_CSV
    if crlf:
        text = text.replace("\n", "\r\n")
    data = (("﻿" if bom else "") + text).encode("utf-8")
    os.makedirs(folder, exist_ok=True)
    for i in range(copies):
        name = os.path.join(folder, f"export_{i}.csv" + (".gz" if compress else ""))
        with open(name, "wb") as fh:
            fh.write(gzip.compress(data) if compress else data)


@pytest.mark.parametrize("crlf,bom,compress", [(False, False, False), (True, True, False), (False, False, True)])
def test_landing_folder_reader_gives_the_same_rows(spark, raw, scratch, crlf, bom, compress):
    folder = os.path.join(scratch, "landing")
    _write_files(folder, crlf=crlf, bom=bom, compress=compress)
    assert edge.sorted_rows(read_landing_folder(spark, folder)) == edge.sorted_rows(raw)


def test_two_files_both_load_with_headers_skipped(spark, raw, scratch):
    folder = os.path.join(scratch, "landing2")
    _write_files(folder, copies=2)
    assert read_landing_folder(spark, folder).count() == 20


def test_lines_with_bom_and_crlf_give_the_same_rows(spark, raw):
    lines = edge.landing_lines(spark, crlf=True, bom=True)
    assert edge.sorted_rows(parse_landing_lines(lines).select(*RAW_COLUMNS)) == edge.sorted_rows(raw)


def test_newline_inside_quotes_needs_multi_line(spark, scratch):
    folder = os.path.join(scratch, "multiline")
    os.makedirs(folder)
    # A made-up record whose role text spans two lines inside quotes.
    record = '1,Femenino,"Estudiante\nlibre",Rocha,DGEIP,Primaria,4,Urbana,Quintil 1,2025,1,1,1,1,1,1,1,1\n'
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(edge.EDGE_CSV.split("\n", 1)[0] + "\n" + record)
    with pytest.raises(Exception):
        read_landing_folder(spark, folder).collect()
    rows = read_landing_folder(spark, folder, multi_line=True).collect()
    assert [r["rol"] for r in rows] == ["Estudiante\nlibre"]
