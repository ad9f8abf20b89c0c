"""CSV line parsing: quoting, NULLs, kept text, and malformed records."""

from __future__ import annotations

import pytest

from aulamart.activity import RAW_COLUMNS
from aulamart.sources.landing import parse_landing_lines, split_landing_lines

HEADER = ",".join(RAW_COLUMNS)


def _lines(spark, body):
    rows = [(7, 1, HEADER)] + [(7, i + 2, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "archivo_id bigint, linea bigint, texto string")


def _record(*fields):
    assert len(fields) == 18
    return ",".join(fields)


def test_quoting_rules(spark):
    fields = ['"a""b"', '" "', "NULL", '""', "", '"x, y"', " 5", "Río", "ñ", "2025", "1", "2", "3", "4", "", "", "7", "8"]
    parsed = parse_landing_lines(_lines(spark, [_record(*fields)])).collect()[0]
    assert parsed["id_persona"] == 'a"b'
    assert parsed["sexo"] == " "
    assert parsed["rol"] == "NULL"
    assert parsed["departamento"] is None
    assert parsed["subsistema"] is None
    assert parsed["ciclo"] == "x, y"
    assert parsed["grado"] == " 5"
    assert parsed["zona"] == "Río"
    assert parsed["matific_dias_ingreso"] is None
    assert (parsed["archivo_id"], parsed["linea"]) == (7, 2)


def test_header_and_blank_lines_are_not_records(spark):
    body = [_record(*(["1"] * 18)), "", "\r", _record(*(["2"] * 18)) + "\r"]
    parsed = parse_landing_lines(_lines(spark, body)).collect()
    assert [r["id_persona"] for r in parsed] == ["1", "2"]
    assert parsed[1]["biblioteca_prestamos"] == "2"


@pytest.mark.parametrize("n_fields", [17, 19])
def test_wrong_field_count_fails_the_load(spark, n_fields):
    line = ",".join(["1"] * n_fields)
    with pytest.raises(Exception, match="malformed CSV record"):
        parse_landing_lines(_lines(spark, [line])).collect()


def test_wrong_field_count_fails_even_when_few_fields_are_read(spark):
    line = ",".join(["1"] * 17)
    with pytest.raises(Exception, match="malformed CSV record"):
        parse_landing_lines(_lines(spark, [line])).select("id_persona").collect()


def test_quarantine_sets_malformed_lines_aside(spark):
    good = _record(*(["1"] * 18))
    short = ",".join(["1"] * 17)
    open_quote = ",".join(["1"] * 17) + ',"unterminated'
    records, bad = split_landing_lines(_lines(spark, [good, short, open_quote]))
    assert records.count() == 1
    reasons = {(r["linea"], r["motivo"]) for r in bad.collect()}
    assert reasons == {(3, "field_count"), (4, "quote")}
