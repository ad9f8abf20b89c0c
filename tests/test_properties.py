"""Properties of the mart over random RAW tables with dirty values."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from aulamart.activity import ACTIVITY, RAW_COLUMNS
from aulamart.model import ALL_CORRECTIONS
from aulamart.plans.mart import build_mart

# Small value pools with sentinels, case variants and NULLs; all made up for the test.
IDS = st.sampled_from(["1", "10", "2", "00000000", None])
SEX = st.sampled_from(["Femenino", "Masculino", "femenino", "Sin Dato", None])
DEPT = st.sampled_from(["Rocha", "Río Negro", "Sin Datos", "Sin Dato", None])
ZONE = st.sampled_from(["Urbana", "Rural", "Sin Datos", None])
SUB = st.sampled_from(["DGEIP", "DGES", "dges", None])
CYCLE = st.sampled_from(["Primaria", "Media, básica", None])
GRADE = st.sampled_from(["1", "10", "2", " 5", None])
CTX = st.sampled_from(["Quintil 1", "Sin Dato", "Sin Datos", None])
YEAR = st.sampled_from(["2024", "2025", "02025", "2025.0", None])
MEASURE = st.sampled_from(["0", "3", "1e3", "16777217", ".5", None])

ROW = st.tuples(IDS, SEX, st.just("Estudiante"), DEPT, SUB, CYCLE, GRADE, ZONE, CTX, YEAR, *([MEASURE] * 8))


def _frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_fact_keys_exist_and_rows_multiply_by_matching_students(spark, rows):
    mart = build_mart(_frame(spark, rows))
    fact = mart.fact.collect()
    for table in ACTIVITY.dimension_order:
        key = ACTIVITY.dimension(table).key
        members = [r[key] for r in mart.dimension(table).collect()]
        assert sorted(members) == list(range(1, len(members) + 1))
        assert {r[key] for r in fact if r[key] is not None} <= set(members)
    sexes = Counter()
    for pair in {(r[0], r[1]) for r in rows}:
        sexes[pair[0]] += 1
    expected = sum(1 if r[0] is None else sexes[r[0]] for r in rows)
    assert len(fact) == expected


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_all_corrections_give_one_fact_per_row_and_no_null_key(spark, rows):
    fact = build_mart(_frame(spark, rows), ALL_CORRECTIONS).fact.collect()
    assert len(fact) == len(rows)
    for r in fact:
        assert None not in (r["sk_estudiante"], r["sk_tiempo"], r["sk_geografica"], r["sk_contexto"])


@settings(max_examples=5, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=30), partitions=st.integers(min_value=1, max_value=5))
def test_keys_do_not_depend_on_row_order_or_partitioning(spark, rows, partitions):
    first = build_mart(_frame(spark, rows))
    second = build_mart(_frame(spark, rows[::-1]).repartition(partitions))
    for table in ACTIVITY.dimension_order:
        assert sorted(map(tuple, first.dimension(table).collect()), key=repr) == sorted(
            map(tuple, second.dimension(table).collect()), key=repr
        )


def test_decimal_year_texts_are_one_member(spark):
    rows = [tuple(["1", "F", "E", "d", "s", "c", "1", "z", "q", y] + ["1"] * 8) for y in ("2025", "02025", "2025.0")]
    dim = build_mart(_frame(spark, rows)).dimension("dim_tiempo").collect()
    assert [(r["sk_tiempo"], r["anio_lectivo"]) for r in dim] == [(1, 2025)]


def test_measures_beyond_decimals_are_numbers(spark):
    from aulamart.functions.casts import is_number_text, measure_value

    texts = {"1e40": True, " -2.5E+39 ": True, "1" * 50: True, "NaN": False, "1d": False, "abc": False, "": False, None: False}
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    found = frame.select("text", is_number_text(frame["text"]).alias("number"), measure_value(frame["text"]).alias("value")).collect()
    assert {r["text"]: r["number"] for r in found} == texts
    assert {r["text"]: r["value"] for r in found}["1e40"] == 1e40
