"""Gap-free ordered keys: the range-partitioned form equals a global ranking."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from aulamart.operators.keys import range_keys, window_keys

TEXT = st.one_of(st.none(), st.text(alphabet="019aAbñÑé ", max_size=4))


def _expected(values):
    distinct = set(values)
    ordered = sorted([v for v in distinct if v is not None], key=lambda s: s.encode("utf-8")) + (
        [None] if None in distinct else []
    )
    return [(i + 1, v) for i, v in enumerate(ordered)]


@settings(max_examples=15, deadline=None)
@given(values=st.lists(TEXT, min_size=0, max_size=60), partitions=st.integers(min_value=1, max_value=7))
def test_range_keys_equal_binary_rank(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "id string").distinct()
    numbered, total = range_keys(df, "sk", ["id"], partitions=partitions)
    got = sorted((r["sk"], r["id"]) for r in numbered.collect())
    assert got == _expected(values)
    assert total == len(set(values))


def test_range_and_window_forms_agree(spark):
    rows = [(f"{i % 97}", f"{i % 3}") for i in range(2000)] + [(None, None), ("10", None)]
    df = spark.createDataFrame(rows, "a string, b string").distinct().repartition(5)
    by_range, _ = range_keys(df, "sk", ["a", "b"], partitions=6)
    by_window = window_keys(df, "sk", ["a", "b"])
    assert sorted(map(tuple, by_range.collect()), key=repr) == sorted(map(tuple, by_window.collect()), key=repr)


def test_keys_do_not_depend_on_partitioning(spark):
    rows = [(str(i),) for i in range(500)]
    one, _ = range_keys(spark.createDataFrame(rows, "id string").coalesce(1), "sk", ["id"], partitions=1)
    many, _ = range_keys(spark.createDataFrame(rows[::-1], "id string").repartition(9), "sk", ["id"], partitions=9)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
