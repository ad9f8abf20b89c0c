"""Skew-aware lookups give exactly the broadcast result, hot keys and NULLs included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aulamart.activity import ACTIVITY, RAW_COLUMNS
from aulamart.functions.casts import typed_staging
from aulamart.model import ALL_CORRECTIONS, FactOptions
from aulamart.operators.dimension import MEMBER_ROWS, build_dimensions
from aulamart.operators.joins import find_hot_keys, left_lookup
from aulamart.plans.mart import build_mart
from tests.edge import sorted_rows


@pytest.fixture()
def forced_shuffle(spark):
    spark.conf.set("aulamart.broadcast.maxRows", "0")
    spark.conf.set("aulamart.skew.shares", "15")
    yield
    spark.conf.unset("aulamart.broadcast.maxRows")
    spark.conf.unset("aulamart.skew.shares")


def _facts(spark):
    # A hot key holding most rows, NULL keys, and keys with several members; made up for the test.
    rows = [("hot", i) for i in range(400)] + [(None, i) for i in range(120)] + [(str(i % 30), i) for i in range(200)]
    return spark.createDataFrame(rows, "k string, v int")


def _members(spark):
    rows = [("hot", 1), ("hot", 2), ("hot", 3), (None, 4)] + [(str(i), 10 + i) for i in range(30)] + [("5", 99)]
    return spark.createDataFrame(rows, "k string, sk long")


@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_equals_broadcast(spark, forced_shuffle, null_safe):
    facts, members = _facts(spark), _members(spark)
    hot = find_hot_keys(facts, ["k"], include_null=null_safe)
    assert "hot" in {r["k"] for r in hot.collect()}
    salted = left_lookup(facts, members, "sk", ["k"], null_safe=null_safe, member_rows=None, hot=hot)
    plain = left_lookup(facts, members, "sk", ["k"], null_safe=null_safe, member_rows=0)
    assert sorted_rows(salted) == sorted_rows(plain)
    assert salted.count() == 400 * 3 + (120 if not null_safe else 120) + 200 + 200 // 30 + 1


@pytest.mark.parametrize("options", [FactOptions(), ALL_CORRECTIONS])
def test_mart_is_the_same_on_the_shuffle_path(spark, sf0001, options):
    raw = spark.read.parquet(f"{sf0001}/actividad_estudiantes.parquet").select(*RAW_COLUMNS)
    expected = sorted_rows(build_mart(raw, options).fact)
    spark.conf.set("aulamart.broadcast.maxRows", "0")
    spark.conf.set("aulamart.skew.shares", "30")
    try:
        got = sorted_rows(build_mart(raw, options).fact)
    finally:
        spark.conf.unset("aulamart.broadcast.maxRows")
        spark.conf.unset("aulamart.skew.shares")
    assert got == expected


def test_every_hot_key_is_split(spark, forced_shuffle):
    spark.conf.set("aulamart.skew.shares", "1500")
    facts = spark.range(3000).selectExpr("CAST(id % 1500 AS STRING) AS k", "id AS v")
    members = spark.range(1500).selectExpr("CAST(id AS STRING) AS k", "id AS sk")
    hot = find_hot_keys(facts, ["k"], include_null=False)
    assert hot.count() == 1500
    found = left_lookup(facts, members, "sk", ["k"], hot=hot)
    assert found.count() == 3000 and found.where("sk <> v % 1500 OR sk IS NULL").isEmpty()


def test_counted_members_tell_the_hot_keys_of_their_rows(spark, forced_shuffle):
    rows = [("hot", "F")] * 300 + [("hot", "M")] * 50 + [(None, "F")] * 90 + [(str(k), "M") for k in range(200)]
    ids = spark.createDataFrame(rows, "id_persona string, sexo string")
    staging = typed_staging(ids.select(*[F.col(c) if c in ids.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]))
    built = build_dimensions(staging, ACTIVITY.dimensions)["dim_estudiante"]
    for include_null in (False, True):
        found = find_hot_keys(built.counted, ["id_persona"], include_null, MEMBER_ROWS)
        assert sorted_rows(found) == sorted_rows(find_hot_keys(staging, ["id_persona"], include_null))
        assert found.count() == 1 + include_null
