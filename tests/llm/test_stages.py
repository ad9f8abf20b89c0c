"""Stages of the corpus pipeline on invented documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aulamart.llm import stages

SCHEMA = "doc_id long, text string, lang string"


def test_texts_in_unlearned_languages_go(spark):
    draw = random.Random(5)
    # Made-up languages; nobody labels texts in the last two, of which one has a script of its own.
    syllables = {
        "aa": ["th", "er", "on", "ing"],
        "bb": ["sch", "keit", "ung", "ver"],
        "latin": ["szy", "wak", "moz", "erp"],
        "greek": ["και", "τον", "ρη", "σμ"],
    }
    make = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(20, 60)))
    known = [(k, make(lang), lang) for k, lang in enumerate(["aa", "bb"] * 100)]
    unlabelled = [(200 + k, make(lang), None) for k, lang in enumerate(["aa", "bb"] * 10)]
    # A few known words among many others do not make a text one in a known language.
    strange = [(300 + k, f"{make(lang)} thering onther", None) for k, lang in enumerate(["latin", "greek"] * 10)]
    docs = spark.createDataFrame([*known, *unlabelled, *strange], SCHEMA)
    kept = stages.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [row[0] for row in [*known, *unlabelled]]


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(8)
    make = lambda: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(40))
    first, second, third, fourth = (make() for _ in range(4))
    rows = [
        (1, first, "aa"),
        (2, first, "aa"),
        (2, second, "aa"),  # the id of a copy, with a text that nothing else has
        (3, third, "aa"),
        (3, third, "aa"),
        (None, third, "aa"),
        (4, f"{third} end", "aa"),
        (None, fourth, "aa"),
        (5, "", "aa"),
        (5, None, "aa"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, first), (2, second), (3, third), (None, fourth), (5, ""), (5, None)]
    assert sorted(map(str, expected)) == sorted(str((r["doc_id"], r["text"])) for r in kept.collect())


@pytest.mark.parametrize("stage", [stages.keep_known_languages, stages.drop_toxic, stages.mix_sources])
def test_columns_of_any_name_come_out_unchanged(spark, odd, tmp_path, stage):
    spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    names = ["score", "size", "copy", "u", "of", "odds", "whole", "cut", "grade", "severity", "is_toxic", "lang_pred", "copies", "a.b"]
    docs = odd.select("doc_id", "text", "lang", "source", *[F.lit(-7.0 - i).alias(name) for i, name in enumerate(names)])
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(tuple(row)[4:] == tuple(-7.0 - i for i in range(len(names))) for row in rows)
    assert {row["doc_id"] for row in rows} <= {row["doc_id"] for row in docs.collect()}
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
