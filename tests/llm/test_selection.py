"""Quality rules, source mixing and quotation linking against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aulamart.llm.quality_rules import _at_most, apply_quality_rules, measure_texts
from aulamart.llm.quotations import build_conversations
from aulamart.llm.source_mixing import allocate_targets, plan_mix, take_documents
from tests.llm.conftest import texts

WORD = r"[^\x20\x09-\x0D]+"


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_of_texts(spark, odd, odd_rows):
    again = "a b c d e f a b c d e g\na b c d e\n\n x x x x x x x\na b c d e\n"
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = [(text,) for text in [again, *(row[1] for row in odd_rows)]]
    found = measure_texts(spark.createDataFrame(rows, "text string"), "text").collect()
    assert sorted((r["text"] or "", *(r[c] for c in counts)) for r in found) == sorted((t or "", *measured(t)) for (t,) in rows)


def test_binomial_chances_are_exact(spark):
    cases = [(0, 5, 0.1), (3, 40, 0.1), (9, 1000, 0.02)]
    for k, n, rate in cases:
        exact = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        found = spark.range(1).select(_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), rate)).first()[0]
        assert math.isclose(found, exact, rel_tol=1e-9)


def test_rules_spare_good_documents(spark, odd, odd_rows):
    good = [(k, text + " plain words that follow to make ten of them here", 1) for k, text in enumerate(texts(8, 1500, 20))]
    bad = [(10_000 + k, " ".join(f"{w}%%%" for w in text.split()) + " a b c d e f g h i j", 0) for k, text in enumerate(texts(9, 200, 40))]
    frame = spark.createDataFrame([*good, *bad], "doc_id long, text string, quality int").withColumn("lang", F.lit("en"))
    found = apply_quality_rules(frame.drop("quality"), frame.select("doc_id", "quality"))
    rates = {r["bad"]: r["kept"] for r in found.groupBy((F.col("doc_id") >= 10_000).alias("bad")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[False] > 0.98 and rates[True] < 0.2
    unlabelled = apply_quality_rules(odd, frame.select("doc_id", "quality").limit(0)).collect()
    assert len(unlabelled) == len(odd_rows) and all(r["kept"] != r["base_failed"] for r in unlabelled)


def test_targets_stop_at_twice_the_size():
    targets = allocate_targets({"b": 100, "a": 10, None: 1000, "c": 0}, (5, 2, 1), 1.5, 2.0)
    assert targets["a"] == 20 and targets["b"] == 200 and targets["c"] == 0
    assert math.isclose(sum(targets.values()), 1.5 * 1110)


def test_mix_meets_its_targets(spark, odd, odd_rows, empty):
    rows = [(k, text, f"s{k % 3}") for k, text in enumerate(texts(10, 900))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(frame)
    taken = take_documents(frame, plan).collect()
    sums = defaultdict(int)
    for r in taken:
        sums[r["source"]] += r["taken"]
        assert r["size"] == len(re.findall(WORD, r["text"])) and r["taken"] <= 2 * r["size"]
    assert all(abs(sums[r["source"]] - r["target"]) <= 60 for r in taken)
    again = take_documents(frame.repartition(5), plan_mix(frame.repartition(7))).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in taken)
    assert take_documents(odd, plan_mix(odd)).count() == len(odd_rows)
    assert take_documents(empty, plan_mix(empty)).count() == 0


def test_quotes_lead_to_their_messages(spark):
    # Invented chat turns.
    rows = [
        (1, 0, "user", "Where is the map?\nI lost it."),
        (1, 1, "assistant", "> where is  the map?\n> I lost it.\nOn the desk."),
        (1, 2, "user", "A new question"),
        (1, 3, "user", "> > I lost it.\n> On the desk.\nThanks!"),
        (1, 4, "user", "> Never said before\nHm."),
        (2, 0, "user", "On the desk."),
        (2, 1, None, None),
        (None, 1, "user", "> x\ny"),
        (3, None, "user", ">"),
    ]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, thread string")
    found = {(r["conv_id"], r["turn"]): r for r in build_conversations(frame).collect()}
    assert len(found) == len(rows)
    assert [(found[1, k]["thread"], found[1, k]["reply_to"], found[1, k]["text"]) for k in range(5)] == [
        (0, None, "Where is the map?\nI lost it."),
        (0, 0, "On the desk."),
        (2, None, "A new question"),
        (0, 1, "Thanks!"),
        (4, None, "Hm."),
    ]
    assert (found[1, 3]["n_passages"], found[1, 3]["n_linked"]) == (2, 2)
    assert found[2, 1]["text"] == "" and found[2, 0]["reply_to"] is None
    assert build_conversations(frame.limit(0)).count() == 0


def test_documents_are_taken_as_often_as_their_length_says(spark):
    draw = random.Random(5)
    rows = [(k, " ".join(["word"] * draw.choice([4, 64])), source) for k, source in enumerate(["a", "b", "c"] * 3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = plan_mix(frame, weights=(3, 1, 2), share=0.9, seed=3)
    copies = take_documents(frame, plan, seed=3).groupBy("source", "size").agg({"copies": "avg"}).collect()
    mean = {(r["source"], r["size"]): r[2] for r in copies}
    for source in "abc":
        # Sixteen times the length gives twice the copies.
        assert mean[source, 64] / mean[source, 4] == pytest.approx(2, rel=0.12)
    other = take_documents(frame, plan_mix(frame, weights=(3, 1, 2), share=0.9, seed=4), seed=4)
    both = other.select("doc_id", F.col("copies").alias("other")).join(take_documents(frame, plan, seed=3), "doc_id")
    assert both.where("copies <> other").count() > 1000
