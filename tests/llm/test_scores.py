"""Models on texts that the tests make: held-out accuracy, exact counts and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from aulamart.llm.language_id import fit_language_filters, identify_languages
from aulamart.llm.language_model import _untrained, fit_language_model, noise_slopes, score_texts, token_chances
from aulamart.llm.toxicity import fit_ordinal, fit_severity, grade_toxicity


def test_languages_of_held_out_texts(spark, odd, odd_rows, empty):
    draw = random.Random(4)
    syllables = {"aa": ["th", "er", "on", "ing"], "bb": ["sch", "keit", "ung", "ver"], "cc": ["eau", "ou", "tré", "que"]}
    make = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(2, 30)))
    rows = [(k, make(lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 100)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_language_filters(frame.where("doc_id % 2 = 0"))
    found = identify_languages(frame.where("doc_id % 2 = 1"), filters).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found)
    strange = identify_languages(odd, filters)
    assert strange.columns.count("score") == 1 and strange.count() == len(odd_rows)
    undetermined = {r["text"] for r in strange.where("lang_pred = 'und'").collect()}
    assert undetermined == {None, "", " \n\t ", "### *** |"}
    assert identify_languages(empty, filters).count() == 0
    assert {r["lang_pred"] for r in identify_languages(odd, fit_language_filters(empty)).collect()} == {"und"}


def test_thresholds_are_ordered_and_shared():
    draw = np.random.default_rng(2)
    features = draw.integers(0, 5, 4000)
    grades = np.clip((features + draw.normal(0, 0.5, 4000)).round(), 0, 3).astype(int)
    weights, thresholds = fit_ordinal(np.arange(4000), features, grades, 5)
    assert (np.diff(weights) > 0).all() and (np.diff(thresholds) > 0).all()


def test_toxic_texts_are_found(spark, odd, odd_rows, empty):
    draw = random.Random(6)
    words = ["".join(draw.choices("mnoprstaeiu", k=6)) for _ in range(300)]
    # Made-up insults: stems that only toxic texts have, with changing ends.
    rude = lambda: draw.choice(["zorgel", "quabbe", "wixnut"]) + draw.choice(["", "s", "ish", "en"])
    rows = []
    for k in range(600):
        text = draw.choices(words, k=40)
        toxic = int(k % 5 == 0)
        for _ in range(toxic * draw.randint(2, 8)):
            text.insert(draw.randrange(40), rude())
        rows.append((k, " ".join(text), toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_severity(frame.select("doc_id", "text"), frame.where("doc_id < 400").select("doc_id", "toxic"))
    found = grade_toxicity(frame.where("doc_id >= 400"), model).collect()
    assert np.mean([r["is_toxic"] == bool(r["toxic"]) for r in found]) > 0.97
    bare = "mana zorgel seri quabbes tora wixnut wixnuts nora"
    marked = bare.replace("zorgel", '"zorgel"').replace("quabbes", "(«quabbes»)!").replace("wixnut ", "“wixnut” ").replace("wixnuts", "...wixnuts,")
    pair = grade_toxicity(spark.createDataFrame([(1, bare), (2, marked), (3, "!!! ... “”")], "doc_id long, text string"), model)
    pair = {r["doc_id"]: r for r in pair.collect()}
    assert pair[1]["severity"] == pair[2]["severity"] and pair[1]["is_toxic"] and not pair[3]["is_toxic"]
    assert grade_toxicity(odd, model).where("is_toxic").count() == 0 and grade_toxicity(odd, model).count() == len(odd_rows)
    none = fit_severity(empty, frame.select("doc_id", "toxic").limit(0))
    assert {r["severity"] for r in grade_toxicity(odd, none).collect()} == {0.0}


def test_slopes_vanish_at_the_true_chances():
    shares = np.log(np.array([0.5, 0.3, 0.2]))
    chances = np.array([0.1, 0.6, 0.3])
    # One row for each choice, weighted by how often it follows.
    slopes = noise_slopes(np.tile(np.log(chances), (3, 1)), np.arange(3), shares)
    assert np.allclose(chances @ slopes, 0)
    assert (chances @ noise_slopes(np.tile(np.log(chances) + [0, 0.5, 0], (3, 1)), np.arange(3), shares))[1] > 0


def _plain_chance(model, before: tuple[int, int], token: int) -> float:
    """The probability of a type after the types one and two places before it, choice by choice."""
    context = [float(a + b) for a, b in zip(model.vectors[before[0]], model.vectors[model.n_types + before[1]], strict=True)]
    weight = lambda row: math.exp(sum(float(x) * y for x, y in zip(model.vectors[row], context, strict=True)))
    classes = range(2 * model.n_types, 2 * model.n_types + model.n_classes)
    own = token // model.width if token < model.n_own else token - model.n_own + model.n_own_classes
    chance = weight(classes[own]) / sum(map(weight, classes))
    if token < model.n_own:
        words = [k for k in range(model.n_own) if k // model.width == own]
        chance *= weight(classes.stop + token) / sum(weight(classes.stop + k) for k in words)
    return chance


def test_word_chances(spark, tmp_path):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    # Made-up texts in which a word tells the next one three times out of four.
    def text() -> str:
        at, out = draw.randrange(60), []
        for _ in range(80):
            at = (at * 7 + 3) % 60 if draw.random() < 0.75 else draw.randrange(60)
            out.append(words[at])
        return " ".join(out)

    frame = spark.createDataFrame([(k, text()) for k in range(3000)], "doc_id long, text string").repartition(2)
    model, _ = fit_language_model(frame.where("doc_id % 5 != 1"), str(tmp_path / "counts"))
    end = model.n_types - 1
    for before in ((3, 5), (end, end), (end - 1, 7)):
        found = [token_chances(model, np.array([before[1], before[0], k]), np.array([0]))[2] for k in range(model.n_types)]
        assert np.allclose(10 ** np.array(found), [_plain_chance(model, before, k) for k in range(model.n_types)], atol=1e-5)
        assert abs(sum(10 ** np.array(found)) - 1) < 1e-4
    first = token_chances(model, np.array([4, end, 4, end]), np.array([0, 2]))
    assert np.allclose(first[:2], first[2:]) and np.isclose(10 ** first[0], _plain_chance(model, (end, end), 4), atol=1e-5)

    found = score_texts(frame.where("doc_id % 5 = 1"), frame.where("doc_id % 5 != 1")).toPandas()
    assert found["score"].sum() > 0.8 * found["base_score"].sum()
    shuffled = frame.where("doc_id % 5 = 1").selectExpr("doc_id", "array_join(array_sort(split(text, ' ')), ' ') AS text")
    assert score_texts(shuffled, frame.where("doc_id % 5 != 1")).toPandas()["score"].sum() < found["score"].sum()


def test_every_text_trains_the_vectors(spark, tmp_path):
    frame = spark.createDataFrame([(f"first{k} second{k}",) for k in range(300)], "text string").repartition(2)
    model, _ = fit_language_model(frame, str(tmp_path / "counts"))
    start = _untrained(model, np.full(model.n_own, 1.5))
    moved = (model.vectors != start.vectors).any(axis=1)
    # A first step, from equal targets, leaves the words before them as they are; the two later rounds move theirs.
    assert model.n_own > 250 and 0.55 < moved[: model.n_own].mean() < 0.8


def test_text_scores(odd, odd_rows, empty):
    corpus = odd.where("doc_id % 2 = 0")
    found = score_texts(odd, corpus).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(token for row in odd_rows if row[0] is not None and row[0] % 2 == 0 for token in tokens(row[1]))
    divisor = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted(
        (row[0] if row[0] is not None else -1, len(tokens(row[1])), sum(counts[x] > 0 for x in tokens(row[1])),
         round(sum(math.log10((counts[x] + 0.5) / divisor) for x in tokens(row[1])), 4))
        for row in odd_rows
    )
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == expected
    assert {r["train_tokens"] for r in found} == {sum(counts.values())}
    assert all(r["score"] < 0 for r in found)
    assert score_texts(empty, corpus).count() == 0
    assert score_texts(odd, empty).count() == len(odd_rows)
