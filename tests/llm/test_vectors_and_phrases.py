"""Clusters, top scores and phrases against plain computations on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulamart.llm import vector_clusters
from aulamart.llm.phrases import merge_counters, mine_phrases
from aulamart.llm.top_scores import top_scores
from aulamart.llm.vector_clusters import cluster_vectors, encode_block

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, score int, rank int, id long"
ODD = [None, [], [1.0, 2.0], [None] * 8, [float("nan")] * 8, [float("inf")] * 8]


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Invented vectors with ties, copies, a repeated row, unusable rows and columns with clashing names."""
    draw = np.random.default_rng(3)
    made = (draw.normal(size=(150, 8)) / 4).tolist()
    made += made[:20] + [[0.0] * 8] * 12 + ODD
    rows = [(k * 5, x) for k, x in enumerate(made)]
    return [(*row, 1, "c", 2, 3, 4) for row in [*rows, rows[7], (None, made[1])]]


def plain_clusters(rows: list[tuple], n: int, rounds: int) -> tuple[list, list]:
    points = [[math.floor(256 * v) for v in x] for _, x in rows]
    ranked = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = [points[i] for i in ranked[:n]]

    def assign() -> list[tuple[int, int]]:
        squares = [[sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids] for p in points]
        return [(min(s), s.index(min(s))) for s in squares]

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [p for p, (_, cluster) in zip(points, found, strict=True) if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assign(), centroids


@pytest.mark.parametrize("page", [1 << 15, 16])
def test_clusters_equal_plain_k_means(spark, vectors, monkeypatch, page):
    monkeypatch.setattr(vector_clusters, "PAGE", page)
    usable = [(i, x) for i, x, *_ in vectors if i is not None and x and len(x) == 8 and x not in ODD]
    expected, centroids = plain_clusters(usable, 9, 3)
    frame = spark.createDataFrame([row for row in vectors if row[0] is not None], SCHEMA).repartition(3)
    found = cluster_vectors(frame, n_clusters=9, rounds=3, dimensions=8).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == sorted(
        (i, cluster, distance) for (i, _), (distance, cluster) in zip(usable, expected, strict=True)
    )
    by_cluster = Counter()
    for distance, cluster in expected:
        by_cluster[cluster] += distance
    assert {r["inertia"] for r in found} == {sum(by_cluster.values())}
    assert {(r["cluster"], r["cluster_inertia"]) for r in found} == set(by_cluster.items())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all(r["centroid_sha256"] == digest[r["cluster"]] for r in found)


def test_clusters_of_odd_tables(spark, vectors):
    frame = spark.createDataFrame(vectors, SCHEMA)
    assert cluster_vectors(frame.limit(0), dimensions=8).count() == 0
    assert cluster_vectors(frame.where("vec_id <= 10"), n_clusters=40, dimensions=8).count() == 3
    assert cluster_vectors(frame, n_clusters=5, dimensions=8).where("vec_id IS NULL").count() == 1


def test_blocks_are_encoded_without_loss():
    block = np.random.default_rng(1).integers(-3, 3, (500, 3))
    distinct, codes = encode_block(block)
    assert (distinct[codes] == block).all()
    assert len(distinct) == len({tuple(row) for row in block.tolist()})


@pytest.mark.parametrize(("k", "scale"), [(10, 1024), (200, 1024), (3, 1 << 24)])
def test_top_scores_equal_all_pairs(spark, vectors, k, scale):
    usable = {i: [math.floor(scale * v) for v in x] for i, x, *_ in vectors if i is not None and x not in ODD or x in ([], [1.0, 2.0])}
    expected = []
    for query in [i for i in usable if i % 20 == 0]:
        scores = [(-sum(a * b for a, b in zip(usable[query], x, strict=False)), i) for i, x in usable.items() if i != query]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    frame = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    found = top_scores(frame, F.col("vec_id") % 20 == 0, k=k, scale=scale)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_scores(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def plain_phrases(rows: list[tuple], least: int, longest: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", text or ""):
            words = re.findall("[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    longer = Counter()
    for phrase, a in candidates.items():
        words = phrase[1:]
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (phrase[0], *words[i : i + n])
                longer[part] = max(longer[part], a)
    found = []
    for (lang, *words), a in candidates.items():
        if longer[(lang, *words)] * 100 >= 80 * a:
            continue
        sides = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, (left, right) = min((2000000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(sides))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(4)
    vocabulary = ["the", "The", "of", "é", "中文", "new", "york", "city", "a", "b-c", "(x)", "#"]
    rows = [("new york city hall", "en")] * 9
    for _ in range(400):
        words = draw.choices(vocabulary, weights=range(12, 0, -1), k=draw.randint(0, 30))
        text = "".join(word + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " ; "]) for word in words)
        rows.append((text, draw.choice(["en", "en", "fr", None])))
    rows += [(None, "en"), ("", None), (" .. ", "de"), ("one\r\ntwo", "de"), (rows[20][0] * 200, "fr")]
    frame = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "text string, lang string, n int, a int, phrase int")
    found = mine_phrases(frame.repartition(5), least=8, top=50)
    expected = plain_phrases(rows, 8, 4, 50)
    assert len({row[0] for row in expected}) == 3
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert mine_phrases(frame.limit(0)).count() == 0


def test_frequent_keys_keep_their_counter_in_every_order_of_merging():
    draw = np.random.default_rng(8)
    stream = np.concatenate([draw.integers(0, 3000, 6000), np.repeat([5, 7, 11], 40)]).astype(np.uint64)
    exact = Counter(stream.tolist())
    for _ in range(5):
        parts = np.array_split(draw.permutation(stream), 12)
        keys, counts, error = np.empty(0, np.uint64), np.empty(0, np.int64), 0
        for part in parts:
            more, n = np.unique(part, return_counts=True)
            capacity = len(stream) // 40 + 1
            keys, counts, lowered = merge_counters(np.concatenate([keys, more]), np.concatenate([counts, n]), capacity)
            error += lowered
            assert len(keys) <= capacity
        kept = dict(zip(keys.tolist(), counts.tolist(), strict=True))
        assert error < 40
        assert all(kept[key] <= n <= kept[key] + error for key, n in exact.items() if n >= 40)
