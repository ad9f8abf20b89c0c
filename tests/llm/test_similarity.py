"""Similarity joins against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from aulamart.llm.components import connected_components
from aulamart.llm.embedding_dedup import link_vectors
from aulamart.llm.shingle_join import _signatures, allocate, join_shingles
from tests.llm.conftest import texts


def smallest_reached(ids: list, pairs: list[tuple]) -> dict:
    reached = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(reached[a], reached[b])
            changed |= reached[a] != least or reached[b] != least
            reached[a] = reached[b] = least
    return reached


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def test_components_of_chains_and_rings(spark):
    chain = [(k, k + 1) for k in range(1, 40)]
    ring = [(100 + k, 100 + (k + 1) % 9) for k in range(9)]
    links = [*chain, *ring, (5, 4), (200, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {k: 1 for k in range(2, 41)} | {100 + k: 100 for k in range(1, 9)}
    assert {r["id"]: r["component"] for r in found.collect()} == expected


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_shingle_groups_equal_all_pairs(spark, width, percent):
    draw = random.Random(width)
    documents = []
    for text in texts(3, 60, words=150):
        documents.append(text)
        for _ in range(draw.choice([0, 0, 2, 6])):
            words = text.split()
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(["new", "other", ""])
            documents.append("\t".join(words))
    rows = list(enumerate(documents))
    sets = [shingle_set(text, width) for text in documents]
    similar = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    reached = smallest_reached(list(range(len(rows))), similar)
    found = join_shingles(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        k: (len(sets[k]), reached[k]) for k in range(len(rows))
    }


def test_shingle_join_of_odd_rows(odd, odd_rows, empty):
    found = join_shingles(odd).collect()
    assert len(found) == len(odd_rows)
    assert join_shingles(empty).count() == 0
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert groups[None] is None
    assert groups[60] == 60 and groups[61] == 61 and groups[62] == 62  # null, empty and blank texts
    assert groups[64] == 63  # the same single word
    assert groups[69] == 0  # upper case


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_allocation_leaves_no_room_for_misses(percent):
    for largest in [*range(1, 300), 5000]:
        plan = allocate(largest, percent)
        differences = 2 * largest * (100 - percent) // (100 + percent)
        assert plan.plain + 2 * plan.deletions - 2 * plan.left_out > differences


def test_vectors_link_as_all_pairs_do(spark):
    draw = np.random.default_rng(5)
    rows, label = [], []
    for _ in range(40):
        centre = draw.normal(size=24)
        for _ in range(draw.integers(1, 8)):
            rows.append((centre + draw.normal(size=24) * 0.08).astype(float).tolist())
            label.append(int(draw.integers(2)))
    rows += [rows[0], rows[0], [0.0] * 24, None, [None] * 24, [float("nan")] * 24, [1.0, 2.0], rows[0]]
    label += [label[0], label[0], 0, 0, 0, 0, 0, None]
    table = [(k, vector, mark, "x") for k, (vector, mark) in enumerate(zip(rows, label, strict=True))]
    n = len(rows) - 6
    unit = np.array(rows[:n]) / np.linalg.norm(rows[:n], axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(label[:n])[:, None] == np.array(label[:n])[None, :])
    pairs = [(a, b) for a, b in zip(*np.nonzero(np.triu(close, 1)), strict=True)]
    reached = smallest_reached(list(range(len(rows))), pairs)
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, id string")
    found = {r["vec_id"]: r for r in link_vectors(frame).collect()}
    assert len(found) == len(rows)
    counts = [int(close[k].sum()) - 1 if k < n else 0 for k in range(len(rows))]
    assert sum(found[k]["n_links"] for k in found) >= 0.9 * sum(counts)
    assert all(found[k]["n_links"] <= counts[k] for k in found)
    assert np.mean([found[k]["component_id"] == reached[k] for k in found]) > 0.9
    assert all(found[k]["kept"] == (found[k]["component_id"] == k) for k in found)
    assert link_vectors(frame.limit(0)).count() == 0


def test_copies_are_indexed_once():
    def keys(column: list[str], batches: int) -> list[tuple]:
        batch = pa.RecordBatch.from_arrays([pa.array(column)], ["text"])
        found = _signatures([batch] * batches, width=4, percent=85)
        return sorted(row for part in found for row in zip(*(c.to_pylist() for c in part.columns), strict=True))

    one, other = texts(3, 2)
    assert keys([one, one, other, one], 3) == keys([one, other], 1)
