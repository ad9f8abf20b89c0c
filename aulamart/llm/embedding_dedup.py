"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order. Near-duplicates keep
most of these points, so each vector is listed under every set of ``shared`` of its ``nearest``
pivots, and two vectors meet exactly when they have that many pivots in common. Vectors that
meet are verified by their cosine. Equal vectors are verified as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.llm.components import connected_components
from aulamart.llm.tiles import apart, by_tile, cut_into_tiles, whole_tiles
from aulamart.session import scratch_path

#: What names a list of vectors: their label, and a set of pivots.
LIST = ["label", "key"]


def _unit(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors of length one, cut or filled with zeros to ``width`` components."""
    x = np.zeros((len(vectors), width))
    for row, vector in zip(x, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    x /= np.maximum(np.abs(x).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), np.finfo(float).tiny)


def choose_pivots(sample: np.ndarray, n_pivots: int, alike: float = 0.8) -> np.ndarray:
    """The first ``n_pivots`` vectors of a sample that are not ``alike`` (in cosine) to an earlier one.

    Pivots from one tight group would be about as near to all its vectors, in no stable order.
    """
    chosen: list[np.ndarray] = []
    for vector in sample:
        if not chosen or np.max(np.stack(chosen) @ vector) < alike:
            chosen.append(vector)
        if len(chosen) == n_pivots:
            break
    return np.stack(chosen) if chosen else np.ones((1, 1))


def pivot_keys(unit: np.ndarray, pivots: np.ndarray, nearest: int, shared: int) -> np.ndarray:
    """A number for each set of ``shared`` pivots among each vector's ``nearest``."""
    count = len(pivots)
    nearest = min(nearest, count)
    close = np.sort(np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)
    sets = list(combinations(range(nearest), min(shared, nearest)))
    keys = np.zeros((len(unit), len(sets)), np.int64)
    for column, members in enumerate(sets):
        for member in members:
            keys[:, column] = keys[:, column] * count + close[:, member]
    return keys


def _listed(frames: Iterable[pd.DataFrame], pivots: np.ndarray, nearest: int, shared: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        keys = pivot_keys(_unit(frame["embedding"], pivots.shape[1]), pivots, nearest, shared)
        repeated = frame[["id", "label"]].loc[frame.index.repeat(keys.shape[1])]
        yield repeated.assign(key=keys.ravel())


def _smallest_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each row of ``a`` shares with the same row of ``b``."""
    none = np.iinfo(np.int64).max
    return np.min([np.where((b == column[:, None]).any(axis=1), column, none) for column in a.T], axis=0)


def _tile_links(ids, copies, blocks, unit, keys, key: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's links within one tile, and the smallest vector that they reach there.

    A pair that meets under several keys counts under the smallest of them alone, and one within
    a block in the tile of that block with itself.
    """
    close = np.triu(unit @ unit.T >= least, 1)
    if apart(blocks):
        close &= blocks[:, None] != blocks[None, :]
    a, b = np.nonzero(close)
    own = np.zeros(len(a), bool)
    for start in range(0, len(a), 100_000):
        part = slice(start, start + 100_000)
        own[part] = _smallest_common(keys[a[part]], keys[b[part]]) == key
    a, b = a[own], b[own]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            return links.astype(np.int64), root


def _links(
    frames: Iterable[pd.DataFrame], pivots: np.ndarray, nearest: int, shared: int, least: float
) -> Iterator[pd.DataFrame]:
    """The links of all tiles."""
    for frame, tiles in whole_tiles(frames, LIST):
        ids, copies, blocks, listed = (frame[c].to_numpy() for c in ("id", "copies", "block", "key"))
        vectors = frame["embedding"].to_list()
        unit = _unit(vectors, max(map(len, vectors)))
        keys = pivot_keys(_unit(vectors, pivots.shape[1]), pivots, nearest, shared)
        links, root = np.zeros(len(frame), np.int64), ids.copy()
        for tile in tiles:
            if tile.stop - tile.start > 1:
                links[tile], root[tile] = _tile_links(
                    ids[tile], copies[tile], blocks[tile], unit[tile], keys[tile], listed[tile.start], least
                )
        linked = links > 0
        yield pd.DataFrame({"id": ids[linked], "links": links[linked], "root": root[linked]})


def link_vectors(
    embeddings: DataFrame, least: float = 0.98, n_pivots: int = 128, nearest: int = 5, shared: int = 3
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Needs vec_id, embedding (an array of numbers) and label. Returns one row per input row:
    vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that links
    reach, itself included), kept (whether it is that one). A vector links with nothing if it or
    its label is null, if all its components are zero, or if one is null or not finite; vectors of
    different lengths do not link. The pivots come from 16 * ``n_pivots`` vectors picked by a hash.
    """
    spark = embeddings.sparkSession
    folder = scratch_path(spark, "vectors")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>"))
    # The label of a list is the given one and the vector's length.
    label = F.concat_ws(" ", F.size("embedding"), F.col("label").cast("string"))
    vectors = vectors.withColumn("label", F.when(F.coalesce(usable, F.lit(False)), label))
    vectors = vectors.withColumn("same", F.xxhash64("label", "embedding"))
    classes = stored(
        vectors.where("label IS NOT NULL")
        .groupBy("label", "same")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")),
        "classes",
    )
    sample = classes.orderBy(F.xxhash64("id"), "label").limit(16 * n_pivots).select("embedding").toArrow().to_pandas()["embedding"]
    pivots = choose_pivots(_unit(sample.to_list(), max(map(len, sample), default=1)), n_pivots)
    index = {"pivots": pivots, "nearest": nearest, "shared": shared}

    listed = stored(classes.select("id", "label", "embedding").mapInPandas(partial(_listed, **index), "id long, label string, key long"), "lists")
    met = cut_into_tiles(listed, LIST, "id").join(classes.select("id", "label", "copies", "embedding"), ["id", "label"])
    met = by_tile(met, LIST)
    links = stored(met.mapInPandas(partial(_links, **index, least=least), "id long, links long, root long"), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))

    found = classes.select("label", "same", "id", "copies")
    found = found.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
    joined = vectors.select("vec_id", "label", "same").join(found, ["label", "same"], "left")
    component = F.coalesce("component", "id", "vec_id")
    return joined.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
