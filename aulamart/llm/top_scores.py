"""Exact search for the highest inner products, by a uniform threshold in three phases.

A score is the sum of the scores of a few blocks of components, each a list of its own.

1. Every list gives its best entries. The full scores of these vectors give each query a cutoff:
   the lowest of the ``k`` best, which no result can miss.
2. A vector that reaches the cutoff reaches an equal share of it in some list, so every list gives
   all entries from that share on.
3. The full scores of these entries are resolved, and those that reach the cutoff are ranked.

Queries and vectors meet in tiles of bounded size. The cutoff travels with its query, so a tile
returns little beyond the results, however many tiles there are.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulamart.session import scratch_path

#: A tile holds about so many queries and vectors.
QUERIES, VECTORS = 1 << 14, 1 << 16
#: Numbers in one matrix of scores.
SCORES = 1 << 22
LOWEST = -(1 << 63)
ENTRY = "query_id long, vec_id long, score long"


def _matrices(queries: pd.DataFrame, vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both sides as numbers whose inner products are exact; shorter vectors are filled with zeros."""
    width = max(1, *(max(map(len, side["x"])) for side in (queries, vectors)))
    sides = []
    for side in (queries, vectors):
        matrix = np.zeros((len(side), width), np.int64)
        for row, x in zip(matrix, side["x"], strict=True):
            row[: len(x)] = x
        sides.append(matrix)
    largest = width * math.prod(max(1, abs(int(side.min())), abs(int(side.max()))) for side in sides)
    if largest >= 1 << 63:
        raise ValueError("an inner product may not fit in 64 bits")
    return tuple(side.astype(float) for side in sides) if largest < 1 << 53 else tuple(sides)


def best_entries(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores of a row lie, the highest first; of equal ones, the smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, lists: int, resolve: bool) -> pd.DataFrame:
    """The ``k`` best entries of one tile: among the best of each list, or with ``resolve`` among all that reach the cutoff."""
    found = []
    if len(queries) and len(vectors):
        q, x = _matrices(queries, vectors)
        ids, query_ids = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        cuts = np.array_split(np.arange(q.shape[1]), min(lists, q.shape[1]))
        step = max(1, SCORES // len(x))
        for start in range(0, len(q), step):
            parts = [q[start : start + step, cut] @ x[:, cut].T for cut in cuts]
            for row, query in enumerate(query_ids[start : start + step]):
                others = np.flatnonzero(ids != query)
                if resolve:
                    cutoff = int(queries["cutoff"].iat[start + row])
                    share = -(-cutoff // len(parts))
                    at = others[np.logical_or.reduce([part[row, others] >= share for part in parts])]
                else:
                    best = [others[best_entries(part[row, others], ids[others], k)] for part in parts]
                    at = np.unique(np.concatenate(best))
                scores = np.sum([part[row, at] for part in parts], axis=0).astype(np.int64)
                if resolve:
                    at, scores = at[scores >= cutoff], scores[scores >= cutoff]
                best = best_entries(scores, ids[at], k)
                found.append((np.full(len(best), query), ids[at][best], scores[best]))
    columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))


def _in_tiles(side: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
    """Rows dealt over their own blocks by ``key``, and repeated for each block of the other side."""
    side = side.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int"))
    return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))


def _meet(queries: DataFrame, vectors: DataFrame, n_queries: int, n_vectors: int, **how) -> DataFrame:
    """All queries against all vectors, one group for each pair of a block of queries and one of vectors."""
    a = max(1, math.ceil(n_queries / QUERIES))
    # A search over few vectors still uses every core.
    b = max(math.ceil(n_vectors / VECTORS), queries.sparkSession.sparkContext.defaultParallelism)
    left = _in_tiles(queries, "query_id", "query_block", a, "vector_block", b)
    right = _in_tiles(vectors, "vec_id", "vector_block", b, "query_block", a)
    tile = ["query_block", "vector_block"]
    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(partial(_tile, **how), ENTRY)


def top_scores(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, lists: int = 4) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest inner products.

    Needs vec_id and embedding (an array of numbers), whose components are scaled and rounded down
    to integers; ``is_query`` is a condition on vec_id. Returns query_id, rank (from 1), vec_id and
    score; equal scores rank by vec_id, and a query with fewer than ``k`` others gets them all.
    Vectors that are null or hold null or non-finite components take no part, nor do rows without
    vec_id. An id that repeats counts once, with its smallest vector; of vectors of different lengths,
    the shorter counts as filled with zeros. Scores beyond 64 bits fail the job.
    """
    spark = embeddings.sparkSession
    folder = scratch_path(spark, "top-scores")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors = stored(vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("x")), "vectors")
    queries = spark.read.parquet(f"{folder}/vectors").where(is_query).withColumnRenamed("vec_id", "query_id")
    sizes = {"n_queries": queries.count(), "n_vectors": vectors.count()}

    listed = stored(_meet(queries, vectors, **sizes, k=k, lists=lists, resolve=False), "listed")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    last = listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    cutoffs = last.select("query_id", F.col("score").alias("cutoff"))
    # A query with fewer than k others takes them all.
    queries = queries.join(cutoffs, "query_id", "left").na.fill(LOWEST, ["cutoff"])
    resolved = _meet(queries, vectors, **sizes, k=k, lists=lists, resolve=True)
    ranked = resolved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
