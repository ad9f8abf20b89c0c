"""Exact k-means of integer vectors, with distances taken from dictionaries of subvectors.

Vectors are stored in pages. A page cuts its vectors into blocks of a few components and keeps each
distinct subvector of a block once, with a code for each vector. A round then computes the distance
of every distinct subvector to every centroid once, and a vector's distances are sums looked up by
its codes. All arithmetic is on integers, so neither the order of rows nor the pages matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.session import scratch_path
from aulamart.sources.files import ensure_parallelism

#: The most vectors of a page; a code then fits in 16 bits.
PAGE = 1 << 15
#: Components must stay below this, so that a squared distance fits in 64 bits.
LARGEST = 1 << 27
#: A cluster's number of vectors and componentwise sums, from one task.
SUMS = "cluster int, n long, sums array<long>"


def encode_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a block of components, and the code of each row's subvector."""
    codes, first = np.zeros(len(block), np.int64), np.zeros(1, np.int64)
    for column in block.T:
        values, place = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * len(values) + place, return_index=True, return_inverse=True)
    return block[first], codes


def _page(ids: list[pa.Array], vectors: list[np.ndarray], width: int) -> pa.RecordBatch:
    """One row that holds the ids, the distinct subvectors and the codes of a page."""
    x, subvectors, codes = np.concatenate(vectors), [], []
    for start in range(0, x.shape[1], width):
        distinct, code = encode_block(x[:, start : start + width])
        subvectors.append(distinct.astype(np.int32).tobytes())
        codes.append(code.astype(np.uint16).tobytes())
    columns = [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64()))]
    columns += [pa.array([c], pa.list_(pa.binary())) for c in (subvectors, codes)]
    return pa.RecordBatch.from_arrays(columns, ["ids", "subvectors", "codes"])


def _pages(batches: Iterable[pa.RecordBatch], dimensions: int, scale: float, width: int) -> Iterator[pa.RecordBatch]:
    ids, vectors, held = [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, PAGE):
            part = batch.slice(start, PAGE)
            if held + part.num_rows > PAGE:
                yield _page(ids, vectors, width)
                ids, vectors, held = [], [], 0
            x = np.floor(part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions) * scale)
            if np.abs(x).max(initial=0) >= LARGEST:
                raise ValueError(f"a component is beyond {LARGEST / scale}, where distances do not fit in 64 bits")
            ids.append(part["vec_id"])
            vectors.append(x.astype(np.int64))
            held += part.num_rows
    if held:
        yield _page(ids, vectors, width)


def _nearest(page: dict, centroids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a page, the first of equally near ones, and its squared distance."""
    total = np.zeros((len(page["ids"]), len(centroids)), np.int64)
    for number, (subvectors, codes) in enumerate(zip(page["subvectors"], page["codes"], strict=True)):
        near = centroids[:, number * width : (number + 1) * width]
        distinct = np.frombuffer(subvectors, np.int32).reshape(-1, near.shape[1]).astype(np.int64)
        distance = np.zeros((len(distinct), len(centroids)), np.int64)
        for component in range(near.shape[1]):
            distance += (distinct[:, component, None] - near[None, :, component]) ** 2
        total += distance[np.frombuffer(codes, np.uint16)]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _cluster_sums(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """How many vectors each centroid gets in this task, and their componentwise sums."""
    count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for batch in batches:
        for page in batch.to_pylist():
            cluster, _ = _nearest(page, centroids, width)
            count += np.bincount(cluster, minlength=len(centroids))
            for number, (subvectors, codes) in enumerate(zip(page["subvectors"], page["codes"], strict=True)):
                part = sums[:, number * width : (number + 1) * width]
                distinct = np.frombuffer(subvectors, np.int32).reshape(-1, part.shape[1]).astype(np.int64)
                np.add.at(part, cluster, distinct[np.frombuffer(codes, np.uint16)])
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array(count[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
        ["cluster", "n", "sums"],
    )


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.to_pylist():
            cluster, distance = _nearest(page, centroids, width)
            columns = [pa.array(page["ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 2,
    width: int = 2,
) -> DataFrame:
    """Assign each vector, scaled and rounded down to integers, to the nearest of ``n_clusters`` centroids.

    Needs vec_id and embedding (an array of numbers); other columns are ignored. Only vectors of
    exactly ``dimensions`` components take part, none of them null or not finite. The centroids start
    as the vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256, and each round replaces them by
    the mean of their vectors, rounded down; one without vectors stays. Returns one row per vector
    that takes part: vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256. Repeated rows count as often as they come, one without vec_id starts no
    centroid unless others are too few, and an empty table gives an empty one. A component of
    2 ** 27 / ``scale`` or more fails the job.
    """
    spark = embeddings.sparkSession
    folder = scratch_path(spark, "clusters")
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where((F.size("embedding") == dimensions) & finite)
    order = F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    start = vectors.orderBy(order, "embedding").limit(n_clusters).select("embedding").collect()
    centroids = np.floor(np.array([r[0] for r in start]).reshape(-1, dimensions) * scale).astype(np.int64)

    pages = ensure_parallelism(vectors, "vec_id").mapInArrow(
        partial(_pages, dimensions=dimensions, scale=float(scale), width=width),
        "ids array<long>, subvectors array<binary>, codes array<binary>",
    )
    pages.write.parquet(f"{folder}/pages")
    pages = spark.read.parquet(f"{folder}/pages")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dimensions)]
    for _ in range(rounds if len(centroids) else 0):
        sums = pages.mapInArrow(partial(_cluster_sums, centroids=centroids, width=width), SUMS)
        # One row per centroid comes back, whatever the number of vectors.
        for cluster, n, *total in sums.groupBy("cluster").agg(F.sum("n"), *exact).collect():
            centroids[cluster] = [int(x) // n for x in total]

    found = pages.mapInArrow(partial(_assigned, centroids=centroids, width=width), "vec_id long, cluster int, distance long")
    found.write.parquet(f"{folder}/assigned")
    found = spark.read.parquet(f"{folder}/assigned")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)]
    each = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return found.join(F.broadcast(each), "cluster").select(*columns)
