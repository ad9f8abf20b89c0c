"""Connected components of a table of links, by repeated joins that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.session import scratch_path


def _stored(links: DataFrame, folder: str) -> tuple[DataFrame, tuple]:
    links.write.parquet(folder)
    links = links.sparkSession.read.parquet(folder)
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``component``; ids that reach no smaller one are left out.

    ``links`` has two id columns, ``a`` and ``b``; direction, repeats and order do not matter,
    and rows with a null or with equal ids say nothing. Each step points every id to the
    smallest id next to it, first among its larger neighbours and then among its smaller ones,
    until nothing changes; the number of steps grows with the logarithm of a component's
    length. Steps are written below the checkpoint folder, so a lost executor costs one step.
    """
    folder = scratch_path(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = _stored(links, f"{folder}/0")
    for step in range(1, 100):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.where("a <> b").union(least.select("a", F.col("least").alias("b"))).distinct()
        links, after = _stored(small, f"{folder}/{step}")
        if after == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = after
    raise RuntimeError("the links did not settle in 99 steps")
