"""Comparison of all members of lists, however long, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tile holds two blocks of about so many members at most.
BLOCK = 1000
TILE = ["tile_a", "tile_b"]


def cut_into_tiles(members: DataFrame, of: list[str], member: str) -> DataFrame:
    """Members of lists of two or more, once for each tile that they are part of.

    The columns ``of`` name a list. A long list is cut into blocks by a hash of ``member``; each
    pair of blocks is a tile, and so is each block alone. Adds block, tile_a and tile_b.
    """
    lengths = members.groupBy(*of).agg(F.count("*").alias("length")).where("length > 1")
    cut = members.join(lengths, of).withColumn("blocks", F.ceil(F.col("length") / BLOCK).cast("int"))
    cut = cut.withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.withColumns({"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")})
    return cut.drop("length", "blocks", "other")


def by_tile(frame: DataFrame, of: list[str]) -> DataFrame:
    """The rows of each tile one after the other, in one task."""
    return frame.repartition(*of, *TILE).sortWithinPartitions(*of, *TILE, "block")


def whole_tiles(frames: Iterable[pd.DataFrame], of: list[str]) -> Iterator[tuple[pd.DataFrame, list[slice]]]:
    """From rows in the order of ``by_tile``: frames of whole tiles, and where each tile lies."""
    columns, held = [*of, *TILE], None
    for frame in frames:
        if not len(frame):
            continue
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        start = int(np.argmax((held[columns] == held[columns].iloc[-1]).all(axis=1).to_numpy()))
        if start:
            yield _sliced(held.iloc[:start], columns)
            held = held.iloc[start:].reset_index(drop=True)
    if held is not None:
        yield _sliced(held, columns)


def _sliced(frame: pd.DataFrame, columns: list[str]) -> tuple[pd.DataFrame, list[slice]]:
    new = np.logical_or.reduce([frame[c].to_numpy()[1:] != frame[c].to_numpy()[:-1] for c in columns])
    return frame, [slice(*x) for x in pairwise([0, *(np.flatnonzero(new) + 1), len(frame)])]


def apart(blocks: np.ndarray) -> bool:
    """Whether a tile compares two blocks, so that pairs within one of them belong to another tile."""
    return bool((blocks != blocks[0]).any())
