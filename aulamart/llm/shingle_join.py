"""Exact similarity join of documents on word shingles, by partitions of the shingle universe.

Two sets of at most n shingles with a Jaccard similarity of at least t differ in at most
H = n * 2(1-t)/(1+t) shingles. All possible shingles are hashed into segments. A segment is
indexed as it is (one difference spoils it) or with its one-deletion neighbourhood (two
differences spoil it). When these numbers add up to more than H, similar sets agree in some
segment, so no link is lost. Sets are compared within size bands; a band's allocation weighs
the rows it indexes against the documents that near-empty segments would bring together.

Texts with the same shingles form one class before the join. Classes that meet in an indexed
segment are first compared with the one that meets most others, then, where a segment still holds
several components, with all others there. Sketches bound the similarity of two sets; only pairs
that can be similar enough are verified, by their whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.llm.components import connected_components
from aulamart.llm.text import mix, shingle_keys, split_keys, sum_by_row, text_slices
from aulamart.llm.tiles import TILE, apart, by_tile, cut_into_tiles, whole_tiles
from aulamart.session import scratch_path

#: A set's sketch counts its shingles in so many parts of the universe. Sketches of unrelated long texts look
#: alike, so a large set also has a fine one, of so many parts that each holds two shingles at most on average.
SKETCH = 256
#: The most sets that one task compares with the same first set.
COMPARED = 2000
#: What one more document in a near-empty segment costs, in indexed rows.
MEETING_COST = 300.0


SETS = "doc_id long, n_shingles long, digest long, sketch binary, fine binary"


class Allocation(NamedTuple):
    """How one size band indexes its sets: plain segments, segments with deletions, segments left out."""

    plain: int
    deletions: int
    left_out: int


def band_limits(percent: int) -> np.ndarray:
    """The least size of each band; sizes a factor of 100/percent apart are at most one band apart."""
    limits = [1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


def _expected_above(mean: float, least: int) -> float:
    """The expected excess over ``least`` of a Poisson number with this mean."""
    chances = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(least)]
    return max(0.0, mean - least + sum((least - k) * chance for k, chance in enumerate(chances)))


@lru_cache(maxsize=4096)
def allocate(largest: int, percent: int) -> Allocation:
    """The cheapest allocation that finds all similar pairs of sets of at most ``largest`` shingles."""
    needed = 2 * largest * (100 - percent) // (100 + percent) + 1
    if needed == 1:
        return Allocation(1, 0, 0)
    best = (math.inf, Allocation(needed, 0, 0))
    for left_out in range(2 + needed // 100):
        for deletions in range(min(needed, 12) + 1):
            # Either set may leave out its lightest segments, so each one left out counts twice.
            plain = needed + 2 * left_out - 2 * deletions
            if plain < left_out:
                continue
            each = largest * percent / 100 / (plain + 2 * deletions)
            light = _expected_above(plain * math.exp(-each), left_out) + deletions * math.exp(-2 * each) * (1 + 2 * each)
            cost = plain - left_out + deletions * (1 + 2 * each) + MEETING_COST * light
            best = min(best, (cost, Allocation(plain, deletions, left_out)))
    return best[1]


def _band_keys(rows: np.ndarray, hashes: np.ndarray, n: int, salt: int, plan: Allocation) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which one band indexes ``n`` sets: the set's row, and the key."""
    plain, deletions, left_out = plan
    segments = plain + deletions
    # A segment with deletions holds twice the share of the universe, so that few are near empty.
    slot = ((hashes >> np.uint64(32)) * np.uint64(plain + 2 * deletions) >> np.uint64(32)).astype(np.int64)
    segment = np.where(slot < plain, slot, plain + (slot - plain) // 2)
    place = rows * segments + segment
    content = sum_by_row(place, hashes, n * segments)
    salts = mix(np.arange(segments, dtype=np.uint64) + np.uint64(salt << 32))
    kept = np.ones(n * segments, bool)
    if left_out:
        weight = np.bincount(place, minlength=n * segments).reshape(n, segments)[:, :plain]
        lightest = np.argpartition(weight, left_out - 1, axis=1)[:, :left_out]
        kept[(np.arange(n)[:, None] * segments + lightest).ravel()] = False
    whole = np.flatnonzero(kept)
    owners, keys = [whole // segments], [mix(content[whole] ^ salts[whole % segments])]
    if deletions:
        spread = np.flatnonzero(segment >= plain)
        owners.append(rows[spread])
        keys.append(mix((content[place[spread]] - hashes[spread]) ^ salts[segment[spread]]))
    return np.concatenate(owners), np.concatenate(keys)


def _digests(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit digest of each row's set of shingles."""
    return mix(sum_by_row(rows, mix(hashes + np.uint64(1)), n)).view(np.int64)


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size, set digest, sketch and, if the set is large, fine sketch."""
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            rows, hashes = split_keys(shingle_keys(batch["text"][start:stop], width))
            sizes = np.bincount(rows, minlength=stop - start)
            digests = _digests(rows, hashes, stop - start)
            parts = np.maximum(SKETCH, 1 << np.ceil(np.log2(np.maximum(sizes, 1) / 2)).astype(np.int64))
            ends = np.cumsum(parts)
            place = (ends - parts)[rows] + (hashes & (parts - 1).astype(np.uint64)[rows]).astype(np.int64)
            # Past 255 the count is unknown, which 255 stands for.
            sketch = np.minimum(np.bincount(place, minlength=ends[-1]), 255).astype(np.uint8)
            fine = [x.tobytes() for x in np.split(sketch, ends[:-1])]
            coarse = pa.array([x.tobytes() for x in _coarse(fine, SKETCH)], pa.binary())
            fine = pa.array([x if len(x) > SKETCH else None for x in fine], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][start:stop], pa.array(sizes), pa.array(digests), coarse, fine],
                ["doc_id", "n_shingles", "digest", "sketch", "fine"],
            )


def _signatures(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The index keys of each set, in its own band and in the next, where it can be the smaller one.

    A set that returns within the batches has its keys once, so copies do not pile up under them.
    """
    limits, seen = band_limits(percent), set()
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            rows, hashes = split_keys(shingle_keys(batch["text"][start:stop], width))
            sizes = np.bincount(rows, minlength=stop - start)
            digests = _digests(rows, hashes, stop - start)
            distinct, place = np.unique(digests, return_index=True)
            new = np.zeros(stop - start, bool)
            new[place] = [digest not in seen for digest in distinct.tolist()]
            seen.update(distinct.tolist())
            bands = np.where((sizes > 0) & new, np.searchsorted(limits, sizes, "right") - 1, -1)
            for band in np.unique(bands[bands >= 0]):
                member = bands == band
                position, chosen = np.cumsum(member) - 1, member[rows]
                for own in (True, False):
                    at = int(band) + (not own)
                    plan = allocate(int(limits[at + 1]) - 1, percent)
                    owners, keys = _band_keys(position[rows[chosen]], hashes[chosen], int(member.sum()), at + 1, plan)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(digests[member][owners]), pa.array(np.full(len(keys), own))],
                        ["key", "digest", "own"],
                    )


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, the band's own sets first: the first set of a key, and each other one.

    A key that only smaller sets have joins no pair.
    """
    key_before, hub, own_hub = None, 0, False
    for batch in batches:
        if not batch.num_rows:
            continue
        key, digest, own = (batch[c].to_numpy(zero_copy_only=False) for c in ("key", "digest", "own"))
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        new[0] = key_before is None or key[0] != key_before
        first, run = np.flatnonzero(new), np.cumsum(new)
        hubs = np.append(hub, digest[first])[run]
        owned = np.append(own_hub, own[first])[run]
        keep = owned & (digest != hubs)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, hubs, digest, own)], ["key", "a", "b", "own"])
        key_before, hub, own_hub = key[-1], hubs[-1], owned[-1]


def _coarse(sketches: Sequence[bytes], parts: int) -> np.ndarray:
    """Sketches as rows of ``parts`` counts each; finer ones are summed up."""
    rows = np.empty((len(sketches), parts), np.uint8)
    for row, sketch in zip(rows, sketches, strict=True):
        counts = np.frombuffer(sketch, np.uint8)
        row[:] = counts if len(counts) == parts else np.minimum(counts.reshape(-1, parts).sum(axis=0), 255)
    return rows


def _most_shared(a: np.ndarray, b: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """The most shingles that sets with these sketches can share."""
    least = np.minimum(a, b)
    return np.where((least == 255).any(axis=1), smaller, least.sum(axis=1, dtype=np.int64))


def _possible(frames: Iterable[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The pairs of each tile that can be similar, by the most shingles that their sketches let them share."""
    for frame, tiles in whole_tiles(frames, ["key"]):
        ids, own, component, sizes, blocks = (frame[c].to_numpy() for c in ("id", "own", "component", "n", "block"))
        for tile in tiles:
            sketches = _coarse(frame["sketch"].iloc[tile], SKETCH)
            split, found = apart(blocks[tile]), []
            for row in range(tile.start, tile.stop - 1):
                other = slice(row + 1, tile.stop)
                fit = (component[other] != component[row]) & (own[other] | own[row])
                fit &= 100 * np.minimum(sizes[other], sizes[row]) >= percent * np.maximum(sizes[other], sizes[row])
                if split:
                    fit &= blocks[other] != blocks[row]
                at = row + 1 + np.flatnonzero(fit)
                if len(at):
                    shared = _most_shared(sketches[at - tile.start], sketches[row - tile.start], np.minimum(sizes[at], sizes[row]))
                    at = at[(100 + percent) * shared >= percent * (sizes[at] + sizes[row])]
                    found.append((np.minimum(ids[at], ids[row]), np.maximum(ids[at], ids[row])))
            if found:
                yield pd.DataFrame(dict(zip(["a", "b"], map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _may_be_similar(frames: Iterable[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The pairs whose sketches let them share enough shingles."""
    for frame in frames:
        parts = np.minimum(frame["sketch_a"].map(len), frame["sketch_b"].map(len))
        for fineness, some in frame.groupby(parts):
            sizes = some[["n_a", "n_b"]].to_numpy()
            shared = _most_shared(_coarse(some["sketch_a"], fineness), _coarse(some["sketch_b"], fineness), sizes.min(axis=1))
            yield some.loc[(100 + percent) * shared >= percent * sizes.sum(axis=1), ["a", "b"]]


def _similar(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets are similar enough, from rows where each ``a`` comes before the sets it is compared with."""
    first, first_id = np.empty(0, np.uint64), None
    for batch in batches:
        found = []
        for start, stop in text_slices(batch["text"]):
            keys = shingle_keys(batch["text"][start:stop], width)
            digests = _digests(*split_keys(keys), stop - start).tolist()
            ends = np.searchsorted(keys, np.arange(stop - start + 1, dtype=np.uint64) << np.uint64(52))
            hashes = keys & np.uint64((1 << 52) - 1)
            pairs = zip(batch["a"][start:stop].to_pylist(), batch["b"][start:stop].to_pylist(), strict=True)
            for row, (a, b) in enumerate(pairs):
                # An id that several rows share can bring another text than the one that was indexed.
                if digests[row] != (a if b is None else b):
                    continue
                own = hashes[ends[row] : ends[row + 1]]
                if b is None:
                    first, first_id = own, a
                elif a == first_id:
                    both = int((first[np.minimum(np.searchsorted(first, own), len(first) - 1)] == own).sum())
                    if 100 * both >= percent * (len(first) + len(own) - both):
                        found.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _likely(pairs: DataFrame, sketches: DataFrame, sketch: str, percent: int) -> DataFrame:
    """The pairs (a, b) of set digests whose sketches of the given kind let them be similar."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select("digest", "n", sketch).toDF(side, f"n_{side}", f"sketch_{side}"), side)
    return pairs.mapInPandas(partial(_may_be_similar, percent=percent), "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, holders: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set digests that are similar. Only texts that a pair may need are shuffled."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct().join(holders, "digest")
    # At most 2 ** 20 numbers, so this side of the join stays small at any scale.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)).cast("int").alias("bucket")
    near = texts.join(F.broadcast(wanted.select(bucket).distinct()), bucket == F.col("bucket"), "left_semi")
    sets = wanted.join(near, "doc_id").select("digest", "text")
    # The first text of many pairs is sent once to each task that compares it, not with every pair.
    slices = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED).alias("slices"))
    pairs = pairs.join(slices, "a").select("a", "b", F.pmod(F.xxhash64("b"), "slices").alias("slice"))
    first = pairs.select("a", F.lit(None).cast("long").alias("b"), "slice", F.col("a").alias("digest")).distinct()
    rows = first.union(pairs.withColumn("digest", F.col("b"))).join(sets, "digest").select("a", "b", "slice", "text")
    rows = rows.repartition("a", "slice").sortWithinPartitions("a", "slice", F.asc_nulls_first("b"))
    return rows.mapInArrow(partial(_similar, width=width, percent=percent), "a long, b long")


def join_shingles(documents: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have 100 * Jaccard >= ``percent``.

    The result is the groups that links form, not the links: pairs already in one group are not
    compared, so neither a list nor a number of all links comes out.
    Needs doc_id and text; other columns are ignored. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id that links reach, itself included). A text
    without words, or null, links with nothing; one with fewer than ``width`` words is a single
    shingle. Repeated rows are copies of each other. A row without doc_id links with nothing and
    has no component_id.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "shingle-join")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(texts.mapInArrow(partial(_sets, width=width), SETS), "sets")
    full = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    holders = full.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    signatures = texts.where("doc_id IS NOT NULL").mapInArrow(
        partial(_signatures, width=width, percent=percent), "key long, digest long, own boolean"
    )
    ordered = signatures.repartition("key").sortWithinPartitions("key", F.desc("own"), "digest")
    meetings = stored(ordered.mapInArrow(_meetings, "key long, a long, b long, own boolean"), "meetings")
    first = meetings.select("key", F.col("a").alias("id"), F.lit(True).alias("own"))
    members = first.union(meetings.select("key", "b", "own")).groupBy("key", "id").agg(F.max("own").alias("own"))
    # The text that a group of near copies comes from shares segments with more of them than any
    # copy does. Verified against this one first, most groups become one component at once.
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    meets = members.join(sizes, "key").groupBy("id").agg(F.sum("size").alias("meets"))
    ranked = members.join(meets, "id")
    hubs = ranked.where("own").groupBy("key").agg(F.max(F.struct("meets", "id"))["id"].alias("hub"))
    members = stored(members.join(hubs, "key").where("id <> hub"), "members")
    fine = F.coalesce("fine", "sketch").alias("fine")
    sketches = full.select("digest", F.col("n_shingles").alias("n"), "sketch", fine).dropDuplicates(["digest"])
    pairs = members.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    pairs = stored(_likely(stored(_likely(pairs, sketches, "sketch", percent), "met"), sketches, "fine", percent), "first-pairs")
    links = stored(_verified(pairs, texts, holders, width, percent), "links")
    groups = stored(connected_components(links), "groups")

    # Where a key still joins several components, its other members are verified with each other.
    members = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    mixed = cut_into_tiles(members.join(mixed.select("key"), "key"), ["key"], "id")
    mixed = mixed.join(sketches.drop("fine").withColumnRenamed("digest", "id"), "id")
    columns = ["key", "id", "own", "component", "n", "sketch", "block", *TILE]
    possible = by_tile(mixed.select(*columns), ["key"]).mapInPandas(partial(_possible, percent=percent), "a long, b long")
    rest = stored(_likely(stored(possible.distinct(), "possible"), sketches, "fine", percent), "pairs")
    more = stored(_verified(rest, texts, holders, width, percent), "more-links")
    if not more.isEmpty():
        groups = stored(connected_components(links.union(more)), "all-groups")

    joined = sets.drop("sketch", "fine").join(groups.withColumnRenamed("id", "digest"), "digest", "left")
    joined = joined.withColumn("component", F.coalesce("component", "digest"))
    first = joined.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(first, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )
