"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each slot of the filter holds one bit per language, so a single look-up returns all languages
that contain an n-gram. A text's language is the one with most of its n-grams, after the hits
that the filter's false positives explain are taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.llm.text import mix, text_bytes, text_slices

#: What a text without letters, or a null text, is said to be in.
UNDETERMINED = "und"
#: The filter's slots, and how many of them an n-gram sets.
SLOTS, HASHES = 1 << 20, 2
SPACE = np.uint8(32)
#: Bytes of letters stay; others end a word. All bytes of multi-byte characters stay.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class LanguageFilters:
    """``slices`` has one row of slots for each 64 languages; ``chance`` is each one's false-positive rate."""

    languages: list[str]
    slices: np.ndarray
    chance: np.ndarray


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams of lower-cased texts within and around words, and their texts' rows."""
    lowered = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(column, "")), " ", "")
    data, offsets = text_bytes(lowered)
    letters = LETTERS[data]
    grams = np.zeros(max(0, len(letters) - 3), np.uint32)
    for k in range(4):
        grams |= letters[k : len(letters) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    space = letters == SPACE
    gap = space[1:] & space[:-1]
    keep = ~(gap[:-2] | gap[1:-1] | gap[2:])
    # Each text ends with a space and the next begins with one, so no n-gram spans two texts.
    at = np.flatnonzero(keep)
    return grams[at], np.searchsorted(offsets, at, "right") - 1


def _counts(batches: Iterable[pa.RecordBatch], languages: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in each language, summed within a batch."""
    for batch in batches:
        found = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for start, stop in text_slices(batch["text"]):
            grams, rows = _grams(batch["text"][start:stop])
            own = np.array([languages[x] for x in batch["lang"][start:stop].to_pylist()], np.uint64)
            keys, counts = np.unique((own[rows] << np.uint64(32)) | grams, return_counts=True)
            found[0].append(keys)
            found[1].append(counts)
        keys, place = np.unique(np.concatenate(found[0]), return_inverse=True)
        counts = np.bincount(place, np.concatenate(found[1]), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["key", "n"])


def _places(grams: np.ndarray) -> list[np.ndarray]:
    mixed = mix(grams)
    return [((mixed >> np.uint64(24 * k)) & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(HASHES)]


def fit_language_filters(labelled: DataFrame, least_share: float = 1e-5) -> LanguageFilters:
    """Filters of the n-grams that make up at least ``least_share`` of a language's text.

    ``labelled`` has text and lang; rows with a null lang teach nothing. All rows count. At most
    1 / ``least_share`` n-grams of each language come to the driver.
    """
    labelled = labelled.where("lang IS NOT NULL").select("text", "lang")
    # The commonest language first: it wins ties.
    languages = [r["lang"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    slices = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    if not languages:
        return LanguageFilters([], slices, np.empty(0))
    counts = labelled.mapInArrow(
        partial(_counts, languages={name: k for k, name in enumerate(languages)}), "key long, n long"
    )
    counts = counts.groupBy("key").agg(F.sum("n").alias("n")).withColumn("language", F.shiftright("key", 32))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "language").where(F.col("n") >= F.col("total") * least_share)
    kept = common.select("key").toArrow().to_pandas()["key"].to_numpy(np.int64)
    for places in _places((kept & 0xFFFFFFFF).astype(np.uint64)):
        language = kept >> 32
        np.bitwise_or.at(slices, (language >> 6, places), np.uint64(1) << (language & 63).astype(np.uint64))
    chance = [np.mean((slices[k >> 6] >> np.uint64(k & 63)) & np.uint64(1)) ** HASHES for k in range(len(languages))]
    return LanguageFilters(languages, slices, np.array(chance))


def identify(column: pa.Array, filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """Each text's language, and the share of its n-grams that the language has."""
    n = len(column)
    if not filters.languages:
        return [UNDETERMINED] * n, np.zeros(n)
    grams, rows = _grams(column)
    places = _places(grams)
    total = np.bincount(rows, minlength=n)
    hits = np.zeros((len(filters.languages), n))
    for group, slots in enumerate(filters.slices):
        masks = slots[places[0]]
        for more in places[1:]:
            masks &= slots[more]
        for k in range(64 * group, min(64 * group + 64, len(filters.languages))):
            contained = (masks >> np.uint64(k & 63)) & np.uint64(1)
            hits[k] = np.bincount(rows[contained.astype(bool)], minlength=n)
    chance = filters.chance[:, None]
    shares = np.clip((hits / np.maximum(total, 1) - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
    best = shares.argmax(axis=0)
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    scores = np.where(letters, shares[best, np.arange(n)], 0.0)
    return [filters.languages[k] if known else UNDETERMINED for k, known in zip(best, letters, strict=True)], scores


def _identified(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            languages, scores = identify(batch["text"][start:stop], shared.value)
            part = batch[start:stop]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(languages, pa.string()), pa.array(scores)],
                [*part.schema.names, "lang_pred", "score"],
            )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents, replacing columns of these names.

    Only text is read. A null text or one without any letter is ``und`` with a score of 0; so is
    every text if the filters know no language. Letters that no language has give the commonest
    language with a score of 0.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(partial(_identified, shared=shared), f"{types}, lang_pred string, score double")


def least_scores(labelled: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The score below which a text is not in a language (language, least_score): half the labelled texts' median.

    Related languages share up to about a third of their n-grams, and texts full of numbers,
    addresses and codes still have more than half of the usual score.
    """
    labelled = labelled.where("lang IS NOT NULL").select("text", F.col("lang").alias("language"))
    scored = identify_languages(labelled, filters)
    return scored.groupBy("language").agg((F.percentile_approx("score", 0.5) / 2).alias("least_score"))
