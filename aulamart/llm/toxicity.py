"""Toxicity grades by ordinal regression on the beginnings of words.

A cumulative-link model gives P(grade > k) = s(w.x - t_k) for ordered thresholds t_k: the
weights w are shared, so a text's features move it along a single scale of severity. The
features of a text are the beginnings of its words (4 to 8 bytes, or the whole of a shorter word),
which also catch inflected and compound forms that no labelled text has, and whether such a
beginning returns. Quotes, brackets and other marks around a word do not count.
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

from aulamart.llm.text import Words, find_words, hash_words, text_slices

BUCKETS = 1 << 20
#: ASCII bytes that are neither letters, digits nor white space.
IS_MARK = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
PREFIXES = (4, 5, 6, 7, 8)
#: A beginning counts as one more feature each time that it has occurred so often.
RETURNS = (2, 3, 5)


@dataclass(frozen=True)
class SeverityModel:
    """A weight for each feature bucket, and the thresholds between grades in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray


def without_marks(words: Words) -> Words:
    """The words less the punctuation at both ends, ASCII or not; one of marks alone becomes empty."""
    text, at = words.text, np.arange(len(words.text))
    if not len(text):
        return words
    mark = IS_MARK[text]
    # Latin-1 marks take two bytes in UTF-8; general punctuation and the first signs of CJK take three.
    for first, least, most, size in ((0xC2, 0xA1, 0xBF, 2), (0xE2, 0x80, 0x80, 3), (0xE3, 0x80, 0x80, 3)):
        found = np.flatnonzero(text[:-1] == first)
        found = found[(text[found + 1] >= least) & (text[found + 1] <= most)]
        for k in range(size):
            mark[found + k] = True
    following = np.minimum.accumulate(np.where(mark, len(text), at)[::-1])[::-1]
    last = np.maximum.accumulate(np.where(mark, -1, at))
    starts = np.minimum(following[words.starts], words.ends)
    return words._replace(starts=starts, ends=np.maximum(starts, last[words.ends - 1] + 1))


def _features(column: pa.Array, wanted: np.ndarray | None = None) -> np.ndarray:
    """The distinct features of some texts, sorted: the text's row times BUCKETS plus the feature.

    With ``wanted``, a flag for each feature, only those come back.
    """
    words = without_marks(find_words(pc.utf8_lower(column)))
    rows = np.repeat(np.arange(len(words.counts)), words.counts) * BUCKETS
    found = [np.empty(0, np.int64)]
    for size, hashes in zip(PREFIXES, hash_words(words, [np.minimum(words.ends, words.starts + n) for n in PREFIXES]), strict=True):
        keep = words.ends - words.starts >= (size if size > PREFIXES[0] else 1)
        buckets = (hashes >> np.uint64(44)).astype(np.int64)
        if wanted is not None:
            keep &= np.logical_or.reduce([wanted[buckets ^ n] for n in (0, *RETURNS)])
        found.append(rows[keep] + buckets[keep])
    once, counts = np.unique(np.concatenate(found), return_counts=True)
    features = np.unique(np.concatenate([once, *(once[counts >= n] ^ n for n in RETURNS)]))
    return features if wanted is None else features[wanted[features % BUCKETS]]


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and in how many toxic texts of a batch each feature occurs."""
    for batch in batches:
        counts = np.zeros((2, BUCKETS), np.int64)
        for start, stop in text_slices(batch["text"]):
            toxic = batch["toxic"][start:stop].to_numpy(zero_copy_only=False) > 0
            pairs = _features(batch["text"][start:stop])
            is_toxic = toxic[pairs // BUCKETS]
            for k in (0, 1):
                counts[k] += np.bincount(pairs[is_toxic == k] % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(c[found]) for c in counts)], ["feature", "clean", "toxic"])


def _examples(batches: Iterable[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The chosen features of each text."""
    wanted = np.zeros(BUCKETS, bool)
    wanted[chosen] = True
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            pairs = _features(batch["text"][start:stop], wanted)
            first = np.searchsorted(pairs, np.arange(stop - start + 1) * BUCKETS)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(pairs % BUCKETS))
            yield pa.RecordBatch.from_arrays([batch["toxic"][start:stop].cast(pa.int32()), lists], ["toxic", "features"])


def fit_ordinal(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 1000, penalty: float = 1e-5):
    """Weights and thresholds of a cumulative-link model, by Adam on the whole likelihood.

    Row ``rows[i]`` has feature ``features[i]``. Every grade from 0 to the highest must occur.
    """
    levels, n = int(grades.max()), len(grades)
    share = np.clip([np.mean(grades <= k) for k in range(levels)], 1e-6, 1 - 1e-6)
    start = np.log(share / (1 - share))
    # The first threshold, and the logarithms of the steps up to the others.
    values = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    moment, square = np.zeros_like(values), np.zeros_like(values)

    def thresholds() -> np.ndarray:
        return values[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(values[n_features + 1 :]))])

    for step in range(1, steps + 1):
        bounds = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        level = np.bincount(rows, values[features], n)
        below, above = (1 / (1 + np.exp(np.clip(level - bounds[grades + k], -500, 500))) for k in (0, 1))
        chance = np.maximum(above - below, 1e-12)
        slope = np.zeros(levels)
        np.add.at(slope, grades[grades < levels], (above * (1 - above) / chance)[grades < levels])
        np.add.at(slope, grades[grades > 0] - 1, -(below * (1 - below) / chance)[grades > 0])
        gradient = np.empty_like(values)
        gradient[:n_features] = np.bincount(features, (above + below - 1)[rows], n_features)
        gradient[n_features] = slope.sum()
        later = np.cumsum(slope[::-1])[::-1]
        gradient[n_features + 1 :] = later[1:] * np.exp(values[n_features + 1 :])
        gradient = -gradient / n
        gradient[:n_features] += penalty * values[:n_features]
        moment += 0.1 * (gradient - moment)
        square += 0.001 * (gradient**2 - square)
        values = values - 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return values[:n_features], thresholds()


def fit_severity(documents: DataFrame, labels: DataFrame, sample: int = 20_000, n_features: int = 2048) -> SeverityModel:
    """Fit the model on at most ``sample`` labelled documents, picked by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null are ignored. Features that tell
    toxic from clean texts best are kept. Without both kinds of text, every text has grade 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    found = texts.mapInArrow(_frequencies, "feature long, clean long, toxic long")
    found = found.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n_clean, n_toxic = (labels.where(F.col("toxic") == k).count() for k in (0, 1))
    if not n_clean or not n_toxic:
        return SeverityModel(np.zeros(BUCKETS, np.float32), np.array([np.inf]))
    share = (F.col("clean") + F.col("toxic") + 1) / (n_clean + n_toxic + 2)
    distance = (F.col("toxic") / n_toxic - F.col("clean") / n_clean) / F.sqrt(share * (1 - share))
    telling = found.where(F.col("toxic") / n_toxic > 3 * F.col("clean") / n_clean).where("toxic >= 5")
    telling = telling.orderBy(distance.desc(), "feature").limit(n_features)
    chosen = np.sort(telling.select("feature").toArrow().to_pandas()["feature"].to_numpy(np.int64))
    weights = np.zeros(BUCKETS, np.float32)
    if not len(chosen):
        return SeverityModel(weights, np.array([np.inf]))
    examples = texts.mapInArrow(partial(_examples, chosen=chosen), "toxic int, features array<bigint>").toArrow().to_pandas()
    sizes = examples["features"].str.len().to_numpy(np.int64)
    toxic = examples["toxic"].to_numpy() > 0
    # Toxic texts fall into three grades of about equal size by how many telling features they have.
    steps = np.quantile(sizes[toxic], [1 / 3, 2 / 3]) if toxic.any() else []
    grades = np.unique(np.where(toxic, 1 + np.searchsorted(steps, sizes), 0), return_inverse=True)[1]
    if not grades.any():
        return SeverityModel(weights, np.array([np.inf]))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    features = np.searchsorted(chosen, np.concatenate(examples["features"].to_list()).astype(np.int64))
    weights[chosen], thresholds = fit_ordinal(rows, features, grades, len(chosen))
    return SeverityModel(weights, thresholds)


def severity(column: pa.Array, model: SeverityModel) -> np.ndarray:
    """The chance of each text to be above each grade: one row per text, one column per threshold."""
    pairs = _features(column, model.weights != 0)
    level = np.bincount(pairs // BUCKETS, model.weights[pairs % BUCKETS], len(column))
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(model.thresholds - level[:, None]))


def _graded(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            above = severity(batch["text"][start:stop], shared.value)
            part = batch[start:stop]
            added = [pa.array(above.sum(axis=1)), pa.array((above >= 0.5).sum(axis=1), pa.int32()), pa.array(above[:, 0] >= 0.5)]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "severity", "grade", "is_toxic"])


def grade_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add severity (the expected grade), grade and is_toxic to documents, replacing such columns.

    Only text is read, all of it. A null or empty text has no features and the lowest severity.
    Repeated rows are graded alike, each for itself; an empty table stays empty.
    """
    documents = documents.drop("severity", "grade", "is_toxic")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(partial(_graded, shared=shared), f"{types}, severity double, grade int, is_toxic boolean")
