"""Packing of documents into training sequences beside their lexical neighbours.

Documents are laid out by a min-hash of their words, so alike ones lie together, and cut into
shards of some million tokens. Each shard has a BM25 inverted index over token ids. A document
fills whole sequences by itself; what is left of it seeds a sequence, which takes the unused
documents that the index ranks highest, cutting one where it would run over.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.llm.text import find_words, hash_words, mix, text_slices
from aulamart.llm.tokens import encode_texts

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: BM25's usual saturation and length constants.
K1, B = 1.2, 0.75
#: One document in so many is looked at to cut the layout into parts, which hold about so many at least.
ONE_IN, LEAST_IN_PART = 64, 2000


class ShardIndex:
    """An inverted BM25 index over the token ids of one shard's documents."""

    def __init__(self, documents: list[np.ndarray], query_terms: int = 32) -> None:
        # Postings stay in narrow columns; what is computed from them is held for one document at a time.
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        counted = [(terms, counts.astype(np.int32)) for terms, counts in counted]
        sizes = np.array([len(terms) for terms, _ in counted])
        frequency = np.zeros(1 + max(int(terms[-1]) for terms, _ in counted), np.int64)
        for terms, _ in counted:
            frequency[terms] += 1
        # A term that most documents hold tells them not apart: its weight is zero.
        rarity = np.maximum(0.0, np.log((len(documents) - frequency + 0.5) / (frequency + 0.5)))
        mean = sum(map(len, documents)) / len(documents)
        weights, self.queries = np.empty(sizes.sum(), np.float32), []
        for start, ids, (terms, counts) in zip(np.cumsum(sizes) - sizes, documents, counted, strict=True):
            own = rarity[terms] * (counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(ids) / mean)))
            weights[start : start + len(own)] = own
            best = np.argsort(-own, kind="stable")[:query_terms]
            self.queries.append(terms[best[own[best] > 0]])
        order = np.argsort(np.concatenate([terms for terms, _ in counted]), kind="stable")
        self.rows, self.weights = np.repeat(np.arange(len(documents), dtype=np.int32), sizes)[order], weights[order]
        self.first = np.concatenate([[0], np.cumsum(frequency)])
        self.size = len(documents)

    def neighbours(self, row: int, first: int = 64) -> Iterator[int]:
        """The documents that share the seed's strongest terms, best first."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.queries[row].tolist()]
        if not spans:
            return
        found = np.concatenate([self.rows[s] for s in spans])
        scores = np.bincount(found, np.concatenate([self.weights[s] for s in spans]), self.size)
        found = np.flatnonzero(scores)
        # A window is mostly full after a few documents, so the others are ranked only when it is not.
        least = np.partition(scores[found], -first)[-first] if len(found) > first else 0.0
        for some in (found[scores[found] >= least], found[scores[found] < least]):
            yield from some[np.argsort(-scores[some], kind="stable")].tolist()


def pack_shard(documents: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    All sequences but the last are full.
    """
    index = ShardIndex(documents)
    sizes = np.array([len(ids) for ids in documents])
    start, sequence = np.zeros(len(sizes), np.int64), 0
    for row, size in enumerate(sizes):
        while size - start[row] >= window:
            yield row, int(start[row]), window, sequence, 0
            start[row] += window
            sequence += 1
    left = sizes - start
    seeds = np.argsort(-left, kind="stable")
    waiting = 0
    for seed in seeds:
        if not left[seed]:
            continue
        free, row = window, int(seed)
        ranked = index.neighbours(row)
        while row is not None:
            length = int(min(free, left[row]))
            yield row, int(start[row]), length, sequence, window - free
            start[row] += length
            left[row] -= length
            free -= length
            row = next((x for x in ranked if left[x]), None) if free else None
            if row is None and free:
                # No neighbour is left: the longest unused document goes on.
                while waiting < len(seeds) and not left[seeds[waiting]]:
                    waiting += 1
                row = int(seeds[waiting]) if waiting < len(seeds) else None
        sequence += 1


def _place(doc_ids: pa.Array, texts: pa.Array) -> np.ndarray:
    """Where documents lie in the layout: by the smallest hash of their words, and then by a hash of their id.

    Those without words come last.
    """
    words = find_words(texts)
    least = np.full(len(texts), (1 << 44) - 1, np.uint64)
    full = words.counts > 0
    if full.any():
        least[full] = np.minimum.reduceat(hash_words(words), words.first[:-1][full]) >> np.uint64(20)
    own = mix(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)) >> np.uint64(45)
    return ((least << np.uint64(19)) | own).astype(np.int64)


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            part = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays([pa.array(_place(part["doc_id"], part["text"]))], ["place"])


def _dealt(batches: Iterable[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document with its place and the part of the layout that holds it."""
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            part = batch.slice(start, stop - start)
            place = _place(part["doc_id"], part["text"])
            of = np.searchsorted(bounds, place, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(place), pa.array(of)], ["doc_id", "text", "place", "part"])


def _pieces(
    batches: Iterable[pa.RecordBatch], path: str, end_id: int, window: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 40
    ids: list[int | None] = []
    documents: list[np.ndarray] = []
    held = 0

    def shard() -> pa.RecordBatch:
        nonlocal sequence
        rows = [
            (
                ids[row],
                start,
                length,
                zlib.crc32(documents[row][start : start + length].astype("<u4").tobytes()),
                len(documents[row]),
                sequence + number,
                offset,
            )
            for row, start, length, number, offset in pack_shard(documents, window)
        ]
        sequence = rows[-1][5] + 1
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)

    for batch in batches:
        # The more text is encoded at once, the more often its words return.
        for start, stop in text_slices(batch["text"], max_bytes=1 << 21):
            for doc_id, tokens in zip(
                batch["doc_id"][start:stop].to_pylist(), encode_texts(batch["text"][start:stop], path, end_id), strict=True
            ):
                ids.append(doc_id)
                documents.append(tokens)
                held += len(tokens)
            if held >= shard_tokens:
                yield shard()
                ids, documents, held = [], [], 0
    if documents:
        yield shard()


def pack_documents(
    documents: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, shard_tokens: int = 4_000_000
) -> DataFrame:
    """Pack the tokens of all texts, each followed by ``end_id``, into sequences of at most ``window``.

    Needs doc_id and text. Returns one row per piece of a document: doc_id, start (its tokens
    before the piece), length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence).
    Only a shard's last sequence can be short. A null or empty text is its end token; a repeated
    row is packed again; a null doc_id stays null.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Some documents tell where to cut the layout into parts of about even size; all of them are packed.
    some = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(ONE_IN)) == 0).mapInArrow(_places, "place long")
    most = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / most for i in range(1, most)]
    quantiles, n = some.agg(F.percentile_approx("place", cuts or [0.5], 100 * most), F.count("*")).first()
    parts = max(1, min(most, n * ONE_IN // LEAST_IN_PART))
    bounds = np.array([quantiles[most * i // parts - 1] for i in range(1, parts)], np.int64)
    dealt = documents.mapInArrow(partial(_dealt, bounds=bounds), "doc_id long, text string, place long, part int")
    near = dealt.repartitionById(parts, "part").sortWithinPartitions("place")
    return near.select("doc_id", "text").mapInArrow(
        partial(_pieces, path=tokenizer_path, end_id=end_id, window=window, shard_tokens=shard_tokens), PIECES
    )
