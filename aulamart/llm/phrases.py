"""Frequent phrases whose words belong together, found with mergeable summaries and counted exactly.

Each task sums the hashes of its phrases into one summary per hash partition. Summaries of a
partition are merged, and where more than its capacity of counters remain, all are lowered until
they fit. The capacity exceeds the partition's number of phrases divided by the least frequency
that counts, so a frequent phrase always keeps its counter. A second pass over the texts counts
the phrases that kept one, by their words.

The kept counters travel as a filter of hash bits of bounded size. A corpus that fills it lets
more phrases through to be counted; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulamart.llm.text import MULTIPLIER, find_words, hash_words, mix, text_slices
from aulamart.session import scratch_path

#: Marks and line ends that no phrase reaches across.
PIECE_ENDS = b".,;:!?\n\v\f\r"
ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
#: Bytes of text for each hash partition, and counters for each one that the least frequency needs.
PARTITION_BYTES, SLACK = 1 << 23, 4
#: A task hands on its summaries when they hold so many counters.
HELD = 1 << 21
#: So many bits of a phrase's hash name its counter. Phrases that share one only pass for more frequent.
KEY_BITS = 48
#: The most bits of the filter, as a power of two.
FILTER_BITS = 28


def phrase_hashes(column: pa.Array, salts: np.ndarray, longest: int):
    """The words of some texts, and for each length a hash of every phrase and the word where it starts.

    A phrase lies within one piece of one text; equal phrases of texts with equal salts have equal hashes.
    """
    words = find_words(column, ENDS_WORD)
    text_of = np.repeat(np.arange(len(words.counts)), words.counts)
    piece = np.concatenate([[0], np.cumsum(ENDS_PIECE[words.text])])[words.starts] + text_of
    hashes, total = hash_words(words), salts.view(np.uint64)[text_of]
    found = []
    for length in range(1, longest + 1):
        count = max(0, len(hashes) - length + 1)
        total = total[:count] + hashes[length - 1 :] * np.uint64(pow(MULTIPLIER, 2 * length + 1, 1 << 64))
        start = np.flatnonzero(piece[:count] == piece[length - 1 :])
        found.append((mix(total[start] + np.uint64(length)), start))
    return words, found


def merge_counters(keys: np.ndarray, counts: np.ndarray, capacity: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Counters with equal keys summed, lowered until ``capacity`` of them are left, and by how much."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if capacity is None or len(keys) <= capacity:
        return keys, counts, 0
    lowered = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    return keys[counts > lowered], counts[counts > lowered] - lowered, lowered


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, compressed."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: pa.Buffer, n: int, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _partition_summaries(held: list[tuple[np.ndarray, np.ndarray]], partitions: int) -> pa.RecordBatch:
    """The counters of a task as two rows for each hash partition: their sum, and the counters."""
    keys, counts, _ = merge_counters(*map(np.concatenate, zip(*held, strict=True)))
    part = (keys >> np.uint64(KEY_BITS - 32)) * np.uint64(partitions) >> np.uint64(32)
    used, first = np.unique(part.astype(np.int64), return_index=True)
    cuts = [slice(*x) for x in zip(first, [*first[1:], len(keys)], strict=True)]
    masses = [int(counts[c].sum()) for c in cuts]
    nothing = [None] * len(cuts)
    columns = [
        pa.array([*used, *used]),
        pa.array([*masses, *nothing], pa.int64()),
        pa.array([*nothing, *(c.stop - c.start for c in cuts)], pa.int64()),
        pa.array([*nothing, *(_packed(np.diff(keys[c], prepend=np.uint64(0))) for c in cuts)], pa.binary()),
        pa.array([*nothing, *(_packed(counts[c].astype(np.uint32)) for c in cuts)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "mass", "size", "keys", "counts"])


def _summaries(batches: Iterable[pa.RecordBatch], partitions: int, longest: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            _, found = phrase_hashes(batch["text"][start:stop], batch["salt"][start:stop].to_numpy(), longest)
            keys = np.concatenate([hashes for hashes, _ in found]) >> np.uint64(64 - KEY_BITS)
            held.append(np.unique(keys, return_counts=True))
            size += len(held[-1][0])
            if size >= HELD:
                yield _partition_summaries(held, partitions)
                held, size = [], 0
    if size:
        yield _partition_summaries(held, partitions)


class _Merge:
    """The merged summary of one hash partition, whose capacity follows from the masses, which come first."""

    def __init__(self, least: int) -> None:
        self.least, self.mass, self.lowered, self.waiting, self.size = least, 0, 0, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * max(self.capacity, HELD // 4):
            self.settle()

    @property
    def capacity(self) -> int:
        return SLACK * (self.mass // self.least + 1)

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts, lowered = merge_counters(*map(np.concatenate, zip(*self.waiting, strict=True)), self.capacity)
        self.lowered += lowered
        self.waiting, self.size = [(keys, counts)], len(keys)
        return keys, counts

    def marks(self, bits: int) -> pa.RecordBatch:
        """The filter's bits for all keys that may be frequent, from the byte that holds the first of them."""
        keys, counts = self.settle()
        bit = (keys[counts + self.lowered >= self.least] >> np.uint64(KEY_BITS - bits)).astype(np.int64)
        start = int(bit[0]) // 8 if len(bit) else 0
        marks = np.zeros((int(bit[-1]) // 8 + 1 - start) * 8 if len(bit) else 0, np.uint8)
        marks[bit - start * 8] = 1
        return pa.RecordBatch.from_arrays([pa.array([start]), pa.array([np.packbits(marks).tobytes()])], ["start", "bits"])


def _merged(batches: Iterable[pa.RecordBatch], least: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The filter's bits of each partition, from summaries in the order of partitions, masses first."""
    part, merge = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            if batch["part"][row].as_py() != part:
                if merge:
                    yield merge.marks(bits)
                part, merge = batch["part"][row].as_py(), _Merge(least)
            if batch["mass"][row].is_valid:
                merge.mass += batch["mass"][row].as_py()
            else:
                size = batch["size"][row].as_py()
                keys = np.cumsum(_unpacked(batch["keys"][row].as_buffer(), size, np.uint64))
                merge.add(keys, _unpacked(batch["counts"][row].as_buffer(), size, np.uint32).astype(np.int64))
    if merge:
        yield merge.marks(bits)


def _joined(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of a text between ``starts`` and ``ends``, as strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    data = text[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _counted(batches: Iterable[pa.RecordBatch], longest: int, marks: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase in the filter comes in some texts; a row without a phrase counts all words."""
    shift = np.uint64(64 - bits)
    for batch in batches:
        for start, stop in text_slices(batch["text"]):
            words, found = phrase_hashes(batch["text"][start:stop], batch["salt"][start:stop].to_numpy(), longest)
            language = batch["lang"][start:stop].dictionary_encode()
            code, names = language.indices.to_numpy(), language.dictionary
            totals = np.bincount(code, words.counts, len(names)).astype(np.int64)
            nothing = pa.nulls(len(names), pa.string())
            columns = [names, nothing, pa.array(np.zeros(len(names), np.int32)), pa.array(totals)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])
            # The words of all texts with one space after each.
            lengths = words.ends - words.starts
            after = np.cumsum(lengths + 1)
            text = np.full(after[-1] if len(after) else 0, 32, np.uint8)
            space = np.zeros(len(text), bool)
            space[after - 1] = True
            text[~space] = words.text[~ENDS_WORD[words.text]]
            text_of = np.repeat(np.arange(len(words.counts)), words.counts)
            for length, (hashes, at) in enumerate(found, 1):
                bit = (hashes >> shift).astype(np.int64)
                at = at[(marks[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
                phrases = _joined(text, after[at] - lengths[at] - 1, after[at + length - 1] - 1).dictionary_encode()
                pair = code[text_of[at]].astype(np.int64) * len(phrases.dictionary) + phrases.indices.to_numpy()
                pair, n = np.unique(pair, return_counts=True)
                of = pa.array(pair // max(1, len(phrases.dictionary))), pa.array(pair % max(1, len(phrases.dictionary)))
                columns = [names.take(of[0]), phrases.dictionary.take(of[1]), pa.array(np.full(len(n), length, np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])


def count_phrases(documents: DataFrame, least: int, longest: int) -> DataFrame:
    """The phrases of up to ``longest`` words that a language has ``least`` times or more: lang, phrase, words, n.

    A row without a phrase has the number of all words of its language.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "phrases")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.where("text IS NOT NULL").select("text", lang.alias("lang"), F.xxhash64(lang).alias("salt"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 1 + size // PARTITION_BYTES
    # At most one byte of text in 60 starts a phrase that keeps its counter; the filter has 15 bits for it or more.
    bits = min(FILTER_BITS, max(10, (size // 4).bit_length()))
    summary = "part long, mass long, size long, keys binary, counts binary"
    summaries = texts.mapInArrow(partial(_summaries, partitions=partitions, longest=longest), summary)
    ordered = summaries.repartition(partitions, "part").sortWithinPartitions("part", F.col("mass").isNull())
    slices = ordered.mapInArrow(partial(_merged, least=least, bits=bits), "start long, bits binary")
    marks = np.zeros((1 << bits) // 8, np.uint8)
    for start, part in zip(*slices.toArrow().to_pydict().values(), strict=True):
        marks[start : start + len(part)] |= np.frombuffer(part, np.uint8)
    counted = texts.mapInArrow(partial(_counted, longest=longest, marks=marks, bits=bits), "lang string, phrase string, words int, n long")
    counted = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    counted.where((F.col("n") >= least) | F.col("phrase").isNull()).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts")


def _words(first: int | str, length: int | str) -> str:
    return f"array_join(slice(split(phrase, ' '), {first}, {length}), ' ')"


def mine_phrases(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The phrases of 2 to ``longest`` words that hold together best, for each language.

    Needs text and lang (null: "und"); other columns are ignored. A-Z count as a-z, words lie between
    spaces or tabs, and ``.,;:!?`` and line ends part phrases. A phrase that comes ``least`` times or
    more is cut after each of its words; its score is two million times its count ``a`` over the sum of
    the counts ``l`` and ``r`` of both parts, rounded down, at the cut where that is lowest. Phrases
    that lie within a longer one at least ``covered`` % of the times are left out. Returns the first
    ``top`` of each language by score, a and phrase: lang, rank, phrase, a, l, r, n (all words of the
    language) and score. Null and empty texts have no words; repeated rows count as often as they come.
    """
    counts = count_phrases(documents, least, longest)
    known = counts.where("phrase IS NOT NULL")
    candidates = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"left": F.expr(_words(1, "k")), "right": F.expr(_words("k + 1", "words - k"))})
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    within = candidates.withColumn("size", F.explode(F.expr("sequence(1, words - 1)"))).where("size > 1")
    within = within.withColumn("at", F.explode(F.expr("sequence(1, words - size + 1)")))
    within = within.groupBy("lang", F.expr(_words("at", "size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left")
    kept = kept.where(F.expr(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20, 0)) < {covered} * CAST(a AS DECIMAL(20, 0))"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase IS NULL").select("lang", "n")
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
