"""Token files: the ids of all documents in order of their ids, with access to any single token.

A file is a Parquet folder of segments, so Spark writes it whole or not at all on any store. A
segment holds whole documents: their ids and token counts, and the tokens as directly
addressable codes (``direct_codes``), each level as four binary values.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.llm import direct_codes
from aulamart.llm.text import text_slices
from aulamart.llm.tokens import encode_texts

SEGMENTS = (
    "part int, before long, n long, doc_ids array<bigint>, counts array<bigint>, "
    "levels array<struct<chunks binary, more binary, far binary, near binary>>"
)
LEVEL = pa.list_(pa.struct([(name, pa.binary()) for name in direct_codes.Level._fields]))


def _segments(batches: Iterable[pa.RecordBatch], path: str, end_id: int, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        for start, stop in text_slices(batch["text"], max_bytes=segment_bytes, max_rows=1 << 20):
            documents = encode_texts(batch["text"][start:stop], path, end_id)
            levels, n = direct_codes.encode(np.concatenate(documents)), sum(map(len, documents))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([before]),
                    pa.array([n]),
                    pa.array([batch["doc_id"][start:stop].to_pylist()], pa.list_(pa.int64())),
                    pa.array([[len(ids) for ids in documents]], pa.list_(pa.int64())),
                    pa.array([[{k: v.tobytes() for k, v in level._asdict().items()} for level in levels]], LEVEL),
                ],
                ["part", "before", "n", "doc_ids", "counts", "levels"],
            )
            before += n


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, segment_bytes: int = 1 << 21
) -> None:
    """Encode every text of ``documents`` (doc_id, text) into token files in a new folder.

    Documents lie in ascending doc_id, null ids first, rows with the same id by text; each ends
    with ``end_id``. A null or empty text has the end alone. An empty table gives no segments.
    """
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(
        partial(_segments, path=tokenizer_path, end_id=end_id, segment_bytes=segment_bytes), SEGMENTS
    ).write.parquet(folder)


def segment_levels(levels: list[dict[str, bytes]]) -> list[direct_codes.Level]:
    """The levels of a stored segment, ready for ``direct_codes.read``."""
    types = direct_codes.Level(np.uint8, "<u8", "<u8", "<u2")
    return [
        direct_codes.Level(*(np.frombuffer(level[name], kind) for name, kind in types._asdict().items())) for level in levels
    ]


def _documents(batches: Iterable[pa.RecordBatch], starts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            levels, counts = segment_levels(row["levels"]), np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            checks = [
                zlib.crc32(direct_codes.read(levels, np.arange(end - count, end)).astype("<u4").tobytes())
                for end, count in zip(ends, counts, strict=True)
            ]
            first = starts[row["part"]] + row["before"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(first + ends - counts),
                    pa.array(counts),
                    pa.array(checks, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document's place: doc_id, start (tokens before it), n_tokens, and the ids' crc32.

    The driver keeps one number for each task that wrote the files.
    """
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    starts, total = {}, 0
    for part, n in segments.groupBy("part").agg(F.sum("n")).orderBy("part").collect():
        starts[part] = total
        total += n
    return segments.mapInArrow(partial(_documents, starts=starts), "doc_id long, start long, n_tokens long, ids_crc32 long")
