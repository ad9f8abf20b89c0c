"""The landing area: CSV exports as they arrive, parsed into RAW records.

Two representations are supported:

* a **folder of CSV files** (plain ``.csv`` and gzip ``.csv.gz``; the suffix picks
  the codec), read line by line, in one go or as a stream;
* the **landing lines**: one row per physical line of a file,
  ``(archivo_id, linea, texto)``, decompressed, with the file listing
  ``(archivo_id, nombre, llegada, bytes, comprimido)`` beside it. Line 1 of every
  file is its header; blank lines are not records.

Both follow the same rules: line 1 is skipped whatever it holds, and a malformed record
fails the load. Both keep fields byte for byte; only an empty field or ``""`` is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.activity import RAW_COLUMNS, RAW_SCHEMA
from aulamart.sources.files import ensure_parallelism
from aulamart.functions.csvline import CSV_OPTIONS, checked_record, is_blank, line_text, parse_raw, shape_error

_LINE = "_line"
_PARSED = "_parsed"


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of the landing lines: header and blank lines removed, CR stripped."""
    cleaned = lines.select("archivo_id", "linea", "texto", line_text(F.col("texto")).alias(_LINE))
    return cleaned.where((F.col("linea") > 1) & ~is_blank(F.col(_LINE)))


def _fields(record) -> list:
    return [record[c].alias(c) for c in RAW_COLUMNS]


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Every data record as ``(archivo_id, linea, <18 RAW columns>)``; a malformed record fails the job."""
    place = F.lit("file "), F.col("archivo_id").cast("string"), F.lit(" line "), F.col("linea").cast("string")
    record = checked_record(F.col(_PARSED), F.col(_LINE), *place)
    spread = ensure_parallelism(lines, "archivo_id", "linea")
    return data_lines(spread).withColumn(_PARSED, parse_raw(F.col(_LINE))).select("archivo_id", "linea", *_fields(record))


def split_landing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed records and malformed lines ``(archivo_id, linea, texto, motivo)``."""
    tagged = data_lines(ensure_parallelism(lines, "archivo_id", "linea")).select(
        "archivo_id", "linea", "texto", shape_error(parse_raw(F.col(_LINE)), F.col(_LINE)).alias("motivo"), _LINE
    )
    good = tagged.where(F.col("motivo").isNull()).select("archivo_id", "linea", *_fields(parse_raw(F.col(_LINE))))
    bad = tagged.where(F.col("motivo").isNotNull()).select("archivo_id", "linea", "texto", "motivo")
    return good, bad


def records_per_file(lines: DataFrame) -> DataFrame:
    """``(archivo_id, n_records)`` for the files that have data lines."""
    return data_lines(lines).groupBy("archivo_id").agg(F.count(F.lit(1)).alias("n_records"))


def _mark_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each line is the first of its file: the first that a task reads from the file's start."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        path = batch["path"]
        last = pa.concat_arrays([pa.array([before], path.type), path[:-1]])
        new = pc.fill_null(pc.not_equal(path, last), True)
        first = pc.and_(new, pc.equal(batch["start"], 0))
        yield pa.RecordBatch.from_arrays([batch["texto"], path, first], ["texto", "path", "first"])
        before = path[-1].as_py()


def file_lines(text: DataFrame) -> DataFrame:
    """The lines of a text source with their file: texto, path, and whether it is the file's line 1.

    Spark does not number lines, and line 1 need not look like a header. A task reads the lines
    of a part of a file in order, so no shuffle is needed to find it.
    """
    lines = text.select(
        F.col("value").alias("texto"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    return lines.mapInArrow(_mark_first, "texto string, path string, first boolean")


def file_records(lines: DataFrame) -> DataFrame:
    """RAW records of ``file_lines`` with their path; a malformed record fails the job."""
    data = lines.withColumn(_LINE, line_text(F.col("texto"))).where(~F.col("first") & ~is_blank(F.col(_LINE)))
    data = data.withColumn(_PARSED, parse_raw(F.col(_LINE)))
    return data.select("path", *_fields(checked_record(F.col(_PARSED), F.col(_LINE), F.col("path"))))


def read_landing_folder(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """RAW records of every CSV file under ``path``, gzip included; fails on a malformed record.

    A newline inside quotes needs ``multi_line=True``, which reads each file in one piece with
    Spark's CSV reader, whose header is the first line that is not blank; by default such a
    record fails the load.
    """
    if multi_line:
        options = dict(CSV_OPTIONS, header="true", encoding="UTF-8", mode="FAILFAST", multiLine="true")
        return spark.read.schema(RAW_SCHEMA).options(**options).csv(path)
    return file_records(file_lines(spark.read.option("lineSep", "\n").text(path))).select(*RAW_COLUMNS)
