"""Audits of the landing area: record counts, line structure, late files, re-deliveries.

A re-delivery repeats an earlier file line for line. Files are grouped by a content
signature (line count, total length and two independent hashes summed over
``(linea, texto)``), computed with one partial aggregation per file; every candidate
is then confirmed line by line against its group's first arrival only, so equality
is exact and no pairs within a group are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aulamart.activity import RAW_COLUMNS
from aulamart.functions.csvline import line_text
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines, records_per_file

LATE_DAYS = 7
DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_archivos")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lineas")


def csv_landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file, plain or gzip, with the data records it contributes."""
    counts = records_per_file(_lines(spark, tables_dir))
    return (
        _files(spark, tables_dir)
        .join(counts, "archivo_id", "left")
        .select("archivo_id", "nombre", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))
    )


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, records, line endings, byte-order mark, compression."""
    lines = _lines(spark, tables_dir)
    body = line_text(F.col("texto"))
    per_file = lines.groupBy("archivo_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((F.col("linea") > 1) & (body == "")).alias("n_blank"),
        F.bool_and(F.col("texto").endswith("\r")).alias("crlf"),
        F.bool_or((F.col("linea") == 1) & F.col("texto").startswith("\ufeff")).alias("bom"),
    )
    out = _files(spark, tables_dir).select("archivo_id", "comprimido").join(per_file, "archivo_id", "left")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    n_blank = F.coalesce("n_blank", F.lit(0)).cast("bigint")
    return out.select(
        "archivo_id",
        n_lines.alias("n_lines"),
        n_blank.alias("n_blank"),
        F.greatest(n_lines - 1 - n_blank, F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("crlf", F.lit(False)).alias("crlf"),
        F.coalesce("bom", F.lit(False)).alias("bom"),
        "comprimido",
    )


def export_date(nombre):
    """The first yyyy-mm-dd date written in a file name, case ignored; NULL without one."""
    text = F.regexp_extract(F.lower(nombre), DATE_PATTERN, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day):
    """00:00 UTC of a calendar date, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived a week or more after the export date in their name."""
    files = _files(spark, tables_dir).withColumn("fecha_export", export_date(F.col("nombre")))
    midnight_us = F.unix_date("fecha_export").cast("bigint") * F.lit(MICROS_PER_DAY)
    delay = F.floor((F.unix_micros("llegada") - midnight_us) / F.lit(MICROS_PER_DAY)).cast("int")
    out = files.where(F.col("fecha_export").isNotNull()).withColumn("delay_days", delay)
    return out.where(F.col("delay_days") >= LATE_DAYS).select("archivo_id", "nombre", "fecha_export", "llegada", "delay_days")


def content_signatures(lines: DataFrame) -> DataFrame:
    """Per file: ``(archivo_id, n_lines, n_chars, h1, h2)`` summarizing its ordered lines."""
    h1 = F.xxhash64(F.col("linea"), F.col("texto"))
    h2 = F.hash(F.col("texto"), F.col("linea")).cast("bigint")
    return lines.groupBy("archivo_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("texto")).alias("n_chars"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2).alias("h2"),
    )


def redeliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose content equals an earlier arrival: ``(archivo_id, original_id, n_lines)``."""
    signature = ["n_lines", "n_chars", "h1", "h2"]
    # Files without any line have equal content too.
    signed = files.select("archivo_id", "llegada").join(content_signatures(lines), "archivo_id", "left")
    signed = signed.withColumns({c: F.coalesce(c, F.lit(0)) for c in signature})
    first = Window.partitionBy(*signature).orderBy("llegada", "archivo_id")
    candidates = signed.withColumn("original_id", F.first("archivo_id").over(first)).where(
        F.col("archivo_id") != F.col("original_id")
    )
    # Confirm each candidate line by line against its group's first arrival.
    pairs = candidates.select("archivo_id", "original_id", "n_lines")
    copy_lines = lines.join(pairs.select("archivo_id", "original_id"), "archivo_id")
    originals = pairs.select(F.col("original_id").alias("archivo_id")).distinct()
    original_lines = lines.join(originals, "archivo_id", "left_semi").select(
        F.col("archivo_id").alias("original_id"), "linea", F.col("texto").alias("_orig_texto")
    )
    matched = (
        copy_lines.join(original_lines, ["original_id", "linea"])
        .where(F.col("texto") == F.col("_orig_texto"))
        .groupBy("archivo_id")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    equal = F.coalesce("_matched", F.lit(0)) == F.col("n_lines")
    return pairs.join(matched, "archivo_id", "left").where(equal).drop("_matched")


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose content repeats an earlier file, with that first arrival."""
    files = _files(spark, tables_dir)
    found = redeliveries(files, _lines(spark, tables_dir))
    return found.join(files.select("archivo_id", "nombre"), "archivo_id").select(
        "archivo_id", "nombre", "original_id", F.col("n_lines").cast("bigint")
    )


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing data line parsed into the 18 RAW text fields by position."""
    return parse_landing_lines(_lines(spark, tables_dir))


def csv_empty_as_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per RAW column, the parsed landing records whose field is NULL (an empty cell)."""
    records = parse_landing_lines(_lines(spark, tables_dir))
    counts = records.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in RAW_COLUMNS)
    return counts.select(F.expr(f"stack({len(RAW_COLUMNS)}, {stacked}) AS (column_name, n_null)"))


CSV_LANDING_SCAN_SQL = """
SELECT a.archivo_id, a.nombre, count(l.linea) AS n_records
FROM landing_archivos a
LEFT JOIN landing_lineas l ON l.archivo_id = a.archivo_id AND l.linea > 1
     AND regexp_replace(l.texto, '\\r$', '') <> ''
GROUP BY a.archivo_id, a.nombre
"""

LATE_FILE_ARRIVALS_SQL = """
SELECT archivo_id, nombre, fecha_export, llegada, delay_days FROM (
  SELECT archivo_id, nombre, llegada, fecha_export,
         CAST(floor((epoch_us(llegada) - epoch_us(CAST(fecha_export AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS delay_days
  FROM (SELECT *, CAST(regexp_extract(lower(nombre), '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fecha_export
        FROM landing_archivos WHERE regexp_extract(lower(nombre), '(\\d{4}-\\d{2}-\\d{2})', 1) <> '')
) WHERE delay_days >= 7
"""

LANDING_FILE_AUDIT_SQL = """
SELECT a.archivo_id, count(l.linea) AS n_lines,
       count(*) FILTER (WHERE l.linea > 1 AND regexp_replace(l.texto, '\\r$', '') = '') AS n_blank,
       greatest(count(l.linea) - 1 - count(*) FILTER (WHERE l.linea > 1 AND regexp_replace(l.texto, '\\r$', '') = ''), 0) AS n_records,
       coalesce(bool_and(l.texto LIKE '%' || chr(13)), false) AS crlf,
       coalesce(bool_or(l.linea = 1 AND starts_with(l.texto, chr(65279))), false) AS bom,
       a.comprimido
FROM landing_archivos a LEFT JOIN landing_lineas l ON l.archivo_id = a.archivo_id
GROUP BY a.archivo_id, a.comprimido
"""

INGESTED_RAW_ROWS_SQL = """
SELECT (SELECT count(*) FROM actividad_estudiantes)
     + (SELECT count(*) FROM landing_lineas WHERE linea > 1 AND regexp_replace(texto, '\\r$', '') <> '') AS raw_rows
"""
