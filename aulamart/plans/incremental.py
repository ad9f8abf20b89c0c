"""Incremental maintenance: extend dimensions with new members without renumbering.

A full rebuild renumbers keys, so a new member shifts every later key. Incremental
maintenance keeps every existing key and gives the members first seen in a new batch
keys continuing from the previous maximum, in the dimension's own order. New members
are found with a null-safe anti join against the existing members; only they are
numbered (range-partitioned, so a large batch never lands in one task).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulamart.activity import ACTIVITY, DIM_STUDENT
from aulamart.functions.casts import typed_staging
from aulamart.model import Dimension, FactOptions
from aulamart.operators.dimension import BuiltDimension, build_dimensions, dimension_members
from aulamart.operators.fact import build_fact
from aulamart.operators.keys import range_keys
from aulamart.sources.files import read_table
from aulamart.sources.landing import parse_landing_lines

# Files that arrived before this UTC instant make up the previous load.
CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def new_members(previous: BuiltDimension, staging: DataFrame) -> tuple[DataFrame, int]:
    """The members of ``staging`` that ``previous`` lacks, keys continuing after its maximum, and their number."""
    dim: Dimension = previous.spec
    existing = previous.frame
    candidates = dimension_members(staging, dim)
    cond = None
    for c in dim.attributes:
        part = candidates[c].eqNullSafe(existing[c])
        cond = part if cond is None else cond & part
    fresh = candidates.join(existing, cond, "left_anti")
    numbered, n_new = range_keys(fresh, dim.key, dim.attributes)
    top = existing.agg(F.max(dim.key)).collect()[0][0] or 0
    return numbered.withColumn(dim.key, F.col(dim.key) + F.lit(top)), n_new


def extend_dimension(previous: BuiltDimension, staging: DataFrame) -> BuiltDimension:
    """``previous`` plus the members of ``staging`` it lacks."""
    members, n_new = new_members(previous, staging)
    return BuiltDimension(previous.spec, previous.frame.unionByName(members), previous.rows + n_new)


def _landing_records_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "landing_archivos").select("archivo_id", "llegada")
    records = parse_landing_lines(read_table(spark, tables_dir, "landing_lineas"))
    return records.join(files, "archivo_id")


def _split_by_arrival(records: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = F.unix_micros("llegada") < F.lit(int(cutoff.timestamp() * 1_000_000))
    return records.where(before), records.where(~before)


def incremental_student_keys(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """The student dimension of files arrived before ``cutoff``, extended with the later files' members."""
    previous_rows, batch = _split_by_arrival(_landing_records_with_arrival(spark, tables_dir), cutoff)
    previous = build_dimensions(typed_staging(previous_rows), [DIM_STUDENT])[DIM_STUDENT.table]
    extended = extend_dimension(previous, typed_staging(batch))
    return extended.frame.select(DIM_STUDENT.key, *DIM_STUDENT.attributes)


def refresh_mart(
    dims: dict[str, BuiltDimension], fact: DataFrame, new_staging: DataFrame
) -> tuple[dict[str, BuiltDimension], DataFrame]:
    """Extend every dimension with the new rows' members and append only the new facts.

    Existing facts are not revisited, so new students are matched on id and sex
    (null-safely): a new sex value for a known id must not multiply old facts.
    """
    extended = {t: extend_dimension(b, new_staging) for t, b in dims.items()}
    new_facts = build_fact(new_staging, extended, ACTIVITY, FactOptions(match_all_attributes=True))
    return extended, fact.unionByName(new_facts)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Mart of the files before ``cutoff``, refreshed with only the later files: the refreshed fact."""
    previous_rows, batch = _split_by_arrival(_landing_records_with_arrival(spark, tables_dir), cutoff)
    staging = typed_staging(previous_rows)
    dims = build_dimensions(staging, ACTIVITY.dimensions)
    fact = build_fact(staging, dims, ACTIVITY, FactOptions(match_all_attributes=True))
    _, refreshed = refresh_mart(dims, fact, typed_staging(batch))
    return refreshed
