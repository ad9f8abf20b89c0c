"""Gap-free ordered surrogate keys.

Keys are 1..N in the order of the member columns, ascending, binary code-point order,
NULLs last, so they depend only on the members and never on partitioning or row
order.

* :func:`window_keys` numbers a bounded member set with one ``row_number`` window.
  The window runs in a single task, which is fine for dimensions whose domain is
  fixed (years, geography, educational contexts) and wrong for anything that grows
  with the data.
* :func:`range_keys` numbers members that grow with the data: range-partition on the
  ordering, sort within partitions, tag each row with its partition and position,
  materialize that with a reliable checkpoint (range bounds are sampled, so two
  evaluations could cut differently), count rows per partition, and add each
  partition's running offset. Only the per-partition counts -- one row per
  partition -- are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulamart.session import ensure_checkpointing

_POSITION_BITS = 33
_POSITION = "_aulamart_pos"
_PART = "_aulamart_part"


def key_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last sort expressions for ``columns``."""
    return [F.asc_nulls_last(c) for c in columns]


def window_keys(members: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Number a bounded member set with a single global window."""
    numbered = members.withColumn(key, F.row_number().over(Window.orderBy(*key_order(order))).cast("long"))
    return numbered.select(key, *members.columns)


def range_keys(members: DataFrame, key: str, order: Sequence[str], partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number members that grow with the data, without a single-task window.

    Returns the numbered members (materialized by a reliable checkpoint) and their
    count, which comes for free from the partition sizes.
    """
    spark = members.sparkSession
    ensure_checkpointing(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = key_order(order)
    tagged = (
        members.repartitionByRange(partitions, *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn(_POSITION, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_POSITION), _POSITION_BITS)
    # One count per range partition: the list is bounded by ``partitions``, not by the data.
    sizes = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n")).collect()
    offset_rows = []
    total = 0
    for row in sorted(sizes, key=lambda r: r[_PART]):
        offset_rows.append((int(row[_PART]), total))
        total += int(row["_n"])
    offset_df = spark.createDataFrame(offset_rows, f"{_PART} long, _offset long")
    position_in_part = F.col(_POSITION).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offset_df), _PART)
        .withColumn(key, (F.col("_offset") + position_in_part + F.lit(1)).cast("long"))
    )
    return numbered.select(key, *members.columns), total
