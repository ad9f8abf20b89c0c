"""Star queries: filter and aggregate over the fact, joining only the dimensions used.

Each fact row takes dimension attributes through its surrogate keys by left joins, so
a NULL key gives NULL attributes and no fact is ever dropped by the join. Only the
dimensions owning a requested attribute are joined -- Catalyst keeps an unused left
join, so the choice is made here. Dimensions whose measured size allows it are
broadcast; the others are joined by key with hot-key splitting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulamart.model import Star
from aulamart.operators.dimension import BuiltDimension
from aulamart.operators.joins import find_hot_keys, left_lookup, may_broadcast


def with_attributes(
    fact: DataFrame,
    dims: Mapping[str, BuiltDimension],
    star: Star,
    attributes: Sequence[str],
) -> DataFrame:
    """``fact`` with ``attributes`` brought in through the keys of their dimensions.

    Attributes the fact already carries (a wide fact) are used as they are.
    """
    needed: dict[str, list[str]] = {}
    for attr in attributes:
        if attr in fact.columns:
            continue
        owner = star.owner_of(attr)
        cols = needed.setdefault(owner.table, [])
        if attr not in cols:
            cols.append(attr)
    out = fact
    ordered = sorted(needed, key=lambda t: not may_broadcast(fact, dims[t].rows))
    for table in ordered:
        built = dims[table]
        key = built.spec.key
        members = built.frame.select(key, *needed[table]).withColumnRenamed(key, f"_k_{key}")
        hot = None
        if not may_broadcast(fact, built.rows):
            hot = find_hot_keys(out.select(key), [key], include_null=False)
        # Join the member attributes by key: rename so the key is the lookup column.
        out = left_lookup_by_key(out, members, key, needed[table], built.rows, hot)
    return out


def left_lookup_by_key(fact: DataFrame, members: DataFrame, key: str, attrs: Sequence[str], rows: int, hot) -> DataFrame:
    """Attach member attributes ``attrs`` to ``fact`` by its surrogate key ``key``."""
    # left_lookup adds one column from the member side; attributes travel packed in a struct.
    packed = members.select(F.col(f"_k_{key}").alias(key), F.struct(*attrs).alias("_attrs"))
    joined = left_lookup(fact, packed, "_attrs", [key], member_rows=rows, hot=hot)
    return joined.select(*fact.columns, *[F.col("_attrs")[a].alias(a) for a in attrs])


def star_query(
    fact: DataFrame,
    dims: Mapping[str, BuiltDimension],
    star: Star,
    group_by: Sequence[str],
    aggregations: Sequence[Column],
    where: Column | None = None,
    where_uses: Sequence[str] = (),
) -> DataFrame:
    """Group the fact by dimension attributes and aggregate, after an optional filter.

    ``where`` may reference fact columns and the attributes named in ``where_uses``.
    """
    rows = with_attributes(fact, dims, star, list(group_by) + [a for a in where_uses if a not in group_by])
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*group_by).agg(*aggregations)
