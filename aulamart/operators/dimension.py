"""Dimension builders: project, recode, distinct, number.

Members are the distinct attribute tuples of the typed staging view, NULL counting as
a value, with recodes applied before the distinct. The bounded dimensions are built
together in one pass over the staging view with grouping sets (one scan and one
shuffle of partial aggregates instead of one per dimension) and numbered by a window;
dimensions that grow with the data are numbered with range partitioning.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aulamart.functions.recode import apply_recodes
from aulamart.model import Dimension
from aulamart.operators.keys import key_order, range_keys, window_keys
from aulamart.session import ensure_checkpointing

_GID = "_aulamart_gid"
_KEY = "_aulamart_key"
#: How many rows of the staging view hold a member.
MEMBER_ROWS = "_aulamart_rows"

#: The most members that one task numbers.
WINDOW_ROWS = 1_000_000


@dataclass(frozen=True)
class BuiltDimension:
    """The members of a dimension, numbered unless nobody asked for keys, and their measured count.

    ``counted`` has the members with MEMBER_ROWS, where they were counted as they were built.
    """

    spec: Dimension
    frame: DataFrame
    rows: int
    counted: DataFrame | None = None


def dimension_members(staging: DataFrame, dim: Dimension) -> DataFrame:
    """The distinct recoded member tuples of one dimension."""
    return apply_recodes(staging.select(*dim.attributes), dim.recodes).distinct()


def build_dimension(staging: DataFrame, dim: Dimension) -> BuiltDimension:
    """Build one dimension on its own, numbering it as its size class says."""
    members = dimension_members(staging, dim)
    if dim.large:
        frame, rows = range_keys(members, dim.key, dim.attributes)
        return BuiltDimension(dim, frame, rows)
    members = members.checkpoint(eager=True)
    return BuiltDimension(dim, window_keys(members, dim.key, dim.attributes), members.count())


def _grouping_ids(dims: Sequence[Dimension]) -> tuple[list[str], dict[str, int]]:
    """All attribute columns in order, and the grouping id of each dimension's set."""
    columns: list[str] = []
    for dim in dims:
        overlap = set(columns) & set(dim.attributes)
        if overlap:
            raise ValueError(f"dimensions share columns {sorted(overlap)}")
        columns.extend(dim.attributes)
    width = len(columns)
    gids = {}
    for dim in dims:
        gid = 0
        for i, c in enumerate(columns):
            if c not in dim.attributes:
                gid |= 1 << (width - 1 - i)
        gids[dim.table] = gid
    return columns, gids


def all_members(staging: DataFrame, dims: Sequence[Dimension]) -> tuple[DataFrame, dict[str, int]]:
    """The distinct members of every dimension from one pass over the staging view.

    One grouping set per dimension: each row contributes one tuple per dimension, and
    partial aggregation removes repeats before the shuffle. Rows carry MEMBER_ROWS and, last,
    their dimension's grouping id; the dimensions must not share attribute columns.
    """
    columns, gids = _grouping_ids(dims)
    recodes = [rc for dim in dims for rc in dim.recodes]
    prepared = apply_recodes(staging.select(*columns), recodes)
    sets = [[F.col(c) for c in dim.attributes] for dim in dims]
    counted = F.count(F.lit(1)).alias(MEMBER_ROWS)
    members = prepared.groupingSets(sets, *[F.col(c) for c in columns]).agg(counted, F.grouping_id().alias(_GID))
    return members, gids


def _number_bounded(
    members: DataFrame, dims: Sequence[Dimension], gids: dict[str, int], sizes: dict[str, int]
) -> dict[str, BuiltDimension]:
    """Number bounded dimensions by a window per dimension and materialize them once."""
    wanted = members.where(F.col(_GID).isin([gids[d.table] for d in dims]))
    key = F.lit(None).cast("long")
    for dim in dims:
        order = Window.partitionBy(_GID).orderBy(*key_order(dim.attributes))
        key = F.when(F.col(_GID) == gids[dim.table], F.row_number().over(order).cast("long")).otherwise(key)
    numbered = wanted.withColumn(_KEY, key).checkpoint(eager=True)
    out = {}
    for dim in dims:
        gid = gids[dim.table]
        frame = numbered.where(F.col(_GID) == gid).select(F.col(_KEY).alias(dim.key), *dim.attributes)
        out[dim.table] = BuiltDimension(dim, frame, sizes[dim.table])
    return out


def build_dimensions(
    staging: DataFrame, dims: Sequence[Dimension], unnumbered: Collection[str] = ()
) -> dict[str, BuiltDimension]:
    """Build all dimensions from a single pass over the staging view.

    The distinct members of every dimension are extracted together, materialized once and
    counted. Small dimensions are then numbered by a window each; those that grow with the data,
    or turn out larger than WINDOW_ROWS, by range partitioning. Tables in ``unnumbered`` get
    their members without a key.
    """
    ensure_checkpointing(staging.sparkSession)
    if len(dims) == 1 and dims[0].large and not unnumbered:
        return {dims[0].table: build_dimension(staging, dims[0])}
    members, gids = all_members(staging, dims)
    members = members.checkpoint(eager=True)
    counted = {r[_GID]: r["n"] for r in members.groupBy(_GID).agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {d.table: counted.get(gids[d.table], 0) for d in dims}
    bounded = [d for d in dims if not d.large and d.table not in unnumbered and sizes[d.table] <= WINDOW_ROWS]
    out = _number_bounded(members, bounded, gids, sizes) if bounded else {}
    for dim in dims:
        if dim.table in out:
            continue
        counted = members.where(F.col(_GID) == gids[dim.table]).select(*dim.attributes, MEMBER_ROWS)
        own = counted.select(*dim.attributes)
        if dim.table in unnumbered:
            out[dim.table] = BuiltDimension(dim, own, sizes[dim.table], counted)
        else:
            out[dim.table] = BuiltDimension(dim, *range_keys(own, dim.key, dim.attributes), counted)
    return out
