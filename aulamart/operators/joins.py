"""Left lookups of surrogate keys, broadcast when the member side is proven small and
skew-aware otherwise.

A lookup adds a dimension's surrogate key to each fact row from the members equal on
some columns. It is a left outer equi-join, so unmatched rows survive with a NULL
key, and a key value matching k members yields k rows.

Broadcasting is chosen only when the member count, which the caller measured on a
materialized dimension, is at most ``aulamart.broadcast.maxRows``. Beyond that the
join shuffles on the lookup columns, and hot keys are split:

* keys holding more fact rows than an even share of a shuffle partition are found from the
  rows counted for each member, or else with one aggregation over the lookup columns alone;
* each hot key's fact rows get a deterministic salt (a hash of the row) in
  ``0..s-1`` and its few member rows are replicated ``s`` times, so the key spreads
  over ``s`` tasks;
* under plain equality a NULL key can never match, so NULL-key rows are spread over
  many salts with no member replicated, instead of landing in one task.

Adaptive execution's skew-join handling stays on as a second line of defence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulamart.session import ensure_checkpointing

BROADCAST_ROWS_CONF = "aulamart.broadcast.maxRows"
SHARES_CONF = "aulamart.skew.shares"

DEFAULT_BROADCAST_ROWS = 1_000_000

_MEMBER_PREFIX = "_m_"
_SALT = "_aulamart_salt"
_SALTS = "_aulamart_salts"


def _conf_int(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def broadcast_limit(df: DataFrame) -> int:
    return _conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)


def may_broadcast(df: DataFrame, rows: int | None) -> bool:
    """True when ``rows`` is known and within the broadcast limit."""
    return rows is not None and rows <= broadcast_limit(df)


def find_hot_keys(facts: DataFrame, on: Sequence[str], include_null: bool, counted: str | None = None) -> DataFrame:
    """Keys of ``facts`` on ``on`` that hold more than an even share of the rows, with their splits.

    A share is one of ``aulamart.skew.shares`` equal parts of all rows (by default, as many as
    there are shuffle partitions), so at most that many keys are found, whatever the data.
    With ``counted``, each row of ``facts`` stands for as many rows as that column says.
    """
    default = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = F.sum(counted) if counted else F.count(F.lit(1))
    share = max(1, math.ceil((facts.agg(rows).first()[0] or 0) / _conf_int(facts, SHARES_CONF, default)))
    counts = facts.groupBy(*on).agg(rows.alias("_n")).where(F.col("_n") >= share)
    if not include_null:
        counts = counts.dropna(subset=list(on))
    splits = F.greatest(F.lit(2), F.ceil(F.col("_n") / share)).cast("int").alias(_SALTS)
    ensure_checkpointing(facts.sparkSession)
    return counts.select(*on, splits).checkpoint(eager=True)


def _equal(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def left_lookup(
    facts: DataFrame,
    members: DataFrame,
    key: str | None,
    on: Sequence[str],
    null_safe: bool | Sequence[str] = False,
    member_rows: int | None = None,
    hot: DataFrame | None = None,
    spread: int | None = None,
    carry: dict[str, str] | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """``facts`` with ``key`` of every member equal on ``on`` (left outer join).

    ``null_safe`` is a flag for all columns or the names of the columns compared
    null-safely. ``member_rows`` is the measured member count; it decides whether the
    members may be broadcast. ``hot`` are the fact-side hot keys for the shuffle path.
    Without a ``key`` each row is still repeated for every member that it matches.
    ``carry`` maps further member columns to the names they get on the fact side.
    ``spread_by`` are the columns whose hash spreads the rows of a hot key, by default all. Naming
    those that are needed anyway lets Spark drop the others before the join.
    """
    on = tuple(on)
    safe = set(on) if null_safe is True else set(null_safe or ())
    carried = [F.col(c).alias(out) for c, out in (carry or {}).items()]
    keys = [F.col(key)] if key else []
    renamed = members.select(*keys, *carried, *[F.col(c).alias(_MEMBER_PREFIX + c) for c in on])
    cond = [_equal(F.col(c), F.col(_MEMBER_PREFIX + c), c in safe) for c in on]

    if may_broadcast(facts, member_rows):
        joined = facts.join(F.broadcast(renamed), _and(cond), "left")
        return joined.drop(*[_MEMBER_PREFIX + c for c in on])

    spark = facts.sparkSession
    if spread is None:
        spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if hot is not None:
        hot_fact = hot.select(*[F.col(c).alias("_h_" + c) for c in on], F.col(_SALTS))
        hot_cond = [_equal(F.col(c), F.col("_h_" + c), c in safe) for c in on]
        facts = facts.join(F.broadcast(hot_fact), _and(hot_cond), "left").drop(*["_h_" + c for c in on])
        hot_member = hot_fact
        member_cond = [_equal(F.col(_MEMBER_PREFIX + c), F.col("_h_" + c), c in safe) for c in on]
        renamed = renamed.join(F.broadcast(hot_member), _and(member_cond), "left").drop(*["_h_" + c for c in on])
    else:
        facts = facts.withColumn(_SALTS, F.lit(None).cast("int"))
        renamed = renamed.withColumn(_SALTS, F.lit(None).cast("int"))

    never_matches = F.lit(False)
    for c in on:
        if c not in safe:
            never_matches = never_matches | F.col(c).isNull()
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or facts.columns if c != _SALTS])
    dealt = F.pmod(row_hash, F.coalesce(F.col(_SALTS), F.lit(spread)))
    fact_salt = F.when(F.col(_SALTS).isNotNull() | never_matches, dealt).otherwise(F.lit(0)).cast("int")
    facts = facts.withColumn(_SALT, fact_salt).drop(_SALTS)
    member_salts = F.when(F.col(_SALTS).isNotNull(), F.sequence(F.lit(0), F.col(_SALTS) - 1)).otherwise(F.array(F.lit(0)))
    renamed = renamed.withColumn(_MEMBER_PREFIX + _SALT, F.explode(member_salts)).drop(_SALTS)
    cond.append(F.col(_SALT) == F.col(_MEMBER_PREFIX + _SALT))
    joined = facts.join(renamed, _and(cond), "left")
    return joined.drop(_SALT, _MEMBER_PREFIX + _SALT, *[_MEMBER_PREFIX + c for c in on])


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
