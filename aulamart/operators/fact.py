"""The fact builder: typed staging rows given their dimension keys by left lookups.

By default the lookups reproduce the original mart's rules exactly:

* the student is looked up by id alone, so an id with k sex values gives k rows;
* the year by the integer year;
* geography by the raw, unrecoded pair, so a sentinel row loses its key;
* context by all four attributes;
* equality is plain, so a NULL inside a lookup value gives a NULL key.

:class:`~aulamart.model.FactOptions` switches on the corrections. Repeated RAW rows
stay repeated; nothing is filtered or aggregated.

Lookups against broadcastable dimensions run first, map-side, so that the one
shuffle (for a large student dimension) carries four keys and eight doubles instead
of the descriptive strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulamart.functions.recode import apply_recodes
from aulamart.model import Dimension, FactOptions, Star
from aulamart.operators.dimension import MEMBER_ROWS, BuiltDimension
from aulamart.operators.joins import find_hot_keys, left_lookup, may_broadcast


def lookup_columns(dim: Dimension, options: FactOptions) -> tuple[str, ...]:
    if options.match_all_attributes and dim.large:
        return dim.attributes
    return dim.lookup_columns


def null_safe_columns(dim: Dimension, options: FactOptions) -> tuple[str, ...]:
    on = lookup_columns(dim, options)
    if options.null_safe or (options.match_all_attributes and dim.large):
        return on
    return ()


WIDE_PREFIX = "_member_"


def lookup_dimension(
    staging: DataFrame,
    built: BuiltDimension,
    options: FactOptions,
    carry_attributes: bool = False,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """``staging`` with the key of ``built`` looked up under ``options``.

    With ``carry_attributes`` the matched member's attributes come along as
    ``_member_<attribute>`` (NULL when nothing matched). ``spread_by`` is as in :func:`left_lookup`.
    """
    dim = built.spec
    on = lookup_columns(dim, options)
    safe = null_safe_columns(dim, options)
    source = staging
    if options.recode_lookups and dim.recodes:
        originals = {c: f"_orig_{c}" for c in on}
        source = staging.withColumns({v: staging[k] for k, v in originals.items()})
        source = apply_recodes(source, dim.recodes)
    hot = None
    if not may_broadcast(staging, built.rows):
        if built.counted is not None and not dim.recodes:
            hot = find_hot_keys(built.counted, on, bool(safe), MEMBER_ROWS)
        else:
            hot = find_hot_keys(source.select(*on), on, include_null=bool(safe))
    carry = {a: WIDE_PREFIX + a for a in dim.attributes} if carry_attributes else None
    key = dim.key if dim.key in built.frame.columns else None
    out = left_lookup(
        source, built.frame, key, on, null_safe=safe, member_rows=built.rows, hot=hot, carry=carry, spread_by=spread_by
    )
    if options.recode_lookups and dim.recodes:
        out = out.drop(*on).withColumnsRenamed({v: k for k, v in originals.items()})
    return out


def lookup_is_unique(dim: Dimension, options: FactOptions) -> bool:
    """True when a fact row can match at most one member, so the lookup never adds rows.

    Members are distinct attribute tuples, so a lookup on all attributes is unique;
    the student lookup by id alone is not (an id may have several sex values).
    """
    return set(lookup_columns(dim, options)) == set(dim.attributes)


def build_fact(
    staging: DataFrame,
    dims: Mapping[str, BuiltDimension],
    star: Star,
    options: FactOptions = FactOptions(),
    wide: bool = False,
    tables: set[str] | None = None,
) -> DataFrame:
    """The fact table: one row per staging row and matching student, keys and measures.

    A ``wide`` fact also carries every dimension attribute of the members its keys
    point to (NULL where a key is NULL) -- the same values a join back to the
    dimensions by key would give, without that second join.

    ``tables`` restricts the fact to the keys and attributes of those dimensions.
    Lookups that can add rows are always made, so the row multiset never changes;
    unique lookups of other dimensions are skipped. Dimensions without keys give attributes only.
    """
    chosen = [
        t for t in star.dimension_order if tables is None or t in tables or not lookup_is_unique(star.dimension(t), options)
    ]
    ordered = sorted(chosen, key=lambda t: not may_broadcast(staging, dims[t].rows))
    fact = staging
    for table in ordered:
        # What the fact keeps tells the rows of one student apart; hashing texts too would carry them all along.
        kept = [c for c in star.fact_columns if c in fact.columns]
        fact = lookup_dimension(fact, dims[table], options, carry_attributes=wide, spread_by=kept)
    shown = [t for t in star.dimension_order if tables is None or t in tables]
    columns = [F.col(dims[t].spec.key) for t in shown if dims[t].spec.key in fact.columns] + [F.col(m) for m in star.measures]
    if wide:
        for table in shown:
            columns += [F.col(WIDE_PREFIX + a).alias(a) for a in dims[table].spec.attributes]
    return fact.select(*columns)
