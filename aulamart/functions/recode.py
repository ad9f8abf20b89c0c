"""Sentinel recodes: replace a whole value with another, leave everything else untouched."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulamart.model import Recode


def recoded(column: str, recodes: Iterable[Recode]) -> Column:
    """``column`` with every recode for it applied; NULL and other values pass through."""
    expr = F.col(column)
    for rc in recodes:
        if rc.column == column:
            expr = F.when(expr == F.lit(rc.source), F.lit(rc.target)).otherwise(expr)
    return expr.alias(column)


def apply_recodes(df: DataFrame, recodes: Iterable[Recode]) -> DataFrame:
    """``df`` with the recodes applied to their columns, in place."""
    recodes = tuple(recodes)
    columns = {rc.column for rc in recodes}
    if not columns:
        return df
    return df.withColumns({c: recoded(c, recodes) for c in columns})
