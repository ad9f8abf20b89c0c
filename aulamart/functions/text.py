"""Text folding for variant detection: Unicode NFC, edge white space removed, lower case.

Spark has no built-in Unicode normalization, so folding runs in an Arrow-batched
pandas UDF. Callers apply it to distinct values only, never to every row. The UDF
body is built inside :func:`folded` so it travels to the Python workers by value and
needs no package installed there.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    """NFC form of ``value``, without edge white space, in lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


def folded(value: Column) -> Column:
    """The folded form of a text column (see :func:`fold_text`)."""

    def fold(values):
        import unicodedata as ud

        return values.map(lambda v: None if v is None else ud.normalize("NFC", v).strip().lower())

    return F.pandas_udf(fold, T.StringType())(value)
