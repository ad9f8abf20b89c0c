"""Strict numeric readings of RAW text.

RAW keeps every value as text. The mart reads the school year as an integer and the
eight measures as 64-bit floats. A non-NULL text that is not a number fails the job
(``raise_error``), whatever ``spark.sql.ansi.enabled`` says, so a dirty value can
never turn silently into NULL. NULL stays NULL: for a measure it means "the platform
does not apply", which differs from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulamart.activity import MEASURES, STAGING_TEXT, YEAR

_NUMBER = r"^[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+$"


def is_number_text(text: Column) -> Column:
    """True when ``text``, without edge white space, is a plain decimal number.

    A plain number has an optional sign, digits with an optional fraction and an
    optional exponent (12, -4.5, .5, 1e3). Spark's floating-point cast alone would also
    accept ``NaN``, ``Infinity``, ``1d`` or hexadecimal floats.
    """
    return F.coalesce(text.rlike(_NUMBER), F.lit(False))


def year_value(text: Column) -> Column:
    """The year as an int: read as a decimal, rounded half away from zero; NULL if it does not parse."""
    return text.try_cast("decimal(38,0)").try_cast("int")


def measure_value(text: Column) -> Column:
    """The measure as a double; NULL if it does not parse."""
    return text.try_cast("double")


def _not_a_number(text: Column, what: str) -> Column:
    # One call, not a chain of parts: the JVM compiles a row of measures only while their code is small.
    return F.raise_error(F.format_string(f"not a number in {what}: '%s'", text))


def strict_year(column: str = YEAR) -> Column:
    """Strict integer year of a RAW text column; fails the job on non-numeric text."""
    text = F.col(column)
    parsed = year_value(text)
    return F.when(text.isNotNull() & parsed.isNull(), _not_a_number(text, column)).otherwise(parsed).alias(column)


def strict_measure(column: str) -> Column:
    """Strict 64-bit float of a RAW measure column; fails the job on non-numeric text.

    What the cast accepts beyond plain numbers has letters, so only texts with letters need the regular expression.
    """
    text = F.col(column)
    plain = (F.lower(text) == F.upper(text)) | text.rlike(_NUMBER)
    value = F.when(plain, measure_value(text))
    return F.coalesce(value, F.when(text.isNotNull(), _not_a_number(text, column))).alias(column)


def typed_staging(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed staging view: eight text attributes, integer year, eight float measures.

    ``rol`` is dropped and no row is filtered; nothing is recoded or trimmed. The view
    stays lazy so Catalyst prunes the casts a consumer does not use. Further columns of
    ``raw`` named in ``keep`` come first, as they are.
    """
    return raw.select(
        *keep,
        *[F.col(c) for c in STAGING_TEXT],
        strict_year(YEAR),
        *[strict_measure(m) for m in MEASURES],
    )
