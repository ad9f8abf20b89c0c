"""CSV records of the landing files, parsed line by line with built-in expressions.

A landing file is UTF-8 CSV with one header line. Fields bind by position to the 18
RAW columns; a field may be enclosed in double quotes (always when it holds a comma,
quote or space), a doubled quote inside quotes is one quote, and an empty field or
``""`` is NULL. Everything else -- spaces, the word NULL, case, accents -- is kept
byte for byte. One trailing carriage return (CRLF files) is not part of the line.

Values come from ``from_csv`` with the explicit all-text RAW schema, never inferred.
The record's shape is checked separately with plain string expressions, so the check
does not depend on which fields a query later reads: a line that leaves a quoted field
open is a ``quote`` error and one with other than 18 fields a ``field_count`` error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulamart.activity import RAW_COLUMNS, RAW_DDL

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

FIELD_COUNT = len(RAW_COLUMNS)
QUOTE_ERROR = "quote"
FIELD_COUNT_ERROR = "field_count"


def line_text(texto: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(texto.endswith("\r"), texto.substr(F.lit(1), F.length(texto) - 1)).otherwise(texto)


def is_blank(line: Column) -> Column:
    """True for a line that holds nothing once its carriage return is removed."""
    return line == F.lit("")


_CORRUPT = "_aulamart_corrupt"
_PARSE_OPTIONS = dict(CSV_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)


#: Whole fields, quoted or plain, and then a quoted field that the line does not close.
_OPEN_QUOTE = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+$'


def open_quote(line: Column) -> Column:
    """True when a quote that starts a field is still open at the line's end.

    A quote inside a plain field (``5" alto``) is part of its text.
    """
    return line.contains('"') & line.rlike(_OPEN_QUOTE)


def parse_raw(line: Column) -> Column:
    """The line parsed into the 18 RAW fields plus a marker set when the field count is wrong."""
    return F.from_csv(line, f"{RAW_DDL}, {_CORRUPT} STRING", _PARSE_OPTIONS)


def shape_error(parsed: Column, line: Column) -> Column:
    """``quote`` when a quoted field is not closed, ``field_count`` when there are not 18 fields, else NULL."""
    return (
        F.when(open_quote(line), F.lit(QUOTE_ERROR))
        .when(parsed[_CORRUPT].isNotNull(), F.lit(FIELD_COUNT_ERROR))
        .otherwise(F.lit(None).cast("string"))
    )


def checked_record(parsed: Column, line: Column, *place: Column) -> Column:
    """The record that :func:`parse_raw` made of ``line``, or a job failure naming its ``place`` when it is malformed.

    The check sits inside the record expression, so it runs whenever any field is read. ``parsed``
    should be a column of its own: Spark parses a line again for each use of the expression.
    """
    err = shape_error(parsed, line)
    message = F.concat(F.lit("malformed CSV record ("), err, F.lit(") in "), *place)
    return F.when(err.isNotNull(), F.raise_error(message)).otherwise(parsed)
