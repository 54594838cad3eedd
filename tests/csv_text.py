"""Splitting CSV lines and checking field texts by patterns, apart from Spark's CSV reader.

Tests compare what the reader makes of a line with these plain rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the end of the line.
_COMMA_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

_INT_TEXT = r"^[+-]?[0-9]+$"
_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def split_fields(line: Column) -> Column:
    """The line's fields as an array, quotes removed, trailing empty fields kept.

    A line without a double quote splits at every comma; only quoted lines pay for
    the quote-aware pattern, whose look-ahead rescans the rest of the line per comma.
    """
    quoted = F.transform(F.split(line, _COMMA_OUTSIDE_QUOTES, -1), _unquote)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parses_as(value: Column, dtype: str) -> Column:
    """True when the text ``value`` reads as ``dtype`` (int, double, timestamp_ntz,
    string) under the CSV reader's rules; empty and null count as readable."""
    present = value.isNotNull() & (value != "")
    if dtype == "int":
        ok = value.rlike(_INT_TEXT) & value.try_cast("int").isNotNull()
    elif dtype == "double":
        ok = value.try_cast("double").isNotNull()
    elif dtype == "timestamp_ntz":
        ok = value.rlike(_TIME_TEXT) & value.try_cast("timestamp_ntz").isNotNull()
    else:
        ok = F.lit(True)
    return ~present | F.coalesce(ok, F.lit(False))
