"""Text expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def first_char(text: Column | str) -> Column:
    """The first code point of ``text``: empty for an empty string, null for null.

    A decomposed accented letter yields its base letter and a leading blank a blank.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.substring(col, 1, 1)


def char_count(text: Column | str, char: str) -> Column:
    """How often the single character ``char`` occurs in ``text``."""
    col = F.col(text) if isinstance(text, str) else text
    return (F.length(col) - F.length(F.replace(col, F.lit(char), F.lit("")))).cast("int")


def _fold_udf():
    # Built inside a function so the UDF ships by value: executors need only the
    # standard library, not this package, to run it.
    import unicodedata

    def fold(values: pd.Series) -> pd.Series:
        def one(value):
            if value is None:
                return None
            decomposed = unicodedata.normalize("NFKD", value)
            stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return stripped.strip().lower()
        return values.map(one)

    return F.pandas_udf(fold, StringType())


_fold = _fold_udf()


def fold_text(text: Column | str) -> Column:
    """Fold text for matching: NFKD, combining marks removed, outer white space
    trimmed, lower case. Null stays null.

    Spark has no Unicode normalization expression, so this runs as an Arrow-batched
    pandas UDF; it is a per-value helper with no state.
    """
    return _fold(F.col(text) if isinstance(text, str) else text)
