"""Data-quality rules as composable DataFrame operators.

Each rule is a function ``DataFrame -> DataFrame`` (so rules chain with
``DataFrame.transform``) plus, for the row-removing ones, a row predicate that says
whether a row passes. The predicates let audits and quarantines evaluate every rule in
one pass instead of counting the data once per rule.

Null handling follows SQL: a comparison with null is not true, so the row fails.
Spark orders NaN above every number, so ``NaN > 0`` holds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _and(preds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def passes(predicate: Column) -> Column:
    """A predicate as a never-null flag: null (unknown) counts as failing."""
    return F.coalesce(predicate, F.lit(False))


def positive_predicate(columns: Sequence[str]) -> Column:
    """Every column above zero; null is not true, NaN passes.

    Kept as plain comparisons so a ``where`` on it reaches the Parquet scan; wrap it in
    ``passes`` to use it as a flag.
    """
    return _and([F.col(c) > 0 for c in columns])


def keep_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Accuracy rule: keep rows whose ``columns`` are all above zero."""
    return df.where(positive_predicate(columns))


def missing_predicate(df: DataFrame, column: str) -> Column:
    """A field is missing when null, or NaN in a floating-point column."""
    col = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def all_missing_predicate(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when every one of ``columns`` (default: all) is missing."""
    cols = list(columns) if columns is not None else df.columns
    return _and([missing_predicate(df, c) for c in cols])


def drop_all_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Completeness rule: drop a row only when every field is missing (null or NaN).

    Rows with some fields present stay, however many are missing.
    """
    return df.dropna(how="all", subset=list(columns) if columns is not None else None)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Completeness rule: replace nulls per column with a default; names match case-insensitively."""
    return df.fillna(dict(defaults))


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Uniqueness rule: one copy per set of rows equal in ``columns`` (default: all).

    Nulls equal nulls and NaN equals NaN. Planned as a partial (map-side) distinct
    aggregate, a hash shuffle on the row, and a final distinct, so a key shared by
    many equal rows collapses before the shuffle.
    """
    return df.dropDuplicates(list(columns)) if columns is not None else df.dropDuplicates()


def window_predicate(start_col: str, end_col: str, start: Column, end: Column) -> Column:
    """``start_col >= start`` and ``end_col < end``; null is not true."""
    return (F.col(start_col) >= start) & (F.col(end_col) < end)


def keep_time_window(df: DataFrame, start_col: str, end_col: str,
                     start: Column, end: Column) -> DataFrame:
    """Timeliness rule: keep rows that start on/after ``start`` and end before ``end``.

    A row crossing the end bound belongs to neither period; an end before the start
    is allowed. Literal bounds reach the Parquet scan as pushed filters.
    """
    return df.where(window_predicate(start_col, end_col, start, end))


@dataclass(frozen=True)
class Rule:
    """A named cleaning step.

    ``kind`` is ``filter`` (row-wise predicate), ``fill`` (rewrites values) or
    ``dedup`` (removes later copies of equal rows).
    """

    name: str
    kind: str
    apply: Callable[[DataFrame], DataFrame]
    predicate: Callable[[DataFrame], Column] | None = None
    defaults: Mapping[str, object] | None = None


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``rules`` in order as one lazy plan."""
    return reduce(lambda acc, rule: acc.transform(rule.apply), rules, df)
