"""A caller's own Python function as a mapping or a predicate, run on the executors.

For logic with no Column form only: the function is applied to Arrow batches of
values, which keep their exact types, and built-in expressions should be
preferred wherever they exist.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType


def python_map(fn: Callable[[object], object], return_type: DataType) -> Callable[[Column], Column]:
    """Turn ``fn`` (one value in, one value out; None stays None) into a column function."""
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()],
                        type=to_arrow_type(return_type))
    return F.arrow_udf(apply, return_type)


def python_filter(df: DataFrame, column: str, predicate: Callable[[object], bool]) -> DataFrame:
    """Keep rows where ``predicate(value)`` is true; a null value is not kept."""
    test = python_map(lambda v: bool(predicate(v)), BooleanType())
    return df.where(F.coalesce(test(F.col(column)), F.lit(False)))
