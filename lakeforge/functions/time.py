"""Time expressions over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: str) -> Column:
    """A zone-less timestamp literal such as ``'2019-11-01 00:00:00'``; folded at plan time."""
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp; any fraction of a second is dropped."""
    return F.unix_timestamp(F.col(ts) if isinstance(ts, str) else ts)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` over whole epoch seconds, rounded half away from
    zero; negative when ``end`` precedes ``start``. A double, like the source report."""
    return F.round((epoch_seconds(end) - epoch_seconds(start)) / 60)


def date_parts(ts: Column | str, prefix: str) -> dict[str, Column]:
    """Calendar year, month and day of month of ``ts`` as int columns."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return {f"{prefix}Year": F.year(col), f"{prefix}Month": F.month(col),
            f"{prefix}Day": F.dayofmonth(col)}
