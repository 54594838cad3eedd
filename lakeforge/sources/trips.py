"""Raw street-hail trip records and their declared 19-field schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampNTZType)

# The declared trip record: field names and types in file order.
TRIP_FIELDS: list[tuple[str, str]] = [
    ("VendorId", "int"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "int"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA_DDL: str = ", ".join(f"{name} {dtype}" for name, dtype in TRIP_FIELDS)
_TYPES = {"int": IntegerType(), "double": DoubleType(), "string": StringType(),
          "timestamp_ntz": TimestampNTZType()}
TRIP_SCHEMA: StructType = StructType([StructField(name, _TYPES[dtype]) for name, dtype in TRIP_FIELDS])

# Reader options of the raw trip CSV files: a time reads only as
# ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to nine digits. Spark's
# default would also take a bare date, a ``T`` separator or missing seconds.
TRIP_CSV_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"}


def _bound_columns(df: DataFrame) -> list[Column]:
    if len(df.columns) < len(TRIP_FIELDS):
        raise ValueError(f"expected at least {len(TRIP_FIELDS)} columns, got {len(df.columns)}")
    exprs: list[Column] = []
    for source, (name, dtype) in zip(df.columns, TRIP_FIELDS):
        col = F.col(f"`{source}`")
        if df.schema[source].dataType.simpleString() != dtype:
            exprs.append(col.try_cast(dtype).alias(name))
        elif source != name:
            exprs.append(col.alias(name))
        else:
            # No alias when nothing changes: the optimizer copies constraints once per
            # alias, and constraints naming all 19 fields would multiply.
            exprs.append(col)
    return exprs


def bind_trip_fields(df: DataFrame) -> DataFrame:
    """Bind the first 19 columns of ``df`` to the declared names and types, by position.

    A value that does not convert to its declared type becomes null; the row stays.
    Columns after the 19th are dropped, so a trailing ``source_file`` never reaches
    the rules.
    """
    return df.select(*_bound_columns(df))


def read_raw_trips(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Read raw trip records with the declared schema bound by position.

    ``fmt`` is ``parquet`` (landed tables) or ``csv`` (the raw files with a header
    line). ``keep`` names further source columns (such as ``source_file``) to carry
    along unchanged.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv":
        raw = (spark.read.options(**TRIP_CSV_OPTIONS)
               .csv(paths, schema=TRIP_SCHEMA, header=True, mode="PERMISSIVE"))
    else:
        raw = spark.read.format(fmt).load(paths if len(paths) > 1 else paths[0])
    return raw.select(*_bound_columns(raw), *[F.col(f"`{c}`") for c in keep])
