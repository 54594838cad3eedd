"""The trip fact: raw records cleaned in a fixed rule order, projected and derived.

Rule order matters and is kept: accuracy, all-missing drop, default fill,
deduplication, time window. The all-missing drop removes nothing after the accuracy
rule (an all-null row already fails it) but stays for inputs that skip that rule.
Filling comes before deduplication, so rows that differ only by a null versus its
default become one. Deduplication comes before the projection, so the fact may hold
equal rows (for example two trips differing only in ``trip_type``).

Plan shape: Parquet scan with the positivity and time bounds pushed into it, a
partial distinct aggregate, one hash shuffle on the whole row, the final distinct,
then projections fused into the same code-generated stage as the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.time import date_parts, duration_minutes, ntz_literal
from lakeforge.operators import quality as q
from lakeforge.session import scratch_path
from lakeforge.sinks.files import refuse_overlap, write_parquet
from lakeforge.sources.tables import table_path
from lakeforge.sources.trips import TRIP_COLUMNS, TRIP_FIELDS, read_raw_trips

# Reporting period of the landed month; pickup on/after the start, drop-off before the end.
PERIOD_START = "2019-11-01 00:00:00"
PERIOD_END = "2019-12-01 00:00:00"

# Defaults for missing codes: payment type 5 means unknown, rate code 1 is standard.
FILL_DEFAULTS = {"payment_type": 5, "RatecodeID": 1}

# Rate code of a shared ride.
SHARED_RATE_CODE = 6

FACT_COLUMNS = [
    "VendorID", "PassengerCount", "TripDistance", "PickupTime", "DropTime",
    "PickupLocationId", "DropLocationId", "TotalAmount", "PaymentType",
    "TripTimeInMinutes", "TripType", "TripYear", "TripMonth", "TripDay",
]


def accuracy_predicate():
    return q.positive_predicate(["passenger_count", "trip_distance"])


def window_predicate(start: str = PERIOD_START, end: str = PERIOD_END):
    return q.window_predicate("lpep_pickup_datetime", "lpep_dropoff_datetime",
                              ntz_literal(start), ntz_literal(end))


def trip_rules(start: str = PERIOD_START, end: str = PERIOD_END) -> list[q.Rule]:
    """The five cleaning rules in the order they apply."""
    return [
        q.Rule("accuracy", "filter", lambda df: df.where(accuracy_predicate()),
               predicate=lambda df: accuracy_predicate()),
        q.Rule("completeness_drop", "filter",
               lambda df: q.drop_all_missing(df, TRIP_COLUMNS),
               predicate=lambda df: ~q.all_missing_predicate(df, TRIP_COLUMNS)),
        q.Rule("completeness_fill", "fill", lambda df: q.fill_defaults(df, FILL_DEFAULTS),
               defaults=FILL_DEFAULTS),
        q.Rule("uniqueness", "dedup", q.dedup_rows),
        q.Rule("timeliness", "filter", lambda df: df.where(window_predicate(start, end)),
               predicate=lambda df: window_predicate(start, end)),
    ]


def clean_trips(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Apply the five rules to the 19 declared trip fields; returns the cleaned records."""
    return q.apply_rules(raw.select(*TRIP_COLUMNS), trip_rules(start, end))


def derive_fact(clean: DataFrame) -> DataFrame:
    """The fact's 14 columns from cleaned records, as one projection."""
    pickup, dropoff = "lpep_pickup_datetime", "lpep_dropoff_datetime"
    shared = F.col("RatecodeID") == SHARED_RATE_CODE
    values = {
        "VendorID": F.col("VendorId"),
        "PickupTime": F.col(pickup),
        "DropTime": F.col(dropoff),
        "TripTimeInMinutes": duration_minutes(pickup, dropoff),
        **date_parts(pickup, "Trip"),
        "PickupLocationId": F.col("PULocationID"),
        "DropLocationId": F.col("DOLocationID"),
        "PassengerCount": F.col("passenger_count"),
        "TripDistance": F.col("trip_distance"),
        "TripType": F.when(shared, "SharedTrip").otherwise("SoloTrip"),
        "PaymentType": F.col("payment_type"),
        "TotalAmount": F.col("total_amount"),
    }
    return clean.select(*[values[name].alias(name) for name in FACT_COLUMNS])


def build_trip_fact(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Raw trip records (declared schema) to the trip fact, as one lazy plan."""
    return derive_fact(clean_trips(raw, start, end))


def read_trip_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact computed from the landed ``taxi_trips`` table of ``tables_dir``."""
    return build_trip_fact(read_raw_trips(spark, table_path(tables_dir, "taxi_trips")))


def run_trip_fact_build(spark: SparkSession, input_path: str, output_path: str,
                        fmt: str = "parquet", start: str = PERIOD_START,
                        end: str = PERIOD_END) -> DataFrame:
    """Entry point: read raw trips at ``input_path``, build the fact, write it as Parquet.

    The output folder is replaced as a whole; the commit protocol publishes the files
    only when every task has finished, and a rerun after a stop rewrites the folder,
    so it never holds partial or doubled rows once a run completes. A target that the
    job reads from is refused before anything is deleted. Returns the written fact.
    """
    refuse_overlap(spark, [input_path], [output_path])
    fact = build_trip_fact(read_raw_trips(spark, input_path, fmt), start, end)
    write_parquet(fact, output_path)
    return spark.read.parquet(output_path)


def trip_fact_build_job(spark: SparkSession, tables_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Build the trip fact from ``taxi_trips`` and publish it as a Parquet folder.

    The folder is ``output_path`` or a fresh one in the shared scratch area; returns
    the published fact read back.
    """
    return run_trip_fact_build(spark, table_path(tables_dir, "taxi_trips"),
                               output_path or scratch_path(spark, "facts/trip_fact"))


def trips_clean_chain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_trips(read_raw_trips(spark, table_path(tables_dir, "taxi_trips")))


def trips_positive_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_trips(spark, table_path(tables_dir, "taxi_trips")).where(accuracy_predicate())


def trips_drop_all_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.drop_all_missing(read_raw_trips(spark, table_path(tables_dir, "taxi_trips")))


def trips_fill_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.fill_defaults(read_raw_trips(spark, table_path(tables_dir, "taxi_trips")),
                           FILL_DEFAULTS)


def trips_exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.dedup_rows(read_raw_trips(spark, table_path(tables_dir, "taxi_trips")))


def trips_time_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_trips(spark, table_path(tables_dir, "taxi_trips")).where(window_predicate())


# Reference SQL (DuckDB dialect, landed tables as views) for the cleaning rules and the
# fact; tests compare the Spark plans above with these.
_TRIP_FIELD_LIST = ", ".join(TRIP_COLUMNS)
_ALL_MISSING_SQL = " AND ".join(
    f"({c} IS NULL OR isnan({c}))" if dtype == "double" else f"{c} IS NULL"
    for c, dtype in TRIP_FIELDS)
_FILLED_FIELD_LIST = ", ".join(
    f"coalesce({c}, {FILL_DEFAULTS[c]}) AS {c}" if c in FILL_DEFAULTS else c for c in TRIP_COLUMNS)
_WINDOW_SQL = (f"lpep_pickup_datetime >= TIMESTAMP '{PERIOD_START}' "
               f"AND lpep_dropoff_datetime < TIMESTAMP '{PERIOD_END}'")

TRIPS_POSITIVE_FILTER_SQL = (f"SELECT {_TRIP_FIELD_LIST} FROM taxi_trips "
                             "WHERE passenger_count > 0 AND trip_distance > 0")
TRIPS_DROP_ALL_NULL_SQL = f"SELECT {_TRIP_FIELD_LIST} FROM taxi_trips WHERE NOT ({_ALL_MISSING_SQL})"
TRIPS_FILL_DEFAULTS_SQL = f"SELECT {_FILLED_FIELD_LIST} FROM taxi_trips"
TRIPS_EXACT_DEDUP_SQL = f"SELECT DISTINCT {_TRIP_FIELD_LIST} FROM taxi_trips"
TRIPS_TIME_WINDOW_SQL = f"SELECT {_TRIP_FIELD_LIST} FROM taxi_trips WHERE {_WINDOW_SQL}"
TRIPS_CLEAN_CHAIN_SQL = f"""
SELECT DISTINCT {_FILLED_FIELD_LIST}
FROM taxi_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND NOT ({_ALL_MISSING_SQL}) AND {_WINDOW_SQL}
"""
TRIP_FACT_SQL = f"""
SELECT VendorId AS VendorID, passenger_count AS PassengerCount, trip_distance AS TripDistance,
       lpep_pickup_datetime AS PickupTime, lpep_dropoff_datetime AS DropTime,
       PULocationID AS PickupLocationId, DOLocationID AS DropLocationId,
       total_amount AS TotalAmount, payment_type AS PaymentType,
       round(date_diff('second', lpep_pickup_datetime, lpep_dropoff_datetime) / 60) + 0.0
         AS TripTimeInMinutes,
       CASE WHEN RatecodeID = {SHARED_RATE_CODE} THEN 'SharedTrip' ELSE 'SoloTrip' END AS TripType,
       CAST(year(lpep_pickup_datetime) AS INT) AS TripYear,
       CAST(month(lpep_pickup_datetime) AS INT) AS TripMonth,
       CAST(day(lpep_pickup_datetime) AS INT) AS TripDay
FROM ({TRIPS_CLEAN_CHAIN_SQL}) AS clean
"""
