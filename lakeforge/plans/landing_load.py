"""Loading landed trip files of any month into one fact, each month by its own period.

A file belongs to the month in its name. All files of a month are cleaned together, against
that month as the time window, so a late file of an earlier month can be loaded with the rest
and changes no other month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import quality as q
from lakeforge.plans.landing import quarantine_parse_failures
from lakeforge.plans.trip_fact import derive_fact, trip_rules
from lakeforge.plans.warehouse import export_partitioned
from lakeforge.sinks.files import refuse_overlap
from lakeforge.sources.lines import read_text_lines
from lakeforge.sources.trips import TRIP_COLUMNS, TRIP_CSV_OPTIONS, TRIP_SCHEMA

MONTH_IN_NAME = r".*tripdata_(\d{4}-\d{2})"


def month_of_file(path: Column) -> Column:
    """First day of the month that a trip file's name states; null if it states none."""
    month = F.regexp_extract(path, MONTH_IN_NAME, 1)
    return F.concat(month, F.lit("-01")).try_cast("date")


def build_monthly_fact(records: DataFrame, month: str = "file_month") -> DataFrame:
    """The trip fact of records of several months; ``month`` holds the first day of each's own.

    Every rule applies within a month: equal records of two months are two trips, and the
    window is the record's month. Records without a month belong to none and are left out.
    """
    start = F.col(month).cast("timestamp_ntz")
    end = F.add_months(month, 1).cast("timestamp_ntz")
    rules = [rule for rule in trip_rules() if rule.name != "timeliness"]
    clean = q.apply_rules(records.select(*TRIP_COLUMNS, month), rules)
    return derive_fact(clean.where(q.window_predicate(
        "lpep_pickup_datetime", "lpep_dropoff_datetime", start, end)))


def load_landing_months(spark: SparkSession, files: str, store: str, quarantine: str) -> DataFrame:
    """Load every trip file that ``files`` names (a folder or pattern); returns the fact.

    The fact replaces ``store``, in folders per year, month and day. Lines that cannot be read
    in full replace the table at ``quarantine``, with their reasons; their readable fields are
    still loaded. A run that stopped is repaired by running it again.
    """
    refuse_overlap(spark, [files], [store, quarantine])
    quarantine_parse_failures(read_text_lines(spark, files), quarantine)
    records = (spark.read.options(**TRIP_CSV_OPTIONS)
               .csv(files, schema=TRIP_SCHEMA, header=True, mode="PERMISSIVE")
               .select(*TRIP_COLUMNS, month_of_file(F.col("_metadata.file_path")).alias("file_month")))
    return export_partitioned(build_monthly_fact(records), store)
