"""The warehouse's star schema: one row per key in every dimension, every trip kept.

The landed lookups may list a key more than once or not at all. Joined as they are, they would
double trips or lose them. Here each key gets one row, chosen by its values and not by file
order, and keys that the lookup lacks are added or stay without a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.relational import one_row_per_key
from lakeforge.plans.trip_fact import TRIP_FACT_SQL, read_trip_fact
from lakeforge.plans.warehouse import DEFAULT_DATABASE, ensure_database
from lakeforge.sinks import catalog
from lakeforge.sources.tables import read_table

ZONE_TABLE = "zones"
REPORT_TABLE = "trip_report"
#: The lookup's own word for a location it cannot name.
UNKNOWN_BOROUGH = "Unknown"


def zone_dimension(zones: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per location id that the lookup lists or a trip uses.

    Of several rows with an id, the first by zone name is taken. Ids that only trips use get
    the borough ``Unknown``. An inner join of the fact with the result, on either location,
    keeps every trip that has one.
    """
    listed = one_row_per_key(zones, "LocationID", ["Zone", "Borough", "service_zone"])
    used = fact.select(F.explode(F.array("PickupLocationId", "DropLocationId")).alias("used")).distinct()
    both = listed.join(used, F.col("LocationID") == F.col("used"), "full")
    borough = F.when(F.col("LocationID").isNull(), UNKNOWN_BOROUGH).otherwise(F.col("Borough"))
    return both.select(F.coalesce("LocationID", "used").alias("LocationID"), borough.alias("Borough"),
                       "Zone", "service_zone").where("LocationID is not null")


def trip_report_table(fact: DataFrame, zones: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Every fact row with both zones and the payment name; null where a lookup has none."""
    zone = one_row_per_key(zones, "LocationID", ["Zone", "Borough"])
    payment = one_row_per_key(payment_codes, "payment_type", ["payment_type_desc"])
    report = fact
    for role in ("Pickup", "Drop"):
        named = zone.select(F.col("LocationID").alias(f"_{role}"), F.col("Borough").alias(f"{role}Borough"),
                            F.col("Zone").alias(f"{role}Zone"))
        report = report.join(named, F.col(f"{role}LocationId") == F.col(f"_{role}"), "left")
    report = report.join(payment, F.col("PaymentType") == F.col("payment_type"), "left")
    return report.select(*fact.columns, "PickupBorough", "PickupZone", "DropBorough", "DropZone",
                         "payment_type_desc")


# Jobs over the landed tables of ``tables_dir``; each saves its table and returns it.

def zone_dimension_job(spark: SparkSession, tables_dir: str,
                       database: str = DEFAULT_DATABASE) -> DataFrame:
    ensure_database(spark, database)
    dimension = zone_dimension(read_table(spark, tables_dir, "taxi_zones"),
                               read_trip_fact(spark, tables_dir))
    return catalog.save_managed_table(dimension, f"{database}.{ZONE_TABLE}")


def trip_report_table_job(spark: SparkSession, tables_dir: str,
                          database: str = DEFAULT_DATABASE) -> DataFrame:
    ensure_database(spark, database)
    report = trip_report_table(read_trip_fact(spark, tables_dir),
                               *(read_table(spark, tables_dir, t) for t in ("taxi_zones", "payment_codes")))
    return catalog.save_managed_table(report, f"{database}.{REPORT_TABLE}")


# Reference SQL (DuckDB dialect, landed tables as views); tests compare the plans above
# with these.
_FIRST_ZONE = """SELECT * FROM taxi_zones WHERE LocationID IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY LocationID ORDER BY Zone NULLS LAST, Borough NULLS LAST, service_zone NULLS LAST) = 1"""

ZONE_DIMENSION_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL}), zones AS ({_FIRST_ZONE}),
used AS (SELECT PickupLocationId AS id FROM fact UNION SELECT DropLocationId FROM fact)
SELECT LocationID, Borough, Zone, service_zone FROM zones
UNION ALL SELECT id, '{UNKNOWN_BOROUGH}', NULL, NULL FROM used
WHERE id IS NOT NULL AND id NOT IN (SELECT LocationID FROM zones)"""

TRIP_REPORT_TABLE_SQL = f"""
WITH fact AS ({TRIP_FACT_SQL}), zones AS ({_FIRST_ZONE})
SELECT fact.*, p.Borough AS PickupBorough, p.Zone AS PickupZone, d.Borough AS DropBorough,
       d.Zone AS DropZone, c.payment_type_desc
FROM fact LEFT JOIN zones p ON p.LocationID = PickupLocationId
LEFT JOIN zones d ON d.LocationID = DropLocationId
LEFT JOIN payment_codes c ON c.payment_type = PaymentType"""
