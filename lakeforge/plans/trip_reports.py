"""Reports read from the trip fact.

Every money total is an exact decimal sum (``lakeforge.functions.money``). Reports that
join the zone lookup aggregate the fact first, down to one row per location or
location pair, and join the lookup afterwards: the join then touches thousands of rows
instead of billions, and the lookup, checked to be small, is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.money import exact_sum, money_value, not_money
from lakeforge.operators.relational import prefixed, top_k
from lakeforge.plans.trip_fact import TRIP_FACT_SQL, read_trip_fact
from lakeforge.sources.tables import read_table

DATE_KEYS = ["TripYear", "TripMonth", "TripDay"]

# Default view name and question for the SQL lookup over the fact.
FACT_VIEW = "clean_trips"
LOCATION_QUESTION = ("SELECT PassengerCount, PickupTime FROM IDENTIFIER(:view) "
                     "WHERE PickupLocationID = :location")


def daily_revenue_report(fact: DataFrame) -> DataFrame:
    """Revenue per day of month, latest day first.

    Groups by day of month only, as the source report does: the same day number in
    different months shares a row. ``daily_revenue_by_date`` keeps months apart.
    """
    return (fact.groupBy("TripDay").agg(exact_sum("TotalAmount").alias("total"))
            .orderBy(F.col("TripDay").desc()))


def daily_revenue_by_date(fact: DataFrame) -> DataFrame:
    """Trips and revenue per calendar date of pickup."""
    return fact.groupBy(*DATE_KEYS).agg(F.count(F.lit(1)).alias("trips"),
                                        exact_sum("TotalAmount").alias("total"))


def revenue_by_payment_type(fact: DataFrame, payment_codes: DataFrame) -> DataFrame:
    """Trips and revenue per payment type, named from the payment-code lookup."""
    per_type = fact.groupBy("PaymentType").agg(F.count(F.lit(1)).alias("trips"),
                                               exact_sum("TotalAmount").alias("total"))
    codes = payment_codes.select(F.col("payment_type").alias("_code"), "payment_type_desc")
    return (per_type.join(codes, per_type["PaymentType"] == codes["_code"], "left")
            .select("PaymentType", "payment_type_desc", "trips", "total"))


def trip_type_summary(fact: DataFrame) -> DataFrame:
    """Shared versus solo trips: count, mean minutes, mean distance and revenue."""
    return fact.groupBy("TripType").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("TripTimeInMinutes").alias("avg_minutes"),
        F.avg("TripDistance").alias("avg_distance"),
        exact_sum("TotalAmount").alias("total"))


def vendor_daily_trips(fact: DataFrame) -> DataFrame:
    """Trips and passengers per vendor and pickup date; a null vendor is its own group."""
    return fact.groupBy("VendorID", *DATE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("PassengerCount").cast("bigint").alias("passengers"))


def zone_daily_revenue(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup location and pickup date."""
    return fact.groupBy("PickupLocationId", *DATE_KEYS).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("TotalAmount").alias("total"))


def top_pickup_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup locations with the highest revenue, ties by location id."""
    per_location = (fact.where(F.col("PickupLocationId").isNotNull())
                    .groupBy("PickupLocationId")
                    .agg(F.count(F.lit(1)).alias("trips"),
                         exact_sum("TotalAmount").alias("total")))
    ranked = top_k(per_location, k, [F.col("total").desc_nulls_last(),
                                     F.col("PickupLocationId").asc()])
    return ranked.select("rank", "PickupLocationId", "trips", "total")


def zone_hourly_pickups(fact: DataFrame) -> DataFrame:
    """Pickups per pickup location and hour of day."""
    return (fact.groupBy("PickupLocationId", F.hour("PickupTime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def negative_duration_trips(fact: DataFrame) -> DataFrame:
    """Fact rows whose drop-off lies before their pickup."""
    return fact.where(F.col("DropTime") < F.col("PickupTime"))


def trip_pickup_zone_join(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows with the attributes of their pickup zone (inner join, both keys kept).

    Spark broadcasts a small lookup by its file size and splits a busy location otherwise.
    """
    dim = zones.select("LocationID", "Borough", "Zone", "service_zone")
    return fact.join(dim, fact["PickupLocationId"] == dim["LocationID"], "inner")


def _location_pairs(fact: DataFrame) -> DataFrame:
    """The fact reduced to one row per (pickup, drop-off) location pair."""
    return (fact.where(F.col("PickupLocationId").isNotNull()
                       & F.col("DropLocationId").isNotNull())
            .groupBy("PickupLocationId", "DropLocationId")
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.count("TotalAmount").alias("_amounts"),
                 F.sum(money_value("TotalAmount")).alias("_sum"),
                 F.sum("TotalAmount").alias("_plain_sum"),
                 F.max(not_money("TotalAmount").cast("int")).alias("_broken")))


def _pairs_total() -> Column:
    """The exact total of joined location pairs, or the plain one where no exact one exists."""
    return F.when(F.max("_broken") > 0, F.sum("_plain_sum")).otherwise(F.sum("_sum").cast("double"))


def _pairs_with_zones(fact: DataFrame, zones: DataFrame, attribute: str) -> DataFrame:
    """Location pairs joined to the zone lookup once per role, keeping ``attribute``.

    Inner joins: a pair lacking either zone drops out, and a location listed twice in
    the lookup multiplies the pair, exactly as joining every fact row would.
    """
    dim = zones.select("LocationID", attribute)
    pick, drop = prefixed(dim, "p_"), prefixed(dim, "d_")
    pairs = _location_pairs(fact)
    return (pairs.join(pick, pairs["PickupLocationId"] == pick["p_LocationID"])
            .join(drop, pairs["DropLocationId"] == drop["d_LocationID"]))


def zone_pair_average_total(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean total amount and trips per pickup zone and drop-off zone."""
    joined = _pairs_with_zones(fact, zones, "Zone")
    return (joined.groupBy(F.col("p_Zone").alias("PickupZone"), F.col("d_Zone").alias("DropZone"))
            .agg(F.try_divide(_pairs_total(), F.sum("_amounts")).alias("avg_total"),
                 F.sum("_rows").alias("trips")))


def borough_pair_average_total(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean total amount and trips per pickup borough and drop-off borough.

    The mean is over trips, not over the averages of the boroughs' zones.
    """
    joined = _pairs_with_zones(fact, zones, "Borough")
    return (joined.groupBy(F.col("p_Borough").alias("PickupBorough"),
                           F.col("d_Borough").alias("DropBorough"))
            .agg(F.try_divide(_pairs_total(), F.sum("_amounts")).alias("avg_total"),
                 F.sum("_rows").alias("trips")))


def borough_flow_counts(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough and drop-off borough."""
    joined = _pairs_with_zones(fact, zones, "Borough")
    return (joined.groupBy(F.col("p_Borough").alias("PickupBorough"),
                           F.col("d_Borough").alias("DropBorough"))
            .agg(F.sum("_rows").alias("trips"),
                 _pairs_total().alias("total")))


def unzoned_trip_locations(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids used by the fact that the zone lookup lacks, with trips per role."""
    roles = (fact.select(F.col("PickupLocationId").alias("location_id"),
                         F.lit(1).alias("p"), F.lit(0).alias("d"))
             .unionByName(fact.select(F.col("DropLocationId").alias("location_id"),
                                      F.lit(0).alias("p"), F.lit(1).alias("d"))))
    used = (roles.where(F.col("location_id").isNotNull()).groupBy("location_id")
            .agg(F.sum("p").cast("bigint").alias("pickup_trips"),
                 F.sum("d").cast("bigint").alias("dropoff_trips")))
    known = zones.select(F.col("LocationID").alias("location_id"))
    return used.join(known, "location_id", "left_anti")


def approx_trip_distance_quantiles(fact: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of TripDistance over non-null, non-NaN values.

    Uses Spark's mergeable quantile summary (Greenwald-Khanna): each task summarizes
    its rows and only the summaries meet, so memory is bounded by ``accuracy`` and not
    by the data. Rank error is at most ``n / accuracy``.
    """
    probs = list(probabilities)
    values = fact.where(F.col("TripDistance").isNotNull() & ~F.isnan("TripDistance"))
    summary = values.agg(F.percentile_approx("TripDistance", probs, accuracy).alias("q"))
    zipped = summary.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
        F.col("q").alias("TripDistance"))).alias("z"))
    return (zipped.select(F.col("z.p").alias("p"), F.col("z.TripDistance").alias("TripDistance"))
            .where(F.col("TripDistance").isNotNull()))


def approx_daily_distinct_zones(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct pickup locations per pickup date (HyperLogLog++ sketches)."""
    return fact.groupBy(*DATE_KEYS).agg(
        F.approx_count_distinct("PickupLocationId", rsd).alias("zones"))


def location_trip_lookup(fact: DataFrame, location_id: int = 1, view: str = FACT_VIEW,
                         question: str = LOCATION_QUESTION) -> DataFrame:
    """Register the fact as a session view and answer a SQL question over it.

    Registering the view again replaces the earlier definition. Column names resolve
    regardless of case, so the question may spell ``PickupLocationID``.
    """
    fact.createOrReplaceTempView(view)
    return fact.sparkSession.sql(question, args={"view": view, "location": location_id})


def weekday_hourly_revenue(fact: DataFrame) -> DataFrame:
    """Trips and revenue per ISO day of week (1 Monday .. 7 Sunday) and hour of pickup.

    A demand grid of at most 7 x 24 rows, whatever the size of the fact: the partial
    aggregation leaves each task with at most 168 rows to shuffle.
    """
    return (fact.where(F.col("PickupTime").isNotNull())
            .groupBy((F.weekday("PickupTime") + 1).alias("pickup_weekday"),
                     F.hour("PickupTime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("TotalAmount").alias("total")))


# Jobs over the landed tables of ``tables_dir``.

def daily_revenue_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_report(read_trip_fact(spark, tables_dir))


def daily_revenue_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue_by_date(read_trip_fact(spark, tables_dir))


def revenue_by_payment_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_by_payment_type(read_trip_fact(spark, tables_dir),
                                   read_table(spark, tables_dir, "payment_codes"))


def trip_type_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_type_summary(read_trip_fact(spark, tables_dir))


def vendor_daily_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_daily_trips(read_trip_fact(spark, tables_dir))


def zone_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_daily_revenue(read_trip_fact(spark, tables_dir))


def top_pickup_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_pickup_zones(read_trip_fact(spark, tables_dir))


def zone_hourly_pickups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_hourly_pickups(read_trip_fact(spark, tables_dir))


def negative_duration_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_duration_trips(read_trip_fact(spark, tables_dir))


def trip_pickup_zone_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_pickup_zone_join(read_trip_fact(spark, tables_dir),
                                 read_table(spark, tables_dir, "taxi_zones"))


def zone_pair_average_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_pair_average_total(read_trip_fact(spark, tables_dir),
                                   read_table(spark, tables_dir, "taxi_zones"))


def borough_pair_average_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_pair_average_total(read_trip_fact(spark, tables_dir),
                                      read_table(spark, tables_dir, "taxi_zones"))


def borough_flow_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_flow_counts(read_trip_fact(spark, tables_dir),
                               read_table(spark, tables_dir, "taxi_zones"))


def unzoned_trip_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unzoned_trip_locations(read_trip_fact(spark, tables_dir),
                                  read_table(spark, tables_dir, "taxi_zones"))


def approx_trip_distance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_trip_distance_quantiles(read_trip_fact(spark, tables_dir))


def approx_daily_distinct_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_distinct_zones(read_trip_fact(spark, tables_dir))


def weekday_hourly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_hourly_revenue(read_trip_fact(spark, tables_dir))


def location_trip_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_trip_lookup(read_trip_fact(spark, tables_dir))


# Reference SQL (DuckDB dialect, landed tables as views); tests compare the plans above
# with these.
_WITH_FACT = f"WITH fact AS ({TRIP_FACT_SQL})"
_EXACT_TOTAL = "CAST(sum(CAST(TotalAmount AS DECIMAL(18, 2))) AS DOUBLE)"

DAILY_REVENUE_REPORT_SQL = f"""{_WITH_FACT}
SELECT TripDay, {_EXACT_TOTAL} AS total FROM fact GROUP BY TripDay ORDER BY TripDay DESC"""

DAILY_REVENUE_BY_DATE_SQL = f"""{_WITH_FACT}
SELECT TripYear, TripMonth, TripDay, count(*) AS trips, {_EXACT_TOTAL} AS total
FROM fact GROUP BY TripYear, TripMonth, TripDay"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""{_WITH_FACT}
SELECT f.PaymentType, c.payment_type_desc, f.trips, f.total
FROM (SELECT PaymentType, count(*) AS trips, {_EXACT_TOTAL} AS total
      FROM fact GROUP BY PaymentType) f
LEFT JOIN payment_codes c ON c.payment_type = f.PaymentType"""

VENDOR_DAILY_TRIPS_SQL = f"""{_WITH_FACT}
SELECT VendorID, TripYear, TripMonth, TripDay, count(*) AS trips,
       CAST(sum(PassengerCount) AS BIGINT) AS passengers
FROM fact GROUP BY VendorID, TripYear, TripMonth, TripDay"""

ZONE_DAILY_REVENUE_SQL = f"""{_WITH_FACT}
SELECT PickupLocationId, TripYear, TripMonth, TripDay, count(*) AS trips, {_EXACT_TOTAL} AS total
FROM fact GROUP BY PickupLocationId, TripYear, TripMonth, TripDay"""

TOP_PICKUP_ZONES_SQL = f"""{_WITH_FACT}
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, PickupLocationId) AS INT) AS rank,
       PickupLocationId, trips, total
FROM (SELECT PickupLocationId, count(*) AS trips, {_EXACT_TOTAL} AS total
      FROM fact WHERE PickupLocationId IS NOT NULL GROUP BY PickupLocationId) t
ORDER BY rank LIMIT 10"""

ZONE_HOURLY_PICKUPS_SQL = f"""{_WITH_FACT}
SELECT PickupLocationId, CAST(hour(PickupTime) AS INT) AS pickup_hour, count(*) AS trips
FROM fact GROUP BY PickupLocationId, hour(PickupTime)"""

NEGATIVE_DURATION_TRIPS_SQL = f"""{_WITH_FACT}
SELECT * FROM fact WHERE DropTime < PickupTime"""

TRIP_PICKUP_ZONE_JOIN_SQL = f"""{_WITH_FACT}
SELECT fact.*, z.LocationID, z.Borough, z.Zone, z.service_zone
FROM fact JOIN taxi_zones z ON z.LocationID = fact.PickupLocationId"""

ZONE_PAIR_AVERAGE_TOTAL_SQL = f"""{_WITH_FACT}
SELECT p.Zone AS PickupZone, d.Zone AS DropZone,
       CAST(sum(CAST(TotalAmount AS DECIMAL(18, 2))) AS DOUBLE) / count(TotalAmount) AS avg_total,
       count(*) AS trips
FROM fact
JOIN taxi_zones p ON p.LocationID = fact.PickupLocationId
JOIN taxi_zones d ON d.LocationID = fact.DropLocationId
GROUP BY p.Zone, d.Zone"""

BOROUGH_PAIR_AVERAGE_TOTAL_SQL = f"""{_WITH_FACT}
SELECT p.Borough AS PickupBorough, d.Borough AS DropBorough,
       CAST(sum(CAST(TotalAmount AS DECIMAL(18, 2))) AS DOUBLE) / count(TotalAmount) AS avg_total,
       count(*) AS trips
FROM fact
JOIN taxi_zones p ON p.LocationID = fact.PickupLocationId
JOIN taxi_zones d ON d.LocationID = fact.DropLocationId
GROUP BY p.Borough, d.Borough"""

BOROUGH_FLOW_COUNTS_SQL = f"""{_WITH_FACT}
SELECT p.Borough AS PickupBorough, d.Borough AS DropBorough, count(*) AS trips,
       {_EXACT_TOTAL} AS total
FROM fact
JOIN taxi_zones p ON p.LocationID = fact.PickupLocationId
JOIN taxi_zones d ON d.LocationID = fact.DropLocationId
GROUP BY p.Borough, d.Borough"""

UNZONED_TRIP_LOCATIONS_SQL = f"""{_WITH_FACT}
SELECT location_id, CAST(sum(p) AS BIGINT) AS pickup_trips, CAST(sum(d) AS BIGINT) AS dropoff_trips
FROM (SELECT PickupLocationId AS location_id, 1 AS p, 0 AS d FROM fact
      UNION ALL SELECT DropLocationId, 0, 1 FROM fact) u
WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY location_id"""

LOCATION_TRIP_LOOKUP_SQL = f"""{_WITH_FACT}
SELECT PassengerCount, PickupTime FROM fact WHERE PickupLocationId = 1"""


def duplicate_zone_keys(zones: DataFrame) -> DataFrame:
    """Location ids listed on more than one zone row, with their distinct zone names."""
    return (zones.groupBy("LocationID")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.array_sort(F.collect_set("Zone")).alias("zones"))
            .where(F.col("copies") > 1))


def duplicate_zone_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_zone_keys(read_table(spark, tables_dir, "taxi_zones"))


DUPLICATE_ZONE_KEYS_SQL = """
SELECT LocationID, count(*) AS copies,
       list_sort(list(DISTINCT Zone) FILTER (WHERE Zone IS NOT NULL)) AS zones
FROM taxi_zones GROUP BY LocationID HAVING count(*) > 1
"""

WEEKDAY_HOURLY_REVENUE_SQL = f"""{_WITH_FACT}
SELECT CAST(isodow(PickupTime) AS INT) AS pickup_weekday, CAST(hour(PickupTime) AS INT) AS pickup_hour,
       count(*) AS trips, {_EXACT_TOTAL} AS total
FROM fact WHERE PickupTime IS NOT NULL GROUP BY 1, 2"""
