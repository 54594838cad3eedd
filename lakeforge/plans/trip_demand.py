"""What the trip fact says about routes and demand: travel times, fleet size, fares, sharing.

A route is a pickup and a drop-off location; its two directions are separate. One route may
hold a large part of all trips, so rows are first counted per route and value: a route then
counts no more rows than it has different minutes, cents or moments, however many trips.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.money import money_value
from lakeforge.operators.relational import with_earlier
from lakeforge.plans.trip_fact import TRIP_FACT_SQL, read_trip_fact, trip_fact_build_job
from lakeforge.sinks.files import write_once

ROUTE = ["PickupLocationId", "DropLocationId"]
SHARE_WAIT_MINUTES = 5
OUTLIER_FACTOR = 3


def _routed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col(ROUTE[0]).isNotNull() & F.col(ROUTE[1]).isNotNull())


def _moving(fact: DataFrame) -> DataFrame:
    """Trips that end after they start; a meter clock set back gives others."""
    return fact.where(F.col("DropTime") > F.col("PickupTime"))


def route_travel_times(fact: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per route, interpolated."""
    times = (_routed(_moving(fact)).groupBy(*ROUTE, "TripTimeInMinutes")
             .agg(F.count(F.lit(1)).alias("n")))
    exact = F.percentile("TripTimeInMinutes", [0.5, 0.9], F.col("n"))
    return (times.groupBy(*ROUTE).agg(F.sum("n").alias("trips"), exact.alias("at"))
            .select(*ROUTE, "trips", F.get("at", F.lit(0)).alias("median_minutes"),
                    F.get("at", F.lit(1)).alias("p90_minutes")))


def trips_under_way_peak(fact: DataFrame) -> DataFrame:
    """Per date, the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup until just before its drop-off, over midnight too.
    Every trip adds one at its pickup and takes one away at its drop-off; the running total of
    these changes is what is under way. Each date of the range starts with a change of zero, so
    trips carried over midnight count from 00:00:00 on.
    """
    trips = _moving(fact)
    ends = trips.select(F.explode(F.array(
        F.struct(F.col("PickupTime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("DropTime").alias("at"), F.lit(-1).alias("change")))).alias("end"))
    changes = write_once(ends.groupBy("end.at").agg(F.sum("end.change").alias("change")),
                         "trip-changes")
    day = F.to_date("at")
    midnights = changes.agg(F.min(day).alias("first"), F.max(day).alias("last")).where(
        "first is not null").select(
        F.explode(F.sequence("first", "last")).alias("date")).select(
        F.col("date").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change"))
    changes = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    under_way = with_earlier(changes, "change", "sum", order="at", block=day).select(
        day.alias("trip_date"), "at", (F.coalesce("earlier", F.lit(0)) + F.col("change")).alias("trips"))
    return (under_way.groupBy("trip_date").agg(
        F.max("trips").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("trips"), F.col("at"))).alias("peak_time"))
        .where("peak_trips > 0"))


def route_fare_outliers(fact: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Trips that cost more than ``factor`` quartile ranges above their route's upper quartile.

    A quartile is the smallest amount that at least that share of the route's trips don't
    exceed. Amounts compare as exact decimals; one that is no finite number counts as missing.
    """
    priced = _routed(fact).withColumn("amount", money_value("TotalAmount")).where("amount is not null")
    amounts = priced.groupBy(*ROUTE, "amount").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    ranked = amounts.select(
        *ROUTE, "amount", F.sum("n").over(route.orderBy("amount")).alias("up_to"),
        F.sum("n").over(route).alias("route_trips"))
    quartile = {q: F.min(F.when(F.col("up_to") * 4 >= F.col("route_trips") * q, F.col("amount")))
                for q in (1, 3)}
    limits = (ranked.groupBy(*ROUTE, "route_trips").agg(quartile[1].alias("q1"), quartile[3].alias("q3"))
              .select(*ROUTE, "route_trips", (F.col("q3") + F.lit(Decimal(str(factor)))
                                              * (F.col("q3") - F.col("q1"))).alias("limit")))
    return (priced.join(limits, ROUTE).where("amount > limit")
            .select("VendorID", "PickupTime", "DropTime", *ROUTE, "TripDistance", "TotalAmount",
                    F.col("limit").cast("double").alias("usual_limit"), "route_trips"))


def shared_ride_potential(fact: DataFrame, wait_minutes: float = SHARE_WAIT_MINUTES) -> DataFrame:
    """Per route, how many solo trips began within ``wait_minutes`` of another one.

    Trips in order of pickup fall into runs in which each follows the one before in time. All
    trips of a run of two or more are shareable, and pairing neighbours saves as many rides as
    can be saved: half the run's trips, rounded down.
    """
    solo = _routed(fact).where((F.col("TripType") == "SoloTrip") & F.col("PickupTime").isNotNull())
    moments = solo.groupBy(*ROUTE, "PickupTime").agg(F.count(F.lit(1)).alias("n"))
    day = F.to_date("PickupTime")
    follows = with_earlier(moments, "PickupTime", "max", order="PickupTime", block=day, keys=ROUTE)
    wait = F.make_dt_interval(secs=F.lit(wait_minutes * 60))
    starts = follows.select(*ROUTE, "PickupTime", "n", F.when(
        F.col("PickupTime") <= F.col("earlier") + wait, 0).otherwise(1).alias("starts"))
    runs = (with_earlier(starts, "starts", "sum", order="PickupTime", block=day, keys=ROUTE)
            .groupBy(*ROUTE, (F.coalesce("earlier", F.lit(0)) + F.col("starts")).alias("run"))
            .agg(F.sum("n").alias("n")))
    return runs.groupBy(*ROUTE).agg(
        F.sum("n").alias("solo_trips"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shareable_trips"),
        F.sum(F.floor(F.col("n") / 2)).alias("pairs"))


# Jobs over the landed tables of ``tables_dir``.

def route_travel_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_travel_times(read_trip_fact(spark, tables_dir))


def trips_under_way_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips_under_way_peak(read_trip_fact(spark, tables_dir))


def route_fare_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The report reads the fact twice, so the fact is written first.
    return route_fare_outliers(trip_fact_build_job(spark, tables_dir))


def shared_ride_potential_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_ride_potential(read_trip_fact(spark, tables_dir))


# Reference SQL (DuckDB dialect, landed tables as views); tests compare the plans above
# with these.
_WITH_FACT = f"WITH fact AS ({TRIP_FACT_SQL})"

ROUTE_TRAVEL_TIMES_SQL = f"""{_WITH_FACT}
SELECT PickupLocationId, DropLocationId, count(*) AS trips,
       quantile_cont(TripTimeInMinutes, 0.5) AS median_minutes,
       quantile_cont(TripTimeInMinutes, 0.9) AS p90_minutes
FROM fact
WHERE DropTime > PickupTime AND PickupLocationId IS NOT NULL AND DropLocationId IS NOT NULL
GROUP BY PickupLocationId, DropLocationId"""

TRIPS_UNDER_WAY_PEAK_SQL = f"""{_WITH_FACT},
trips AS (SELECT PickupTime, DropTime FROM fact WHERE DropTime > PickupTime),
days AS (SELECT unnest(generate_series(min(CAST(PickupTime AS DATE)), max(CAST(DropTime AS DATE)),
                                       INTERVAL 1 DAY)) AS midnight FROM trips),
changes AS (SELECT moment, sum(change) AS change FROM (
    SELECT PickupTime AS moment, 1 AS change FROM trips UNION ALL SELECT DropTime, -1 FROM trips
    UNION ALL SELECT CAST(midnight AS TIMESTAMP), 0 FROM days) GROUP BY moment),
levels AS (SELECT moment, sum(change) OVER (ORDER BY moment) AS trips FROM changes)
SELECT CAST(moment AS DATE) AS trip_date, CAST(max(trips) AS BIGINT) AS peak_trips,
       arg_max(moment, (trips, -epoch_us(moment))) AS peak_time
FROM levels GROUP BY 1 HAVING max(trips) > 0"""

ROUTE_FARE_OUTLIERS_SQL = f"""{_WITH_FACT},
priced AS (SELECT *, CAST(TotalAmount AS DECIMAL(18, 2)) AS amount FROM fact
           WHERE PickupLocationId IS NOT NULL AND DropLocationId IS NOT NULL AND TotalAmount IS NOT NULL),
limits AS (SELECT PickupLocationId, DropLocationId, count(*) AS route_trips,
                  quantile_disc(amount, 0.25) AS q1, quantile_disc(amount, 0.75) AS q3
           FROM priced GROUP BY PickupLocationId, DropLocationId)
SELECT VendorID, PickupTime, DropTime, p.PickupLocationId, p.DropLocationId, TripDistance, TotalAmount,
       CAST(q3 + {OUTLIER_FACTOR} * (q3 - q1) AS DOUBLE) AS usual_limit, route_trips
FROM priced p JOIN limits l USING (PickupLocationId, DropLocationId)
WHERE amount > q3 + {OUTLIER_FACTOR} * (q3 - q1)"""

SHARED_RIDE_POTENTIAL_SQL = f"""{_WITH_FACT},
solo AS (SELECT PickupLocationId AS p, DropLocationId AS d, PickupTime AS t FROM fact
         WHERE TripType = 'SoloTrip' AND PickupLocationId IS NOT NULL AND DropLocationId IS NOT NULL),
marked AS (SELECT p, d, t, CASE WHEN t - lag(t) OVER w <= INTERVAL {SHARE_WAIT_MINUTES} MINUTE
                           THEN 0 ELSE 1 END AS starts FROM solo WINDOW w AS (PARTITION BY p, d ORDER BY t)),
runs AS (SELECT p, d, run, count(*) AS n FROM (
    SELECT p, d, sum(starts) OVER (PARTITION BY p, d ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
    FROM marked) GROUP BY p, d, run)
SELECT p AS PickupLocationId, d AS DropLocationId, CAST(sum(n) AS BIGINT) AS solo_trips,
       CAST(coalesce(sum(n) FILTER (n > 1), 0) AS BIGINT) AS shareable_trips,
       CAST(sum(n // 2) AS BIGINT) AS pairs
FROM runs GROUP BY p, d"""
