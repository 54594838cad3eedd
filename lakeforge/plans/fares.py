"""A fare card learned from past trips, and estimates of what later trips will cost.

The card gives a typical total, the median, for every quarter mile of distance. Few trips are
long, so a band without enough of them takes the median of the mile around it, then of five
miles, then of all trips. Distance is all it needs: once it is known, the zones, the hour and
the kind of trip move the total by cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.money import money_value
from lakeforge.functions.time import ntz_literal
from lakeforge.plans.trip_fact import trip_fact_build_job
from lakeforge.session import scratch_path
from lakeforge.sinks.files import write_parquet

SPLIT = "2019-11-24 00:00:00"
BANDS_PER_MILE = 4
#: Trips beyond this distance share the last band.
MAX_MILES = 100
LAST_BAND = BANDS_PER_MILE * MAX_MILES
#: Bands that are joined while one has too few trips: a quarter mile, a mile, five miles, all.
WIDTHS = (1, 4, 20, 2 * LAST_BAND)
MIN_TRIPS = 50


def distance_band(distance: Column) -> Column:
    """The card's band for a planned distance; null if there is none to go by."""
    known = (distance >= 0) & ~F.isnan(distance)
    return F.when(known, F.floor(F.least(distance, F.lit(MAX_MILES)) * BANDS_PER_MILE)).cast("int")


def learn_fares(past: DataFrame) -> DataFrame:
    """The fare card ``(band, typical_total)``, one row per band and one for unknown distances.

    Trips are counted per band and amount before medians are taken, so their number does not
    matter. Amounts that are no finite number teach nothing. Without any trip, totals are 0.
    """
    amounts = (past.select(distance_band(F.col("TripDistance")).alias("band"),
                           money_value("TotalAmount").alias("amount")).where("amount is not null")
               .groupBy("band", "amount").agg(F.count(F.lit(1)).alias("n")))
    widths = F.explode(F.array(*map(F.lit, WIDTHS)))
    # An unknown distance counts towards the median of all trips only.
    medians = (amounts.withColumn("width", widths).where(f"band is not null or width = {WIDTHS[-1]}")
               .groupBy("width", F.floor(F.coalesce("band", F.lit(0)) / F.col("width")).alias("wide_band"))
               .agg(F.sum("n").alias("trips"), F.percentile("amount", F.lit(0.5), F.col("n")).alias("median"))
               .where((F.col("trips") >= MIN_TRIPS) | (F.col("width") == WIDTHS[-1])))
    bands = past.sparkSession.range(-1, LAST_BAND + 1).select(F.col("id").cast("int").alias("of_band"))
    places = bands.withColumn("of_width", widths).where(f"of_band >= 0 or of_width = {WIDTHS[-1]}")
    # At most one median for each band of each width, so the join needs no shuffle.
    found = places.join(F.broadcast(medians), (F.col("of_width") == F.col("width")) & (
        F.floor(F.greatest("of_band", F.lit(0)) / F.col("of_width")) == F.col("wide_band")), "left")
    return found.groupBy(F.col("of_band").alias("band")).agg(
        F.coalesce(F.min_by("median", F.when(F.col("median").isNotNull(), F.col("of_width"))), F.lit(0.0))
        .alias("typical_total"))


def estimate_fares(trips: DataFrame, card: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_total``, never null: without a distance, the median of all trips.

    The card has one row per band, some hundreds, so it is broadcast.
    """
    band = F.coalesce(distance_band(F.col("TripDistance")), F.lit(-1))
    return (trips.join(F.broadcast(card), band == F.col("band"))
            .select(*trips.columns, F.col("typical_total").alias("estimated_total")))


def fare_estimates_job(spark: SparkSession, tables_dir: str, split: str = SPLIT,
                       card_path: str | None = None) -> DataFrame:
    """Learn from the trips before ``split``, save the card, and estimate the trips since."""
    fact = trip_fact_build_job(spark, tables_dir)
    path = card_path or scratch_path(spark, "models/fare_card")
    write_parquet(learn_fares(fact.where(F.col("PickupTime") < ntz_literal(split))).coalesce(1), path)
    later = fact.where(F.col("PickupTime") >= ntz_literal(split)).select(
        "PickupTime", "PickupLocationId", "DropLocationId", "TripDistance", "TotalAmount")
    return estimate_fares(later, spark.read.parquet(path))
