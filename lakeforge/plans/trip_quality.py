"""Quality views of the raw trip records: audits, quarantines, profiles.

The audit evaluates every rule as a flag in one pass over the raw records, instead of
counting the data once before and once after each rule. The quarantine scans the
records once per kind of reject (columnar reads, filters pushed into the scan) and
shuffles rows once, for deduplication; its timeliness branch filters before its
shuffle, so it moves only the rows outside the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.time import ntz_literal
from lakeforge.operators import quality as q
from lakeforge.operators.relational import repeat_rows, union_all
from lakeforge.plans.trip_fact import (_ALL_MISSING_SQL, _FILLED_FIELD_LIST, _TRIP_FIELD_LIST,
                                       _WINDOW_SQL, FILL_DEFAULTS, PERIOD_END, PERIOD_START,
                                       accuracy_predicate, derive_fact, trip_rules,
                                       window_predicate)
from lakeforge.session import scratch_path
from lakeforge.sinks.files import refuse_overlap, write_parquet
from lakeforge.sources.tables import table_path
from lakeforge.sources.trips import TRIP_COLUMNS, read_raw_trips

AUDIT_STAGES = ["raw", "accuracy", "completeness_drop", "completeness_fill",
                "uniqueness", "timeliness"]


def _filled(column: str):
    default = {k.lower(): v for k, v in FILL_DEFAULTS.items()}.get(column.lower())
    return F.coalesce(F.col(column), F.lit(default)) if default is not None else F.col(column)


def _filled_column(column: str):
    """``column`` after the default fill, for a projection.

    Only filled columns get an alias. The optimizer copies every constraint that
    mentions an aliased expression once per alias, so aliasing all 19 fields under a
    constraint that names all of them (the completeness rule) would multiply the
    constraints to about 2^19 and take longer to plan than the data takes to scan.
    """
    filled = {k.lower() for k in FILL_DEFAULTS}
    return _filled(column).alias(column) if column.lower() in filled else F.col(column)


def trip_quality_audit(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Rows before and after each cleaning rule, in rule order, from one pass.

    Each row is flagged for accuracy and completeness and reduced to its filled
    values (rows failing a flag collapse to one null key). One aggregation over the
    filled row then yields copy counts: stages before deduplication sum copies,
    stages after it count distinct rows. Partial aggregation collapses equal rows in
    each task before the shuffle, so a heavily repeated row costs nothing extra.
    """
    acc = q.passes(accuracy_predicate())
    kept = acc & ~q.all_missing_predicate(raw, TRIP_COLUMNS)
    fills = sum((F.when(kept & F.col(c).isNull(), 1).otherwise(0) for c in FILL_DEFAULTS),
                F.lit(0))
    keyed = raw.select(
        *[F.when(kept, _filled(c)).alias(c) for c in TRIP_COLUMNS],
        acc.cast("int").alias("_acc"), kept.cast("int").alias("_kept"),
        fills.alias("_fills"))
    in_window = q.passes(window_predicate(start, end)).cast("int")
    groups = (keyed.groupBy(*TRIP_COLUMNS, "_acc", "_kept")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("_fills").alias("_fills"))
              .withColumn("_win", in_window))
    totals = groups.agg(
        F.sum("_n").alias("raw"),
        F.sum(F.col("_n") * F.col("_acc")).alias("accurate"),
        F.sum(F.col("_n") * F.col("_kept")).alias("complete"),
        F.sum("_fills").alias("fills"),
        F.sum("_kept").alias("distinct_rows"),
        F.sum(F.col("_kept") * F.col("_win")).alias("timely"))
    return _audit_stages(totals)


def _audit_stages(totals: DataFrame) -> DataFrame:
    """The six audit rows from one row of totals (raw, accurate, complete, fills,
    distinct_rows, timely)."""
    stages = ", ".join(
        f"{i}, '{name}', CAST({before} AS BIGINT), CAST({after} AS BIGINT), CAST({fill} AS BIGINT)"
        for i, (name, before, after, fill) in enumerate([
            ("raw", "raw", "raw", "0"),
            ("accuracy", "raw", "accurate", "0"),
            ("completeness_drop", "accurate", "complete", "0"),
            ("completeness_fill", "complete", "complete", "fills"),
            ("uniqueness", "complete", "distinct_rows", "0"),
            ("timeliness", "distinct_rows", "timely", "0"),
        ]))
    rows = totals.na.fill(0).selectExpr(
        f"stack(6, {stages}) AS (stage_no, stage, rows_before, rows_after, filled_values)")
    return rows.select(F.col("stage_no").cast("int"), "stage",
                       F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
                       F.col("filled_values").cast("bigint"))


def _row_rejects(raw: DataFrame) -> DataFrame:
    """Rejects decided by a row alone, from one scan: accuracy, then all fields missing."""
    accurate = q.passes(accuracy_predicate())
    empty = q.all_missing_predicate(raw, TRIP_COLUMNS)
    reason = F.when(accurate, "completeness").otherwise("accuracy")
    return raw.where(~accurate | empty).select(*[_filled_column(c) for c in TRIP_COLUMNS],
                                               reason.alias("reject_reason"))


def _copy_groups(raw: DataFrame) -> DataFrame:
    """Rows passing accuracy and completeness, filled, one per set of equal rows, with
    ``_copies`` counting the set."""
    acc = q.passes(accuracy_predicate())
    passing = q.drop_all_missing(raw.where(acc), TRIP_COLUMNS).select(
        *[_filled_column(c) for c in TRIP_COLUMNS])
    return passing.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def _group_rejects(groups: DataFrame, start: str, end: str) -> DataFrame:
    """Every copy but one of each set (uniqueness), then kept copies outside the period."""
    columns = [*TRIP_COLUMNS, "reject_reason"]
    later_copies = (repeat_rows(groups, F.col("_copies") - 1)
                    .withColumn("reject_reason", F.lit("uniqueness")))
    untimely = (groups.where(~q.passes(window_predicate(start, end)))
                .withColumn("reject_reason", F.lit("timeliness")))
    return union_all(later_copies.select(*columns), untimely.select(*columns))


def trip_rejects(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Raw rows the cleaning removes, each with the first rule it fails.

    Values are shown after the default fill. Rows equal after filling are counted in
    one hash aggregation (partial in every task, so a heavily repeated row shuffles as
    one row per task); every copy but one is a ``uniqueness`` reject. Copies are equal
    in every returned field, so the rejects are emitted from the counted group itself,
    which needs no second shuffle of the rows and no way of telling copies apart; the
    expansion is spread over tasks (``repeat_rows``). The one kept copy of a group is a
    ``timeliness`` reject when it falls outside the period.
    """
    return union_all(_row_rejects(raw), _group_rejects(_copy_groups(raw), start, end))


def run_trip_cleaning(spark: SparkSession, input_path: str, fact_path: str, quarantine_path: str,
                      fmt: str = "parquet", start: str = PERIOD_START,
                      end: str = PERIOD_END) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entry point: publish the trip fact and the reject quarantine from one deduplication.

    The raw records are grouped once (filled row and its number of copies) and the
    groups written below the shared scratch area; the fact (groups inside the period),
    the surplus copies and the out-of-period groups are all read from those files, so
    the whole-row shuffle runs once for both outputs instead of once each, and later
    stages restart from the files rather than from the raw records. Both targets are
    replaced as a whole. Returns the fact and the quarantine read back, and the
    per-rule audit (as ``trip_quality_audit``) counted from the same groups.
    """
    refuse_overlap(spark, [input_path], [fact_path, quarantine_path])
    raw = read_raw_trips(spark, input_path, fmt)
    groups_path = scratch_path(spark, "cleaning/copy_groups")
    write_parquet(_copy_groups(raw), groups_path)
    groups = spark.read.parquet(groups_path)
    write_parquet(derive_fact(groups.where(window_predicate(start, end)).select(*TRIP_COLUMNS)),
                  fact_path)
    write_parquet(union_all(_row_rejects(raw), _group_rejects(groups, start, end)),
                  quarantine_path)
    return (spark.read.parquet(fact_path), spark.read.parquet(quarantine_path),
            _audit_from_groups(raw, groups, start, end))


def _audit_from_groups(raw: DataFrame, groups: DataFrame, start: str, end: str) -> DataFrame:
    """``trip_quality_audit`` from the copy groups plus one flag aggregation over the
    raw records (no shuffle of rows: both are global aggregates)."""
    acc = q.passes(accuracy_predicate())
    kept = acc & ~q.all_missing_predicate(raw, TRIP_COLUMNS)
    flags = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(acc, 1)).alias("accurate"),
        F.count(F.when(kept, 1)).alias("complete"),
        sum((F.count(F.when(kept & F.col(c).isNull(), 1)) for c in FILL_DEFAULTS), F.lit(0))
        .alias("fills"))
    counted = groups.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(q.passes(window_predicate(start, end)), 1)).alias("timely"))
    # Two one-row tables side by side: stacked, then one value per column.
    both = flags.unionByName(counted, allowMissingColumns=True)
    return _audit_stages(both.agg(*[F.max(c).alias(c) for c in [*flags.columns, *counted.columns]]))


def trip_reject_counts(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Rows the cleaning removes, per first failed rule, in rule order, from one pass.

    The counts of ``trip_rejects`` without materializing a row: rule failures are
    summed from flags and uniqueness rejects are copies minus distinct rows, both
    from the same single aggregation as the audit. Law: rejected rows plus the
    cleaned rows equal the input rows.
    """
    audit = trip_quality_audit(raw, start, end)
    reasons = {"accuracy": 1, "completeness_drop": 2, "uniqueness": 4, "timeliness": 5}
    removed = audit.where(F.col("stage").isin(list(reasons)))
    reason = (F.when(F.col("stage") == "completeness_drop", F.lit("completeness"))
              .otherwise(F.col("stage")))
    return removed.select(F.col("stage_no").alias("rule_no"), reason.alias("reject_reason"),
                          (F.col("rows_before") - F.col("rows_after")).alias("rows"))


def trip_file_rejects(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per source file: rows received, rows each cleaning rule removes, rows kept.

    ``raw`` carries the 19 trip fields and ``source_file``. Reasons follow the rule
    order as in ``trip_rejects``. Among rows equal after filling, the kept copy is
    credited to the first of their files in name order (any copy of that file); the
    other copies are uniqueness rejects of the files they came in. So, per file,
    ``raw_rows`` equals the four reject counts plus ``clean_rows``, and summed over
    files each count equals ``trip_reject_counts``.

    Two scans and no join of rows: one aggregation per file over flags, and one over
    the filled row (partial in every task) taking the first file of each set of equal
    rows, folded per file before the two per-file tables meet.
    """
    acc = q.passes(accuracy_predicate())
    empty = q.all_missing_predicate(raw, TRIP_COLUMNS)
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~acc, 1)).alias("accuracy_rejects"),
        F.count(F.when(acc & empty, 1)).alias("completeness_rejects"),
        F.count(F.when(acc & ~empty, 1)).alias("_passing"))
    passing = q.drop_all_missing(raw.where(acc), TRIP_COLUMNS)
    firsts = (passing.select(*[_filled_column(c) for c in TRIP_COLUMNS], "source_file")
              .groupBy(*TRIP_COLUMNS).agg(F.min("source_file").alias("source_file")))
    kept = firsts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count(F.when(q.passes(window_predicate(start, end)), 1)).alias("clean_rows"))
    joined = per_file.join(kept, "source_file", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "source_file", "raw_rows", "accuracy_rejects", "completeness_rejects",
        (F.coalesce("_passing", zero) - F.coalesce("_kept", zero)).alias("uniqueness_rejects"),
        (F.coalesce("_kept", zero) - F.coalesce("clean_rows", zero)).alias("timeliness_rejects"),
        F.coalesce("clean_rows", zero).alias("clean_rows"))


def out_of_window_trips_by_month(raw: DataFrame, start: str = PERIOD_START,
                                 end: str = PERIOD_END) -> DataFrame:
    """Cleaned-but-untimely trips by pickup year, month and the side of the period missed."""
    before_window = [r for r in trip_rules(start, end) if r.name != "timeliness"]
    deduped = q.apply_rules(raw.select(*TRIP_COLUMNS), before_window)
    pickup, dropoff = F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime")
    outside = deduped.where(pickup.isNotNull() & dropoff.isNotNull()
                            & ~window_predicate(start, end))
    return (outside.groupBy(F.year(pickup).alias("pickup_year"),
                            F.month(pickup).alias("pickup_month"),
                            F.when(pickup < ntz_literal(start), "before_start")
                             .otherwise("after_end").alias("side"))
            .agg(F.count(F.lit(1)).alias("trips")))


def trip_file_audit(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per source file: rows received, accuracy failures, and window failures among the
    accurate rows (no deduplication)."""
    acc = q.passes(accuracy_predicate())
    late = acc & ~q.passes(window_predicate(start, end))
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum((~acc).cast("int")).cast("bigint").alias("accuracy_failed"),
        F.sum(late.cast("int")).cast("bigint").alias("window_failed"))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max per column, as doubles, one row each.

    Like ``DataFrame.describe`` but typed: nulls are skipped, NaN is a value (it makes
    mean, stddev and max NaN), stddev is null below two values. One aggregation pass.
    """
    stats = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [fn(c).cast("double").alias(f"{name}__{i}")
            for name, fn in stats.items() for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    body = ", ".join(f"'{name}', " + ", ".join(f"`{name}__{i}`" for i in range(len(columns)))
                     for name in stats)
    alias = ", ".join(["summary", *columns])
    return one.selectExpr(f"stack({len(stats)}, {body}) AS ({alias})")


def predicted_partition_sizes(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Skew report: rows per partition if ``df`` were spread by ``key mod partitions``.

    The remainder is taken non-negative and a null key goes to partition 0. Computed by
    aggregation, so no row moves; partitions receiving nothing are absent.
    """
    pid = F.coalesce(F.pmod(F.col(key), F.lit(partitions)), F.lit(0)).cast("int")
    return df.groupBy(pid.alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


def observed_partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition of ``df`` as planned (empty partitions are absent)."""
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("rows")))


def location_visits(trips: DataFrame) -> DataFrame:
    """Pickup and drop-off locations stacked into one column with their role."""
    return union_all(
        trips.select(F.col("PULocationID").alias("location_id"), F.lit("pickup").alias("role")),
        trips.select(F.col("DOLocationID").alias("location_id"), F.lit("dropoff").alias("role")))


def trips_for_locations(trips: DataFrame, locations: Sequence[int]) -> DataFrame:
    """Raw trips per pickup location for a caller's list, one output row per element.

    The list becomes a small table (duplicates kept); the trips are filtered to the
    listed ids in the scan and counted per id before joining, so the join holds at
    most one count per distinct listed id and that side is broadcast.
    """
    spark = trips.sparkSession
    ids = spark.createDataFrame([(int(x),) for x in locations], "location_id int")
    wanted = sorted({int(x) for x in locations})
    counts = (trips.where(F.col("PULocationID").isin(wanted))
              .groupBy(F.col("PULocationID").alias("location_id"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return (ids.join(F.broadcast(counts), "location_id", "left")
            .select("location_id", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


# Jobs over the landed tables of ``tables_dir``.

def _raw(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    return read_raw_trips(spark, table_path(tables_dir, "taxi_trips"), **kwargs)


def trip_quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_quality_audit(_raw(spark, tables_dir))


def trip_rejects_quarantine_job(spark: SparkSession, tables_dir: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """Write the rejects to a Parquet quarantine folder and return it read back."""
    target = quarantine_path or scratch_path(spark, "quarantine/trip_rejects")
    write_parquet(trip_rejects(_raw(spark, tables_dir)), target)
    return spark.read.parquet(target)


def trip_reject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_reject_counts(_raw(spark, tables_dir))


def trip_file_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_file_rejects(_raw(spark, tables_dir, keep=("source_file",)))


def out_of_window_trips_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_window_trips_by_month(_raw(spark, tables_dir))


def trip_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_file_audit(_raw(spark, tables_dir, keep=("source_file",)))


def raw_trip_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(_raw(spark, tables_dir), ["passenger_count", "trip_distance"])


def trip_partition_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predicted_partition_sizes(_raw(spark, tables_dir), "PULocationID", 8)


def location_visits_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_visits(_raw(spark, tables_dir))


# Default list of pickup locations for the list lookup; 74 twice on purpose.
DEFAULT_LOCATION_LIST = [1, 74, 74, 265, 999]


def location_list_trip_counts_job(spark: SparkSession, tables_dir: str,
                                  locations: Sequence[int] = tuple(DEFAULT_LOCATION_LIST)) -> DataFrame:
    return trips_for_locations(_raw(spark, tables_dir), locations)


def raw_trip_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB dialect, landed tables as views); tests compare the plans above
# with these.
_ACCURATE_SQL = "coalesce(passenger_count > 0 AND trip_distance > 0, false)"
_TIMELY_SQL = f"coalesce({_WINDOW_SQL}, false)"

TRIP_QUALITY_AUDIT_SQL = f"""
WITH flagged AS (
  SELECT {_FILLED_FIELD_LIST}, {_ACCURATE_SQL} AS acc, NOT ({_ALL_MISSING_SQL}) AS complete,
         CAST(payment_type IS NULL AS INT) + CAST(RatecodeID IS NULL AS INT) AS fills
  FROM taxi_trips
), kept AS (SELECT * FROM flagged WHERE acc AND complete),
distinct_kept AS (SELECT DISTINCT {_TRIP_FIELD_LIST} FROM kept),
c AS (
  SELECT (SELECT count(*) FROM flagged) AS raw,
         (SELECT count(*) FROM flagged WHERE acc) AS accurate,
         (SELECT count(*) FROM kept) AS complete,
         (SELECT coalesce(sum(fills), 0) FROM kept) AS fills,
         (SELECT count(*) FROM distinct_kept) AS distinct_rows,
         (SELECT count(*) FROM distinct_kept WHERE {_TIMELY_SQL}) AS timely
)
SELECT CAST(s.stage_no AS INT) AS stage_no, s.stage, CAST(s.rows_before AS BIGINT) AS rows_before,
       CAST(s.rows_after AS BIGINT) AS rows_after, CAST(s.filled_values AS BIGINT) AS filled_values
FROM c, (VALUES
  (0, 'raw', c.raw, c.raw, 0),
  (1, 'accuracy', c.raw, c.accurate, 0),
  (2, 'completeness_drop', c.accurate, c.complete, 0),
  (3, 'completeness_fill', c.complete, c.complete, c.fills),
  (4, 'uniqueness', c.complete, c.distinct_rows, 0),
  (5, 'timeliness', c.distinct_rows, c.timely, 0)
) AS s(stage_no, stage, rows_before, rows_after, filled_values)
"""

TRIP_REJECTS_QUARANTINE_SQL = f"""
WITH flagged AS (
  SELECT {_FILLED_FIELD_LIST}, {_ACCURATE_SQL} AS acc, NOT ({_ALL_MISSING_SQL}) AS complete
  FROM taxi_trips
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_TRIP_FIELD_LIST}) AS copy_no
  FROM flagged WHERE acc AND complete
)
SELECT {_TRIP_FIELD_LIST}, CASE WHEN NOT acc THEN 'accuracy' ELSE 'completeness' END AS reject_reason
FROM flagged WHERE NOT (acc AND complete)
UNION ALL
SELECT {_TRIP_FIELD_LIST}, CASE WHEN copy_no > 1 THEN 'uniqueness' ELSE 'timeliness' END
FROM numbered WHERE copy_no > 1 OR NOT {_TIMELY_SQL}
"""

OUT_OF_WINDOW_TRIPS_BY_MONTH_SQL = f"""
WITH deduped AS (
  SELECT DISTINCT {_FILLED_FIELD_LIST} FROM taxi_trips
  WHERE passenger_count > 0 AND trip_distance > 0 AND NOT ({_ALL_MISSING_SQL})
)
SELECT CAST(year(lpep_pickup_datetime) AS INT) AS pickup_year,
       CAST(month(lpep_pickup_datetime) AS INT) AS pickup_month,
       CASE WHEN lpep_pickup_datetime < TIMESTAMP '{PERIOD_START}' THEN 'before_start'
            ELSE 'after_end' END AS side,
       count(*) AS trips
FROM deduped
WHERE lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND NOT ({_WINDOW_SQL})
GROUP BY 1, 2, 3
"""

TRIP_FILE_AUDIT_SQL = f"""
SELECT source_file, count(*) AS raw_rows,
       CAST(sum(CASE WHEN NOT {_ACCURATE_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS accuracy_failed,
       CAST(sum(CASE WHEN {_ACCURATE_SQL} AND NOT {_TIMELY_SQL} THEN 1 ELSE 0 END) AS BIGINT)
         AS window_failed
FROM taxi_trips GROUP BY source_file
"""

TRIP_PARTITION_PROFILE_SQL = """
SELECT CAST(coalesce(((PULocationID % 8) + 8) % 8, 0) AS INT) AS partition_id, count(*) AS rows
FROM taxi_trips GROUP BY 1
"""

LOCATION_VISITS_UNION_SQL = """
SELECT PULocationID AS location_id, 'pickup' AS role FROM taxi_trips
UNION ALL
SELECT DOLocationID AS location_id, 'dropoff' AS role FROM taxi_trips
"""

LOCATION_LIST_TRIP_COUNTS_SQL = f"""
SELECT CAST(l.location_id AS INT) AS location_id,
       (SELECT count(*) FROM taxi_trips t WHERE t.PULocationID = l.location_id) AS trips
FROM (VALUES {", ".join(f"({x})" for x in DEFAULT_LOCATION_LIST)}) AS l(location_id)
"""

RAW_TRIP_COUNT_SQL = "SELECT count(*) AS rows FROM taxi_trips"

TRIP_REJECT_COUNTS_SQL = f"""
WITH audit AS ({TRIP_QUALITY_AUDIT_SQL})
SELECT stage_no AS rule_no,
       CASE WHEN stage = 'completeness_drop' THEN 'completeness' ELSE stage END AS reject_reason,
       rows_before - rows_after AS rows
FROM audit WHERE stage IN ('accuracy', 'completeness_drop', 'uniqueness', 'timeliness')
"""

TRIP_FILE_REJECTS_SQL = f"""
WITH flagged AS (
  SELECT source_file, {_FILLED_FIELD_LIST}, {_ACCURATE_SQL} AS acc,
         NOT ({_ALL_MISSING_SQL}) AS complete
  FROM taxi_trips
), per_file AS (
  SELECT source_file, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT acc) AS accuracy_rejects,
         count(*) FILTER (WHERE acc AND NOT complete) AS completeness_rejects,
         count(*) FILTER (WHERE acc AND complete) AS passing
  FROM flagged GROUP BY source_file
), firsts AS (
  SELECT min(source_file) AS source_file, bool_or({_TIMELY_SQL}) AS timely
  FROM flagged WHERE acc AND complete GROUP BY {_TRIP_FIELD_LIST}
), kept AS (
  SELECT source_file, count(*) AS kept, count(*) FILTER (WHERE timely) AS clean_rows
  FROM firsts GROUP BY source_file
)
SELECT p.source_file, p.raw_rows, p.accuracy_rejects, p.completeness_rejects,
       p.passing - coalesce(k.kept, 0) AS uniqueness_rejects,
       coalesce(k.kept, 0) - coalesce(k.clean_rows, 0) AS timeliness_rejects,
       coalesce(k.clean_rows, 0) AS clean_rows
FROM per_file p LEFT JOIN kept k ON k.source_file = p.source_file
"""
