"""lakeforge: turn raw data-lake files into clean, queryable fact tables with Spark.

The package is a set of plain functions that take and return DataFrames, so they
compose with ``DataFrame.transform``:

* ``lakeforge.sources``   readers: CSV (raw, header, inferred, declared), JSON lines,
  text lines, lake listings and the raw trip records.
* ``lakeforge.functions`` column expressions: durations, date parts, exact money sums,
  first characters, text folding.
* ``lakeforge.operators`` generic relational and data-quality operators: cleaning
  rules and rule chains, checked broadcast joins, role-prefixed joins, top-k, union,
  row repetition spread over tasks.
* ``lakeforge.plans``     the taxi-trip fact build, its reports, audits, quarantines,
  profiles and sketches, and the other jobs, each job a function of
  ``(spark, tables_dir)``.
* ``lakeforge.sinks``     file writers and warehouse tables (managed and external).
* ``lakeforge.streaming`` incremental versions of the fact build and validations.

The caller owns the SparkSession; ``lakeforge.session.build_session`` gives a sensible
default for local runs.
"""

__version__ = "0.1.0"
