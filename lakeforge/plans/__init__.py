"""Jobs of the taxi-trip lake: the fact build and everything read from it.

Every job is offered twice: as a DataFrame function (``fact -> report``) for callers
composing their own plans, and as ``<name>_job(spark, tables_dir)`` reading the
landed tables from ``tables_dir``.
"""
