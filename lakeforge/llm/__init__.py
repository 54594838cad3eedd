"""Operators that prepare text corpora for language-model training.

Each module holds one operator on any DataFrame of the right shape and a job form
``(spark, tables_dir)`` that applies it to a whole landed table.
"""
