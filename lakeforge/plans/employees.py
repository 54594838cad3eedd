"""Collection basics over the staff list: filters, keys, grouping, distinct, extremes.

These are the pair-RDD idioms (map to pairs, group by key, distinct, first, take)
expressed as DataFrame plans, so they run in the JVM with code generation and
partial aggregation instead of shipping every value through Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import first_char, fold_text
from lakeforge.operators.relational import first_by, take_any
from lakeforge.sources.tables import read_table

EMPLOYEE_COLUMNS = ["id", "name", "salary"]

# Default name for the exact-match lookup, composed form (U+00E9).
DEFAULT_NAME = "Ren\u00e9e"
DEFAULT_PREFIX = "Z"
SALARY_FLOOR = 20000


def as_named_table(tuples: DataFrame, names=EMPLOYEE_COLUMNS) -> DataFrame:
    """Give unnamed positional columns their names; the column count must match."""
    return tuples.toDF(*names)


def high_salary(employees: DataFrame, floor: int = SALARY_FLOOR) -> DataFrame:
    """Employees earning strictly more than ``floor`` (null salaries fail)."""
    return employees.where(F.col("salary") > floor)


def name_initials(employees: DataFrame) -> DataFrame:
    """Every employee with the first character of their name, the grouping key."""
    return employees.select("id", first_char("name").alias("initial"), "name")


def names_by_initial(employees: DataFrame) -> DataFrame:
    """All names per initial, repeats kept, sorted by code point.

    Names are first counted per (initial, name) with map-side partial aggregation, so
    a heavily repeated name moves as one row with its count; each initial's array is
    expanded from those counts only at the end. The array of one initial must still
    fit in one task's memory; ``name_count_by_initial`` is the bounded alternative
    when only the size is needed.
    """
    counted = (name_initials(employees).where(F.col("name").isNotNull())
               .groupBy("initial", "name").agg(F.count(F.lit(1)).alias("n")))
    grouped = counted.groupBy("initial").agg(
        F.collect_list(F.struct("name", "n")).alias("pairs"))
    expanded = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["name"], p["n"].cast("int"))))
    return grouped.select("initial", F.array_sort(expanded).alias("names"))


def name_count_by_initial(employees: DataFrame) -> DataFrame:
    """How many employees have a name starting with each initial."""
    return (name_initials(employees).where(F.col("name").isNotNull())
            .groupBy("initial").agg(F.count(F.lit(1)).alias("names")))


def distinct_names(employees: DataFrame) -> DataFrame:
    """Distinct name values compared exactly; null is one value when present."""
    return employees.select("name").distinct()


def even_ids(employees: DataFrame) -> DataFrame:
    """Employees whose id is divisible by 2 (also for negative ids)."""
    return employees.where(F.pmod(F.col("id"), F.lit(2)) == 0)


def named(employees: DataFrame, name: str = DEFAULT_NAME) -> DataFrame:
    """Employees whose name equals ``name`` exactly (case, blanks, Unicode form)."""
    return employees.where(F.col("name") == F.lit(name))


def name_prefix(employees: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Employees whose name begins with ``prefix``, code point by code point."""
    return employees.where(F.col("name").startswith(prefix))


def max_salary(employees: DataFrame) -> DataFrame:
    """The largest non-null salary (null when none)."""
    return employees.agg(F.max("salary").alias("max_salary"))


def first_employee(employees: DataFrame) -> DataFrame:
    """The employee with the smallest id; each task keeps only its own first row."""
    return first_by(employees, [F.col("id").asc()])


def two_employees(employees: DataFrame) -> DataFrame:
    """Any two employee rows."""
    return take_any(employees, 2)


def fold_names(employees: DataFrame) -> DataFrame:
    """Names folded for matching: accents removed, outer blanks trimmed, lower case."""
    return employees.select("id", "name", fold_text(F.col("name")).alias("folded"))


# Jobs over the landed tables of ``tables_dir``.

def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def high_salary_employees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tuples = _employees(spark, tables_dir).toDF("_1", "_2", "_3")
    return high_salary(as_named_table(tuples))


def employee_name_initials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_initials(_employees(spark, tables_dir))


def names_by_initial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names_by_initial(_employees(spark, tables_dir))


def name_count_by_initial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_count_by_initial(_employees(spark, tables_dir))


def distinct_employee_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_names(_employees(spark, tables_dir))


def even_employee_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return even_ids(_employees(spark, tables_dir))


def employees_named_job(spark: SparkSession, tables_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    return named(_employees(spark, tables_dir), name)


def employees_name_prefix_job(spark: SparkSession, tables_dir: str,
                              prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return name_prefix(_employees(spark, tables_dir), prefix)


def max_salary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_salary(_employees(spark, tables_dir))


def first_employee_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_employee(_employees(spark, tables_dir))


def two_employees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_employees(_employees(spark, tables_dir))


def employee_name_folding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_names(_employees(spark, tables_dir))


# Reference SQL (DuckDB dialect, landed tables as views); tests compare the plans above
# with these.
HIGH_SALARY_EMPLOYEES_SQL = f"SELECT id, name, salary FROM employees WHERE salary > {SALARY_FLOOR}"
EMPLOYEE_NAME_INITIALS_SQL = "SELECT id, substring(name, 1, 1) AS initial, name FROM employees"
NAMES_BY_INITIAL_SQL = """
SELECT substring(name, 1, 1) AS initial, list_sort(list(name)) AS names
FROM employees WHERE name IS NOT NULL GROUP BY 1
"""
NAME_COUNT_BY_INITIAL_SQL = """
SELECT substring(name, 1, 1) AS initial, count(*) AS names
FROM employees WHERE name IS NOT NULL GROUP BY 1
"""
DISTINCT_EMPLOYEE_NAMES_SQL = "SELECT DISTINCT name FROM employees"
EVEN_EMPLOYEE_IDS_SQL = "SELECT id, name, salary FROM employees WHERE id % 2 = 0"
EMPLOYEES_NAMED_SQL = f"SELECT id, name, salary FROM employees WHERE name = '{DEFAULT_NAME}'"
EMPLOYEES_NAME_PREFIX_SQL = (f"SELECT id, name, salary FROM employees "
                             f"WHERE starts_with(name, '{DEFAULT_PREFIX}')")
MAX_SALARY_SQL = "SELECT max(salary) AS max_salary FROM employees"
FIRST_EMPLOYEE_SQL = "SELECT id, name, salary FROM employees ORDER BY id LIMIT 1"
