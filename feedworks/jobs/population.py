"""Population jobs: each reads ``population_dept`` from ``base_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks import sinks
from feedworks.jobs._sql import POPULATION_CTE
from feedworks.jobs._sql import grouped_int as _grouped_int_sql
from feedworks.jobs._sql import recode_department as _recode_sql
from feedworks.operators.summaries import shares
from feedworks.plans import population as plan
from feedworks.session import new_work_dir, table_path


def raw_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw department population table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, "population_dept"))


def dept_code_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw department code with its integer code (2A and 2B become 20)."""
    return plan.dept_code_recode(raw_population(spark, base_dir))


def grouped_number_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population figures parsed from comma-grouped text."""
    return plan.grouped_number_parse(raw_population(spark, base_dir))


def population_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned population table, written to a table at a path and read back."""
    path = new_work_dir(spark, "population-feed")
    plan.write_population_feed(raw_population(spark, base_dir), path)
    return sinks.read_table(spark, path)


def population_region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population and department count per region."""
    return plan.region_totals(plan.clean_population(raw_population(spark, base_dir)))


def population_region_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's total population and its percentage of the national total."""
    totals = plan.region_totals(plan.clean_population(raw_population(spark, base_dir)))
    return shares(totals.select("region_code", "region_name", "pop_total"), "pop_total")


def population_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department rows breaking a validation rule, with reasons."""
    return plan.population_check(raw_population(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each job returns, stated over the raw tables.


DEPT_CODE_RECODE_SQL = f"SELECT dept_code, {_recode_sql('dept_code')} AS code FROM population_dept"

GROUPED_NUMBER_PARSE_SQL = f"""
SELECT dept_code, {_grouped_int_sql('pop_municipal')} AS pop_municipal,
       {_grouped_int_sql('pop_total')} AS pop_total FROM population_dept"""

POPULATION_FEED_SQL = f"WITH {POPULATION_CTE} SELECT * FROM pop"

POPULATION_REGION_TOTALS_SQL = f"""WITH {POPULATION_CTE}
SELECT region_code, min(region_name) AS region_name, count(*) AS departments,
       CAST(sum(pop_municipal) AS BIGINT) AS pop_municipal,
       CAST(sum(pop_total) AS BIGINT) AS pop_total
FROM pop GROUP BY region_code"""

POPULATION_CHECK_SQL = f"""
SELECT dept_code, reasons FROM (
  SELECT dept_code, list_filter([
      CASE WHEN {_recode_sql('dept_code')} IS NULL THEN 'bad_code' END,
      CASE WHEN {_grouped_int_sql('pop_municipal')} IS NULL OR {_grouped_int_sql('pop_total')} IS NULL
           THEN 'bad_number' END,
      CASE WHEN {_grouped_int_sql('pop_municipal')} > {_grouped_int_sql('pop_total')}
           THEN 'municipal_above_total' END,
      CASE WHEN n_cantons IS NULL THEN 'missing_cantons' END], lambda x: x IS NOT NULL) AS reasons
  FROM population_dept) WHERE len(reasons) > 0"""

POPULATION_REGION_SHARES_SQL = f"""WITH {POPULATION_CTE},
r AS (SELECT region_code, min(region_name) AS region_name,
             CAST(sum(pop_total) AS BIGINT) AS pop_total FROM pop GROUP BY region_code)
SELECT region_code, region_name, pop_total,
       CAST(round(CAST(CAST(CAST(100 AS DOUBLE) / CAST((SELECT sum(pop_total) FROM r) AS DOUBLE)
                           * pop_total AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) AS pct
FROM r"""
