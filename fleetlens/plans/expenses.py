"""Expense file jobs: scan, service flags, gates and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import expenses as ex
from . import inputs
from .sql_parts import EXPENSE_CTE, with_ctes

DEFAULT_DAY = "2025-09-03"


def expense_csv_scan(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return ex.expense_csv_scan(inputs.expense_lines(spark, data_dir), day)


def normalize_service_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.normalize_service_flag(inputs.expense_lines(spark, data_dir))


def expense_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.expense_file_check(inputs.expense_lines(spark, data_dir))


def expense_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.expense_duplicates(inputs.expense_lines(spark, data_dir))


def expense_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.expense_value_check(inputs.expense_lines(spark, data_dir))


def expense_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.expense_gate(inputs.expense_lines(spark, data_dir))


def expense_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.expense_quarantine(inputs.expense_lines(spark, data_dir))


# Reference SQL (DuckDB) of the expense jobs, used by the tests.
EXPENSE_FILE_CHECK_SQL = with_ctes(EXPENSE_CTE, body="""
SELECT file_name, header, data_rows, vehicles,
       CASE WHEN data_rows = 0 THEN 'empty'
            WHEN header IS DISTINCT FROM 'vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag'
            THEN 'header' END AS reason,
       data_rows = 0 OR header IS DISTINCT FROM 'vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag'
         AS failed,
       data_rows <> 20 AS warning
FROM file_check""")

EXPENSE_DUPLICATES_SQL = with_ctes(EXPENSE_CTE, body="SELECT * FROM dups")

EXPENSE_VALUE_CHECK_SQL = with_ctes(EXPENSE_CTE, body="""
SELECT file_name, line_no, field, vehicle_id, value, problem FROM bad_values""")

EXPENSE_GATE_SQL = with_ctes(EXPENSE_CTE, body="SELECT * FROM gate")

NORMALIZE_SERVICE_FLAG_SQL = with_ctes(EXPENSE_CTE, body="""
SELECT file_name, line_no,
       CASE WHEN list_position(header_fields, 'service_flag') <= len(fields)
            THEN fields[list_position(header_fields, 'service_flag')] END AS raw,
       coalesce(lower(trim(fields[list_position(header_fields, 'service_flag')])) = 'true', false) AS service_flag
FROM data_lines""")

EXPENSE_CSV_SCAN_SQL = with_ctes(EXPENSE_CTE, body=f"""
SELECT file_name, line_no, DATE '{DEFAULT_DAY}' AS report_date, vehicle_id, fuel_cost, maintenance_cost,
       distance_covered, service_flag
FROM cost_rows WHERE regexp_extract(file_name, '([^/]*)$', 1) = 'expenses_{DEFAULT_DAY}.csv'""")

_PROBLEMS_CTE = """
problems AS (
  SELECT file_name, line_no, 0 AS ord, problem AS text FROM dups
  UNION ALL
  SELECT file_name, line_no, pos - 1 AS ord, vehicle_id || ': ' || field || ' ' || problem FROM bad_values
)"""

EXPENSE_QUARANTINE_SQL = with_ctes(EXPENSE_CTE, _PROBLEMS_CTE, body="""
SELECT g.file_name, g.report_date,
       CASE WHEN c.data_rows = 0 THEN 'empty'
            WHEN c.header IS DISTINCT FROM 'vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag'
            THEN 'header' ELSE 'values' END AS reason,
       g.problems AS problem_count,
       coalesce((SELECT list(text ORDER BY line_no, ord)[1:10] FROM problems p WHERE p.file_name = g.file_name),
                []::VARCHAR[]) AS problems
FROM gate g JOIN file_check c USING (file_name)
WHERE NOT g.passed""")
