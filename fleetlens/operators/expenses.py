"""Daily expense files: parsing, validation gates and typed cost rows.

The files arrive as lines (file_name, line_no, line).  Line 0 is the header;
data fields are bound to the header's names, so a reordered header still
reads right and a renamed column reads as null.  Every step is a grouped or
windowed job keyed by file name; a file holds one depot-day, so no group
grows with the size of the fleet's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    decimal_text,
    expense_file_date,
    field_at,
    is_true_word,
    split_fields,
    strip_trailing_cr,
)
from ..schemas import DISTANCE, EXPENSE_AMOUNT_FIELDS, EXPENSE_COLUMNS, EXPENSE_HEADER, MONEY

EXPECTED_ROWS = 20
MAX_LISTED_PROBLEMS = 10

_AMOUNT_TYPES = {"fuel_cost": MONEY, "maintenance_cost": MONEY, "distance_covered": DISTANCE}


def clean_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), trailing carriage return removed.

    Lines are hash-partitioned by file once; the de-duplication and every
    later per-file window or aggregate reuse that partitioning.
    """
    return (
        lines.repartition("file_name")
        .dropDuplicates(["file_name", "line_no"])
        .withColumn("line", strip_trailing_cr(F.col("line")))
    )


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in .csv (partial .tmp copies are skipped)."""
    return clean_lines(lines).where(F.col("file_name").endswith(".csv"))


def with_header(lines: DataFrame) -> DataFrame:
    """Attach each file's header text and header field list to its lines."""
    per_file = Window.partitionBy("file_name")
    header = F.max(F.when(F.col("line_no") == 0, F.col("line"))).over(per_file)
    return lines.withColumn("header", header).withColumn("header_fields", split_fields(F.col("header")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no >= 1) of .csv files with header and split fields."""
    return (
        with_header(csv_lines(lines))
        .where(F.col("line_no") >= 1)
        .withColumn("fields", split_fields(F.col("line")))
    )


def named_field(name: str) -> Column:
    """Field of a data line bound by the header name (exact match), null if absent."""
    pos = F.array_position(F.col("header_fields"), F.lit(name)).cast("int")
    return field_at(F.col("fields"), pos)


def normalize_service_flag(lines: DataFrame) -> DataFrame:
    """Raw service_flag text of every data line and its boolean value."""
    raw = named_field("service_flag")
    return data_lines(lines).select(
        "file_name", "line_no", raw.alias("raw"), is_true_word(raw).alias("service_flag")
    )


def parse_cost_rows(data: DataFrame) -> DataFrame:
    """Typed cost rows from data lines (header-bound, declared types)."""
    amounts = [
        decimal_text(named_field(name), t.precision, t.scale).alias(name)
        for name, t in _AMOUNT_TYPES.items()
    ]
    return data.select(
        "file_name",
        "line_no",
        expense_file_date(F.col("file_name")).alias("report_date"),
        named_field("vehicle_id").alias("vehicle_id"),
        *amounts,
        is_true_word(named_field("service_flag")).alias("service_flag"),
    )


def expense_csv_scan(lines: DataFrame, day: str) -> DataFrame:
    """Typed cost rows of the files named expenses_<day>.csv."""
    named = F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1) == F.lit(f"expenses_{day}.csv")
    return parse_cost_rows(data_lines(lines.where(named)))


def expense_file_check(lines: DataFrame, expected_rows: int = EXPECTED_ROWS) -> DataFrame:
    """File-level gate: header, row and vehicle counts, failure reason, row-count warning."""
    is_data = F.col("line_no") >= 1
    first_field = F.element_at(split_fields(F.col("line")), 1)
    per_file = csv_lines(lines).groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
        F.count_if(is_data).alias("data_rows"),
        F.count_distinct(F.when(is_data, first_field)).alias("vehicles"),
    )
    header_ok = F.coalesce(F.col("header") == F.lit(EXPENSE_HEADER), F.lit(False))
    reason = F.when(F.col("data_rows") == 0, F.lit("empty")).when(~header_ok, F.lit("header"))
    return per_file.select(
        "file_name", "header", "data_rows", "vehicles",
        reason.alias("reason"),
        reason.isNotNull().alias("failed"),
        (F.col("data_rows") != F.lit(expected_rows)).alias("warning"),
    )


def _checked_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of .csv files whose header check passes (fields in canonical order)."""
    data = data_lines(lines)
    header_ok = F.coalesce(F.col("header") == F.lit(EXPENSE_HEADER), F.lit(False))
    return data.where(header_ok)


def expense_duplicates(lines: DataFrame) -> DataFrame:
    """One problem for each repeat of a vehicle within a file, after its first line."""
    data = _checked_data_lines(lines).withColumn("vehicle_id", F.element_at(F.col("fields"), 1))
    nth = F.row_number().over(Window.partitionBy("file_name", "vehicle_id").orderBy("line_no"))
    return (
        data.withColumn("_nth", nth)
        .where(F.col("_nth") > 1)
        .select(
            "file_name", "line_no", "vehicle_id",
            F.concat(F.lit("duplicate vehicle "), F.col("vehicle_id")).alias("problem"),
        )
    )


def expense_value_check(lines: DataFrame) -> DataFrame:
    """One problem per amount or distance that is missing, not a finite number, or negative."""
    data = _checked_data_lines(lines)
    checks = []
    for pos, name in enumerate(EXPENSE_COLUMNS, start=1):
        if name not in EXPENSE_AMOUNT_FIELDS:
            continue
        raw = field_at(F.col("fields"), F.lit(pos))
        number = decimal_text(raw, 38, 10)
        problem = (
            F.when(F.size("fields") < pos, F.lit("missing"))
            .when(number.isNull(), F.lit("not_a_number"))
            .when(number < 0, F.lit("negative"))
        )
        checks.append(F.struct(F.lit(name).alias("field"), raw.alias("value"), problem.alias("problem"), F.lit(pos).alias("ord")))
    return (
        data.select("file_name", "line_no", F.element_at(F.col("fields"), 1).alias("vehicle_id"),
                    F.explode(F.array(*checks)).alias("c"))
        .where(F.col("c.problem").isNotNull())
        .select("file_name", "line_no", "c.field", "vehicle_id", "c.value", "c.problem")
    )


def _problem_lines(lines: DataFrame) -> DataFrame:
    """All row-level problems of a file with their listing order and text."""
    dups = expense_duplicates(lines).select(
        "file_name", "line_no", F.lit(0).alias("ord"), F.col("problem").alias("text")
    )
    order = F.when(F.col("field") == "fuel_cost", 1).when(F.col("field") == "maintenance_cost", 2).otherwise(3)
    values = expense_value_check(lines).select(
        "file_name", "line_no", order.alias("ord"),
        F.concat_ws(" ", F.concat(F.coalesce(F.col("vehicle_id"), F.lit("")), F.lit(":")), F.col("field"), F.col("problem")).alias("text"),
    )
    return dups.unionByName(values)


def expense_gate(lines: DataFrame, expected_rows: int = EXPECTED_ROWS) -> DataFrame:
    """Per .csv file: counts, number of problems, pass/fail and the row-count warning."""
    checks = expense_file_check(lines, expected_rows)
    problems = _problem_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("problems"))
    joined = checks.join(problems, "file_name", "left").withColumn(
        "problems", F.coalesce(F.col("problems"), F.lit(0)).cast("long")
    )
    return joined.select(
        "file_name",
        expense_file_date(F.col("file_name")).alias("report_date"),
        "data_rows", "vehicles", "problems",
        (~F.col("failed") & (F.col("problems") == 0)).alias("passed"),
        "warning",
    )


def expense_quarantine(lines: DataFrame, expected_rows: int = EXPECTED_ROWS) -> DataFrame:
    """Failing files with their reason, problem count and first ten problems in order."""
    checks = expense_file_check(lines, expected_rows)
    probs = _problem_lines(lines)
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no", "ord"))
    first = (
        probs.withColumn("_rank", rank)
        .where(F.col("_rank") <= MAX_LISTED_PROBLEMS)
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_list(F.struct("_rank", "text"))).alias("_first"))
    )
    counts = probs.groupBy("file_name").agg(F.count(F.lit(1)).alias("problem_count"))
    failing = (
        checks.join(counts, "file_name", "left")
        .join(first, "file_name", "left")
        .withColumn("problem_count", F.coalesce(F.col("problem_count"), F.lit(0)).cast("long"))
        .where(F.col("failed") | (F.col("problem_count") > 0))
    )
    return failing.select(
        "file_name",
        expense_file_date(F.col("file_name")).alias("report_date"),
        F.coalesce(F.col("reason"), F.lit("values")).alias("reason"),
        "problem_count",
        F.coalesce(F.transform(F.col("_first"), lambda p: p["text"]), F.array().cast("array<string>")).alias("problems"),
    )


def passed_cost_rows(lines: DataFrame) -> DataFrame:
    """Cost per (report_date, vehicle_id) from files that pass the gate.

    A vehicle listed in two passing files of one day has its amounts and
    distance added and its service flags or-ed.
    """
    passing = expense_gate(lines).where("passed").select("file_name")
    rows = parse_cost_rows(data_lines(lines).join(passing, "file_name", "left_semi"))
    return rows.groupBy("report_date", "vehicle_id").agg(
        F.sum("fuel_cost").cast(MONEY).alias("fuel_cost"),
        F.sum("maintenance_cost").cast(MONEY).alias("maintenance_cost"),
        F.sum("distance_covered").cast(DISTANCE).alias("distance_covered"),
        F.bool_or("service_flag").alias("service_flag"),
    )


def expense_days(lines: DataFrame) -> DataFrame:
    """Cost dates named by .csv expense files."""
    return (
        clean_lines(lines)
        .where(F.col("file_name").endswith(".csv"))
        .select(expense_file_date(F.col("file_name")).alias("report_date"))
        .where(F.col("report_date").isNotNull())
        .distinct()
    )
