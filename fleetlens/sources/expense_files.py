"""Daily expense files as they land.

Files are picked up once each by a streaming file source (its checkpoint
remembers processed files), partial `.tmp` copies are ignored by a glob
filter, and the cost date is taken from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import EXPENSE_FILE_NAME, expense_file_date, strip_trailing_cr
from ..schemas import EXPENSE_LINE_SCHEMA


def expense_file_lines(spark: SparkSession, path: str, stream: bool = True) -> DataFrame:
    """Lines of landed expense_*.csv files: file_name, line_no, line, landed_at.

    Read as whole text files so the header can be validated and bound by
    name; line numbers follow each file's own line order (0 is the header)
    and landed_at is the file's modification time.  Partial copies named
    *.csv.tmp do not match the file pattern and are never read.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("text")
        .option("pathGlobFilter", "expenses_*.csv")
        .option("recursiveFileLookup", "true")
        .option("wholetext", "true")
        .load(path)
    )
    text = F.col("value")
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    exploded = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line"),
    )
    return exploded.select(
        "file_name", F.col("line_no").cast("int").alias("line_no"),
        strip_trailing_cr(F.col("line")).alias("line"), "landed_at",
    )


def stored_expense_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of a stored table of expense files, be it a single file or a folder of files."""
    return spark.readStream.schema(EXPENSE_LINE_SCHEMA).parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern that fits this path alone


def arrivals(lines: DataFrame) -> DataFrame:
    """Data lines of expense files with their cost date (header lines dropped).

    `lines` has file_name, line_no, line and landed_at; names that are not
    expenses_YYYY-MM-DD.csv (including .tmp copies) are ignored.
    """
    named = F.col("file_name").rlike(EXPENSE_FILE_NAME)
    return lines.where(named & (F.col("line_no") >= 1)).select(
        "file_name",
        expense_file_date(F.col("file_name")).alias("report_date"),
        "line_no",
        strip_trailing_cr(F.col("line")).alias("line"),
        "landed_at",
    )
