"""Stream job: pick up each daily expense file once as it lands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import expense_file_date
from ..operators.expenses import clean_lines
from ..sources.expense_files import arrivals
from .batches import start


def start_expense_arrivals(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    on_days: Callable[[DataFrame, int], None] | None = None,
    trigger: str | None = "1 minute",
    available_now: bool = False,
) -> StreamingQuery:
    """Record the lines of every newly landed file, each file exactly once.

    `lines` is the stream of `sources.expense_files.expense_file_lines`.  Its
    checkpoint remembers processed files, so a restart never emits a file
    again.  `on_days` receives all lines landed so far for the cost days that
    the new files name.  A batch in which it fails is repeated.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dated = clean_lines(batch).withColumn("report_date", expense_file_date(F.col("file_name"))).where("report_date IS NOT NULL")
        (
            dated.withColumn("arrival_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_date", "arrival_batch")
            .parquet(out_path)
        )
        if on_days is None or dated.isEmpty():
            return
        landed = spark.read.parquet(out_path)
        days = landed.where(F.col("arrival_batch") == batch_id).select("report_date").distinct()
        on_days(landed.join(F.broadcast(days), "report_date", "left_semi").select("file_name", "line_no", "line", "landed_at"), batch_id)

    return start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger, available_now)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of all files that have landed."""
    return arrivals(spark.read.parquet(path).drop("report_date", "arrival_batch"))
