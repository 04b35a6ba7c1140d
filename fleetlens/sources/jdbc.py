"""Relational database tables over JDBC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None,
               num_partitions: int | None = None) -> None:
    """Overwrite `table` with `df` (writes run in parallel, one connection per task).

    With truncate, an existing table keeps its definition (keys, checks);
    `num_partitions` bounds the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (
        out.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties or {})
    )


def jdbc_day_scan(spark: SparkSession, url: str, table: str, day: str, date_column: str = "report_date",
                  properties: dict | None = None) -> DataFrame:
    """Rows of one day; the date filter is pushed into the database's WHERE clause."""
    wanted = _dt.date.fromisoformat(day)
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.where(df[date_column] == wanted)
