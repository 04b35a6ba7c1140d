"""Named input tables of the fleet data set.

Every table is one Parquet dataset under a data folder given by the caller.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TELEMETRY_MSGS = "telemetry_msgs"
EXPENSE_LINES = "expense_lines"
ZONE_BOXES = "zone_boxes"
VEHICLE_STATE = "vehicle_state"
ALERT_LOG = "alert_log"
HEARTBEAT_LOG = "heartbeat_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table, or an empty one if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # the limit tells Spark that joins with it need no shuffle
