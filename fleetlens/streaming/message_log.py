"""Stream job: the broker's messages as they are, each once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.decode import distinct_messages, spread_messages
from ..schemas import MESSAGE_SCHEMA
from .batches import start_message_job


def start_message_log(
    spark: SparkSession, messages: DataFrame, path: str, checkpoint: str, trigger: str | None = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Keeps every message that arrives, unparsed, for jobs that have to read the stream again."""

    def work(batch: DataFrame, batch_id: int) -> None:
        distinct_messages(spread_messages(batch)).select(*MESSAGE_SCHEMA.names).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return start_message_job(spark, messages, checkpoint, work, trigger, available_now)


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*MESSAGE_SCHEMA.names)
