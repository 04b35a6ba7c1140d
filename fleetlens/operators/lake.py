"""Zone-tagged readings and the rows of the telemetry lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import utc_date
from ..schemas import LAKE_COLUMNS
from .decode import readings
from .zones import zone_tag


def tagged_readings(msgs: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings with their zone (first containing box, else Unknown)."""
    return zone_tag(readings(msgs), zones)


def lake_rows(tagged: DataFrame, *keep: str) -> DataFrame:
    """Lake layout of tagged readings: reading fields, event_time, zone, event_date, and the columns `keep`."""
    return tagged.withColumn("event_date", utc_date(F.col("event_time"))).select(*LAKE_COLUMNS, *keep)
