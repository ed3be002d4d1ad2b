"""Every version of each death record with the time it was in force.

A version holds from its filing until a higher one of the same record is filed. The
stored history is divided by the month in which versions ended, so a read of the
records as they stood at some instant skips all that had ended before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.operators.copies import distinct_rows
from ratekit.plans.records import utc_date
from ratekit.sources.tables import DEATH_RECORD_COLUMNS

HISTORY_SCHEMA = (
    "record_id bigint, version int, valid_from timestamp, valid_to timestamp, died_on date, area_code string, sex string, "
    "hispanic_origin_code string, race_code string, age_years int, underlying_code string, cause_text string, ended string"
)
HISTORY_COLUMNS = [field.split()[0] for field in HISTORY_SCHEMA.split(", ")][:-1]
# Folder of versions still in force; the others are named for the month they ended, as yyyy-MM.
OPEN = "open"


def record_history(records: DataFrame) -> DataFrame:
    """Versions that were ever in force, with valid_from and valid_to (excluded; null: still in force).

    A version that arrives with a higher one or later was never in force. Repeated
    messages count once. The order in which rows arrive doesn't matter.
    """
    higher = Window.partitionBy("record_id").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    versions = distinct_rows(records.select(*DEATH_RECORD_COLUMNS), "record_id").withColumn("valid_to", F.min("filed_at").over(higher))
    in_force = F.col("valid_to").isNull() | (F.col("filed_at") < F.col("valid_to"))
    return versions.where(in_force).withColumnRenamed("filed_at", "valid_from").select(*HISTORY_COLUMNS)


def store_history(history: DataFrame, path: str, files: int = 16) -> None:
    """Write ``history`` to the new folder ``path``, up to ``files`` files for each month in which versions ended."""
    month = F.date_format(utc_date(history.sparkSession, F.col("valid_to")), "yyyy-MM")
    rows = history.select(*HISTORY_COLUMNS, F.coalesce(month, F.lit(OPEN)).alias("ended"))
    rows.repartition(files, "ended", F.pmod("record_id", F.lit(files))).write.partitionBy("ended").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored history; ``ended`` is the month in which a version ended, or OPEN."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def records_as_of(spark: SparkSession, path: str, instant: dt.datetime) -> DataFrame:
    """The records as they stood at ``instant``; files of versions that ended in earlier months aren't read."""
    month = instant.astimezone(dt.timezone.utc).strftime("%Y-%m")
    reaches = (F.col("ended") == OPEN) | (F.col("ended") >= month)
    current = (F.col("valid_from") <= F.lit(instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant)))
    return read_history(spark, path).where(reaches & current).select(*HISTORY_COLUMNS)
