"""A stored table of death records into which each batch of filings is merged.

The store holds, per record, the versions that were the highest when they
arrived. A merge appends only those above what is stored, so it rewrites nothing,
messages sent again add nothing, and a run that stops half way can be repeated:
rows appended twice are copies. Reading takes each record's highest version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.plans.records import current_records
from ratekit.sources.tables import DEATH_RECORD_COLUMNS

RECORD_SCHEMA = (
    "record_id bigint, version int, died_on date, filed_at timestamp, area_code string, sex string, "
    "hispanic_origin_code string, race_code string, age_years int, underlying_code string, cause_text string"
)


def _stored_rows(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(RECORD_SCHEMA).parquet(store)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)


def merge_filings(filings: DataFrame, store: str) -> None:
    """Add the records of ``filings`` whose version is above the stored one.

    Of the stored rows only ids and versions are read.
    """
    known = _stored_rows(filings.sparkSession, store).groupBy(F.col("record_id").alias("known_id")).agg(
        F.max("version").alias("known_version")
    )
    seen = [F.col("record_id").eqNullSafe(F.col("known_id")), F.col("version") <= F.col("known_version")]
    newer = current_records(filings).join(known, seen, "left_anti")
    newer.select(*DEATH_RECORD_COLUMNS).write.mode("append").parquet(store)


def read_current_records(spark: SparkSession, store: str) -> DataFrame:
    """The highest version of every stored record."""
    return current_records(_stored_rows(spark, store)).select(*DEATH_RECORD_COLUMNS)
