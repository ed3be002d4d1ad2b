"""Tasks that order record versions have a bounded size; all records are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratekit.operators import copies
from ratekit.plans import record_history
from ratekit.sources.tables import DEATH_RECORD_COLUMNS


def test_tasks_that_order_record_versions_stay_small(spark, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 100)
    filed = F.lit("2020-01-01 00:00:00").cast("timestamp")
    values = {"record_id": F.col("id"), "version": F.lit(1), "filed_at": filed, "died_on": F.lit("2020-01-01").cast("date")}
    records = spark.range(10_000).select(*(values.get(c, F.lit("1")).alias(c) for c in DEATH_RECORD_COLUMNS))
    history = record_history.record_history(records)
    assert history.count() == 10_000
    assert history.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200
