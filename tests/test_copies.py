"""Removal of repeated rows in tasks of bounded size; all rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ratekit.operators import copies
from ratekit.plans import exports
from ratekit.plans.tidy import SOURCE_COLUMNS


def most_rows_in_a_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_distinct_rows_keeps_one_of_equal_rows_and_nulls(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None), (2, None)]
    found = copies.distinct_rows(spark.createDataFrame(rows, "k long, v string"), "k")
    assert Counter(map(tuple, found.collect())) == Counter(set(rows))


def test_tasks_that_compare_lines_stay_small(spark, monkeypatch):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 100)
    lines = spark.range(10_000).select(F.lit("made-up.txt").alias("source_file"), F.col("id").alias("line_no"))
    found = exports.distinct_lines(lines.unionByName(lines))
    assert found.count() == 10_000
    assert most_rows_in_a_task(found) < 200
