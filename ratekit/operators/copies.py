"""Removal of repeated rows in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task compares. Left to Spark, tasks are cut by compressed size, and
# tables of codes and labels compress so well that a task would hold gigabytes of them.
ROWS_PER_TASK = 500_000


def tasks_for(n_rows: int, least: int) -> int:
    """Tasks that ``n_rows`` rows need, and ``least`` at least."""
    return max(least, -(-n_rows // ROWS_PER_TASK))


def distinct_rows(df: DataFrame, *keys: str) -> DataFrame:
    """One of each set of equal rows; the result is dealt over tasks by ``keys``.

    Rows are counted when this is called. Whole rows are compared, by hashing.
    """
    tasks = tasks_for(df.count(), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys).distinct()
