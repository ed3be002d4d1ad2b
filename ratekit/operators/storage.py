"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratekit.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that outlive any executor, and a table
    used several times is computed once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
