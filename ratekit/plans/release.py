"""Releases: result tables made from one tidy table, with an account of every landed line.

A release is a folder of its own. Its path is added to the list of releases once all
tables are written, and readers go by that list, so they see a release whole or not at all.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.expressions import to_number
from ratekit.operators.joins import broadcast_if_small, null_safe_join
from ratekit.plans.exports import LINE_KEY, MAX_BROADCAST_SLICES, SLICE_KEY, current_files, is_data_line
from ratekit.plans.tidy import SOURCE_COLUMNS

RELEASE_LIST = "releases"
LIST_SCHEMA = "released_at timestamp, name string"


def line_fates(landing: DataFrame) -> DataFrame:
    """Every distinct line with its number of ``copies`` and its ``fate``.

    Lines are footers, superseded by a newer file of their slice, without a population,
    or released. The list of current files is chosen first and broadcast behind a check
    of its size; copies of a line are counted where they are read.
    """
    current = current_files(landing.where(is_data_line())).select(*SLICE_KEY, "source_file", F.lit(True).alias("current"))
    lines = landing.groupBy(*LINE_KEY, *SLICE_KEY, is_data_line().alias("is_data"), *SOURCE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    fate = (
        F.when(~F.col("is_data"), "footer")
        .when(F.col("current").isNull(), "superseded")
        .when(to_number("population").isNull(), "no_population")
        .otherwise("released")
    )
    files = broadcast_if_small(current.checkpoint(), MAX_BROADCAST_SLICES)
    return null_safe_join(lines, files, [*SLICE_KEY, "source_file"]).withColumn("fate", fate).drop("current", "is_data")


def account(fates: DataFrame) -> DataFrame:
    """Rows and deaths of each file by what became of them; all copies but one are 'repeated'."""
    part = lambda fate, n: F.struct(fate.alias("fate"), n.cast("bigint").alias("n"))
    parts: Column = F.array(part(F.col("fate"), F.lit(1)), part(F.lit("repeated"), F.col("copies") - 1))
    deaths = F.coalesce(to_number("deaths"), F.lit(0.0))
    return (
        fates.select("source_file", deaths.alias("deaths"), F.explode(parts).alias("part"))
        .where(F.col("part.n") > 0)
        .groupBy("source_file", F.col("part.fate").alias("fate"))
        .agg(F.sum("part.n").alias("n_lines"), F.sum(F.col("part.n") * F.col("deaths")).alias("deaths"))
    )


def publish(spark: SparkSession, root: str, name: str, tables: Mapping[str, DataFrame]) -> None:
    """Write ``tables`` to the new folder ``name`` in ``root``, then list it as a release."""
    for table, df in tables.items():
        df.write.parquet(os.path.join(root, name, table))
    entry = spark.range(1).select(F.current_timestamp().alias("released_at"), F.lit(name).alias("name"))
    entry.coalesce(1).write.mode("append").parquet(os.path.join(root, RELEASE_LIST))


def read_released(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the latest release in ``root``."""
    listed = spark.read.schema(LIST_SCHEMA).parquet(os.path.join(root, RELEASE_LIST))
    latest = listed.agg(F.max(F.struct("released_at", "name"))).first()[0]
    return spark.read.parquet(os.path.join(root, latest["name"], table))
