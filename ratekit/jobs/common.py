"""Shared steps of the runnable jobs: loading the current export lines and tidy tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratekit.plans import exports, tidy
from ratekit.sources import tables


def current_lines(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = exports.STORED_COLUMNS
) -> DataFrame:
    """Distinct data lines of each slice's current export file: line key and ``columns``."""
    return exports.current_slices(tables.mortality_export(spark, tables_dir), columns)


def load_tidy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tidy table built from the landing table in ``tables_dir``."""
    return tidy.tidy_counts(current_lines(spark, tables_dir, tidy.SOURCE_COLUMNS))


def load_area_tidy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tidy table with area and year kept as keys."""
    return tidy.area_tidy_counts(current_lines(spark, tables_dir, [*exports.SLICE_KEY, *tidy.SOURCE_COLUMNS]))
