"""Readers for the landing and reference tables.

Each table is one Parquet dataset named after the table inside a folder.
Readers select the needed columns early so that Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The count export as landed: the 17 text columns of the file, in file order,
# plus landing columns.
EXPORT_TEXT_COLUMNS = (
    "notes",
    "year",
    "year_code",
    "area",
    "area_code",
    "hispanic_origin",
    "hispanic_origin_code",
    "race",
    "race_code",
    "gender",
    "gender_code",
    "single_year_ages",
    "single_year_ages_code",
    "icd_chapter",
    "icd_chapter_code",
    "deaths",
    "population",
)
EXPORT_DATA_COLUMNS = EXPORT_TEXT_COLUMNS[1:]

# Label column -> code column, for every coded dimension of the export.
LABEL_CODE_PAIRS = (
    ("year", "year_code"),
    ("area", "area_code"),
    ("hispanic_origin", "hispanic_origin_code"),
    ("race", "race_code"),
    ("gender", "gender_code"),
    ("single_year_ages", "single_year_ages_code"),
    ("icd_chapter", "icd_chapter_code"),
)

DEATH_RECORD_COLUMNS = (
    "record_id",
    "version",
    "died_on",
    "filed_at",
    "area_code",
    "sex",
    "hispanic_origin_code",
    "race_code",
    "age_years",
    "underlying_code",
    "cause_text",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mortality_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mortality_export")


def death_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "death_records")


def areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "areas")


def cause_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cause_chapters")


def standard_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "standard_population")
