"""Jobs on the export landing table: footers, repeats, slices and code checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.jobs.common import load_area_tidy
from ratekit.plans import disclosure, exports, incremental, quality, revisions
from ratekit.session import new_work_dir
from ratekit.sources import tables


def export_footer_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.footer_notes(tables.mortality_export(spark, tables_dir))


def strip_export_footer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.strip_footer(tables.mortality_export(spark, tables_dir))


def export_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(tables.mortality_export(spark, tables_dir))


def export_file_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.file_tail(tables.mortality_export(spark, tables_dir))


def repeated_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.repeated_lines(tables.mortality_export(spark, tables_dir))


def current_export_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.current_slices(tables.mortality_export(spark, tables_dir))


def export_slice_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = tables.mortality_export(spark, tables_dir)
    return exports.slice_audit(landing, tables.areas(spark, tables_dir))


def code_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.code_lookups(tables.mortality_export(spark, tables_dir))


def code_pair_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookups = quality.code_lookups(tables.mortality_export(spark, tables_dir))
    return quality.code_pair_check(lookups)


def label_code_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.label_code_crosstab(tables.mortality_export(spark, tables_dir))


def _checked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_lines(
        tables.mortality_export(spark, tables_dir),
        tables.cause_chapters(spark, tables_dir),
        tables.areas(spark, tables_dir),
    )


def export_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing lines with their problems to a quarantine table; return it.

    Passing lines go on to slice selection in ``validated_export_slices``.
    """
    out = os.path.join(new_work_dir(spark, "export_quarantine"), "quarantine")
    _checked_lines(spark, tables_dir).where(F.size("problems") > 0).write.parquet(out)
    return spark.read.parquet(out).select("source_file", "line_no", "problems")


def validated_export_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each slice's current file, chosen among lines that pass every check.

    A newer file without a passing line for a slice leaves the older file current.
    """
    passing = _checked_lines(spark, tables_dir).where(F.size("problems") == 0)
    return exports.lines_of_current_files(passing)


def stored_current_export_slices(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Merge landed files into a stored, slice-partitioned current table.

    Pass the ``state`` folder of earlier runs to merge only files new to it.
    """
    state = state or new_work_dir(spark, "export_state")
    incremental.merge_landed_files(tables.mortality_export(spark, tables_dir), state)
    return incremental.read_current_lines(spark, state)


def tidy_counts_incremental(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Tidy table kept by merging landed files into stored per-slice sums.

    Pass the ``state`` folder of earlier runs to merge only files new to it.
    """
    state = state or new_work_dir(spark, "tidy_state")
    incremental.merge_landed_files(tables.mortality_export(spark, tables_dir), state)
    return incremental.stored_tidy(spark, state)


def export_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that the latest export of an area and year added, removed or changed."""
    return revisions.revision_changes(tables.mortality_export(spark, tables_dir))


def publishable_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write deaths by area, year, group and cause, with small counts withheld, and return them.

    Withheld counts reach no file, as the table is written only after they are removed.
    """
    out = os.path.join(new_work_dir(spark, "publishable_counts"), "counts")
    counts = disclosure.publishable_counts(load_area_tidy(spark, tables_dir))
    counts.write.parquet(out)
    return spark.read.schema(counts.schema).parquet(out)
