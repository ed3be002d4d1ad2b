"""The count-export landing table: footers, repeated lines and current slices.

A landing row is one line of an export file, identified by
``(source_file, line_no)``. Files end in footer lines (only ``notes`` filled)
and may be delivered twice, so identical copies of a line exist. An
``(area_code, year_code)`` slice can be exported again later; the newest file
of a slice replaces all older files of that slice.

Design for scale: the only full shuffle is the de-duplication, dealt by
``(source_file, line_no)`` over as many tasks as the number of lines needs, so
a task's memory stays the same as the table grows. The choice of current file is an aggregate over ``(slice, file)``.
Its result, one row per slice, is computed first and broadcast behind a check
of its size, so lines of replaced files are dropped where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.operators.copies import distinct_rows
from ratekit.operators.joins import broadcast_if_small
from ratekit.session import checkpoint_root
from ratekit.sources.tables import EXPORT_DATA_COLUMNS, EXPORT_TEXT_COLUMNS

LINE_KEY = ["source_file", "line_no"]
SLICE_KEY = ["area_code", "year_code"]
STORED_COLUMNS = ("exported_at", *EXPORT_DATA_COLUMNS)
# Up to this many slices the list of current files is broadcast; a longer one is joined with a shuffle.
MAX_BROADCAST_SLICES = 200_000


def is_data_line(notes: Column | None = None) -> Column:
    """A data line has ``notes`` null, empty or ``'NA'`` once trimmed."""
    n = F.trim(notes if notes is not None else F.col("notes"))
    return F.coalesce(n.isin("", "NA"), F.lit(True))


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per ``(source_file, line_no)``; copies of a line are identical.

    Whole rows are compared. Select the columns that are needed first: all others
    are read and shuffled too.
    """
    return distinct_rows(landing, *LINE_KEY)


def footer_notes(landing: DataFrame) -> DataFrame:
    """The metadata footer lines of every file."""
    return distinct_lines(
        landing.where(~is_data_line()).select("source_file", "line_no", "notes", "exported_at")
    )


def data_lines(landing: DataFrame, dedupe: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Data lines without the notes column, values as stored.

    With ``columns``, only the line key and those columns are kept, before
    the de-duplication, so the scan reads and the shuffle carries no others.
    """
    lines = landing.where(is_data_line()).drop("notes")
    if columns is not None:
        lines = lines.select(*LINE_KEY, *[c for c in columns if c not in LINE_KEY])
    return distinct_lines(lines) if dedupe else lines


def strip_footer(landing: DataFrame) -> DataFrame:
    cols = ["source_file", "line_no", *EXPORT_DATA_COLUMNS, "exported_at"]
    return data_lines(landing).select(*cols)


def current_files(lines: DataFrame) -> DataFrame:
    """The current file of every slice: latest ``exported_at``, then greatest name.

    ``lines`` are data lines (copies allowed). Returns one row per slice with
    ``area_code, year_code, source_file, exported_at``.
    """
    per_file = lines.groupBy(*SLICE_KEY, "source_file").agg(F.max("exported_at").alias("exported_at"))
    best = per_file.groupBy(*SLICE_KEY).agg(
        F.max(F.struct("exported_at", "source_file")).alias("best")
    )
    return best.select(*SLICE_KEY, "best.source_file", "best.exported_at")


def current_slices(landing: DataFrame, columns: Sequence[str] = STORED_COLUMNS, dedupe: bool = True) -> DataFrame:
    """Distinct data lines of each slice's current file: line key and ``columns``, as stored.

    A newer file replaces its whole slice; the result depends only on the set
    of files, not on their arrival order. The current files are chosen when
    this is called. Without ``dedupe``, copies of a line stay.
    """
    return lines_of_current_files(landing.where(is_data_line()), columns, dedupe)


def lines_of_current_files(lines: DataFrame, columns: Sequence[str] = STORED_COLUMNS, dedupe: bool = True) -> DataFrame:
    """As ``current_slices``, for data lines chosen before."""
    checkpoint_root(lines.sparkSession)
    current = current_files(lines).select(*[F.col(c).alias(f"current_{c}") for c in (*SLICE_KEY, "source_file")])
    same_slice = [F.col(c).eqNullSafe(F.col(f"current_{c}")) for c in SLICE_KEY]
    keep = lines.join(
        broadcast_if_small(current.checkpoint(), MAX_BROADCAST_SLICES),
        [*same_slice, F.col("source_file") == F.col("current_source_file")],
        "left_semi",
    )
    kept = keep.select(*LINE_KEY, *columns)
    return distinct_lines(kept) if dedupe else kept


def file_tail(landing: DataFrame, n: int = 6) -> DataFrame:
    """The last ``n`` distinct data lines of every file, ``from_end`` 1 = last.

    The top-n runs per file with a window over data lines that are first
    reduced to the four reported columns.
    """
    from pyspark.sql import Window

    lines = data_lines(landing, columns=["deaths", "population", "icd_chapter_code", "single_year_ages_code"])
    w = Window.partitionBy("source_file").orderBy(F.col("line_no").desc())
    ranked = lines.withColumn("from_end", F.row_number().over(w))
    return ranked.where(F.col("from_end") <= n).select(
        "source_file",
        "line_no",
        "from_end",
        "deaths",
        "population",
        "icd_chapter_code",
        "single_year_ages_code",
    )


def repeated_lines(landing: DataFrame) -> DataFrame:
    """Per file: rows, distinct lines, extra rows and whether every line repeats."""
    per_line = landing.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max("exported_at").alias("exported_at")
    )
    return per_line.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_extra"),
        (F.min("copies") >= 2).alias("fully_repeated"),
        F.max("exported_at").alias("exported_at"),
    )


def slice_audit(landing: DataFrame, areas: DataFrame) -> DataFrame:
    """Coverage of every (area, year) slice: files, current file and line counts.

    Rows: every pair of a known area and a year seen on data lines, plus any
    other slice seen on data lines (unknown areas, null codes).
    """
    lines = distinct_lines(landing.where(is_data_line()).select(*SLICE_KEY, *LINE_KEY, "exported_at"))
    per_file = lines.groupBy(*SLICE_KEY, "source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("exported_at").alias("exported_at")
    )
    per_slice = per_file.groupBy(*SLICE_KEY).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.max(F.struct("exported_at", "source_file", "n_lines")).alias("best"),
        F.sum("n_lines").alias("all_lines"),
    ).select(
        *SLICE_KEY,
        "n_files",
        F.col("best.source_file").alias("current_file"),
        F.col("best.exported_at").alias("current_exported_at"),
        F.col("best.n_lines").alias("n_current_lines"),
        (F.col("all_lines") - F.col("best.n_lines")).alias("n_superseded_lines"),
    )
    years = per_slice.where(F.col("year_code").isNotNull()).select("year_code").distinct()
    grid = areas.select("area_code").distinct().crossJoin(years).toDF("grid_area", "grid_year")
    same = F.col("grid_area").eqNullSafe(F.col("area_code")) & F.col("grid_year").eqNullSafe(F.col("year_code"))
    return grid.join(per_slice, same, "full_outer").select(
        F.coalesce("grid_area", "area_code").alias("area_code"),
        F.coalesce("grid_year", "year_code").alias("year_code"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        "current_file",
        "current_exported_at",
        F.coalesce("n_current_lines", F.lit(0)).cast("bigint").alias("n_current_lines"),
        F.coalesce("n_superseded_lines", F.lit(0)).cast("bigint").alias("n_superseded_lines"),
    )


def text_columns() -> tuple[str, ...]:
    return EXPORT_TEXT_COLUMNS
