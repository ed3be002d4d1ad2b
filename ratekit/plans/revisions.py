"""What the newest export of an area and year changed against the export before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import clean_text, to_number
from ratekit.operators.joins import broadcast_if_small
from ratekit.plans.exports import LINE_KEY, MAX_BROADCAST_SLICES, SLICE_KEY, distinct_lines, is_data_line
from ratekit.session import checkpoint_root

CELL_CODES = ("hispanic_origin_code", "race_code", "gender_code", "single_year_ages_code", "icd_chapter_code")


def newest_two_files(lines: DataFrame) -> DataFrame:
    """The current and the previous file of every slice that has both: ``SLICE_KEY``, source_file, is_current."""
    files = lines.groupBy(*SLICE_KEY, "source_file").agg(F.max("exported_at").alias("exported_at"))
    newest = Window.partitionBy(*SLICE_KEY).orderBy(F.desc("exported_at"), F.desc("source_file"))
    ranked = files.withColumns({"place": F.row_number().over(newest), "older": F.lead("source_file").over(newest)})
    has_both = (F.col("place") == 2) | ((F.col("place") == 1) & F.col("older").isNotNull())
    return ranked.where(has_both).select(*SLICE_KEY, "source_file", (F.col("place") == 1).alias("is_current"))


def revision_changes(landing: DataFrame) -> DataFrame:
    """Cells that the current file of a slice added, removed or changed against its previous file.

    A cell is a combination of trimmed codes. Its deaths are the sum over its lines,
    null if any is no number; its population is the largest number. Both files are
    summed in one pass, side by side, so no join of cells is needed.
    """
    checkpoint_root(landing.sparkSession)
    lines = landing.where(is_data_line())
    files = newest_two_files(lines).select(
        *(F.col(c).alias(f"of_{c}") for c in (*SLICE_KEY, "source_file")), "is_current"
    )
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in SLICE_KEY] + [F.col("source_file") == F.col("of_source_file")]
    kept = distinct_lines(
        lines.select(*LINE_KEY, *SLICE_KEY, *CELL_CODES, "deaths", "population")
        .join(broadcast_if_small(files.checkpoint(), 2 * MAX_BROADCAST_SLICES), same)
        .select(*LINE_KEY, *SLICE_KEY, *CELL_CODES, "deaths", "population", "is_current")
    )
    cells = kept.select(
        *SLICE_KEY, *(clean_text(c).alias(c) for c in CELL_CODES), "is_current",
        to_number("deaths").alias("deaths"), to_number("population").alias("population"),
    )

    def side(is_current: bool, prefix: str) -> list:
        here = F.col("is_current") == is_current
        deaths = F.when(here, F.col("deaths"))
        whole = F.count(deaths) == F.count_if(here)
        return [
            (F.count_if(here) > 0).alias(f"in_{prefix}"),
            F.when(whole, F.sum(deaths)).alias(f"{prefix}_deaths"),
            F.max(F.when(here, F.col("population"))).alias(f"{prefix}_population"),
        ]

    both = cells.groupBy(*SLICE_KEY, *CELL_CODES).agg(*side(False, "old"), *side(True, "new"))
    equal = F.col("old_deaths").eqNullSafe(F.col("new_deaths")) & F.col("old_population").eqNullSafe(F.col("new_population"))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").when(~equal, "changed")
    values = ["old_deaths", "new_deaths", "old_population", "new_population"]
    return both.withColumn("change", change).where("change IS NOT NULL").select(*SLICE_KEY, *CELL_CODES, "change", *values)
