"""Counts for publication, with those withheld that could point to individuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = ("area_code", "year", "ethnicity", "gender")


def publishable_counts(
    counts: DataFrame, block: Sequence[str] = BLOCK, cell: str = "icd_code", least: float = 10
) -> DataFrame:
    """Deaths per ``block`` and ``cell`` with small counts withheld.

    Counts above 0 and below ``least`` are small and withheld. If a block's small
    counts sum to less than ``least``, its total would give them away: the smallest of
    its other counts is withheld too. Ties go to the first cell, null last. A total that
    is small itself is left out. Rows with null deaths don't count.
    """
    cells = counts.where("deaths IS NOT NULL").groupBy(*block, cell).agg(F.sum("deaths").alias("deaths"))
    whole = Window.partitionBy(*block)
    is_small = lambda c: (F.col(c) > 0) & (F.col(c) < least)
    small_sum = F.sum(F.when(F.col("small"), F.col("deaths"))).over(whole)
    open_first = F.when(~F.col("small") & (F.col("deaths") > 0), F.col("deaths")).asc_nulls_last()
    place = F.row_number().over(whole.orderBy(open_first, F.col(cell).asc_nulls_last()))
    complement = (F.col("small_sum") < least) & (F.col("place") == 1) & (F.col("deaths") > 0)
    return (
        cells.withColumn("small", is_small("deaths"))
        .withColumns({"small_sum": small_sum, "place": place, "total": F.sum("deaths").over(whole)})
        .withColumn("withheld", F.when(F.col("small"), "small").when(complement, "complement"))
        .select(
            *block,
            cell,
            F.when(F.col("withheld").isNull(), F.col("deaths")).alias("deaths"),
            "withheld",
            F.when(~is_small("total"), F.col("total")).alias("total_deaths"),
        )
    )
