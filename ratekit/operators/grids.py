"""Dense grids over observed levels: cross-tabs with their zero cells.

A grid has one row per combination of levels, as its purpose asks. It is built
on the executors from the distinct levels of an aggregated table and joined with
the counts. ``distinct_levels`` gathers levels that become column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 100_000


def distinct_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Sorted distinct non-null values of ``column``; raises when too many."""
    rows = (
        df.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .limit(max_levels + 1)
        .collect()
    )
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels; a dense grid would not fit")
    return sorted(r[0] for r in rows)


def dense_counts(df: DataFrame, dims: Sequence[str], count_name: str = "n") -> DataFrame:
    """Rows per combination of ``dims``, every combination of observed levels.

    Levels are the distinct non-null values of each dimension; rows with a null
    in any dimension count in no cell. Absent combinations get 0. Rows are
    counted first, so the levels are taken from the counts, not from ``df``.
    """
    counts = df.groupBy(*dims).agg(F.count(F.lit(1)).alias(count_name))
    grid = None
    for d in dims:
        levels = counts.where(F.col(d).isNotNull()).select(d).distinct()
        grid = levels if grid is None else grid.crossJoin(levels)
    return grid.join(counts, list(dims), "left").select(
        *dims, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )
