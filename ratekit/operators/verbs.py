"""General table verbs with explicit null rules.

These are the building blocks the analyses are written with, usable on
any table: counts that treat null as a value, pivots that refuse duplicate
cells, sorts with nulls last, and label/code checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import all_equal, strict_avg, strict_sum
from ratekit.operators.grids import distinct_levels
from ratekit.operators.joins import null_safe_join


def count_distinct_values(*cols: str) -> Column:
    """Aggregate: distinct values (or combinations) of ``cols``, null counted as a value."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def check_one_to_one(df: DataFrame, label: str, code: str) -> DataFrame:
    """One row: distinct labels, codes and pairs, and whether they map one-to-one."""
    out = df.agg(
        count_distinct_values(label).alias("n_left"),
        count_distinct_values(code).alias("n_right"),
        count_distinct_values(label, code).alias("n_pairs"),
    )
    return out.withColumn("is_one_to_one", all_equal("n_left", "n_right", "n_pairs"))


def group_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums per key combination; a null term makes the sum null."""
    return df.groupBy(*keys).agg(*[strict_sum(m).alias(m) for m in measures])


def group_mean(df: DataFrame, keys: Sequence[str], measure: str, skip_nulls: bool = False) -> DataFrame:
    """Mean per key combination; null-propagating unless ``skip_nulls``."""
    agg = F.avg(measure) if skip_nulls else strict_avg(measure)
    return df.groupBy(*keys).agg(agg.alias(measure))


def pivot_wide(df: DataFrame, ids: Sequence[str], key: str, value: str, levels: Sequence | None = None) -> DataFrame:
    """Long to wide: one column per ``key`` level holding ``value``.

    An absent cell is null; two rows for one cell raise an error. Levels are
    gathered (with a checked limit) when not given.
    """
    levels = list(levels) if levels is not None else distinct_levels(df, key)
    cells = df.groupBy(*ids, key).agg(F.max(value).alias("_v"), F.count(F.lit(1)).alias("_n"))
    checked = cells.withColumn(
        "_v",
        F.when(F.col("_n") > 1, F.raise_error(F.lit("duplicate cell in pivot")).cast(df.schema[value].dataType))
        .otherwise(F.col("_v")),
    )
    return checked.groupBy(*ids).pivot(key, levels).agg(F.first("_v"))


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort with nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def window_total(df: DataFrame, keys: Sequence[str], measure: str, out: str) -> DataFrame:
    """Group total on every row; null when any value of the group is null."""
    w = Window.partitionBy(*keys)
    c = F.col(measure)
    return df.withColumn(out, F.when(F.count(c).over(w) == F.count(F.lit(1)).over(w), F.sum(c).over(w)))


def rank_categories(df: DataFrame, label: str, measure: str, out: str = "position") -> DataFrame:
    """Order categories by the median of ``measure`` (ties by label), as positions 1..n."""
    med = df.groupBy(label).agg(F.median(measure).alias("_median"))
    w = Window.orderBy(F.col("_median").asc_nulls_last(), F.col(label).asc_nulls_last())
    ranks = med.withColumn(out, F.row_number().over(w).cast("int")).drop("_median")
    return null_safe_join(df, ranks, [label], "left")


def recode_binary(cond: Column, if_true, if_false) -> Column:
    """Two-way label; a null condition gives null."""
    t = if_true if isinstance(if_true, Column) else F.lit(if_true)
    f = if_false if isinstance(if_false, Column) else F.lit(if_false)
    return F.when(cond, t).when(~cond, f)


def concat_text(*parts, sep: str = " ") -> Column:
    """Join text parts with ``sep``, a null part written ``'NA'``."""
    from ratekit.functions.expressions import label

    return label(*parts, sep=sep)
