"""Comparing rows with a baseline group.

Both shapes of comparison use a conditional window: the baseline's value at the same
match key (the baseline's rate at each age, or at each age and cause), or
over the whole table when there is no key (one group's crude rate in a
per-group summary). The input is read once instead of being self-joined or
re-evaluated in a subquery; a missing baseline gives null and a duplicated
one raises an error. The windows run on aggregated summaries whose size is
bounded by the number of groups, ages and causes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import safe_ratio


def baseline_condition(baseline: dict[str, object]) -> Column:
    """``col == value`` for every item; a null value matches null."""
    cond = None
    for name, value in baseline.items():
        c = F.col(name).isNull() if value is None else F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return cond if cond is not None else F.lit(True)


def ratio_to_baseline_row(
    df: DataFrame, baseline: dict[str, object], value: str, out: str
) -> DataFrame:
    """Divide ``value`` on every row by the baseline row's ``value``.

    ``df`` is a per-group summary (one row per group), so the baseline is
    found with a window over the whole summary: one pass, no second
    evaluation of the plan that built it. No baseline row gives null ratios;
    two baseline rows raise an error.
    """
    with_base = attach_baseline(df, [], baseline, value, "_baseline_value")
    return with_base.withColumn(out, safe_ratio(F.col(value), F.col("_baseline_value"))).drop("_baseline_value")


def attach_baseline(
    df: DataFrame,
    match_on: Sequence[str],
    baseline: dict[str, object],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = the baseline row's ``value`` with the same ``match_on`` keys.

    Null when the baseline has no row for the key; nulls in keys match nulls.
    More than one baseline row for a key raises an error.
    """
    is_base = baseline_condition(baseline)
    w = Window.partitionBy(*match_on) if match_on else Window.partitionBy(F.lit(0))
    n_base = F.count(F.when(is_base, F.lit(1))).over(w)
    base_val = F.max(F.when(is_base, F.col(value).cast("double"))).over(w)
    return df.withColumn(
        out,
        F.when(
            n_base > 1,
            F.raise_error(F.lit("more than one baseline row for a match key")).cast("double"),
        ).otherwise(base_val),
    )


def ranked(df: DataFrame, by: str, tie: str, out: str = "rank") -> DataFrame:
    """Position 1..n by ``by`` ascending, nulls last, ties by ``tie``.

    Used on small per-group summaries (one row per group), so the global
    order runs on a handful of rows.
    """
    w = Window.orderBy(F.col(by).asc_nulls_last(), F.col(tie).asc_nulls_last())
    return df.withColumn(out, F.row_number().over(w).cast("int"))
