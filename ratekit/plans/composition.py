"""Cause composition of each stratum's deaths, and audits of the tidy grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import safe_ratio, strict_sum
from ratekit.operators.grids import dense_counts
from ratekit.plans.rates import GROUP, STRATUM, strict_window_sum

CAUSE = "icd_code"
EXTERNAL_CODE = "V01-Y89"


def cause_mix(tidy: DataFrame, stratum: Sequence[str] = STRATUM, cause: str = CAUSE) -> DataFrame:
    """Each cause's share of its stratum's deaths."""
    return (
        tidy.select(*stratum, cause, "deaths")
        .withColumn("total_deaths", strict_window_sum("deaths", stratum))
        .withColumn("prop_deaths_by_code", safe_ratio("deaths", "total_deaths"))
    )


def stack_bands(mix: DataFrame, stratum: Sequence[str] = STRATUM, cause: str = CAUSE) -> DataFrame:
    """Lower and upper band edges when a stratum's shares are stacked.

    Causes stack from the bottom in descending code order, so the smallest code
    is on top; a null code sits at the very bottom. Any null share in the
    stratum makes all of its bands null.
    """
    share = F.col("prop_deaths_by_code")
    order = Window.partitionBy(*stratum).orderBy(F.col(cause).desc_nulls_first())
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*stratum)
    complete = F.count(share).over(whole) == F.count(F.lit(1)).over(whole)
    low = F.when(complete, F.coalesce(F.sum(share).over(below), F.lit(0.0)))
    return (
        mix.withColumn("band_low", low)
        .withColumn("band_high", F.col("band_low") + share)
        .select(*stratum, cause, "prop_deaths_by_code", "band_low", "band_high")
    )


def grain_audit(tidy: DataFrame, ethnicity: str = "hispanic", dims: Sequence[str] = ("age", CAUSE, "gender")) -> DataFrame:
    """Tidy rows per combination of ``dims`` within one ethnicity, zeros included."""
    return dense_counts(tidy.where(F.col("ethnicity") == ethnicity).select(*dims), dims)


def collapsed_cause_mix(
    tidy: DataFrame,
    stratum: Sequence[str] = STRATUM,
    cause: str = CAUSE,
    focus: str = EXTERNAL_CODE,
    focus_label: str = "External causes",
    other_label: str = "Other causes",
) -> DataFrame:
    """Merge causes into the focus cause and all others, per stratum.

    Deaths are summed; population is that of the group's row with the smallest
    code (population repeats on cause rows, so it is not summed).
    """
    c = F.col(cause)
    grouped = tidy.withColumn(
        "is_external", F.when(c == focus, F.lit(focus_label)).when(c.isNotNull(), F.lit(other_label))
    )
    agg = grouped.groupBy(*stratum, "is_external").agg(
        strict_sum("deaths").cast("double").alias("deaths"),
        F.min(F.struct(c.alias("k"), F.col("population").alias("p")))["p"].cast("double").alias("population"),
    )
    return agg.withColumn("total_deaths", strict_window_sum("deaths", stratum)).withColumn(
        "prop_deaths_by_code", safe_ratio("deaths", "total_deaths")
    )


def focus_share(collapsed: DataFrame, focus_label: str = "External causes") -> DataFrame:
    """The focus rows of a collapsed mix; strata without one give no row."""
    return collapsed.where(F.col("is_external") == focus_label)


def pooled_population_audit(tidy: DataFrame, stratum: Sequence[str] = STRATUM) -> DataFrame:
    """Strata whose population differs between cause rows."""
    return tidy.groupBy(*stratum).agg(
        F.count(F.lit(1)).alias("n_causes"),
        F.min("population").cast("double").alias("min_population"),
        F.max("population").cast("double").alias("max_population"),
    ).withColumn(
        "varies", F.coalesce(F.col("min_population") != F.col("max_population"), F.lit(False))
    )


def leading_causes(tidy: DataFrame, by: Sequence[str] = GROUP, cause: str = CAUSE, k: int = 5) -> DataFrame:
    """The ``k`` causes with most deaths per group, with their share of its deaths."""
    per = tidy.groupBy(*by, cause).agg(strict_sum("deaths").cast("double").alias("deaths"))
    w = Window.partitionBy(*by).orderBy(F.col("deaths").desc_nulls_last(), F.col(cause).asc_nulls_last())
    out = per.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "share", safe_ratio(F.col("deaths"), strict_window_sum("deaths", by))
    )
    return out.where(F.col("rank") <= k).select(*by, "rank", cause, "deaths", "share")
