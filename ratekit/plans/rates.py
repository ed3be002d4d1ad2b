"""Rates, population structure and age-matched comparisons.

All functions start from a tidy table (see ``ratekit.plans.tidy``) and take
their keys and baseline as arguments, so the same code serves national,
per-area, per-state and per-year analyses: ``within`` names the extra keys
(``area_code``, ``state_code``, ``year``) inside which a comparison runs.

``denominator`` chooses how the population of a stratum is counted:
``"summed"`` adds the population of every cause row, as the source analysis
does; ``"once"`` takes the largest population among the stratum's cause rows
and counts it once.

Every aggregate here runs on tidy-grain data, which is bounded by the number
of groups, ages and causes rather than by the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import (
    label,
    safe_ratio,
    strict_avg,
    strict_sum,
    weighted_mean,
)
from ratekit.operators.baseline import attach_baseline, ranked, ratio_to_baseline_row

GROUP = ["ethnicity", "gender"]
STRATUM = ["ethnicity", "gender", "age"]
BASELINE = {"ethnicity": "white_nh", "gender": "Female"}
PER_100K = 100000.0


def _check_denominator(denominator: str) -> None:
    if denominator not in ("summed", "once"):
        raise ValueError("denominator must be 'summed' or 'once'")


def strict_window_sum(column: str, partition: Sequence[str]):
    """Window sum over ``partition``; null when any value in it is null."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    c = F.col(column)
    return F.when(F.count(c).over(w) == F.count(F.lit(1)).over(w), F.sum(c).over(w))


def strata(tidy: DataFrame, keys: Sequence[str] = STRATUM, denominator: str = "summed") -> DataFrame:
    """Deaths and population per stratum ``keys``.

    With ``"once"`` the population is the largest among the stratum's rows.
    """
    _check_denominator(denominator)
    pop = strict_sum("population") if denominator == "summed" else F.max("population")
    return tidy.groupBy(*keys).agg(
        strict_sum("deaths").cast("double").alias("deaths"), pop.cast("double").alias("population")
    )


def rates(
    tidy: DataFrame,
    by: Sequence[str] = GROUP,
    per: float = PER_100K,
    denominator: str = "summed",
    stratum: Sequence[str] = STRATUM,
) -> DataFrame:
    """``per * sum(deaths) / sum(population)`` per ``by``.

    With ``denominator="once"`` each stratum (``stratum`` keys, a superset of
    ``by``) contributes its population once.
    """
    _check_denominator(denominator)
    base = tidy if denominator == "summed" else strata(tidy, stratum, "once")
    agg = base.groupBy(*by).agg(
        strict_sum("deaths").cast("double").alias("deaths"),
        strict_sum("population").cast("double").alias("population"),
    )
    return agg.withColumn("death_rate", safe_ratio("deaths", "population", per))


def crude_rate_ratios(crude: DataFrame, baseline: dict = BASELINE, by: Sequence[str] = GROUP) -> DataFrame:
    """Crude rate over the baseline group's rate, labelled and ranked ascending."""
    out = ratio_to_baseline_row(crude, baseline, "death_rate", "relative_rate")
    out = out.withColumn("eth_gender", label(*by))
    out = ranked(out, "relative_rate", "eth_gender")
    return out.select(*by, "death_rate", "relative_rate", "eth_gender", "rank")


def population_structure(tidy: DataFrame, by: Sequence[str] = GROUP, axis: str = "age") -> DataFrame:
    """Population per stratum and its share of the group's population."""
    pops = tidy.groupBy(*by, axis).agg(strict_sum("population").cast("double").alias("population"))
    total = strict_window_sum("population", by)
    return pops.withColumn("prop_of_pop", safe_ratio(F.col("population"), total))


def mean_age(tidy: DataFrame, by: Sequence[str] = GROUP, axis: str = "age") -> DataFrame:
    """Population-weighted mean of ``axis`` per group; null when any age is null."""
    return tidy.groupBy(*by).agg(weighted_mean(axis, "population").alias("mean_age"))


def log_rates(age_rates: DataFrame, divisor: float = 1e6) -> DataFrame:
    """``log10(death_rate / divisor)``, null for a null or non-positive rate.

    The default divisor 1e6 on a rate per 100,000 gives ``log10(d/p) - 1``,
    the scale the source analysis plotted; ``divisor=1e5`` gives the log risk.
    """
    r = F.col("death_rate")
    return age_rates.withColumn(
        "log_death_rate", F.when(r > 0.0, F.log10(r / F.lit(float(divisor))))
    )


def pairwise_ratio(
    tidy: DataFrame,
    a: str = "black_nh",
    b: str = "white_nh",
    group: str = "ethnicity",
    by: Sequence[str] = ("gender",),
    axis: str = "age",
) -> DataFrame:
    """Rate of group ``a`` over group ``b`` per ``by`` and ``axis``.

    Rates are per person. Returns one row per (by, axis) where either group
    has a stratum, the two rates as columns named ``a`` and ``b``, their ratio
    and the strict mean of the ratio over each ``by`` group.
    """
    by = list(by)
    s = (
        tidy.where(F.col(group).isin(a, b))
        .groupBy(*by, axis, group)
        .agg(strict_sum("deaths").alias("deaths"), strict_sum("population").alias("population"))
        .withColumn("rate", safe_ratio("deaths", "population"))
    )
    wide = s.groupBy(*by, axis).agg(
        F.max(F.when(F.col(group) == a, F.col("rate"))).alias(a),
        F.max(F.when(F.col(group) == b, F.col("rate"))).alias(b),
    )
    wide = wide.withColumn("relative_mortality", safe_ratio(F.col(a), F.col(b)))
    w = Window.partitionBy(*by)
    rel = F.col("relative_mortality")
    avg = F.when(F.count(rel).over(w) == F.count(F.lit(1)).over(w), F.avg(rel).over(w))
    return wide.withColumn("avg_relative_mortality", avg).select(
        *by, axis, a, b, "relative_mortality", "avg_relative_mortality"
    )


def pairwise_summary(ratios: DataFrame, by: Sequence[str] = ("gender",)) -> DataFrame:
    """One row per ``by`` group with its mean ratio."""
    return ratios.select(*by, "avg_relative_mortality").distinct()


def stratum_relative_rates(
    tidy: DataFrame,
    by: Sequence[str] = GROUP,
    axis: str = "age",
    baseline: dict = BASELINE,
    within: Sequence[str] = (),
    denominator: str = "summed",
) -> DataFrame:
    """Per stratum: rate (per person) and its ratio to the baseline at the same ``axis``."""
    keys = [*within, *by, axis]
    s = strata(tidy, keys, denominator).withColumn("rate", safe_ratio("deaths", "population"))
    s = attach_baseline(s, [*within, axis], baseline, "rate", "baseline_rate")
    return s.withColumn("relative_rate", safe_ratio("rate", "baseline_rate"))


def age_matched_ratios(
    tidy: DataFrame,
    by: Sequence[str] = GROUP,
    axis: str = "age",
    baseline: dict = BASELINE,
    denominator: str = "summed",
) -> DataFrame:
    """Mean over ages of each stratum's rate relative to the baseline at that age.

    Ages weigh equally and a missing ratio makes the mean missing. Labelled
    ``ethnicity_gender`` and ranked ascending, nulls last.
    """
    s = stratum_relative_rates(tidy, by, axis, baseline, (), denominator)
    out = s.groupBy(*by).agg(strict_avg("relative_rate").alias("avg_rel_death_rate"))
    out = out.withColumn("eth_gender", label(*by))
    return ranked(out, "avg_rel_death_rate", "eth_gender").select(
        *by, "avg_rel_death_rate", "eth_gender", "rank"
    )


def area_age_matched_ratios(
    tidy: DataFrame,
    within: Sequence[str] = ("area_code",),
    by: Sequence[str] = GROUP,
    axis: str = "age",
    baseline: dict = BASELINE,
) -> DataFrame:
    """Age-matched ratio to the baseline within each ``within`` group."""
    s = stratum_relative_rates(tidy, by, axis, baseline, within)
    return s.groupBy(*within, *by).agg(
        strict_avg("relative_rate").alias("avg_rel_death_rate"),
        F.count(F.lit(1)).alias("n_ages"),
    )
