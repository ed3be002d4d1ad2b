"""Direct and indirect standardization against a standard or baseline population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.expressions import label, safe_ratio
from ratekit.operators.baseline import attach_baseline, ranked, ratio_to_baseline_row
from ratekit.operators.joins import broadcast_if_small
from ratekit.plans.rates import BASELINE, GROUP, PER_100K, STRATUM, strata

# The standard population is a reference table with one row per age; up to
# this many rows it is broadcast, beyond it the join shuffles on age.
MAX_STANDARD_ROWS = 10_000


def age_standardized_rates(
    tidy: DataFrame, standard: DataFrame, by: Sequence[str] = GROUP, per: float = PER_100K
) -> DataFrame:
    """Directly age-standardized rate per group.

    ``asr = per * sum(weight * rate) / sum(weight)`` over the standard ages; an
    age without a stratum counts with rate 0, a stratum with a null rate
    makes the result null. Strata outside the standard ages are ignored.
    """
    s = strata(tidy, [*by, "age"]).withColumn("rate", safe_ratio("deaths", "population"))
    std = broadcast_if_small(standard.select(F.col("age").alias("std_age"), "weight"), MAX_STANDARD_ROWS)
    total_weight = standard.select(F.sum("weight").cast("double")).scalar()
    matched = s.join(std, s["age"] == std["std_age"], "left")
    weighted = F.when(F.col("std_age").isNotNull(), F.col("weight").cast("double") * F.col("rate"))
    n_ages = F.count("std_age")
    out = matched.groupBy(*by).agg(
        F.when(n_ages == 0, F.lit(0.0)).when(F.count(weighted) == n_ages, F.sum(weighted)).alias("weighted"),
        n_ages.alias("n_ages"),
    )
    return out.select(*by, (F.lit(float(per)) * F.col("weighted") / total_weight).alias("asr"), "n_ages")


def asr_ratios(asr: DataFrame, baseline: dict = BASELINE, by: Sequence[str] = GROUP) -> DataFrame:
    out = ratio_to_baseline_row(asr, baseline, "asr", "relative_asr").withColumn("eth_gender", label(*by))
    return ranked(out, "relative_asr", "eth_gender").select(*by, "asr", "relative_asr", "eth_gender", "rank")


def excess_deaths(tidy: DataFrame, baseline: dict = BASELINE, by: Sequence[str] = GROUP) -> DataFrame:
    """Observed deaths beside those the baseline's age-specific rates predict.

    Only strata whose age has a baseline stratum with a rate count.
    """
    s = strata(tidy, [*by, "age"]).withColumn("rate", safe_ratio("deaths", "population"))
    s = attach_baseline(s, ["age"], baseline, "rate", "base_rate")
    used = F.col("base_rate").isNotNull()
    n = F.count(F.when(used, F.lit(1)))

    def guarded_sum(x):
        return F.when(n == 0, F.lit(0.0)).when(F.count(F.when(used, x)) == n, F.sum(F.when(used, x)))

    out = s.groupBy(*by).agg(
        guarded_sum(F.col("deaths")).cast("double").alias("observed"),
        guarded_sum(F.col("population") * F.col("base_rate")).cast("double").alias("expected"),
        n.alias("n_ages"),
    )
    return out.select(
        *by,
        "observed",
        "expected",
        (F.col("observed") - F.col("expected")).alias("excess"),
        safe_ratio("observed", "expected").alias("ratio"),
        "n_ages",
    )


__all__ = ["age_standardized_rates", "asr_ratios", "excess_deaths", "STRATUM"]
