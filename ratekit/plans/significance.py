"""Disparities between groups that chance does not explain, among many areas and causes.

Within each stratum of year, gender and age, a cause's deaths would fall on two groups
in proportion to their populations if their rates were equal. The surplus of one group,
summed over strata and divided by its standard deviation, is the Mantel-Haenszel score.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import safe_ratio
from ratekit.operators.storage import stored

COMPARED = ("hispanic", "black_nh", "other")


def significant_scores(scores: DataFrame, score: str, false_share: float) -> float:
    """Smallest absolute ``score`` that counts if at most ``false_share`` of those that do may be chance.

    This is the Benjamini-Hochberg rule for normal scores. The limit for the number
    that pass is lowered until as many pass as it assumes; each step is one count, so
    no task ranks all rows. Infinity when none passes.
    """
    total = passing = scores.count()
    while passing:
        limit = -NormalDist().inv_cdf(false_share * passing / total / 2)
        left = scores.where(F.abs(score) >= limit).count()
        if left == passing:
            return limit
        passing = left
    return float("inf")


def area_disparities(area_tidy: DataFrame, baseline: str = "white_nh", false_share: float = 0.05) -> DataFrame:
    """Deaths of each area, group and cause against those expected at equal rates.

    Rows with a null take no part, nor do strata where either group has no population.
    ``rate_ratio`` is the Mantel-Haenszel ratio over strata, null when the baseline
    group has no deaths. ``significant`` holds the share of false findings among all
    areas, groups and causes at ``false_share``.
    """
    stratum = Window.partitionBy("area_code", "year", "gender", "age")
    population_of = lambda group: F.max(F.when(F.col("ethnicity") == group, F.col("population"))).over(stratum)
    group = F.explode(F.array(*[F.struct(F.lit(g).alias("name"), F.col(f"_{g}").alias("population")) for g in COMPARED]))
    n, m = F.col("group.population"), F.col("base_population")
    own = F.col("ethnicity") == F.col("group.name")
    a = F.when(own, F.col("deaths")).otherwise(0.0)
    b = F.when(own, 0.0).otherwise(F.col("deaths"))
    sums = (
        area_tidy.dropna()
        .withColumns({"base_population": population_of(baseline)} | {f"_{g}": population_of(g) for g in COMPARED})
        .where(m > 0)
        .withColumn("group", group)
        .where((n > 0) & (own | (F.col("ethnicity") == baseline)))
        .groupBy("area_code", F.col("group.name").alias("ethnicity"), "icd_code")
        .agg(
            F.sum(a).alias("deaths"),
            F.sum((a + b) * n / (n + m)).alias("expected"),
            F.sum((a + b) * n * m / ((n + m) * (n + m))).alias("variance"),
            safe_ratio(F.sum(a * m / (n + m)), F.sum(b * n / (n + m))).alias("rate_ratio"),
        )
        .where(F.col("variance") > 0)
        .withColumn("score", (F.col("deaths") - F.col("expected")) / F.sqrt("variance"))
    )
    scores = stored(sums, "area-disparities")
    limit = significant_scores(scores, "score", false_share)
    return scores.select(
        "area_code", "ethnicity", "icd_code", "deaths", "expected", "rate_ratio",
        (F.abs("score") >= limit).alias("significant"),
    )
