"""Trends over years: annual rates, ratio changes, log-linear slopes, cause trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import safe_ratio, strict_sum
from ratekit.operators.baseline import attach_baseline
from ratekit.operators.joins import null_safe_join
from ratekit.plans.rates import BASELINE, GROUP, PER_100K, rates


def annual_crude_rates(area_tidy: DataFrame) -> DataFrame:
    return rates(area_tidy, by=["year", *GROUP])


def annual_ratio_changes(annual: DataFrame, baseline: dict = BASELINE, by: Sequence[str] = GROUP) -> DataFrame:
    """Each year's rate over the baseline's that year, and the change from year - 1."""
    rel = attach_baseline(annual, ["year"], baseline, "death_rate", "baseline_rate").withColumn(
        "relative_rate", safe_ratio("death_rate", "baseline_rate")
    )
    w = Window.partitionBy(*by).orderBy(F.col("year").asc_nulls_first())
    prev_year = F.lag("year").over(w)
    prev_rel = F.lag("relative_rate").over(w)
    change = F.when(prev_year == F.col("year") - 1, F.col("relative_rate") - prev_rel)
    return rel.withColumn("change", change).select("year", *by, "relative_rate", "change")


def log_rate_slopes(annual: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """OLS slope of ln(rate) on year per group, and the implied annual change.

    Only years with a year and a positive rate count; fewer than two give
    null slope.
    """
    ok = F.col("year").isNotNull() & (F.col("death_rate") > 0.0)
    y = F.when(ok, F.ln("death_rate"))
    x = F.when(ok, F.col("year").cast("double"))
    out = annual.groupBy(*by).agg(
        F.count(F.when(ok, F.lit(1))).alias("n_years"),
        F.regr_slope(y, x).alias("raw_slope"),
    )
    slope = F.when(F.col("n_years") >= 2, F.col("raw_slope"))
    return out.select(*by, "n_years", slope.alias("slope")).withColumn("annual_change", F.exp("slope") - 1.0)


def cause_trend(area_tidy: DataFrame, per: float = PER_100K) -> DataFrame:
    """Deaths and rate of each cause per year, over the population counted once.

    A stratum (area, year, ethnicity, gender, age) counts its largest
    population once; a year's population sums its strata.
    """
    strata = area_tidy.groupBy("area_code", "year", "ethnicity", "gender", "age").agg(
        F.max("population").alias("population")
    )
    year_pop = strata.groupBy("year").agg(strict_sum("population").cast("double").alias("population"))
    deaths = area_tidy.groupBy("year", "icd_code").agg(strict_sum("deaths").cast("double").alias("deaths"))
    out = null_safe_join(deaths, year_pop, ["year"], "left")
    return out.withColumn("death_rate", safe_ratio("deaths", "population", per)).select(
        "year", "icd_code", "deaths", "population", "death_rate"
    )
