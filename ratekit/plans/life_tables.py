"""Period life tables, and what drives a gap between two groups.

A life table turns age-specific death rates into the number of survivors and the
life expectancy at every age. Two decompositions build on it: years of a life
expectancy gap by age and cause, and a crude rate gap by structure and rates.

Everything after the first aggregate has at most one row per group, age and cause,
so windows and joins here stay small whatever the input's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import safe_ratio
from ratekit.operators.joins import null_safe_join
from ratekit.plans.rates import BASELINE, GROUP, PER_100K

LAST_AGE = 100
RADIX = 100_000.0


def countable_rows(area_tidy: DataFrame) -> DataFrame:
    """Rows of known group, deaths and age, which life tables count."""
    return area_tidy.where(F.col("age").between(0, LAST_AGE)).dropna(subset=[*GROUP, "deaths"])


def age_totals(area_tidy: DataFrame) -> DataFrame:
    """Deaths and population of each group at every age from 0 to LAST_AGE, 0 where it has none.

    The population of an area, year, group and age repeats on its causes, so the
    largest counts, once.
    """
    strata = (
        countable_rows(area_tidy)
        .groupBy("area_code", "year", *GROUP, "age")
        .agg(F.sum("deaths").alias("deaths"), F.max("population").alias("population"))
    )
    seen = strata.groupBy(*GROUP, "age").agg(F.sum("deaths").alias("deaths"), F.sum("population").alias("population"))
    grid = seen.select(*GROUP).distinct().withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(LAST_AGE))))
    total = lambda c: F.coalesce(c, F.lit(0.0)).cast("double").alias(c)
    return grid.join(seen, [*GROUP, "age"], "left").select(*GROUP, "age", total("deaths"), total("population"))


def life_tables(area_tidy: DataFrame) -> DataFrame:
    """Life table of each group by single year of age.

    A death rate m gives the death probability m / (1 + m / 2), at most 1; nobody
    survives the last age, which takes 1 / m years on average. Without a death rate at
    the last age no life expectancy of the group is known.
    """
    group = Window.partitionBy(*GROUP)
    younger = group.orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    from_here = group.orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate, last = F.col("death_rate"), F.col("age") == LAST_AGE
    survivors = F.col("survivors")
    years = F.when(last, safe_ratio(survivors, rate)).otherwise(survivors * (2 - F.col("death_probability")) / 2)
    closed = F.max(F.when(last, rate)).over(group) > 0
    return (
        age_totals(area_tidy)
        .withColumn("death_rate", F.coalesce(safe_ratio("deaths", "population"), F.lit(0.0)))
        .withColumn("death_probability", F.when(last, 1.0).otherwise(F.least(F.lit(1.0), rate / (1 + rate / 2))))
        .withColumn("survivors", RADIX * F.coalesce(F.product(1 - F.col("death_probability")).over(younger), F.lit(1.0)))
        .withColumn("years_left", F.sum(years).over(from_here))
        .withColumn("life_expectancy", F.when(closed, safe_ratio("years_left", survivors)))
        .drop("years_left")
    )


def life_expectancy_gap_by_cause(
    area_tidy: DataFrame, tables: DataFrame, first: str = "white_nh", second: str = "black_nh"
) -> DataFrame:
    """Years that each age and cause add to the second group's life expectancy over the first's.

    An age's years are shared among causes in proportion to the differences of their
    death rates. The years of a gender sum to its gap at birth. ``tables`` are the
    life tables of ``area_tidy``.
    """
    of = lambda name, c: F.max(F.when(F.col("ethnicity") == name, F.col(c)))
    both = (
        tables.where(F.col("ethnicity").isin(first, second))
        .groupBy("gender", "age")
        .agg(
            F.count("*").alias("groups"),
            (of(first, "survivors") / RADIX * (of(second, "life_expectancy") - of(first, "life_expectancy"))).alias("lead"),
            (of(second, "death_rate") - of(first, "death_rate")).alias("rate_gap"),
            of(first, "population").alias("first_population"),
            of(second, "population").alias("second_population"),
        )
        .where(F.col("groups") == 2)
    )
    next_lead = F.when(F.col("age") == LAST_AGE, 0.0).otherwise(F.lead("lead").over(Window.partitionBy("gender").orderBy("age")))
    ages = both.withColumn("age_years", F.col("lead") - next_lead).drop("groups", "lead")
    deaths = lambda name: F.sum(F.when(F.col("ethnicity") == name, F.col("deaths")))
    causes = (
        countable_rows(area_tidy)
        .where(F.col("ethnicity").isin(first, second))
        .groupBy("gender", "age", "icd_code")
        .agg(deaths(first).alias("first_deaths"), deaths(second).alias("second_deaths"))
    )
    rate = lambda side: F.coalesce(safe_ratio(f"{side}_deaths", f"{side}_population"), F.lit(0.0))
    share = F.coalesce(safe_ratio(rate("second") - rate("first"), "rate_gap"), F.lit(0.0))
    return causes.join(ages, ["gender", "age"]).select("gender", "age", "icd_code", (F.col("age_years") * share).alias("years"))


def crude_rate_gap(tables: DataFrame, baseline: dict = BASELINE) -> DataFrame:
    """Split each group's crude rate gap to the baseline into age structure and death rates.

    Where one side has nobody of an age, the other side's rate stands in for it, so
    that age counts as structure only. Both parts sum to the gap.
    """
    is_baseline = F.lit(True)
    for column, value in baseline.items():
        is_baseline &= F.col(column) == value
    whole = F.sum("population").over(Window.partitionBy(*GROUP))
    rates = tables.select(
        *GROUP, "age", "population", F.col("death_rate").alias("r"), safe_ratio("population", whole).alias("s"), is_baseline.alias("is_baseline")
    )
    base = rates.where("is_baseline").select("age", *(F.col(c).alias(f"base_{c}") for c in ("population", "r", "s")))
    r = F.when(F.col("population") == 0, F.coalesce("base_r", "r")).otherwise(F.col("r"))
    r0 = F.when(F.col("base_population") == 0, F.col("r")).otherwise(F.col("base_r"))
    paired = null_safe_join(rates.where("NOT is_baseline"), base, ["age"]).withColumns({"r": r, "r0": r0}).withColumn("s0", F.col("base_s"))
    per = lambda x: PER_100K * F.sum(x)
    return paired.groupBy(*GROUP).agg(
        per(F.col("s") * F.col("r")).alias("crude_rate"),
        per(F.col("s") * F.col("r") - F.col("s0") * F.col("r0")).alias("gap"),
        per((F.col("s") - F.col("s0")) * (F.col("r") + F.col("r0")) / 2).alias("structure_part"),
        per((F.col("r") - F.col("r0")) * (F.col("s") + F.col("s0")) / 2).alias("rate_part"),
    )
