"""Jobs for geographic, trend, standardization and model analyses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratekit.jobs.common import load_area_tidy, load_tidy
from ratekit.plans import cube, forecast, geography, life_tables as lt, models, significance, standardize, trends
from ratekit.session import new_work_dir
from ratekit.sources import tables

AREA_TIDY_SCHEMA = (
    "area_code string, ethnicity string, gender string, age int, icd_code string, "
    "deaths double, population double, year int"
)
AREA_TIDY_COLUMNS = ["area_code", "year", "ethnicity", "gender", "age", "icd_code", "deaths", "population"]


def area_tidy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the area tidy table, store it partitioned by year, and read it back.

    Year partitions let trend jobs prune to the years they need. Rows are dealt
    by year and area, so several tasks write a large year. Each run writes a new
    folder, so a rerun after a stop yields the same table.
    """
    out = os.path.join(new_work_dir(spark, "area_tidy"), "area_tidy")
    area = load_area_tidy(spark, tables_dir)
    area.repartition("year", "area_code").write.mode("overwrite").partitionBy("year").parquet(out)
    return spark.read.schema(AREA_TIDY_SCHEMA).parquet(out).select(*AREA_TIDY_COLUMNS)


def area_crude_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.area_crude_rates(load_area_tidy(spark, tables_dir))


def area_age_matched_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ratekit.plans.rates import area_age_matched_ratios as matched

    return matched(load_area_tidy(spark, tables_dir))


def state_disparity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.state_disparity_summary(load_area_tidy(spark, tables_dir), tables.areas(spark, tables_dir))


def urban_class_crude_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.urban_class_crude_rates(load_area_tidy(spark, tables_dir), tables.areas(spark, tables_dir))


def top_disparity_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.top_disparity_areas(load_area_tidy(spark, tables_dir))


def annual_crude_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.annual_crude_rates(load_area_tidy(spark, tables_dir))


def annual_rate_ratio_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    annual = trends.annual_crude_rates(load_area_tidy(spark, tables_dir))
    return trends.annual_ratio_changes(annual)


def rate_trend_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    annual = trends.annual_crude_rates(load_area_tidy(spark, tables_dir))
    return trends.log_rate_slopes(annual)


def cause_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Deaths and populations are summed from the same table, which is therefore stored.
    return trends.cause_trend(area_tidy_counts(spark, tables_dir))


def age_standardized_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize.age_standardized_rates(load_tidy(spark, tables_dir), tables.standard_population(spark, tables_dir))


def age_standardized_rate_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    asr = standardize.age_standardized_rates(load_tidy(spark, tables_dir), tables.standard_population(spark, tables_dir))
    return standardize.asr_ratios(asr)


def cause_specific_asr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directly age-standardized death rate per ethnicity, gender and cause.

    The cause-level counterpart of ``age_standardized_rates``: each cause's
    age-specific rates (cause deaths over the stratum population) weighted by
    the standard population, so causes compare across groups with different
    age structures.
    """
    by = ["ethnicity", "gender", "icd_code"]
    out = standardize.age_standardized_rates(
        load_tidy(spark, tables_dir), tables.standard_population(spark, tables_dir), by=by
    )
    return out


def standardized_mortality_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.standardized_mortality_ratios(load_area_tidy(spark, tables_dir))


def excess_deaths_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize.excess_deaths(load_tidy(spark, tables_dir))


def empirical_bayes_area_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.empirical_bayes_rates(load_area_tidy(spark, tables_dir))


def poisson_rate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fit_poisson_rates(load_tidy(spark, tables_dir))


def life_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life table of each ethnicity and gender by single year of age."""
    return lt.life_tables(load_area_tidy(spark, tables_dir))


def life_expectancy_gap_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years of the black-white life expectancy gap by gender, age and cause."""
    area_tidy = area_tidy_counts(spark, tables_dir)  # stored, as it is read twice
    return lt.life_expectancy_gap_by_cause(area_tidy, lt.life_tables(area_tidy))


def crude_rate_gap_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of each group's crude rate gap due to age structure and to death rates."""
    return lt.crude_rate_gap(life_tables(spark, tables_dir))


def mortality_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths, population and death rate for every subtotal a dashboard may ask for."""
    area_tidy = area_tidy_counts(spark, tables_dir)  # stored, as deaths and people are summed apart
    return cube.mortality_cube(area_tidy, tables.areas(spark, tables_dir))


def significant_area_disparities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas and causes in which a group's death rate differs from the baseline's by more than chance."""
    return significance.area_disparities(load_area_tidy(spark, tables_dir))


def mortality_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's death rates by age band in the ten years after the data end."""
    return forecast.mortality_forecast(load_area_tidy(spark, tables_dir))
