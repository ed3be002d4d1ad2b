"""Jobs that apply each general table verb to the landing and tidy tables.

The analyses are composed of a small set of verbs (projections, filters,
strict sums and means, null-safe joins, window totals, pivots, recodes,
label/code checks, per-group functions). Each job here runs one verb over
the whole current export or the tidy table built from it, so every verb can
be run, checked and timed on its own at full size. Every input after the
tidy aggregation is bounded by groups x ages x causes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.expressions import clean_text, geometric_mean_parts, label, safe_ratio, to_number
from ratekit.jobs.common import current_lines, load_tidy
from ratekit.operators import verbs
from ratekit.operators.groups import apply_by_group
from ratekit.operators.joins import natural_left_join, null_safe_join
from ratekit.plans import rates, risks
from ratekit.plans.composition import EXTERNAL_CODE
from ratekit.plans.quality import code_lookups, code_pair_check
from ratekit.plans.tidy import SOURCE_COLUMNS, ethnicity_rule, typed_lines
from ratekit.session import ship_library_code
from ratekit.sources import tables
from ratekit.sources.tables import LABEL_CODE_PAIRS

ship_library_code()

# The four groups the ethnicity rule produces, in column order for wide tables.
ETHNICITY_LEVELS = ["black_nh", "hispanic", "other", "white_nh"]

ANALYSIS_COLUMNS = [
    "area_code",
    "year_code",
    "hispanic_origin",
    "race",
    "gender",
    "single_year_ages_code",
    "icd_chapter_code",
    "deaths",
    "population",
]


def _age_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rates(load_tidy(spark, tables_dir), by=rates.STRATUM)


# Projections and filters.


def export_analysis_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current data lines reduced to the columns the analyses read, in analysis order."""
    return current_lines(spark, tables_dir, ANALYSIS_COLUMNS).select(*ANALYSIS_COLUMNS)


def typed_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current data lines renamed to analysis names, recoded and cast; no-population lines dropped."""
    return typed_lines(current_lines(spark, tables_dir, ANALYSIS_COLUMNS), keep=["area_code", "year"])


def unparsed_population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current data lines whose population is not a number (the tidy table drops them and their deaths)."""
    lines = current_lines(spark, tables_dir, ["area_code", "year_code", "deaths", "population"])
    return lines.where(to_number("population").isNull())


def baseline_age_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-specific rates of the baseline group (ethnicity and gender both equal to the baseline's)."""
    base = rates.BASELINE
    age = _age_rates(spark, tables_dir)
    return age.where((F.col("ethnicity") == base["ethnicity"]) & (F.col("gender") == base["gender"]))


def pairwise_group_age_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-specific rates of the two groups the pairwise comparison uses."""
    age = _age_rates(spark, tables_dir)
    return age.where(F.col("ethnicity").isin("black_nh", "white_nh"))


# Joins and baseline ratios.


def age_rate_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stratum's rate over the baseline group's rate at the same age."""
    s = rates.stratum_relative_rates(load_tidy(spark, tables_dir))
    return s.select("ethnicity", "gender", "age", "rate", "baseline_rate", "relative_rate")


def cause_risks_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cause risks beside the baseline group's, joined on all columns that both tables have.

    Same result as ``cause_relative_risk``, which finds the baseline with a window.
    """
    risk = load_tidy(spark, tables_dir).select(
        *rates.STRATUM, risks.CAUSE, safe_ratio("deaths", "population").alias("death_risk")
    )
    of_baseline = [F.col(c) == F.lit(v) for c, v in rates.BASELINE.items()]
    reference = risk.where(of_baseline[0] & of_baseline[1]).select(
        "age", risks.CAUSE, F.col("death_risk").alias("reference_risk")
    )
    return natural_left_join(risk, reference).withColumn("relative_risk", safe_ratio("death_risk", "reference_risk"))


def disparity_summary_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disparity summary as two aggregates joined on three keys (nulls match).

    Same result as the fused single-aggregate version; kept for users who
    build the two summaries separately and join them.
    """
    tidy = load_tidy(spark, tables_dir)
    keys = [*rates.GROUP, risks.CAUSE]
    log_rel, avg_rel = geometric_mean_parts("relative_risk")
    means = risks.relative_risk(tidy).groupBy(*keys).agg(log_rel.alias("log_rel"), avg_rel.alias("avg_rel"))
    prevalence = risks.cause_prevalence(tidy).select(*keys, "prevalence")
    joined = null_safe_join(means, prevalence, keys, "left")
    return joined.select(*keys, "log_rel", "avg_rel", "prevalence")


# Aggregations.


def group_death_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths and population per ethnicity and gender; a null term makes a sum null."""
    return verbs.group_sum(load_tidy(spark, tables_dir), rates.GROUP, ["deaths", "population"])


def tidy_rows_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidy rows per ethnicity and gender, as ``n``."""
    return load_tidy(spark, tables_dir).groupBy(*rates.GROUP).agg(F.count(F.lit(1)).alias("n"))


def export_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of every code column of the current lines, a null code counted as a value."""
    lines = current_lines(spark, tables_dir, [code for _, code in LABEL_CODE_PAIRS])
    return lines.agg(*[verbs.count_distinct_values(code).alias(f"n_{code}") for _, code in LABEL_CODE_PAIRS])


def key_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines and the number of distinct tidy key combinations among them."""
    typed = typed_lines(current_lines(spark, tables_dir, SOURCE_COLUMNS))
    return typed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        verbs.count_distinct_values("ethnicity", "gender", "age", "icd_code").alias("n_combinations"),
    )


def mean_age_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age-specific rate per group: strict (null if any age is null) and over present ages."""
    age = _age_rates(spark, tables_dir)
    strict = verbs.group_mean(age, rates.GROUP, "death_rate").withColumnRenamed("death_rate", "mean_rate")
    present = verbs.group_mean(age, rates.GROUP, "death_rate", skip_nulls=True).withColumnRenamed(
        "death_rate", "mean_rate_present"
    )
    return null_safe_join(strict, present, rates.GROUP, "inner")


# Windows, ranking and sorting.


def stratum_death_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tidy row with its stratum's total deaths (null when any cause row is null)."""
    return verbs.window_total(load_tidy(spark, tables_dir), rates.STRATUM, "deaths", "stratum_deaths")


def group_rate_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-specific rates with each group's position when groups are ordered by their median rate."""
    age = _age_rates(spark, tables_dir).withColumn("eth_gender", label(*rates.GROUP))
    ranked = verbs.rank_categories(age, "eth_gender", "death_rate")
    return ranked.select("ethnicity", "gender", "age", "death_rate", "eth_gender", "position")


def sorted_tidy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tidy table in key order, nulls last (a distributed range sort)."""
    return verbs.sort_rows(load_tidy(spark, tables_dir), [*rates.STRATUM, "icd_code"])


# Reshaping.


def age_rates_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-specific rates with one column per ethnicity; a duplicate cell raises an error."""
    age = _age_rates(spark, tables_dir)
    wide = verbs.pivot_wide(age, ["gender", "age"], "ethnicity", "death_rate", ETHNICITY_LEVELS)
    return wide


# Recodes, text to number and label checks.


def ethnicity_recode_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (origin, race) combination of the current lines, its ethnicity group and line count."""
    lines = current_lines(spark, tables_dir, ["hispanic_origin", "race"]).select(
        clean_text("hispanic_origin").alias("hispanic_origin"), clean_text("race").alias("race")
    )
    return lines.groupBy("hispanic_origin", "race").agg(
        ethnicity_rule(F.col("hispanic_origin"), F.col("race")).alias("ethnicity"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def cause_group_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cause code with its two-way group (external or other); a null code gets no group."""
    codes = load_tidy(spark, tables_dir).select("icd_code").distinct()
    group = verbs.recode_binary(F.col("icd_code") == F.lit(EXTERNAL_CODE), "External causes", "Other causes")
    return codes.withColumn("cause_group", group)


def export_number_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure column of the current lines: lines, values read as numbers, values that are not."""
    lines = current_lines(spark, tables_dir, ["deaths", "population"])
    parts = []
    for measure in ("deaths", "population"):
        parsed = F.count(to_number(measure))
        parts += [parsed.alias(f"{measure}_numbers")]
    counts = lines.agg(F.count(F.lit(1)).alias("n_lines"), *parts)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col("n_lines").alias("n_lines"),
                F.col(f"{m}_numbers").alias("n_numbers"),
                (F.col("n_lines") - F.col(f"{m}_numbers")).alias("n_not_numbers"),
            )
            for m in ("deaths", "population")
        ]
    )
    return counts.select(F.inline(rows))


def cause_code_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether cause names and cause codes of the current lines map one-to-one (nulls as values)."""
    codes = ["icd_chapter", "icd_chapter_code"]
    return verbs.check_one_to_one(current_lines(spark, tables_dir, codes), *codes)


def pair_check_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label/code check of every coded column, with a sentence stating the finding."""
    checks = code_pair_check(code_lookups(tables.mortality_export(spark, tables_dir)))
    verdict = F.when(F.col("one_to_one"), F.lit("map one-to-one")).otherwise(F.lit("do not map one-to-one"))
    message = verbs.concat_text(F.col("pair"), F.lit("labels and codes"), verdict)
    return checks.withColumn("message", message)


# A caller's function per group.


def _log_rate_slope(pdf: pd.DataFrame) -> pd.DataFrame:
    positive = pdf[(pdf["death_rate"] > 0) & pdf["age"].notna()]
    slope = None
    if positive["age"].nunique() >= 2:
        x = positive["age"].to_numpy(dtype=float)
        y = np.log10(positive["death_rate"].to_numpy(dtype=float))
        slope = float(np.polyfit(x, y, 1)[0])
    return pd.DataFrame(
        {
            "ethnicity": [pdf["ethnicity"].iloc[0]],
            "gender": [pdf["gender"].iloc[0]],
            "n_ages": [int(len(positive))],
            "log_rate_slope": [slope],
        }
    )


def age_rate_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the least-squares slope of log10 rate on age (a pandas function per group).

    Ages with a positive rate enter the fit; ``n_ages`` counts them and the
    slope is null with fewer than two.

    Each group holds one row per age of an already aggregated table, so a
    group is small whatever the input size.
    """
    age = _age_rates(spark, tables_dir).select("ethnicity", "gender", "age", "death_rate")
    schema = "ethnicity string, gender string, n_ages bigint, log_rate_slope double"
    return apply_by_group(age, rates.GROUP, _log_rate_slope, schema)
