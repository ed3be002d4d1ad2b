"""Jobs for the national analyses: rates, ratios, composition and risks.

Each job takes ``(spark, tables_dir)``, reads the landing tables there, and
returns the result DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.jobs.common import current_lines, load_tidy
from ratekit.operators.groups import nest_groups, write_by_group
from ratekit.operators.storage import stored
from ratekit.plans import composition, rates, recovery, release, risks
from ratekit.plans.quality import cause_lookup
from ratekit.plans.exports import current_slices
from ratekit.plans.tidy import SOURCE_COLUMNS, tidy_counts as tidy_of_lines
from ratekit.session import new_work_dir
from ratekit.sources import tables

TIDY_COLUMNS = ["ethnicity", "gender", "age", "icd_code", "deaths", "population"]


def tidy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the tidy table, store it under the shared folder and read it back.

    The write replaces the whole output, so a rerun after a stop yields the
    same table.
    """
    out = os.path.join(new_work_dir(spark, "tidy_counts"), "tidy")
    load_tidy(spark, tables_dir).select(*TIDY_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def recovered_tidy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tidy table with deaths of unstated origin or age shared out over its rows."""
    return recovery.recovered_tidy_counts(current_lines(spark, tables_dir, SOURCE_COLUMNS))


def crude_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rates(load_tidy(spark, tables_dir))


def crude_rates_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rates(load_tidy(spark, tables_dir), denominator="once")


def crude_rate_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    crude = rates.rates(load_tidy(spark, tables_dir))
    return rates.crude_rate_ratios(crude)


def population_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.population_structure(load_tidy(spark, tables_dir))


def mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.mean_age(load_tidy(spark, tables_dir))


def age_specific_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rates(load_tidy(spark, tables_dir), by=rates.STRATUM)


def age_specific_rates_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rates(load_tidy(spark, tables_dir), by=rates.STRATUM, denominator="once")


def log_rate_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    age = rates.rates(load_tidy(spark, tables_dir), by=rates.STRATUM)
    return rates.log_rates(age).select("ethnicity", "gender", "age", "death_rate", "log_death_rate")


def pairwise_rate_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.pairwise_ratio(load_tidy(spark, tables_dir))


def pairwise_ratio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratios = rates.pairwise_ratio(load_tidy(spark, tables_dir))
    return rates.pairwise_summary(ratios)


def age_matched_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.age_matched_ratios(load_tidy(spark, tables_dir))


def age_matched_ratios_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.age_matched_ratios(load_tidy(spark, tables_dir), denominator="once")


RISK_COLUMNS = ["ethnicity", "gender", "age", "icd_code", "death_risk", "reference_risk", "relative_risk"]


def cause_relative_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risks.relative_risk(load_tidy(spark, tables_dir)).select(*RISK_COLUMNS)


def cause_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risks.cause_prevalence(load_tidy(spark, tables_dir))


def disparity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: geometric-mean relative risk beside the cause-specific rate."""
    return risks.disparity_summary(load_tidy(spark, tables_dir))


def labelled_risks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative risks with cause names attached (one row per risk row and label)."""
    risk = risks.relative_risk(load_tidy(spark, tables_dir))
    # Repeated lines cannot add a name, so they need no de-duplication here.
    names = ["icd_chapter", "icd_chapter_code"]
    lookup = cause_lookup(current_slices(tables.mortality_export(spark, tables_dir), names, dedupe=False))
    joined = risk.join(lookup, risk["icd_code"] == lookup["icd_chapter_code"], "inner")
    return joined.select(
        F.col("icd_chapter").alias("icd_name"),
        risk["icd_code"],
        "ethnicity",
        "gender",
        "age",
        "relative_risk",
    )


def labelled_risk_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one folder per cause code, then read all folders back."""
    out = os.path.join(new_work_dir(spark, "risk_series"), "series")
    series = labelled_risks(spark, tables_dir)
    back = write_by_group(series, "icd_code", out)
    cols = ["icd_name", "icd_code", "ethnicity", "gender", "age", "relative_risk"]
    return back.select(*cols)


def risk_series_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = labelled_risks(spark, tables_dir)
    return nest_groups(
        series, ["icd_name", "icd_code"], ["ethnicity", "gender", "age", "relative_risk"], "series"
    )


def cause_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composition.cause_mix(load_tidy(spark, tables_dir))


def cause_mix_stack_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    mix = composition.cause_mix(load_tidy(spark, tables_dir))
    return composition.stack_bands(mix)


def grain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composition.grain_audit(load_tidy(spark, tables_dir))


def collapsed_cause_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composition.collapsed_cause_mix(load_tidy(spark, tables_dir))


def focus_cause_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    collapsed = composition.collapsed_cause_mix(load_tidy(spark, tables_dir))
    return composition.focus_share(collapsed)


def pooled_population_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composition.pooled_population_audit(load_tidy(spark, tables_dir))


def leading_causes_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composition.leading_causes(load_tidy(spark, tables_dir))


def disparity_release(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the tidy table and the disparity results made from it; return the account of all lines.

    Pass the ``root`` folder of earlier releases to add one there. ``release.read_released``
    reads the latest.
    """
    root = root or new_work_dir(spark, "disparity_releases")
    fates = stored(release.line_fates(tables.mortality_export(spark, tables_dir)), "line-fates")
    tidy = stored(tidy_of_lines(fates.where(F.col("fate") == "released")).select(*TIDY_COLUMNS), "released-tidy")
    results = {
        "tidy_counts": tidy,
        "crude_rate_ratios": rates.crude_rate_ratios(rates.rates(tidy)),
        "age_matched_ratios": rates.age_matched_ratios(tidy),
        "disparity_summary": risks.disparity_summary(tidy),
        "account": release.account(fates),
    }
    release.publish(spark, root, f"release-{uuid.uuid4().hex}", results)
    return release.read_released(spark, root, "account")
