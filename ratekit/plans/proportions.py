"""Causes over-represented among a group's deaths, from death records without populations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.expressions import recode
from ratekit.operators.storage import stored

STRATUM = ["sex", "age_band"]


def proportionate_mortality(current: DataFrame) -> DataFrame:
    """Observed and expected deaths of each ethnicity and three-character cause, and their ratio.

    Expected deaths give each sex and age band of a group the share of causes that all
    groups' deaths have there. Records without an age or a cause don't count. After
    one count of records everything is bounded by groups, causes and bands.
    """
    origin, race = F.col("hispanic_origin_code"), F.col("race_code")
    stated = origin.isNotNull()
    ethnicity = recode(
        [(origin == "H1", "hispanic"), (stated & (race == "R1"), "white_nh"), (stated & (race == "R2"), "black_nh")], default="other"
    )
    counts = (
        current.dropna(subset=["age_years", "underlying_code"])
        .groupBy(
            ethnicity.alias("ethnicity"),
            F.substring("underlying_code", 1, 3).alias("cause"),
            "sex",
            F.greatest(F.lit(0), F.least(F.lit(9), F.floor(F.col("age_years") / 10))).alias("age_band"),
        )
        .agg(F.count("*").alias("n"))
    )
    counts = stored(counts, "cause-counts")
    groups = counts.groupBy("ethnicity", *STRATUM).agg(F.sum("n").alias("group_deaths"))
    everyone = counts.groupBy(*STRATUM).agg(F.sum("n").alias("all_deaths"))
    causes = counts.groupBy("cause", *STRATUM).agg(F.sum("n").alias("cause_deaths"))
    share = F.col("group_deaths") * F.col("cause_deaths") / F.col("all_deaths")
    expected = groups.join(everyone, STRATUM).join(causes, STRATUM).groupBy("ethnicity", "cause").agg(F.sum(share).alias("expected"))
    observed = counts.groupBy("ethnicity", "cause").agg(F.sum("n").alias("observed"))
    return (
        expected.join(observed, ["ethnicity", "cause"], "left")
        .withColumn("observed", F.coalesce("observed", F.lit(0)).cast("bigint"))
        .select("ethnicity", "cause", "observed", "expected", (F.col("observed") / F.col("expected")).alias("pmr"))
    )
