"""Cause-specific relative risks against a baseline group, and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.expressions import geometric_mean_parts, safe_ratio, strict_sum
from ratekit.operators.baseline import attach_baseline
from ratekit.plans.rates import BASELINE, GROUP

CAUSE = "icd_code"


def relative_risk(
    tidy: DataFrame,
    match_on: Sequence[str] = ("age", CAUSE),
    baseline: dict = BASELINE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Each row's ``deaths / population`` over the baseline's at the same keys.

    ``reference_risk`` is the baseline row's risk with equal ``within`` and
    ``match_on`` keys (nulls match nulls), null when there is none.
    """
    r = tidy.withColumn("death_risk", safe_ratio("deaths", "population"))
    r = attach_baseline(r, [*within, *match_on], baseline, "death_risk", "reference_risk")
    return r.withColumn("relative_risk", safe_ratio("death_risk", "reference_risk"))


def cause_prevalence(tidy: DataFrame, by: Sequence[str] = (*GROUP, CAUSE)) -> DataFrame:
    """Cause-specific deaths per person over all ages (called prevalence at source)."""
    return (
        tidy.groupBy(*by)
        .agg(
            strict_sum("deaths").cast("double").alias("deaths"),
            strict_sum("population").cast("double").alias("population"),
        )
        .withColumn("prevalence", safe_ratio("deaths", "population"))
    )


def disparity_summary(
    tidy: DataFrame,
    by: Sequence[str] = GROUP,
    cause: str = CAUSE,
    axis: str = "age",
    baseline: dict = BASELINE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Geometric mean over ages of the relative risk, beside the cause-specific rate.

    One aggregate computes both the geometric mean (nulls skipped, 0 when any
    risk is 0) and the prevalence, so the risk table is grouped only once.
    """
    keys = [*within, *by, cause]
    risks = relative_risk(tidy, (axis, cause), baseline, within)
    log_rel, avg_rel = geometric_mean_parts("relative_risk")
    return risks.groupBy(*keys).agg(
        log_rel.alias("log_rel"),
        avg_rel.alias("avg_rel"),
        safe_ratio(strict_sum("deaths"), strict_sum("population")).alias("prevalence"),
    )
