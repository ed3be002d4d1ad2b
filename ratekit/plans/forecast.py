"""Death rates of coming years, from the common trend of a group's ages (Lee-Carter)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.expressions import age_band
from ratekit.plans.rates import GROUP, PER_100K


def project_rates(log_rates: np.ndarray, horizon: int) -> np.ndarray:
    """Log rates (age x year) carried on by ``horizon`` years.

    Each age keeps its mean. Around it, one trend common to all ages, which each age
    follows at its own strength, is fitted by least squares (the first singular vectors)
    and goes on at its average pace.
    """
    mean = log_rates.mean(axis=1, keepdims=True)
    strength, size, trend = np.linalg.svd(log_rates - mean, full_matrices=False)
    fitted = size[0] * np.outer(strength[:, 0], trend[0])
    pace = (fitted[:, -1:] - fitted[:, :1]) / (log_rates.shape[1] - 1)
    return mean + fitted[:, -1:] + pace * np.arange(1, horizon + 1)


def mortality_forecast(
    area_tidy: DataFrame, first_year: int = 2006, last_year: int = 2023, horizon: int = 10
) -> DataFrame:
    """Death rate of each group and age band in the ``horizon`` years after ``last_year``.

    A band needs people in every year from ``first_year``. The half death added to each
    count keeps years without deaths. Spark sums areas and ages; each group's fit then
    sees one row per band and year.
    """
    known = area_tidy.where(F.col("year").between(first_year, last_year) & (F.col("age") >= 0)).dropna(
        subset=[*GROUP, "deaths"]
    )
    yearly = (
        known.groupBy("area_code", "year", *GROUP, "age")
        .agg(F.sum("deaths").alias("deaths"), F.max("population").alias("population"))
        .groupBy(*GROUP, age_band("age").alias("age_band"), "year")
        .agg(F.sum("deaths").alias("deaths"), F.sum("population").alias("population"))
        .where((F.col("population") > 0) & (F.col("deaths") >= 0))
        .select(*GROUP, "age_band", "year", F.ln((F.col("deaths") + 0.5) / F.col("population")).alias("log_rate"))
    )

    def project(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="age_band", columns="year", values="log_rate")
        table = table.reindex(columns=range(first_year, last_year + 1)).dropna()
        rates = PER_100K * np.exp(project_rates(table.to_numpy(), horizon)) if len(table) else np.empty((0, horizon))
        years = np.arange(last_year + 1, last_year + horizon + 1)
        return pd.DataFrame(
            {
                **dict(zip(GROUP, key)),
                "age_band": np.repeat(table.index.to_numpy(), horizon),
                "year": np.tile(years, len(table)),
                "death_rate": rates.ravel(),
            }
        )

    return yearly.groupBy(*GROUP).applyInPandas(
        project, "ethnicity string, gender string, age_band int, year int, death_rate double"
    )
