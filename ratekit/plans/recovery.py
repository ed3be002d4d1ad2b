"""Deaths of unstated origin or age, shared out over the tidy table.

The export gives no population for such deaths, so the tidy table drops them and
every rate made from it is too low. Here they return: each goes to the rows it could
belong to, in proportion to the deaths already known there.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.functions.expressions import strict_sum
from ratekit.plans.tidy import TIDY_KEYS, all_typed_lines

UNSTATED = "Not Stated"


def recovered_tidy_counts(current_lines: DataFrame) -> DataFrame:
    """The tidy table with ``adjusted_deaths``, its deaths plus its share of the lost ones.

    A lost line has deaths but no population. It fits rows of its gender and cause, of
    its age unless that is null, and of its ethnicity unless its origin is unstated.
    Rows without deaths take nothing; what no row can take stays lost. One aggregate
    reads the lines; the windows run on its result, one row per group, age and cause.
    """
    lost = F.col("population").isNull()
    cells = (
        all_typed_lines(current_lines, ["hispanic_origin"])
        .where(~lost | (F.col("deaths") > 0))
        .withColumns(
            {
                "lost": lost,
                "any_ethnicity": lost & F.coalesce(F.col("hispanic_origin") == UNSTATED, F.lit(False)),
                "any_age": lost & F.col("age").isNull(),
            }
        )
        .groupBy(*TIDY_KEYS, "lost", "any_ethnicity", "any_age")
        .agg(strict_sum("deaths").alias("deaths"), F.sum("population").alias("population"))
    )
    taking = F.when(~F.col("lost") & (F.col("deaths") > 0), F.col("deaths"))
    gain = F.lit(0.0)  # lost deaths per known death
    for any_ethnicity, any_age in product((False, True), repeat=2):
        free = {"ethnicity": any_ethnicity, "age": any_age}
        matched = [key for key in TIDY_KEYS if not free.get(key)]
        fitting = Window.partitionBy(*matched)
        of_kind = F.col("lost") & (F.col("any_ethnicity") == any_ethnicity) & (F.col("any_age") == any_age)
        pool = F.sum(F.when(of_kind, F.col("deaths"))).over(fitting)
        gain += F.coalesce(pool / F.sum(taking).over(fitting), F.lit(0.0))
    return (
        cells.withColumn("adjusted_deaths", F.col("deaths") + F.coalesce(taking, F.lit(0.0)) * gain)
        .where(~F.col("lost"))
        .select(*TIDY_KEYS, *[F.col(c).cast("double").alias(c) for c in ("deaths", "population", "adjusted_deaths")])
    )
