"""Nowcast of recent deaths: known counts corrected for filings still to come.

Past months show how counts grow with delay. For each delay in months a growth factor
compares what months old enough had on file up to that delay with what they had a
month earlier. A recent month's known count times the factors of the delays it has not
reached yet estimates its final count (the chain-ladder method).

The reporting triangle has one row per month and delay, whatever the number of records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratekit.plans.records import first_filings, utc_date


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def growth_factors(triangle: DataFrame) -> DataFrame:
    """Growth still to come: (reached, growth), one row per age of a month.

    ``triangle`` has the known counts ``n`` by month (``reached``: the delay it has
    reached) and ``delay``. A delay without earlier counts has the factor 1.
    """
    months = triangle.groupBy("month", "reached").agg(F.sum("n").alias("total"))
    grid = months.withColumn("delay", F.explode(F.sequence(F.lit(0), F.col("reached"))))
    upto = Window.partitionBy("month").orderBy("delay")
    counts = (
        grid.join(triangle.select("month", "delay", "n"), ["month", "delay"], "left")
        .withColumn("filed", F.sum(F.coalesce("n", F.lit(0))).over(upto))
        .withColumn("before", F.lag("filed").over(upto))
    )
    before = F.sum("before")
    factors = counts.groupBy("delay").agg(F.when(before > 0, F.sum("filed") / before).otherwise(1.0).alias("factor"))
    later = Window.orderBy("delay").rowsBetween(1, Window.unboundedFollowing)  # one row per delay
    return factors.select(F.col("delay").alias("reached"), F.coalesce(F.product("factor").over(later), F.lit(1.0)).alias("growth"))


def nowcast_monthly_deaths(records: DataFrame, as_of: dt.date) -> DataFrame:
    """Known and estimated final deaths per month and area, as seen at the start of ``as_of`` (UTC).

    ``as_of`` is the first day of a month. Each record counts by its first filing, if
    death and filing lie before ``as_of``. The oldest month is taken as complete.
    """
    if as_of.day != 1:
        raise ValueError("as_of must be the first day of a month")
    filed_on = utc_date(records.sparkSession, F.col("filed_at"))
    known = (
        first_filings(records)
        .withColumn("filed_on", filed_on)
        .where((F.col("filed_on") < F.lit(as_of)) & (F.col("died_on") < F.lit(as_of)))
        .withColumn("month", F.trunc("died_on", "month"))
        .withColumn("delay", F.greatest(month_number(F.col("filed_on")) - month_number(F.col("month")), F.lit(0)))
        .withColumn("reached", F.lit(as_of.year * 12 + as_of.month - 1) - month_number(F.col("month")))
        .groupBy("month", "reached", "area_code", "delay")
        .agg(F.count("*").alias("n"))
    )
    growth = growth_factors(known.groupBy("month", "reached", "delay").agg(F.sum("n").alias("n")))
    areas = known.groupBy("month", "reached", "area_code").agg(F.sum("n").alias("known"))
    return areas.join(growth, "reached").select("month", "area_code", "known", (F.col("known") * F.col("growth")).alias("estimate"))
