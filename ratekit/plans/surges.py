"""Outbreaks: the weeks in which a cause of death most exceeded its usual share of an area's deaths.

This is a temporal scan statistic. Every window of up to MAX_WEEKS weeks is compared
with what the area's deaths from all causes suggest for it; the window with the highest
log likelihood ratio is the surge. An area's busy weeks alone thus raise no alarm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_WEEKS = 8


def _surplus(part: Column, expected: Column) -> Column:
    """``part * ln(part / expected)``, 0 for a part of 0."""
    return F.when(part > 0, part * F.ln(part / expected)).otherwise(0.0)


def cause_surges(records: DataFrame, max_weeks: int = MAX_WEEKS) -> DataFrame:
    """The strongest surge of each area and chapter that has one.

    ``records`` has area_code, died_on and chapter_code; rows without a chapter do not
    count. Ties go to the shortest window, then the earliest. Weeks start on Monday. A
    window that starts in a week without deaths of the chapter is never best, so
    windows start only where such deaths are. Records are counted by week first;
    windows and the join see at most one row per area, chapter and week.
    """
    week = F.date_trunc("week", "died_on").cast("date")
    weekly = (
        records.where(F.col("chapter_code").isNotNull())
        .groupBy("area_code", "chapter_code", week.alias("first_week"))
        .agg(F.count("*").alias("n"))
    )

    def sums(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        """Deaths in windows of each length from each week on, and in all weeks."""
        rows = Window.partitionBy(*keys)
        ahead = rows.orderBy(F.unix_date("first_week"))
        windows = F.array(*[F.sum("n").over(ahead.rangeBetween(0, 7 * k)) for k in range(max_weeks)])
        return counts.select(*keys, "first_week", windows.alias(name), F.sum("n").over(rows).alias(f"{name}_total"))

    every = weekly.groupBy("area_code", "first_week").agg(F.sum("n").alias("n"))
    scanned = (
        sums(weekly, ["area_code", "chapter_code"], "cause")
        .join(sums(every, ["area_code"], "area"), ["area_code", "first_week"])
        .select("*", F.posexplode(F.arrays_zip("cause", "area")).alias("at", "window"))
        .select(
            "area_code",
            "chapter_code",
            "first_week",
            (F.col("at") + 1).alias("n_weeks"),
            F.col("window.cause").alias("deaths"),
            (F.col("cause_total") * F.col("window.area") / F.col("area_total")).alias("expected"),
            F.col("cause_total").alias("total"),
        )
        .where(F.col("deaths") > F.col("expected"))
    )
    rest = F.col("total") - F.col("deaths")
    score = _surplus(F.col("deaths"), F.col("expected")) + _surplus(rest, F.col("total") - F.col("expected"))
    order = F.struct("score", -F.col("n_weeks"), -F.unix_date("first_week"))
    best = F.max_by(F.struct("first_week", "n_weeks", "deaths", "expected", "score"), order)
    return scanned.withColumn("score", score).groupBy("area_code", "chapter_code").agg(best.alias("best")).select(
        "area_code", "chapter_code", "best.*"
    )
