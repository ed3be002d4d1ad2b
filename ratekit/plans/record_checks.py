"""Checks of every filed version of a death record for impossible or contradictory content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratekit.operators.joins import broadcast_if_small
from ratekit.plans.records import assign_chapters, utc_date
from ratekit.sources.tables import DEATH_RECORD_COLUMNS

MAX_BROADCAST_AREAS = 1_000_000
PREGNANCY_CHAPTER = "O00-O99"


def checked_versions(records: DataFrame, areas: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct versions with ``problems``, the sorted names of the checks they fail.

    A version above 1 needs the one just below it: a gap means a lost message.
    """
    known = broadcast_if_small(areas.select(F.col("area_code").alias("known_area")).distinct(), MAX_BROADCAST_AREAS)
    versions = records.select(*DEATH_RECORD_COLUMNS).distinct()
    below = F.lag("version").over(Window.partitionBy("record_id").orderBy("version"))
    rows = assign_chapters(versions.withColumn("below", below), "underlying_code", chapters)
    rows = rows.join(known, F.col("area_code") == F.col("known_area"), "left")
    outside = lambda c, *codes: F.col(c).isNotNull() & ~F.col(c).isin(*codes)
    gap = (F.col("version") > 1) & ~F.col("below").eqNullSafe(F.col("version") - 1)
    checks = {
        "age": F.col("age_years") < 0,
        "area": F.col("known_area").isNull(),
        "cause": F.col("underlying_code").isNotNull() & F.col("chapter_code").isNull(),
        "date": F.col("died_on") > utc_date(records.sparkSession, F.col("filed_at")),
        "origin": outside("hispanic_origin_code", "H1", "H2", "H9"),
        "pregnancy": (F.col("sex") == "M") & (F.col("chapter_code") == PREGNANCY_CHAPTER),
        "race": outside("race_code", "R1", "R2", "R3", "R4"),
        "sex": outside("sex", "F", "M", "U"),
        "version": (F.col("version") < 1) | gap,
    }
    failed = F.array_compact(F.array(*(F.when(failing, name) for name, failing in checks.items())))
    return rows.select(*DEATH_RECORD_COLUMNS, failed.alias("problems"))
