"""From current export lines to the tidy table of deaths and population.

The tidy grain is (ethnicity, gender, age, icd_code), optionally with area
and year kept as keys. Deaths add up over every dimension; population is
repeated on every cause row of a stratum, which the rate functions either
sum (as the source analysis does) or count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratekit.functions.expressions import clean_text, recode, strict_sum, to_int, to_number

TIDY_KEYS = ["ethnicity", "gender", "age", "icd_code"]
AREA_TIDY_KEYS = ["area_code", "year", *TIDY_KEYS]
MEASURES = ["deaths", "population"]
# Export columns that the tidy table is made from.
SOURCE_COLUMNS = [
    "hispanic_origin",
    "race",
    "gender",
    "single_year_ages_code",
    "icd_chapter_code",
    "deaths",
    "population",
]


def ethnicity_rule(origin: Column, race: Column) -> Column:
    """Origin and race into one ethnicity group.

    'Hispanic or Latino' -> hispanic; any other stated-or-unstated origin with
    race White -> white_nh, Black or African American -> black_nh; everything
    else, a null origin or race included, -> other.
    """
    return recode(
        [
            (origin == F.lit("Hispanic or Latino"), "hispanic"),
            (origin.isNotNull() & (race == F.lit("White")), "white_nh"),
            (origin.isNotNull() & (race == F.lit("Black or African American")), "black_nh"),
        ],
        default="other",
    )


def typed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim, recode and cast export data lines; drop lines with no population."""
    return all_typed_lines(lines, keep).where(F.col("population").isNotNull())


def all_typed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim, recode and cast export data lines, those without a population included.

    ``keep`` lists extra columns to carry: ``year`` (integer year from
    ``year_code``), or any text column, trimmed.
    """
    extra = []
    for k in keep:
        if k == "year":
            extra.append(to_int("year_code").alias("year"))
        else:
            extra.append(clean_text(k).alias(k))
    return lines.select(
        *extra,
        ethnicity_rule(clean_text("hispanic_origin"), clean_text("race")).alias("ethnicity"),
        clean_text("gender").alias("gender"),
        to_int("single_year_ages_code").alias("age"),
        clean_text("icd_chapter_code").alias("icd_code"),
        to_number("deaths").alias("deaths"),
        to_number("population").alias("population"),
    )


def tidy_counts(current_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sum deaths and population to the tidy grain (plus ``keep`` keys).

    ``current_lines`` are the distinct data lines of the current files. Nulls
    in a key form a group of their own; a sum with a null term is null. The
    aggregate runs partially on the map side, so the shuffle carries at most
    one row per key and map task.
    """
    keys = [*keep, *TIDY_KEYS]
    return (
        typed_lines(current_lines, keep)
        .groupBy(*keys)
        .agg(*[strict_sum(m).alias(m) for m in MEASURES])
        .select(*keys, *[F.col(m).cast("double").alias(m) for m in MEASURES])
    )


def area_tidy_counts(current_lines: DataFrame) -> DataFrame:
    """Tidy counts keeping ``area_code`` and integer ``year`` as keys."""
    return tidy_counts(current_lines, keep=["area_code", "year"])


def rollup_measures(tidy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum deaths and population to ``keys`` with the missing-is-contagious rule."""
    return tidy.groupBy(*keys).agg(*[strict_sum(m).alias(m) for m in MEASURES])
