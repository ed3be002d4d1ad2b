"""Checks on the export's codes and columns: lookups, one-to-one tests,
cross-tabs, column profiles and line validation.

Label/code checks stack the coded columns into a long ``(pair, label, code)``
form and aggregate it; partial aggregation keeps the shuffle to one row per
distinct value and map task, so the cost grows with the number of distinct
codes, not with the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratekit.functions.expressions import clean_text
from ratekit.operators.joins import broadcast_if_small
from ratekit.plans.exports import data_lines
from ratekit.sources.tables import LABEL_CODE_PAIRS

CROSSTAB_PAIRS = (
    ("hispanic_origin", "hispanic_origin_code"),
    ("race", "race_code"),
    ("gender", "gender_code"),
    ("icd_chapter", "icd_chapter_code"),
)


# Largest list of known chapter codes that is broadcast.
MAX_CHAPTERS = 100_000


def long_pairs(lines: DataFrame, pairs: Sequence[tuple[str, str]] = LABEL_CODE_PAIRS) -> DataFrame:
    """Stack label/code columns into rows ``(pair, label, code)``, values trimmed."""
    items = [
        F.struct(F.lit(lab).alias("pair"), clean_text(lab).alias("label"), clean_text(code).alias("code"))
        for lab, code in pairs
    ]
    return lines.select(F.inline(F.array(*items)))


def code_lookups(landing: DataFrame, pairs: Sequence[tuple[str, str]] = LABEL_CODE_PAIRS) -> DataFrame:
    """Distinct (label, code) pairs of every coded column, nulls included.

    Repeated lines cannot add a pair, so no de-duplication pass is needed.
    """
    return long_pairs(data_lines(landing, dedupe=False), pairs).distinct()


def code_pair_check(lookups: DataFrame) -> DataFrame:
    """Per pair: distinct labels, codes, pairs, and whether they map one-to-one.

    A null label or code counts as a value of its own.
    """
    out = lookups.groupBy("pair").agg(
        F.count_distinct(F.struct("label")).alias("n_labels"),
        F.count_distinct(F.struct("code")).alias("n_codes"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    return out.withColumn(
        "one_to_one", (F.col("n_labels") == F.col("n_codes")) & (F.col("n_codes") == F.col("n_pairs"))
    )


def cause_lookup(current_lines: DataFrame) -> DataFrame:
    """Distinct (icd_chapter, icd_chapter_code), trimmed, both present."""
    return (
        current_lines.select(
            clean_text("icd_chapter").alias("icd_chapter"), clean_text("icd_chapter_code").alias("icd_chapter_code")
        )
        .where(F.col("icd_chapter").isNotNull() & F.col("icd_chapter_code").isNotNull())
        .distinct()
    )


def label_code_crosstab(landing: DataFrame, pairs: Sequence[tuple[str, str]] = CROSSTAB_PAIRS) -> DataFrame:
    """Distinct data lines per (label, code) for every observed label and code.

    Combinations never seen together get 0; a null label or code counts in no
    cell. Lines are counted per combination first; the levels of the grid come
    from those counts and are combined per pair on the executors.
    """
    lines = data_lines(landing, columns=[c for pair in pairs for c in pair])
    counts = long_pairs(lines, pairs).groupBy("pair", "label", "code").agg(F.count(F.lit(1)).alias("n"))
    labels = counts.where(F.col("label").isNotNull()).select("pair", "label").distinct()
    codes = counts.where(F.col("code").isNotNull()).select("pair", "code").distinct()
    return labels.join(codes, "pair").join(counts, ["pair", "label", "code"], "left").select(
        "pair", "label", "code", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def _format_value(c, dtype: str):
    if dtype == "timestamp":
        c = F.to_utc_timestamp(c, F.current_timezone())
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls, distinct values, min and max.

    Strings compare by code point, numbers numerically and timestamps in time
    order; min and max are written as text, timestamps in UTC.
    """
    dtypes = df.dtypes
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(n)).alias(f"c{i}") for i, (n, _t) in enumerate(dtypes)],
        *[F.min(F.col(n)).alias(f"lo{i}") for i, (n, _t) in enumerate(dtypes)],
        *[F.max(F.col(n)).alias(f"hi{i}") for i, (n, _t) in enumerate(dtypes)],
    )
    per_col = stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.lit(i + 1).alias("ordinal"),
                        F.lit(t).alias("data_type"),
                        F.col("n_rows").alias("n_rows"),
                        (F.col("n_rows") - F.col(f"c{i}")).alias("n_null"),
                        _format_value(F.col(f"lo{i}"), t).alias("min_value"),
                        _format_value(F.col(f"hi{i}"), t).alias("max_value"),
                    )
                    for i, (n, t) in enumerate(dtypes)
                ]
            )
        )
    )
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("ordinal"), F.col(n).cast("string").alias("v"))
                    for i, (n, _t) in enumerate(dtypes)
                ]
            )
        )
    )
    distinct = (
        long.where(F.col("v").isNotNull())
        .distinct()
        .groupBy("ordinal")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    out = per_col.join(distinct, "ordinal", "left").select(
        "column_name",
        F.col("ordinal").cast("int"),
        "data_type",
        F.col("n_rows").cast("bigint"),
        F.col("n_null").cast("bigint"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_value",
        "max_value",
    )
    return out


DIGITS = r"^[0-9]+$"
AGE_CODE = r"^(0|[1-9][0-9]?|100)$"
LABEL_COLUMNS = [c for pair in LABEL_CODE_PAIRS for c in pair]


def validate_lines(landing: DataFrame, chapters: DataFrame, areas: DataFrame) -> DataFrame:
    """Every distinct data line with ``problems``, the sorted failed checks.

    Checks (on trimmed values, a null failing its check): ``deaths`` digits
    only; ``population`` digits only or 'Not Applicable'; ``age`` an integer
    0..100 without sign or leading zeros, or 'NS'; ``chapter`` a known chapter
    code; ``area`` a known area code; ``label`` every label and code present.
    """
    lines = data_lines(landing)
    known_chapters = chapters.select(F.col("chapter_code").alias("_chapter"), F.lit(True).alias("_chapter_ok"))
    known_areas = areas.select(F.col("area_code").alias("_area"), F.lit(True).alias("_area_ok")).distinct()
    t = lines.withColumn("_t_chapter", F.trim("icd_chapter_code")).withColumn("_t_area", F.trim("area_code"))
    t = t.join(broadcast_if_small(known_chapters, MAX_CHAPTERS), t["_t_chapter"] == known_chapters["_chapter"], "left")
    t = t.join(known_areas, t["_t_area"] == known_areas["_area"], "left")

    def fails(cond):
        return F.coalesce(~cond, F.lit(True))

    deaths = F.trim("deaths")
    pop = F.trim("population")
    age = F.trim("single_year_ages_code")
    checks = [
        ("age", fails(age.rlike(AGE_CODE) | (age == "NS"))),
        ("area", F.col("_area_ok").isNull()),
        ("chapter", F.col("_chapter_ok").isNull()),
        ("deaths", fails(deaths.rlike(DIGITS))),
        ("label", F.greatest(*[clean_text(c).isNull() for c in LABEL_COLUMNS])),
        ("population", fails(pop.rlike(DIGITS) | (pop == "Not Applicable"))),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]), lambda x: x.isNotNull())
    return t.withColumn("problems", F.array_sort(problems)).drop(
        "_t_chapter", "_t_area", "_chapter", "_chapter_ok", "_area", "_area_ok"
    )
