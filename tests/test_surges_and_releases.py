"""Surges worked out by hand, releases that readers see whole, and the classifier's report."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratekit.jobs import analyses
from ratekit.plans import release, surges, text
from ratekit.session import new_work_dir


def _records(spark, rows):
    """``rows``: (area, date, chapter, number of deaths)."""
    schema = "area_code string, died_on date, chapter_code string"
    return spark.createDataFrame([(a, d, c) for a, d, c, n in rows for _ in range(n)], schema)


def test_surge_is_the_window_above_the_usual_share(spark):
    monday = dt.date(2023, 1, 2)
    week = lambda k, day=0: monday + dt.timedelta(days=7 * k + day)
    rows = [("A", week(k), "I", 10) for k in range(20)] + [("A", week(k, 6), "J", 1) for k in range(20)]
    rows += [("A", week(7, 3), "J", 9), ("A", week(8), "J", 9), ("A", week(3), None, 500), ("B", week(0), "J", 4)]
    found = {(r.area_code, r.chapter_code): r for r in surges.cause_surges(_records(spark, rows)).collect()}
    # In B one chapter makes up all deaths, so nothing can exceed what they suggest.
    assert set(found) == {("A", "I"), ("A", "J")}
    best = found["A", "J"]
    expected = 38 * 40 / 238
    assert (best.first_week, best.n_weeks, best.deaths, best.expected) == (week(7), 2, 20, pytest.approx(expected))
    assert best.score == pytest.approx(20 * math.log(20 / expected) + 18 * math.log(18 / (38 - expected)))


def test_surges_need_records(spark):
    assert surges.cause_surges(_records(spark, [])).count() == 0


def test_readers_never_see_half_a_release(spark):
    root = new_work_dir(spark, "release-test")
    first = spark.range(3).toDF("n")
    release.publish(spark, root, "one", {"a": first, "b": first})
    broken = first.select(F.raise_error(F.lit("stopped")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        release.publish(spark, root, "two", {"a": spark.range(5).toDF("n"), "b": broken})
    assert release.read_released(spark, root, "a").count() == 3
    release.publish(spark, root, "three", {"a": spark.range(7).toDF("n"), "b": first})
    assert release.read_released(spark, root, "a").count() == 7


def test_release_is_consistent_and_repeatable(spark, sf0001):
    root = new_work_dir(spark, "release-test")
    account = analyses.disparity_release(spark, sf0001, root)
    landed = spark.read.parquet(f"{sf0001}/mortality_export.parquet")
    assert account.agg(F.sum("n_lines")).first()[0] == landed.count()
    tidy = release.read_released(spark, root, "tidy_counts")
    released = account.where("fate = 'released'").agg(F.sum("deaths")).first()[0]
    assert tidy.agg(F.sum("deaths")).first()[0] == released
    again = analyses.disparity_release(spark, sf0001, root)
    assert sorted(again.collect()) == sorted(account.collect())
    assert tidy.exceptAll(release.read_released(spark, root, "tidy_counts")).count() == 0
    assert release.read_released(spark, root, "disparity_summary").count() > 0


def test_classifier_report_by_hand(spark):
    held = spark.createDataFrame([("I", "I"), ("I", "I"), ("I", "J"), ("J", "I")], "chapter_code string, predicted_chapter string")
    chapters = spark.createDataFrame([("I",), ("J",), ("K",)], "chapter_code string")
    rows = {r[0]: tuple(r)[1:] for r in text.holdout_report(held, chapters).collect()}
    assert rows == {"I": (3, 3, 2, pytest.approx(2 / 3), pytest.approx(2 / 3)), "J": (1, 1, 0, 0, 0), "K": (0, 0, 0, None, None)}
