"""Geography, trends and standardization on two areas, two years and two ages, worked out by hand."""

from __future__ import annotations

import math

import pytest

from ratekit.plans import standardize, trends

SCHEMA = "area_code string, year int, ethnicity string, gender string, age int, icd_code string, deaths double, population double"
BASE, OTHER = ("white_nh", "Female"), ("black_nh", "Female")


@pytest.fixture(scope="module")
def tidy(spark):
    # Made-up counts.
    rows = [
        ("A", 2020, *BASE, 30, "I", 1, 100), ("A", 2020, *BASE, 60, "I", 9, 100),
        ("A", 2021, *BASE, 30, "I", 2, 100), ("A", 2021, *BASE, 60, "I", 18, 100),
        ("B", 2020, *OTHER, 30, "I", 4, 100), ("B", 2020, *OTHER, 60, "V", 6, 50),
        ("B", 2021, *OTHER, 30, "I", 4, 100), ("B", 2021, *OTHER, 60, "V", 1, 50),
    ]
    return spark.createDataFrame([(*r[:6], float(r[6]), float(r[7])) for r in rows], SCHEMA)


def test_trends(tidy):
    annual = trends.annual_crude_rates(tidy)
    changes = {(r.ethnicity, r.year): (r.relative_rate, r.change) for r in trends.annual_ratio_changes(annual).collect()}
    # Baseline 10 and 20 of 200; the other group 10 and 5 of 150.
    assert changes["black_nh", 2020] == (pytest.approx((10 / 150) / (10 / 200)), None)
    assert changes["black_nh", 2021] == (pytest.approx((5 / 150) / (20 / 200)), pytest.approx(1 / 3 - 4 / 3))
    slopes = {r.ethnicity: r for r in trends.log_rate_slopes(annual).collect()}
    assert slopes["white_nh"].slope == pytest.approx(math.log(2)) and slopes["black_nh"].annual_change == pytest.approx(-0.5)
    causes = {(r.year, r.icd_code): r.death_rate for r in trends.cause_trend(tidy).collect()}
    assert causes[2020, "I"] == pytest.approx(1e5 * 14 / 350) and causes[2021, "V"] == pytest.approx(1e5 / 350)


def test_standardization(spark, tidy):
    standard = spark.createDataFrame([(30, 3), (60, 1), (90, 4)], "age int, weight long")
    rates = {r.ethnicity: r for r in standardize.age_standardized_rates(tidy, standard).collect()}
    # Rates 3 / 200 and 27 / 200 against 8 / 200 and 7 / 100; nobody is 90.
    assert rates["white_nh"].asr == pytest.approx(1e5 * (3 * 0.015 + 0.135) / 8)
    assert rates["black_nh"].asr == pytest.approx(1e5 * (3 * 0.04 + 0.07) / 8)
    excess = {r.ethnicity: r for r in standardize.excess_deaths(tidy).collect()}
    assert excess["black_nh"].expected == pytest.approx(200 * 0.015 + 100 * 0.135)
    assert excess["black_nh"].excess == pytest.approx(15 - 16.5)
