"""Significant disparities, subtotals, forecasts and recovered deaths."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from ratekit.jobs import areas, areas_sql
from ratekit.plans import forecast, recovery, significance
from tests.conftest import tables_root
from tests.support import assert_same_rows

SCHEMA = "area_code string, year int, ethnicity string, gender string, age int, icd_code string, deaths double, population double"


def _expected_disparities(rows):
    """Scores of every area, group and cause, and which pass, by plain loops."""
    people, deaths, causes = {}, defaultdict(float), defaultdict(set)
    for r in rows:
        stratum = (r.area_code, r.year, r.gender, r.age)
        people[stratum, r.ethnicity] = max(people.get((stratum, r.ethnicity), 0), r.population)
        deaths[stratum, r.ethnicity, r.icd_code] += r.deaths
        causes[stratum].add(r.icd_code)
    sums = defaultdict(lambda: [0.0] * 5)
    for (stratum, group), n in people.items():
        m = people.get((stratum, "white_nh"), 0)
        if group == "white_nh" or n <= 0 or m <= 0:
            continue
        for cause in causes[stratum]:
            a, b = deaths.get((stratum, group, cause), 0), deaths.get((stratum, "white_nh", cause), 0)
            t = n + m
            for at, value in enumerate([a, (a + b) * n / t, (a + b) * n * m / t**2, a * m / t, b * n / t]):
                sums[stratum[0], group, cause][at] += value
    chance = {k: math.erfc(abs(s[0] - s[1]) / math.sqrt(s[2] * 2)) for k, s in sums.items() if s[2] > 0}
    ranked = sorted(chance.values())
    limit = max((p for k, p in enumerate(ranked, 1) if p <= 0.05 * k / len(ranked)), default=-1)
    return {k: (sums[k][0], sums[k][1], sums[k][3] / sums[k][4] if sums[k][4] else None, p <= limit) for k, p in chance.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_disparities_equal_plain_loops(spark, folder):
    tables_dir = os.path.join(tables_root(), folder)
    rows = areas.area_tidy_counts(spark, tables_dir).dropna().collect()
    expected = _expected_disparities(rows)
    found = areas.significant_area_disparities(spark, tables_dir).collect()
    assert len(found) == len(expected) > 0
    assert {r.significant for r in found} == {True, False}
    for r in found:
        deaths, usual, ratio, significant = expected[r.area_code, r.ethnicity, r.icd_code]
        assert (r.deaths, r.significant) == (deaths, significant)
        assert r.expected == pytest.approx(usual) and r.rate_ratio == (ratio if ratio is None else pytest.approx(ratio))


def test_false_discovery_limit(spark):
    scores = lambda *z: spark.createDataFrame([(float(x),) for x in z], "z double")
    # Chances 0.0027, 0.036 and 0.32 against 0.0167, 0.0333 and 0.05: only the first passes.
    assert 2.1 < significance.significant_scores(scores(-3, 2.1, 1), "z", 0.05) <= 3
    # A third strong score lifts the limit of the others: 0.036 is under 0.05.
    assert significance.significant_scores(scores(-3, 2.1, 2.1), "z", 0.05) <= 2.1
    assert significance.significant_scores(scores(0.1, 1), "z", 0.05) == math.inf
    assert significance.significant_scores(scores(), "z", 0.05) == math.inf


def test_disparities_without_rows(spark):
    assert significance.area_disparities(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_subtotals_match_sql(spark, folder):
    tables_dir = os.path.join(tables_root(), folder)
    assert_same_rows(areas.mortality_cube(spark, tables_dir), tables_dir, areas_sql.MORTALITY_CUBE_SQL)


def test_forecast_continues_a_steady_trend(spark):
    # Rates fall by a tenth each year at one age and stay at another; a third lacks a year.
    counts = [
        ("A", year, "other", "Male", age, "I", deaths, 1e6)
        for year in range(2006, 2024)
        for age, deaths in ((5, 1e5 * 0.9 ** (year - 2006) - 0.5), (62, 999.5), (70, 10.0))
        if (year, age) != (2010, 70)
    ]
    rows = forecast.mortality_forecast(spark.createDataFrame(counts, SCHEMA)).collect()
    found = {(r.age_band, r.year): r.death_rate for r in rows}
    assert set(found) == {(band, year) for band in (0, 6) for year in range(2024, 2034)}
    assert found[0, 2033] == pytest.approx(1e4 * 0.9**27) and found[6, 2030] == pytest.approx(100)
    doubled = forecast.mortality_forecast(spark.createDataFrame([(*r[:7], 2 * r[7]) for r in counts], SCHEMA))
    assert {(r.age_band, r.year): r.death_rate * 2 for r in doubled.collect()} == pytest.approx(found)


def test_common_trend_is_the_best_product():
    rates = np.random.default_rng(1).normal(size=(4, 6))
    rest = rates - rates.mean(axis=1, keepdims=True)
    strength = np.ones(4)
    for _ in range(2000):  # alternating least squares
        trend = strength @ rest / (strength @ strength)
        strength = rest @ trend / (trend @ trend)
    fitted = np.outer(strength, trend)
    expected = rates.mean(axis=1) + fitted[:, -1] + 3 * (fitted[:, -1] - fitted[:, 0]) / 5
    assert forecast.project_rates(rates, 3)[:, 2] == pytest.approx(expected)


def test_lost_deaths_are_shared_by_known_ones(spark):
    columns = ["hispanic_origin", "race", "gender", "single_year_ages_code", "icd_chapter_code", "deaths", "population"]
    white, black = ("Not Hispanic or Latino", "White"), ("Not Hispanic or Latino", "Black or African American")
    lines = [  # made-up counts
        (*white, "Male", "40", "I", "30", "100"),
        (*white, "Male", "50", "I", "10", "100"),
        (*black, "Male", "40", "I", "10", "100"),
        (*black, "Male", "50", "I", None, "100"),
        ("Not Stated", "White", "Male", "40", "I", "4", "Not Applicable"),  # 3 : 1 by ethnicity
        (*white, "Male", "NS", "I", "8", "Not Applicable"),  # 3 : 1 by age
        ("Not Stated", "White", "Male", "NS", "I", "5", "Not Applicable"),  # 3 : 1 : 1
        ("Not Stated", "White", "Female", "40", "I", "7", "Not Applicable"),  # nobody to take them
    ]
    rows = recovery.recovered_tidy_counts(spark.createDataFrame(lines, ", ".join(f"{c} string" for c in columns))).collect()
    found = {(r.ethnicity, r.age): r.adjusted_deaths for r in rows}
    assert found == {
        ("white_nh", 40): pytest.approx(30 + 3 + 6 + 3),
        ("white_nh", 50): pytest.approx(10 + 2 + 1),
        ("black_nh", 40): pytest.approx(10 + 1 + 1),
        ("black_nh", 50): None,
    }
