"""Life tables and gap decompositions against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratekit.plans import life_tables as lt

SCHEMA = "area_code string, year int, ethnicity string, gender string, age int, icd_code string, deaths double, population double"


def rows(ethnicity: str, gender: str, cells: dict) -> list[tuple]:
    """Made-up counts: (age, cause) -> (deaths, population)."""
    return [("A", 2020, ethnicity, gender, age, cause, float(d), float(p)) for (age, cause), (d, p) in cells.items()]


@pytest.fixture(scope="module")
def tidy(spark):
    # White women: half die at age 0 (m = 2/3), the rest live to 100, where m = 1/2.
    white = rows("white_nh", "Female", {(0, "I"): (40, 90), (0, "V"): (20, 90), (100, "I"): (5, 10)})
    # Black women: everyone dies at age 1 (m = 2 gives q = 1), so nobody reaches 100.
    black = rows("black_nh", "Female", {(1, "I"): (20, 10), (100, "I"): (1, 2)})
    # Without a death rate at 100 no life expectancy is known.
    men = rows("hispanic", "Male", {(50, "I"): (1, 4)})
    left_out = [("A", 2020, "other", None, 3, "I", 1.0, 9.0), ("A", 2020, "other", "Male", 101, "I", 1.0, 9.0), ("A", 2020, "other", "Male", 3, "I", None, 9.0)]
    return spark.createDataFrame(white + black + men + left_out, SCHEMA)


def test_life_table_by_hand(tidy):
    table = {(r.ethnicity, r.age): r for r in lt.life_tables(tidy).collect()}
    assert len(table) == 3 * 101
    white = [table["white_nh", age] for age in range(101)]
    assert (white[0].deaths, white[0].population) == (60, 90)  # the population counts once
    assert white[0].death_probability == pytest.approx(0.5)
    assert [white[a].survivors for a in (0, 1, 100)] == pytest.approx([100_000, 50_000, 50_000])
    # 0.75 years at age 0, then 99 years and 2 more for the half that survives.
    assert white[0].life_expectancy == pytest.approx(0.75 + 0.5 * (99 + 2))
    assert white[100].life_expectancy == pytest.approx(2)
    black = [table["black_nh", age] for age in range(101)]
    assert [black[a].survivors for a in (1, 2, 100)] == [100_000, 0, 0]
    assert black[0].life_expectancy == pytest.approx(1.5)
    assert black[2].life_expectancy is None
    assert all(table["hispanic", a].life_expectancy is None for a in (0, 50, 100))


def test_years_by_cause_sum_to_the_gap(spark):
    ages = [(a, c) for a in range(101) for c in ("I", "V", None)]
    white = rows("white_nh", "Male", {k: (1 + k[0] / 10, 1000 - 5 * k[0]) for k in ages})
    black = rows("black_nh", "Male", {k: (2 + k[0] / 8 + (k[1] == "V"), 900 - 5 * k[0]) for k in ages})
    women = rows("white_nh", "Female", {(100, "I"): (1, 2)})
    tidy = spark.createDataFrame(white + black + women, SCHEMA)
    table = lt.life_tables(tidy)
    at_birth = {r.ethnicity: r.life_expectancy for r in table.where("age = 0 AND gender = 'Male'").collect()}
    years = lt.life_expectancy_gap_by_cause(tidy, table)
    assert years.select("gender").distinct().collect() == [("Male",)]
    assert years.count() == len(ages)
    total = years.agg(F.sum("years")).first()[0]
    assert total == pytest.approx(at_birth["black_nh"] - at_birth["white_nh"])


def test_crude_rate_gap_by_hand(spark):
    # The baseline has 3 of 4 people aged 10 (rate 0.1) and 1 of 4 aged 20 (rate 0.2).
    base = rows("white_nh", "Female", {(10, "I"): (3, 30), (20, "I"): (2, 10)})
    # The other group has half of its people at 20 (rate 0.4) and half at 30, where the baseline has none.
    other = rows("hispanic", "Male", {(20, "I"): (4, 10), (30, "I"): (5, 10)})
    found = lt.crude_rate_gap(lt.life_tables(spark.createDataFrame(base + other, SCHEMA))).collect()
    assert len(found) == 1
    row = found[0]
    assert row.crude_rate == pytest.approx(45_000)
    assert row.gap == pytest.approx(45_000 - 12_500)
    # Age 10: -0.75 * 0.1; age 20: 0.25 * 0.3; age 30: 0.5 * 0.5.
    assert row.structure_part == pytest.approx(1e5 * (-0.075 + 0.075 + 0.25))
    assert row.rate_part == pytest.approx(1e5 * 0.2 * 0.375)
    assert row.structure_part + row.rate_part == pytest.approx(row.gap)


def test_no_baseline_gives_no_gap(spark):
    tidy = spark.createDataFrame(rows("hispanic", "Male", {(20, "I"): (4, 10)}), SCHEMA)
    row = lt.crude_rate_gap(lt.life_tables(tidy)).first()
    assert row.crude_rate == pytest.approx(40_000)
    assert (row.gap, row.structure_part, row.rate_part) == (None, None, None)
