"""Withheld counts and export revisions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from ratekit.plans.disclosure import publishable_counts
from ratekit.plans.revisions import revision_changes
from ratekit.sources.tables import EXPORT_TEXT_COLUMNS


def published(spark, *cells):
    rows = [("A", 2020, "other", "Male", cause, float(n) if n is not None else None) for cause, n in cells]
    schema = "area_code string, year int, ethnicity string, gender string, icd_code string, deaths double"
    found = publishable_counts(spark.createDataFrame(rows, schema)).collect()
    return {r.icd_code: (r.deaths, r.withheld) for r in found}, {r.total_deaths for r in found}


def test_a_lone_small_count_takes_another_with_it(spark):
    # The total of 95 less the open 50 would give 45 for both withheld cells together, not 5.
    cells, total = published(spark, ("C", 5), ("B", 40), ("A", 50), ("D", 0))
    assert cells == {"C": (None, "small"), "B": (None, "complement"), "A": (50, None), "D": (0, None)}
    assert total == {95}


def test_small_counts_that_hide_each_other(spark):
    cells, total = published(spark, ("A", 5), ("B", 2), ("B", 3), ("C", 40), ("E", None))
    assert cells == {"A": (None, "small"), "B": (None, "small"), "C": (40, None)}
    assert total == {50}


def test_ties_null_causes_and_small_totals(spark):
    cells, _ = published(spark, (None, 12), ("B", 12), ("C", 1))
    assert cells == {None: (12, None), "B": (None, "complement"), "C": (None, "small")}
    assert published(spark, ("A", 4), ("B", 0)) == ({"A": (None, "small"), "B": (0, None)}, {None})


def test_revisions_by_hand(spark):
    def line(source_file, line_no, day, age, deaths, population="100", area="A"):
        text = dict.fromkeys(EXPORT_TEXT_COLUMNS) | {
            "area_code": area, "year_code": "2020", "single_year_ages_code": age, "deaths": deaths, "population": population
        }
        return (source_file, line_no, *text.values(), dt.datetime(2021, 1, day))

    rows = [
        line("f1", 1, 1, "90", "9"),  # older than the previous file
        line("f2", 1, 2, "10", "5"), line("f2", 2, 2, "11", "5"), line("f2", 3, 2, "12", "5"), line("f2", 4, 2, "13", "x"),
        line("f3", 1, 3, " 10 ", "2"), line("f3", 2, 3, "10", "3"),  # one cell, same sum
        line("f3", 3, 3, "11", "6"), line("f3", 4, 3, "13", "y"), line("f3", 5, 3, "14", "1", "Not Applicable"),
        line("g", 1, 1, "10", "5", area="B"),  # a slice with one file
    ]
    schema = ", ".join(["source_file string", "line_no long", *(f"{c} string" for c in EXPORT_TEXT_COLUMNS), "exported_at timestamp"])
    found = revision_changes(spark.createDataFrame([*rows, rows[5]], schema)).collect()
    changes = {r.single_year_ages_code: (r.change, r.old_deaths, r.new_deaths, r.old_population, r.new_population) for r in found}
    assert len(found) == 3
    assert changes == {
        "11": ("changed", 5, 6, 100, 100),
        "12": ("removed", 5, None, 100, None),
        "14": ("added", None, 1, None, None),
    }
