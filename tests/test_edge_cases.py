"""Edge cases of the null, zero, duplicate and baseline rules, on small made-up rows."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ratekit.functions.expressions import (
    geometric_mean_parts,
    label,
    safe_ratio,
    strict_avg,
    strict_sum,
    to_number,
)
from ratekit.operators import verbs
from ratekit.operators.baseline import attach_baseline, ratio_to_baseline_row
from ratekit.operators.groups import nest_groups, write_by_group
from ratekit.operators.joins import null_safe_join
from ratekit.plans.composition import grain_audit
from ratekit.plans.exports import footer_notes, strip_footer
from ratekit.plans.tidy import ethnicity_rule, tidy_counts


def test_one_to_one_check(spark):
    ok = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "l string, c int")
    r = verbs.check_one_to_one(ok, "l", "c").first()
    assert (r.n_left, r.n_right, r.n_pairs, r.is_one_to_one) == (3, 3, 3, True)
    bad = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2)], "l string, c int")
    r = verbs.check_one_to_one(bad, "l", "c").first()
    assert (r.n_left, r.n_right, r.n_pairs, r.is_one_to_one) == (2, 2, 3, False)


def test_notes_variants_are_data_lines(spark):
    rows = [("f", 1, None), ("f", 2, ""), ("f", 3, "  NA "), ("f", 4, "Total"), ("f", 4, "Total")]
    landing = spark.createDataFrame(rows, "source_file string, line_no bigint, notes string").withColumn(
        "exported_at", F.current_timestamp()
    )
    for c in ["year", "year_code", "area", "area_code", "hispanic_origin", "hispanic_origin_code", "race",
              "race_code", "gender", "gender_code", "single_year_ages", "single_year_ages_code", "icd_chapter",
              "icd_chapter_code", "deaths", "population"]:
        landing = landing.withColumn(c, F.lit(None).cast("string"))
    assert strip_footer(landing).count() == 3
    assert footer_notes(landing).count() == 1


def test_text_to_number(spark):
    df = spark.createDataFrame([(" 12 ",), ("1e3",), ("1,000",), ("Not Applicable",)], "t string")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [12.0, 1000.0, None, None]


def test_recode_rules(spark):
    df = spark.createDataFrame(
        [(None, "White"), ("Not Stated", "White"), ("Hispanic or Latino", None), ("Not Hispanic or Latino", "X")],
        "o string, r string",
    )
    got = [r[0] for r in df.select(ethnicity_rule(F.col("o"), F.col("r"))).collect()]
    assert got == ["other", "white_nh", "hispanic", "other"]


def test_binary_recode_keeps_null(spark):
    df = spark.createDataFrame([("V01-Y89",), ("C1",), (None,)], "c string")
    expr = verbs.recode_binary(F.col("c") == "V01-Y89", "external", "other")
    assert [r[0] for r in df.select(expr).collect()] == ["external", "other", None]


def test_strict_and_skipping_aggregates(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    r = df.agg(strict_sum("x"), strict_avg("x"), F.avg("x")).first()
    assert (r[0], r[1], r[2]) == (None, None, 2.0)


@pytest.mark.parametrize(
    "values,log_rel,avg_rel",
    [([2.0, 8.0, None], math.log(4.0), 4.0), ([0.0, 8.0], None, 0.0), ([None], None, None)],
)
def test_geometric_mean(spark, values, log_rel, avg_rel):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    lr, ar = geometric_mean_parts("x")
    r = df.agg(lr, ar).first()
    assert (r[0] is None) == (log_rel is None) and (r[1] is None) == (avg_rel is None)
    if log_rel is not None:
        assert r[0] == pytest.approx(log_rel)
    if avg_rel is not None:
        assert r[1] == pytest.approx(avg_rel)


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (5.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b", 100000.0)).collect()] == [None, None, 250000.0]


def test_baseline_missing_and_duplicated(spark):
    df = spark.createDataFrame([("x", 20, 2.0), ("y", 20, 4.0), ("y", 60, 1.0)], "g string, age int, v double")
    out = attach_baseline(df, ["age"], {"g": "x"}, "v", "base").orderBy("g", "age").collect()
    assert [r.base for r in out] == [2.0, 2.0, None]
    assert ratio_to_baseline_row(df, {"g": "z"}, "v", "r").where(F.col("r").isNotNull()).count() == 0
    dup = df.union(spark.createDataFrame([("x", 20, 3.0)], df.schema))
    with pytest.raises(Exception):
        attach_baseline(dup, ["age"], {"g": "x"}, "v", "base").collect()
    with pytest.raises(Exception):
        ratio_to_baseline_row(dup, {"g": "x"}, "v", "r").collect()


def test_null_keys_match_in_joins(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y int")
    got = sorted((r.x, r.y) for r in null_safe_join(left, right, ["k"], "left").collect())
    assert got == [(1, 10), (2, 20)]


def test_pivot_absent_and_duplicate(spark):
    df = spark.createDataFrame([("F", 20, "a", 1.0), ("F", 20, "b", 2.0), ("F", 60, "a", 3.0)],
                               "g string, age int, k string, v double")
    rows = {r.age: r for r in verbs.pivot_wide(df, ["g", "age"], "k", "v").collect()}
    assert rows[60].b is None and rows[20].b == 2.0
    dup = df.union(spark.createDataFrame([("F", 20, "a", 9.0)], df.schema))
    with pytest.raises(Exception):
        verbs.pivot_wide(dup, ["g", "age"], "k", "v").collect()


def test_grain_audit_gap_and_duplicate(spark):
    tidy = spark.createDataFrame(
        [("hispanic", "F", 20, "C1"), ("hispanic", "F", 20, "C1"), ("hispanic", "M", 60, "C2")],
        "ethnicity string, gender string, age int, icd_code string",
    )
    cells = {(r.age, r.icd_code, r.gender): r.n for r in grain_audit(tidy).collect()}
    assert len(cells) == 8
    assert cells[(20, "C1", "F")] == 2 and cells[(60, "C1", "F")] == 0


def test_label_and_sort(spark):
    df = spark.createDataFrame([("a", None, 2), ("b", "x", None), ("c", "y", 1)], "a string, b string, v int")
    assert df.select(label("a", "b")).first()[0] == "a_NA"
    assert [r.v for r in verbs.sort_rows(df, ["v"]).collect()] == [1, 2, None]


def test_tidy_keeps_ns_age_and_sums_years(spark):
    cols = ("source_file string, line_no bigint, exported_at timestamp, year string, year_code string, "
            "area string, area_code string, hispanic_origin string, hispanic_origin_code string, race string, "
            "race_code string, gender string, gender_code string, single_year_ages string, "
            "single_year_ages_code string, icd_chapter string, icd_chapter_code string, deaths string, "
            "population string")
    base = ["f", 1, None, "2020", "2020", "A", "A1", "Not Hispanic or Latino", "H2", "White", "R1", "Female",
            "F", "Not Stated", "NS", "C", "C1", "3", "100"]
    other_year = list(base)
    other_year[1], other_year[3], other_year[4] = 2, "2021", "2021"
    rows = spark.createDataFrame([tuple(base), tuple(other_year)], cols)
    out = tidy_counts(rows).collect()
    assert len(out) == 1 and out[0].age is None and out[0].deaths == 6.0 and out[0].population == 200.0


def test_group_key_round_trip(spark):
    # Made-up cause code with characters that are awkward in folder names.
    df = spark.createDataFrame([("a/b: c, d", 1.0), ("plain", 2.0), (None, 3.0)], "icd_code string, v double")
    out = os.path.join(tempfile.mkdtemp(prefix="groups-"), "series")
    back = write_by_group(df, "icd_code", out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_nest_groups_order_and_flatten(spark):
    df = spark.createDataFrame([("c", "b", 2), ("c", None, 1), ("c", "a", 3)], "k string, e string, a int")
    r = nest_groups(df, ["k"], ["e", "a"], "series").first()
    assert [x.e for x in r.series] == ["a", "b", None]


def test_rank_categories_by_median(spark):
    df = spark.createDataFrame([("x", 5.0), ("x", 1.0), ("x", 2.0), ("y", 3.0), ("y", 4.0)], "l string, v double")
    pos = {r.l: r.position for r in verbs.rank_categories(df, "l", "v").collect()}
    assert pos == {"x": 1, "y": 2}


def test_chapter_join_without_broadcast_matches(spark, monkeypatch):
    from ratekit.plans import records

    chapters = spark.createDataFrame(
        [("I", 1, "A00", "B99"), ("II", 2, "C00", "D48"), ("IX", 9, "I00", "I99"), ("XX", 20, "V01", "Y98")],
        "chapter_code string, chapter_no int, first_code string, last_code string",
    )
    codes = ["A00", "B99", "B999", "C00", "D48", "D49", "I10", "I99X", "V01", "Y98", "Z00", "a00", "", None, "I", "H99"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "id int, code string")

    def run():
        out = records.assign_chapters(df, "code", chapters)
        return sorted((r.id, r.chapter_code, r.chapter_no) for r in out.collect())

    small = run()
    monkeypatch.setattr(records, "MAX_CHAPTER_ROWS", 0)
    shuffled = run()
    assert shuffled == small
    got = {i: ch for i, ch, _n in small}
    assert got[0] == "I" and got[1] == "I" and got[2] == "I" and got[5] is None
    assert got[6] == "IX" and got[7] == "IX" and got[10] is None and got[13] is None and got[15] is None


def test_to_number_takes_plain_and_exponent_notation_only(spark):
    from ratekit.functions.expressions import to_number

    texts = [" 12 ", "1e3", "-.5", "3.", "12d", "NaN", "Infinity", "0x1p3", "1,000", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number("t")).collect()
    assert [r[0] for r in found] == [12.0, 1000.0, -0.5, 3.0, *[None] * 7]
