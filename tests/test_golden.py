"""Hand-checked results on the golden export (values computed by hand)."""

from __future__ import annotations

import tempfile

import pytest

from ratekit.jobs import analyses
from tests.golden import write_golden_tables


@pytest.fixture(scope="module")
def golden():
    return write_golden_tables(tempfile.mkdtemp(prefix="golden-"))


def by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_tidy_counts(spark, golden):
    rows = analyses.tidy_counts(spark, golden).collect()
    assert len(rows) == 12
    assert sum(r.deaths for r in rows) == 505
    assert sum(r.population for r in rows) == 429000


def test_crude_rates_and_ratios(spark, golden):
    crude = by_key(analyses.crude_rates(spark, golden), ["ethnicity", "gender"])
    assert crude[("white_nh", "Female")].death_rate == pytest.approx(86.666667, abs=1e-6)
    assert crude[("black_nh", "Female")].death_rate == pytest.approx(392.727273, abs=1e-6)
    once = by_key(analyses.crude_rates_once(spark, golden), ["ethnicity", "gender"])
    assert once[("black_nh", "Female")].death_rate == pytest.approx(864)
    assert once[("hispanic", "Male")].death_rate == pytest.approx(67.5)
    ratios = by_key(analyses.crude_rate_ratios(spark, golden), ["ethnicity", "gender"])
    assert ratios[("black_nh", "Female")].relative_rate == pytest.approx(4.531469, abs=1e-6)
    assert ratios[("white_nh", "Female")].relative_rate == 1.0
    assert [r.eth_gender for r in sorted(ratios.values(), key=lambda r: r.rank)] == [
        "hispanic_Male", "other_Male", "white_nh_Female", "black_nh_Female"]


def test_mean_age_and_structure(spark, golden):
    mean = by_key(analyses.mean_age(spark, golden), ["ethnicity", "gender"])
    assert mean[("black_nh", "Female")].mean_age == pytest.approx(30.909091, abs=1e-6)
    struct = by_key(analyses.population_structure(spark, golden), ["ethnicity", "gender", "age"])
    assert struct[("black_nh", "Female", 20)].population == 40000
    assert struct[("black_nh", "Female", 20)].prop_of_pop == pytest.approx(0.727273, abs=1e-6)


def test_age_rates_and_logs(spark, golden):
    rates = by_key(analyses.age_specific_rates(spark, golden), ["ethnicity", "gender", "age"])
    assert rates[("white_nh", "Female", 60)].death_rate == pytest.approx(220)
    once = by_key(analyses.age_specific_rates_once(spark, golden), ["ethnicity", "gender", "age"])
    assert once[("black_nh", "Female", 60)].death_rate == pytest.approx(4000)
    logs = by_key(analyses.log_rate_curves(spark, golden), ["ethnicity", "gender", "age"])
    assert logs[("black_nh", "Female", 20)].log_death_rate == pytest.approx(-4.39794, abs=1e-6)


def test_pairwise_and_age_matched(spark, golden):
    pw = by_key(analyses.pairwise_rate_ratio(spark, golden), ["gender", "age"])
    assert pw[("Female", 20)].relative_mortality == pytest.approx(2)
    assert pw[("Female", 60)].relative_mortality == pytest.approx(6.060606, abs=1e-6)
    summary = by_key(analyses.pairwise_ratio_summary(spark, golden), ["gender"])
    assert summary[("Female",)].avg_relative_mortality == pytest.approx(4.030303, abs=1e-6)
    matched = by_key(analyses.age_matched_ratios(spark, golden), ["ethnicity", "gender"])
    assert matched[("black_nh", "Female")].avg_rel_death_rate == pytest.approx(4.030303, abs=1e-6)
    assert matched[("hispanic", "Male")].avg_rel_death_rate == pytest.approx(1.928571, abs=1e-6)
    assert matched[("other", "Male")].avg_rel_death_rate == pytest.approx(2.5)


def test_relative_risk_and_summary(spark, golden):
    rr = by_key(analyses.cause_relative_risk(spark, golden), ["ethnicity", "gender", "age", "icd_code"])
    assert rr[("black_nh", "Female", 20, "C1")].relative_risk == pytest.approx(2)
    assert rr[("black_nh", "Female", 60, "C1")].relative_risk == pytest.approx(8)
    assert rr[("black_nh", "Female", 60, "C2")].relative_risk is None
    summary = by_key(analyses.disparity_summary(spark, golden), ["ethnicity", "gender", "icd_code"])
    assert summary[("black_nh", "Female", "C1")].avg_rel == pytest.approx(4)
    assert summary[("black_nh", "Female", "C2")].avg_rel is None
    assert summary[("black_nh", "Female", "V01-Y89")].avg_rel == pytest.approx(1)
    assert summary[("other", "Male", "C1")].avg_rel == pytest.approx(5)
    assert summary[("black_nh", "Female", "C1")].prevalence == pytest.approx(0.00656)
    assert summary[("white_nh", "Female", "V01-Y89")].prevalence == pytest.approx(0.000333, abs=1e-6)


def test_collapsed_and_focus(spark, golden):
    assert analyses.collapsed_cause_mix(spark, golden).count() == 11
    focus = by_key(analyses.focus_cause_share(spark, golden), ["ethnicity", "gender", "age"])
    assert focus[("black_nh", "Female", 20)].prop_deaths_by_code == pytest.approx(0.75)
    assert focus[("black_nh", "Female", 60)].prop_deaths_by_code == pytest.approx(0.005)
    assert focus[("white_nh", "Female", 60)].prop_deaths_by_code == pytest.approx(0.090909, abs=1e-6)
    assert ("other", "Male", 20) not in focus


def test_labelled_series_round_trip(spark, golden):
    series = analyses.labelled_risk_series(spark, golden).collect()
    assert {r.icd_name for r in series} == {"Cause one", "Cause two", "External causes of death"}
    assert len(series) == 12
    nested = analyses.risk_series_nested(spark, golden).collect()
    assert sum(len(r.series) for r in nested) == 12
