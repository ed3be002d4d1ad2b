"""Approximate and text jobs checked against brute-force answers."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from ratekit.jobs import records
from tests.conftest import tables_root
from tests.support import duckdb_rows

FIRST_FILINGS_SQL = """
SELECT record_id, area_code, died_on,
       date_diff('day', died_on, CAST(timezone('UTC', filed_at) AS DATE)) AS lag_days
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version) AS rn FROM death_records)
WHERE rn = 1
"""

CURRENT_WITH_CHAPTER_SQL = """
SELECT cur.record_id, cur.sex, cur.age_years, cur.underlying_code, cur.cause_text, c.chapter_code
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY version DESC) AS rn
                     FROM death_records) WHERE rn = 1) cur
LEFT JOIN cause_chapters c ON substr(cur.underlying_code, 1, 3) BETWEEN c.first_code AND c.last_code
"""


def within_rank(values, q, got, n):
    """``got`` is a value whose rank is within 1% of n (at least 1) of q * n."""
    values = sorted(values)
    tol = max(1, math.ceil(0.01 * n))
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol + 1 for r in ranks)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(tables_root(), "sf0.01")


def test_filing_lag_quantiles(spark, folder):
    _, rows = duckdb_rows(folder, FIRST_FILINGS_SQL)
    by_area = defaultdict(list)
    for _rid, area, _died, lag in rows:
        by_area[area].append(lag)
    got = records.filing_lag_quantiles(spark, folder).collect()
    assert {r.area_code for r in got} == set(by_area)
    for r in got:
        lags = by_area[r.area_code]
        assert r.n_records == len(lags)
        assert within_rank(lags, 0.5, r.p50, len(lags))
        assert within_rank(lags, 0.9, r.p90, len(lags))


def test_age_quantiles(spark, folder):
    _, rows = duckdb_rows(folder, CURRENT_WITH_CHAPTER_SQL)
    groups = defaultdict(list)
    for _rid, sex, age, _code, _text, chapter in rows:
        if age is not None:
            groups[(sex, chapter)].append(age)
    got = records.approx_age_quantiles(spark, folder).collect()
    assert {(r.sex, r.chapter_code) for r in got} == set(groups)
    for r in got:
        ages = groups[(r.sex, r.chapter_code)]
        assert r.n == len(ages)
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert within_rank(ages, q, v, len(ages))


def test_distinct_records_by_state(spark, folder):
    sql = """
    SELECT a.state_code, CAST(date_trunc('month', d.died_on) AS DATE) AS month, count(DISTINCT d.record_id)
    FROM death_records d JOIN areas a ON d.area_code = a.area_code GROUP BY ALL
    """
    _, rows = duckdb_rows(folder, sql)
    exact = {(s, m): n for s, m, n in rows}
    got = {(r.state_code, r.month): r.n_records for r in records.approx_distinct_deaths_by_state(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_cause_text_terms_brute_force(spark, folder):
    _, rows = duckdb_rows(folder, CURRENT_WITH_CHAPTER_SQL)
    expected = Counter()
    for _rid, _sex, _age, _code, text, chapter in rows:
        if text is None or chapter is None:
            continue
        norm = unicodedata.normalize("NFKC", text).lower()
        for term in set(regex.findall(r"\p{L}+", norm)):
            expected[(chapter, term)] += 1
    got = {(r.chapter_code, r.term): r.n_records for r in records.cause_text_terms(spark, folder).collect()}
    assert got == dict(expected)


def test_terms_ignore_case_and_spacing(spark):
    from pyspark.sql import functions as F

    from ratekit.plans.text import terms

    # Invented certifier texts, written for this test.
    df = spark.createDataFrame(
        [("Acute  MYOCARDIAL infarction",), ("acute myocardial infarction",), ("ﬁbrosis of lung",)],
        "t string",
    )
    got = [sorted(r[0]) for r in df.select(terms(F.col("t"))).collect()]
    assert got[0] == got[1] == ["acute", "infarction", "myocardial"]
    assert got[2] == ["fibrosis", "lung", "of"]


def test_classifier_holdout_accuracy(spark, folder):
    _model, acc, path = records.train_chapter_classifier(spark, folder)
    assert acc >= 0.8
    assert os.path.exists(path)
    preds = records.cause_text_chapter_classifier(spark, folder)
    _, chapters = duckdb_rows(folder, "SELECT chapter_code FROM cause_chapters")
    known = {c for (c,) in chapters}
    rows = preds.collect()
    assert rows and all(r.predicted_chapter in known for r in rows)
    _, pending = duckdb_rows(
        folder,
        "SELECT count(*) FROM (" + CURRENT_WITH_CHAPTER_SQL + ") WHERE underlying_code IS NULL AND cause_text IS NOT NULL",
    )
    assert len(rows) == pending[0][0]
