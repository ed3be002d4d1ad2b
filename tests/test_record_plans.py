"""Duplicate clusters, nowcast and record history on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import unicodedata
from collections import defaultdict

import pytest

from ratekit.jobs import records as jobs
from ratekit.plans import duplicates, nowcast, proportions, record_checks, record_history
from ratekit.plans.record_store import RECORD_SCHEMA

UTC = dt.timezone.utc


def filing(record_id, version, filed_at, died_on=dt.date(2023, 1, 5), area="A", sex="F", age=70, code="I21", text="cause"):
    return (record_id, version, died_on, filed_at, area, sex, None, None, age, code, text)


def clusters_by_hand(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """All pairs compared: record_id -> (cluster_id, cluster_size)."""
    known = []
    for record_id, area, died_on, sex, age, text in rows:
        words = set(re.findall(r"[^\W\d_]+", unicodedata.normalize("NFKC", text or "").lower()))
        if age is not None and words:
            known.append((record_id, (area, died_on, sex), age, words))
    root = {r[0]: r[0] for r in known}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_block = defaultdict(list)
    for r in known:
        by_block[r[1]].append(r)
    for block in by_block.values():
        for i, (a, _, age_a, words_a) in enumerate(block):
            for b, _, age_b, words_b in block[:i]:
                if abs(age_a - age_b) <= 1 and 100 * len(words_a & words_b) >= 80 * len(words_a | words_b):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    members = defaultdict(list)
    for r in root:
        members[find(r)].append(r)
    return {r: (c, len(m)) for c, m in members.items() for r in m if len(m) > 1}


CLUSTER_SCHEMA = "record_id long, area_code string, died_on date, sex string, age_years int, cause_text string"


def found_clusters(df) -> dict[int, tuple[int, int]]:
    found = df.collect()
    assert len({r.record_id for r in found}) == len(found)
    return {r.record_id: (r.cluster_id, r.cluster_size) for r in found}


def test_duplicate_clusters_by_chain(spark):
    day, five = dt.date(2023, 1, 1), "acute heart failure with shock"
    rows = [
        (9, "A", day, "F", 70, five),
        (5, "A", day, "F", 71, "SHOCK  with acute heart FAILURE"),  # same terms, other order, a year older
        (7, "A", day, "F", 72, f"{five}"),  # linked to 5 only
        (3, "A", day, "F", 72, f"{five} syndrome"),  # five of six terms
        (4, "A", day, "F", 72, "acute heart failure"),  # three of five terms: no link
        (1, "A", day, "M", 70, five),
        (2, "B", day, "F", 70, five),
        (6, "A", day, "F", None, five),
        (8, "A", day, "F", 70, None),
        (10, "A", day, "F", 70, "12 %"),
        (11, "A", day, "F", 70, "12 %"),
    ]
    expected = {r: (3, 4) for r in (3, 5, 7, 9)}
    assert clusters_by_hand(rows) == expected
    assert found_clusters(duplicates.duplicate_clusters(spark.createDataFrame(rows, CLUSTER_SCHEMA))) == expected
    assert duplicates.duplicate_clusters(spark.createDataFrame([], CLUSTER_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_clusters_match_all_pairs(spark, sf001, folder):
    tables_dir = os.path.join(os.path.dirname(sf001), folder)
    current = jobs.current_death_records(spark, tables_dir)
    rows = [tuple(r) for r in current.select("record_id", "area_code", "died_on", "sex", "age_years", "cause_text").collect()]
    expected = clusters_by_hand(rows)
    assert expected
    assert found_clusters(jobs.duplicate_death_clusters(spark, tables_dir)) == expected


def test_nowcast_by_hand(spark):
    at = lambda month, day=10: dt.datetime(2023, month, day, tzinfo=UTC)
    rows, number = [], 0
    # October: 8 filed at once, 2 a month later, 2 two months later. November: 6 at once, 3 a month later. December: 5.
    for died, filed, n in [(10, 10, 8), (10, 11, 2), (10, 12, 2), (11, 11, 6), (11, 12, 3), (12, 12, 5)]:
        for _ in range(n):
            number += 1
            rows.append(filing(number, 1, at(filed), died_on=dt.date(2023, died, 1)))
    rows.append(filing(1, 2, at(12, 20), died_on=dt.date(2023, 11, 1)))  # an amendment changes nothing
    rows.append(filing(99, 1, dt.datetime(2024, 1, 1, tzinfo=UTC), died_on=dt.date(2023, 12, 1)))  # not yet known
    found = nowcast.nowcast_monthly_deaths(spark.createDataFrame(rows, RECORD_SCHEMA), dt.date(2024, 1, 1)).collect()
    estimates = {r.month.month: (r.known, r.estimate) for r in found}
    first, second = (10 + 9) / (8 + 6), 12 / 10
    assert estimates[10] == (12, 12.0)
    assert estimates[11] == (9, pytest.approx(9 * second))
    assert estimates[12] == (5, pytest.approx(5 * first * second))


def test_history_gives_back_any_past_instant(spark):
    at = lambda day, month=1: dt.datetime(2023, month, day, tzinfo=UTC)
    rows = [
        filing(1, 1, at(1)), filing(1, 3, at(20, 3), code="V10"), filing(1, 2, at(10), code=None),
        filing(2, 1, at(9)), filing(2, 2, at(5)),  # version 1 arrives after version 2
        filing(3, 1, at(7)), filing(3, 2, at(7)),  # both at once
        filing(4, 5, at(2, 4)),
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "history")
    record_history.store_history(record_history.record_history(spark.createDataFrame([*rows, rows[0]], RECORD_SCHEMA)), path)
    whole = sorted((r.record_id, r.version) for r in record_history.read_history(spark, path).collect())
    assert whole == [(1, 1), (1, 2), (1, 3), (2, 2), (3, 2), (4, 5)]
    for instant in [at(1), at(6), at(9), at(10), at(19, 3), at(20, 3), at(1, 5)]:
        standing = {}
        for r in rows:
            if r[3] <= instant:
                standing[r[0]] = max(standing.get(r[0], 0), r[1])
        found = record_history.records_as_of(spark, path, instant).collect()
        assert sorted((r.record_id, r.version) for r in found) == sorted(standing.items()), instant


def test_checks_name_every_problem(spark):
    at = dt.datetime(2023, 1, 5, 12, tzinfo=UTC)
    day = dt.date(2023, 1, 5)
    rows = [
        filing(1, 1, at), filing(1, 3, at),  # version 2 is lost
        filing(2, 1, at, area="X", age=-1, sex="Q", code="Q99"),
        filing(3, 1, at, sex="M", code="O10.1"), filing(4, 1, at, died_on=dt.date(2023, 1, 6)),
        (5, 0, day, at, "A", "F", "h1", "R5", None, None, None),
    ]
    areas = spark.createDataFrame([("A",)], "area_code string")
    schema = "chapter_code string, chapter_no int, first_code string, last_code string"
    chapters = spark.createDataFrame([("I00-I99", 9, "I00", "I99"), ("O00-O99", 15, "O00", "O99")], schema)
    found = record_checks.checked_versions(spark.createDataFrame([*rows, rows[0]], RECORD_SCHEMA), areas, chapters).collect()
    assert {(r.record_id, r.version): r.problems for r in found} == {
        (1, 1): [], (1, 3): ["version"], (2, 1): ["age", "area", "cause", "sex"], (3, 1): ["pregnancy"],
        (4, 1): ["date"], (5, 0): ["origin", "race", "version"],
    }


def test_proportionate_mortality_by_hand(spark):
    rows = [("H1", "R1", 70, "I21.4")] * 3 + [("H1", "R1", 70, "V01")] + [("H2", "R1", 75, "I21")] + [("H2", "R1", 79, "V01")] * 3
    rows += [(None, "R1", 95, "I21"), ("H2", "R1", None, "I21"), ("H2", "R1", 70, None)]
    schema = "hispanic_origin_code string, race_code string, age_years int, underlying_code string, sex string"
    found = proportions.proportionate_mortality(spark.createDataFrame([(*r, "F") for r in rows], schema)).collect()
    # Half of the eight deaths in the band are I21, so each group of four expects two.
    assert {(r.ethnicity, r.cause): (r.observed, r.expected, r.pmr) for r in found} == {
        ("hispanic", "I21"): (3, 2, 1.5), ("hispanic", "V01"): (1, 2, 0.5),
        ("white_nh", "I21"): (1, 2, 0.5), ("white_nh", "V01"): (3, 2, 1.5), ("other", "I21"): (1, 1, 1),
    }
