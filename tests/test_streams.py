"""Streaming jobs: out-of-order arrival, repeated messages and restarts.

Made-up filings land in three files. The first run sees two of them, one
file per micro-batch, and stops; the third file lands and the query is
restarted on the same work folder. After each run the final tables must
equal the reference SQL over the rows landed so far, so a restart neither
loses nor double counts anything.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from ratekit.jobs import streams, streams_sql
from ratekit.streaming import filings
from tests.support import assert_same_rows

RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.int64()),
        ("version", pa.int32()),
        ("died_on", pa.date32()),
        ("filed_at", pa.timestamp("us", tz="UTC")),
        ("area_code", pa.string()),
        ("sex", pa.string()),
        ("hispanic_origin_code", pa.string()),
        ("race_code", pa.string()),
        ("age_years", pa.int32()),
        ("underlying_code", pa.string()),
        ("cause_text", pa.string()),
    ]
)

# Made-up chapters: two code ranges; codes outside them get no chapter.
CHAPTERS = pa.table(
    {
        "chapter_code": ["C00-D49", "I00-J99"],
        "chapter_no": pa.array([1, 2], pa.int32()),
        "chapter_name": ["Tumours", "Heart and lungs"],
        "first_code": ["C00", "I00"],
        "last_code": ["D49", "J99"],
    }
)


def _row(record_id, version, died_on, filed_at, code):
    return {
        "record_id": record_id,
        "version": version,
        "died_on": died_on,
        "filed_at": filed_at,
        "area_code": "01001",
        "sex": "F",
        "hispanic_origin_code": None,
        "race_code": None,
        "age_years": 70,
        "underlying_code": code,
        "cause_text": None,
    }


D = dt.date
UTC = dt.timezone.utc


def T(*args):
    return dt.datetime(*args, tzinfo=UTC)


# Made-up filings. Record 2's amendment lands before its first version,
# record 1's first version is sent twice, record 3 is filed exactly at a
# Monday 00:00 and later loses its code, record 4 has a code in no chapter
# and then a late row for an older version.
FILES = [
    [
        _row(1, 1, D(2024, 1, 1), T(2024, 1, 3, 9), None),
        _row(2, 2, D(2024, 1, 2), T(2024, 1, 20, 12), "I21"),
    ],
    [
        _row(2, 1, D(2024, 1, 2), T(2024, 1, 5, 8), "C50"),
        _row(1, 1, D(2024, 1, 1), T(2024, 1, 3, 9), None),
        _row(3, 1, D(2024, 1, 6), T(2024, 1, 8, 0), "J18"),
        _row(4, 2, D(2024, 1, 30), T(2024, 2, 12, 7), "Z99"),
    ],
    [
        _row(1, 2, D(2024, 1, 1), T(2024, 1, 16, 10), "J18"),
        _row(3, 2, D(2024, 1, 6), T(2024, 1, 22, 15), None),
        _row(4, 1, D(2024, 1, 30), T(2024, 2, 1, 7), "I10"),
        _row(5, 1, D(2024, 2, 3), T(2024, 2, 10, 23, 59, 59), None),
        _row(2, 2, D(2024, 1, 2), T(2024, 1, 20, 12), "I21"),
    ],
]


def _land(folder: str, index: int) -> None:
    """Write one file of filings atomically into the watched folder."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{index}.parquet")
    pq.write_table(pa.Table.from_pylist(FILES[index], RECORD_SCHEMA), staging)
    os.replace(staging, os.path.join(folder, f"part-{index}.parquet"))


def _tables_dir():
    root = tempfile.mkdtemp(prefix="ratekit-stream-test-")
    records = os.path.join(root, "death_records.parquet")
    os.makedirs(records)
    pq.write_table(CHAPTERS, os.path.join(root, "cause_chapters.parquet"))
    return root, records


def test_daily_counts_keep_filings_that_land_weeks_late(spark):
    root, records = _tables_dir()
    out = os.path.join(root, "work")

    def run():
        stream = filings.filings_stream(spark, records, spark.read.parquet(records).schema, files_per_batch=1)
        filings.run_available(filings.daily_filing_counts(stream, out))
        assert_same_rows(filings.daily_counts_table(spark, out), root, streams_sql.DAILY_FILING_COUNTS_STREAM_SQL)

    for landed in ((0, 1), (2,)):
        for index in landed:
            _land(records, index)
        run()


def test_chapter_counts_restart_and_order(spark):
    root, records = _tables_dir()
    out = os.path.join(root, "work")
    chapters = spark.read.parquet(os.path.join(root, "cause_chapters.parquet"))
    for index in (0, 1):
        _land(records, index)

    def run():
        stream = filings.filings_stream(spark, records, spark.read.parquet(records).schema, files_per_batch=1)
        filings.run_available(streams.start_chapter_counts(stream, chapters, out))

    run()
    assert_same_rows(streams.chapter_counts_table(spark, out), root, streams_sql.CHAPTER_COUNTS_BY_MONTH_STREAM_SQL)
    _land(records, 2)
    run()
    assert_same_rows(streams.chapter_counts_table(spark, out), root, streams_sql.CHAPTER_COUNTS_BY_MONTH_STREAM_SQL)
    assert len(os.listdir(os.path.join(out, "deltas"))) >= 3


def test_uncoded_backlog_restart_and_order(spark):
    root, records = _tables_dir()
    out = os.path.join(root, "work")
    for index in (0, 1):
        _land(records, index)

    def run():
        schema = spark.read.parquet(records).schema
        stream = filings.filings_stream(spark, records, schema, files_per_batch=1)
        filings.run_available(streams.start_uncoded_backlog(spark, stream, out))
        return streams.uncoded_backlog_table(spark, out, spark.read.parquet(records))

    assert_same_rows(run(), root, streams_sql.UNCODED_BACKLOG_BY_WEEK_SQL)
    _land(records, 2)
    result = run()
    assert_same_rows(result, root, streams_sql.UNCODED_BACKLOG_BY_WEEK_SQL)
    by_week = {r.week_end.date(): (r.known, r.backlog) for r in result.collect()}
    # Week ending Monday 15 January: records 1 (uncoded), 2 (v1 coded) and 3 (filed at
    # 8 January 00:00, coded) are known; record 1's code arrives on 16 January.
    assert by_week[D(2024, 1, 15)] == (3, 1)


# Made-up filings for the weekly counts. Record 10 has no version 1 and its
# versions arrive highest first; record 11's first filing comes after its
# week closed; record 12 is sent twice; record 13's amendment moves the death
# to another week and area; record 14 is filed exactly at its week's close;
# record 20, filed in April, closes every January week.
def _weekly_row(record_id, version, died_on, filed_at, area="01001"):
    row = _row(record_id, version, died_on, filed_at, None)
    row["area_code"] = area
    return row


WEEKLY_FILES = [
    [
        _weekly_row(10, 3, D(2024, 1, 3), T(2024, 1, 20, 9)),
        _weekly_row(12, 1, D(2024, 1, 2), T(2024, 1, 4, 9), "01003"),
        _weekly_row(13, 1, D(2024, 1, 7), T(2024, 1, 9, 9)),
    ],
    [
        _weekly_row(10, 2, D(2024, 1, 3), T(2024, 1, 6, 9)),
        _weekly_row(12, 1, D(2024, 1, 2), T(2024, 1, 4, 9), "01003"),
        _weekly_row(13, 2, D(2024, 1, 8), T(2024, 1, 12, 9), "01005"),
        _weekly_row(14, 1, D(2024, 1, 10), T(2024, 2, 12, 0)),
        _weekly_row(15, 1, D(2024, 1, 10), T(2024, 2, 11, 23, 59, 59)),
    ],
    [
        _weekly_row(11, 1, D(2024, 1, 2), T(2024, 2, 6, 1)),
        _weekly_row(20, 1, D(2024, 3, 30), T(2024, 4, 1, 9)),
    ],
]


def _expected_weeks(rows):
    """Brute force: each record's lowest version, counted if filed before its week's close."""
    first = {}
    for r in rows:
        if r["record_id"] not in first or r["version"] < first[r["record_id"]]["version"]:
            first[r["record_id"]] = r
    seen_to = max(r["filed_at"] for r in rows)
    counts = {}
    for r in first.values():
        start = r["died_on"] - dt.timedelta(days=r["died_on"].weekday())
        close = dt.datetime.combine(start + dt.timedelta(days=35), dt.time(), tzinfo=UTC)
        if r["filed_at"] < close <= seen_to:
            key = (start, r["area_code"])
            counts[key] = counts.get(key, 0) + 1
    return sorted((s, a, n) for (s, a), n in counts.items())


def test_weekly_counts_lowest_version_and_restart(spark):
    root = tempfile.mkdtemp(prefix="ratekit-stream-test-")
    records = os.path.join(root, "death_records.parquet")
    os.makedirs(records)
    out = os.path.join(root, "work")

    def land(index):
        staging = os.path.join(root, f"staging-{index}.parquet")
        pq.write_table(pa.Table.from_pylist(WEEKLY_FILES[index], RECORD_SCHEMA), staging)
        os.replace(staging, os.path.join(records, f"part-{index}.parquet"))

    def run():
        stream = filings.filings_stream(spark, records, spark.read.parquet(records).schema, files_per_batch=1)
        filings.run_available(filings.weekly_death_counts(stream, out))
        table = filings.weekly_counts_table(spark, out)
        return sorted((r.week_start, r.area_code, r.deaths) for r in table.collect())

    land(0)
    land(1)
    assert run() == _expected_weeks(WEEKLY_FILES[0] + WEEKLY_FILES[1])
    land(2)
    got = run()
    assert got == _expected_weeks(WEEKLY_FILES[0] + WEEKLY_FILES[1] + WEEKLY_FILES[2])
    assert got == [(D(2024, 1, 1), "01001", 2), (D(2024, 1, 1), "01003", 1), (D(2024, 1, 8), "01001", 1)]
