"""Streaming jobs over death-record filings, run to the end of available input.

Each job starts its query on a fresh work folder under the shared
checkpoint folder, processes all filings available now, and returns the
final table. Restarting a query on the same folder resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratekit.plans.records import assign_chapters, utc_date
from ratekit.session import new_work_dir
from ratekit.sources import tables
from ratekit.streaming import filings


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = tables.death_records(spark, tables_dir).schema
    return filings.filings_stream(spark, tables.table_path(tables_dir, "death_records"), schema)


def daily_filing_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "daily_filings")
    filings.run_available(filings.daily_filing_counts(_stream(spark, tables_dir), out))
    return filings.daily_counts_table(spark, out)


def weekly_death_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "weekly_deaths")
    filings.run_available(filings.weekly_death_counts(_stream(spark, tables_dir), out))
    return filings.weekly_counts_table(spark, out)


def _monday_after(spark: SparkSession, ts):
    """The first Monday 00:00 UTC strictly after ``ts``, as a date."""
    return F.next_day(utc_date(spark, ts), "Mon")


def start_uncoded_backlog(spark: SparkSession, stream: DataFrame, out: str):
    """Start (or resume, on the same ``out``) the backlog query over a filings stream.

    The stream keeps each record's versions; every micro-batch adds, per week
    end, the change in known and uncoded records it causes (a late row filed
    in an earlier week corrects that week).
    """
    touched = filings.record_version_sets(stream, [F.col("underlying_code").isNull().alias("flag")])

    def to_deltas(batch: DataFrame) -> DataFrame:
        return filings.period_state_deltas(batch, lambda ts: _monday_after(spark, ts))

    return filings.run_version_sets(touched, to_deltas, out)


def uncoded_backlog_table(spark: SparkSession, out: str, records: DataFrame) -> DataFrame:
    """Running known and backlog counts over every week end the filings span."""
    deltas = filings.read_delta_log(spark, out, "period date, d_known bigint, d_flagged bigint")
    per_week = deltas.groupBy(F.col("period").alias("week_end")).agg(
        F.sum("d_known").alias("d_known"), F.sum("d_flagged").alias("d_backlog")
    )
    span = records.agg(
        _monday_after(spark, F.min("filed_at")).alias("lo"), _monday_after(spark, F.max("filed_at")).alias("hi")
    )
    weeks = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    grid = weeks.join(per_week, "week_end", "left")
    running = Window.orderBy("week_end").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        F.timestamp_seconds(F.unix_date("week_end").cast("bigint") * 86400).alias("week_end"),
        F.sum(F.coalesce("d_known", F.lit(0))).over(running).cast("bigint").alias("known"),
        F.sum(F.coalesce("d_backlog", F.lit(0))).over(running).cast("bigint").alias("backlog"),
    )


def uncoded_backlog_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known and still-uncoded records at each Monday 00:00 UTC week end."""
    out = new_work_dir(spark, "uncoded_backlog")
    filings.run_available(start_uncoded_backlog(spark, _stream(spark, tables_dir), out))
    return uncoded_backlog_table(spark, out, tables.death_records(spark, tables_dir))


CHAPTER_KEYS = ["month", "chapter_code"]


def start_chapter_counts(stream: DataFrame, chapters: DataFrame, out: str):
    """Start (or resume, on the same ``out``) the chapter counts query over a filings stream.

    The stream keeps each record's versions; every micro-batch adds +1 at
    the current (month, chapter) of each record it touched and -1 at the
    one the record had before.
    """
    with_chapter = assign_chapters(stream, "underlying_code", chapters)
    touched = filings.record_version_sets(
        with_chapter, [F.trunc("died_on", "month").alias("month"), F.col("chapter_code")]
    )
    return filings.run_version_sets(
        touched, lambda batch: filings.current_group_deltas(batch, CHAPTER_KEYS), out
    )


def chapter_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """Current records per (month, chapter_code): the sum of all deltas so far."""
    deltas = filings.read_delta_log(spark, out, "month date, chapter_code string, delta bigint")
    counts = deltas.groupBy(*CHAPTER_KEYS).agg(F.sum("delta").cast("bigint").alias("deaths"))
    return counts.where(F.col("deaths") > 0)


def chapter_counts_by_month_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records per month of death and cause chapter, moved by amendments."""
    out = new_work_dir(spark, "chapter_counts")
    chapters = tables.cause_chapters(spark, tables_dir)
    filings.run_available(start_chapter_counts(_stream(spark, tables_dir), chapters, out))
    return chapter_counts_table(spark, out)
