"""Structured Streaming jobs over death-record filings.

Filings are read as a file stream (new Parquet files landing in a folder).
Every job keeps its progress in a checkpoint folder, so a restart resumes
from the last committed micro-batch without loss or double counting:

* ``daily_filing_counts``: de-duplicates messages within the watermark and
  keeps running per-day counts in update mode.
* ``record_version_sets``: keeps each record's distinct versions in a
  built-in streaming aggregation; every micro-batch turns the records it
  touched into +/- deltas per output key (current chapter and month,
  known/uncoded state per week end, or the week of the first filing).
  Backlog, chapter and weekly counts are sums of these deltas.
* ``weekly_death_counts``: counts each record's first filing (lowest
  version) in its week of death and closes each week 28 days after it ends,
  by the latest filing time seen, appending each closed week once.

Update-mode outputs are written per micro-batch into ``batch_id=N`` folders
by ``foreachBatch``; a replayed batch overwrites only its own folder, so
writes are idempotent, and readers resolve the latest value per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WEEK_CLOSE_DAYS = 28


def filings_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of filing rows from a folder of Parquet files (or one file)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("basePath", folder).parquet(os.path.join(folder, f"{name[:-1]}[{name[-1]}]"))
    return reader.parquet(path)


def batch_log_writer(path: str):
    """``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def read_batch_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns from the latest batch that emitted each key."""
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return agg.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Daily counts of new filings and amendments.


def daily_filing_counts(stream: DataFrame, out_dir: str):
    """Start the daily counts query; returns the running query.

    Filings count however late their file lands, so no watermark drops rows;
    the state keeps one (record_id, version) key per filing.
    """
    deduped = stream.dropDuplicates(["record_id", "version"])
    counts = deduped.groupBy(F.window("filed_at", "1 day").alias("day"), "area_code").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("version") == 1, F.lit(1))).alias("n_new"),
        F.count(F.when(F.col("version") > 1, F.lit(1))).alias("n_amended"),
    )
    out = counts.select(
        F.col("day.start").alias("day_ts"),
        "area_code",
        "n_messages",
        "n_new",
        "n_amended",
    )
    return (
        out.writeStream.outputMode("update")
        .foreachBatch(batch_log_writer(os.path.join(out_dir, "log")))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


DAILY_LOG_SCHEMA = "day_ts timestamp, area_code string, n_messages bigint, n_new bigint, n_amended bigint"


def daily_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    from ratekit.plans.records import utc_date

    log = read_batch_log(spark, os.path.join(out_dir, "log"), DAILY_LOG_SCHEMA)
    latest = latest_per_key(log, ["day_ts", "area_code"], ["n_messages", "n_new", "n_amended"])
    return latest.select(
        utc_date(spark, F.col("day_ts")).alias("filing_date"), "area_code", "n_messages", "n_new", "n_amended"
    )


# Weekly death counts, closed 28 days after each week ends.
#
# A record's first filing is its lowest version, which may arrive in any
# micro-batch, so each record keeps its version set (``record_version_sets``)
# and every micro-batch writes the change it makes to the per-week counts:
# +1 where the record's first filing now counts, -1 where its first filing
# before this batch counted. The stream's progress is the latest filed_at it
# has seen; a week closes once that passes the week's end plus 28 days, and
# the micro-batch that closes it appends the week's summed deltas once.

WEEK_OUT_SCHEMA = "week_start date, area_code string, deaths bigint"
WEEK_DELTA_SCHEMA = "week_start date, area_code string, delta bigint"


def week_start_of(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def week_deadline(week_start: Column) -> Column:
    """Close time of a week: its end (the next Monday 00:00 UTC) plus 28 days."""
    return F.timestamp_seconds((F.unix_date(week_start) + 7 + WEEK_CLOSE_DAYS).cast("bigint") * 86400)


FIRST_COUNT_TYPE = "array<struct<week_start:date,area_code:string,delta:int>>"


def _first_filing_count(versions: Column, sign: int) -> Column:
    """``[(week_start, area_code, sign)]`` for the lowest version when it counts, else ``[]``."""
    first = F.array_min(versions)
    week = week_start_of(first["died_on"])
    counts = first.isNotNull() & (first["filed_at"] < week_deadline(week))
    item = F.struct(week.alias("week_start"), first["area_code"].alias("area_code"), F.lit(sign).alias("delta"))
    return F.when(counts, F.array(item)).otherwise(F.array().cast(FIRST_COUNT_TYPE))


def first_filing_deltas(touched: DataFrame) -> DataFrame:
    """Per (week, area), the change in counted records this micro-batch brought."""
    versions, batch_at = F.col("versions"), F.col("batch_at")
    moves = F.concat(_first_filing_count(versions, 1), _first_filing_count(_before_batch(versions, batch_at), -1))
    rows = touched.select(F.explode(moves).alias("m")).select("m.*")
    sums = rows.groupBy("week_start", "area_code").agg(F.sum("delta").cast("bigint").alias("delta"))
    return sums.where(F.col("delta") != 0)


def _weekly_batch_writer(out_dir: str):
    """``foreachBatch`` function: write deltas and progress, then append newly closed weeks.

    Every output goes to a ``batch_id=N`` folder that a replay overwrites with
    the same content, so a restart neither loses nor repeats a week.
    """
    deltas_dir, marks_dir, weeks_dir = (os.path.join(out_dir, d) for d in ("deltas", "marks", "weeks"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.persist()
        first_filing_deltas(touched).write.mode("overwrite").parquet(os.path.join(deltas_dir, f"batch_id={batch_id}"))
        filed = F.array_max(F.transform(F.col("versions"), lambda v: v["filed_at"]))
        touched.agg(F.max(filed).alias("seen_to")).write.mode("overwrite").parquet(
            os.path.join(marks_dir, f"batch_id={batch_id}")
        )
        touched.unpersist()
        marks = spark.read.schema("seen_to timestamp, batch_id bigint").parquet(marks_dir)
        before, now = marks.agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("seen_to"))),
            F.max(F.when(F.col("batch_id") <= batch_id, F.col("seen_to"))),
        ).first()
        if now is None:
            return
        deltas = spark.read.schema(f"{WEEK_DELTA_SCHEMA}, batch_id bigint").parquet(deltas_dir)
        deadline = week_deadline(F.col("week_start"))
        closes = deadline <= F.lit(now)
        if before is not None:
            closes = closes & (deadline > F.lit(before))
        closing = deltas.where((F.col("batch_id") <= batch_id) & closes)
        weeks = closing.groupBy("week_start", "area_code").agg(F.sum("delta").cast("bigint").alias("deaths"))
        weeks.where(F.col("deaths") > 0).write.mode("overwrite").parquet(
            os.path.join(weeks_dir, f"batch_id={batch_id}")
        )

    return write


def weekly_death_counts(stream: DataFrame, out_dir: str):
    """Start the weekly counts query; closed weeks land in ``out_dir/weeks``."""
    touched = record_version_sets(stream, [F.col("died_on"), F.col("area_code")])
    return (
        touched.writeStream.outputMode("update")
        .foreachBatch(_weekly_batch_writer(out_dir))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def weekly_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The closed weeks appended so far."""
    weeks = read_batch_log(spark, os.path.join(out_dir, "weeks"), WEEK_OUT_SCHEMA)
    return weeks.select("week_start", "area_code", "deaths")


# Per-record version sets: backlog of uncoded records and chapter counts.
#
# Each record's state is the set of its distinct versions seen so far, kept
# by a built-in streaming aggregation (``collect_list`` after a streaming
# de-duplication on ``(record_id, version)``), so the state lives in the
# JVM state store and no Python runs per record. Every element is tagged
# with the timestamp of the micro-batch that brought it
# (``current_timestamp()`` is fixed per micro-batch and recorded in the
# offset log, so a replayed batch sees the same value). In update mode a
# micro-batch emits only the records it touched; comparing the record's
# answer computed from all its versions with the answer from the versions
# seen before this batch gives exact +/- deltas, whatever order the rows
# arrive in. Each batch writes only the summed deltas per output key.


def record_version_sets(stream: DataFrame, payload: list[Column]) -> DataFrame:
    """Stream of ``(record_id, versions, batch_at)`` for records touched in a micro-batch.

    ``versions`` holds one struct per distinct version: ``version``,
    ``filed_at``, the ``payload`` columns and ``seen_at`` (the micro-batch
    that first brought it). Elements with ``seen_at < batch_at`` were known
    before the current micro-batch.
    """
    element = F.struct(
        F.col("version"), F.col("filed_at"), *payload, F.current_timestamp().alias("seen_at")
    )
    rows = stream.dropDuplicates(["record_id", "version"]).select("record_id", element.alias("v"))
    return rows.groupBy("record_id").agg(
        F.collect_list("v").alias("versions"), F.max("v.seen_at").alias("batch_at")
    )


def _before_batch(versions: Column, batch_at: Column) -> Column:
    return F.filter(versions, lambda v: v["seen_at"] < batch_at)


def current_group_deltas(touched: DataFrame, keys: list[str]) -> DataFrame:
    """Per output key, +1 for each record's current version, -1 for its previous one.

    The current version is the highest among all versions of the record; the
    previous one is the highest among those seen before this micro-batch
    (none for a new record). Records whose key did not change cancel out.
    """
    now = F.array_max(F.col("versions"))
    before = F.array_max(_before_batch(F.col("versions"), F.col("batch_at")))
    moves = touched.select(
        F.explode(
            F.array(
                F.struct(*[now[k].alias(k) for k in keys], F.lit(1).alias("delta")),
                F.struct(*[before[k].alias(k) for k in keys], F.when(before.isNotNull(), F.lit(-1)).otherwise(0).alias("delta")),
            )
        ).alias("m")
    ).select("m.*")
    sums = moves.groupBy(*keys).agg(F.sum("delta").cast("bigint").alias("delta"))
    return sums.where(F.col("delta") != 0)


def _state_by_period(elements: Column, sign: int) -> Column:
    """Deltas of one record's state at each period end, from a set of versions.

    ``elements`` are structs ``(period, version, flag)`` where ``period`` is
    the first period end after the filing. At a period end the record is
    known if some version was filed before it, and its flag is that of the
    highest such version. The result has one struct per distinct period:
    ``known`` (1 at the first period) and ``flagged`` (change of the flag
    since the previous period), both multiplied by ``sign``.
    """
    periods = F.array_sort(F.array_distinct(F.transform(elements, lambda e: e["period"])))

    def flag_at(period: Column) -> Column:
        latest = F.array_max(
            F.transform(
                F.filter(elements, lambda e: e["period"] <= period),
                lambda e: F.struct(e["version"].alias("version"), e["flag"].cast("int").alias("flag")),
            )
        )
        return latest["flag"]

    return F.transform(
        periods,
        lambda p, i: F.struct(
            p.alias("period"),
            F.when(i == 0, F.lit(sign)).otherwise(F.lit(0)).alias("known"),
            (
                (flag_at(p) - F.when(i == 0, F.lit(0)).otherwise(flag_at(F.get(periods, i - 1)))) * F.lit(sign)
            ).alias("flagged"),
        ),
    )


def period_state_deltas(touched: DataFrame, period_of: Callable[[Column], Column]) -> DataFrame:
    """Per period end, the change in known and flagged records this micro-batch brought.

    ``period_of`` maps a filing timestamp column to the first period end
    after it. The versions carry a boolean ``flag`` payload. The record's
    contribution computed from all its versions is added and the one from
    the versions seen before this batch is subtracted.
    """
    def elements(arr: Column) -> Column:
        return F.transform(
            arr,
            lambda v: F.struct(
                period_of(v["filed_at"]).alias("period"), v["version"].alias("version"), v["flag"].alias("flag")
            ),
        )

    versions, batch_at = F.col("versions"), F.col("batch_at")
    events = F.concat(
        _state_by_period(elements(versions), 1),
        _state_by_period(elements(_before_batch(versions, batch_at)), -1),
    )
    rows = touched.select(F.explode(events).alias("e")).select("e.*")
    sums = rows.groupBy("period").agg(
        F.sum("known").cast("bigint").alias("d_known"), F.sum("flagged").cast("bigint").alias("d_flagged")
    )
    return sums.where((F.col("d_known") != 0) | (F.col("d_flagged") != 0))


def delta_log_writer(path: str, to_deltas):
    """``foreachBatch`` function writing each batch's summed deltas to ``batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        to_deltas(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def run_version_sets(touched: DataFrame, to_deltas, out_dir: str):
    """Start the version-set query, writing summed deltas per micro-batch; returns the query."""
    return (
        touched.writeStream.outputMode("update")
        .foreachBatch(delta_log_writer(os.path.join(out_dir, "deltas"), to_deltas))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def read_delta_log(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(os.path.join(out_dir, "deltas"))
