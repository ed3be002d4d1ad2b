"""Individual death records: current versions, cause chapters and filing audits.

Records arrive as filings and amendments, in filing order, sometimes twice.
Every per-record step is an aggregate on ``record_id`` (``max``/``min`` of a
struct led by ``version``), which Spark combines on the map side; a record
re-sent many times therefore costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.expressions import safe_ratio
from ratekit.operators.joins import fits_in
from ratekit.sources.tables import DEATH_RECORD_COLUMNS

# Largest chapter list that is broadcast for the chapter range join; a longer
# one is joined on the code's first character.
MAX_CHAPTER_ROWS = 10_000


def utc_date(spark: SparkSession, ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(ts, tz))


def current_records(records: DataFrame, columns: Sequence[str] = DEATH_RECORD_COLUMNS) -> DataFrame:
    """The highest version of every record: record_id, version and ``columns``, as stored.

    Only these columns are read and shuffled. Rows that repeat a record's version
    are copies of one message.

    The result depends only on the set of rows: a lower version arriving
    later never replaces a higher one, and repeated messages change nothing.
    """
    others = [c for c in columns if c not in ("record_id", "version")]
    latest = records.groupBy("record_id").agg(F.max(F.struct("version", *others)).alias("r"))
    return latest.select("record_id", *[F.col(f"r.{c}").alias(c) for c in ("version", *others)])


def first_filings(records: DataFrame) -> DataFrame:
    """Each record's first filing (lowest version): died_on, filed_at, area_code."""
    first = records.groupBy("record_id").agg(
        F.min(F.struct("version", "filed_at", "died_on", "area_code")).alias("f")
    )
    return first.select(
        "record_id",
        F.col("f.version").alias("version"),
        F.col("f.died_on").alias("died_on"),
        F.col("f.filed_at").alias("filed_at"),
        F.col("f.area_code").alias("area_code"),
    )


def with_filing_lag(spark: SparkSession, first: DataFrame) -> DataFrame:
    """Add ``lag_days`` (death to UTC filing date) and ``month`` of death."""
    return first.withColumn("lag_days", F.datediff(utc_date(spark, F.col("filed_at")), F.col("died_on"))).withColumn(
        "month", F.trunc("died_on", "month")
    )


def assign_chapters(df: DataFrame, code: str, chapters: DataFrame, prefix: str = "") -> DataFrame:
    """Attach ``chapter_code`` and ``chapter_no`` of the chapter containing ``code``.

    A code belongs to the chapter whose ``first_code <= its first three
    characters <= last_code`` in text order. A chapter list of at most
    ``MAX_CHAPTER_ROWS`` rows is broadcast and each data row meets it in a
    nested loop over that short list. A longer list is joined on the first
    character instead: text order puts a code's first character between those
    of its chapter's bounds, so each chapter is repeated once per first
    character it spans, the join shuffles both sides on that character (split
    by adaptive execution where one character holds many rows) and the range
    test runs on the matches.
    """
    ch = chapters.select(
        F.col("chapter_code").alias(f"{prefix}chapter_code"),
        F.col("chapter_no").alias(f"{prefix}chapter_no"),
        F.col("first_code").alias("_first"),
        F.col("last_code").alias("_last"),
    )
    head = F.substring(F.col(code), 1, 3)
    in_range = (head >= F.col("_first")) & (head <= F.col("_last"))
    if fits_in(ch, MAX_CHAPTER_ROWS):
        joined = df.join(F.broadcast(ch), in_range, "left")
        return joined.drop("_first", "_last")
    spans = ch.withColumn("_lead", F.explode(F.sequence(F.ascii("_first"), F.ascii("_last"))))
    keyed = df.withColumn("_head_lead", F.ascii(F.substring(F.col(code), 1, 1)))
    joined = keyed.join(spans, (F.col("_head_lead") == F.col("_lead")) & in_range, "left")
    return joined.drop("_first", "_last", "_lead", "_head_lead")


def record_chapters(current: DataFrame, chapters: DataFrame) -> DataFrame:
    return assign_chapters(current.select("record_id", "underlying_code"), "underlying_code", chapters)


GRAIN_COLUMNS = (
    "died_on", "area_code", "hispanic_origin_code", "race_code", "sex", "age_years", "underlying_code"
)


def export_grain_counts(current: DataFrame, chapters: DataFrame) -> DataFrame:
    """Current records counted at the export's grain; ages above 100 become 100."""
    keyed = assign_chapters(current, "underlying_code", chapters).select(
        F.year("died_on").alias("year"),
        "area_code",
        "hispanic_origin_code",
        "race_code",
        "sex",
        F.when(F.col("age_years") > 100, F.lit(100)).otherwise(F.col("age_years")).alias("age"),
        "chapter_code",
    )
    keys = ["year", "area_code", "hispanic_origin_code", "race_code", "sex", "age", "chapter_code"]
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("deaths"))


def amendment_changes(records: DataFrame, chapters: DataFrame) -> DataFrame:
    """Records with more than one version, and whether the chapter moved."""
    rows = assign_chapters(records.select("record_id", "version", "filed_at", "underlying_code"),
                           "underlying_code", chapters)
    per = rows.groupBy("record_id").agg(
        F.size(F.collect_set("version")).cast("bigint").alias("n_versions"),
        F.min(F.struct("version", "chapter_code", "filed_at")).alias("lo"),
        F.max(F.struct("version", "chapter_code", "filed_at")).alias("hi"),
    )
    return per.where(F.col("n_versions") > 1).select(
        "record_id",
        "n_versions",
        F.col("lo.chapter_code").alias("first_chapter"),
        F.col("hi.chapter_code").alias("last_chapter"),
        (~F.col("lo.chapter_code").eqNullSafe(F.col("hi.chapter_code"))).alias("chapter_changed"),
        F.col("lo.filed_at").alias("first_filed_at"),
        F.col("hi.filed_at").alias("last_filed_at"),
    )


def duplicate_messages(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Per UTC filing day: rows, distinct messages, repeats and amendments."""
    per_msg = records.groupBy(
        utc_date(spark, F.col("filed_at")).alias("filing_date"), "record_id", "version"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return per_msg.groupBy("filing_date").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.count(F.when(F.col("version") > 1, F.lit(1))).alias("n_amendments"),
    )


def late_filings(spark: SparkSession, records: DataFrame, late_after_days: int = 60) -> DataFrame:
    first = with_filing_lag(spark, first_filings(records))
    out = first.groupBy("month", "area_code").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("lag_days") > late_after_days, F.lit(1))).alias("n_late"),
    )
    return out.withColumn("share_late", safe_ratio("n_late", "n_records"))


def provisional_completeness(spark: SparkSession, records: DataFrame) -> DataFrame:
    first = with_filing_lag(spark, first_filings(records))
    out = first.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("lag_days") <= 30, F.lit(1))).alias("n30"),
        F.count(F.when(F.col("lag_days") <= 90, F.lit(1))).alias("n90"),
    )
    return out.select(
        "month",
        "n_records",
        safe_ratio("n30", "n_records").alias("within_30"),
        safe_ratio("n90", "n_records").alias("within_90"),
    )


def filing_lag_quantiles(spark: SparkSession, records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of filing lag per area.

    ``percentile_approx`` keeps a bounded sketch per group, so an area with a
    third of all records costs no more memory than a small one.
    """
    first = with_filing_lag(spark, first_filings(records))
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    out = first.groupBy("area_code").agg(F.count(F.lit(1)).alias("n_records"), q.alias("q"))
    return out.select(
        "area_code", "n_records", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def age_quantiles(current: DataFrame, chapters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = assign_chapters(current.where(F.col("age_years").isNotNull()), "underlying_code", chapters)
    q = F.percentile_approx("age_years", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("sex", "chapter_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "sex",
        "chapter_code",
        "n",
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )


def distinct_records_by_state(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct record ids per (state, month of death), counted exactly.

    Repeated ids are dropped before the count, within each map task first, so
    groups of every size take the same path.
    """
    rows = records.select("record_id", "area_code", F.trunc("died_on", "month").alias("month")).join(
        areas.select("area_code", "state_code"), "area_code", "inner"
    )
    distinct = rows.where(F.col("record_id").isNotNull()).select("state_code", "month", "record_id").distinct()
    return distinct.groupBy("state_code", "month").agg(F.count(F.lit(1)).alias("n_records"))


def frequent_codes(current: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Underlying codes holding at least ``min_share`` of coded current records.

    Counts are exact: the per-code aggregate is combined on the map side, so
    even a code with a third of all records ships one partial count per task.
    The total comes from a window over the per-code counts, whose size is the
    number of distinct codes.
    """
    from pyspark.sql import Window

    coded = current.where(F.col("underlying_code").isNotNull())
    counts = coded.groupBy("underlying_code").agg(F.count(F.lit(1)).alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy(F.lit(0)))
    flagged = counts.withColumn("_frequent", F.col("est_count").cast("double") >= F.lit(min_share) * total)
    return flagged.where(F.col("_frequent")).drop("_frequent")
