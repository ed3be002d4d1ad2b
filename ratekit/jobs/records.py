"""Jobs on individual death records: current versions, chapters and audits."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratekit.functions.expressions import clean_text, safe_ratio, strict_sum, to_int, to_number
from ratekit.jobs.common import current_lines
from ratekit.operators.copies import tasks_for
from ratekit.operators.joins import null_safe_join
from ratekit.operators.storage import stored
from ratekit.plans import duplicates, nowcast, proportions, record_checks, record_history, record_store, surges
from ratekit.plans import records as rec
from ratekit.plans import text
from ratekit.session import new_work_dir
from ratekit.sources import tables
from ratekit.sources.tables import DEATH_RECORD_COLUMNS


def _current(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return rec.current_records(tables.death_records(spark, tables_dir), columns or DEATH_RECORD_COLUMNS)


def current_death_records(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the filings in ``tables_dir`` into the stored records; return the current ones.

    Pass the ``store`` folder of earlier runs to merge only what is new to it;
    without one, a new store is made.
    """
    store = store or new_work_dir(spark, "record_store")
    record_store.merge_filings(tables.death_records(spark, tables_dir), store)
    return record_store.read_current_records(spark, store)


def record_cause_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.record_chapters(_current(spark, tables_dir, "underlying_code"), tables.cause_chapters(spark, tables_dir))


def records_to_export_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.export_grain_counts(_current(spark, tables_dir, *rec.GRAIN_COLUMNS), tables.cause_chapters(spark, tables_dir))


RECONCILED_YEARS = (2022, 2023)


def records_vs_export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths from records beside exported deaths per (year, area, chapter)."""
    counts = rec.export_grain_counts(_current(spark, tables_dir, *rec.GRAIN_COLUMNS), tables.cause_chapters(spark, tables_dir))
    record_side = (
        counts.where(F.col("year").isin(*RECONCILED_YEARS))
        .groupBy("year", "area_code", "chapter_code")
        .agg(F.sum("deaths").cast("bigint").alias("record_deaths"))
    )
    export_side = (
        current_lines(spark, tables_dir, ["year_code", "area_code", "icd_chapter_code", "deaths"])
        .select(
            to_int("year_code").alias("year"),
            clean_text("area_code").alias("area_code"),
            clean_text("icd_chapter_code").alias("chapter_code"),
            to_number("deaths").alias("deaths"),
        )
        .where(F.col("year").isin(*RECONCILED_YEARS))
        .groupBy("year", "area_code", "chapter_code")
        .agg(strict_sum("deaths").cast("double").alias("export_deaths"))
    )
    export_side = export_side.withColumn("in_export", F.lit(True))
    joined = null_safe_join(record_side, export_side, ["year", "area_code", "chapter_code"], "full_outer")
    export_deaths = F.when(F.col("in_export").isNull(), F.lit(0.0)).otherwise(F.col("export_deaths"))
    out = joined.select(
        "year",
        "area_code",
        "chapter_code",
        F.coalesce("record_deaths", F.lit(0)).cast("bigint").alias("record_deaths"),
        export_deaths.alias("export_deaths"),
    ).withColumn("difference", F.col("record_deaths").cast("double") - F.col("export_deaths"))
    return out


def amendment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.amendment_changes(tables.death_records(spark, tables_dir), tables.cause_chapters(spark, tables_dir))


def duplicate_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.duplicate_messages(spark, tables.death_records(spark, tables_dir))


def late_filing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.late_filings(spark, tables.death_records(spark, tables_dir))


def provisional_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.provisional_completeness(spark, tables.death_records(spark, tables_dir))


def filing_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.filing_lag_quantiles(spark, tables.death_records(spark, tables_dir))


def approx_distinct_deaths_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.distinct_records_by_state(tables.death_records(spark, tables_dir), tables.areas(spark, tables_dir))


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.age_quantiles(_current(spark, tables_dir, "sex", "age_years", "underlying_code"), tables.cause_chapters(spark, tables_dir))


def approx_frequent_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.frequent_codes(_current(spark, tables_dir, "underlying_code"))


def cause_text_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    coded = rec.assign_chapters(
        _current(spark, tables_dir, "underlying_code", "cause_text"),
        "underlying_code",
        tables.cause_chapters(spark, tables_dir),
    )
    return text.chapter_terms(coded)


def duplicate_death_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that probably register one death more than once, in clusters."""
    return duplicates.duplicate_clusters(_current(spark, tables_dir, *duplicates.BLOCK, "age_years", "cause_text"))


def nowcast_monthly_deaths(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Known and estimated final deaths of each month and area, as seen on ``as_of``."""
    return nowcast.nowcast_monthly_deaths(tables.death_records(spark, tables_dir), as_of)


def death_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of the records with the time it was in force; return it.

    ``record_history.records_as_of`` reads the records of any past instant from such a store.
    """
    out = os.path.join(new_work_dir(spark, "record_history"), "history")
    records = tables.death_records(spark, tables_dir)
    record_history.store_history(record_history.record_history(records), out, tasks_for(records.count(), 16))
    return record_history.read_history(spark, out).drop("ended")


def cause_surge_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weeks in which each area's deaths from a cause stood out most."""
    current = _current(spark, tables_dir, "area_code", "died_on", "underlying_code")
    return surges.cause_surges(rec.assign_chapters(current, "underlying_code", tables.cause_chapters(spark, tables_dir)))


def proportionate_mortality_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Causes over-represented among each ethnicity's deaths, given sex and age."""
    columns = ["hispanic_origin_code", "race_code", "sex", "age_years", "underlying_code"]
    return proportions.proportionate_mortality(_current(spark, tables_dir, *columns))


def death_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write versions that fail a check to a quarantine table, the others to one of their own; return the failures."""
    out = new_work_dir(spark, "checked_records")
    checked = record_checks.checked_versions(
        tables.death_records(spark, tables_dir), tables.areas(spark, tables_dir), tables.cause_chapters(spark, tables_dir)
    )
    checked = stored(checked, "record-problems")
    quarantine = os.path.join(out, "quarantine")
    checked.where(F.size("problems") > 0).write.parquet(quarantine)
    checked.where(F.size("problems") == 0).drop("problems").write.parquet(os.path.join(out, "passing"))
    return spark.read.schema(checked.schema).parquet(quarantine).select("record_id", "version", "problems")


HOLDOUT_MODULUS = 10


def _labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir, "underlying_code", "cause_text")
    return rec.assign_chapters(current, "underlying_code", tables.cause_chapters(spark, tables_dir))


def train_chapter_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None):
    """Fit the text classifier on labelled records outside the hold-out.

    Returns ``(model, holdout_accuracy, model_path)``. The fitted pipeline is
    saved in ``model_dir`` (a new folder; by default under the shared one) so that
    new records can be scored later, with its accuracy in ``holdout_accuracy`` and
    its results by chapter in ``holdout_report``.
    """
    labelled = _labelled_records(spark, tables_dir).where(
        F.col("cause_text").isNotNull() & F.col("chapter_code").isNotNull()
    )
    is_holdout = (F.col("record_id") % HOLDOUT_MODULUS) == 0
    train = text.with_terms(labelled.where(~is_holdout))
    model = text.chapter_classifier_pipeline().fit(train)
    held = text.predicted_chapters(model, labelled.where(is_holdout))
    path = model_dir or os.path.join(new_work_dir(spark, "chapter_classifier"), "model")
    model.write().save(path)
    report_path = os.path.join(path, "holdout_report")
    text.holdout_report(held, tables.cause_chapters(spark, tables_dir)).write.parquet(report_path)
    totals = spark.read.parquet(report_path).agg(safe_ratio(F.sum("n_correct"), F.sum("n_heldout")))
    acc = totals.first()[0]
    spark.createDataFrame([(acc,)], "accuracy double").write.json(os.path.join(path, "holdout_accuracy"))
    return model, acc, path


def cause_text_chapter_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted chapter for every current record that is not yet coded."""
    model, _acc, _path = train_chapter_classifier(spark, tables_dir)
    current = _current(spark, tables_dir, "underlying_code", "cause_text")
    pending = current.where(F.col("underlying_code").isNull() & F.col("cause_text").isNotNull()).select(
        "record_id", "cause_text"
    )
    return text.predicted_chapters(model, pending).select("record_id", "predicted_chapter")


def cause_classifier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the chapter classifier does on held-out records, by chapter; kept with the fitted model."""
    _model, _acc, path = train_chapter_classifier(spark, tables_dir)
    return spark.read.parquet(os.path.join(path, "holdout_report"))
