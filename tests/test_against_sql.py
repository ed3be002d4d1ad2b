"""Every job with reference SQL returns the same rows as the SQL in DuckDB."""

from __future__ import annotations

import pytest

from ratekit.jobs import (
    analyses,
    analyses_sql,
    areas,
    areas_sql,
    landing,
    landing_sql,
    records,
    records_sql,
    streams,
    streams_sql,
    verbs,
    verbs_sql,
)
from tests.support import assert_same_rows

CASES = [
    (analyses.tidy_counts, analyses_sql.TIDY_COUNTS_SQL),
    (analyses.recovered_tidy_counts, analyses_sql.RECOVERED_TIDY_COUNTS_SQL),
    (analyses.disparity_release, analyses_sql.LINE_ACCOUNT_SQL),
    (records.cause_surge_scan, records_sql.CAUSE_SURGE_SCAN_SQL),
    (analyses.crude_rates, analyses_sql.CRUDE_RATES_SQL),
    (analyses.crude_rates_once, analyses_sql.CRUDE_RATES_ONCE_SQL),
    (analyses.crude_rate_ratios, analyses_sql.CRUDE_RATE_RATIOS_SQL),
    (analyses.population_structure, analyses_sql.POPULATION_STRUCTURE_SQL),
    (analyses.mean_age, analyses_sql.MEAN_AGE_SQL),
    (analyses.age_specific_rates, analyses_sql.AGE_SPECIFIC_RATES_SQL),
    (analyses.age_specific_rates_once, analyses_sql.AGE_SPECIFIC_RATES_ONCE_SQL),
    (analyses.log_rate_curves, analyses_sql.LOG_RATE_CURVES_SQL),
    (analyses.pairwise_rate_ratio, analyses_sql.PAIRWISE_RATE_RATIO_SQL),
    (analyses.pairwise_ratio_summary, analyses_sql.PAIRWISE_RATIO_SUMMARY_SQL),
    (analyses.age_matched_ratios, analyses_sql.AGE_MATCHED_RATIOS_SQL),
    (analyses.age_matched_ratios_once, analyses_sql.AGE_MATCHED_RATIOS_ONCE_SQL),
    (analyses.cause_relative_risk, analyses_sql.CAUSE_RELATIVE_RISK_SQL),
    (analyses.cause_prevalence, analyses_sql.CAUSE_PREVALENCE_SQL),
    (analyses.disparity_summary, analyses_sql.DISPARITY_SUMMARY_SQL),
    (analyses.cause_mix, analyses_sql.CAUSE_MIX_SQL),
    (analyses.cause_mix_stack_bands, analyses_sql.CAUSE_MIX_STACK_BANDS_SQL),
    (analyses.grain_audit, analyses_sql.GRAIN_AUDIT_SQL),
    (analyses.collapsed_cause_mix, analyses_sql.COLLAPSED_CAUSE_MIX_SQL),
    (analyses.focus_cause_share, analyses_sql.FOCUS_CAUSE_SHARE_SQL),
    (analyses.pooled_population_audit, analyses_sql.POOLED_POPULATION_AUDIT_SQL),
    (analyses.leading_causes_by_group, analyses_sql.LEADING_CAUSES_BY_GROUP_SQL),
    (landing.export_footer_notes, landing_sql.EXPORT_FOOTER_NOTES_SQL),
    (landing.strip_export_footer, landing_sql.STRIP_EXPORT_FOOTER_SQL),
    (landing.export_column_profile, landing_sql.EXPORT_COLUMN_PROFILE_SQL),
    (landing.export_file_tail, landing_sql.EXPORT_FILE_TAIL_SQL),
    (landing.export_row_validation, landing_sql.EXPORT_ROW_VALIDATION_SQL),
    (landing.validated_export_slices, landing_sql.VALIDATED_EXPORT_SLICES_SQL),
    (landing.repeated_line_audit, landing_sql.REPEATED_LINE_AUDIT_SQL),
    (landing.current_export_slices, landing_sql.CURRENT_EXPORT_SLICES_SQL),
    (landing.export_slice_audit, landing_sql.EXPORT_SLICE_AUDIT_SQL),
    (landing.code_lookups, landing_sql.CODE_LOOKUPS_SQL),
    (landing.code_pair_check, landing_sql.CODE_PAIR_CHECK_SQL),
    (landing.label_code_crosstab, landing_sql.LABEL_CODE_CROSSTAB_SQL),
    (records.current_death_records, records_sql.CURRENT_DEATH_RECORDS_SQL),
    (records.record_cause_chapters, records_sql.RECORD_CAUSE_CHAPTERS_SQL),
    (records.records_to_export_counts, records_sql.RECORDS_TO_EXPORT_COUNTS_SQL),
    (records.records_vs_export_reconciliation, records_sql.RECORDS_VS_EXPORT_RECONCILIATION_SQL),
    (records.amendment_changes, records_sql.AMENDMENT_CHANGES_SQL),
    (records.duplicate_message_audit, records_sql.DUPLICATE_MESSAGE_AUDIT_SQL),
    (records.late_filing_audit, records_sql.LATE_FILING_AUDIT_SQL),
    (records.provisional_completeness, records_sql.PROVISIONAL_COMPLETENESS_SQL),
    (records.approx_frequent_codes, records_sql.APPROX_FREQUENT_CODES_SQL),
    (areas.area_tidy_counts, areas_sql.AREA_TIDY_COUNTS_SQL),
    (areas.area_crude_rates, areas_sql.AREA_CRUDE_RATES_SQL),
    (areas.area_age_matched_ratios, areas_sql.AREA_AGE_MATCHED_RATIOS_SQL),
    (areas.state_disparity_summary, areas_sql.STATE_DISPARITY_SUMMARY_SQL),
    (areas.urban_class_crude_rates, areas_sql.URBAN_CLASS_CRUDE_RATES_SQL),
    (areas.top_disparity_areas, areas_sql.TOP_DISPARITY_AREAS_SQL),
    (areas.annual_crude_rates, areas_sql.ANNUAL_CRUDE_RATES_SQL),
    (areas.annual_rate_ratio_changes, areas_sql.ANNUAL_RATE_RATIO_CHANGES_SQL),
    (areas.rate_trend_slopes, areas_sql.RATE_TREND_SLOPES_SQL),
    (areas.cause_trend_by_year, areas_sql.CAUSE_TREND_BY_YEAR_SQL),
    (areas.age_standardized_rates, areas_sql.AGE_STANDARDIZED_RATES_SQL),
    (areas.age_standardized_rate_ratios, areas_sql.AGE_STANDARDIZED_RATE_RATIOS_SQL),
    (areas.cause_specific_asr, areas_sql.CAUSE_SPECIFIC_ASR_SQL),
    (areas.standardized_mortality_ratios, areas_sql.STANDARDIZED_MORTALITY_RATIOS_SQL),
    (areas.excess_deaths_vs_baseline, areas_sql.EXCESS_DEATHS_VS_BASELINE_SQL),
    (areas.empirical_bayes_area_rates, areas_sql.EMPIRICAL_BAYES_AREA_RATES_SQL),
    (areas.life_tables, areas_sql.LIFE_TABLES_SQL),
    (areas.life_expectancy_gap_by_cause, areas_sql.LIFE_EXPECTANCY_GAP_BY_CAUSE_SQL),
    (areas.crude_rate_gap_decomposition, areas_sql.CRUDE_RATE_GAP_DECOMPOSITION_SQL),
    (records.nowcast_monthly_deaths, records_sql.NOWCAST_MONTHLY_DEATHS_SQL),
    (records.death_record_history, records_sql.DEATH_RECORD_HISTORY_SQL),
    (landing.export_revision_changes, landing_sql.EXPORT_REVISION_CHANGES_SQL),
    (landing.publishable_cause_counts, landing_sql.PUBLISHABLE_CAUSE_COUNTS_SQL),
    (records.proportionate_mortality_ratios, records_sql.PROPORTIONATE_MORTALITY_RATIOS_SQL),
    (records.death_record_validation, records_sql.DEATH_RECORD_VALIDATION_SQL),
    (streams.daily_filing_counts_stream, streams_sql.DAILY_FILING_COUNTS_STREAM_SQL),
    (streams.weekly_death_counts_stream, streams_sql.WEEKLY_DEATH_COUNTS_STREAM_SQL),
    (streams.uncoded_backlog_by_week, streams_sql.UNCODED_BACKLOG_BY_WEEK_SQL),
    (streams.chapter_counts_by_month_stream, streams_sql.CHAPTER_COUNTS_BY_MONTH_STREAM_SQL),
    (verbs.export_analysis_columns, verbs_sql.EXPORT_ANALYSIS_COLUMNS_SQL),
    (verbs.typed_export_lines, verbs_sql.TYPED_EXPORT_LINES_SQL),
    (verbs.unparsed_population_lines, verbs_sql.UNPARSED_POPULATION_LINES_SQL),
    (verbs.baseline_age_rates, verbs_sql.BASELINE_AGE_RATES_SQL),
    (verbs.pairwise_group_age_rates, verbs_sql.PAIRWISE_GROUP_AGE_RATES_SQL),
    (verbs.age_rate_ratios, verbs_sql.AGE_RATE_RATIOS_SQL),
    (verbs.cause_risks_joined, analyses_sql.CAUSE_RELATIVE_RISK_SQL),
    (verbs.disparity_summary_joined, verbs_sql.DISPARITY_SUMMARY_JOINED_SQL),
    (verbs.group_death_sums, verbs_sql.GROUP_DEATH_SUMS_SQL),
    (verbs.tidy_rows_by_group, verbs_sql.TIDY_ROWS_BY_GROUP_SQL),
    (verbs.export_distinct_codes, verbs_sql.EXPORT_DISTINCT_CODES_SQL),
    (verbs.key_combinations, verbs_sql.KEY_COMBINATIONS_SQL),
    (verbs.mean_age_rates, verbs_sql.MEAN_AGE_RATES_SQL),
    (verbs.stratum_death_totals, verbs_sql.STRATUM_DEATH_TOTALS_SQL),
    (verbs.group_rate_ranks, verbs_sql.GROUP_RATE_RANKS_SQL),
    (verbs.sorted_tidy_counts, verbs_sql.SORTED_TIDY_COUNTS_SQL),
    (verbs.age_rates_wide, verbs_sql.AGE_RATES_WIDE_SQL),
    (verbs.ethnicity_recode_table, verbs_sql.ETHNICITY_RECODE_TABLE_SQL),
    (verbs.cause_group_labels, verbs_sql.CAUSE_GROUP_LABELS_SQL),
    (verbs.export_number_parse_audit, verbs_sql.EXPORT_NUMBER_PARSE_AUDIT_SQL),
    (verbs.cause_code_one_to_one, verbs_sql.CAUSE_CODE_ONE_TO_ONE_SQL),
    (verbs.pair_check_messages, verbs_sql.PAIR_CHECK_MESSAGES_SQL),
    (verbs.age_rate_slopes, verbs_sql.AGE_RATE_SLOPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_job_matches_sql(spark, job, sql, folder):
    import os

    from tests.conftest import tables_root

    tables_dir = os.path.join(tables_root(), folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
