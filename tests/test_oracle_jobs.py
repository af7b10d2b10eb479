"""Every job with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

import oracle
from tessera.plans import columns, correlation, files, index, quality, stages

CASES = {
    "correlation_join_first": (correlation.correlation_join_first, correlation.JOIN_FIRST_CORRELATION_SQL),
    "correlation_lag_first": (correlation.correlation_lag_first, correlation.LAG_FIRST_CORRELATION_SQL),
    "sql_correlation_stages": (stages.sql_correlation_stages, correlation.JOIN_FIRST_CORRELATION_SQL),
    "raw_file_correlation": (correlation.raw_file_correlation, correlation.RAW_FILE_CORRELATION_SQL),
    "mixed_feed_correlation": (correlation.mixed_feed_correlation, correlation.MIXED_FEED_CORRELATION_SQL),
    "correlation_by_benchmark_series": (
        correlation.correlation_by_benchmark_series, correlation.CORRELATION_PER_BENCHMARK_SERIES_SQL),
    "reconcile_correlations": (correlation.reconcile_correlations, correlation.RECONCILED_CORRELATIONS_SQL),
    "top_correlated": (correlation.top_correlated, correlation.TOP_CORRELATED_SQL),
    "correlation_summary": (correlation.correlation_summary, correlation.CORRELATION_HEADLINES_SQL),
    "sort_by_correlation": (correlation.sort_by_correlation, correlation.CORRELATION_ORDER_SQL),
    "sink_tsv": (correlation.sink_tsv, correlation.CORRELATION_TSV_LINES_SQL),
    "paired_changes": (correlation.paired_changes, correlation.PAIRED_CHANGES_SQL),
    "filter_complete_pairs": (correlation.filter_complete_pairs, correlation.COMPLETE_PAIRS_SQL),
    "pair_moments": (correlation.pair_moments, correlation.PAIR_SUMS_SQL),
    "pearson_by_series": (correlation.pearson_by_series, correlation.PEARSON_NO_MINIMUM_SQL),
    "filter_min_support": (correlation.filter_min_support, correlation.PEARSON_MIN_SUPPORT_SQL),
    "filter_defined_correlation": (correlation.filter_defined_correlation, correlation.PEARSON_DEFINED_SQL),
    "join_benchmark_month": (correlation.join_benchmark_month, correlation.BENCHMARK_JOINED_MONTHS_SQL),
    "join_benchmark_endpoints": (correlation.join_benchmark_endpoints, correlation.BENCHMARK_ENDPOINTS_SQL),
    "lag_previous": (correlation.lag_previous, correlation.PREVIOUS_OBSERVED_MONTH_SQL),
    "returns_distribution": (index.returns_distribution, index.TRIMMED_RETURNS_SQL),
    "equal_weight_index": (index.equal_weight_index, index.EQUAL_WEIGHT_INDEX_SQL),
    "index_comparison": (index.index_comparison, index.INDEX_VS_BENCHMARK_SQL),
    "comparison_series": (index.comparison_series, index.COMPARISON_POINTS_SQL),
    "index_benchmark_correlation": (index.index_benchmark_correlation, index.INDEX_CHANGE_CORRELATION_SQL),
    "month_end_price": (index.month_end_price, index.MONTH_END_PRICE_SQL),
    "monthly_return_pct": (index.monthly_return_pct, index.MONTHLY_RETURNS_SQL),
    "filter_iqr_outliers": (index.filter_iqr_outliers, index.IQR_TRIMMED_RETURNS_SQL),
    "return_quartiles": (index.return_quartiles, index.EXACT_QUARTILES_SQL),
    "cross_section_mean": (index.cross_section_mean, index.MONTHLY_MEAN_RETURN_SQL),
    "cumulative_growth": (index.cumulative_growth, index.GROWTH_FACTOR_SQL),
    "lookup_base_value": (index.lookup_base_value, index.BASE_VALUE_SQL),
    "rebase_index": (index.rebase_index, index.REBASED_BENCHMARK_SQL),
    "benchmark_per_month": (index.benchmark_per_month, index.BENCHMARK_MONTHS_SQL),
    "benchmark_gap_check": (index.benchmark_gap_check, index.BENCHMARK_PROBLEMS_SQL),
    "monthly_mean": (quality.monthly_mean, quality.MONTHLY_MEAN_CLOSE_SQL),
    "month_key": (quality.month_key, quality.MONTH_KEYS_SQL),
    "project_columns": (quality.project_columns, quality.PROJECTED_COLUMNS_SQL),
    "filter_valid_prices": (quality.filter_valid_prices, quality.VALID_PRICES_SQL),
    "dedupe_daily_prices": (quality.dedupe_daily_prices, quality.DISTINCT_PRICE_ROWS_SQL),
    "price_quality_profile": (quality.price_quality_profile, quality.QUALITY_PROFILE_SQL),
    "history_profile": (quality.history_profile, quality.HISTORY_MONTHS_SQL),
    "consolidate_price_files": (files.consolidate_price_files, files.PARSED_PRICE_FILES_SQL),
    "count_outputs": (files.count_outputs, files.CONSOLIDATION_COUNTS_SQL),
    "scan_csv_dir": (files.scan_csv_dir, files.POSITIONAL_SCAN_SQL),
    "union_by_name": (files.union_by_name, files.NAME_ALIGNED_UNION_SQL),
    "series_from_filename": (files.series_from_filename, files.SERIES_IDS_SQL),
    "ingest_price_lines": (files.ingest_price_lines, files.CLEAN_PRICE_LINES_SQL),
    "quarantine_bad_lines": (files.quarantine_bad_lines, files.REJECTED_LINES_SQL),
    "parse_numbers": (files.parse_numbers, files.CLOSE_FIELDS_SQL),
    "ingest_benchmark_lines": (files.ingest_benchmark_lines, files.BENCHMARK_LINES_SQL),
    "split_mixed_feed": (files.split_mixed_feed, correlation.FEED_RECORDS_SQL),
    "load_price_table": (files.load_price_table, files.BULK_LOADED_ROWS_SQL),
    "merge_price_revisions": (files.merge_price_revisions, files.LATEST_REVISIONS_SQL),
    "sink_csv": (files.sink_csv, index.TRIMMED_RETURNS_SQL),
    "materialize_stage": (files.materialize_stage, files.STORED_MONTHLY_STOCKS_SQL),
    "parse_dates": (columns.parse_dates, columns.DATE_FIELDS_SQL),
    "text_fields": (columns.text_fields, columns.LINE_SHAPES_SQL),
    "safe_ratio": (columns.safe_ratio, columns.MONTHLY_CHANGES_SQL),
    "math_functions": (columns.math_functions, columns.RETURN_STATISTICS_SQL),
    "format_fixed": (columns.format_fixed, columns.FIXED_POINT_CORRELATIONS_SQL),
    "join_indices": (columns.join_indices, columns.TWO_BENCHMARKS_REBASED_SQL),
    "sort_by_key": (columns.sort_by_key, columns.ORDERED_MONTHLY_MEANS_SQL),
}


def _check(spark, data_dir, name):
    job, sql = CASES[name]
    cols, expected = oracle.duckdb_rows(data_dir, sql)
    df = job(spark, data_dir)
    assert list(df.columns) == cols
    ok, msg = oracle.compare([tuple(r) for r in df.collect()], expected)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def test_index_from_price_files_matches_on_a_panel_covering_the_base(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    cols, expected = oracle.duckdb_rows(data_dir, index.FILE_INDEX_VS_BENCHMARK_SQL)
    df = index.index_from_price_files(spark, data_dir)
    assert list(df.columns) == cols
    ok, msg = oracle.compare([tuple(r) for r in df.collect()], expected)
    assert ok, msg


def test_index_from_price_files_fails_without_the_base_month(spark, sf001):
    # no landing file at this scale reaches back to 2000-01
    with pytest.raises(Exception, match="base month 2000-01"):
        index.index_from_price_files(spark, sf001).collect()
