"""Every query with a reference statement equals it, on the smallest tables
and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from salescast.plans import cleaning, history, modelling, reporting, series_prep
from tests.conftest import assert_matches_sql

UNORDERED = [
    (cleaning.clean_sales_table, cleaning.CLEAN_SALES_SQL),
    (cleaning.make_dimension_table, cleaning.MAKE_DIMENSION_SQL),
    (cleaning.translated_makes, cleaning.TRANSLATE_MAKES_SQL),
    (cleaning.unmatched_make_names, cleaning.UNMATCHED_MAKES_SQL),
    (cleaning.lookup_conflicts, cleaning.LOOKUP_KEY_CONFLICTS_SQL),
    (cleaning.rejected_row_counts, cleaning.REJECTED_SALES_ROWS_SQL),
    (cleaning.repeated_series_months, cleaning.DUPLICATE_SERIES_MONTHS_SQL),
    (cleaning.unreadable_month_rows, cleaning.INVALID_PERIOD_ROWS_SQL),
    (cleaning.unused_make_ids, cleaning.UNUSED_DIMENSION_IDS_SQL),
    (cleaning.make_body_monthly_panel, cleaning.MAKE_BODY_MONTHLY_PANEL_SQL),
    (history.clean_sales_history, history.CLEAN_SALES_HISTORY_SQL),
    (history.withdraw_deliveries, history.WITHDRAW_DELIVERIES_SQL),
    (reporting.raw_shape, reporting.RAW_SHAPE_SQL),
    (reporting.raw_exact_duplicates, reporting.RAW_EXACT_DUPLICATES_SQL),
    (reporting.make_monthly_totals, reporting.MAKE_MONTHLY_TOTALS_SQL),
    (reporting.body_type_monthly_totals, reporting.BODY_TYPE_MONTHLY_TOTALS_SQL),
    (reporting.make_monthly_growth, reporting.MAKE_MONTHLY_GROWTH_SQL),
    (reporting.yearly_market_share, reporting.YEARLY_MARKET_SHARE_SQL),
    (reporting.implausible_unit_rows, reporting.IMPLAUSIBLE_UNIT_ROWS_SQL),
    (series_prep.eligible_series, series_prep.ELIGIBLE_SERIES_SQL),
    (series_prep.chronological_split, series_prep.CHRONOLOGICAL_SPLIT_SQL),
    (series_prep.time_features_per_series, series_prep.TIME_FEATURES_PER_SERIES_SQL),
    (series_prep.feature_vectors, series_prep.FEATURE_VECTORS_SQL),
    (series_prep.series_origin, series_prep.SERIES_ORIGIN_SQL),
    (series_prep.series_gap_report, series_prep.SERIES_GAP_REPORT_SQL),
    (series_prep.feature_table, series_prep.FEATURE_TABLE_SQL),
    (series_prep.split_bands, series_prep.SPLIT_BANDS_SQL),
    (modelling.stand_in_scores, modelling.STAND_IN_SCORES_SQL),
]

ORDERED = [
    (reporting.top_makes_report, reporting.TOP_MAKES_REPORT_SQL),
    (reporting.overall_monthly_trend, reporting.MONTHLY_TREND_SQL),
    (reporting.monthly_trend_first12, reporting.MONTHLY_TREND_FIRST12_SQL),
    (reporting.monthly_trend_last12, reporting.MONTHLY_TREND_LAST12_SQL),
    (reporting.make_growth_top10, reporting.MAKE_GROWTH_TOP10_SQL),
    (reporting.raw_null_counts, reporting.RAW_NULL_COUNTS_SQL),
    (series_prep.series_summary, series_prep.SERIES_SUMMARY_SQL),
    (series_prep.series_summary_top20, series_prep.SERIES_SUMMARY_TOP20_SQL),
    (modelling.stand_in_best_series, modelling.STAND_IN_BEST_SERIES_SQL),
]


@pytest.mark.parametrize("fn,sql", UNORDERED, ids=[f.__name__ for f, _ in UNORDERED])
def test_small_tables(spark, small_dir, fn, sql):
    assert_matches_sql(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("fn,sql", ORDERED, ids=[f.__name__ for f, _ in ORDERED])
def test_small_tables_in_order(spark, small_dir, fn, sql):
    assert_matches_sql(fn(spark, small_dir), small_dir, sql, ordered=True)


@pytest.mark.parametrize("fn,sql", UNORDERED + ORDERED, ids=[f.__name__ for f, _ in UNORDERED + ORDERED])
def test_odd_tables(spark, odd_dir, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), odd_dir, sql, ordered=(fn, sql) in ORDERED)
