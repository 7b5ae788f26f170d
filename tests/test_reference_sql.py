"""Each job against a DuckDB statement of the same result over the same feeds."""

import pytest

from starwright.plans import feed_jobs, report_jobs, star_jobs
from tests.support import assert_same_rows, duck, tables_dir

CASES = [
    (feed_jobs.trim_text_columns, feed_jobs.TRIM_TEXT_COLUMNS_SQL),
    (feed_jobs.date_order_guard, feed_jobs.DATE_ORDER_GUARD_SQL),
    (feed_jobs.parse_order_date, feed_jobs.PARSE_ORDER_DATE_SQL),
    (feed_jobs.drop_redundant_column, feed_jobs.DROP_REDUNDANT_COLUMN_SQL),
    (feed_jobs.derive_sales_amount, feed_jobs.DERIVE_SALES_AMOUNT_SQL),
    (feed_jobs.classify_customer_type, feed_jobs.CLASSIFY_CUSTOMER_TYPE_SQL),
    (feed_jobs.contextual_null_fill, feed_jobs.CONTEXTUAL_NULL_FILL_SQL),
    (feed_jobs.customer_label, feed_jobs.CUSTOMER_LABEL_SQL),
    (feed_jobs.presence_flag, feed_jobs.PRESENCE_FLAG_SQL),
    (feed_jobs.year_from_date_text, feed_jobs.YEAR_FROM_DATE_TEXT_SQL),
    (feed_jobs.iso_date_columns, feed_jobs.ISO_DATE_COLUMNS_SQL),
    (feed_jobs.null_profile, feed_jobs.NULL_PROFILE_SQL),
    (feed_jobs.distinct_profile, feed_jobs.DISTINCT_PROFILE_SQL),
    (feed_jobs.feed_profile_report, feed_jobs.FEED_PROFILE_REPORT_SQL),
    (feed_jobs.column_match_rate, feed_jobs.COLUMN_MATCH_RATE_SQL),
    (feed_jobs.value_domain, feed_jobs.VALUE_DOMAIN_SQL),
    (feed_jobs.entity_null_counts, feed_jobs.ENTITY_NULL_COUNTS_SQL),
    (feed_jobs.null_pattern, feed_jobs.NULL_PATTERN_SQL),
    (feed_jobs.segment_summary, feed_jobs.SEGMENT_SUMMARY_SQL),
    (feed_jobs.revenue_per_customer, feed_jobs.REVENUE_PER_CUSTOMER_SQL),
    (feed_jobs.collapse_entity, feed_jobs.COLLAPSE_ENTITY_SQL),
    (feed_jobs.segment_key_range, feed_jobs.SEGMENT_KEY_RANGE_SQL),
    (feed_jobs.segment_samples, feed_jobs.SEGMENT_SAMPLES_SQL),
    (feed_jobs.duplicate_summary, feed_jobs.DUPLICATE_SUMMARY_SQL),
    (feed_jobs.multiplicity_histogram, feed_jobs.MULTIPLICITY_HISTOGRAM_SQL),
    (feed_jobs.top_repeated_rows, feed_jobs.TOP_REPEATED_ROWS_SQL),
    (feed_jobs.dedup_impact, feed_jobs.DEDUP_IMPACT_SQL),
    (feed_jobs.dedup_vs_forecast, feed_jobs.DEDUP_VS_FORECAST_SQL),
    (feed_jobs.forecast_coverage, feed_jobs.FORECAST_COVERAGE_SQL),
    (feed_jobs.preview_rows, feed_jobs.PREVIEW_ROWS_SQL),
    (feed_jobs.date_coverage, feed_jobs.DATE_COVERAGE_SQL),
    (feed_jobs.ambiguous_names, feed_jobs.AMBIGUOUS_NAMES_SQL),
    (feed_jobs.ambiguous_cities, feed_jobs.AMBIGUOUS_CITIES_SQL),
    (feed_jobs.clean_feed, feed_jobs.CLEAN_FEED_SQL),
    (feed_jobs.renamed_products, feed_jobs.RENAMED_PRODUCTS_SQL),
    (feed_jobs.customer_moves, feed_jobs.CUSTOMER_MOVES_SQL),
    (feed_jobs.attribute_conflicts, feed_jobs.ATTRIBUTE_CONFLICTS_SQL),
    (star_jobs.build_dim_product, star_jobs.BUILD_DIM_PRODUCT_SQL),
    (star_jobs.build_dim_geography, star_jobs.BUILD_DIM_GEOGRAPHY_SQL),
    (star_jobs.build_dim_customer, star_jobs.BUILD_DIM_CUSTOMER_SQL),
    (star_jobs.build_dim_brand, star_jobs.BUILD_DIM_BRAND_SQL),
    (star_jobs.build_dim_country, star_jobs.BUILD_DIM_COUNTRY_SQL),
    (star_jobs.build_dim_date, star_jobs.BUILD_DIM_DATE_SQL),
    (star_jobs.build_dim_year, star_jobs.BUILD_DIM_YEAR_SQL),
    (star_jobs.build_fact_sales, star_jobs.BUILD_FACT_SALES_SQL),
    (star_jobs.build_fact_forecast, star_jobs.BUILD_FACT_FORECAST_SQL),
    (star_jobs.guarded_geography_lookup, star_jobs.GUARDED_GEOGRAPHY_LOOKUP_SQL),
    (star_jobs.dedup_fact_sales, star_jobs.DEDUP_FACT_SALES_SQL),
    (star_jobs.check_positive, star_jobs.CHECK_POSITIVE_SQL),
    (star_jobs.check_accepted_values, star_jobs.CHECK_ACCEPTED_VALUES_SQL),
    (star_jobs.orphan_sales_dates, star_jobs.ORPHAN_SALES_DATES_SQL),
    (star_jobs.revenue_by_year, star_jobs.REVENUE_BY_YEAR_SQL),
    (star_jobs.sql_over_star, star_jobs.SQL_OVER_STAR_SQL),
    (star_jobs.forecast_reconciliation, star_jobs.FORECAST_RECONCILIATION_SQL),
    (star_jobs.check_unique, star_jobs.CHECK_UNIQUE_SQL),
    (star_jobs.check_not_null, star_jobs.CHECK_NOT_NULL_SQL),
    (star_jobs.check_foreign_keys, star_jobs.CHECK_FOREIGN_KEYS_SQL),
    (star_jobs.table_manifest, star_jobs.TABLE_MANIFEST_SQL),
    (star_jobs.batch_reconciliation, star_jobs.BATCH_RECONCILIATION_SQL),
    (star_jobs.late_arrival_profile, star_jobs.LATE_ARRIVAL_PROFILE_SQL),
    (star_jobs.late_line_share_by_month, star_jobs.LATE_LINE_SHARE_BY_MONTH_SQL),
    (star_jobs.classification_crosscheck, star_jobs.CLASSIFICATION_CROSSCHECK_SQL),
    (report_jobs.slice_facts, report_jobs.SLICE_FACTS_SQL),
    (report_jobs.drill_across, report_jobs.DRILL_ACROSS_SQL),
    (report_jobs.sales_measures_by_year_brand, report_jobs.SALES_MEASURES_BY_YEAR_BRAND_SQL),
    (report_jobs.sales_prior_year_by_month, report_jobs.SALES_PRIOR_YEAR_BY_MONTH_SQL),
    (report_jobs.sales_yoy_by_country, report_jobs.SALES_YOY_BY_COUNTRY_SQL),
    (report_jobs.sales_pct_of_total, report_jobs.SALES_PCT_OF_TOTAL_SQL),
    (report_jobs.forecast_variance, report_jobs.FORECAST_VARIANCE_SQL),
    (report_jobs.distinct_customers_rollup, report_jobs.DISTINCT_CUSTOMERS_ROLLUP_SQL),
    (report_jobs.kpi_summary, report_jobs.KPI_SUMMARY_SQL),
    (report_jobs.monthly_trend, report_jobs.MONTHLY_TREND_SQL),
    (report_jobs.brand_vs_forecast, report_jobs.BRAND_VS_FORECAST_SQL),
    (report_jobs.country_vs_forecast, report_jobs.COUNTRY_VS_FORECAST_SQL),
    (report_jobs.top_products, report_jobs.TOP_PRODUCTS_SQL),
    (report_jobs.customer_quarter_matrix, report_jobs.CUSTOMER_QUARTER_MATRIX_SQL),
    (report_jobs.revenue_concentration, report_jobs.REVENUE_CONCENTRATION_SQL),
    (report_jobs.purchase_seasonality, report_jobs.PURCHASE_SEASONALITY_SQL),
    (report_jobs.color_family_sales, report_jobs.COLOR_FAMILY_SALES_SQL),
    (report_jobs.sales_change_bridge, report_jobs.SALES_CHANGE_BRIDGE_SQL),
    (report_jobs.price_volume_effects, report_jobs.PRICE_VOLUME_EFFECTS_SQL),
    (report_jobs.forecast_cell_error, report_jobs.FORECAST_CELL_ERROR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path = tables_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)
