"""Every job that can be expressed in SQL must match its DuckDB reference query."""

import pytest

from tallyworks.plans.cafe import (
    app,
    app_sql,
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    loading,
    loading_sql,
    profile,
    profile_sql,
    sales,
    sales_sql,
)
from tallyworks.plans.gold import catalogue, catalogue_sql, stock, stock_sql
from tallyworks.plans.students import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    intake,
    intake_sql,
)
from tests.support.compare import assert_matches_sql

CASES = {
    intake.student_csv_ingest: intake_sql.INGESTED_LINES,
    intake.csv_schema_inference: intake_sql.INFERRED_COLUMNS,
    intake.untidy_csv_load: intake_sql.TYPED_CELLS,
    exploration.student_profile_report: exploration_sql.COLUMN_PROFILE,
    exploration.table_preview: exploration_sql.FIRST_AND_LAST_ROWS,
    exploration.duplicate_row_count: exploration_sql.DUPLICATE_ROWS,
    exploration.missing_value_report: exploration_sql.MISSING_VALUES,
    exploration.category_counts: exploration_sql.CATEGORY_COUNTS,
    exploration.numeric_histograms: exploration_sql.HISTOGRAMS,
    exploration.density_curves: exploration_sql.DENSITY_CURVES,
    exploration.box_plot_stats: exploration_sql.BOX_PLOTS,
    exploration.outlier_values: exploration_sql.OUTLIER_VALUES,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.target_correlation: exploration_sql.TARGET_CORRELATION,
    features.student_feature_table: features_sql.FEATURE_TABLE,
    features.student_features_train_only: features_sql.TRAIN_ONLY_FEATURE_TABLE,
    features.impute_modes: features_sql.IMPUTED_MODES,
    features.cap_outliers: features_sql.CAPPED_OUTLIERS,
    features.capping_report: features_sql.CAPPING_REPORT,
    features.label_encode: features_sql.ALPHABETICAL_CODES,
    features.ordinal_encode: features_sql.ORDINAL_CODES,
    features.one_hot_encode: features_sql.INDICATORS,
    features.exact_split_and_folds: features_sql.EXACT_SPLIT_AND_FOLDS,
    features.standard_scale: features_sql.SCALED_INPUTS,
    features.polynomial_features: features_sql.QUADRATIC_TERMS,
    loading.retail_tables_load: loading_sql.LOAD_AUDIT,
    loading.sales_fact_build: loading_sql.SALES_FACT,
    loading.sales_incremental_refresh: loading_sql.DAILY_STORE_SALES,
    profile.order_size_summary: profile_sql.ORDER_SIZE_SUMMARY,
    profile.unusual_orders: profile_sql.UNUSUAL_ORDERS,
    sales.sales_dashboard_refresh: sales_sql.OVERVIEW_PANELS,
    sales.filtered_sales_dashboard: sales_sql.SELECTED_PANELS,
    sales.city_sales_kpis: sales_sql.CITY_KPIS,
    sales.product_performance: sales_sql.PRODUCT_PERFORMANCE,
    sales.payment_method_shares: sales_sql.PAYMENT_METHOD_SHARES,
    sales.monthly_sales_change: sales_sql.MONTHLY_CHANGE,
    sales.sales_decomposition_tree: sales_sql.DECOMPOSITION_TREE,
    sales.channel_category_crosstab: sales_sql.CHANNEL_CATEGORY_CROSSTAB,
    sales.sales_kpi_gauges: sales_sql.DELIVERED_TEA_GAUGES,
    sales.sales_slice: sales_sql.AUTUMN_TOP_TIER_SLICE,
    sales.top_categories: sales_sql.TOP_CATEGORIES,
    sales.store_channel_shares: sales_sql.STORE_CHANNEL_SHARES,
    customers.rfm_segmentation: customers_sql.CUSTOMER_SEGMENTS,
    customers.rfm_period_history: customers_sql.SEGMENT_HISTORY,
    customers.rfm_segment_summary: customers_sql.SEGMENT_SUMMARY,
    customers.rfm_segment_migration: customers_sql.SEGMENT_MIGRATION,
    customers.rfm_segment_category_mix: customers_sql.SEGMENT_CATEGORY_MIX,
    customers.tier_upsell_candidates: customers_sql.UPSELL_CANDIDATES,
    customers.customer_cohort_retention: customers_sql.COHORT_RETENTION,
    baskets.products_bought_together: baskets_sql.PRODUCT_PAIRS,
    baskets.order_indicator_vectors: baskets_sql.ORDER_INDICATORS,
    app.app_behavior_dashboard: app_sql.APP_DASHBOARD,
    app.app_visit_table: app_sql.VISITS,
    app.buyers_by_tier: app_sql.BUYERS_BY_TIER,
    app.ordered_funnel: app_sql.ORDERED_FUNNEL,
    app.daily_funnel: app_sql.DAILY_FUNNEL,
    app.platform_funnel: app_sql.PLATFORM_FUNNEL,
    app.funnel_by_tier_and_segment: app_sql.FUNNEL_BY_TIER_AND_SEGMENT,
    catalogue.gold_backup_increment: catalogue_sql.BACKUP_INCREMENT,
    catalogue.gold_backup_restore: catalogue_sql.RESTORED_CATALOGUE,
    catalogue.gold_point_in_time_restore: catalogue_sql.CATALOGUE_ON_20_NOVEMBER,
    catalogue.gold_item_history: catalogue_sql.ITEM_HISTORY,
    catalogue.gold_backup_drift: catalogue_sql.BACKUP_DRIFT,
    stock.gold_daily_stock_balance: stock_sql.DAILY_STOCK_BALANCE,
    stock.gold_oversold_sales: stock_sql.OVERSOLD_SALES,
    stock.gold_sales_profit: stock_sql.COSTED_SALES,
    stock.gold_stock_valuation: stock_sql.STOCK_VALUATION,
}


@pytest.mark.parametrize("job", CASES)
def test_job_matches_reference_sql(spark, source, job):
    assert_matches_sql(job(spark, source), source, CASES[job])
