"""Index of the DuckDB SQL that states what some queries return.

Each statement is a constant beside the code of its query; it runs over the
staged tables registered as DuckDB views under their own names.
"""

from martlake.operators import cleaning, quality
from martlake.operators import facts as fact_ops
from martlake.plans import analytics, audience, reports, runlog
from martlake.plans.star import STAR_SQL

ORACLE_SQL: dict[str, str] = {
    "clean_calendar": cleaning.CLEAN_CALENDAR_SQL,
    "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL,
    "clean_products": cleaning.CLEAN_PRODUCTS_SQL,
    "clean_stores": cleaning.CLEAN_STORES_SQL,
    "clean_sales": STAR_SQL + """
SELECT transaction_id, product_id, arrival_seq, transaction_date, time_key, customer_id, store_id,
  quantity, unit_price, discount_pct, discount_amount, net_revenue, gross_profit, return_quantity,
  source_system FROM clean_sales""",
    "revenue_by_store": reports.REVENUE_BY_STORE_SQL,
    "store_revenue_summary": reports.STORE_REVENUE_SUMMARY_SQL,
    "top_products": reports.TOP_PRODUCTS_SQL,
    "promotion_impact": reports.PROMOTION_IMPACT_SQL,
    "weekend_vs_weekday": reports.WEEKEND_VS_WEEKDAY_SQL,
    "monthly_sales_trends": reports.MONTHLY_SALES_TRENDS_SQL,
    "category_channel_revenue": reports.CATEGORY_CHANNEL_REVENUE_SQL,
    "customer_rfm": reports.CUSTOMER_RFM_SQL,
    "rfm_segmentation": reports.RFM_SEGMENTATION_SQL,
    "daily_sales_summary": reports.DAILY_SALES_SUMMARY_SQL,
    "channel_comparison": reports.CHANNEL_COMPARISON_SQL,
    "category_performance": reports.CATEGORY_PERFORMANCE_SQL,
    "run_state": runlog.RUN_STATE_SQL,
    "failed_runs": runlog.FAILED_RUNS_SQL,
    "recent_runs": runlog.RECENT_RUNS_SQL,
    "run_performance": runlog.RUN_PERFORMANCE_SQL,
    "detect_duplicates": quality.DETECT_DUPLICATES_SQL,
    "cleaning_stats": quality.cleaning_stats_sql(STAR_SQL),
    "late_arrivals": analytics.LATE_ARRIVALS_SQL,
    "discount_band_profitability": analytics.DISCOUNT_BAND_PROFITABILITY_SQL,
    "return_trends": analytics.RETURN_TRENDS_SQL,
    "basket_size_distribution": analytics.BASKET_SIZE_DISTRIBUTION_SQL,
    "cross_region_shopping": analytics.CROSS_REGION_SHOPPING_SQL,
    "store_rank_in_region": analytics.STORE_RANK_IN_REGION_SQL,
    "year_over_year_category": analytics.YEAR_OVER_YEAR_CATEGORY_SQL,
    "daily_revenue_filled": analytics.DAILY_REVENUE_FILLED_SQL,
    "basket_margin_by_tier": analytics.BASKET_MARGIN_BY_TIER_SQL,
    "active_customers": audience.ACTIVE_CUSTOMERS_SQL,
    "supplier_performance": analytics.SUPPLIER_PERFORMANCE_SQL,
    "reconcile_aggregates": quality.reconcile_aggregates_sql(),
    "price_mismatch_lines": quality.price_mismatch_lines_sql(),
    "check_referential_integrity": quality.check_referential_integrity_sql(),
    "new_vs_returning_revenue": analytics.NEW_VS_RETURNING_REVENUE_SQL,
    "customer_monthly_cohorts": analytics.CUSTOMER_MONTHLY_COHORTS_SQL,
    "customer_lifetime_summary": analytics.CUSTOMER_LIFETIME_SUMMARY_SQL,
    "assign_time_key": fact_ops.assign_time_key_sql(),
    "quality_rule_violations": quality.quality_rule_violations_sql(),
    "derive_sale_measures": fact_ops.derive_sale_measures_sql(),
}
