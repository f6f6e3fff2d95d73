"""Every job whose result SQL can state is compared, as a bag, with its SQL."""

import pytest

from ordermart.plans import analytics as an
from ordermart.plans import build
from ordermart.plans import checks as ck
from ordermart.plans import incremental as inc
from ordermart.plans import io
from ordermart.plans import marts as mt
from ordermart.plans import staging as st

from tests.compare import assert_same_bag

CASES = [
    (st.stg_customers, st.STAGED_CUSTOMERS_SQL),
    (st.stg_locations, st.STAGED_LOCATIONS_SQL),
    (st.stg_order_items, st.STAGED_ORDER_ITEMS_SQL),
    (st.stg_orders, st.STAGED_ORDERS_SQL),
    (st.stg_products, st.STAGED_PRODUCTS_SQL),
    (st.stg_supplies, st.STAGED_SUPPLIES_SQL),
    (st.order_amounts_in_dollars, st.ORDER_AMOUNTS_IN_DOLLARS_SQL),
    (st.supply_keys, st.SUPPLY_KEYS_SQL),
    (mt.customer_order_recency, mt.CUSTOMER_ORDER_RECENCY_SQL),
    (mt.mart_order_items, mt.ENRICHED_ORDER_ITEMS_SQL),
    (mt.mart_orders, mt.ORDER_ECONOMICS_SQL),
    (mt.mart_customers, mt.CUSTOMER_LIFETIME_VALUE_SQL),
    (mt.mart_daily_sales, mt.DAILY_LEADERBOARD_SQL),
    (mt.mart_locations, mt.LOCATION_DIMENSION_SQL),
    (mt.mart_products, mt.PRODUCT_DIMENSION_SQL),
    (mt.mart_supplies, mt.SUPPLY_DIMENSION_SQL),
    (mt.supply_cost_by_product, mt.SUPPLY_COST_BY_PRODUCT_SQL),
    (mt.order_item_summary, mt.ORDER_ITEM_SUMMARY_SQL),
    (mt.customer_order_summary, mt.CUSTOMER_ORDER_SUMMARY_SQL),
    (mt.daily_product_rollup, mt.DAILY_PRODUCT_ROLLUP_SQL),
    (mt.daily_top_products, mt.DAILY_TOP_PRODUCTS_SQL),
    (ck.check_not_null, ck.NULL_ORDER_ID_ITEMS_SQL),
    (ck.check_unique, ck.REPEATED_ORDER_IDS_SQL),
    (ck.check_relationships, ck.DANGLING_ORDER_ITEMS_SQL),
    (ck.check_accepted_values, ck.UNEXPECTED_PRODUCT_TYPES_SQL),
    (ck.check_expression, ck.UNRECONCILED_ORDERS_SQL),
    (ck.check_suite, ck.CHECK_SUITE_SQL),
    (ck.source_freshness, ck.SOURCE_FRESHNESS_SQL),
    (ck.table_diff, ck.STAGED_ORDERS_DIFF_SQL),
    (ck.duplicate_key_report, ck.DUPLICATE_KEYS_SQL),
    (ck.tax_rate_audit, ck.TAX_RATE_AUDIT_SQL),
    (ck.orders_without_items, ck.ORDERS_WITHOUT_ITEMS_SQL),
    (ck.raw_orders_quarantine, ck.QUARANTINED_ORDERS_SQL),
    (ck.raw_items_quarantine, ck.QUARANTINED_ITEMS_SQL),
    (io.seed_csv_load, io.SEEDED_PRODUCTS_SQL),
    (io.source_table_scan, io.RAW_ORDERS_SCAN_SQL),
    (io.publish_view_job, st.STAGED_ORDERS_SQL),
    (io.publish_table_job, mt.CUSTOMER_LIFETIME_VALUE_SQL),
    (io.orders_latest_version, io.LATEST_ORDER_VERSIONS_SQL),
    (io.items_dedupe, io.DISTINCT_ITEMS_SQL),
    (mt.customers_with_order_times, mt.CUSTOMERS_WITH_ORDER_TIMES_SQL),
    (an.monthly_revenue_restatement, an.REVENUE_RESTATEMENT_SQL),
    (an.store_supply_usage, an.STORE_SUPPLY_USAGE_SQL),
    (build.clean_and_build_all, build.CLEAN_BUILD_SQL),
    (an.location_daily_sales, an.STORE_DAILY_SALES_SQL),
    (an.location_running_revenue, an.STORE_RUNNING_REVENUE_SQL),
    (an.repeat_purchase_gaps, an.PURCHASE_GAPS_SQL),
    (an.customer_cohort_retention, an.COHORT_RETENTION_SQL),
    (an.new_vs_returning_daily, an.NEW_VS_RETURNING_SQL),
    (an.hourly_order_profile, an.HOURLY_PROFILE_SQL),
    (an.store_weekday_staffing, an.WEEKDAY_STAFFING_SQL),
    (an.store_opening_first_30_days, an.STORE_FIRST_30_DAYS_SQL),
    (an.store_tax_monthly, an.STORE_TAX_MONTHLY_SQL),
    (an.store_repeat_customers, an.STORE_REPEAT_CUSTOMERS_SQL),
    (an.customer_spend_as_of, an.CUSTOMER_SPEND_AS_OF_SQL),
    (an.customer_rfm_segments, an.RFM_SCORES_SQL),
    (an.late_order_monitor, an.LOAD_LATENESS_SQL),
    (an.product_monthly_margin, an.PRODUCT_MONTHLY_MARGIN_SQL),
    (an.revenue_rollup_type_month, an.TYPE_MONTH_ROLLUP_SQL),
    (an.product_revenue_ranking, an.PRODUCT_REVENUE_RANK_SQL),
    (an.product_rolling_7d_revenue, an.ROLLING_7D_REVENUE_SQL),
    (an.weekly_product_trend, an.WEEKLY_TREND_SQL),
    (an.food_drink_mix_daily, an.FOOD_DRINK_MIX_SQL),
    (an.perishable_supply_exposure, an.PERISHABLE_EXPOSURE_SQL),
    (an.supply_cost_changes, an.SUPPLY_COST_CHANGES_SQL),
    (an.store_daily_margin, an.STORE_DAILY_MARGIN_SQL),
    (an.order_discount_report, an.ORDER_DISCOUNTS_SQL),
    (an.customer_churn_flags, an.CHURN_FLAGS_SQL),
    (inc.orders_upsert_merge, io.LATEST_ORDER_VERSIONS_SQL),
    (inc.incremental_order_marts, inc.CURRENT_ORDER_MART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, sf_odd, job, sql):
    assert_same_bag(job(spark, sf_odd), sf_odd, sql)


MARTS = [c for c in CASES if c[0].__module__.endswith(".marts")]


@pytest.mark.parametrize("job,sql", MARTS, ids=[c[0].__name__ for c in MARTS])
def test_small_scale_marts_match_sql(spark, sf_small, job, sql):
    assert_same_bag(job(spark, sf_small), sf_small, sql)


ZONE_SENSITIVE = [
    (an.late_order_monitor, an.LOAD_LATENESS_SQL),
    (ck.source_freshness, ck.SOURCE_FRESHNESS_SQL),
    (an.hourly_order_profile, an.HOURLY_PROFILE_SQL),
    (an.store_weekday_staffing, an.WEEKDAY_STAFFING_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_SENSITIVE, ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, sf_odd, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_bag(job(spark, sf_odd), sf_odd, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
