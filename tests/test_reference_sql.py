"""Every query that plain SQL can state is compared with its reference query.

The queries run on the ``odd`` tables (nulls, repeated rows and repeated
keys) and on ``sf0.01``; DuckDB runs the reference SQL over the same files.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from mercado.plans import (
    changes,
    changes_sql,
    customers,
    customers_sql,
    feed,
    feed_sql,
    history,
    history_sql,
    products,
    products_sql,
    reconciliation,
    reconciliation_sql,
    relational,
    relational_sql,
    report,
    report_sql,
    spellings,
    spellings_sql,
)
from mercado.streaming import changes as stream_changes
from mercado.streaming import feed as stream_feed

CASES = {
    "seeded_orders": (feed.feed_seeded_orders, feed_sql.SEEDED_ORDERS),
    "seeded_choice": (feed.seeded_choice_columns, feed_sql.SEEDED_CHOICE_COLUMNS),
    "seeded_weighted": (feed.seeded_weighted_columns, feed_sql.SEEDED_WEIGHTED_COLUMNS),
    "seeded_numeric": (feed.seeded_numeric_columns, feed_sql.SEEDED_NUMERIC_COLUMNS),
    "feed_daily_pedidos": (feed.feed_daily_etl, feed_sql.PEDIDOS),
    "feed_daily_summary": (feed.feed_daily_category_summary, feed_sql.DAILY_CATEGORY_SUMMARY),
    "feed_daily_validate": (feed.feed_daily_validate, feed_sql.DAILY_VALIDATE),
    "feed_full_summary": (feed.feed_full_category_summary, feed_sql.FULL_CATEGORY_SUMMARY),
    "feed_full_validate": (feed.feed_full_validate, feed_sql.FULL_VALIDATE),
    "order_keys": (feed.feed_order_keys, feed_sql.ORDER_KEYS),
    "user_dimension": (feed.feed_user_dimension, feed_sql.USER_DIMENSION),
    "unmatched_orders": (feed.feed_unmatched_orders, feed_sql.UNMATCHED_ORDERS),
    "duplicate_users": (feed.feed_duplicate_users, feed_sql.DUPLICATE_USERS),
    "repeated_posts": (feed.feed_repeated_posts, feed_sql.REPEATED_POSTS),
    "feed_snapshot": (feed.feed_snapshot_round_trip, feed_sql.PEDIDOS),
    "feed_control_total": (feed.feed_control_total, feed_sql.CONTROL_TOTAL),
    "feed_load_counts": (feed.feed_load_counts, feed_sql.LOAD_COUNTS),
    "report_kpis": (report.sales_report_kpis, report_sql.KPIS),
    "report_by_status": (report.sales_report_by_status, report_sql.BY_STATUS),
    "report_by_category": (report.sales_report_by_category, report_sql.BY_CATEGORY),
    "report_by_city": (report.sales_report_by_city, report_sql.BY_CITY),
    "report_lines": (report.sales_report, report_sql.REPORT_LINES),
    "order_detail": (relational.relational_extract, relational_sql.ORDER_DETAIL),
    "summary_by_category": (relational.relational_summary_by_category, relational_sql.SUMMARY_BY_CATEGORY),
    "summary_by_city": (relational.relational_summary_by_city, relational_sql.SUMMARY_BY_CITY),
    "relational_validate": (relational.relational_validate, relational_sql.VALIDATE),
    "negative_totals": (relational.relational_negative_totals, relational_sql.NEGATIVE_TOTALS),
    "negative_check": (relational.relational_negative_check, relational_sql.NEGATIVE_CHECK),
    "dropped_orders": (relational.relational_dropped_orders, relational_sql.DROPPED_ORDERS),
    "relational_load_counts": (relational.relational_load_counts, relational_sql.LOAD_COUNTS),
    "relational_control_total": (relational.relational_control_total, relational_sql.CONTROL_TOTAL),
    "city_category_revenue": (relational.relational_city_category_revenue, relational_sql.CITY_CATEGORY_REVENUE),
    "segment_quarter": (relational.relational_revenue_by_segment_quarter, relational_sql.REVENUE_BY_SEGMENT_QUARTER),
    "year_month_category": (
        relational.relational_revenue_by_year_month_category,
        relational_sql.REVENUE_BY_YEAR_MONTH_CATEGORY,
    ),
    "revenue_by_status": (relational.relational_revenue_by_status, relational_sql.REVENUE_BY_STATUS),
    "top_customers": (relational.relational_top_customers, relational_sql.TOP_CUSTOMERS),
    "calendar_fields": (relational.order_calendar_fields, relational_sql.ORDER_CALENDAR_FIELDS),
    "rounding_rules": (relational.rounding_rules, relational_sql.ROUNDING_RULES),
    "total_formulas": (relational.total_formula_comparison, relational_sql.TOTAL_FORMULA_COMPARISON),
    "summary_reconciliation": (reconciliation.summary_reconciliation, reconciliation_sql.SUMMARY_RECONCILIATION),
    "order_changes_merge": (changes.order_changes_merge, changes_sql.ORDER_CHANGES_MERGE),
    "order_history": (history.order_history, history_sql.ORDER_HISTORY),
    "revenue_bridge": (history.relational_revenue_bridge, history_sql.REVENUE_BRIDGE),
    "customer_retention": (customers.relational_customer_retention, customers_sql.RETENTION),
    "customer_rfm": (customers.relational_customer_rfm, customers_sql.RFM),
    "also_bought": (products.relational_also_bought, products_sql.ALSO_BOUGHT),
    "standard_spellings": (spellings.shop_standard_spellings, spellings_sql.STANDARD_SPELLINGS),
    "stream_feed_orders": (stream_feed.stream_feed_orders, feed_sql.PEDIDOS),
    "stream_category_totals": (stream_feed.stream_category_totals, feed_sql.DAILY_CATEGORY_SUMMARY),
    "stream_changes_merge": (stream_changes.stream_order_changes_merge, changes_sql.ORDER_CHANGES_MERGE),
    "stream_change_dedup": (stream_changes.stream_change_dedup, changes_sql.CHANGE_DEDUP),
    "stream_summary_by_category": (stream_changes.stream_summary_by_category, changes_sql.SUMMARY_BY_CATEGORY),
    "stream_summary_by_city": (stream_changes.stream_summary_by_city, changes_sql.SUMMARY_BY_CITY),
}

# A few queries also run at sf0.01, where every value pool and segment occurs.
SF_CASES = ["feed_daily_pedidos", "summary_by_category", "order_changes_merge", "report_lines", "order_history", "revenue_bridge", "customer_rfm", "also_bought", "standard_spellings"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir).toPandas(), duckdb_result(odd_dir, sql))


@pytest.mark.parametrize("name", SF_CASES)
def test_matches_reference_sql_at_sf(spark, sf_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf_dir).toPandas(), duckdb_result(sf_dir, sql))
