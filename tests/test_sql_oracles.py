"""Queries whose result SQL can state match DuckDB over the same files."""

import pytest

from steelyard.operators import activity, commissions, consolidation, dashboard, forecast, history, inventory, pages, panel, reports
from steelyard.streaming import windows
from steelyard.plans import queries as q

from .oracle import assert_same

CASES = {
    "stock_status": (q.stock_status, inventory.STOCK_STATUS_SQL),
    "inventory_list": (q.inventory_list, inventory.INVENTORY_LIST_SQL),
    "material_catalog": (q.material_catalog, inventory.MATERIAL_CATALOG_SQL),
    "stock_attention": (q.stock_attention, inventory.STOCK_ATTENTION_SQL),
    "inventory_status_counts": (q.inventory_status_counts, inventory.INVENTORY_STATUS_COUNTS_SQL),
    "inventory_by_category": (q.inventory_by_category, inventory.INVENTORY_BY_CATEGORY_SQL),
    "stock_reconciliation": (q.stock_reconciliation, inventory.STOCK_RECONCILIATION_SQL),
    "project_material_usage": (q.project_material_usage, inventory.PROJECT_MATERIAL_USAGE_SQL),
    "customer_activity": (q.customer_activity, pages.CUSTOMER_ACTIVITY_SQL),
    "customer_stats": (q.customer_stats, pages.CUSTOMER_STATS_SQL),
    "project_list": (q.project_list, pages.PROJECT_LIST_SQL),
    "project_stats": (q.project_stats, pages.PROJECT_STATS_SQL),
    "transaction_list": (q.transaction_list, pages.TRANSACTION_LIST_SQL),
    "customer_consolidation": (q.customer_consolidation, consolidation.CUSTOMER_CONSOLIDATION_SQL),
    "material_history": (q.material_history, history.MATERIAL_HISTORY_SQL),
    "stock_status_history": (q.stock_status_history, history.STOCK_STATUS_HISTORY_SQL),
    "project_costing": (q.project_costing, history.PROJECT_COSTING_SQL),
    "sales_stock_check": (q.sales_stock_check, history.SALES_STOCK_CHECK_SQL),
    "user_directory": (q.user_directory, pages.USER_DIRECTORY_SQL),
    "invoice_totals": (q.invoice_totals, pages.INVOICE_TOTALS_SQL),
    "dashboard_kpis": (q.dashboard_kpis, dashboard.DASHBOARD_KPIS_SQL),
    "monthly_usage": (q.monthly_usage, dashboard.MONTHLY_USAGE_SQL),
    "recent_transactions": (q.recent_transactions, dashboard.RECENT_TRANSACTIONS_SQL),
    "latest_month_sales": (q.latest_month_sales, dashboard.LATEST_MONTH_SALES_SQL),
    "sales_trend": (q.sales_trend, dashboard.SALES_TREND_SQL),
    "usage_by_period": (q.usage_by_period, dashboard.USAGE_BY_PERIOD_SQL),
    "weekly_activity": (q.weekly_activity, activity.WEEKLY_ACTIVITY_SQL),
    "audit_tail": (q.audit_tail, activity.AUDIT_TAIL_SQL),
    "commissions": (q.commissions, commissions.COMMISSIONS_SQL),
    "monthly_transaction_volume": (q.monthly_transaction_volume, panel.MONTHLY_TRANSACTION_VOLUME_SQL),
    "active_projects_by_month": (q.active_projects_by_month, panel.ACTIVE_PROJECTS_BY_MONTH_SQL),
    "monthly_dataset": (q.monthly_dataset, forecast.MONTHLY_DATASET_SQL),
    "lag_features": (q.lag_features, forecast.LAG_FEATURES_SQL),
    "chronological_split": (q.chronological_split, forecast.CHRONOLOGICAL_SPLIT_SQL),
    "latest_demand": (q.latest_demand, forecast.LATEST_DEMAND_SQL),
    "scheduled_projects": (q.scheduled_projects, forecast.SCHEDULED_PROJECTS_SQL),
    "next_month_features": (q.next_month_features, forecast.NEXT_MONTH_FEATURES_SQL),
    "design_matrix": (q.design_matrix, forecast.DESIGN_MATRIX_SQL),
    "customer_report": (q.customer_report, reports.CUSTOMER_REPORT_SQL),
    "text_search": (q.text_search, inventory.TEXT_SEARCH_SQL),
    "paginate": (q.paginate, inventory.PAGINATE_SQL),
    "column_filter": (q.column_filter, pages.COLUMN_FILTER_SQL),
    "rate_limit_breaches": (q.rate_limit_breaches_batch, windows.RATE_LIMIT_BREACHES_SQL),
    "idle_sessions": (q.idle_sessions_batch, windows.IDLE_SESSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, root_small, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, root_small), root_small, sql)


@pytest.mark.parametrize("name", ["inventory_list", "customer_activity", "commissions", "monthly_usage"])
def test_matches_sql_on_odd_rows(spark, name):
    """The copy with nulls, repeated rows and repeated keys."""
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-rows sample")
    fn, sql = CASES[name]
    assert_same(fn(spark, root), root, sql)
