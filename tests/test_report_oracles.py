"""Reports, audits and histories against their DuckDB reference SQL."""

import pytest

from tallyhouse.plans import audits, history, reports, statuses

QUERIES = {
    "monthly_sales_by_marketplace": reports.monthly_sales_by_marketplace,
    "top_goods_by_revenue": reports.top_goods_by_revenue,
    "return_rate_by_good": reports.return_rate_by_good,
    "cancellation_rate_by_month": reports.cancellation_rate_by_month,
    "delivery_time_by_month": reports.delivery_time_by_month,
    "customer_order_summary": reports.customer_order_summary,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "currency_breakdown": reports.currency_breakdown,
    "posting_split_stats": reports.posting_split_stats,
    "order_hour_heatmap": reports.order_hour_heatmap,
    "daily_revenue_running_total": reports.daily_revenue_running_total,
    "weekly_active_customers": reports.weekly_active_customers,
    "customer_rfm_scores": reports.customer_rfm_scores,
    "good_stock_classes": reports.good_stock_classes,
    "return_accrual_by_month": reports.return_accrual_by_month,
    "source_to_fact_reconciliation": audits.source_to_fact_reconciliation,
    "net_sales_by_month": reports.net_sales_by_month,
    "order_total_reconciliation": audits.order_total_reconciliation,
    "unmatched_returns": audits.unmatched_returns,
    "order_type_lookup_gaps": audits.order_type_lookup_gaps,
    "quarantine_order_versions": audits.quarantine_order_versions,
    "orphan_order_lines": audits.orphan_order_lines,
    "extract_duplicate_summary": audits.extract_duplicate_summary,
    "late_order_versions": audits.late_order_versions,
    "seed_order_types": statuses.seed_order_types,
    "order_status_history": history.order_status_history,
    "status_transition_counts": history.status_transition_counts,
    "line_price_changes": history.line_price_changes,
}


def test_duplicates_are_counted_without_a_table_of_rows(spark, sf001):
    """Grouping by whole rows would hold all of a task's rows in memory."""
    plan = audits.extract_duplicate_summary(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Aggregate [id" not in plan
