"""Physical plans stay JVM-side, avoid Cartesian products and prune scan columns."""

import pytest

from martlake import jobs

REPORTS = ["revenue_by_store", "monthly_sales_trends", "top_products", "customer_rfm",
           "category_channel_revenue", "category_performance", "channel_comparison",
           "category_pair_affinity", "daily_revenue_anomalies", "moving_avg_daily_revenue",
           "reconcile_row_counts", "quality_rule_violations", "clean_sales"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_or_cartesian_product(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.revenue_by_store(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "txn_lines" in line]
    assert scans
    for line in scans:
        assert "extracted_at" not in line


def test_category_pairs_read_the_sale_lines_once(spark, small):
    plan = _plan(jobs.category_pair_affinity(spark, small))
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line and "txn_lines" in line]) == 1
