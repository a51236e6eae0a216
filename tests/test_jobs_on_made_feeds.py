"""Jobs over small feeds that the tests write: empty batches, planted customers, known trends."""

import datetime as dt
from decimal import Decimal

import pytest

from martlake import jobs
from martlake.plans import analytics, reports
from martlake.plans.star import Star, StagedStar
from martlake.session import warehouse_root
from martlake.sources.feeds import Feeds
from martlake.warehouse import loads
from martlake.warehouse.store import Warehouse

FEEDS = ["calendar_feed", "shopper_feed", "product_feed", "store_feed", "txn_lines", "drop_files", "run_log_events"]


@pytest.fixture(scope="module")
def no_sales(spark, small, tmp_path_factory):
    """The staged feeds of the small tables, but without calendar and sale rows in a second folder."""
    base = str(tmp_path_factory.mktemp("feeds"))
    for name in FEEDS:
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        (rows.limit(0) if name == "txn_lines" else rows).write.parquet(f"{base}/{name}.parquet")
    return base


def test_load_without_sale_lines_completes_empty(spark, no_sales, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    loads.initial_load(wh, Feeds(spark, no_sales))
    assert loads.stored_star(wh).facts.count() == 0
    assert [r.status for r in jobs.runlog.run_state(wh.run_events()).collect()] == ["completed"]
    assert reports.revenue_by_store(loads.stored_star(wh)).count() == 0


def test_cleaning_counts_of_an_empty_batch_are_zero(spark, no_sales):
    row = jobs.cleaning_stats(spark, no_sales).where("table_name = 'sales'").collect()
    assert [(r.original_count, r.cleaned_count, r.removed_count) for r in row] == [(0, 0, 0)]


def test_reports_agree_on_feeds_and_stored_tables(spark, small, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    loads.initial_load(wh, Feeds(spark, small))
    stored, staged = loads.stored_star(wh), Star.from_feeds(spark, small)
    for report in (reports.revenue_by_store, reports.monthly_sales_trends, reports.top_products, reports.promotion_impact,
                   reports.customer_rfm, reports.category_channel_revenue, reports.weekend_vs_weekday, reports.store_revenue_summary,
                   reports.rfm_segmentation, reports.daily_sales_summary, reports.category_performance, reports.channel_comparison):
        assert sorted(map(str, report(stored).collect())) == sorted(map(str, report(staged).collect())), report.__name__


def _star(spark, sales):
    """Sales as (customer, store, product, day, revenue), each its own basket."""
    facts = spark.createDataFrame(
        [(f"T{k}", c, s, p, dt.date.fromisoformat(d), Decimal(r), Decimal(1), 1) for k, (c, s, p, d, r) in enumerate(sales)],
        "transaction_id string, customer_id string, store_id string, product_id string, transaction_date date, "
        "net_revenue decimal(12,2), gross_profit decimal(12,2), quantity int")
    customers = facts.select("customer_id").distinct()
    products = spark.createDataFrame([("P", "Books"), ("Q", "Toys")], "product_id string, category string")
    stores = spark.createDataFrame([("S", "POS", "West"), ("E", "ERP", None), ("W", "E-commerce", "Online")], "store_id string, channel string, region string")
    return Star(None, customers, products, stores, facts, "customer_id", "product_id", "store_id")


def test_channel_switchers_finds_the_planted_customer(spark):
    star = _star(spark, [("moved", "S", "P", "2024-01-01", 90), ("moved", "E", "P", "2024-12-31", 10), ("moved", "S", "P", "2025-01-01", 20),
                         ("moved", "W", "P", "2025-12-31", 50), ("moved", "S", "P", "2026-01-01", 999), ("even", "S", "P", "2024-05-01", 5),
                         ("even", "W", "P", "2024-05-01", 5), ("even", "W", "P", "2025-05-01", 50), ("stayed", "S", "P", "2024-05-01", 5), ("stayed", "S", "P", "2025-05-01", 5)])
    assert [tuple(map(str, r)) for r in analytics.channel_switchers(star).collect()] == [("moved", "100.00", "0.00", "20.00", "50.00", "50.00")]


def test_sales_cube_tells_subtotals_from_null_regions(spark):
    star = _star(spark, [("a", "S", "P", "2024-01-03", 10), ("a", "E", "Q", "2024-01-09", 20), ("b", "E", "P", "2024-02-01", 5)])
    found = {(str(r.month), r.channel, r.region, r.category, r.summed_over): (r.total_transactions, r.unique_customers, float(r.total_net_revenue))
             for r in analytics.sales_cube(star).collect()}
    assert found["None", None, None, None, "month,channel,region,category"] == (3, 2, 35.0)
    assert found["None", None, None, None, "month,channel,category"] == (2, 2, 25.0)
    assert found["2024-01-01", None, None, None, "channel,region,category"] == (2, 1, 30.0)
    assert found["2024-02-01", "ERP", None, "Books", ""] == (1, 1, 5.0)


def test_sales_cube_counts_customers_without_copying_their_lines(spark):
    star = _star(spark, [("a", "S", "P", "2024-01-03", 10), ("a", "E", "Q", "2024-02-09", 20), (None, "S", "Q", "2024-01-03", 5)])
    star.facts = star.facts.union(star.facts)
    cube = analytics.sales_cube(star)
    # Subtotals of sets of cells need no copy of each line for each grouping, as Spark's own cube makes.
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    found = {(r.channel, r.category, r.summed_over): (r.total_transactions, r.unique_customers, r.total_units_sold) for r in cube.collect()}
    assert found[None, None, "month,channel,region,category"] == (3, 1, 6)
    assert found["POS", None, "month,region,category"] == (2, 1, 4)
    assert found[None, "Toys", "month,channel,region"] == (2, 1, 4)
    assert found["POS", "Toys", "month,region"] == (1, 0, 2)


def test_table_definitions_list_each_broken_rule(spark):
    rows = spark.createDataFrame([("S1", 0, None, "x" * 51, -1), ("S2", 0, "n", None, None)], "store_id string, extract_no int, store_name string, region string, square_footage int")
    full = rows.selectExpr("*", "'c' country", "'c' city", "'a' address")
    conforming, violations = jobs.quality.enforce_table_definition("stores", full, full.store_id, ["store_name", "region", "square_footage"])
    assert conforming.count() == 0
    assert sorted((r.row_id, r.rule) for r in violations.collect()) == [
        ("S1", "length:region"), ("S1", "range:square_footage"), ("S1", "required:store_name"), ("S2", "required:region")]


def test_machine_local_warehouse_is_refused_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr("martlake.session.checkpoint_dir", lambda _: None)
    monkeypatch.setattr("martlake.session.is_cluster", lambda _: True)
    with pytest.raises(RuntimeError):
        warehouse_root(spark)


def test_incoming_replays_show_what_changed(spark, small):
    stored = {(r.transaction_id, r.product_id): r for r in StagedStar(Feeds(spark, small)).facts_by_id.collect()}
    rows = jobs.replayed_lines(spark, small).collect()
    assert rows and all(stored[r.transaction_id, r.product_id].quantity == r.stored_quantity for r in rows)
