"""Laws the jobs promise, checked on the small and the odd table sets."""

import os

import pytest
from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import quality
from martlake.operators.cleaning import clean_customers
from martlake.plans import reports
from martlake.plans.star import StagedStar, Star
from martlake.sources.feeds import Feeds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_kept_plus_rejected_is_every_delivery(spark, base):
    st = StagedStar(Feeds(spark, base))
    distinct = st.feeds.sales.select("arrival_seq").distinct().count()
    kept = st.facts_by_id.count()
    rejected = jobs.rejected_sales_lines(spark, base)
    assert kept + rejected.count() == distinct
    assert rejected.select("arrival_seq").distinct().count() == rejected.count()


def test_cleaning_counts_add_up(spark, base):
    for r in jobs.cleaning_stats(spark, base).collect():
        assert r.original_count == r.cleaned_count + r.removed_count and r.removed_count >= 0


def test_row_counts_never_grow(spark, base):
    assert all(r.difference >= 0 for r in jobs.reconcile_row_counts(spark, base).collect())


def test_loaded_facts_have_no_orphans(spark, base):
    st = StagedStar(Feeds(spark, base))
    loaded = st.facts_by_id
    counts = quality.check_referential_integrity(loaded, st.calendar, st.customer_members,
                                                 st.product_members, st.store_members)
    assert {r.dimension: (r.orphan_lines, r.orphan_ids) for r in counts.collect()} == {
        "customer": (0, 0), "product": (0, 0), "store": (0, 0), "calendar": (0, 0)}


def test_cleaning_is_idempotent(spark, base):
    feed = Feeds(spark, base).customers
    once = clean_customers(feed)
    again_input = (once.withColumn("arrival_seq", F.monotonically_increasing_id())
                   .withColumn("registration_date", F.col("registration_date").cast("string")))
    twice = clean_customers(again_input)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_reports_do_not_depend_on_partitioning(spark, base):
    star = Star.from_feeds(spark, base)
    spread = Star(star.calendar, star.customers.repartition(7), star.products.repartition(3),
                  star.stores.repartition(5), star.facts.repartition(11),
                  star.customer_ref, star.product_ref, star.store_ref)
    for report in (reports.revenue_by_store, reports.monthly_sales_trends, reports.category_performance):
        assert [tuple(r) for r in report(star).collect()] == [tuple(r) for r in report(spread).collect()]


def test_range_report_over_whole_calendar_equals_store_report(spark, base):
    star = Star.from_feeds(spark, base)
    whole = reports.store_revenue_summary(star, "1900-01-01", "2999-12-31")
    full = reports.revenue_by_store(star).drop("report_name")
    assert [tuple(r) for r in whole.collect()] == [tuple(r) for r in full.collect()]
