"""Runnable jobs: each takes a SparkSession and the folder of staged feeds.

Every job reads the staged tables under ``base`` (``<base>/<feed>.parquet``),
builds its plan and returns the result DataFrame without collecting it. Jobs
that write (loads, snapshots, partitions) write under the warehouse folder
that ``martlake.session.warehouse_root`` derives from the session.
"""

from collections.abc import Callable
from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import cleaning, dimensions, quality
from martlake.operators import facts as fact_ops
from martlake.operators.dedup import keep_first
from martlake.operators.lookups import hot_ids
from martlake.plans import analytics, approx, audience, learning, reports, runlog
from martlake.plans.star import StagedStar, Star
from martlake.session import new_warehouse_path
from martlake.sources import calendar as calendar_source
from martlake.sources import csv_lines, generators
from martlake.sources.feeds import Feeds
from martlake.warehouse import loads, masking
from martlake.warehouse.compaction import compact_facts
from martlake.warehouse.gate import load_passing_files
from martlake.warehouse.month_totals import update_totals
from martlake.warehouse.store import FACT_COLUMNS, Warehouse
from martlake.warehouse.undo import undo_loads

ID_COLUMNS = ["customer_id", "product_id", "store_id"]


def _star(spark: SparkSession, base: str) -> Star:
    return Star.from_feeds(spark, base)


def revenue_by_store(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_store(_star(spark, base))


def monthly_sales_trends(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_sales_trends(_star(spark, base))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_products(_star(spark, base))


def promotion_impact(spark: SparkSession, base: str) -> DataFrame:
    return reports.promotion_impact(_star(spark, base))


def customer_rfm(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_rfm(_star(spark, base))


def category_channel_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_channel_revenue(_star(spark, base))


def weekend_vs_weekday(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekend_vs_weekday(_star(spark, base))


def store_revenue_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.store_revenue_summary(_star(spark, base))


def rfm_segmentation(spark: SparkSession, base: str) -> DataFrame:
    return reports.rfm_segmentation(_star(spark, base))


def daily_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_sales_summary(_star(spark, base))


def category_performance(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_performance(_star(spark, base))


def channel_comparison(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_comparison(_star(spark, base))


# ---- cleaning, keys and dimensions -------------------------------------------------



def _staged(spark: SparkSession, base: str) -> StagedStar:
    return StagedStar(Feeds(spark, base))


def clean_customers(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_customers(Feeds(spark, base).customers)


def clean_products(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_products(Feeds(spark, base).products)


def clean_stores(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_stores(Feeds(spark, base).stores)


def clean_calendar(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_calendar(Feeds(spark, base).calendar)


def clean_sales(spark: SparkSession, base: str) -> DataFrame:
    return _staged(spark, base).facts_by_id.select(*fact_ops.CLEAN_SALES_COLUMNS)


def assign_time_key(spark: SparkSession, base: str, fallback_key: int | None = None) -> DataFrame:
    st = _staged(spark, base)
    lines = fact_ops.distinct_lines(st.feeds.sales.select("arrival_seq", "transaction_date"))
    return fact_ops.assign_time_key(lines, st.calendar, fallback_key).select(
        "arrival_seq", "transaction_date", "time_key")


def derive_sale_measures(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    lines = fact_ops.distinct_lines(st.feeds.sales.select(
        "arrival_seq", "product_id", "unit_price", "quantity", "discount_pct"))
    return fact_ops.derive_sale_measures(lines, st.products).select(
        "arrival_seq", "discount_amount", "net_revenue", "gross_profit")


def assign_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.customer_first_keys(Feeds(spark, base).customers)


def resolve_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    lines = st.feeds.sales.select("arrival_seq", "transaction_id", "product_id", "customer_id", "store_id")
    keyed = fact_ops.surrogate_keys(keep_first(lines, fact_ops.SALE_KEY, ["arrival_seq"]), st.customers, st.products, st.stores,
                                    hot_ids(lines, ID_COLUMNS))
    keep = _keeper(spark)
    resolved, counts = fact_ops.resolve_surrogate_keys(keep("keyed_lines", keyed))
    keep("unresolved_line_counts", counts)
    return resolved.select("arrival_seq", "transaction_id", "product_id", "customer_key",
                           "product_key", "store_key")


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.product_price_history(Feeds(spark, base).products)


def customer_tier_changes(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.customer_tier_changes(Feeds(spark, base).customers)


# ---- data quality -------------------------------------------------------------------


def _side_warehouse(spark: SparkSession):
    """A fresh folder on shared storage for a job's side outputs (quarantines, counts)."""
    return Warehouse(spark, new_warehouse_path(spark, "side"))


def _keeper(spark: SparkSession) -> Callable[[str, DataFrame], DataFrame]:
    """Writes a named side table of a job and reads it back."""
    return _side_warehouse(spark).keep


def cleaning_stats(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    f = st.feeds
    return quality.cleaning_stats(f.calendar, f.customers, f.products, f.stores, f.sales,
                                  st.facts_by_id)


def rejected_sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines; the full staged rows go to a quarantine table, the result lists reasons."""
    st = _staged(spark, base)
    enriched = fact_ops.enrich_lines(st.feeds.sales, st.calendar, st.customer_members,
                                     st.product_members, st.store_members, all_columns=True)
    rejected = fact_ops.rejected_lines(enriched)
    staged_cols = [c for c in st.feeds.sales.columns if c not in ("net_revenue", "discount_amount")]
    quarantine = rejected.select(*staged_cols, "source_net_revenue", "source_discount_amount", "reason")
    wh = _side_warehouse(spark)
    path = wh.write_side_table("quarantine/sales", quarantine, 0)
    return spark.read.parquet(path).select("arrival_seq", "transaction_id", "product_id", "reason")


def quality_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    f = st.feeds
    return quality.quality_rule_violations(f.customers, f.products, f.stores, f.sales,
                                           st.calendar, st.customers, st.products, st.stores)


def enforce_contract(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the customer table definition, written to a quarantine table."""
    conforming, violations = quality.enforce_customer_contract(Feeds(spark, base).customers)
    keep = _keeper(spark)
    keep("conforming/customers", conforming)
    return keep("quarantine/customer_contract", violations)


def enforce_table_definitions(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the calendar, product, store, sale and run table definitions.

    Violations go to a quarantine table and conforming rows to a table each.
    """
    st, keep = _staged(spark, base), _keeper(spark)
    f = st.feeds
    tables = {
        "calendar": (cleaning.clean_calendar(f.calendar), F.date_format("full_date", "yyyy-MM-dd")),
        "products": (cleaning.clean_products(f.products), F.col("product_id")),
        "stores": (cleaning.clean_stores(f.stores), F.col("store_id")),
        "sales": (keep("checked/sales", clean_sales(spark, base)), F.col("arrival_seq")),
        "runs": (run_state(spark, base), F.col("run_id")),
    }
    found = []
    for name, (rows, row_id) in tables.items():
        columns = [c for c in rows.columns if c not in ("arrival_seq", "extract_no")]
        conforming, violations = quality.enforce_table_definition(name, rows, row_id, columns)
        keep(f"conforming/{name}", conforming)
        found.append(violations)
    return keep("quarantine/table_definitions", reduce(DataFrame.unionByName, found))


def price_mismatch_lines(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    return quality.price_mismatch_lines(st.facts_by_id, st.product_members)


def reconcile_row_counts(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    f = st.feeds
    return quality.reconcile_row_counts([
        ("calendar", f.calendar, st.calendar),
        ("customers", f.customers, st.customers),
        ("products", f.products, st.products),
        ("stores", f.stores, st.stores),
        ("sales", f.sales, st.facts_by_id),
    ])


def check_referential_integrity(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    lines = st.feeds.sales.select("arrival_seq", "transaction_id", "product_id", "customer_id", "store_id", "transaction_date")
    first = keep_first(lines, fact_ops.SALE_KEY, ["arrival_seq"])
    return quality.check_referential_integrity(first, st.calendar, st.customer_members, st.product_members,
                                               st.store_members, hot_ids(lines, ID_COLUMNS))


def reconcile_aggregates(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    kept = st.enriched_by_id.filter("reject_reason IS NULL")
    return quality.reconcile_aggregates(kept)


def detect_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return quality.detect_duplicates(Feeds(spark, base).sales)


def upsert_customers(spark: SparkSession, base: str) -> DataFrame:
    return _upsert_in_order(spark, base, "customers")


def upsert_products(spark: SparkSession, base: str) -> DataFrame:
    return _upsert_in_order(spark, base, "products")


def upsert_stores(spark: SparkSession, base: str) -> DataFrame:
    return _upsert_in_order(spark, base, "stores")


# ---- run log ------------------------------------------------------------------------



def _runs(spark: SparkSession, base: str) -> DataFrame:
    return runlog.run_state(Feeds(spark, base).run_events)


def run_state(spark: SparkSession, base: str) -> DataFrame:
    return _runs(spark, base)


def recent_runs(spark: SparkSession, base: str) -> DataFrame:
    return runlog.recent_runs(_runs(spark, base))


def failed_runs(spark: SparkSession, base: str) -> DataFrame:
    return runlog.failed_runs(_runs(spark, base))


def run_performance(spark: SparkSession, base: str) -> DataFrame:
    return runlog.run_performance(_runs(spark, base))


def stale_runs(spark: SparkSession, base: str) -> DataFrame:
    return runlog.stale_runs(_runs(spark, base))


def load_throughput(spark: SparkSession, base: str) -> DataFrame:
    return runlog.load_throughput(_runs(spark, base))


def failed_run_errors(spark: SparkSession, base: str) -> DataFrame:
    return runlog.failed_run_errors(_runs(spark, base))


# ---- analyses -------------------------------------------------------------------------


def discount_band_profitability(spark: SparkSession, base: str) -> DataFrame:
    return analytics.discount_band_profitability(_star(spark, base))


def basket_size_distribution(spark: SparkSession, base: str) -> DataFrame:
    return analytics.basket_size_distribution(_star(spark, base))


def return_trends(spark: SparkSession, base: str) -> DataFrame:
    return analytics.return_trends(_star(spark, base))


def year_over_year_category(spark: SparkSession, base: str) -> DataFrame:
    return analytics.year_over_year_category(_star(spark, base))


def store_rank_in_region(spark: SparkSession, base: str) -> DataFrame:
    return analytics.store_rank_in_region(_star(spark, base))


def cross_region_shopping(spark: SparkSession, base: str) -> DataFrame:
    return analytics.cross_region_shopping(_star(spark, base))


def customer_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.customer_lifetime_summary(_star(spark, base))


def new_vs_returning_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.new_vs_returning_revenue(_star(spark, base))


def customer_monthly_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return analytics.customer_monthly_cohorts(_star(spark, base))


def daily_revenue_filled(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_revenue_filled(_star(spark, base))


def moving_avg_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return analytics.moving_avg_daily_revenue(_star(spark, base))


def daily_revenue_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return analytics.daily_revenue_anomalies(_star(spark, base))


def basket_margin_by_tier(spark: SparkSession, base: str) -> DataFrame:
    return analytics.basket_margin_by_tier(_star(spark, base))


def supplier_performance(spark: SparkSession, base: str) -> DataFrame:
    return analytics.supplier_performance(_star(spark, base))


def channel_switchers(spark: SparkSession, base: str) -> DataFrame:
    return analytics.channel_switchers(_star(spark, base))


def active_customers(spark: SparkSession, base: str) -> DataFrame:
    return audience.active_customers(_staged(spark, base).star)


def sales_cube(spark: SparkSession, base: str) -> DataFrame:
    return analytics.sales_cube(_star(spark, base), _keeper(spark))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return analytics.late_arrivals(Feeds(spark, base).sales)


# ---- sources, extracts and the warehouse ----------------------------------------------



def build_calendar_staged(spark: SparkSession, base: str) -> DataFrame:
    """The date dimension over the valid date range of the staged calendar."""
    return calendar_source.build_calendar_from_staged(spark, Feeds(spark, base).calendar)


def read_staged_csv(spark: SparkSession, base: str) -> DataFrame:
    valid, quarantined = csv_lines.parse_lines(Feeds(spark, base).drop_files)
    _side_warehouse(spark).write_side_table("quarantine/csv_lines", quarantined, 0)
    return valid


def extract_file_summary(spark: SparkSession, base: str) -> DataFrame:
    return csv_lines.extract_file_summary(Feeds(spark, base).drop_files)


def replayed_lines(spark: SparkSession, base: str) -> DataFrame:
    st = _staged(spark, base)
    incoming, _ = csv_lines.parse_lines(st.feeds.drop_files)
    stored = st.facts_by_id.select("transaction_id", "product_id",
                             F.col("transaction_date").alias("stored_date"),
                             F.col("quantity").alias("stored_quantity"),
                             F.col("net_revenue").alias("stored_net_revenue"))
    joined = incoming.join(stored, ["transaction_id", "product_id"])
    changed = (~F.col("stored_date").eqNullSafe(F.col("transaction_date"))
               | ~F.col("stored_quantity").eqNullSafe(F.col("quantity")))
    return joined.select("file_name", "line_no", "transaction_id", "product_id", "stored_date",
                         F.col("transaction_date").alias("incoming_date"), "stored_quantity",
                         F.col("quantity").alias("incoming_quantity"), "stored_net_revenue",
                         F.col("net_revenue").alias("incoming_net_revenue"),
                         changed.alias("changed"))


APPENDED_COLUMNS = ["transaction_id", "product_id", "transaction_date", "customer_key",
                    "product_key", "store_key", "quantity", "unit_price", "net_revenue",
                    "gross_profit", "discount_pct", "return_quantity", "source_system"]


def append_new_facts(spark: SparkSession, base: str) -> DataFrame:
    """The rows one incremental load inserts after the initial load: new keys only.

    The warehouse stamps ``created_at`` and ``updated_at`` on every inserted row
    and the run log records the inserted count.
    """
    wh = _loaded(spark, base)
    run_id = loads.incremental_load(wh, Feeds(spark, base).drop_files)
    return wh.facts().filter(F.col("load_run") == run_id).select(*APPENDED_COLUMNS)


def _loaded(spark: SparkSession, base: str) -> Warehouse:
    wh = Warehouse.create(spark, new_warehouse_path(spark))
    loads.initial_load(wh, Feeds(spark, base))
    return wh


def initial_load(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base).facts().select(*FACT_COLUMNS)


def incremental_load(spark: SparkSession, base: str) -> DataFrame:
    wh = _loaded(spark, base)
    loads.incremental_load(wh, Feeds(spark, base).drop_files)
    return wh.facts().select(*FACT_COLUMNS)


def run_log(spark: SparkSession, base: str) -> DataFrame:
    """The log of an initial load and one incremental load per extract day."""
    log = loads.load_day_by_day(Warehouse.create(spark, new_warehouse_path(spark)), Feeds(spark, base))
    return log.select("run_id", "batch", "run_mode", "source_system", "status", "rows_processed", "rows_inserted",
                      "rows_updated", "error_message")


def refresh_reports(spark: SparkSession, base: str, as_of: str = "2026-01-20") -> DataFrame:
    """All reports as tables for dashboards, after the initial and an incremental load."""
    wh = _loaded(spark, base)
    update_totals(wh, loads.stored_star(wh))
    loads.incremental_load(wh, Feeds(spark, base).drop_files)
    return loads.refresh_reports(wh, as_of)


def gated_load(spark: SparkSession, base: str) -> DataFrame:
    """What became of each extract file when files with too many refused lines are held back."""
    return load_passing_files(_loaded(spark, base), Feeds(spark, base).drop_files)


def masked_copy(spark: SparkSession, base: str, secret: str | None = None) -> DataFrame:
    """Customers and their sales, read from a copy of the warehouse that doesn't tell who they are.

    Without a ``secret``, a random one is used and forgotten.
    """
    copy = masking.masked_copy(_loaded(spark, base), new_warehouse_path(spark, "masked"), secret or token_hex())
    return masking.customer_totals(copy)


def undo_load(spark: SparkSession, base: str, day: str = "2026-01-15") -> DataFrame:
    """The facts after daily loads of which one extract day was faulty and is taken back."""
    wh = Warehouse.create(spark, new_warehouse_path(spark))
    log = loads.load_day_by_day(wh, Feeds(spark, base))
    undo_loads(wh, [r.run_id for r in log.filter(F.col("batch") == day).select("run_id").collect()])
    return wh.facts().select(*FACT_COLUMNS)


def dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer, product and store, and what changed in it.

    The full attributes are stored in one history table per dimension.
    """
    wh, staged = _side_warehouse(spark), loads.staged_members(Feeds(spark, base))
    versions = []
    for name, id_col, _, cleaner in loads.DIMENSIONS:
        history = wh.keep(f"history/{name}", dimensions.member_versions(cleaner(staged[name]), id_col))
        versions.append(history.select(F.lit(name).alias("table_name"), F.col(id_col).alias("member_id"), "version",
                                       "valid_from_extract", "valid_to_extract", "is_current", "changed_columns"))
    return reduce(DataFrame.unionByName, versions)


def recover_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Sale lines that were refused at first and loaded once a later extract knew their ids."""
    return loads.load_extract_by_extract(Warehouse.create(spark, new_warehouse_path(spark)), Feeds(spark, base))


def load_calendar_once(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.create(spark, new_warehouse_path(spark))
    wh.load_calendar_once(cleaning.clean_calendar(Feeds(spark, base).calendar))
    return wh.calendar()


def compact_fact_table(spark: SparkSession, base: str) -> DataFrame:
    """Months of the fact table with their files before and after merging small ones."""
    wh = _loaded(spark, base)
    loads.incremental_load(wh, Feeds(spark, base).drop_files)
    return compact_facts(wh)


def publish_fact_partitions(spark: SparkSession, base: str) -> DataFrame:
    facts = _loaded(spark, base).facts()
    return facts.groupBy(F.col("sale_month").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.sum("net_revenue").alias("total_net_revenue"))


def _upsert_in_order(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Apply each staged extract in turn, writing a new snapshot after each one."""
    feeds = Feeds(spark, base)
    staged = {"customers": feeds.customers, "products": feeds.products, "stores": feeds.stores}[name]
    _, id_col, key_col, cleaner = next(d for d in loads.DIMENSIONS if d[0] == name)
    wh = Warehouse.create(spark, new_warehouse_path(spark))
    extracts = sorted(r[0] for r in staged.select("extract_no").distinct().collect())
    for extract_no in extracts:
        cleaned = cleaner(staged.filter(F.col("extract_no") == extract_no))
        loads.merge_members(wh, name, id_col, key_col, cleaned, extract_no)
    return wh.dimension(name)


# ---- approximate aggregates, samples, affinity and models ----------------------------



def approx_unique_customers(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_unique_customers(_star(spark, base))


def approx_basket_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_basket_quantiles(_star(spark, base))


def sample_lines_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return approx.sample_lines_by_channel(_star(spark, base))


def category_pair_affinity(spark: SparkSession, base: str) -> DataFrame:
    return approx.category_pair_affinity(_star(spark, base))


def customer_kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    return learning.customer_kmeans_segments(_star(spark, base), keep=_keeper(spark))


def churn_propensity(spark: SparkSession, base: str) -> DataFrame:
    return learning.churn_propensity(_star(spark, base), _keeper(spark))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten products for every customer that they haven't bought yet, best first."""
    return learning.product_recommendations(_staged(spark, base).star, _keeper(spark))


def category_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return learning.category_demand_forecast(_star(spark, base))


def _staged_count(df: DataFrame, id_col: str) -> int:
    return df.select(id_col).distinct().count()


def generate_customers(spark: SparkSession, base: str) -> DataFrame:
    """As many customers as the staged extracts hold distinct ids."""
    n = _staged_count(Feeds(spark, base).customers, "customer_id")
    return generators.generate_customers(spark, n)


def generate_products(spark: SparkSession, base: str) -> DataFrame:
    n = _staged_count(Feeds(spark, base).products, "product_id")
    return generators.generate_products(spark, n)


def generate_stores(spark: SparkSession, base: str) -> DataFrame:
    n = _staged_count(Feeds(spark, base).stores, "store_id")
    return generators.generate_stores(spark, n)


def generate_sales(spark: SparkSession, base: str) -> DataFrame:
    """As many sale lines as the staged history holds, against the merged dimensions."""
    st = _staged(spark, base)
    n = st.feeds.sales.count()
    return generators.generate_sales(spark, n, st.customers, st.products, st.stores, st.calendar)
