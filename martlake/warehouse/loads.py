"""Load jobs: the initial load of the star schema and replay-safe incremental appends.

Each job opens a run in the run log, writes each table as one distributed
plan and closes the run with real counts, or as failed with its error text.
Rerunning a job on the same input changes no stored row: dimension merges
keep keys, and facts are appended only for (transaction_id, product_key)
pairs not stored yet.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.cleaning import clean_calendar, clean_customers, clean_products, clean_stores
from martlake.operators.dimensions import merge_dimension
from martlake.operators.facts import (check_lines, enrich_lines, id_ranges, kept_lines, new_facts,
                                      rejected_lines, waiting_lines)
from martlake.operators.quality import cleaning_stats
from martlake.plans import reports
from martlake.plans.runlog import run_state
from martlake.plans.star import Star
from martlake.sources.csv_lines import parsed_lines, split_parsed
from martlake.sources.feeds import Feeds
from martlake.warehouse.month_totals import update_totals, with_totals
from martlake.warehouse.store import FACT_SCHEMA, Warehouse

DIMENSIONS = [("customers", "customer_id", "customer_key", clean_customers),
              ("products", "product_id", "product_key", clean_products),
              ("stores", "store_id", "store_key", clean_stores)]

ALL_SOURCES = "ALL"

# About 100 MB of members.
ROWS_PER_BUCKET = 1_000_000
MERGES_KEPT = 32

RECOVERED_COLUMNS = ["transaction_id", "product_id", "arrival_seq", "transaction_date", "customer_id", "store_id",
                     "quantity", "net_revenue", "reason"]

# The reports kept for dashboards, each with its column of net revenue.
REPORTS = {
    "revenue_by_store": (reports.revenue_by_store, "total_net_revenue"),
    "monthly_sales_trends": (reports.monthly_sales_trends, "total_net_revenue"),
    "top_products": (reports.top_products, "total_net_revenue"),
    "promotion_impact": (reports.promotion_impact, "total_net_revenue"),
    "customer_rfm": (reports.customer_rfm, "monetary_value"),
    "category_channel_revenue": (reports.category_channel_revenue, "total_net_revenue"),
    "weekend_vs_weekday": (reports.weekend_vs_weekday, "total_net_revenue"),
    "store_revenue_summary": (reports.store_revenue_summary, "total_net_revenue"),
    "rfm_segmentation": (reports.rfm_segmentation, "monetary"),
    "daily_sales_summary": (reports.daily_sales_summary, "total_net_revenue"),
    "category_performance": (reports.category_performance, "total_net_revenue"),
    "channel_comparison": (reports.channel_comparison, "total_net_revenue"),
}

Hook = Callable[[str], None] | None


def _step(hook: Hook, name: str) -> None:
    if hook is not None:
        hook(name)


def close_unfinished_runs(wh: Warehouse, run_mode: str | None = None) -> list[int]:
    """Close runs that started and never finished (a stopped job) as failed."""
    runs = run_state(wh.run_events()).filter(F.col("status") == "running")
    if run_mode:
        runs = runs.filter(F.col("run_mode") == run_mode)
    ids = [r["run_id"] for r in runs.select("run_id").collect()]
    for run_id in ids:
        wh.finish_run(run_id, "failed", error_message="interrupted: the run stopped before finishing")
    return ids


def staged_members(feeds: Feeds, extract_no: int | None = None) -> dict[str, DataFrame]:
    """The staged rows of each dimension, of all extracts or of one."""
    staged = {"customers": feeds.customers, "products": feeds.products, "stores": feeds.stores}
    if extract_no is None:
        return staged
    return {name: rows.filter(F.col("extract_no") == extract_no) for name, rows in staged.items()}


def merge_members(wh: Warehouse, name: str, id_col: str, key_col: str, cleaned: DataFrame, run_id: int,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[int, int]:
    """Apply cleaned extract rows to one dimension; returns the numbers of new members and of rows that replaced one.

    A dimension of more than ``rows_per_bucket`` members is stored in buckets by a hash of the
    id. A merge then reads and writes only the buckets of its own ids. It writes the whole
    dimension anew, in as many buckets as it needs by then, if it touches half of them or
    readers would have to open more than ``MERGES_KEPT`` merges.
    """
    arrived, parts = cleaned.count(), wh.dimension_parts(name)
    count = parts[-1].bucket_count if parts else None
    if count is not None and len(parts) <= MERGES_KEPT:
        bucket = F.pmod(F.xxhash64(id_col), F.lit(count)).cast("int")
        # At most ``count`` small numbers.
        touched = [r[0] for r in cleaned.select(bucket).distinct().collect()]
        if not touched:
            return 0, 0
        if 2 * len(touched) < count:
            stored = wh.dimension(name, touched)
            merged = merge_dimension(cleaned, id_col, key_col, stored, top_key=max(p.max_key for p in parts))
            new = wh.write_dimension(name, merged, key_col, run_id, bucket, count, touched) - stored.count()
            return new, arrived - new
    stored = wh.dimension(name)
    before = 0 if stored is None else stored.count()
    merged = merge_dimension(cleaned, id_col, key_col, stored)
    count = (before + arrived) // rows_per_bucket + 1
    if count == 1:
        new = wh.write_dimension(name, merged, key_col, run_id) - before
    else:
        new = wh.write_dimension(name, merged, key_col, run_id, F.pmod(F.xxhash64(id_col), F.lit(count)).cast("int"), count) - before
    return new, arrived - new


def merge_dimensions(wh: Warehouse, staged: dict[str, DataFrame], run_id: int) -> tuple[int, int]:
    """Apply staged extracts to each dimension and publish new snapshots.

    Returns how many members are new, and how many cleaned rows replaced a member that was
    there, be it stored or from an earlier extract of the same load.
    """
    inserted = updated = 0
    for name, id_col, key_col, cleaner in DIMENSIONS:
        new, replaced = merge_members(wh, name, id_col, key_col, cleaner(staged[name]), run_id)
        inserted += new
        updated += replaced
    return inserted, updated


def stored_star(wh: Warehouse) -> Star:
    """The star schema as stored: calendar, latest snapshots, committed facts."""
    facts = wh.facts()
    if facts is None:
        facts = wh.spark.createDataFrame([], FACT_SCHEMA)
    return Star(wh.calendar(), wh.dimension("customers"), wh.dimension("products"),
                wh.dimension("stores"), facts)


def _append_batch(wh: Warehouse, lines: DataFrame, run_id: int, order: list[str]) -> tuple[int, DataFrame]:
    """Clean staged lines against the stored star and append the new ones."""
    star = stored_star(wh)
    # Checked once and written: the facts, the cleaning counts and the quarantine read the table.
    return append_checked(wh, "checked/sales", enrich_lines(
        lines, star.calendar, star.customers, star.products, star.stores, order, all_columns=True), run_id)


def append_checked(wh: Warehouse, table: str, lines: DataFrame, run_id: int) -> tuple[int, DataFrame]:
    """Write checked lines as a side table and append the new ones that passed."""
    path = wh.write_side_table(table, lines, run_id)
    checked = wh.spark.read.schema(lines.schema).parquet(path)
    kept = kept_lines(checked)
    ranges = id_ranges(kept)
    stored = wh.facts_in_reach(ranges)
    return wh.append_facts(kept if stored is None else new_facts(kept, stored), run_id, ranges, path), checked


@contextmanager
def logged_run(wh: Warehouse, run_mode: str, source_system: str = ALL_SOURCES) -> Iterator[tuple[int, dict[str, int]]]:
    """Open a run and close it with the counts that its steps add up, or as failed with the error's text."""
    run_id = wh.start_run(run_mode, source_system)
    counts = {"rows_processed": 0, "rows_inserted": 0, "rows_updated": 0}
    try:
        yield run_id, counts
    except Exception as err:
        wh.finish_run(run_id, "failed", error_message=f"{type(err).__name__}: {err}")
        raise
    wh.finish_run(run_id, "completed", **counts)


def _load_master_data(wh: Warehouse, feeds: Feeds, staged: dict[str, DataFrame], run_id: int,
                      counts: dict[str, int], hook: Hook = None) -> None:
    rows, written = wh.load_calendar_once(clean_calendar(feeds.calendar), run_id)
    _step(hook, "calendar")
    inserted, updated = merge_dimensions(wh, staged, run_id)
    _step(hook, "dimensions")
    counts["rows_inserted"] += inserted + (rows if written else 0)
    counts["rows_updated"] += updated


def initial_load(wh: Warehouse, feeds: Feeds, hook: Hook = None) -> int:
    """Load calendar, customers, products, stores, then facts; returns the run id."""
    with logged_run(wh, "initial") as (run_id, counts):
        staged = staged_members(feeds)
        _load_master_data(wh, feeds, staged, run_id, counts, hook)
        inserted, checked = _append_batch(wh, feeds.sales, run_id, ["arrival_seq"])
        counts["rows_inserted"] += inserted
        _step(hook, "facts")
        stats = cleaning_stats(feeds.calendar, feeds.customers, feeds.products, feeds.stores,
                               feeds.sales, kept_lines(checked))
        wh.write_side_table("cleaning_stats", stats, run_id)
        wh.write_side_table("quarantine/sales", rejected_lines(checked), run_id)
        counts["rows_processed"] = sum(rows.count() for rows in (feeds.calendar, *staged.values(), feeds.sales))
    return run_id


def incremental_load(wh: Warehouse, drop_lines: DataFrame, source_system: str = ALL_SOURCES,
                     hook: Hook = None) -> int:
    """Append the sale lines of raw CSV extract lines; dimensions are not changed."""
    with logged_run(wh, "incremental", source_system) as (run_id, counts):
        valid, quarantined = split_parsed(wh.keep("parsed/csv_lines", parsed_lines(drop_lines), run_id))
        wh.write_side_table("quarantine/csv_lines", quarantined, run_id)
        batch = valid.withColumn("arrival_seq", F.lit(None).cast("bigint"))
        counts["rows_inserted"], _ = _append_batch(wh, batch, run_id, ["file_name", "line_no"])
        _step(hook, "facts")
        counts["rows_processed"] = valid.count()
    return run_id


def load_day_by_day(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """The initial load, then one incremental load per extract day; returns the log of these runs.

    The day is the second part of a file's name. ``batch`` names what each run loaded.
    """
    batches = [(initial_load(wh, feeds), "initial")]
    lines = feeds.drop_files.withColumn("extract_day", F.get(F.split("file_name", "/"), F.lit(1)))
    days = lines.select("extract_day").where("extract_day is not null").distinct().orderBy("extract_day")
    for (day,) in days.collect():
        batches.append((incremental_load(wh, lines.where(F.col("extract_day") == day)), day))
    named = wh.spark.createDataFrame(batches, "run_id bigint, batch string")
    return run_state(wh.run_events()).join(F.broadcast(named), "run_id")


def load_extract_by_extract(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """Load the sale lines after the first master extract and retry refused ones after each later extract.

    Lines refused only for an unknown customer, product or store wait in ``quarantine/waiting``,
    of which each retry publishes a new version without the lines that it loaded. Returns the
    recovered lines with the ``reason`` they had waited for and the ``loaded_extract`` that
    brought the last missing id.
    """
    found = {r[0] for rows in staged_members(feeds).values() for r in rows.select("extract_no").distinct().collect()}
    waiting, recovered = None, []
    for version, extract_no in enumerate(sorted({0, *found}), 1):
        with logged_run(wh, "initial" if waiting is None else "incremental") as (run_id, counts):
            _load_master_data(wh, feeds, staged_members(feeds, extract_no), run_id, counts)
            if waiting is None:
                inserted, checked = _append_batch(wh, feeds.sales, run_id, ["arrival_seq"])
                wh.write_side_table("quarantine/sales", rejected_lines(checked), run_id)
                checked = checked.withColumn("reason", F.col("reject_reason"))
            else:
                star = stored_star(wh)
                inserted, checked = append_checked(wh, "checked/retries", check_lines(
                    waiting, star.calendar, star.customers, star.products, star.stores), run_id)
            counts["rows_inserted"] += inserted
            counts["rows_processed"] = checked.count()
            loaded = checked.where("reject_reason is null" if version > 1 else "false")
            recovered.append(loaded.select(*RECOVERED_COLUMNS, F.lit(extract_no).cast("int").alias("loaded_extract")))
            left = waiting_lines(checked)
            path = wh.publish_rows("quarantine/waiting", left, version)
            waiting = wh.spark.read.schema(left.schema).parquet(path)
    return reduce(DataFrame.unionByName, recovered)


def refresh_reports(wh: Warehouse, as_of: str) -> DataFrame:
    """Write every report on the stored tables as a table of its own, ``reports/<name>``.

    Reports over all sales come from totals per month, of which only the months that loads
    touched since the last refresh are added up again (see ``month_totals``). The others read
    the months in their range. A report's new version is published once all its rows are
    written; until then readers find the old one. Returns each report's number of rows and its
    total net revenue.
    """
    star, summary = stored_star(wh), []
    update_totals(wh, star)
    star = with_totals(wh, star)
    for name, (report, revenue) in REPORTS.items():
        rows = report(star, as_of=as_of) if "as_of" in signature(report).parameters else report(star)
        table = f"reports/{name}"
        path = wh.publish_rows(table, rows, max(wh.committed_versions(table), default=0) + 1)
        summary.append(wh.spark.read.schema(rows.schema).parquet(path).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("report_rows"),
            F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(32,2)").alias("total_net_revenue")))
    return reduce(DataFrame.unionByName, summary)


def rerun_initial_load(wh: Warehouse, feeds: Feeds, hook: Hook = None) -> int:
    """Close any stopped initial run as failed, then load again without duplicating rows."""
    close_unfinished_runs(wh, "initial")
    return initial_load(wh, feeds, hook)
