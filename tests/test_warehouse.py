"""Loads into a warehouse folder: replay safety, calendar once, failures, reruns."""

import tempfile

import pytest
from pyspark.sql import functions as F

from martlake.operators.cleaning import clean_calendar
from martlake.plans.runlog import run_state
from martlake.sources.calendar import build_calendar
from martlake.sources.feeds import Feeds
from martlake.warehouse import loads
from martlake.warehouse.store import FACT_COLUMNS, Warehouse


@pytest.fixture(scope="module")
def loaded(spark, small):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-"))
    loads.initial_load(wh, Feeds(spark, small))
    return wh


def _fact_rows(wh):
    return sorted(tuple(r) for r in wh.facts().select(*FACT_COLUMNS).collect())


def test_stored_facts_are_packed_tightly(loaded):
    files = loaded.facts().inputFiles()
    assert files and all(".zstd." in f for f in files)


def test_initial_load_matches_staged_star(spark, small, loaded):
    from martlake.plans.star import StagedStar
    staged = StagedStar(Feeds(spark, small))
    cols = ["transaction_id", "product_id", "net_revenue", "gross_profit", "customer_key",
            "product_key", "store_key", "time_key"]
    want = sorted(tuple(r) for r in staged.facts.select(*cols).collect())
    got = sorted(tuple(r) for r in loaded.facts().select(*cols).collect())
    assert got == want
    assert loaded.facts().select("sale_key").distinct().count() == len(got)
    keys = loaded.facts().groupBy("transaction_id", "product_key").count()
    assert keys.filter("count > 1").count() == 0


def test_rerun_changes_nothing(spark, small, loaded):
    before = _fact_rows(loaded)
    dims = {n: sorted(tuple(r) for r in loaded.dimension(n).collect()) for n in ("customers", "stores")}
    run_id = loads.initial_load(loaded, Feeds(spark, small))
    assert _fact_rows(loaded) == before
    for n, rows in dims.items():
        assert sorted(tuple(r) for r in loaded.dimension(n).collect()) == rows
    state = {r.run_id: r for r in run_state(loaded.run_events()).collect()}
    assert state[run_id].status == "completed" and state[run_id].rows_inserted == 0


def test_calendar_written_once(spark, loaded):
    before = loaded.calendar().count()
    rows, written = loaded.load_calendar_once(build_calendar(spark, "2030-01-01", "2030-01-31"))
    assert (rows, written) == (before, False)
    assert loaded.calendar().filter(F.year("full_date") == 2030).count() == 0


def test_incremental_load_is_replay_safe(spark, small, loaded):
    lines = Feeds(spark, small).drop_files
    top_before = loaded.facts().agg(F.max("sale_key")).first()[0]
    run_id = loads.incremental_load(loaded, lines)
    new_keys = loaded.facts().filter(F.col("load_run") == run_id).agg(F.min("sale_key")).first()[0]
    assert new_keys is None or new_keys > top_before
    after_first = _fact_rows(loaded)
    loads.incremental_load(loaded, lines)
    assert _fact_rows(loaded) == after_first
    stored_keys = loaded.facts().groupBy("transaction_id", "product_key").count()
    assert stored_keys.filter("count > 1").count() == 0


def test_failed_load_is_logged_and_rerun_completes(spark, small):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-"))
    feeds = Feeds(spark, small)

    def fail(step):
        if step == "dimensions":
            raise RuntimeError("made-up failure after the dimension writes")

    with pytest.raises(RuntimeError):
        loads.initial_load(wh, feeds, hook=fail)
    keys = sorted(tuple(r) for r in wh.dimension("customers").select("customer_id", "customer_key").collect())
    second = loads.rerun_initial_load(wh, feeds)
    state = {r.run_id: r for r in run_state(wh.run_events()).collect()}
    assert state[1].status == "failed" and "made-up failure" in state[1].error_message
    assert state[second].status == "completed" and state[second].rows_inserted == wh.facts().count()
    assert sorted(tuple(r) for r in wh.dimension("customers").select("customer_id", "customer_key").collect()) == keys


def test_stored_calendar_equals_cleaned(spark, small, loaded):
    want = sorted(tuple(r) for r in clean_calendar(Feeds(spark, small).calendar).collect())
    assert sorted(tuple(r) for r in loaded.calendar().collect()) == want


def test_daily_loads_log_what_they_add_and_reports_follow(spark, small, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    feeds = Feeds(spark, small)
    runs = sorted(loads.load_day_by_day(wh, feeds).collect(), key=lambda r: r.run_id)
    assert [r.batch for r in runs][:2] == ["initial", "2026-01-11"] and [r.batch for r in runs[1:]] == sorted(r.batch for r in runs[1:])
    assert {(r.status, r.source_system) for r in runs} == {("completed", "ALL")}
    tables = [wh.calendar(), wh.facts(), *(wh.dimension(d) for d in ("customers", "products", "stores"))]
    assert sum(r.rows_inserted for r in runs) == sum(t.count() for t in tables)
    summary = {r.report: r for r in loads.refresh_reports(wh, "2026-01-20").collect()}
    total = wh.facts().agg(F.sum("net_revenue")).first()[0]
    assert len(summary) == 12 and summary["revenue_by_store"].total_net_revenue == summary["rfm_segmentation"].total_net_revenue == total
    stored = spark.read.parquet(wh.committed_path("reports/top_products"))
    assert stored.count() == summary["top_products"].report_rows == 10


def test_lines_wait_for_later_extracts_and_complete_the_load(spark, small, tmp_path):
    from martlake.plans.star import StagedStar
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    recovered = loads.load_extract_by_extract(wh, Feeds(spark, small)).collect()
    key = ["transaction_id", "product_id", "quantity", "net_revenue"]
    stored = sorted(tuple(r) for r in wh.facts().select(*key).collect())
    assert stored == sorted(tuple(r) for r in StagedStar(Feeds(spark, small)).facts_by_id.select(*key).collect())
    assert recovered and {r.loaded_extract for r in recovered} <= {1, 2, 3, 4}
    waiting = {r.arrival_seq for r in spark.read.parquet(wh.committed_path("quarantine/waiting")).collect()}
    assert waiting and not waiting & {r.arrival_seq for r in recovered}
