"""Taking back loads: the facts are those of the same loads without them."""

import tempfile

from pyspark.sql import functions as F

from martlake.sources.feeds import Feeds
from martlake.warehouse import loads
from martlake.warehouse.compaction import compact_facts
from martlake.warehouse.store import FACT_COLUMNS, Warehouse
from martlake.warehouse.undo import undo_loads


def _facts(wh):
    rows = wh.facts().select(*FACT_COLUMNS).collect()
    assert len({r.sale_key for r in rows}) == len(rows) == len({(r.transaction_id, r.product_id) for r in rows})
    return {(r.transaction_id, r.product_id): tuple(r) for r in rows}


def _without_keys(facts):
    return {key: row[1:] for key, row in facts.items()}


def test_undone_loads_leave_what_the_others_bring(spark, small):
    feeds = Feeds(spark, small)
    day = F.get(F.split("file_name", "/"), F.lit(1))
    # Made up for the test: each batch delivers part of the days of the one before again, with another quantity.
    first, second, third = (
        feeds.drop_files.filter(day.between(f"2026-01-{low}", f"2026-01-{high}"))
        .withColumn("line", F.regexp_replace("line", r"^((?:[^,]*,){5})\d,", f"$1{units},"))
        for units, low, high in ((5, 11, 14), (6, 13, 17), (7, 14, 20)))

    def loaded(*batches):
        wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-"))
        return wh, [loads.initial_load(wh, feeds), *(loads.incremental_load(wh, b) for b in batches)]

    wh, runs = loaded(first, second, third)
    before = _facts(wh)
    assert undo_loads(wh, [runs[-1] + 50]) == undo_loads(wh, []) == 0 and _facts(wh) == before

    restored = undo_loads(wh, [runs[1]])
    after, expected = _facts(wh), _without_keys(_facts(loaded(second, third)[0]))
    assert restored > 0 and _without_keys(after) == expected != _without_keys(before)
    kept = wh.facts().filter(F.col("load_run").isin(runs[0], runs[3])).count()
    assert sum(before.get(key) == row for key, row in after.items()) == len(after) - restored and kept > 0
    assert undo_loads(wh, [runs[1]]) == 0 and _facts(wh) == after

    compact_facts(wh)
    assert _facts(wh) == after
    undo_loads(wh, [runs[2]])
    plain, _ = loaded(third)
    assert _without_keys(_facts(wh)) == _without_keys(_facts(plain))

    for loaded_again in (wh, plain):
        loads.incremental_load(loaded_again, first)
    assert _without_keys(_facts(wh)) == _without_keys(_facts(plain))


def test_an_undo_that_stops_changes_nothing(spark, small, monkeypatch):
    wh, feeds = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-")), Feeds(spark, small)
    loads.initial_load(wh, feeds)
    run = loads.incremental_load(wh, feeds.drop_files)
    before = _facts(wh)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "_commit", stopped)
        try:
            undo_loads(wh, [run])
        except RuntimeError:
            pass
    assert _facts(wh) == before
    assert undo_loads(wh, [run]) == 0 and len(_facts(wh)) == wh.facts().filter("load_run = 1").count() < len(before)
