"""Merging small fact files: nothing but the files changes, whatever stops or comes later."""

import tempfile

import pytest

from martlake.sources.feeds import Feeds
from martlake.warehouse import loads
from martlake.warehouse.compaction import compact_facts
from martlake.warehouse.store import Warehouse


def _rows(wh):
    return sorted(tuple(r) for r in wh.facts().select(*sorted(wh.facts().columns)).collect())


def test_merging_changes_files_only(spark, small, monkeypatch):
    wh, feeds = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-")), Feeds(spark, small)
    assert compact_facts(wh).count() == 0
    loads.initial_load(wh, feeds)
    lines = feeds.drop_files
    half = lines.filter("file_name < 'pos/2026-01-15'")
    loads.incremental_load(wh, half)
    before = _rows(wh)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="before the commit"):
        patched.setattr(Warehouse, "_commit", stopped)
        compact_facts(wh)
    assert _rows(wh) == before

    found = {r.month: r for r in compact_facts(wh).collect()}
    assert _rows(wh) == before and sum(r.fact_rows for r in found.values()) == len(before)
    assert any(r.files_before > 1 for r in found.values()) and all(r.files_after == 1 for r in found.values())
    assert all(r.files_before == r.files_after == 1 for r in compact_facts(wh).collect())
    assert len(wh.committed_versions("merged_facts")) == 1

    # A later load skips what is stored and adds the rest; merging again takes that in.
    loads.incremental_load(wh, lines)
    after = _rows(wh)
    once = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-"))
    loads.initial_load(once, feeds)
    loads.incremental_load(once, lines)
    keys = ["transaction_id", "product_id", "quantity", "net_revenue"]
    assert sorted(map(tuple, wh.facts().select(*keys).collect())) == sorted(map(tuple, once.facts().select(*keys).collect()))
    assert all(r.files_after == 1 for r in compact_facts(wh).collect()) and _rows(wh) == after
