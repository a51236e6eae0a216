"""Logs of small rows: nothing is lost, and readers open a bounded number of files."""

import datetime as dt
import os

from martlake.warehouse import journal
from martlake.warehouse.journal import Journal, one_row

SCHEMA = "n bigint, note string, at timestamp_ntz, ranges array<struct<month: date, low: string>>"


def test_one_row_keeps_every_kind_of_value(spark):
    at = dt.datetime(2024, 2, 29, 1, 2, 3, 456789)
    row = one_row(spark, {"n": 2 ** 40, "note": "a'b\"\\\né", "at": at, "ranges": [{"month": dt.date(2024, 1, 1), "low": "T\"1"}]}, SCHEMA).first()
    assert tuple(row) == (2 ** 40, "a'b\"\\\né", at, [(dt.date(2024, 1, 1), "T\"1")])
    assert tuple(one_row(spark, {}, SCHEMA).first()) == (None,) * 4


def test_files_read_stay_level(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "ENTRIES", 4)
    log = Journal(spark, str(tmp_path / "log"), SCHEMA)
    assert log.rows().count() == 0
    log.create()
    for k in range(23):
        log.append(n=k)
        if k % 6 == 5:
            assert sorted(r.n for r in log.rows().collect()) == list(range(k + 1))
    assert len(log.rows().inputFiles()) <= 6
    # A folder whose first file never came whole doesn't count, and its name isn't used again.
    last = max(int(n.partition("=")[2]) for n in os.listdir(tmp_path / "log"))
    os.makedirs(tmp_path / "log" / f"part={last + 1:06d}" / "_temporary")
    for k in range(23, 30):
        log.append(n=k)
    assert sorted(r.n for r in log.rows().collect()) == list(range(30))
