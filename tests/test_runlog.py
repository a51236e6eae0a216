"""Run state from start and finish events; the events are made up for the tests."""

import datetime as dt

from martlake.plans import runlog

T = dt.datetime(2025, 3, 1, 10, 0, 0)


def _ev(eid, run, kind, minutes, mode=None, status="running", rows=0, err=None, src=None):
    return (eid, run, kind, T + dt.timedelta(minutes=minutes), mode, status, rows, rows, 0, err, src)


def _runs(spark, events):
    return {r.run_id: r for r in runlog.run_state(spark.createDataFrame(events, runlog.EVENT_SCHEMA)).collect()}


def test_state_rules(spark):
    events = [
        _ev(1, 1, "start", 0, "initial", src="POS"), _ev(2, 1, "finish", 5, status="completed", rows=10),
        _ev(2, 1, "finish", 5, status="completed", rows=10),             # delivered twice
        _ev(3, 2, "start", 10, "incremental"),                            # never finishes
        _ev(4, 3, "start", 20, "incremental"), _ev(5, 3, "finish", 25, status="failed", err="boom\nat x"),
        _ev(7, 3, "finish", 30, status="completed", rows=4),             # later finish wins
        _ev(9, 4, "finish", 40, status="completed"),                      # no start: no row
        _ev(10, 5, "start", 50, "incremental"), _ev(11, 5, "finish", 45, status="completed", rows=2),
        _ev(12, 6, "start", 60, "initial"), _ev(13, 6, "finish", 61, status="completed"),
        _ev(14, 6, "finish", 61, status="failed", err="late"),            # tie: higher event id
    ]
    runs = _runs(spark, events)
    assert sorted(runs) == [1, 2, 3, 5, 6]
    assert (runs[1].status, runs[1].rows_processed, runs[1].source_system) == ("completed", 10, "POS")
    assert (runs[2].status, runs[2].end_time, runs[2].rows_processed) == ("running", None, 0)
    assert (runs[3].status, runs[3].rows_processed) == ("completed", 4)
    assert runs[5].end_time < runs[5].start_time
    assert (runs[6].status, runs[6].error_message) == ("failed", "late")


def test_audit_queries(spark):
    events = [_ev(1, 1, "start", 0, "initial"), _ev(2, 1, "finish", 90, status="completed", rows=100),
              _ev(3, 2, "start", 100, "initial"), _ev(4, 2, "finish", 101, status="failed", err="disk full  \nstack"),
              _ev(5, 3, "start", 200, "incremental"), _ev(6, 3, "finish", 199, status="completed", rows=7),
              _ev(7, 4, "start", 300, "incremental"),
              _ev(8, 5, "start", 400, "incremental"), _ev(9, 5, "finish", 401, status="failed", err=None)]
    runs = runlog.run_state(spark.createDataFrame(events, runlog.EVENT_SCHEMA))
    perf = {r.run_mode: r for r in runlog.run_performance(runs).collect()}
    assert perf["initial"].avg_duration_sec == 5400.0 and perf["incremental"].avg_duration_sec == -60.0
    assert [r.run_id for r in runlog.failed_runs(runs).collect()] == [5, 2]
    errors = {r.error_head: r.failures for r in runlog.failed_run_errors(runs).collect()}
    assert errors == {"disk full": 1, None: 1}
    stale = runlog.stale_runs(runs, "2025-03-03 00:00:00").collect()
    assert [(r.run_id, r.hours_open) for r in stale] == [(4, 33)]
    thr = runlog.load_throughput(runs).collect()
    assert [(r.run_mode, r.completed_runs, r.total_seconds) for r in thr] == [("initial", 1, 5400.0)]
    assert [r.run_id for r in runlog.recent_runs(runs, 2).collect()] == [5, 4]
