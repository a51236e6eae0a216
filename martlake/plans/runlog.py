"""Load-run audit: the current state of every run, rebuilt from start and finish events.

The run log is append-only. A run's state is one aggregate per ``run_id``: the
earliest start event and the latest finish event (by event time, ties to the
higher event id). Both picks are idempotent, so an event delivered twice, out
of order or after a restart changes nothing, and the same aggregate works in
batch and in a streaming query.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = ["run_id", "run_mode", "source_system", "start_time", "end_time", "status",
               "rows_processed", "rows_inserted", "rows_updated", "error_message"]
EVENT_SCHEMA = ("event_id bigint, run_id bigint, event_type string, event_time timestamp_ntz, "
                "run_mode string, status string, rows_processed bigint, rows_inserted bigint, "
                "rows_updated bigint, error_message string, source_system string")


def run_state_aggs() -> list[Column]:
    """Per-run aggregates over events: earliest start, latest finish."""
    order = "struct(event_time, event_id)"
    return [
        F.expr(f"min_by(struct(run_mode, source_system, event_time), {order}) "
               "FILTER (WHERE event_type = 'start')").alias("_start"),
        F.expr(f"max_by(struct(event_time, status, rows_processed, rows_inserted, rows_updated, "
               f"error_message), {order}) FILTER (WHERE event_type = 'finish')").alias("_finish"),
    ]


def finish_state(per_run: DataFrame) -> DataFrame:
    """Turn the per-run aggregates into run rows; runs without a start give no row."""
    fin = F.col("_finish")
    return per_run.filter(F.col("_start").isNotNull()).select(
        "run_id",
        F.col("_start.run_mode").alias("run_mode"),
        F.col("_start.source_system").alias("source_system"),
        F.col("_start.event_time").alias("start_time"),
        fin["event_time"].alias("end_time"),
        F.coalesce(fin["status"], F.lit("running")).alias("status"),
        F.coalesce(fin["rows_processed"], F.lit(0)).cast("bigint").alias("rows_processed"),
        F.coalesce(fin["rows_inserted"], F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(fin["rows_updated"], F.lit(0)).cast("bigint").alias("rows_updated"),
        fin["error_message"].alias("error_message"),
    )


def run_state(events: DataFrame) -> DataFrame:
    """Current state of every run that has a start event."""
    return finish_state(events.groupBy("run_id").agg(*run_state_aggs()))


def recent_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    return runs.orderBy(F.desc("start_time"), F.desc("run_id")).limit(k)


def failed_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("status") == "failed").orderBy(F.desc("start_time"), F.desc("run_id"))


def _seconds_between(start: Column, end: Column) -> Column:
    """Elapsed seconds, fractions kept."""
    return F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz")) / 1e6


def run_performance(runs: DataFrame) -> DataFrame:
    """Average rows processed and whole-second duration of completed runs, per mode."""
    done = runs.filter(F.col("status") == "completed")
    whole = F.when(F.col("end_time").isNotNull(),
                   F.expr("cast(timestampdiff(SECOND, start_time, end_time) as bigint)"))
    return done.groupBy("run_mode").agg(
        F.count(F.lit(1)).alias("completed_runs"),
        F.avg(F.col("rows_processed").cast("double")).alias("avg_rows"),
        F.avg(whole.cast("double")).alias("avg_duration_sec"))


def stale_runs(runs: DataFrame, as_of="2026-01-21 00:00:00") -> DataFrame:
    """Runs still open at least 24 hours after they started, as of a given time."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    now = F.lit(as_of).cast("timestamp_ntz")
    hours = F.floor(_seconds_between(F.col("start_time"), now) / 3600).cast("bigint")
    return (runs.filter((F.col("status") == "running")
                        & (F.col("start_time") <= now - F.expr("INTERVAL 24 HOURS")))
                .select("run_id", "run_mode", "start_time", hours.alias("hours_open")))


def load_throughput(runs: DataFrame) -> DataFrame:
    """Monthly volume and rows per second of completed runs, per mode."""
    done = runs.filter((F.col("status") == "completed") & (F.col("end_time") > F.col("start_time")))
    per = done.groupBy("run_mode", F.trunc(F.col("start_time").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("completed_runs"),
        F.sum("rows_processed").cast("bigint").alias("total_rows_processed"),
        F.sum("rows_inserted").cast("bigint").alias("total_rows_inserted"),
        F.sum(_seconds_between(F.col("start_time"), F.col("end_time"))).alias("total_seconds"))
    return per.withColumn("rows_per_second", F.col("total_rows_processed") / F.col("total_seconds"))


def failed_run_errors(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by the first line of their error message."""
    head = F.rtrim(F.regexp_extract(F.col("error_message"), r"^([^\r\n]*)", 1))
    failed = failed_runs(runs).withColumn(
        "error_head", F.when(F.col("error_message").isNotNull(), head))
    return failed.groupBy("error_head").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"))


# DuckDB SQL stating the run state over the staged run events, for tests.
RUN_STATE_SQL = """
WITH starts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) AS rn
                 FROM run_log_events WHERE event_type = 'start') WHERE rn = 1),
finishes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                                              ORDER BY event_time DESC, event_id DESC) AS rn
                 FROM run_log_events WHERE event_type = 'finish') WHERE rn = 1)
SELECT s.run_id, s.run_mode, s.source_system, s.event_time AS start_time, f.event_time AS end_time,
  coalesce(f.status, 'running') AS status, coalesce(f.rows_processed, 0) AS rows_processed,
  coalesce(f.rows_inserted, 0) AS rows_inserted, coalesce(f.rows_updated, 0) AS rows_updated,
  f.error_message
FROM starts s LEFT JOIN finishes f USING (run_id)"""

FAILED_RUNS_SQL = f"""
SELECT * FROM ({RUN_STATE_SQL}) WHERE status = 'failed' ORDER BY start_time DESC, run_id DESC"""

RECENT_RUNS_SQL = f"""
SELECT * FROM ({RUN_STATE_SQL}) ORDER BY start_time DESC, run_id DESC LIMIT 10"""

RUN_PERFORMANCE_SQL = f"""
SELECT run_mode, count(*) AS completed_runs, avg(rows_processed) AS avg_rows,
  avg(CAST(trunc(epoch(end_time) - epoch(start_time)) AS BIGINT)) AS avg_duration_sec
FROM ({RUN_STATE_SQL}) WHERE status = 'completed' GROUP BY run_mode"""
