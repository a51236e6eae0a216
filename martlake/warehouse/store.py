"""Warehouse storage on plain Parquet: snapshots, month partitions, commits and the run log.

Layout under one root folder::

    calendar/version=1-<id>/                     written once, only into an empty table
    merged_facts/version=<n>-<id>/               months whose small files were merged, and facts restored by an undo
    dimensions/<name>/snapshot=<n>-<id>/         each merge writes a new snapshot, or its changed buckets only
    facts/sale_month=<yyyy-MM-01>/load_run=<id>/ facts, appended per load run
    commits/                                     one row per published write (see ``journal``)
    run_log/                                     append-only run start and finish events
    cleaning_stats/, quarantine/<name>/          per-run side outputs

Parquet has no transactions, so publication is by commit record: a snapshot
or a fact write becomes visible only after its data is fully written and a
row naming it is appended to ``commits``. Readers take the latest committed
snapshot and the committed load runs only, so they never see a partial write,
and an interrupted write is simply never published. Writes never touch a
folder that readers use, and every folder name is new, so no write ever replaces
or deletes existing files. One writer per warehouse is assumed.
"""

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from martlake.plans.runlog import EVENT_SCHEMA
from martlake.warehouse.journal import Journal

COMMIT_SCHEMA = ("table_name string, version bigint, run_id bigint, row_count bigint, "
                 "max_key bigint, path string, committed_at timestamp_ntz, "
                 "id_ranges array<struct<month: date, low: string, high: string>>, undone array<bigint>, "
                 "buckets array<int>, bucket_count int")
FACT_COLUMNS = ["sale_key", "transaction_id", "product_id", "transaction_date", "time_key",
                "customer_key", "product_key", "store_key", "quantity", "unit_price",
                "net_revenue", "gross_profit", "discount_pct", "discount_amount",
                "return_quantity", "source_system"]


FACT_SCHEMA = (
    "sale_key bigint, transaction_id string, product_id string, transaction_date date, time_key bigint, "
    "customer_key bigint, product_key bigint, store_key bigint, quantity int, unit_price decimal(10,2), "
    "net_revenue decimal(12,2), gross_profit decimal(12,2), discount_pct decimal(5,2), "
    "discount_amount decimal(10,2), return_quantity int, source_system string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, sale_month date, load_run bigint")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# Loads write every line several times: as checked, as a fact, and in summaries.
PACKED = {"compression": "zstd"}


@dataclass(frozen=True)
class Warehouse:
    """One warehouse root on shared storage."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A new, empty warehouse: its commit table and run log exist from the start."""
        wh = cls(spark, root)
        wh._commit_log.create()
        wh._run_log.create()
        return wh

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def _commit_log(self) -> Journal:
        return Journal(self.spark, self.path("commits"), COMMIT_SCHEMA)

    @property
    def _run_log(self) -> Journal:
        return Journal(self.spark, self.path("run_log"), EVENT_SCHEMA)

    # ---- commits --------------------------------------------------------------------

    def commits(self) -> DataFrame:
        return self._commit_log.rows()

    def _commit(self, table: str, version: int, run_id: int, rows: int | None,
                max_key: int | None = None, path: str | None = None, id_ranges: list | None = None,
                undone: list[int] | None = None, buckets: list[int] | None = None, bucket_count: int | None = None) -> None:
        ranges = id_ranges and [{"month": month, "low": low, "high": high} for month, low, high in id_ranges]
        self._commit_log.append(table_name=table, version=version, run_id=run_id, row_count=rows, max_key=max_key,
                                path=path, committed_at=_now(), id_ranges=ranges, undone=undone,
                                buckets=buckets, bucket_count=bucket_count)

    def committed_versions(self, table: str) -> list[int]:
        """Published versions of a table (a handful of rows per table)."""
        rows = self.commits().filter(F.col("table_name") == table).select("version").distinct()
        return sorted(r[0] for r in rows.collect())

    def committed_path(self, table: str) -> str | None:
        """Folder of the latest published version of a table."""
        row = (self.commits().filter(F.col("table_name") == table)
               .orderBy(F.desc("version"), F.desc("committed_at")).select("path").first())
        return None if row is None else row[0]

    def _fresh(self, *parts: str) -> str:
        """A folder name no earlier write used, so a write never replaces existing files."""
        return self.path(*parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")

    # ---- calendar -------------------------------------------------------------------

    def calendar(self) -> DataFrame | None:
        path = self.committed_path("calendar")
        return None if path is None else self.spark.read.parquet(path)

    def load_calendar_once(self, calendar: DataFrame, run_id: int = 0) -> tuple[int, bool]:
        """Write the calendar only into an empty table: (row count, whether it was written)."""
        existing = self.calendar()
        if existing is not None and not existing.isEmpty():
            return existing.count(), False
        seen = Observation("calendar_rows")
        target = self._fresh("calendar", "version=1")
        (calendar.observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.options(**PACKED).mode("errorifexists").parquet(target))
        rows = seen.get["rows"]
        self._commit("calendar", 1, run_id, rows, path=target)
        return rows, True

    # ---- dimensions -----------------------------------------------------------------

    def dimension_parts(self, name: str) -> list[Row]:
        """The commits that make up a dimension: its last whole snapshot, after the merges since, newest first."""
        commits = self.commits().filter(F.col("table_name") == name).orderBy(F.desc("version"), F.desc("committed_at")).collect()
        whole = next((k for k, c in enumerate(commits) if c.buckets is None), -1)
        return commits[:whole + 1]

    def dimension(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """The current members of a dimension, or of some of its buckets; None before the first load."""
        parts, found, seen = self.dimension_parts(name), [], set()
        for part in parts:
            rows = self.spark.read.parquet(part.path)
            if part.bucket_count is not None:
                wanted = ~F.col("bucket").isin(list(seen))
                rows = rows.filter(wanted if buckets is None else wanted & F.col("bucket").isin(buckets)).drop("bucket")
            found.append(rows)
            seen.update(part.buckets or [])
        return reduce(DataFrame.unionByName, found) if found else None

    def write_dimension(self, name: str, rows: DataFrame, key_col: str, run_id: int, bucket: Column | None = None,
                        bucket_count: int | None = None, buckets: list[int] | None = None) -> int:
        """Write ``rows`` as a new snapshot and publish it; returns its row count.

        ``bucket`` deals the members of a large dimension into ``bucket_count`` buckets. If
        ``buckets`` are named, ``rows`` are all members of these, and the others stay as they are.
        """
        versions = self.committed_versions(name)
        version = (versions[-1] if versions else 0) + 1
        target = self._fresh("dimensions", name, f"snapshot={version:06d}")
        seen = Observation(f"{name}_rows")
        dealt = rows if bucket is None else rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
        writer = dealt.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(key_col).alias("top")).write.options(**PACKED).mode("errorifexists")
        (writer if bucket is None else writer.partitionBy("bucket")).parquet(target)
        count = seen.get["rows"]
        self._commit(name, version, run_id, count, seen.get["top"], path=target, buckets=buckets, bucket_count=bucket_count)
        return count

    # ---- facts ----------------------------------------------------------------------

    def fact_runs(self) -> list[int]:
        """The load runs whose facts count: published and not taken back."""
        undone = self.commits().select(F.explode("undone")).distinct().collect()
        return sorted(set(self.committed_versions("facts")) - {r[0] for r in undone})

    def facts(self) -> DataFrame | None:
        """Facts of the load runs that count; merged months are read from their merged files."""
        runs = self.fact_runs()
        if not runs:
            return None
        reader = self.spark.read.schema(FACT_SCHEMA)
        facts, merged, seen = reader.parquet(self.path("facts")), [], set()
        commits = self.commits().filter("table_name = 'merged_facts'").orderBy(F.desc("version")).collect()
        for commit in commits:
            if commit.undone is not None:
                # Restored facts; months merged later hold theirs already.
                merged.append(reader.parquet(commit.path).filter(~F.col("sale_month").isin(list(seen))))
                continue
            own = [r.month for r in commit.id_ranges if r.month not in seen]
            seen.update(own)
            if own:
                facts = facts.filter(~(F.col("sale_month").isin(own) & (F.col("load_run") <= commit.run_id)))
                merged.append(reader.parquet(commit.path).filter(F.col("sale_month").isin(own)))
        return reduce(DataFrame.unionByName, merged, facts).filter(F.col("load_run").isin(runs))

    def replace_months(self, rows: DataFrame, months: list[dt.date]) -> None:
        """Write all facts of some months anew and publish them in place of the months' present files."""
        version = max(self.committed_versions("merged_facts"), default=0) + 1
        target, seen = self._fresh("merged_facts", f"version={version:06d}"), Observation(f"merged_{version}")
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.options(**PACKED).mode("errorifexists").partitionBy("sale_month").parquet(target)
        self._commit("merged_facts", version, max(self.committed_versions("facts")), seen.get["rows"], path=target,
                     id_ranges=[(month, None, None) for month in months])

    def facts_in_reach(self, ranges: list[tuple[dt.date, str, str]]) -> DataFrame | None:
        """The facts whose transaction_id may lie in one of the ranges (see ``facts.id_ranges``).

        Files are chosen by the ids that their commits recorded, and parts of a file by its
        Parquet statistics, since the rows of a file are sorted by transaction_id. With ids
        that rise over time, a batch of recent sales reads recent sales only.
        """
        facts, spans = self.facts(), []
        if facts is None:
            return None
        for low, high in sorted((low, high) for _, low, high in ranges):
            if spans and low <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(high, spans[-1][1]))
            else:
                spans.append((low, high))
        parts, months, unrecorded = [], set(), []
        for run, recorded in self.commits().filter("table_name = 'facts'").select("version", "id_ranges").distinct().collect():
            if recorded is None:
                unrecorded.append(run)
            near = [month for month, low, high in recorded or [] if any(low <= h and lo <= high for lo, h in spans)]
            parts += [f"{month}/{run}" for month in near]
            months.update(near)
        near = F.col("sale_month").isin(list(months)) & F.concat_ws("/", F.col("sale_month").cast("string"), F.col("load_run").cast("string")).isin(parts)
        inside = reduce(or_, (F.col("transaction_id").between(*span) for span in spans), F.lit(False))
        return facts.filter(near | F.col("load_run").isin(unrecorded)).filter(inside)

    def max_sale_key(self) -> int:
        """Largest sale key written, from the commit records (no scan of the facts)."""
        top = self.commits().filter(F.col("table_name").isin("facts", "merged_facts")).agg(F.max("max_key")).first()[0]
        return int(top or 0)

    def append_facts(self, rows: DataFrame, run_id: int, ranges: list[tuple[dt.date, str, str]] | None = None,
                     checked: str | None = None) -> int:
        """Append new facts for ``run_id`` into month partitions and publish them.

        ``ranges`` are the transaction ids of the rows, or of more, for each month of sale;
        later loads skip this run's files by them. Each file is sorted by transaction_id.
        ``checked`` is the folder of all lines that the load checked, from which an undo of
        another load restores facts.
        """
        base = self.max_sale_key()
        out, seen = self._new_facts(rows.withColumn("load_run", F.lit(run_id).cast("bigint")), base), Observation(f"facts_{run_id}")
        (out.observe(seen, F.count(F.lit(1)).alias("rows"), F.max("sale_key").alias("top"))
         .write.options(**PACKED).mode("append").partitionBy("sale_month", "load_run").parquet(self.path("facts")))
        count, top = seen.get["rows"], seen.get["top"]
        self._commit("facts", run_id, run_id, count, top if top is not None else base, path=checked, id_ranges=ranges)
        return count

    def copy_facts(self, rows: DataFrame) -> None:
        """Write another warehouse's facts into this new one, sale keys and time stamps included, and publish their load runs.

        The rows stay in the tasks that read them: stored files hold one month each, so that
        the copy gets about as many files without a shuffle.
        """
        placed = rows.sortWithinPartitions("sale_month", "load_run", "transaction_id")
        placed.write.options(**PACKED).mode("append").partitionBy("sale_month", "load_run").parquet(self.path("facts"))
        written = self.spark.read.schema(FACT_SCHEMA).parquet(self.path("facts"))
        for run, count, top in written.groupBy("load_run").agg(F.count(F.lit(1)), F.max("sale_key")).orderBy("load_run").collect():
            self._commit("facts", run, run, count, top)

    def take_back(self, runs: list[int], restored: DataFrame) -> int:
        """Take back the facts of some load runs and publish ``restored`` ones, all in one commit; returns how many.

        Restored facts carry the ``load_run`` that delivered them, and go with it if that run
        is taken back too.
        """
        version, base = max(self.committed_versions("merged_facts"), default=0) + 1, self.max_sale_key()
        target, seen = self._fresh("merged_facts", f"version={version:06d}"), Observation(f"restored_{version}")
        (self._new_facts(restored, base).observe(seen, F.count(F.lit(1)).alias("rows"), F.max("sale_key").alias("top"))
         .write.options(**PACKED).mode("errorifexists").partitionBy("sale_month").parquet(target))
        count, top = seen.get["rows"], seen.get["top"]
        self._commit("merged_facts", version, max(runs), count, top if top is not None else base, path=target, undone=runs)
        return count

    def _new_facts(self, rows: DataFrame, base: int) -> DataFrame:
        """Facts ready to be written, with their month, time stamps and sale keys above ``base``.

        Sale keys are unique but not dense: each task numbers its rows from its own offset,
        so no single task ever sees all new facts.
        """
        # Rebalance on the month lets adaptive execution split a big month into
        # several files; keys are numbered after that shuffle, in the writing
        # task, so a retried task renumbers only its own rows.
        months = (rows.withColumn("sale_month", F.trunc("transaction_date", "month"))
                  .hint("rebalance", "sale_month"))
        placed = months.sortWithinPartitions("sale_month", "load_run", "transaction_id")
        stamped = placed.withColumns({
            "sale_key": F.lit(base + 1) + F.monotonically_increasing_id(),
            "created_at": F.current_timestamp().cast("timestamp_ntz"),
            "updated_at": F.current_timestamp().cast("timestamp_ntz"),
        })
        return stamped.select(*FACT_COLUMNS, "created_at", "updated_at", "sale_month", "load_run")

    # ---- run log ----------------------------------------------------------------------

    def run_events(self) -> DataFrame:
        return self._run_log.rows()

    def _append_event(self, run_id: int, event_type: str, run_mode: str | None, status: str,
                      counts: tuple[int, int, int] = (0, 0, 0), error: str | None = None,
                      source_system: str | None = None, event_id: int | None = None) -> None:
        if event_id is None:
            event_id = self._last_ids()[0] + 1
        processed, inserted, updated = counts
        self._run_log.append(event_id=event_id, run_id=run_id, event_type=event_type, event_time=_now(), run_mode=run_mode,
                             status=status, rows_processed=processed, rows_inserted=inserted, rows_updated=updated,
                             error_message=error, source_system=source_system)

    def _last_ids(self) -> tuple[int, int]:
        """The highest event and run ids of the log, 0 for none."""
        event_id, run_id = self.run_events().agg(F.max("event_id"), F.max("run_id")).first()
        return int(event_id or 0), int(run_id or 0)

    def start_run(self, run_mode: str, source_system: str | None = None) -> int:
        """Open a run as running with zero counters; returns its id."""
        event_id, run_id = self._last_ids()
        self._append_event(run_id + 1, "start", run_mode, "running", source_system=source_system, event_id=event_id + 1)
        return run_id + 1

    def finish_run(self, run_id: int, status: str, rows_processed: int = 0,
                   rows_inserted: int = 0, rows_updated: int = 0,
                   error_message: str | None = None) -> None:
        """Close a run; a finish for an unknown run id changes no run's state."""
        self._append_event(run_id, "finish", None, status,
                           (rows_processed, rows_inserted, rows_updated), error_message)

    # ---- published row sets -----------------------------------------------------------

    def publish_rows(self, table: str, rows: DataFrame, version: int) -> str:
        """Write rows into a new folder and publish them as ``version`` of ``table``."""
        target = self._fresh(table, f"version={version:09d}")
        seen = Observation(f"{table}_{version}")
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.options(**PACKED).mode("errorifexists").parquet(target)
        self._commit(table, version, 0, seen.get["rows"], path=target)
        return target

    def publish_parts(self, table: str, parts: dict[str, DataFrame], months: list[dt.date] | None = None) -> None:
        """Write several row sets into one new folder and publish them together as the next version of ``table``.

        ``months`` are the months of sale that the version brings up to date; None for all.
        """
        version = max(self.committed_versions(table), default=0) + 1
        target = self._fresh(table, f"version={version:09d}")
        for name, rows in parts.items():
            rows.write.options(**PACKED).mode("errorifexists").parquet(f"{target}/{name}")
        self._commit(table, version, 0, None, path=target,
                     id_ranges=None if months is None else [(month, None, None) for month in months])

    def published_rows(self, table: str, before: int | None = None) -> DataFrame:
        """All published versions of ``table``, or those before one, each from the folder first published."""
        commits = self.commits().filter(F.col("table_name") == table)
        if before is not None:
            commits = commits.filter(F.col("version") < before)
        firsts = (commits.groupBy("version").agg(F.min_by("path", "committed_at").alias("path"))
                  .orderBy("version").collect())
        return self.spark.read.parquet(*[r["path"] for r in firsts])

    # ---- side outputs -----------------------------------------------------------------

    def write_side_table(self, name: str, rows: DataFrame, run_id: int) -> str:
        """Write a run's side output (quarantine, counts) into a new folder; returns it."""
        target = self._fresh(name, f"run_id={run_id}")
        rows.write.options(**PACKED).mode("errorifexists").parquet(target)
        return target

    def keep(self, name: str, rows: DataFrame, run_id: int = 0) -> DataFrame:
        """Write a side table and read it back, so that later steps don't compute its rows again."""
        return self.spark.read.schema(rows.schema).parquet(self.write_side_table(name, rows, run_id))
