"""Totals of the facts per month of sale, from which the reports over all sales are put together.

A refresh after a load adds up only the months that the load touched, late lines included.
Everything adds up across months except distinct transactions: one with lines in several
months would count in each. The lines of such transactions are left out of the months'
totals and kept as they are; there are few, since a basket has one date unless a later
delivery corrects a line that was refused before.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martlake.operators.facts import id_ranges
from martlake.plans.reports import GROUPINGS, group_totals
from martlake.plans.star import Star
from martlake.warehouse.store import Warehouse

TABLE = "month_totals"
VERSIONS_KEPT = 32


def _versions(wh: Warehouse) -> list[Row]:
    """The commits that make up the totals: the last one of all months, after those since, newest first."""
    commits = wh.commits().filter(F.col("table_name") == TABLE).orderBy(F.desc("version")).collect()
    whole = next((k for k, c in enumerate(commits) if c.id_ranges is None), -1)
    return commits[:whole + 1]


def _month_rows(wh: Warehouse, versions: list[Row], grouping: str) -> DataFrame:
    """Each month's totals from the newest version that has the month."""
    found, seen = [], set()
    for version in versions:
        rows = wh.spark.read.parquet(f"{version.path}/{grouping}")
        found.append(rows.filter(~F.col("sale_month").isin(list(seen))))
        seen.update(r.month for r in version.id_ranges or [])
    return reduce(DataFrame.unionByName, found)


def _sources(wh: Warehouse) -> DataFrame:
    """The published writes that totals depend on. Merging small fact files changes no total."""
    counts = F.col("table_name").isin("facts", "calendar", "products", "stores") | F.col("undone").isNotNull()
    return wh.commits().filter(counts).select("table_name", "version").distinct()


def _crossing_lines(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """All lines of the transactions that have lines in several months.

    The few ids are written first, so that Spark knows their size and need not shuffle the facts to find their lines.
    """
    spans = facts.groupBy("transaction_id").agg(F.min("sale_month").alias("first"), F.max("sale_month").alias("last"))
    crossing = wh.keep("crossing_transactions", spans.filter("first < last").select("transaction_id"))
    return facts.join(crossing, "transaction_id", "left_semi")


def update_totals(wh: Warehouse, star: Star) -> list | None:
    """Bring the totals up to date with the stored star; returns the months added up anew, None for all.

    All months are done the first time, after a load was taken back, and after a new snapshot of
    the products or stores, whose categories or channels may have changed.
    """
    versions, sources = _versions(wh), wh.keep("month_totals_sources", _sources(wh))
    new = {tuple(r) for r in sources.collect()}
    if versions:
        new -= {tuple(r) for r in wh.spark.read.parquet(f"{versions[0].path}/sources").collect()}
        if not new:
            return []
    if not versions or any(table != "facts" for table, _ in new):
        months, facts = None, star.facts
        crossing = wh.keep("crossing_lines", _crossing_lines(wh, facts))
    else:
        added = star.facts.filter(F.col("load_run").isin([run for _, run in new]))
        ranges = id_ranges(added)
        touched = wh.facts_in_reach(ranges).join(added.select("transaction_id").distinct(), "transaction_id", "left_semi")
        found = wh.keep("crossing_lines", _crossing_lines(wh, touched))
        # One small row per month.
        months = sorted({month for month, _, _ in ranges} | {r[0] for r in found.select("sale_month").distinct().collect()})
        before = wh.spark.read.parquet(f"{versions[0].path}/crossing")
        crossing = before.join(found, "transaction_id", "left_anti").unionByName(found)
        facts = star.facts.filter(F.col("sale_month").isin(months))
    within = replace(star, facts=facts.join(crossing, "transaction_id", "left_anti"))
    totals = {grouping: group_totals(within, grouping, "sale_month") for grouping in GROUPINGS}
    merge = months is not None and len(versions) >= VERSIONS_KEPT
    if merge:
        totals = {grouping: rows.unionByName(_month_rows(wh, versions, grouping).filter(~F.col("sale_month").isin(months)))
                  for grouping, rows in totals.items()}
    wh.publish_parts(TABLE, {**totals, "crossing": crossing, "sources": sources}, None if merge else months)
    return months


def with_totals(wh: Warehouse, star: Star) -> Star:
    """The stored star, whose reports over all sales take the kept totals instead of the facts."""
    versions = _versions(wh)
    crossing = replace(star, facts=wh.spark.read.parquet(f"{versions[0].path}/crossing"))

    def kept(grouping: str) -> DataFrame:
        rest = group_totals(crossing, grouping)
        rows = _month_rows(wh, versions, grouping).drop("sale_month").unionByName(rest)
        _, keys = GROUPINGS[grouping](crossing)
        merged = {"last_purchase_date": F.max, "month_name": F.first}
        return rows.groupBy(*keys).agg(*(merged.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name)
                                         for f in rest.schema if f.name not in keys))

    return replace(star, kept_totals=kept)
