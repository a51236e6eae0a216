"""Lookups of ids that hold many lines, and the plans and files that loads read."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake import jobs
from martlake.operators import quality
from martlake.operators.facts import SALE_KEY, id_ranges, kept_lines, resolve_surrogate_keys, surrogate_keys
from martlake.operators.lookups import hot_ids, look_up
from martlake.plans.star import StagedStar
from martlake.sources.feeds import Feeds
from martlake.warehouse import loads
from martlake.warehouse.store import Warehouse

IDS = ["customer_id", "product_id", "store_id"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up lines: a third without a customer, a third of one customer, and one store for nearly all."""
    n = F.col("id")
    lines = spark.range(60_000).select(
        F.concat(F.lit("T"), n).alias("transaction_id"), F.concat(F.lit("P"), n % 900).alias("product_id"),
        F.when(n % 3 == 1, "C0").when(n % 3 == 2, F.concat(F.lit("C"), n % 5000)).alias("customer_id"),
        F.when(n % 50 == 0, F.concat(F.lit("S"), n % 70)).otherwise("S1").alias("store_id"), F.lit("2024-01-01").alias("transaction_date"))
    members = [spark.range(size).select(F.concat(F.lit(c), "id").alias(column), (F.col("id") + 1).alias(key))
               for c, size, column, key in (("C", 4900, "customer_id", "customer_key"), ("P", 890, "product_id", "product_key"),
                                            ("S", 60, "store_id", "store_key"))]
    return lines, members


def _expected(row, key, size):
    number = None if row is None else int(row[1:])
    return number + 1 if number is not None and number < size else None


def test_lookups_of_hot_ids_are_right_and_even(spark, skewed):
    lines, members = skewed
    hot = hot_ids(lines, IDS)
    assert {(r.column, r.id) for r in hot.collect()} >= {("customer_id", "C0"), ("store_id", "S1")}
    assert hot.count() <= 3000
    before = {c: spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.shuffle.partitions", "16")
        for column, dim in zip(IDS, (members[0], members[1], members[2])):
            found = look_up(lines, dim, column, hot, SALE_KEY)
            sizes = sorted(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect())
            assert len(sizes) == 16 and sizes[-1] < 2 * sizes[8], column
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_surrogate_keys_equal_plain_lookups(skewed):
    lines, members = skewed
    keyed = surrogate_keys(lines, *members, hot_ids(lines, IDS))
    rows = keyed.collect()
    assert len(rows) == 60_000
    for r in rows:
        assert (r.customer_key, r.product_key, r.store_key) == (
            _expected(r.customer_id, "C", 4900), _expected(r.product_id, "P", 890), _expected(r.store_id, "S", 60))
    resolved, counts = resolve_surrogate_keys(keyed)
    want = Counter()
    for r in rows:
        want.update(unresolved_customers=r.customer_key is None, unresolved_products=r.product_key is None,
                    unresolved_stores=r.store_key is None, dropped_lines=None in (r.customer_key, r.product_key, r.store_key))
    assert counts.first().asDict() == want and resolved.count() == 60_000 - want["dropped_lines"]


def test_orphans_equal_those_of_a_plain_count(spark, skewed):
    lines, members = skewed
    calendar = spark.sql("select date'2024-01-02' as full_date")
    found = {r.dimension: (r.orphan_lines, r.orphan_ids) for r in quality.check_referential_integrity(lines, calendar, *members).collect()}
    rows = lines.collect()
    want = {"calendar": (60_000, 1)}
    for name, column, size in (("customer", "customer_id", 4900), ("product", "product_id", 890), ("store", "store_id", 60)):
        lost = [r[column] for r in rows if _expected(r[column], "", size) is None]
        want[name] = (len(lost), len(set(lost) - {None}))
    assert found == want


def _shuffles_of_lines(plan: str) -> int:
    """Shuffles between the scan of the sale lines and the first join, counted from the scan upwards."""
    lines = plan.splitlines()
    scan = next(k for k, line in enumerate(lines) if "txn_lines" in line)
    joins = [k for k in range(scan) if "Join" in lines[k]]
    return sum("Exchange hashpartitioning" in line for line in lines[max(joins):scan])


def test_cleaning_shuffles_the_lines_once_before_the_joins(spark, small):
    plan = jobs.clean_sales(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert _shuffles_of_lines(plan) == 1 and "WindowGroupLimit" in plan


def _scan(rows):
    """Files and rows that the only scan of a plan has read."""
    rows.collect()
    leaf = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return [leaf.metrics().apply(m).value() for m in ("numFiles", "numOutputRows")]


def test_small_batches_read_few_stored_keys(spark, small):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-"))
    loads.initial_load(wh, Feeds(spark, small))
    everything = _scan(wh.facts().select("transaction_id"))
    batch = wh.facts().filter("transaction_date between '2024-05-03' and '2024-05-06'")
    near = wh.facts_in_reach(id_ranges(batch))
    files, rows = _scan(near.select("transaction_id"))
    assert files <= 2 and rows < everything[1] / 8
    assert "GreaterThanOrEqual(transaction_id" in near._jdf.queryExecution().executedPlan().toString()
    keys = ["transaction_id", "product_key"]
    assert batch.select(*keys).exceptAll(near.select(*keys)).count() == 0
    assert wh.facts_in_reach([]).count() == 0


def test_replays_under_another_date_stay_out(spark, small):
    """A stored line that comes again years later is found by its id, not by its date."""
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-"))
    feeds = Feeds(spark, small)
    loads.initial_load(wh, feeds)
    old = kept_lines(StagedStar(feeds).enriched).orderBy("transaction_id").limit(3)
    moved = old.withColumn("transaction_date", F.date_add("transaction_date", 500))
    line = F.concat_ws(",", *(F.col(c).cast("string") for c in (
        "transaction_id", "transaction_date", "customer_id", "product_id", "store_id", "quantity", "unit_price", "discount_pct",
        "discount_amount", "net_revenue", "return_quantity", "source_system")))
    header = feeds.drop_files.filter("line_no = 1 and file_name like 'pos%'").limit(1).select("line")
    rows = [header.first().line, *(r[0] for r in moved.select(line).collect())]
    files = spark.createDataFrame([("pos/2026-01-12/again.csv", k, x) for k, x in enumerate(rows, 1)], "file_name string, line_no long, line string")
    before = wh.facts().count()
    loads.incremental_load(wh, files)
    assert wh.facts().count() == before
