"""Masked copies: no real value of a customer is left, and everything else is as before."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from martlake.operators.cleaning import UNKNOWN_EMAIL, UNKNOWN_PHONE, clean_customers
from martlake.plans import reports
from martlake.sources.feeds import Feeds
from martlake.warehouse import loads
from martlake.warehouse.masking import MASKED_COLUMNS, customer_totals, mask_customers, masked_copy
from martlake.warehouse.store import FACT_SCHEMA, Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_copies_hide_customers_and_keep_the_rest(spark, small):
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-"))
    feeds = Feeds(spark, small)
    loads.initial_load(wh, feeds)
    # A made-up customer who never bought anything.
    idle = clean_customers(feeds.customers).orderBy("extract_no", "customer_id").limit(1).withColumn("customer_id", F.lit("IDLE1"))
    loads.merge_members(wh, "customers", "customer_id", "customer_key", idle, 0)
    copy = masked_copy(wh, tempfile.mkdtemp(prefix="martlake-copy-"), "made up for the test")
    for name in ("products", "stores"):
        assert _rows(copy.dimension(name)) == _rows(wh.dimension(name))
    assert _rows(copy.calendar()) == _rows(wh.calendar()) and _rows(copy.facts()) == _rows(wh.facts())

    real, masked = wh.dimension("customers"), copy.dimension("customers")
    assert masked.dtypes == real.dtypes and _rows(masked.drop(*MASKED_COLUMNS)) == _rows(real.drop(*MASKED_COLUMNS))
    shown = {None, UNKNOWN_EMAIL, UNKNOWN_PHONE}
    for name in MASKED_COLUMNS:
        old, new = (Counter(r[0] for r in df.select(name).collect()) for df in (real, masked))
        assert not (set(old) & set(new)) - shown, name
        assert {v: n for v, n in old.items() if v in shown} == {v: n for v, n in new.items() if v in shown}, name
    assert masked.select("customer_id").distinct().count() == real.count()

    plain = [df.drop(*MASKED_COLUMNS) for df in (customer_totals(wh), customer_totals(copy))]
    assert _rows(plain[0]) == _rows(plain[1]) and plain[0].filter("total_transactions = 0").count() == 1
    assert _rows(reports.revenue_by_store(loads.stored_star(copy))) == _rows(reports.revenue_by_store(loads.stored_star(wh)))


def test_pseudonyms_depend_on_the_secret_alone(spark):
    # Made-up customers.
    made = spark.createDataFrame([("C1", "Ann", "Lee", UNKNOWN_EMAIL, None, 1), ("C2", "Ann", None, "a@b.c", UNKNOWN_PHONE, 2)],
                                 "customer_id string, first_name string, last_name string, email string, phone string, customer_key int")
    first, again, other = (_rows(mask_customers(made, secret).orderBy("customer_key")) for secret in ("one", "one", "two"))
    assert first == again and not {v for r in first for v in r[:5]} & {v for r in other for v in r[:5]} - {None, UNKNOWN_EMAIL, UNKNOWN_PHONE}
    by_key = {r[5]: r for r in first}
    assert by_key[1][1] != by_key[2][1] and by_key[1][3:5] == (UNKNOWN_EMAIL, None) and by_key[2][2] is None and by_key[2][4] == UNKNOWN_PHONE
    assert mask_customers(made, "one").filter(F.length("customer_id") != 40).isEmpty()


def test_copied_facts_stay_in_the_tasks_that_read_them(spark):
    copy = Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-copy-"))
    # Made-up facts of one month.
    facts = spark.range(1, 101, numPartitions=2).select(*(
        F.lit(None).cast(field.dataType).alias(field.name) if field.name not in ("sale_key", "transaction_id", "sale_month", "load_run")
        else {"sale_key": F.col("id"), "transaction_id": F.format_string("T%03d", "id"), "sale_month": F.lit("2025-03-01").cast("date"),
              "load_run": F.lit(1).cast("bigint")}[field.name].alias(field.name)
        for field in spark.createDataFrame([], FACT_SCHEMA).schema))
    copy.copy_facts(facts)
    assert len(copy.facts().inputFiles()) == 2 and _rows(copy.facts()) == _rows(facts)
