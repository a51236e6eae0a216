"""Sale-line rules: keep first, time keys, rejection reasons, replay-safe appends.

All ids and amounts below are made up for the tests.
"""

from decimal import Decimal as D

from pyspark.sql import functions as F

from martlake.operators import quality
from martlake.operators.facts import (assign_time_key, enrich_lines, kept_lines, new_facts,
                                      rank_arrivals, rejected_lines)

LINES = ("arrival_seq long, transaction_id string, transaction_date string, customer_id string, "
         "product_id string, store_id string, quantity int, unit_price decimal(10,2), "
         "discount_pct decimal(5,2), return_quantity int, source_system string, "
         "net_revenue decimal(12,2), discount_amount decimal(10,2)")


def _dims(spark):
    cal = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "time_key long, d string") \
        .select("time_key", F.to_date("d").alias("full_date"))
    cust = spark.createDataFrame([("C1", 1)], "customer_id string, customer_key long")
    prod = spark.createDataFrame([("P1", 1, D("30.00")), ("P2", 2, D("-10.00"))],
                                 "product_id string, product_key long, margin_pct decimal(5,2)")
    stor = spark.createDataFrame([("S1", 1)], "store_id string, store_key long")
    return cal, cust, prod, stor


def _line(seq, txn="T1", date="2024-01-01", cust="C1", prod="P1", store="S1", qty=2,
          price="10.00", disc="0", ret=0, src="POS"):
    return (seq, txn, date, cust, prod, store, qty, None if price is None else D(price),
            None if disc is None else D(disc), ret, src, D("1.00"), None)


def _reasons(spark, rows):
    enriched = enrich_lines(spark.createDataFrame(rows, LINES), *_dims(spark))
    return {r.arrival_seq: r.reason for r in rejected_lines(enriched).collect()}, enriched


def test_each_rule_rejects_with_first_reason(spark):
    rows = [_line(1), _line(2),                       # 2 repeats 1's key
            _line(3, txn="T3", date="2031-05-05"), _line(4, txn="T4", cust=None),
            _line(5, txn="T5", prod="P9"), _line(6, txn="T6", store=" s1"),
            _line(7, txn="T7", qty=0), _line(8, txn="T8", price="0.00"),
            _line(9, txn="T9", disc="-5"), _line(10, txn="T10", ret=3),
            _line(11, txn="T11", src="pos"), _line(12, txn="T12", disc="150"),
            _line(13, txn="T13", prod="P2"), _line(14, txn="T14", price=None)]
    reasons, enriched = _reasons(spark, rows)
    assert reasons == {2: "duplicate_key", 3: "no_time_key", 4: "unknown_customer",
                       5: "unknown_product", 6: "unknown_store", 7: "bad_quantity",
                       8: "bad_price", 9: "bad_discount", 10: "bad_return",
                       11: "bad_source_system", 12: "negative_revenue", 13: "negative_profit",
                       14: "bad_price"}
    assert [r.arrival_seq for r in kept_lines(enriched).collect()] == [1]


def test_zero_revenue_zero_profit_and_full_return_are_kept(spark):
    rows = [_line(1, txn="A", disc="100"), _line(2, txn="B", qty=2, ret=2)]
    reasons, enriched = _reasons(spark, rows)
    assert reasons == {}
    kept = {r.transaction_id: r for r in kept_lines(enriched).collect()}
    assert kept["A"].net_revenue == D("0.00") and kept["A"].gross_profit == D("0.00")


def test_copies_count_once_and_first_arrival_wins(spark):
    rows = [_line(5, qty=1), _line(5, qty=1), _line(9, qty=4, date="2024-01-02")]
    reasons, enriched = _reasons(spark, rows)
    assert reasons == {9: "duplicate_key"}
    kept = kept_lines(enriched).collect()
    assert len(kept) == 1 and kept[0].quantity == 1


def test_time_key_fallback(spark):
    cal = _dims(spark)[0]
    lines = spark.createDataFrame([(1, "2024-01-02"), (2, "2030-01-01"), (3, "bad")],
                                  "arrival_seq long, transaction_date string")
    plain = {r.arrival_seq: r.time_key for r in assign_time_key(lines, cal).collect()}
    fallback = {r.arrival_seq: r.time_key for r in assign_time_key(lines, cal, 1).collect()}
    assert plain == {1: 2, 2: None, 3: None}
    assert fallback == {1: 2, 2: 1, 3: 1}


def test_new_facts_existing_row_wins(spark):
    stored = spark.createDataFrame([("T1", 1)], "transaction_id string, product_key long")
    batch = spark.createDataFrame([("T1", 1, 5), ("T1", 2, 1), ("T2", 1, 1)],
                                  "transaction_id string, product_key long, quantity int")
    got = sorted((r.transaction_id, r.product_key) for r in new_facts(batch, stored).collect())
    assert got == [("T1", 2), ("T2", 1)]
    assert new_facts(batch, batch.select("transaction_id", "product_key")).count() == 0


def test_new_facts_is_the_same_whichever_join_spark_picks(spark):
    stored = spark.createDataFrame([("T1", 1), ("T3", 1)], "transaction_id string, product_key long")
    batch = spark.createDataFrame([("T1", 1, 5), ("T1", 2, 1), ("T2", 1, 1), ("T3", 1, 2)],
                                  "transaction_id string, product_key long, quantity int")
    small = sorted(tuple(r) for r in new_facts(batch, stored).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = sorted(tuple(r) for r in new_facts(batch, stored).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert small == large == [("T1", 2, 1), ("T2", 1, 1)]


def test_arrivals_are_brought_together_once(spark):
    rows = [("T1", "P1", 2), ("T1", "P1", 1), ("T1", "P1", 1), ("T1", "P2", 3)]
    ranked = rank_arrivals(spark.createDataFrame(rows, "transaction_id string, product_id string, arrival_seq long"), ["arrival_seq"])
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(tuple, ranked.collect())) == [("T1", "P1", 1, 1), ("T1", "P1", 2, 2), ("T1", "P2", 3, 1)]


def test_arrivals_are_ranked_in_one_sort(spark):
    rows = [("T1", "P1", "b", 1), ("T1", "P1", "a", 2), ("T1", "P1", "a", 2), ("T1", "P1", "a", 1), ("T1", "P2", "b", 1), ("T1", "P2", "b", 1)]
    ranked = rank_arrivals(spark.createDataFrame(rows, "transaction_id string, product_id string, file_name string, line_no long"),
                           ["file_name", "line_no"])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan and "hashpartitioning(transaction_id#" in plan
    assert sorted(map(tuple, ranked.collect())) == [
        ("T1", "P1", "a", 1, 1), ("T1", "P1", "a", 2, 2), ("T1", "P1", "b", 1, 3), ("T1", "P2", "b", 1, 1)]


def test_lines_that_share_or_lack_an_arrival_number_are_copies_only_if_equal(spark):
    rows = [("T1", "P1", 1, 5), ("T1", "P1", 1, 6), ("T1", "P1", 1, 6), (None, "P1", None, None), (None, "P1", None, None), (None, "P1", None, 7)]
    ranked = rank_arrivals(spark.createDataFrame(rows, "transaction_id string, product_id string, arrival_seq long, quantity int"), ["arrival_seq"])
    assert set(map(tuple, ranked.collect())) == {
        ("T1", "P1", 1, 5, 1), ("T1", "P1", 1, 6, 2), (None, "P1", None, None, 1), (None, "P1", None, 7, 2)}
    assert ranked.count() == 4


def test_larger_tables_get_more_tasks_to_find_duplicates(spark, monkeypatch):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 2)
    rows = [("T1", "P1", 1), ("T1", "P1", 1), ("T1", "P1", 2), ("T1", "P2", 3), (None, "P1", 4), (None, "P1", 5)]
    found = quality.detect_duplicates(spark.createDataFrame(rows, "transaction_id string, product_id string, arrival_seq long"))
    assert ", 4), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, map(tuple, found.collect()))) == ["('T1', 'P1', 3, 2)", "(None, 'P1', 2, 2)"]
