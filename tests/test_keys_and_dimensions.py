"""Surrogate keys and dimension merges on small made-up extracts."""

from pyspark.sql import functions as F

from martlake.operators.dimensions import customer_tier_changes, merge_dimension, product_price_history
from martlake.operators.keys import assign_surrogate_keys

IDS = "cid string, first_extract int"


def _keys(df):
    return {r.cid: r.k for r in df.collect()}


def test_keys_dense_and_ordered_by_extract(spark):
    rows = [(f"C{i:03d}", 0) for i in range(50)] + [(f"N{i:03d}", 1) for i in range(20)]
    keyed = assign_surrogate_keys(spark.createDataFrame(rows, IDS), "cid", "k", "first_extract",
                                  buckets=7)
    keys = _keys(keyed)
    assert sorted(keys.values()) == list(range(1, 71))
    assert max(keys[f"C{i:03d}"] for i in range(50)) < min(keys[f"N{i:03d}"] for i in range(20))


def test_keys_independent_of_partitioning_and_stable_with_new_extract(spark):
    rows = [(f"C{i:03d}", i % 3) for i in range(90)]
    df = spark.createDataFrame(rows, IDS)
    one = _keys(assign_surrogate_keys(df.repartition(1), "cid", "k", "first_extract", buckets=5))
    many = _keys(assign_surrogate_keys(df.repartition(9), "cid", "k", "first_extract", buckets=5))
    assert one == many
    grown = df.unionByName(spark.createDataFrame([("Z999", 3), ("A000", 3)], IDS))
    later = _keys(assign_surrogate_keys(grown, "cid", "k", "first_extract", buckets=5))
    assert {c: later[c] for c in one} == one
    assert sorted([later["Z999"], later["A000"]]) == [91, 92]


def test_keys_with_base(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], IDS)
    assert sorted(_keys(assign_surrogate_keys(df, "cid", "k", "first_extract", base=10)).values()) == [11, 12]


DIM = "extract_no int, cid string, name string"


def test_merge_changed_new_and_absent(spark):
    first = spark.createDataFrame([(0, "A", "a0"), (0, "B", "b0"), (0, "C", "c0")], DIM)
    stored = merge_dimension(first, "cid", "k")
    before = {r.cid: r.k for r in stored.collect()}
    second = spark.createDataFrame([(1, "A", "a1"), (1, "D", "d1")], DIM)
    after = {r.cid: r for r in merge_dimension(second, "cid", "k", stored).collect()}
    assert after["A"].k == before["A"] and after["A"].name == "a1" and after["A"].last_extract_no == 1
    assert after["B"].name == "b0" and after["B"].k == before["B"]
    assert after["D"].k == max(before.values()) + 1


def test_merge_in_one_pass_equals_merge_in_order(spark):
    rows = [(0, "A", "a0"), (0, "B", "b0"), (1, "A", "a1"), (1, "C", "c1"), (2, "B", "b2"),
            (2, "D", "d2")]
    df = spark.createDataFrame(rows, DIM)
    at_once = {r.cid: (r.k, r.name, r.last_extract_no)
               for r in merge_dimension(df, "cid", "k").collect()}
    stored = None
    for e in range(3):
        stored = merge_dimension(df.filter(F.col("extract_no") == e), "cid", "k", stored)
    in_order = {r.cid: (r.k, r.name, r.last_extract_no) for r in stored.collect()}
    assert {c: v[1:] for c, v in at_once.items()} == {c: v[1:] for c, v in in_order.items()}
    for earlier, later in (("A", "C"), ("B", "C"), ("C", "D")):
        assert in_order[earlier][0] < in_order[later][0]
        assert at_once[earlier][0] < at_once[later][0]


PRODUCT = ("arrival_seq long, extract_no int, product_id string, product_name string, "
           "category string, subcategory string, brand string, unit_cost decimal(10,2), "
           "unit_price decimal(10,2), margin_pct decimal(5,2), supplier_id string, "
           "supplier_name string, is_active boolean, introduced_date string")


def test_price_history_versions(spark):
    from decimal import Decimal as D

    def row(seq, e, cost, price="20.00"):
        return (seq, e, "P1", "n", "Books", "s", "b", D(cost), D(price), D("30"), "S", "S", True,
                "2024-01-01")

    rows = [row(1, 0, "10.00"), row(2, 1, "10.00"), row(3, 2, "12.00"), row(4, 3, "-1.00"),
            row(5, 4, "12.00", "25.00")]
    hist = product_price_history(spark.createDataFrame(rows, PRODUCT)).orderBy("valid_from_extract")
    got = [(r.valid_from_extract, r.valid_to_extract, str(r.unit_cost), r.is_current)
           for r in hist.collect()]
    assert got == [(0, 2, "10.00", False), (2, 4, "12.00", False), (4, None, "12.00", True)]


CUSTOMER = ("arrival_seq long, extract_no int, customer_id string, first_name string, "
            "last_name string, email string, phone string, loyalty_tier string, region string, "
            "city string, country string, age_group string, registration_date string, "
            "is_active boolean")


def test_tier_changes(spark):
    def row(seq, e, tier):
        return (seq, e, "C1", "A", "B", "e", "p", tier, "West", "X", "USA", "25-34", None, True)

    rows = [row(1, 0, "bronze"), row(2, 1, "gold"), row(3, 2, "Gold"), row(4, 3, "silver")]
    got = [(r.extract_no, r.from_tier, r.to_tier, r.change) for r in
           customer_tier_changes(spark.createDataFrame(rows, CUSTOMER)).orderBy("extract_no").collect()]
    assert got == [(1, "bronze", "gold", "upgrade"), (3, "gold", "silver", "downgrade")]
