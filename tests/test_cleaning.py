"""Cleaning rules on small frames built here; names and values are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from martlake.operators import cleaning

CUSTOMER = ("arrival_seq long, extract_no int, customer_id string, first_name string, "
            "last_name string, email string, phone string, loyalty_tier string, region string, "
            "city string, country string, age_group string, registration_date string, "
            "is_active boolean")
PRODUCT = ("arrival_seq long, extract_no int, product_id string, product_name string, "
           "category string, subcategory string, brand string, unit_cost decimal(10,2), "
           "unit_price decimal(10,2), margin_pct decimal(5,2), supplier_id string, "
           "supplier_name string, is_active boolean, introduced_date string")
STORE = ("arrival_seq long, extract_no int, store_id string, store_name string, store_type string, "
         "channel string, region string, city string, address string, country string, "
         "opening_date string, square_footage int, is_active boolean")
CALENDAR = ("arrival_seq long, time_key long, full_date string, day_name string, month_name string, "
            "month_num int, quarter int, year int, is_weekend boolean, is_holiday boolean, "
            "week_of_year int")


def _cust(seq, cid, first="Ana", email="a@x.test", phone="555-0100", tier="gold", age="25-34",
          extract=0, active=True, date="2024-01-02"):
    return (seq, extract, cid, first, "Lund", email, phone, tier, "West", "Ashford", "USA", age,
            date, active)


def test_customers_basic_case(spark):
    rows = [_cust(1, "C1"), _cust(2, "C2", email=None),
            _cust(3, "C1", first=None, tier="diamond", age="99"), _cust(4, "C4", active=False)]
    out = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER))
    got = {r.customer_id: r for r in out.collect()}
    assert sorted(got) == ["C1", "C2", "C4"]
    assert got["C2"].email == "unknown@example.com"
    assert got["C1"].first_name == "Ana"
    assert got["C4"].registration_date == dt.date(2024, 1, 2)


def test_invalid_first_row_removes_the_id(spark):
    rows = [_cust(1, "C1", tier="Gold"), _cust(2, "C1")]
    out = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER))
    assert out.count() == 0


def test_customer_fills_and_exact_domains(spark):
    rows = [_cust(1, "C1", email=None, phone=None), _cust(2, "C2", tier="silver "),
            _cust(3, "C3", tier=None), _cust(4, "C4", age="65+")]
    out = {r.customer_id: r for r in
           cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER)).collect()}
    assert sorted(out) == ["C1", "C4"]
    assert (out["C1"].email, out["C1"].phone) == ("unknown@example.com", "000-000-0000")


def test_extracts_are_cleaned_alone(spark):
    rows = [_cust(1, "C1", extract=0), _cust(2, "C1", extract=1, tier="silver")]
    out = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER))
    assert sorted((r.extract_no, r.loyalty_tier) for r in out.collect()) == [(0, "gold"),
                                                                             (1, "silver")]


def test_malformed_date_in_kept_row_fails(spark):
    df = spark.createDataFrame([_cust(1, "C1", date="2024/01/02")], CUSTOMER)
    with pytest.raises(Exception):
        cleaning.clean_customers(df).collect()


def test_malformed_date_in_dropped_row_is_ignored(spark):
    df = spark.createDataFrame([_cust(1, "C1", date="2024/01/02", tier="bad")], CUSTOMER)
    assert cleaning.clean_customers(df).collect() == []


def _prod(seq, pid, sub="Books - Budget", cost="5.00", price="7.00", margin="30.00",
          supp="SUPP0001", supp_name="Paper Co", extract=0):
    d = lambda v: None if v is None else Decimal(v)
    return (seq, extract, pid, "Item", "Books", sub, "Brand", d(cost), d(price), d(margin), supp,
            supp_name, True, "2024-05-06")


def test_products_basic_case(spark):
    rows = [_prod(1, "P1"), _prod(2, "P2", sub=None), _prod(3, "P1"),
            _prod(4, "P4", cost="-5.00", price="0.00", supp=None)]
    out = {r.product_id: r for r in
           cleaning.clean_products(spark.createDataFrame(rows, PRODUCT)).collect()}
    assert sorted(out) == ["P1", "P2"]
    assert out["P2"].subcategory == "Books"


def test_product_supplier_fill_and_null_checks(spark):
    rows = [_prod(1, "P1", supp=None, supp_name=None), _prod(2, "P2", cost=None),
            _prod(3, "P3", margin="-1.00"), _prod(4, "P4", margin="0.00")]
    out = {r.product_id: r for r in
           cleaning.clean_products(spark.createDataFrame(rows, PRODUCT)).collect()}
    assert sorted(out) == ["P1", "P4"]
    assert (out["P1"].supplier_id, out["P1"].supplier_name) == ("SUPP0000", "Unknown Supplier")


def _store(seq, sid, stype="standard", channel="POS", address="1 Main St", area=1000):
    return (seq, 0, sid, "Shop", stype, channel, "West", "Ashford", address, "USA", "2020-02-03",
            area, True)


def test_stores_basic_case_and_fills(spark):
    rows = [_store(1, "S1"), _store(2, "S2"), _store(3, "S1"),
            _store(4, "S4", stype="kiosk", channel="WEB", address=None, area=None),
            _store(5, "S5", address=None, area=None), _store(6, "S6", channel="pos")]
    out = {r.store_id: r for r in
           cleaning.clean_stores(spark.createDataFrame(rows, STORE)).collect()}
    assert sorted(out) == ["S1", "S2", "S5"]
    assert (out["S5"].address, out["S5"].square_footage) == ("Unknown Address", 0)


def _day(seq, key, date, name="Monday"):
    return (seq, key, date, name, "January", 1, 1, 2020, False, False, 1)


def test_calendar_basic_case(spark):
    rows = [_day(1, 1, "2020-01-01"), _day(2, 2, "2020-01-02"), _day(3, 3, "2020-01-01"),
            _day(4, 4, "2020-01-03")]
    out = cleaning.clean_calendar(spark.createDataFrame(rows, CALENDAR)).orderBy("time_key")
    assert [(r.time_key, str(r.full_date)) for r in out.collect()] == [
        (1, "2020-01-01"), (2, "2020-01-02"), (3, "2020-01-03")]


def test_calendar_unsorted_with_gap_keeps_labels(spark):
    rows = [_day(1, 9, "2020-01-05", "Wrongday"), _day(2, 8, "2020-01-01"), _day(3, 7, "2020-01-03")]
    out = cleaning.clean_calendar(spark.createDataFrame(rows, CALENDAR)).orderBy("full_date")
    got = [(r.time_key, str(r.full_date), r.day_name) for r in out.collect()]
    assert got == [(1, "2020-01-01", "Monday"), (2, "2020-01-03", "Monday"),
                   (3, "2020-01-05", "Wrongday")]


def test_empty_input(spark):
    assert cleaning.clean_customers(spark.createDataFrame([], CUSTOMER)).count() == 0
    assert cleaning.clean_calendar(spark.createDataFrame([], CALENDAR)).count() == 0
