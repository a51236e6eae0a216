from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlake.functions.measures import pct, ratio, sale_measures

LINE = "price decimal(10,2), qty int, disc decimal(5,2), margin decimal(5,2)"


def _measures(spark, rows):
    df = spark.createDataFrame(rows, LINE)
    m = sale_measures(F.col("price"), F.col("qty"), F.col("disc"), F.col("margin"))
    return [tuple(r) for r in df.select(m["discount_amount"], m["net_revenue"],
                                        m["gross_profit"]).collect()]


def test_sale_measures_examples(spark):
    rows = [(Decimal("19.99"), 3, Decimal("15"), Decimal("30")),
            (Decimal("2.50"), 1, Decimal("5"), Decimal("30"))]
    got = _measures(spark, rows)
    assert got[0] == (Decimal("9.00"), Decimal("50.97"), Decimal("15.29"))
    assert got[1][0] == Decimal("0.13")


def test_sale_measures_null_margin_only_nulls_profit(spark):
    got = _measures(spark, [(Decimal("10.00"), 2, Decimal("0"), None)])
    assert got == [(Decimal("0.00"), Decimal("20.00"), None)]


def _expected_ratio(n, d, times):
    if d == 0:
        return None
    q = Decimal(n) / Decimal(d) * times
    return q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)),
                min_size=1, max_size=20))
def test_ratio_matches_exact_half_up(spark, pairs):
    rows = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(20,2), d decimal(20,2)")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    want = [_expected_ratio(Decimal(n), Decimal(d), 100) for n, d in pairs]
    assert got == want


def test_ratio_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 0, 0)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), None, None]
