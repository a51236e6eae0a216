from collections import Counter
from decimal import Decimal, ROUND_HALF_UP

from martlake.sources import generators
from martlake.sources.calendar import build_calendar


def test_customers_shares_and_repeatability(spark):
    df = generators.generate_customers(spark, 20000, seed=3)
    rows = df.collect()
    assert len(rows) == 20000 and rows[0].customer_id == "CUST000001"
    tiers = Counter(r.loyalty_tier for r in rows)
    for tier, share in zip(["bronze", "silver", "gold", "platinum"], [50, 30, 15, 5]):
        assert abs(100 * tiers[tier] / 20000 - share) <= 1.5
    assert abs(100 * sum(r.is_active for r in rows) / 20000 - 95) <= 1.5
    again = sorted(tuple(r) for r in generators.generate_customers(spark, 20000, seed=3).repartition(7).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_products_price_rule(spark):
    rows = generators.generate_products(spark, 2000).collect()
    for r in rows:
        want = (r.unit_cost * (1 + r.margin_pct / 100)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.unit_price == want
        assert Decimal(5) <= r.unit_cost <= Decimal(200) and Decimal(15) <= r.margin_pct <= Decimal(50)
        assert r.product_name.split(" ")[-1] == r.category.split(" ")[0]


def test_stores_physical_then_online(spark):
    rows = generators.generate_stores(spark, 10).collect()
    assert [r.store_id for r in rows][-3:] == ["ECOM0001", "ECOM0002", "ECOM0003"]
    assert all(r.channel == "E-commerce" and r.square_footage == 0 for r in rows[-3:])
    assert all(r.store_type in ("flagship", "standard", "outlet") for r in rows[:-3])


def test_sales_against_dimensions(spark):
    from pyspark.sql import functions as F
    cust = generators.generate_customers(spark, 50)
    prod = generators.generate_products(spark, 20)
    stor = generators.generate_stores(spark, 8)
    cal = build_calendar(spark, "2024-01-01", "2026-12-31")
    sales = generators.generate_sales(spark, 20000, cust, prod, stor, cal, id_offset=100)
    rows = sales.collect()
    assert len(rows) == 20000 and len({r.transaction_id for r in rows}) == 20000
    assert rows[0].transaction_id.startswith("TXN20260110")
    assert all(r.time_key is not None for r in rows)
    disc = Counter(int(r.discount_pct) for r in rows)
    assert abs(100 * disc[0] / 20000 - 40) <= 1.5
    channel = {r.store_id: r.channel for r in stor.collect()}
    assert all(channel[r.store_id] == r.source_system for r in rows)
    assert all(r.return_quantity == 0 for r in rows if r.quantity == 1)
