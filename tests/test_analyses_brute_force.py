"""Analyses compared with brute-force pandas versions over the same kept facts."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal, ROUND_HALF_UP
from itertools import combinations

import pytest

from martlake.plans import analytics, approx
from martlake.plans.star import Star

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def star(spark, small):
    return Star.from_feeds(spark, small)


@pytest.fixture(scope="module")
def facts(star):
    cols = ["transaction_id", "product_id", "transaction_date", star.customer_ref,
            star.product_ref, star.store_ref, "net_revenue", "quantity", "return_quantity"]
    rows = [r.asDict() for r in star.facts.select(*dict.fromkeys(cols)).collect()]
    refs = {"customer_key": star.customer_ref, "product_key": star.product_ref,
            "store_key": star.store_ref}
    return [{**r, **{k: r[v] for k, v in refs.items()}} for r in rows]


@pytest.fixture(scope="module")
def dims(star):
    stores = {r[star.store_ref]: r.asDict() for r in star.stores.collect()}
    products = {r[star.product_ref]: r.asDict() for r in star.products.collect()}
    return stores, products


def _pct(n, d):
    return None if d == 0 else (Decimal(n) / Decimal(d) * 100).quantize(CENT, ROUND_HALF_UP)


def test_category_pair_affinity(star, facts, dims):
    _, products = dims
    baskets = defaultdict(set)
    for f in facts:
        baskets[f["transaction_id"]].add(products[f["product_key"]]["category"])
    b = len(baskets)
    n = defaultdict(int)
    pairs = defaultdict(int)
    for cats in baskets.values():
        for c in cats:
            n[c] += 1
        for a, c in combinations(sorted(cats), 2):
            pairs[(a, c)] += 1
    got = {(r.category_a, r.category_b): r for r in approx.category_pair_affinity(star).collect()}
    assert set(got) == set(pairs)
    for (a, c), together in pairs.items():
        row = got[(a, c)]
        assert row.baskets_together == together
        assert row.support_pct == _pct(together, b)
        assert row.confidence_a_to_b_pct == _pct(together, n[a])
        assert math.isclose(row.lift, together * b / (n[a] * n[c]), rel_tol=1e-12)


def test_daily_revenue_anomalies(star, facts, dims):
    stores, _ = dims
    daily = defaultdict(Decimal)
    for f in facts:
        daily[(f["store_key"], f["transaction_date"])] += f["net_revenue"]
    start, end = dt.date(2024, 1, 29), dt.date(2025, 12, 31)
    want = {}
    for key in {k for k, _ in daily}:
        d = start
        while d <= end:
            window = [daily.get((key, d - dt.timedelta(days=i)), Decimal(0)) for i in range(1, 29)]
            mean = sum(window) / 28
            var = sum((x - mean) ** 2 for x in window) / 28
            r = daily.get((key, d), Decimal(0))
            if var > 0 and abs(r - mean) > 3 * var.sqrt():
                want[(stores[key]["store_id"], d)] = r
            d += dt.timedelta(days=1)
    got = {(r.store_id, r.full_date): r.revenue for r in analytics.daily_revenue_anomalies(star).collect()}
    assert got == want


def test_moving_average_counts_missing_days_as_zero(star, facts, dims):
    stores, _ = dims
    daily = defaultdict(Decimal)
    for f in facts:
        daily[(stores[f["store_key"]]["channel"], f["transaction_date"])] += f["net_revenue"]
    got = {(r.full_date, r.channel): r for r in analytics.moving_avg_daily_revenue(star).collect()}
    assert len(got) == 3 * 731
    for (day, channel), row in list(got.items())[::97]:
        total = sum(daily.get((channel, day - dt.timedelta(days=i)), Decimal(0)) for i in range(7))
        assert row.ma7_revenue == (total / 7).quantize(CENT, ROUND_HALF_UP)
        assert row.daily_revenue == daily.get((channel, day), Decimal(0))


def test_cohorts_and_new_vs_returning(star, facts):
    months = defaultdict(set)
    for f in facts:
        months[f["customer_key"]].add(f["transaction_date"].replace(day=1))
    first = {c: min(m) for c, m in months.items()}
    cohorts = {(r.cohort_month, r.months_since): r for r in analytics.customer_monthly_cohorts(star).collect()}
    active = defaultdict(int)
    for c, ms in months.items():
        for m in ms:
            since = (m.year - first[c].year) * 12 + m.month - first[c].month
            active[(first[c], since)] += 1
    assert {k: v.active_customers for k, v in cohorts.items()} == dict(active)
    assert all(v.retention_pct == Decimal("100.00") for (c, s), v in cohorts.items() if s == 0)
    split = {r.month: r for r in analytics.new_vs_returning_revenue(star).collect()}
    new = defaultdict(int)
    for c, m in first.items():
        new[m] += 1
    assert {m: r.new_customers for m, r in split.items()} == {m: new.get(m, 0) for m in split}


def test_approximations_within_bounds(star, facts, dims):
    stores, _ = dims
    exact = defaultdict(set)
    for f in facts:
        exact[(stores[f["store_key"]]["store_id"], f["transaction_date"].replace(day=1))].add(f["customer_key"])
    got = {(r.store_id, r.month): r.approx_customers for r in approx.approx_unique_customers(star).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= max(1, 0.02 * len(ids))
    values = defaultdict(Decimal)
    store_of = {}
    for f in facts:
        values[f["transaction_id"]] += f["net_revenue"]
        store_of[f["transaction_id"]] = min(store_of.get(f["transaction_id"], f["store_key"]), f["store_key"])
    by_channel = defaultdict(list)
    for t, v in values.items():
        by_channel[stores[store_of[t]]["channel"]].append(float(v))
    for row in approx.approx_basket_quantiles(star).collect():
        vals = sorted(by_channel[row.channel])
        n = len(vals)
        assert row.baskets == n
        for q, got_q in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = max(0, math.floor(q * n - 0.01 * n) - 1), min(n - 1, math.ceil(q * n + 0.01 * n))
            assert got_q in vals[lo:hi + 1]


def test_sample_is_repeatable_and_within_bound(spark, star, dims):
    one = sorted(tuple(r) for r in approx.sample_lines_by_channel(star, 0.05, seed=7).collect())
    again = sorted(tuple(r) for r in approx.sample_lines_by_channel(star, 0.05, seed=7).collect())
    assert one == again and len(set(one)) == len(one)
    per = defaultdict(int)
    for r in one:
        per[r[2]] += 1
    totals = {r.channel: r["count"] for r in
              star.facts.join(star.pick(star.stores, star.store_ref, "channel"), star.store_ref)
              .groupBy("channel").count().collect()}
    for channel, n in totals.items():
        assert abs(per[channel] - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 1
