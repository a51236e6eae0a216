"""Each query with DuckDB SQL stating its result returns exactly what the SQL returns, on two table sets."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from martlake import jobs
from martlake.oracles import ORACLE_SQL
from martlake.sources.feeds import FEED_NAMES

ORDERED = {"active_customers", "basket_margin_by_tier", "supplier_performance", "failed_runs", "recent_runs", "discount_band_profitability", "revenue_by_store", "store_revenue_summary", "top_products", "monthly_sales_trends",
           "category_channel_revenue", "customer_rfm", "rfm_segmentation", "weekend_vs_weekday",
           "category_performance"}


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_its_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, base)
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    cols, want = _duck(base, ORACLE_SQL[name])
    assert df.columns == cols
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
