"""Dimensions stored in buckets: merges write only what they change, with the same members and keys."""

import tempfile

from pyspark.sql import functions as F

from martlake.operators.cleaning import clean_customers
from martlake.sources.feeds import Feeds
from martlake.warehouse import loads
from martlake.warehouse.store import Warehouse


def test_a_merge_writes_only_the_buckets_it_changes(spark, small, monkeypatch):
    cleaned = clean_customers(Feeds(spark, small).customers).cache()
    plain, bucketed = (Warehouse.create(spark, tempfile.mkdtemp(prefix="martlake-wh-")) for _ in range(2))

    def merge(rows):
        counts = [loads.merge_members(wh, "customers", "customer_id", "customer_key", rows, 1, size)
                  for wh, size in ((plain, 10**6), (bucketed, 5))]
        members = [sorted(map(tuple, wh.dimension("customers").collect()), key=str) for wh in (plain, bucketed)]
        assert counts[0] == counts[1] and members[0] == members[1]
        return counts[0], bucketed.dimension_parts("customers")

    (new, _), parts = merge(cleaned.filter("extract_no = 0"))
    assert new > 20 and len(parts) == 1 and parts[0].bucket_count > 4

    one = cleaned.filter("extract_no = 0").orderBy("customer_id").limit(1)
    changed = one.withColumns({"extract_no": F.lit(1), "city": F.lit("Made-up City")})
    counts, parts = merge(changed)
    assert counts == (0, 1) and len(parts) == 2 and len(parts[0].buckets) == 1 and parts[0].row_count < new / 2

    counts, parts = merge(one.withColumns({"extract_no": F.lit(2), "customer_id": F.lit("made-up new customer")}))
    assert counts == (1, 0) and len(parts) == 3 and len(parts[0].buckets) == 1
    assert merge(cleaned.limit(0))[0] == (0, 0)

    monkeypatch.setattr(loads, "MERGES_KEPT", 2)
    assert len(merge(changed.withColumn("extract_no", F.lit(3)))[1]) == 1
    assert len(merge(cleaned.filter("extract_no > 0"))[1]) <= 2
