"""Version histories of customers, products and stores."""

from itertools import groupby

import pytest

from martlake.operators.dimensions import member_versions, merge_dimension
from martlake.sources.feeds import Feeds
from martlake.warehouse import loads


@pytest.mark.parametrize("name, id_col, key_col, cleaner", loads.DIMENSIONS)
def test_versions_equal_a_walk_over_the_extracts(spark, small, name, id_col, key_col, cleaner):
    cleaned = cleaner(loads.staged_members(Feeds(spark, small))[name])
    attrs = sorted(set(cleaned.columns) - {"extract_no", id_col})
    expected = {}
    rows = sorted((r.asDict() for r in cleaned.collect()), key=lambda r: (r[id_col], r["extract_no"]))
    for member, extracts in groupby(rows, key=lambda r: r[id_col]):
        versions = []
        for row in extracts:
            changed = [c for c in attrs if versions and versions[-1][0][c] != row[c]]
            if changed or not versions:
                versions.append((row, changed))
        for k, (row, changed) in enumerate(versions):
            until = versions[k + 1][0]["extract_no"] if k + 1 < len(versions) else None
            expected[member, k + 1] = (row["extract_no"], until, until is None, changed, [row[c] for c in attrs])
    found = member_versions(cleaned, id_col).collect()
    assert {(r[id_col], r.version): (r.valid_from_extract, r.valid_to_extract, r.is_current, r.changed_columns, [r[c] for c in attrs])
            for r in found} == expected and len(found) == len(expected)
    assert any(r.version > 1 for r in found) or name == "stores"  # none of the few stores changes

    merged = {r[id_col]: [r[c] for c in attrs] for r in merge_dimension(cleaned, id_col, key_col).collect()}
    assert {r[id_col]: [r[c] for c in attrs] for r in found if r.is_current} == merged

    keys = {(r[id_col], r.version): r.version_key for r in found}
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))
    earlier = member_versions(cleaned.filter("extract_no < 2"), id_col).collect()
    assert earlier and all(keys[r[id_col], r.version] == r.version_key for r in earlier)


def test_no_rows_have_no_versions(spark, small):
    _, id_col, _, cleaner = loads.DIMENSIONS[0]
    assert member_versions(cleaner(Feeds(spark, small).customers).limit(0), id_col).count() == 0
