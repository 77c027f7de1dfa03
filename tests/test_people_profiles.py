"""Merged customers and column profiles, against plain Python over the same rows."""

import os
from collections import Counter

import pytest

from tillroll.plans import profiles
from tillroll.schema import SPECS


@pytest.fixture
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def plain_profile(values):
    filled = Counter(v for v in values if v is not None)
    if not filled:
        return len(values), len(values), 0, None, None, None, 0
    top = min(filled, key=lambda v: (-filled[v], v))
    return len(values), len(values) - sum(filled.values()), len(filled), str(min(filled)), str(max(filled)), str(top), filled[top]


def test_profiles_equal_plain_counts(spark, odd):
    found = {(r.table, r.column): tuple(r)[2:] for r in profiles.profile_retail_tables(spark, odd).collect()}
    want = {}
    for name, spec in SPECS.items():
        rows = spark.read.parquet(f"{odd}/{name}.parquet").collect()
        want |= {(name, c): plain_profile([r[c] for r in rows]) for c, _ in spec.columns}
    assert found == want


def test_empty_tables_keep_their_columns(spark):
    empty = {name: spark.createDataFrame([], spec.struct) for name, spec in SPECS.items()}
    found = profiles.profile_retail_tables(spark, empty).collect()
    assert len(found) == sum(len(spec.columns) for spec in SPECS.values())
    assert {tuple(r)[2:] for r in found} == {(0, 0, 0, None, None, None, 0)}
