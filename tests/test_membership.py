"""Tests for KeySet: equivalence to Python sets and reduced work during repairs."""

import pytest
from peerlake.operators import membership
from tests.comparing import collect_multiset

IDS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 65, 127, 2**63 - 1]
NAMES = [None, "", " ", "a", "A", "a ", "NULL", "🦉"]


@pytest.mark.parametrize("limit", [0, membership.MAX_BROADCAST_BYTES])
@pytest.mark.parametrize(("kind", "values"), [("bigint", IDS), ("string", NAMES)])
def test_key_set_flags_exactly_its_members(spark, monkeypatch, kind, values, limit):
    def make_keys_df(keys):
        return spark.createDataFrame([(key,) for key in keys], f"key {kind}")

    monkeypatch.setattr(membership, "MAX_BROADCAST_BYTES", limit)
    key_set = membership.KeySet.of(
        make_keys_df(values * 2), but_not=make_keys_df(values[2::3])
    )
    members = set(values) - {None, *values[2::3]}
    flagged_df = key_set.flag(make_keys_df(values * 2), "key", "found")
    assert collect_multiset(flagged_df) == {(key, key in members): 2 for key in values}
