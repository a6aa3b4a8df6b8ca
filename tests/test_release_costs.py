"""Tests that a release stores each 32-byte pseudonym with little overhead."""

from peerlake.maintenance.pseudonyms import pseudonymise_tables
from tests.datasets import march


def test_pseudonyms_are_stored_compactly(tables_of, tmp_path):
    peers = [(f"p{i}", march(1)) for i in range(10_000)]
    # Dummy key, used only in this test.
    release = pseudonymise_tables(tables_of(peers=peers), str(tmp_path), "made-up key")
    assert release.peers.distinct().count() == len(peers)
    files = tmp_path.glob("*/peers.parquet/*.parquet")
    assert 30 < sum(file.stat().st_size for file in files) / len(peers) < 45
