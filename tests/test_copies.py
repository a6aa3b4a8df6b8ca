"""Tests for replicas and pseudonymised releases. All keys are dummy values."""

import hmac
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from peerlake.maintenance import pseudonyms
from peerlake.maintenance.pseudonyms import pseudonym, pseudonymise_tables, read_release
from peerlake.schema import STORED_TABLES
from tests.comparing import collect_multiset, collect_rows
from tests.datasets import EDGE_CASE_NAMES, frame, small_school


def expected_pseudonym(name: str | None, key: bytes = b"k") -> str | None:
    return None if name is None else hmac.new(key, name.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("key", [b"k", b"\0" * 64, b"long" * 40])
def test_pseudonyms_match_hmac_of_raw_bytes(spark, capsys, key):
    names = [*EDGE_CASE_NAMES, "é", "é", "x" * 1000, None]
    df = frame(spark, "name string", [(name,) for name in names])
    masked_df = df.select(pseudonym(spark, F.col("name"), key).alias("pseudonym"))
    assert collect_rows(masked_df) == [
        (expected_pseudonym(name, key),) for name in names
    ]
    masked_df.explain("formatted")
    assert "0x" not in capsys.readouterr().out


def test_release_preserves_foreign_keys_and_generalises_birthdays(
    spark, tables_of, tmp_path
):
    rows = small_school()
    birth_months = [(2000, 3), (2000, 3), (2000, 4), (1999, 1), (1999, 2)]
    rows["peers"] = [
        (name, date(*year_month, 1))
        for (name, _), year_month in zip(rows["peers"], birth_months)
    ]
    pseudonymise_tables(tables_of(**rows), str(tmp_path), "k", min_group=2)

    release = read_release(spark, str(tmp_path))
    birth_periods = ["2000-03", "2000-03", None, "1999", "1999"]
    rows["peers"] = [
        (name, period) for (name, _), period in zip(rows["peers"], birth_periods)
    ]
    for name, spec in STORED_TABLES.items():
        assert collect_multiset(release[name]) == Counter(
            tuple(
                expected_pseudonym(v) if c in spec.name_columns else v
                for c, v in zip(spec.columns, row)
            )
            for row in rows[name]
        )
    written_rows = [
        pq.read_table(file).to_pylist()
        for file in Path(tmp_path).rglob("part-*.parquet")
    ]
    assert "'ann'" not in str(written_rows)


def test_release_leaking_original_names_is_not_published(
    spark, school, tmp_path, monkeypatch
):
    monkeypatch.setattr(pseudonyms, "pseudonym", lambda spark, name, key: F.lower(name))
    with pytest.raises(RuntimeError, match="original name"):
        pseudonymise_tables(school, str(tmp_path), "k")
    with pytest.raises(FileNotFoundError):
        read_release(spark, str(tmp_path))
