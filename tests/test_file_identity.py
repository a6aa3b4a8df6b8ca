"""Tests for unique file identification and reconciliation with stored rows. Data is synthetic."""

import os

import pytest
from peerlake.loading.reconciliation import reconcile_deliveries
from peerlake.schema import STORED_TABLES
from peerlake.sources.csv_export import current_export
from tests.comparing import collect_multiset, collect_rows
from tests.datasets import write_delivery


def write_peers_delivery(directory, *nicknames: str) -> str:
    """Write a complete delivery whose only rows are the given peers, overwriting existing files."""
    files = {name: [] for name in STORED_TABLES}
    return write_delivery(
        directory, files | {"peers": [f"{name};2024-03-01" for name in nicknames]}
    )


def stored_peers(warehouse) -> list[str]:
    return sorted(name for name, _ in collect_rows(warehouse.snapshot().peers))


def test_reconciles_source_lines_with_stored_rows(spark, tables_of, tmp_path):
    tables = tables_of(
        tasks=[("C1", "None", 100), ("C2", "C1", 200)],
        recommendations=[(7, "ann", None)],
    )
    lines = ["007;ann;", "7;ann;", '7;ann;""', "8;ann;", ";;", "x;ann;"]
    first_dir = write_delivery(
        tmp_path / "a/1", {"recommendations": lines, "xp": [], "notes": ["-"]}
    )
    second_dir = write_delivery(
        tmp_path / "b/1", {"recommendations": [], "tasks": ["C1;;100", "C2;c1;200"]}
    )
    base_dirs = [str(tmp_path / name) for name in "ab"]
    output_dir = str(tmp_path / "findings")

    file_summary, _ = reconcile_deliveries(tables, base_dirs, output_dir)
    assert sorted(collect_rows(file_summary)) == [
        (f"file:{first_dir}/recommendations.csv", 1, "recommendations", 1, 2, 1, 2),
        (f"file:{first_dir}/xp.csv", 1, "xp", 0, 0, 0, 0),
        (f"file:{second_dir}/recommendations.csv", 1, "recommendations", 0, 0, 0, 0),
        (f"file:{second_dir}/tasks.csv", 1, "tasks", 0, 1, 1, 0),
    ]
    mismatches = spark.read.parquet(f"{current_export(spark, output_dir)}/mismatches")
    assert collect_multiset(
        mismatches.select("line_no", "line_text", "finding", "stored_row")
    ) == {
        (
            4,
            '7;ann;""',
            "conflicting",
            '{"id":7,"peer":"ann","recommended_peer":null}',
        ): 1,
        (5, "8;ann;", "absent", None): 1,
        (6, ";;", "absent", None): 1,
        (7, "x;ann;", "unreadable", None): 1,
        (
            3,
            "C2;c1;200",
            "conflicting",
            '{"title":"C2","parent_task":"C1","max_xp":200}',
        ): 1,
    }
