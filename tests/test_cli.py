"""Tests for the CLI, using the shared test SparkSession."""

import pytest

from peerlake.cli import main
from tests.comparing import collect_rows
from tests.datasets import write_delivery

pytestmark = pytest.mark.usefixtures("spark")


def test_load_csv_reports_rejected_file_and_exits_nonzero(tmp_path, capsys):
    def load_csv(filename: str) -> int:
        return main(
            [
                "load-csv",
                str(tmp_path / "copy"),
                "peers",
                str(tmp_path / filename),
                "--sep",
                ",",
            ]
        )

    for filename in ("new.csv", "again.csv"):
        (tmp_path / filename).write_text("name,born\nann,2000-03-01\n")
    assert [load_csv("new.csv"), load_csv("again.csv")] == [0, 1]
    assert "duplicate_key" in capsys.readouterr().out


def test_single_events_are_recorded_or_rejected(school, warehouse, capsys):
    warehouse.copy_from(school)
    autograder_args = ["record-autograder", warehouse.root, "dan", "C1"]
    assert main([*autograder_args, "Start", "17:45"]) == 1
    assert (
        main(["record-review", warehouse.root, "dan", "ann", "C1", "Success", "17:50"])
        == 0
    )
    assert main([*autograder_args, "Start", "17:55:30"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "refused: no_successful_review",
        "closed: check 9, p2p event 18",
        "added: check 9, autograder event 7",
    ]
    assert collect_rows(warehouse.snapshot().autograder.where("id = 7")) == [
        (7, 9, "Start", 64530)
    ]


def test_syncs_reconciles_and_pseudonymises_replica(
    school_dir, tmp_path, monkeypatch, capsys
):
    replica = str(tmp_path / "replica")
    output = str(tmp_path / "out")
    assert main(["sync", school_dir, replica, f"{output}/changes"]) == 0
    landing = write_delivery(
        tmp_path / "landing/1", {"peers": ["ann;01.03.2000", "zed;01.03.2000"]}
    )
    assert main(["reconcile", replica, f"{output}/findings", landing]) == 1
    assert "zed;01.03.2000" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="PEERLAKE_RELEASE_KEY"):
        main(["pseudonymise", replica, f"{output}/release"])
    # Dummy key for testing only.
    monkeypatch.setenv("PEERLAKE_RELEASE_KEY", "not-a-secret")
    assert main(["pseudonymise", replica, f"{output}/release"]) == 0
    assert capsys.readouterr().out.strip() == f"{output}/release/export-000001"
