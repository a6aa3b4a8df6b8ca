"""Tests for repair, erasure and the monthly archive, on tables small enough to verify by hand."""

import json
from datetime import date

import pytest
from peerlake.cli import main
from peerlake.derived.checks import check_outcomes
from peerlake.functions.csv_text import candidate_fields
from peerlake.functions.sql import single_row_df
from peerlake.maintenance.monthly import MonthlyArchive
from tests.comparing import collect_multiset, collect_rows

JULY = date(2024, 7, 1)


# Synthetic lines, each containing a name that a naive split on the delimiter would miss.
@pytest.mark.parametrize(
    "line, sep, name",
    [
        ('1;"a;b";x', ";", "a;b"),
        ('1;"say ""hi""";x', ";", 'say "hi"'),
        ('1;x;"a,b;c', ";", "a,b;c"),
        ('1;bob";x', ";", "bob"),
        ("1\tbob \tx", ";", "bob "),
        ("1^a,b^x", "^", "a,b"),
    ],
)
def test_candidate_fields_finds_name_in_quoted_or_malformed_line(
    spark, line, sep, name
):
    assert (
        name
        in single_row_df(spark, line=line)
        .selectExpr(candidate_fields("line", sep))
        .first()[0]
    )


@pytest.mark.parametrize("command", [["repair"], ["erase", "2024-07-01"]])
def test_missing_warehouse_raises_error(warehouse, command):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        main([command[0], warehouse.root, *command[1:]])


def test_archive_reads_and_overwrites_only_selected_months(
    spark, school, tables_of, tmp_path, power_cut
):
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.write(school)
    march_files = archive.read("p2p", ["2024-03"]).inputFiles()
    assert march_files and all("2024-03" in file for file in march_files)

    new_tables = tables_of(
        checks=[(20, "eve", "C1", JULY)], xp=[(30, 20, 5), (31, 99, 5)]
    )
    with power_cut():
        archive.write(new_tables)
    assert collect_multiset(archive.read("p2p").drop("year_month")) == collect_multiset(
        school.p2p
    )

    archive.write(new_tables, ["2024-07", "unknown"])
    assert archive.read("p2p").inputFiles() == march_files
    assert sorted(
        collect_rows(archive.contents().where("year_month <> '2024-03'"))
    ) == [
        ("checks", "2024-07", 1, 20, 20),
        ("xp", "2024-07", 1, 30, 30),
        ("xp", "unknown", 1, 31, 31),
    ]
