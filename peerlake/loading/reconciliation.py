"""Reconciliation of delivered CSV lines against the stored rows, to verify which were loaded.

The comparison does not rely on the loaders' own records, so it also detects loader errors and rows
that were updated or deleted after loading.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.csv_text import nullify_sentinel
from peerlake.functions.sql import exprs
from peerlake.loading.screening import stage_lines
from peerlake.operators.combine import union_all
from peerlake.quality.constraints import rows_near
from peerlake.runtime.scratch import materialize, scratch_scope
from peerlake.schema import STORED_TABLES, TableSpec
from peerlake.sources.csv_export import new_export
from peerlake.sources.csv_lines import ALL_TABLES, IS_DATA_LINE, is_file_of, table_rows
from peerlake.sources.landing import Landing
from peerlake.sources.tables import Tables

_FILE_COLUMNS = ["path", "delivery_id", "table_name"]
# Carry a hash of the file path through the joins, since the path itself is longer than most lines.
_LINE_COLUMNS = ["file", "line_no", "line_text"]
_FINDINGS = ("unreadable", "conflicting", "absent")


class ReconciliationResult(NamedTuple):
    """Line counts by status for each table file, and the mismatched lines.

    Each mismatch includes its ``finding`` and, for conflicts, the ``stored_row`` as JSON.
    """

    files: DataFrame
    mismatches: DataFrame


def reconcile_deliveries(
    tables: Tables,
    landing_dirs: Sequence[str],
    output_dir: str,
    sep: str = ";",
    renames: Mapping[str, str] | None = None,
) -> ReconciliationResult:
    """Reconcile every data line of the table files under ``landing_dirs`` with the stored tables.

    A line is ``unreadable`` if it cannot be parsed, ``matching`` if the stored row with the same
    key is equal in every field, ``conflicting`` if that row differs, and ``absent`` if there is no
    such row. Comparisons are typed and null-safe, and duplicate lines are counted separately.

    ``landing_dirs`` must not overlap. Both results are written as a new export under
    ``output_dir``. The stored tables and source files are not modified.
    """
    spark = tables.peers.sparkSession
    landings = (
        Landing(spark, landing_dir, renames)
        for landing_dir in dict.fromkeys(landing_dirs)
    )
    with scratch_scope(), new_export(spark, output_dir) as export_dir:
        lines = union_all(landing.lines(is_file_of(ALL_TABLES)) for landing in landings)
        staged = stage_lines(lines, ALL_TABLES, sep)
        data_lines = staged.where(IS_DATA_LINE)
        valid_lines = data_lines.where("readable")
        mismatch_dfs = [
            data_lines.where("NOT readable").selectExpr(
                *_LINE_COLUMNS, "'unreadable' AS finding", "string(NULL) AS stored_row"
            ),
            *(
                _find_mismatches(valid_lines, stored_rows, STORED_TABLES[name])
                for name, stored_rows in rows_near(tables, valid_lines).items()
            ),
        ]
        line_counts = materialize(
            staged.groupBy("file", *_FILE_COLUMNS).agg(
                F.expr(f"count_if({IS_DATA_LINE}) size")
            )
        )
        mismatches = (
            line_counts.drop("size").join(union_all(mismatch_dfs), "file").drop("file")
        )
        saved_mismatches = _write_and_read_back(mismatches, f"{export_dir}/mismatches")
        file_summary = _write_and_read_back(
            _count_lines_per_file(line_counts, saved_mismatches), f"{export_dir}/files"
        )
    return ReconciliationResult(file_summary, saved_mismatches)


def _find_mismatches(
    valid_lines: DataFrame, stored_rows: DataFrame, spec: TableSpec
) -> DataFrame:
    field_exprs = (
        f"{nullify_sentinel(field.name, field)} AS {field.name}"
        for field in spec.fields
    )
    stored_rows = stored_rows.selectExpr(
        spec.key.name, f"struct({', '.join(field_exprs)}) AS stored"
    )
    is_equal = " AND ".join(f"{name} <=> stored.{name}" for name in spec.columns)
    return (
        table_rows(valid_lines, spec, *_LINE_COLUMNS)
        .join(stored_rows, spec.key.name, "left")
        .where(f"stored IS NULL OR NOT ({is_equal})")
        .select(
            *_LINE_COLUMNS,
            F.expr("if(stored IS NULL, 'absent', 'conflicting') AS finding"),
            F.to_json("stored", {"ignoreNullFields": "false"}).alias("stored_row"),
        )
    )


def _count_lines_per_file(line_counts: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Count each file's lines by reconciliation status.

    ``line_counts`` holds every file's ``size`` in data lines, so files without data also get a row.
    """
    combined = line_counts.unionByName(
        mismatches.select(*_FILE_COLUMNS, "finding"), allowMissingColumns=True
    )
    unreadable_count, *other_counts = (
        f"count_if(finding = '{name}') AS {name}_lines" for name in _FINDINGS
    )
    matching_count = "sum(size) - count(finding) AS matching_lines"
    return combined.groupBy(*_FILE_COLUMNS).agg(
        *exprs(unreadable_count, matching_count, *other_counts)
    )


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
