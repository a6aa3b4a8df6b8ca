"""Parse raw CSV lines into typed columns.

Lines from all tables are parsed in a single plan and scan. Fields with the same kind and position
share a column, and ``field_values`` maps each table's columns to those shared columns.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame

from peerlake.functions.csv_text import parse_value, split_fields, nullify_sentinel
from peerlake.functions.sql import quoted, case_when, with_computed
from peerlake.schema import STORED_TABLES, FieldKind, TableSpec

ALL_TABLES = tuple(STORED_TABLES.values())

IS_DATA_LINE = "line_no <> 1"


def case_by_table(
    specs: Collection[TableSpec], build_expr: Callable[[TableSpec], str]
) -> str:
    """Build a CASE expression on ``table_name`` with one ``build_expr`` branch per table."""
    return case_when("table_name", {spec.name: build_expr(spec) for spec in specs})


def is_file_of(specs: Collection[TableSpec]) -> str:
    """Build a SQL predicate matching lines from the given tables' files."""
    return f"file_name IN ({', '.join(quoted(spec.file_name) for spec in specs)})"


def split_lines(
    lines_df: DataFrame, specs: Collection[TableSpec], sep: str
) -> DataFrame:
    """Split the given tables' lines into ``fields`` (null if malformed) and add ``table_name``."""
    table_lines_df = lines_df.where(is_file_of(specs)).selectExpr(
        "* EXCEPT (file_name)", "substring_index(file_name, '.', 1) AS table_name"
    )
    expected_field_count = case_by_table(specs, lambda spec: str(len(spec.fields)))
    return with_computed(
        table_lines_df, pieces=split_fields("line_text", sep)
    ).selectExpr(
        "* EXCEPT (pieces)",
        f"if(size(pieces) = {expected_field_count}, pieces, NULL) AS fields",
    )


def raw_field(position: int) -> str:
    """Build a SQL expression for the raw field at ``position`` in a split line."""
    return f"get(fields, {position})"


def is_line_of(table_names: Iterable[str]) -> str:
    """Build a SQL predicate matching split lines from the named tables."""
    return f"table_name IN ({', '.join(map(quoted, table_names))})"


def field_values(spec: TableSpec) -> dict[str, str]:
    """Map each column of a table to its SQL expression over the output of ``parse_lines``."""
    return {
        field.name: nullify_sentinel(f"{field.kind}_{position}", field)
        for position, field in enumerate(spec.fields)
    }


def parse_lines(
    lines_df: DataFrame, specs: Collection[TableSpec], sep: str
) -> DataFrame:
    """Parse lines into typed columns, with a ``readable`` flag that is true if all fields parse."""
    tables_by_field = defaultdict(list)
    for spec in specs:
        for position, field in enumerate(spec.fields):
            tables_by_field[field.kind, position].append(spec.name)

    text_exprs = []
    typed_exprs = {}
    validations = ["fields IS NOT NULL"]
    for (kind, position), table_names in tables_by_field.items():
        name = f"{kind}_{position}"
        in_tables = is_line_of(table_names)
        raw = raw_field(position)
        if kind is FieldKind.TEXT:
            text_exprs.append(f"if({in_tables}, {raw}, NULL) AS {name}")
        else:
            typed_exprs[name] = f"if({in_tables}, {parse_value(raw, kind)}, NULL)"
            validations.append(
                f"({name} IS NOT NULL OR {raw} IS NULL OR NOT {in_tables})"
            )
    split_df = split_lines(lines_df, specs, sep)
    parsed_df = with_computed(split_df, **typed_exprs) if typed_exprs else split_df
    return parsed_df.selectExpr(
        "* EXCEPT (fields)", *text_exprs, f"{' AND '.join(validations)} AS readable"
    )


def table_rows(parsed_df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Select one table's parsed rows under its own column names, followed by ``extra_columns``."""
    column_exprs = (f"{expr} AS {name}" for name, expr in field_values(spec).items())
    return parsed_df.where(is_line_of([spec.name])).selectExpr(
        *column_exprs, *extra_columns
    )
