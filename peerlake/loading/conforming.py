"""Casting of raw strings to the column types declared in the schema."""

from pyspark.sql import DataFrame

from peerlake.functions.csv_text import parse_field, parse_value
from peerlake.functions.sql import quoted, case_when, with_computed
from peerlake.schema import Field, FieldKind, TableSpec, stored_table
from peerlake.sources.csv_lines import (
    ALL_TABLES,
    IS_DATA_LINE,
    case_by_table,
    raw_field,
    split_lines,
)


def conform(raw_df: DataFrame, table: str) -> DataFrame:
    """Cast string columns to a table's schema. A value that cannot be parsed fails the job.

    Columns missing from ``raw_df`` take their defaults, so events without a state column default to
    Start. Nulls in existing columns are preserved.
    """
    input_columns = raw_df.columns

    def build_cast_expr(field: Field) -> str:
        if field.name not in input_columns:
            if not field.nullable:
                raise ValueError(f"{table} needs a column {field.name}")
            default = quoted(field.default) if field.default else "NULL"
            return f"CAST({default} AS {field.spark_type})"
        parsed = parse_field(field.name, field)
        if field.kind is FieldKind.TEXT:
            return parsed
        error_message = f"'{table}.{field.name} is no {field.kind}: ' || {field.name}"
        return f"if({field.name} IS NULL, NULL, coalesce({parsed}, raise_error({error_message})))"

    fields = stored_table(table).fields
    return raw_df.selectExpr(
        *(f"{build_cast_expr(field)} AS {field.name}" for field in fields)
    )


def read_valid_lines(lines: DataFrame, table: str, sep: str = ";") -> DataFrame:
    """Return the parseable data lines of one table's files, with one string column per field."""
    spec = stored_table(table)
    field_exprs = (
        f"{raw_field(position)} AS {name}" for position, name in enumerate(spec.columns)
    )
    type_checks = (
        f"({field.name} IS NULL OR {parse_value(field.name, field.kind)} IS NOT NULL)"
        for field in spec.fields
    )
    well_formed = split_lines(lines.where(IS_DATA_LINE), [spec], sep).where(
        "fields IS NOT NULL"
    )
    checked = with_computed(
        well_formed.selectExpr(*field_exprs), readable=" AND ".join(type_checks)
    )
    return checked.where("readable").drop("readable")


def conform_records(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Parse each field of each well-formed line as text, number or date, with a validity flag."""

    def build_field_metadata(spec: TableSpec) -> str:
        field_structs = (
            f"struct('{field.name}' AS column_name, '{field.kind}' AS kind, "
            f"{quoted(field.null_word) if field.null_word else 'string(NULL)'} AS null_word)"
            for field in spec.fields
        )
        return f"array({', '.join(field_structs)})"

    def build_parse_expr(*kinds: FieldKind) -> str:
        return case_when("kind", {kind: parse_value("raw", kind) for kind in kinds})

    return (
        split_lines(lines.where(IS_DATA_LINE), ALL_TABLES, sep)
        .selectExpr(
            "line_id",
            "fields",
            f"{case_by_table(ALL_TABLES, build_field_metadata)} AS declared",
        )
        .selectExpr("line_id", "inline(arrays_zip(fields, declared)) AS (text, field)")
        .selectExpr("line_id", "field.*", "nullif(text, field.null_word) AS raw")
        .selectExpr(
            "line_id",
            "column_name",
            "raw",
            f"{build_parse_expr(FieldKind.TEXT)} AS text_value",
            f"{build_parse_expr(FieldKind.INT, FieldKind.BIGINT, FieldKind.TIME)} AS number_value",
            f"{build_parse_expr(FieldKind.DATE)} AS date_value",
        )
        .selectExpr(
            "* EXCEPT (raw)",
            "raw IS NULL OR text_value IS NOT NULL OR number_value IS NOT NULL"
            " OR date_value IS NOT NULL AS fits",
        )
    )
