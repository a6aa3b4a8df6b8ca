"""Listing and searching stored functions and procedures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.schema import CATALOG_FILES
from peerlake.sources.csv_lines import IS_DATA_LINE, parse_lines, table_rows

_IS_SCALAR_FUNCTION = "routine_type = 'FUNCTION' AND returns_set = 'f'"


def read_catalog(lines: DataFrame, name: str, sep: str = ";") -> DataFrame:
    """Parse the ``routines`` or ``parameters`` files, keeping the first valid row per key."""
    spec = CATALOG_FILES[name]
    key_columns = [field.name for field in spec.fields if not field.nullable]
    value_columns_sql = ", ".join(field.name for field in spec.fields if field.nullable)
    valid_df = parse_lines(lines.where(IS_DATA_LINE), [spec], sep).where("readable")
    return (
        table_rows(valid_df, spec, "line_id")
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.expr(f"min_by(struct({value_columns_sql}), line_id) AS first"))
        .select(*key_columns, "first.*")
    )


def routine_signatures(
    routines: DataFrame, parameters: DataFrame, schema: str
) -> DataFrame:
    """Build ``name(parameter type, ...)`` for each scalar function with inputs in ``schema``.

    Each overload is returned as a separate row.
    """
    functions = (
        routines.where(_IS_SCALAR_FUNCTION)
        .where(F.col("routine_schema") == schema)
        .select("specific_name", "routine_name")
    )
    declaration_sql = "concat_ws(' ', parameter_name, data_type)"
    parameter_list_sql = (
        f"listagg({declaration_sql}, ', ') WITHIN GROUP (ORDER BY ordinal)"
    )
    return (
        parameters.where("parameter_mode = 'IN'")
        .join(functions, "specific_name")
        .groupBy("specific_name", "routine_name")
        .agg(F.expr(f"routine_name || '(' || {parameter_list_sql} || ')' AS signature"))
    )


def search_routines(routines: DataFrame, search_text: str) -> DataFrame:
    """Find procedures and scalar functions whose definition contains literal ``search_text``."""
    return (
        routines.where(f"routine_type = 'PROCEDURE' OR {_IS_SCALAR_FUNCTION}")
        .where(F.col("definition").contains(search_text))
        .select("specific_name", "routine_name", "routine_type", "definition")
    )
