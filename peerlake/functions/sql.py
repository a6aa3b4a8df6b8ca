"""Small helpers for composing SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not take strings."""
    return [F.expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame. Projections over it are evaluated without a Spark job."""
    return spark.sql("VALUES (0)").select(
        *(F.lit(value).alias(n) for n, value in values.items())
    )


def any_of(conditions: Sequence[str]) -> str:
    """Combine conditions with OR, as a balanced tree that stays shallow for thousands of terms."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"


def row_hash(columns: Sequence[str]) -> str:
    """Build a 64-bit hash of the columns. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def case_when(key_expr: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression that looks up ``key_expr`` in ``branches``, defaulting to null."""
    cases = " ".join(
        f"WHEN {quoted(value)} THEN {result}" for value, result in branches.items()
    )
    return f"CASE {key_expr} {cases} END"


def preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a window spec covering all rows before the current row in its partition."""
    return (
        f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )


def with_computed(df: DataFrame, **expressions: str) -> DataFrame:
    """Add large or expensive expressions as columns that are evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, but cannot do so
    with generator output. The lambda keeps the expressions out of the whole-stage codegen method,
    which would otherwise exceed the JVM's JIT size limit and run many times slower.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr(
        "*", f"inline(transform(array(0), once -> struct({struct_fields})))"
    )
