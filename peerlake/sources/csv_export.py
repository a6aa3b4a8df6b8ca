"""Write and read versioned CSV exports of tables.

Each export is written to a new numbered directory and supersedes the previous one only once it
is complete, so a failed export leaves the last successful one intact. External consumers should
read the latest ``export-*`` directory that contains a ``_COMPLETE`` marker file.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.csv_text import validate_delimiter, count_quotes, format_field
from peerlake.runtime.files import Folder
from peerlake.schema import stored_table

_EXPORTS = "export-" + "[0-9]" * 6
_COMPLETE_MARKER = "_COMPLETE"

# Multiline CSV is not splittable, so one task reads each file. This caps the input per task.
RECORDS_PER_FILE = 2_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def save_csv(df: DataFrame, table_name: str, path: str, sep: str = ";") -> str:
    """Export a stored table's rows as CSV files with headers and return the export directory."""
    fields = stored_table(table_name).fields
    with new_export(df.sparkSession, path) as export_dir:
        (
            df.selectExpr(
                *(f"{format_field(field)} AS {field.name}" for field in fields)
            )
            # A leading comment character triggers quoting, so use one that is always quoted anyway.
            .write.options(
                **_DIALECT, comment='"', maxRecordsPerFile=RECORDS_PER_FILE
            ).csv(export_dir, sep=validate_delimiter(sep))
        )
    return export_dir


@contextmanager
def new_export(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next export directory under ``path`` and mark it complete on success."""
    export_root = Folder(spark, path)
    previous_name = export_root.last_name(_EXPORTS) or "export-0"
    name = f"export-{int(previous_name.removeprefix('export-')) + 1:06d}"
    yield f"{export_root.path}/{name}"
    export_root.publish_text(f"{name}/{_COMPLETE_MARKER}", "")


def has_exports(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains any export, complete or not."""
    return Folder(spark, path).last_name(_EXPORTS) is not None


def is_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a table's part files and a completion marker."""
    folder = Folder(spark, path)
    is_complete = folder.has(_COMPLETE_MARKER) or folder.has("_SUCCESS")
    return is_complete and folder.last_name("part-*") is not None


def current_export(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete export under ``path``."""
    export_root = Folder(spark, path)
    for name in reversed(export_root.names(_EXPORTS)):
        if export_root.has(f"{name}/{_COMPLETE_MARKER}"):
            return f"{export_root.path}/{name}"
    raise FileNotFoundError(f"no complete export in {path}")


def read_export(
    spark: SparkSession, table_name: str, path: str, sep: str = ";"
) -> DataFrame:
    """Read the current export as string columns, mapped by position."""
    schema = ", ".join(
        f"{column} string" for column in stored_table(table_name).columns
    )
    # The reader only distinguishes empty strings from nulls when given a distinct nullValue.
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, charToEscapeQuoteEscaping='"', nullValue=uuid4().hex)
        .csv(current_export(spark, path), sep=sep, multiLine=True, mode="FAILFAST")
    )


def read_records(
    spark: SparkSession, table_name: str, path: str, sep: str = ";"
) -> DataFrame:
    """Read the current export's records verbatim into a ``line_text`` column."""
    header = sep.join(stored_table(table_name).columns)
    lines_df = spark.read.text(current_export(spark, path), lineSep="\n")
    quote_count = count_quotes("value")
    if not lines_df.where(f"{quote_count} % 2 = 1").isEmpty():
        lines_df = _rejoin_broken_records(lines_df, quote_count)
    # Every table has a numeric or date column, so no data record can equal the header.
    return lines_df.where(F.col("value") != header).toDF("line_text")


def _rejoin_broken_records(lines_df: DataFrame, quote_count: str) -> DataFrame:
    """Reassemble multiline records. A line after an odd number of quotes is a continuation."""
    window_clause = "OVER (PARTITION BY file ORDER BY position)"
    return (
        lines_df.selectExpr(
            "value",
            "_metadata.file_path AS file",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position",
        )
        .selectExpr(
            "*",
            f"(sum({quote_count}) {window_clause} - {quote_count}) % 2 = 0 AS begins",
        )
        .selectExpr("*", f"count_if(begins) {window_clause} AS record")
        .groupBy("file", "record")
        .agg(F.expr(r"listagg(value, '\n') WITHIN GROUP (ORDER BY position) AS value"))
        .select("value")
    )
