"""Column helpers shared by all corpus operators."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_key(column: str = "text") -> Column:
    """Return the text's SHA-256, the key for joining results back to every row with that text."""
    return F.unhex(F.sha2(sanitize_text(column), 256))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def id_sort_key(column: str = "doc_id") -> Column:
    """Return the id as a numeric sort key that orders nulls last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_MAX_ID))


def tiebreak_hash(*columns: Column) -> Column:
    """Hash columns of any type to order rows with the same id independently of partitioning."""
    return F.xxhash64(*(column.cast("string") for column in columns))


def is_held_out() -> Column:
    """Flag the deterministic 20% of ids held out from all training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def pack_source_row(columns: Iterable[str]) -> Column:
    """Pack the input columns into a ``source_row`` struct to avoid clashes with working columns."""
    return F.struct(*(F.col(_quote_identifier(name)) for name in columns)).alias(
        "source_row"
    )


def unpack_source_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``pack_source_row`` struct and append ``results``, replacing same-named columns."""
    names = df.schema["source_row"].dataType.names
    return df.select(
        *(
            F.col("source_row")[name].alias(name)
            for name in names
            if name.lower() not in results
        ),
        *(column.alias(name) for name, column in results.items()),
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
