"""SQL expressions for the CSV dialect: splitting lines, and parsing and formatting typed values.

Spark's CSV reader tolerates input that a load must reject: it skips blank lines and repairs stray
or unclosed quotes. Input lines are therefore read as text and parsed here.
"""

import re

from peerlake.functions.sql import quoted
from peerlake.schema import Field, FieldKind

# Accepted formats for integers, dates and times of day.
_INTEGER = r"\A[+-]?[0-9]+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE = r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"
_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?\z"

_COMMON_DELIMITERS = ";,|\t"
_AFTER_OPENING_QUOTE = '"((?:[^"]++|"")*+)"?'


def validate_delimiter(sep: str) -> str:
    """Return ``sep`` if it is a valid delimiter, otherwise raise ``ValueError``."""
    if len(sep) != 1 or sep in '"\\\r\n' or sep.isalnum():
        raise ValueError(
            f"{sep!r} is no usable delimiter; give one character such as ';' or ','"
        )
    return sep


def split_fields(line: str, sep: str) -> str:
    """Split ``line`` into an array of unquoted fields, or null if its quoting is malformed.

    An empty field becomes null, while ``""`` becomes the empty string.
    """
    sep_pattern = re.escape(validate_delimiter(sep))
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
    field_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{sep_pattern}]*+)'
    line_pattern = quoted(rf"\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z")
    capture_pattern = quoted(f"({field_pattern}){sep_pattern}")
    raw_fields = f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, {quoted(sep_pattern)}, -1)
             WHEN {line} RLIKE {line_pattern}
             THEN regexp_extract_all({line} || {quoted(sep)}, {capture_pattern}, 1)
        END"""
    return f"""
        transform({raw_fields}, raw ->
            CASE WHEN startswith(raw, '"') THEN replace(substr(raw, 2, length(raw) - 2), '""', '"')
                 WHEN raw <> '' THEN raw
            END)"""


def candidate_fields(line: str, sep: str) -> str:
    """Extract all candidate field values from a possibly malformed ``line``.

    The line is split on ``sep`` and on each common delimiter, and stray quotes are trimmed. Quoted
    fields are included even if they are unterminated.
    """
    delimiters = dict.fromkeys(validate_delimiter(sep) + _COMMON_DELIMITERS)
    split_exprs = ", ".join(
        f"split({line}, {quoted(re.escape(delim))})" for delim in delimiters
    )
    quoted_fields = f"regexp_extract_all({line}, {quoted(_AFTER_OPENING_QUOTE)}, 1)"
    return f"""
        array_union(transform(concat({split_exprs}), piece -> btrim(piece, '"')),
                    transform({quoted_fields}, piece -> replace(piece, '""', '"')))"""


def count_quotes(text: str) -> str:
    """Count the double quotes in ``text``."""
    return f"""(octet_length({text}) - octet_length(replace({text}, '"', '')))"""


def parse_value(text: str, kind: FieldKind) -> str:
    """Parse ``text`` as ``kind``, yielding null if it is invalid. Whitespace is not trimmed."""
    if kind is FieldKind.TEXT:
        return text
    if kind is FieldKind.DATE:
        iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
        return f"""
            try_cast(CASE WHEN {text} RLIKE {quoted(_ISO_DATE)} THEN {text}
                          WHEN {text} RLIKE {quoted(_DAY_FIRST_DATE)} THEN {iso_date}
                     END AS date)"""
    if kind is FieldKind.TIME:
        hours, minutes, seconds = (
            f"try_cast(substr({text}, {pos}, 2) AS int)" for pos in (1, 4, 7)
        )
        total_seconds = f"{hours} * 3600 + {minutes} * 60 + coalesce({seconds}, 0)"
        return f"if({text} RLIKE {quoted(_TIME)}, {total_seconds}, NULL)"
    return f"if({text} RLIKE {quoted(_INTEGER)}, try_cast({text} AS {kind}), NULL)"


def nullify_sentinel(text: str, field: Field) -> str:
    """Replace ``text`` with null where it equals the null sentinel of ``field``."""
    return f"nullif({text}, {quoted(field.null_word)})" if field.null_word else text


def parse_field(text: str, field: Field) -> str:
    """Parse ``text`` into the Spark type of ``field``, yielding null if it is invalid."""
    return f"CAST({parse_value(nullify_sentinel(text, field), field.kind)} AS {field.spark_type})"


def format_field(field: Field) -> str:
    """Format the value of ``field`` as a string for CSV output."""
    name = field.name
    if field.kind is not FieldKind.TIME:
        return f"CAST({name} AS string)"
    parts = (f"{name} div 3600", f"{name} % 3600 div 60", f"{name} % 60")
    return " || ':' || ".join(f"lpad(CAST({part} AS string), 2, '0')" for part in parts)
