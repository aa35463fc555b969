"""CSV field parsing and strict type casting.

Spark's built-in casts are lenient: they accept ``yes`` as a boolean, ``1.5f`` as a float and padded
digits as an integer. Ingestion and validation share these rules, so they always agree.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

# Regex that a field must match for each data type.
_FIELD_PATTERNS_BY_TYPE = {
    IntegralType: r"[+-]?[0-9]++",
    FractionalType: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    BooleanType: r"(?i)true|false",
}

# One field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_record(record: Column) -> Column:
    """Split a CSV record into unquoted fields. The quote and escape characters are both ``"``."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def truncate_record(record: Column, max_fields: int) -> Column:
    """Truncate a CSV record to its first ``max_fields`` fields, including the trailing comma."""
    return F.regexp_extract(
        F.concat(record, F.lit(",")),
        rf"\A(?:{_CSV_FIELD_PATTERN}){{1,{max_fields}}}",
        0,
    )


def _unquote(cell: Column) -> Column:
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def cast_field(cell: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is missing, empty or invalid."""
    if isinstance(data_type, StringType):
        return F.nullif(cell, F.lit(""))
    for type_class, pattern in _FIELD_PATTERNS_BY_TYPE.items():
        if isinstance(data_type, type_class):
            cell = F.when(F.rlike(cell, F.lit(rf"\A(?:{pattern})\z")), cell)
    return cell.try_cast(data_type.simpleString())
