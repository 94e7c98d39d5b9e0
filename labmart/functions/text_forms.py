"""Strict casting of imported strings to column types.

Spark's casts accept padding, exponents and partial dates. Imports must reject these, so a string
is cast only if it fully matches the pattern for its type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmart.functions.constraints import too_long
from labmart.schemas import Field

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Regex for the accepted string format of each type.
TYPE_PATTERNS = {
    "uuid": r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "smallint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "boolean": r"true|false",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
}


def matches_type_pattern(base_type: str, raw_value: Column) -> Column:
    return raw_value.rlike(rf"\A(?:{TYPE_PATTERNS[base_type]})\z")


def cast_to_field_type(field: Field, raw_value: Column) -> Column:
    """Cast a string to the field's type, or to null if it is invalid. Ties round away from zero."""
    if field.type == "string":
        return F.when(~too_long(field, raw_value), raw_value)
    return F.when(
        matches_type_pattern(_get_base_type(field), raw_value),
        raw_value.try_cast(field.spark_type),
    )


def cast_error(field: Field, raw_value: Column) -> Column:
    """Return ``malformed``, ``overflow`` or ``too_long``, or null for a valid or null input."""
    if field.type == "string":
        return F.when(too_long(field, raw_value), "too_long")
    base_type = _get_base_type(field)
    cast_failed = raw_value.isNotNull() & raw_value.try_cast(field.spark_type).isNull()
    return F.when(~matches_type_pattern(base_type, raw_value), "malformed").when(
        cast_failed, "overflow" if base_type in ("smallint", "decimal") else "malformed"
    )


def _get_base_type(field: Field) -> str:
    return field.type.partition("(")[0]
