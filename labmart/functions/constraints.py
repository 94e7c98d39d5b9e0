"""Column constraint checks. Each predicate is true for a violating value and is never null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmart.functions.numbers import is_true
from labmart.schemas import Field, GeneratedDefault


def too_long(field: Field, value: Column) -> Column:
    return (
        is_true(F.length(value) > field.max_length)
        if field.max_length
        else F.lit(False)
    )


def is_disallowed_value(field: Field, value: Column) -> Column:
    """Check whether a value is outside the field's allowed range or list of values."""
    if field.between:
        return is_true(~value.between(*field.between))
    return is_true(~value.isin(*field.one_of)) if field.one_of else F.lit(False)


def collect_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the true conditions, in order, or null if none is true."""
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.split(F.nullif(reasons, F.lit("")), ",")


def default_value(field: Field, row_id: Column, insert_time: Column) -> Column:
    """Return the default value for a column omitted from an insert."""
    if field.default is GeneratedDefault.ROW_ID:
        return row_id
    if field.default is GeneratedDefault.INSERT_TIME:
        return insert_time
    return F.lit(field.default).cast(field.spark_type)
