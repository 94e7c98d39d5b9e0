"""Parse import lines, cast their fields to typed columns and detect validation errors."""

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmart.functions.constraints import default_value, is_disallowed_value
from labmart.functions.identifiers import derive_uuid
from labmart.functions.text_forms import cast_to_field_type
from labmart.schemas import OPERATIONAL_TABLES, Field, Table

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid.uuid4().hex


def decode(lines_df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``fields`` string map, which is null unless it is a single JSON object.

    Unlike a struct, a map distinguishes an omitted column from an explicit null.
    """
    # Spark ignores trailing content after a JSON value, so wrap the body in an array that ends with
    # a random sentinel. If the sentinel is the second element, the body is exactly one JSON value.
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',{{"end":"{_SENTINEL}"}}]'))
    parsed_body = F.from_json(
        wrapped_body, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    # The generator blocks predicate pushdown, so each body is parsed only once.
    parsed_df = lines_df.select(
        "*", F.explode_outer(F.array(parsed_body)).alias("fields")
    )
    is_single_value = F.try_element_at(F.get("fields", 1), F.lit("end")) == _SENTINEL
    return parsed_df.withColumn("fields", F.when(is_single_value, F.get("fields", 0)))


def filter_parseable_lines(
    lines_df: DataFrame, tables: Iterable[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Return the decoded lines that target one of ``tables`` and contain a valid JSON object."""
    matching_df = lines_df.filter(
        F.col("table_name").isin([table.name for table in tables])
    )
    return decode(matching_df).filter(F.col("fields").isNotNull())


def text(field: Field) -> Column:
    return F.col(f"fields.{field.name}")


def build_typed_columns(fields: Iterable[Field]) -> dict[str, Column]:
    """Build a typed column per field, using its default if omitted and null if the cast fails.

    Generated IDs depend only on the line, so they are stable across retries.
    """
    received_at = F.col("received_at")
    row_id = derive_uuid(
        "import", F.col("line_id"), F.unix_micros(received_at), F.col("body")
    )

    def build_column(field: Field) -> Column:
        value = cast_to_field_type(field, text(field))
        if field.default is None:
            return value
        is_present = F.map_contains_key("fields", field.name)
        return F.when(is_present, value).otherwise(
            default_value(field, row_id, received_at)
        )

    return {field.name: build_column(field) for field in fields}


def has_type_error(fields: Iterable[Field]) -> Column:
    """Check whether any field failed to cast. Requires the typed columns."""
    return _any_of(
        text(field).isNotNull() & F.col(field.name).isNull() for field in fields
    )


def has_missing_required_value(fields: Iterable[Field]) -> Column:
    """Check whether any required field is null. Requires the typed columns."""
    return _any_of(F.col(field.name).isNull() for field in fields if field.required)


def has_disallowed_value(fields: Iterable[Field]) -> Column:
    """Check whether any field is outside its allowed range or list. Requires the typed columns."""
    return _any_of(
        is_disallowed_value(f, F.col(f.name)) for f in fields if f.between or f.one_of
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
