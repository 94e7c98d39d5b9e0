"""Check stored tables against their schema constraints, to audit rows loaded without validation.

The rules are ``required``, ``malformed`` (UUID format), ``too_long``, ``range``, ``list``,
``unique`` and ``link`` (foreign key). Rules are evaluated independently, nulls violate only
``required``, and a row with a violation still counts as a parent in foreign key checks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.constraints import is_disallowed_value, too_long
from labmart.functions.text_forms import matches_type_pattern
from labmart.operators.frames import union_all
from labmart.schemas import OPERATIONAL_TABLES, TABLES, UUID, Field, Table
from labmart.sources import Tables, open_tables

_RULE_KEY = ["table_name", "column_name", "rule"]


def violations(
    tables: Tables, layer: Sequence[Table] = OPERATIONAL_TABLES
) -> DataFrame:
    """Count violating rows by table, ``row_key``, column and rule.

    All rows that share a duplicated value violate ``unique``, and all orphan rows violate ``link``.
    """
    violations_df = union_all(
        df.withColumn("table_name", F.lit(table.name))
        for table in layer
        for df in _find_violations(tables, table)
    )
    return violations_df.groupBy("table_name", "row_key", "column_name", "rule").agg(
        F.count("*").alias("row_count")
    )


def audit_layer(tables: Tables, layer: Sequence[Table]) -> DataFrame:
    """Return the checked and violating row counts for each rule on the layer's tables."""
    checked_counts = union_all(
        _count_checked_rows(tables.read(table.name), table) for table in layer
    )
    violation_counts = (
        violations(tables, layer)
        .groupBy(_RULE_KEY)
        .agg(F.sum("row_count").alias("violations"))
    )
    return checked_counts.join(violation_counts, _RULE_KEY, "left").fillna(0)


def audit_store_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the operational tables against their declared rules and return one row per rule."""
    return audit_layer(open_tables(spark, data_dir), OPERATIONAL_TABLES)


def _value_rules(field: Field) -> dict[str, Column]:
    """Map each of the field's row-level rules to its violation condition."""
    value, rules = F.col(field.name), {}
    if field.required:
        rules["required"] = value.isNull()
    if field.type == UUID:
        rules["malformed"] = ~matches_type_pattern(UUID, value)
    if field.max_length:
        rules["too_long"] = too_long(field, value)
    if field.between or field.one_of:
        rules["range" if field.between else "list"] = is_disallowed_value(field, value)
    return rules


def _find_violations(tables: Tables, table: Table) -> list[DataFrame]:
    """Return DataFrames with one row per violation.

    Row-level rules share a single scan. Each unique or foreign key constraint needs its own join.
    """
    df = tables.read(table.name)
    row_key = F.col(table.key).cast("string").alias("row_key")
    violation_exprs = [
        F.when(condition, F.struct(*_rule_label_columns(field, rule)))
        for field in table.fields
        for rule, condition in _value_rules(field).items()
    ]
    violation_dfs = [
        df.select(row_key, F.inline(F.array_compact(F.array(*violation_exprs))))
    ]
    for field in table.unique_fields:
        duplicate_values = df.groupBy(field.name).count().filter(F.col("count") > 1)
        duplicate_rows = df.join(duplicate_values, field.name, "left_semi")
        violation_dfs.append(
            duplicate_rows.select(row_key, *_rule_label_columns(field, "unique"))
        )
    for field in table.links:
        parent_keys = (
            tables.read(field.parent).select(TABLES[field.parent].key).toDF(field.name)
        )
        orphan_rows = df.dropna(subset=field.name).join(
            parent_keys, field.name, "left_anti"
        )
        violation_dfs.append(
            orphan_rows.select(row_key, *_rule_label_columns(field, "link"))
        )
    return violation_dfs


def _count_checked_rows(df: DataFrame, table: Table) -> DataFrame:
    count_exprs = [
        F.struct(
            *_rule_label_columns(field, rule),
            F.count("*" if rule == "required" else field.name).alias("checked"),
        )
        for field in table.fields
        for rule in (
            *_value_rules(field),
            field.unique and "unique",
            field.parent and "link",
        )
        if rule
    ]
    counts_df = df.agg(F.array(*count_exprs).alias("counts"))
    return counts_df.select(
        F.lit(table.name).alias("table_name"), F.inline_outer("counts")
    )


def _rule_label_columns(field: Field, rule: str) -> tuple[Column, Column]:
    return F.lit(field.name).alias("column_name"), F.lit(rule).alias("rule")
