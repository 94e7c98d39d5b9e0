"""Read-only validation of an import, with one check per constraint type."""

from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.constraints import is_disallowed_value
from labmart.functions.text_forms import matches_type_pattern, cast_error
from labmart.imports.lines import filter_parseable_lines
from labmart.operators.frames import create_small_df, union_all
from labmart.schemas import OPERATIONAL_TABLES, TABLES, Field
from labmart.sources import Tables, open_tables


def find_type_errors(lines_df: DataFrame) -> DataFrame:
    """Find values that fail type conversion with ``malformed``, ``overflow`` or ``too_long``."""
    return _find_rule_violations(
        lines_df,
        lambda field: (field.type, field.max_length),
        lambda field: cast_error(field, F.col("raw_value")),
    )


def find_missing_values(lines_df: DataFrame) -> DataFrame:
    """Find required values that are an ``explicit_null``, or are ``omitted`` with no default."""
    is_present = F.map_contains_key("fields", F.col("column_name"))

    def get_check_key(field: Field) -> str | None:
        if not field.required:
            return None
        return "a value" if field.default is None else "a value or the default"

    def build_check(field: Field) -> Column:
        omitted_error = "omitted" if field.default is None else None
        return F.when(~is_present, omitted_error).when(
            F.col("raw_value").isNull(), "explicit_null"
        )

    return _find_rule_violations(lines_df, get_check_key, build_check).drop("raw_value")


def find_disallowed_values(lines_df: DataFrame) -> DataFrame:
    """Find integers of any size outside their ``range`` and strings not in their ``list``."""
    raw_value = F.col("raw_value")
    numeric_value = F.when(
        matches_type_pattern("smallint", raw_value), raw_value.try_cast("double")
    )

    def build_check(field: Field) -> Column:
        value, rule_name = (
            (numeric_value, "range") if field.between else (raw_value, "list")
        )
        return F.when(is_disallowed_value(field, value), rule_name)

    return _find_rule_violations(
        lines_df, lambda field: field.between or field.one_of, build_check
    )


def find_duplicate_keys(lines_df: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find unique key values that occur more than once across the store and the import."""
    key_columns = {
        table.name: [field.name for field in table.unique_fields]
        for table in OPERATIONAL_TABLES
    }
    return (
        _get_key_values(lines_df, stored_tables, key_columns)
        .groupBy("table_name", "column_name", F.col("raw_value").alias("key_value"))
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("stored_rows"),
            F.count("line_id").alias("lines"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter(F.col("stored_rows") + F.col("lines") > 1)
    )


def find_foreign_key_violations(
    lines_df: DataFrame, stored_tables: Tables
) -> DataFrame:
    """Find foreign key values in stored or imported rows that match no stored or imported parent.

    Parent IDs and child foreign keys are counted in a single aggregation, so a parent with many
    children does not skew the shuffle.
    """
    fks_by_parent = {
        fk.parent: (table.name, fk.name)
        for table in OPERATIONAL_TABLES
        for fk in table.links
    }
    key_columns = {parent: ["id"] for parent in fks_by_parent}
    for child, column in fks_by_parent.values():
        key_columns.setdefault(child, []).append(column)

    is_parent = F.col("column_name") == "id"
    fk_cases = [
        F.when(F.col("table_name") == parent, F.lit(list(fk)))
        for parent, fk in fks_by_parent.items()
    ]
    foreign_key = F.when(is_parent, F.coalesce(*fk_cases)).otherwise(
        F.array("table_name", "column_name")
    )
    return (
        _get_key_values(lines_df, stored_tables, key_columns)
        .groupBy(
            foreign_key[0].alias("table_name"),
            foreign_key[1].alias("column_name"),
            F.col("raw_value").alias("missing_id"),
        )
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("stored_rows"),
            F.count("line_id").alias("lines"),
            F.bool_or(is_parent).alias("found"),
        )
        .filter(~F.col("found"))
        .drop("found")
    )


def check_import_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imported values that cannot be cast to their type, one row per line and column."""
    return find_type_errors(open_tables(spark, data_dir).read("import_rows"))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required values that are null or omitted in an import, one row per line and column."""
    return find_missing_values(open_tables(spark, data_dir).read("import_rows"))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imported values outside their allowed range or list, one row per line and column."""
    return find_disallowed_values(open_tables(spark, data_dir).read("import_rows"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, names and pseudonyms across stored rows and import lines."""
    tables = open_tables(spark, data_dir)
    return find_duplicate_keys(tables.read("import_rows"), tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing parent IDs, with counts of the stored rows and import lines referencing each."""
    tables = open_tables(spark, data_dir)
    return find_foreign_key_violations(tables.read("import_rows"), tables)


def _unpivot_raw_values(
    lines_df: DataFrame, column_checks: Sequence[tuple[str, str, int]]
) -> DataFrame:
    """Unpivot parseable lines to one ``raw_value`` row per matching (table, column, check) entry."""
    spark = lines_df.sparkSession
    # Safe to broadcast: at most one row per declared column.
    checks_df = create_small_df(
        spark, column_checks, "table_name string, column_name string, check int"
    )
    return (
        filter_parseable_lines(
            lines_df, {TABLES[table] for table, _, _ in column_checks}
        )
        .join(F.broadcast(checks_df), "table_name")
        .withColumn("raw_value", F.col("fields")[F.col("column_name")])
    )


def _find_rule_violations(
    lines_df: DataFrame,
    get_check_key: Callable[[Field], Hashable],
    build_check: Callable[[Field], Column],
) -> DataFrame:
    """Return one row per line and column that violates a rule, using a single scan.

    ``build_check`` returns an expression that evaluates to the violated rule's name, or null.
    Columns with the same check key share one expression. Columns with a falsy key are skipped.
    """
    checked_fields = [
        (table, field)
        for table in OPERATIONAL_TABLES
        for field in table.fields
        if get_check_key(field)
    ]
    fields_by_key = {get_check_key(field): field for _, field in checked_fields}
    column_checks = [
        (table.name, f.name, list(fields_by_key).index(get_check_key(f)))
        for table, f in checked_fields
    ]
    cases = [
        F.when(F.col("check") == i, build_check(field))
        for i, field in enumerate(fields_by_key.values())
    ]
    return (
        _unpivot_raw_values(lines_df, column_checks)
        .withColumn("rule", F.coalesce(*cases))
        .filter(F.col("rule").isNotNull())
        .select("line_id", "table_name", "column_name", "rule", "raw_value")
    )


def _get_key_values(
    lines_df: DataFrame, stored_tables: Tables, key_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return all non-null imported and stored key values. ``line_id`` is null for stored rows."""
    column_checks = [
        (table, column, 0) for table in key_columns for column in key_columns[table]
    ]
    imported_df = _unpivot_raw_values(lines_df, column_checks).select(
        "table_name", "column_name", "raw_value", "line_id"
    )
    stored_dfs = (
        stored_tables.read(table)
        .unpivot([], list(column_names), "column_name", "raw_value")
        .selectExpr("*", f"'{table}' AS table_name", "bigint(NULL) AS line_id")
        for table, column_names in key_columns.items()
    )
    return union_all([imported_df, *stored_dfs]).filter(F.col("raw_value").isNotNull())
