"""Merge a new version of the rule catalog into the stored rule tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.constraints import is_disallowed_value, collect_reasons, too_long
from labmart.functions.identifiers import derive_uuid
from labmart.operators.frames import rows_to_insert, union_all, with_defaults
from labmart.schemas import RED_FLAGS, THRESHOLDS, Table
from labmart.sources import Transaction, trial_store

REJECTED_CATALOG_LINES = "refused_catalog_lines"

# Defaults for red-flag rules loaded from a catalog. Callers can override the validator and date.
DEFAULT_URGENCY = "HIGH"
MESSAGE_TEMPLATE = "%s outside safe limits — medical consultation required."
VALIDATED_BY = "Catalogue medical board"
VALIDATED_AT = date(2026, 1, 15)


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing violated thresholds table constraints, or null if valid."""
    rejection_conditions = {
        "missing_name": F.col("name").isNull(),
        **{
            f"{c}_length": too_long(THRESHOLDS[c], F.col(c))
            for c in ("name", "unit", "category")
        },
        "priority_range": is_disallowed_value(
            THRESHOLDS["priority"], F.col("priority")
        ),
    }
    return catalog.withColumn("reasons", collect_reasons(rejection_conditions))


def merge_catalog(
    tx: Transaction,
    catalog: DataFrame,
    validated_by: str = VALIDATED_BY,
    validated_at: date = VALIDATED_AT,
) -> None:
    """Insert missing thresholds and red-flag rules without updating existing rows.

    For each name, the threshold comes from the first valid line and the red-flag rule from the
    first valid line with a red-flag bound. Invalid lines are written to ``refused_catalog_lines``.
    """
    validated_df = validate_catalog(catalog)
    valid_df = validated_df.filter(F.col("reasons").isNull())
    red_flag_df = valid_df.filter(
        F.coalesce("red_flag_low", "red_flag_high").isNotNull()
    ).withColumns(
        {
            "biomarker_name": F.col("name"),
            "urgency": F.lit(DEFAULT_URGENCY),
            "message": F.format_string(MESSAGE_TEMPLATE, "name"),
            "validated_by": F.lit(validated_by),
            "validated_at": F.lit(validated_at),
        }
    )
    rejected_df = validated_df.filter(F.col("reasons").isNotNull())
    tx.create(REJECTED_CATALOG_LINES, like=rejected_df)
    tx.write(
        append={
            THRESHOLDS.name: _build_missing_rules(tx, THRESHOLDS, valid_df, "name"),
            RED_FLAGS.name: _build_missing_rules(
                tx, RED_FLAGS, red_flag_df, "biomarker_name"
            ),
            REJECTED_CATALOG_LINES: rejected_df.subtract(
                tx.read(REJECTED_CATALOG_LINES)
            ),
        }
    )


def load_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog and return each biomarker's threshold and red-flag rule, marking new ones."""
    with trial_store(spark, data_dir).transaction() as tx:
        merge_catalog(tx, tx.read("rule_catalog"))

    def read_with_added_flag(table: Table, flag_col: str) -> DataFrame:
        dfs_by_flag = {False: tx.before.read(table.name), True: tx.added(table.name)}
        return union_all(
            df.withColumn(flag_col, F.lit(is_added))
            for is_added, df in dfs_by_flag.items()
        )

    threshold_cols = ["optimal_min", "optimal_max", "priority", "version", "is_active"]
    red_flag_cols = [
        "red_flag_low",
        "red_flag_high",
        "urgency",
        "message",
        "validated_at",
    ]
    added_flag_cols = ["threshold_added", "rule_added"]
    red_flag_rules = read_with_added_flag(RED_FLAGS, "rule_added").withColumnRenamed(
        "biomarker_name", "name"
    )
    return (
        read_with_added_flag(THRESHOLDS, "threshold_added")
        .join(
            red_flag_rules.select("name", *red_flag_cols, "rule_added"), "name", "full"
        )
        .select("name", *threshold_cols, *red_flag_cols, *added_flag_cols)
        .fillna(False, added_flag_cols)
    )


def _build_missing_rules(
    tx: Transaction, table: Table, catalog_lines: DataFrame, key_col: str
) -> DataFrame:
    new_rules = rows_to_insert(tx.read(table.name), catalog_lines, key_col, ["line_no"])
    return with_defaults(
        new_rules, table, derive_uuid(table.name, F.col(key_col)), F.current_timestamp()
    )
