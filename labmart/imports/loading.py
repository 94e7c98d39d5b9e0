"""Load an import into all six operational tables, enforcing all store constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.imports.lines import (
    decode,
    has_type_error,
    has_disallowed_value,
    has_missing_required_value,
    build_typed_columns,
)
from labmart.operators.frames import union_all
from labmart.operators.joins import prefilter_by_keys
from labmart.schemas import (
    IMPORT_ROWS,
    OPERATIONAL_TABLES,
    PATIENTS,
    RECOMMENDATIONS,
    RED_FLAGS,
    REJECTED_IMPORT_ROWS,
    REPORTS,
    RESULTS,
    THRESHOLDS,
    Table,
)
from labmart.session import map_concurrently
from labmart.sources import Tables, Transaction, trial_store

IMPORT_OUTCOMES_TABLE = "import_outcomes"

# Within a chain, parent tables load before their children. Chains are independent of each other.
_TABLE_DEPENDENCY_CHAINS = (
    (PATIENTS, REPORTS, RESULTS),
    (THRESHOLDS, RECOMMENDATIONS),
    (RED_FLAGS,),
)


def import_lines(tx: Transaction, lines_df: DataFrame) -> None:
    """Insert valid lines and quarantine invalid ones along with their raw body.

    ``import_outcomes`` records the first applicable outcome for each line: ``unreadable``,
    ``bad_type``, ``missing``, ``bad_value``, ``duplicate``, ``orphan`` or otherwise ``inserted``.
    Generated IDs depend only on the line, so a rerun skips already inserted lines as duplicates.
    """
    outcome_columns = [*IMPORT_ROWS.columns, "outcome"]

    def load_table(table: Table) -> DataFrame:
        typed_df = tx.stage(_validate_values(lines_df, table))
        validated_df = tx.stage(
            _validate_foreign_keys(
                _validate_unique_keys(typed_df, table, tx), table, tx
            )
        )
        tx.append(table.name, validated_df.filter(F.col("outcome") == "inserted"))
        return validated_df.select(outcome_columns)

    chain_outcome_dfs = map_concurrently(
        tx.spark,
        lambda chain: union_all(map(load_table, chain)),
        _TABLE_DEPENDENCY_CHAINS,
    )
    is_known_table = F.col("table_name").isin(
        [table.name for table in OPERATIONAL_TABLES]
    )
    unknown_table_df = lines_df.filter(F.col("table_name").isNull() | ~is_known_table)
    outcomes_df = union_all(
        [
            *chain_outcome_dfs,
            unknown_table_df.withColumn("outcome", F.lit("unreadable")).select(
                outcome_columns
            ),
        ]
    )
    outcomes_df = tx.unseen(
        IMPORT_OUTCOMES_TABLE, outcomes_df, "line_id", "received_at"
    )
    tx.write(
        append={
            IMPORT_OUTCOMES_TABLE: outcomes_df.drop("body"),
            REJECTED_IMPORT_ROWS: outcomes_df.filter(F.col("outcome") != "inserted"),
        }
    )


def import_operational_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the import into a trial store in one transaction and return each line's outcome."""
    with trial_store(spark, data_dir).transaction() as tx:
        import_lines(tx, tx.read("import_rows"))
    return tx.added(IMPORT_OUTCOMES_TABLE).select("line_id", "table_name", "outcome")


def _validate_values(lines_df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's lines to typed rows and set ``outcome`` where a row-level check fails."""
    outcome = (
        F.when(F.col("fields").isNull(), "unreadable")
        .when(has_type_error(table.fields), "bad_type")
        .when(has_missing_required_value(table.fields), "missing")
        .when(has_disallowed_value(table.fields), "bad_value")
    )
    return (
        decode(lines_df.filter(F.col("table_name") == table.name))
        .withColumns(build_typed_columns(table.fields))
        .withColumn("outcome", outcome)
        .drop("fields")
    )


def _validate_unique_keys(
    df: DataFrame, table: Table, stored_tables: Tables
) -> DataFrame:
    """Mark valid lines as ``duplicate`` if a unique key is already stored or in an earlier valid line.

    First occurrences are joined back on ``line_id``, so a heavily duplicated key causes no skew.
    """
    unique_columns = [field.name for field in table.unique_fields]

    def get_key_occurrences(column: str) -> DataFrame:
        incoming_keys_df = df.filter(F.col("outcome").isNull()).select(
            "line_id", column
        )
        existing_keys_df = prefilter_by_keys(
            stored_tables.read(table.name).select(column),
            incoming_keys_df.select(column),
        )
        all_keys_df = incoming_keys_df.unionByName(
            existing_keys_df, allowMissingColumns=True
        )
        return all_keys_df.select(
            "line_id", F.lit(column).alias("column"), F.col(column).alias("key")
        )

    first_occurrences_df = (
        union_all(map(get_key_occurrences, unique_columns))
        .groupBy("column", "key")
        .agg(
            F.min("line_id").alias("line_id"),
            F.bool_or(F.col("line_id").isNull()).alias("taken"),
        )
        .filter(~F.col("taken"))
        .groupBy("line_id")
        .agg(F.count("*").alias("claims_won"))
    )
    duplicate_outcome = F.when(
        ~F.col("claims_won").eqNullSafe(len(unique_columns)), "duplicate"
    )
    return (
        df.join(first_occurrences_df, "line_id", "left")
        .withColumn("outcome", F.coalesce("outcome", duplicate_outcome))
        .drop("claims_won")
    )


def _validate_foreign_keys(
    df: DataFrame, table: Table, stored_tables: Tables
) -> DataFrame:
    """Mark valid lines as ``orphan`` if their parent is not in the store, otherwise ``inserted``."""
    for fk in table.links:
        referenced_ids_df = df.select(F.col(fk.name).alias("parent_id"))
        parents_df = prefilter_by_keys(
            stored_tables.read(fk.parent).select(F.col("id").alias("parent_id")),
            referenced_ids_df,
        )
        orphan_outcome = F.when(
            F.col(fk.name).isNotNull() & F.col("parent_id").isNull(), "orphan"
        )
        df = (
            df.join(parents_df, F.col(fk.name) == F.col("parent_id"), "left")
            .withColumn("outcome", F.coalesce("outcome", orphan_outcome))
            .drop("parent_id")
        )
    return df.fillna("inserted", ["outcome"])
