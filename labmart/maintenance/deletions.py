"""Cascading deletes of rows and their dependent records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.maintenance.updates import filter_requests
from labmart.operators.frames import union_all
from labmart.operators.joins import broadcast_keys_if_small, without
from labmart.schemas import (
    DELETED_ROWS,
    PATIENTS,
    RECOMMENDATIONS,
    REPORTS,
    RESULTS,
    THRESHOLDS,
    Table,
)
from labmart.session import map_concurrently
from labmart.sources import Store, Tables, Transaction, trial_store
from labmart.sources.tables import FILE
from labmart.warehouse.population import get_measurements
from labmart.warehouse.refresh import refresh

PENDING_ERASURES = "unfinished_erasures"

# Each table is the parent of the next. Red-flag rules and results reference a biomarker by name
# only, so deleting its threshold does not cascade to them.
PATIENT_CASCADE = (PATIENTS, REPORTS, RESULTS)
THRESHOLD_CASCADE = (THRESHOLDS, RECOMMENDATIONS)

# Results and recommendations can only be deleted by cascade from their parent.
DELETABLE_TABLES = (PATIENTS, REPORTS, THRESHOLDS)

# Columns in landing, quarantine and job output tables that reference a stored row or patient.
ID_COLUMNS = ("id", "row_id")
PARENT_COLUMNS = ("patient_id", "report_id", "submission_id")
PSEUDONYM_COLUMNS = ("pseudonym", "patient_ref")


def cascade_delete(
    tx: Transaction,
    requests: DataFrame,
    cascade: Sequence[Table],
    already_gone: DataFrame | None = None,
) -> None:
    """Delete the rows targeted by delete requests, and their descendants along ``cascade``.

    Each deleted row's table, id and ``cause`` (``requested`` or ``cascade``) are logged to
    ``deleted_rows``. Descendants of the ids in ``already_gone`` are also deleted. Each table's ids
    are scanned once, and only partitions with matching rows are rewritten.
    """
    rows_to_delete: dict[str, DataFrame] = {}
    keys_by_table: dict[str, dict[str, DataFrame]] = {}
    for table in cascade:
        keys_by_cause = keys_by_table[table.name] = {}
        if table in DELETABLE_TABLES:
            keys_by_cause["requested"] = filter_requests(
                requests, table, "delete"
            ).selectExpr("row_id AS id")
        for link in table.links:
            parents = (
                ids
                for ids in (rows_to_delete[link.parent], already_gone)
                if ids is not None
            )
            keys_by_cause["cascade"] = union_all(
                ids.select(F.col("id").alias(link.name)) for ids in parents
            )
        rows_to_delete[table.name] = tx.stage(
            _find_rows_to_delete(tx, table, keys_by_cause)
        )

    def delete_from_table(name: str) -> None:
        # Anti-join child rows on their parent ids, a much smaller key set than their own ids.
        tx.rewrite(
            name,
            rows_to_delete[name],
            lambda df: reduce(without, keys_by_table[name].values(), df),
        )

    deletion_log = union_all(rows_to_delete.values()).drop(FILE)
    tx.create(DELETED_ROWS, like=deletion_log)
    if not deletion_log.isEmpty():
        tx.append(DELETED_ROWS, deletion_log)
        map_concurrently(tx.spark, delete_from_table, rows_to_delete)


def erase_rows(tx: Transaction, requests: DataFrame) -> None:
    """Erase the requested patients and reports from the operational and auxiliary tables.

    Also completes the erasures in ``unfinished_erasures``, where only the patient row was deleted.
    """
    patients = tx.read("patients").select("id", "pseudonym")
    pending = (
        tx.read(PENDING_ERASURES) if tx.has(PENDING_ERASURES) else patients.limit(0)
    )
    cascade_delete(tx, requests, PATIENT_CASCADE, already_gone=pending)
    deleted_ids = tx.added(DELETED_ROWS).select("id").union(pending.select("id"))
    auxiliary_tables = tx.schemas.keys() - {DELETED_ROWS}
    if not auxiliary_tables or deleted_ids.isEmpty():
        return
    erased_patients = patients.join(
        broadcast_keys_if_small(deleted_ids), "id", "left_semi"
    )
    pseudonyms = tx.stage(erased_patients.union(pending).select("pseudonym"))
    parents = tx.added(DELETED_ROWS).filter(F.col("table_name") != RESULTS.name)
    keys_by_column = {
        **dict.fromkeys(ID_COLUMNS, deleted_ids),
        **dict.fromkeys(
            PARENT_COLUMNS, parents.select("id").union(pending.select("id"))
        ),
        **dict.fromkeys(PSEUDONYM_COLUMNS, pseudonyms),
    }

    def erase_from_table(table: str) -> None:
        rows = tx.located(table)
        if key_dfs := [
            keys_by_column[column].toDF(column)
            for column in rows.columns
            if column in keys_by_column
        ]:
            matches = (
                rows.join(broadcast_keys_if_small(keys), keys.columns, "left_semi")
                for keys in key_dfs
            )
            tx.rewrite(
                table, union_all(matches), lambda df: reduce(without, key_dfs, df)
            )

    map_concurrently(tx.spark, erase_from_table, auxiliary_tables)


def erase(store: Store, requests: DataFrame) -> DataFrame:
    """Atomically erase patients and reports from all tables and return the deleted row ids.

    Older table versions written by this ``store`` are purged. Versions from earlier runs are
    listed by ``Store.superseded`` and must be removed for the erasure to be complete.
    """
    with store.transaction() as tx:
        erase_rows(tx, requests)
        refresh(tx)
    store.purge()
    return tx.added(DELETED_ROWS)


def threshold_deletion_impact(before: Tables, after: Tables) -> DataFrame:
    """Report rows deleted, rows remaining and fact rows lost for each threshold in ``before``."""

    def count_by(
        df: DataFrame, group_col: str, key_alias: str, count_alias: str
    ) -> DataFrame:
        return df.groupBy(F.col(group_col).alias(key_alias)).agg(
            F.count("*").alias(count_alias)
        )

    counts_by_id = [
        count_by(after.read("biomarker_thresholds"), "id", "id", "kept"),
        count_by(before.read("recommendations"), "biomarker_id", "id", "advice_before"),
        count_by(
            after.read("recommendations"), "biomarker_id", "id", "recommendations_left"
        ),
    ]
    counts_by_name = [
        count_by(after.read("red_flag_thresholds"), "biomarker_name", "name", "rules"),
        count_by(
            after.read("biomarker_results"), "biomarker_name", "name", "results_left"
        ),
        count_by(get_measurements(before), "biomarker", "name", "facts"),
    ]
    report = before.read("biomarker_thresholds").select("id", "name")
    for counts in (*counts_by_id, *counts_by_name):
        report = report.join(counts, counts.columns[0], "left")
    is_deleted = F.col("kept") == 0
    return report.fillna(0).select(
        "name",
        is_deleted.alias("deleted"),
        (F.col("advice_before") - F.col("recommendations_left")).alias(
            "recommendations_removed"
        ),
        "recommendations_left",
        (F.col("rules") > 0).alias("has_red_flag_rule"),
        "results_left",
        F.when(is_deleted, F.col("facts")).otherwise(0).alias("facts_lost"),
    )


def erase_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return every row deleted, directly or by cascade."""
    store = trial_store(spark, data_dir)
    return erase(store, store.read("change_requests"))


def retire_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply threshold deletes and report each threshold's impact on recommendations and facts."""
    store = trial_store(spark, data_dir)
    with store.transaction() as tx:
        cascade_delete(tx, tx.read("change_requests"), THRESHOLD_CASCADE)
    return threshold_deletion_impact(tx.before, store.snapshot())


def _find_rows_to_delete(
    tx: Transaction, table: Table, keys_by_cause: dict[str, DataFrame]
) -> DataFrame:
    """Return the id, file and first matching ``cause`` of each row that matches a delete key."""
    partitions = {
        partition
        for keys in keys_by_cause.values()
        for partition in tx.folders_for(table.name, keys)
    }
    rows = tx.located(table.name, sorted(partitions))
    for cause, keys in keys_by_cause.items():
        tagged_keys = broadcast_keys_if_small(keys.withColumn(cause, F.lit(cause)))
        rows = rows.join(tagged_keys, keys.columns, "left")
    cause = F.coalesce(*keys_by_cause)
    output_cols = (
        F.lit(table.name).alias("table_name"),
        "id",
        cause.alias("cause"),
        FILE,
    )
    return rows.filter(cause.isNotNull()).select(*output_cols)
