"""Merge partial updates into patients and thresholds.

A request sets only the columns it lists, possibly to null. Applying requests in order is equivalent
to last-write-wins per column. That can be computed as an aggregate, so no single task has to
process all the requests for a row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.constraints import is_disallowed_value, collect_reasons, too_long
from labmart.functions.numbers import is_true
from labmart.schemas import PATIENTS, THRESHOLDS, Table
from labmart.session import run_concurrently
from labmart.sources import Transaction, trial_store

REJECTED_CHANGE_REQUESTS = "refused_change_requests"

UPDATABLE_COLUMNS = {
    PATIENTS: ("age", "sex", "segment"),
    THRESHOLDS: ("optimal_min", "optimal_max", "is_active"),
}


def filter_requests(requests: DataFrame, table: Table, op: str) -> DataFrame:
    return requests.filter((F.col("table_name") == table.name) & (F.col("op") == op))


def invalid_columns(table: Table) -> Column:
    """Return the columns a request would set to an invalid value, or null if there are none."""
    return collect_reasons(
        {
            name: _request_sets_column(name)
            & (
                is_disallowed_value(table[name], F.col(name))
                | too_long(table[name], F.col(name))
            )
            for name in UPDATABLE_COLUMNS[table]
        }
    )


def net_update_aggregates(table: Table) -> list[Column]:
    """Build aggregates that reduce a row's requests to ``new_<column>`` values and ``touched_at``.

    Only valid updates are included. Duplicates and arrival order do not affect the result.
    """
    is_valid_update = (F.col("op") == "update") & invalid_columns(table).isNull()
    latest_values = [
        F.max(
            F.when(
                is_valid_update & _request_sets_column(name),
                F.struct("changed_at", "change_id", name),
            )
        ).alias(f"new_{name}")
        for name in UPDATABLE_COLUMNS[table]
    ]
    return [
        *latest_values,
        F.max(F.when(is_valid_update, F.col("changed_at"))).alias("touched_at"),
    ]


def is_column_set(column: str) -> Column:
    """Return whether any request set the column, for a row joined to its net update."""
    return F.col(f"new_{column}").isNotNull()


def new_value(column: str) -> Column:
    """Return the latest value set for the column, for a row joined to its net update."""
    return F.col(f"new_{column}")[column]


def updated_columns(table: Table) -> dict[str, Column]:
    """Return the updated columns, including ``updated_at``, for a row joined to its net update."""
    columns = {
        name: F.when(is_column_set(name), new_value(name)).otherwise(F.col(name))
        for name in UPDATABLE_COLUMNS[table]
    }
    return columns | {"updated_at": F.coalesce("touched_at", "updated_at")}


def apply_updates(tx: Transaction, requests: DataFrame, table: Table) -> None:
    """Apply a table's update requests, quarantining any that are invalid or match no row.

    Only partitions that contain a target row are rewritten.
    """
    requests = filter_requests(requests, table, "update")
    net_updates = requests.groupBy(F.col("row_id").alias("id")).agg(
        *net_update_aggregates(table)
    )
    requested_ids = requests.selectExpr("row_id AS id")
    existing_ids = tx.lookup(table.name, requested_ids).select("id")
    rejected = (
        requests.distinct()
        .join(existing_ids, F.col("row_id") == F.col("id"), "left")
        .select(
            *requests.columns,
            invalid_columns(table).alias("invalid_columns"),
            F.col("id").isNull().alias("unknown_target"),
        )
        .filter(F.col("invalid_columns").isNotNull() | F.col("unknown_target"))
    )

    def merge_updates(df: DataFrame) -> DataFrame:
        return df.join(net_updates, "id", "left").withColumns(updated_columns(table))

    run_concurrently(
        tx.spark,
        lambda: tx.append(
            REJECTED_CHANGE_REQUESTS,
            tx.unseen(REJECTED_CHANGE_REQUESTS, rejected, "change_id"),
        ),
        lambda: tx.rewrite_matching(table.name, requested_ids, merge_updates),
    )


def apply_patient_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update requests and return each patient with its count of applied updates."""
    return _run_trial_updates(spark, data_dir, PATIENTS)


def apply_threshold_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update requests and return each threshold with its count of applied updates."""
    return _run_trial_updates(spark, data_dir, THRESHOLDS).select(
        "id",
        "name",
        "optimal_min",
        "optimal_max",
        "is_active",
        "version",
        "updated_at",
        "updates",
    )


def _request_sets_column(column: str) -> Column:
    return is_true(F.array_contains("set_columns", column))


def _run_trial_updates(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = trial_store(spark, data_dir)
    requests = store.read("change_requests")
    with store.transaction() as tx:
        apply_updates(tx, requests, table)
    update_counts = (
        filter_requests(requests, table, "update")
        .filter(invalid_columns(table).isNull())
        .groupBy(F.col("row_id").alias("id"))
        .agg(F.count_distinct("change_id").alias("updates"))
    )
    return (
        store.read(table.name).join(update_counts, "id", "left").fillna(0, ["updates"])
    )
