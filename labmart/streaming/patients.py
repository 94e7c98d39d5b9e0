"""Apply out-of-order change requests to the patients table and the patient dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmart.functions.identifiers import derive_uuid
from labmart.functions.numbers import is_true
from labmart.functions.scoring import age_band
from labmart.maintenance.deletions import PENDING_ERASURES
from labmart.maintenance.updates import (
    is_column_set,
    net_update_aggregates,
    new_value,
    updated_columns,
)
from labmart.operators.joins import broadcast_keys_if_small
from labmart.schemas import PATIENTS
from labmart.session import run_concurrently
from labmart.sources import Store, Transaction
from labmart.sources.feeds import commit_batches, read_feed
from labmart.sources.tables import FILE
from labmart.streaming.replay import replay_on_trial_store
from labmart.warehouse.refresh import rebuild_tables


def live_patient_changes(store: Store, inbox: str) -> DataStreamWriter:
    """Merge updates and erasures into ``patients`` and ``dim_patient``, preserving surrogate keys.

    Streaming state holds each patient's net change, so a late update cannot overwrite a newer one
    or restore an erased patient. Rewriting all results is too expensive for a micro-batch, so
    erased patients are recorded in ``unfinished_erasures`` and the next erasure job deletes their
    remaining data. If the star schema has fact tables, an erased patient's surrogate key is
    retained in an anonymised dimension row until then.
    """
    with store.transaction() as tx:
        if not tx.has("dim_patient"):
            rebuild_tables(tx, ["dim_patient"])
    changes = (
        read_feed(store.spark, inbox, "change_requests")
        .filter(F.col("table_name") == PATIENTS.name)
        .groupBy("row_id")
        .agg(
            *net_update_aggregates(PATIENTS),
            F.bool_or(F.col("op") == "delete").alias("erased")
        )
    )
    return commit_batches(store, "patient_changes", changes, _merge_changes)


def stream_patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes as a stream and return the remaining patients with their age band."""
    tables = replay_on_trial_store(
        spark, data_dir, live_patient_changes, "change_requests"
    )
    age_bands = tables.read("dim_patient").select(
        F.col("patient_uuid").alias("id"), "age_band"
    )
    patients = tables.read("patients").join(age_bands, "id", "left")
    return patients.select(
        "id", "pseudonym", "age", "sex", "segment", "age_band", "updated_at"
    )


def _merge_changes(tx: Transaction, changes: DataFrame) -> None:
    changes = tx.stage(changes)
    changed_ids = changes.selectExpr("row_id AS id")
    is_erased = is_true(F.col("erased"))

    def join_changes(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(changes, F.col(join_key) == F.col("row_id"), "left")

    def update_patients(df: DataFrame) -> DataFrame:
        return (
            join_changes(df, "id")
            .filter(~is_erased)
            .withColumns(updated_columns(PATIENTS))
        )

    def update_dimension(df: DataFrame) -> DataFrame:
        updated_df = _update_dimension_attributes(
            join_changes(df, "patient_uuid"), is_erased
        )
        return updated_df if tx.has("fact_analysis") else updated_df.filter(~is_erased)

    if changes.isEmpty():
        return
    target_rows = tx.located("patients").join(
        broadcast_keys_if_small(changed_ids), "id", "left_semi"
    )
    target_rows = tx.stage(target_rows.select("id", "pseudonym", FILE))
    pending_erasures = (
        join_changes(target_rows, "id").filter(is_erased).select("id", "pseudonym")
    )
    run_concurrently(
        tx.spark,
        lambda: tx.append(PENDING_ERASURES, pending_erasures),
        lambda: tx.rewrite("patients", target_rows, update_patients),
        lambda: tx.rewrite_matching(
            "dim_patient", changed_ids.toDF("patient_uuid"), update_dimension
        ),
    )


def _update_dimension_attributes(dimension: DataFrame, is_erased: Column) -> DataFrame:
    updated_values = updated_columns(PATIENTS)
    new_age_band = F.when(is_column_set("age"), age_band(new_value("age"))).otherwise(
        F.col("age_band")
    )
    attributes = {"pseudonym": F.col("pseudonym"), "age_band": new_age_band}
    attributes |= {name: updated_values[name] for name in ("sex", "segment")}
    placeholder_uuid = derive_uuid("erased", F.col("patient_key"))
    return dimension.withColumns(
        {name: F.when(~is_erased, value) for name, value in attributes.items()}
        | {
            "patient_uuid": F.when(is_erased, placeholder_uuid).otherwise(
                F.col("patient_uuid")
            )
        }
    )
