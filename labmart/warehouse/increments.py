"""Append-only incremental loads that keep the star schema current between full refreshes.

Existing surrogate keys never change and fact files are never rewritten. Updating or deleting rows
that are already in the star schema requires a full refresh.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.files import estimate_input_bytes
from labmart.operators.joins import (
    SMALL_BYTES,
    broadcast_keys_if_small,
    prefilter_by_keys,
)
from labmart.schemas import DELETED_ROWS, FACT_MEASUREMENT, RESULTS, TABLES
from labmart.session import map_concurrently
from labmart.sources import Transaction
from labmart.sources.tables import with_file_position
from labmart.warehouse import star

PENDING_RESULTS_TABLE = "results_awaiting_report"
SKIPPED_REPORTS_TABLE = "reports_without_patient"


def merge_incremental_load(
    tx: Transaction, reports: DataFrame, results: DataFrame
) -> None:
    """Merge a batch of reports and results into the star schema.

    Rows are deduplicated by id, so batches can arrive out of order, overlap or be replayed, even
    after a refresh or an erasure. Results that arrive before their report are buffered in
    ``results_awaiting_report``.
    """
    tx.create(PENDING_RESULTS_TABLE, like=results.select(RESULTS.columns))
    tx.create(SKIPPED_REPORTS_TABLE, like=results.select("report_id"))
    results = results.select(RESULTS.columns).unionByName(
        tx.read(PENDING_RESULTS_TABLE)
    )
    reports, results = map_concurrently(
        tx.spark, lambda df: _stage_distinct_rows(tx, df), [reports, results]
    )
    result_report_ids = tx.stage(results.select("report_id").distinct())
    referenced_ids = reports.select("id").union(result_report_ids).toDF("analysis_uuid")
    existing_analyses = tx.stage(
        tx.lookup("fact_analysis", referenced_ids)
        .join(referenced_ids, "analysis_uuid", "left_semi")
        .select(star.ANALYSIS_KEY_COLUMNS)
    )
    _load_dimensions(tx, reports)
    analyses = _load_analysis_facts(tx, reports, existing_analyses)
    _load_measurement_facts(tx, results, existing_analyses, analyses)
    _buffer_early_results(tx, results, result_report_ids, analyses)


def prune_pending_results(tx: Transaction) -> None:
    """After a full refresh, drop the buffered results whose reports the refresh has processed."""
    if tx.has(PENDING_RESULTS_TABLE):
        report_ids = tx.read("analysis_reports").select(F.col("id").alias("report_id"))
        tx.replace(
            PENDING_RESULTS_TABLE,
            tx.read(PENDING_RESULTS_TABLE).join(report_ids, "report_id", "left_anti"),
        )


def reset_last_key(tx: Transaction, table: str) -> None:
    """Reset a rebuilt table's surrogate key high-water mark so the next load recomputes it."""
    tx.progress[_last_key_state_name(table)] = 0


def _last_key_state_name(table: str) -> str:
    return f"warehouse/last_key/{table}"


def _stage_distinct_rows(tx: Transaction, df: DataFrame) -> DataFrame:
    """Drop erased rows and deduplicate, using an id hash to find candidate duplicates first."""
    staged_df = tx.stage(tx.unseen(DELETED_ROWS, df, "id"))
    id_hash = F.xxhash64("id")
    hash_counts = staged_df.groupBy(id_hash.alias("_hash")).count()
    duplicate_hashes = tx.stage(hash_counts.filter("count > 1").select("_hash"))
    if duplicate_hashes.isEmpty():
        return staged_df
    if estimate_input_bytes(duplicate_hashes) > SMALL_BYTES:
        return tx.stage(staged_df.distinct())
    unique_rows, candidate_duplicates = (
        staged_df.join(
            F.broadcast(duplicate_hashes), id_hash == F.col("_hash"), join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    return tx.stage(unique_rows.union(candidate_duplicates.distinct()))


def _append_with_keys(
    tx: Transaction, table: str, assign_keys: star.KeyAssigner
) -> DataFrame:
    """Append rows with surrogate keys above the high-water mark, advance it and return the rows."""
    state_name = _last_key_state_name(table)
    max_key = F.max(TABLES[table].key)
    last_key = (tx.before.progress | tx.progress).get(state_name)
    last_key = last_key or tx.read(table).agg(max_key).first()[0] or 0
    num_existing_paths = len(tx.paths.get(table, []))
    tx.append(table, assign_keys(last_key), spread=table in star.PREPARTITIONED_TABLES)
    appended_rows = tx.read(table, tx.paths[table][num_existing_paths:])
    tx.progress[state_name] = appended_rows.agg(max_key).first()[0] or last_key
    return appended_rows


def _load_dimensions(tx: Transaction, reports: DataFrame) -> None:
    candidates = {
        "dim_date": star.dim_date(reports),
        "dim_lab": star.dim_lab(reports),
        "dim_patient": star.dim_patient(tx.unread("patients", "warehouse/increments")),
        "dim_biomarker": star.dim_biomarker(tx.read("biomarker_thresholds")),
    }

    def insert_new_rows(table: str) -> None:
        new_rows = tx.stage(
            tx.unseen(table, candidates[table], star.NATURAL_KEYS[table])
        )
        if not (tx.has(table) and new_rows.isEmpty()):
            _append_with_keys(tx, table, partial(star.with_keys, table, new_rows))

    map_concurrently(tx.spark, insert_new_rows, candidates)


def _load_analysis_facts(
    tx: Transaction, reports: DataFrame, existing_analyses: DataFrame
) -> DataFrame:
    """Load reports of known patients. Mark the rest as skipped so their results aren't buffered."""
    reports = reports.withColumnsRenamed(
        {"id": "analysis_uuid", "patient_id": "patient_uuid"}
    )
    new_reports = reports.join(existing_analyses, "analysis_uuid", "left_anti")
    patients = tx.lookup("dim_patient", reports.select("patient_uuid"))
    new_facts = tx.stage(star.fact_analysis(new_reports, patients, tx.read("dim_lab")))
    appended_facts = _append_with_keys(
        tx, "fact_analysis", partial(star.with_keys, "fact_analysis", new_facts)
    )
    skipped_ids = new_reports.join(new_facts, "analysis_uuid", "left_anti").select(
        "analysis_uuid"
    )
    tx.append(
        SKIPPED_REPORTS_TABLE,
        tx.unseen(SKIPPED_REPORTS_TABLE, skipped_ids.toDF("report_id"), "report_id"),
    )
    return existing_analyses.union(appended_facts.select(star.ANALYSIS_KEY_COLUMNS))


def _load_measurement_facts(
    tx: Transaction,
    results: DataFrame,
    existing_analyses: DataFrame,
    analyses: DataFrame,
) -> None:
    # A result can only exist already if its report was loaded earlier, so scan just those months.
    fact_table = FACT_MEASUREMENT.name
    existing_results = prefilter_by_keys(
        tx.read(
            fact_table, tx.folders_for(fact_table, existing_analyses), bookkeeping=True
        ),
        existing_analyses.select("analysis_uuid"),
    ).selectExpr("analysis_uuid AS report_id", "result_hash")
    new_results = with_file_position(results).withColumn(
        "result_hash", star.result_hash()
    )
    new_results = new_results.join(
        existing_results, existing_results.columns, "left_anti"
    )
    biomarkers = tx.read("dim_biomarker")
    _append_with_keys(
        tx,
        fact_table,
        partial(star.numbered_measurements, new_results, analyses, biomarkers),
    )


def _buffer_early_results(
    tx: Transaction, results: DataFrame, report_ids: DataFrame, analyses: DataFrame
) -> None:
    # Few reports are still pending, so finding their ids first avoids reshuffling the results.
    loaded_ids = analyses.selectExpr("analysis_uuid AS report_id")
    pending_ids = tx.stage(report_ids.join(loaded_ids, "report_id", "anti"))
    pending_ids = broadcast_keys_if_small(
        tx.unseen(SKIPPED_REPORTS_TABLE, pending_ids, "report_id")
    )
    tx.replace(
        PENDING_RESULTS_TABLE, results.join(pending_ids, "report_id", "left_semi")
    )
