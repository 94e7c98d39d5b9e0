"""Pipelines that exercise SQL catalog access and concurrent writes to a store."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.dates import SECONDS_PER_HOUR, floor_period
from labmart.ingest.analyses import ingest
from labmart.maintenance.deletions import erase_rows
from labmart.monitoring.volumes import record_gauges
from labmart.operators.frames import create_small_df, union_all
from labmart.plans.setup import generate_trial_prefix
from labmart.sources import Tables, Transaction, open_tables, trial_store
from labmart.sources.loading import load_tables
from labmart.warehouse.refresh import refresh

# Aggregate expression per table or view, used to reconcile SQL results with the committed data.
CONTROL_TOTALS = {
    "oltp.patients": "count(*)",
    "oltp.analysis_reports": "count(*)",
    "oltp.biomarker_results": "count(*)",
    "warehouse.fact_analysis": "count(*)",
    "warehouse.fact_biomarker_measurement": "count(*)",
    "warehouse.vw_deficiency_frequency": "coalesce(sum(measurements), 0)",
}


def compute_catalog_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Query the SQL catalog for the control ``total`` of each ``object_name``."""
    return union_all(
        spark.table(prefix + name).selectExpr(
            f"'{name.partition('.')[2]}' AS object_name", f"{agg_expr} AS total"
        )
        for name, agg_expr in CONTROL_TOTALS.items()
    )


def serve_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals another session reads after each of load, ingest, erase and purge."""
    store = trial_store(spark)
    source_tables = open_tables(spark, data_dir)
    prefix = generate_trial_prefix()
    store.serve(prefix)

    def load_and_refresh() -> None:
        load_tables(store, source_tables)
        store.run(refresh)

    def erase_and_refresh(tx: Transaction) -> None:
        erase_rows(tx, source_tables.read("change_requests"))
        refresh(tx)

    stages = {
        "loaded": load_and_refresh,
        "ingested": lambda: store.run(
            lambda tx: ingest(tx, source_tables.read("submissions"))
        ),
        "erased": lambda: store.run(erase_and_refresh),
        "purged": store.purge,
    }
    reader_session = spark.newSession()
    stage_totals = []
    for stage_name, stage in stages.items():
        stage()
        stage_totals += [
            (stage_name, *row)
            for row in compute_catalog_totals(reader_session, prefix).collect()
        ]
    return create_small_df(
        spark, stage_totals, "stage string, object_name string, total bigint"
    )


def patient_volumes(tables: Tables, baseline: Tables) -> DataFrame:
    """Return report and result counts per patient, flagging patients added since ``baseline``."""
    result_counts = (
        tables.read("biomarker_results").groupBy(F.col("report_id").alias("id")).count()
    )
    patient_counts = (
        tables.read("analysis_reports")
        .join(result_counts, "id", "left")
        .groupBy(F.col("patient_id").alias("id"))
        .agg(F.count("*").alias("reports"), F.sum("count").alias("results"))
    )
    all_patients = union_all(
        source.read("patients").withColumn("is_new", F.lit(is_new))
        for source, is_new in ((baseline, False), (tables.since(baseline), True))
    )
    joined_df = all_patients.join(patient_counts, "id", "left").fillna(0)
    return joined_df.select("pseudonym", "is_new", "reports", "results")


def ingest_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two ingest writers and a gauge scrape concurrently, then return per-patient counts.

    Submissions are split between the writers by even or odd hour of receipt. The writer that
    finishes second is retried on top of the first one's commit, so a new patient who appears in
    both batches is inserted only once.
    """

    def scrape_gauges(tx: Transaction) -> None:
        record_gauges(tx, datetime.now(UTC))

    def ingest_shard(tx: Transaction, shard: int) -> None:
        hour = floor_period(F.col("received_at"), SECONDS_PER_HOUR)
        ingest(tx, tx.read("submissions").filter(F.pmod(hour, F.lit(2)) == shard))
        scrape_gauges(tx)

    store = trial_store(spark, data_dir)
    baseline = store.snapshot()
    store.run_together(
        [partial(ingest_shard, shard=0), partial(ingest_shard, shard=1), scrape_gauges]
    )
    return patient_volumes(store.snapshot(), baseline)
