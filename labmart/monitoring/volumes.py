"""Current and historical row counts for the store and the warehouse."""

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.dates import (
    SECONDS_PER_DAY,
    floor_period,
    ceil_period,
    period_start,
)
from labmart.monitoring.samples import TICK_SECONDS, get_latest_values
from labmart.operators.frames import union_all
from labmart.operators.sequences import with_running_sums
from labmart.sources import Tables, Transaction, open_tables, trial_store
from labmart.warehouse.sizes import FACT_SIZE_FUNCTIONS

log = logging.getLogger(__name__)

GAUGE_SAMPLES_TABLE = "gauge_samples"
RUNNING_VOLUMES_TABLE = "running_volumes"

# Maps each volume to the table whose rows it counts.
VOLUME_SOURCE_TABLES = {
    "patients": "patients",
    "analyses": "analysis_reports",
    "flagged_analyses": "analysis_reports",
    "biomarker_results": "biomarker_results",
    "warehouse_facts": "fact_analysis",
    "warehouse_measurements": "fact_biomarker_measurement",
}

# Maps each gauge to its source column. The API and the database exporter use different gauge names.
GAUGE_TO_VOLUME = {
    "oltp_patients_total": "patients",
    "oltp_analyses_total": "analyses",
    "oltp_biomarker_results_total": "biomarker_results",
    "warehouse_fact_rows_total": "warehouse_facts",
    "redflag_rate": "flagged_share",
    "oltp_patients": "patients",
    "oltp_analyses": "analyses",
    "oltp_biomarker_results": "biomarker_results",
    "oltp_analyses_with_red_flags": "flagged_analyses",
    "warehouse_fact_analysis_rows": "warehouse_facts",
    "warehouse_fact_measurement_rows": "warehouse_measurements",
}


def count_volumes(
    tables: Tables, volumes: Collection[str], as_refreshed: bool = False
) -> DataFrame:
    """Return one row with a count for each of ``volumes``, computed in a single job.

    Fact tables are counted as published or, with ``as_refreshed``, as if they were refreshed now.
    """

    def build_partial_counts(volume: str) -> DataFrame:
        table = VOLUME_SOURCE_TABLES[volume]
        if as_refreshed and table in FACT_SIZE_FUNCTIONS:
            return FACT_SIZE_FUNCTIONS[table](tables).selectExpr(
                f"'{volume}' AS volume", "size"
            )
        df = tables.read(table)
        if volume == "flagged_analyses":
            df = df.filter("has_red_flags")
        return df.selectExpr(f"'{volume}' AS volume", "1L AS size")

    sum_exprs = [
        f"coalesce(sum(size) FILTER (WHERE volume = '{v}'), 0) AS {v}" for v in volumes
    ]
    return union_all(map(build_partial_counts, volumes)).selectExpr(*sum_exprs)


def build_gauge_samples(volumes: DataFrame, ts: datetime) -> DataFrame:
    """Unpivot the volumes row to one sample per gauge. An empty store has a red-flag rate of 0."""
    red_flag_rate = F.coalesce(F.try_divide("flagged_analyses", "analyses"), F.lit(0))
    return (
        volumes.withColumn("flagged_share", red_flag_rate)
        .selectExpr(
            *(
                f"double({column}) AS {gauge}"
                for gauge, column in GAUGE_TO_VOLUME.items()
            )
        )
        .unpivot([], None, "metric", "value")
        .withColumn("ts", F.lit(ts))
    )


def record_gauges(tx: Transaction, ts: datetime, as_refreshed: bool = False) -> None:
    """Append a sample of every gauge at ``ts``.

    If the tables cannot be read, the previous values are carried forward so that a transient
    failure does not look like data loss. If there are no previous values, the error is re-raised.
    """
    try:
        tx.append(
            GAUGE_SAMPLES_TABLE,
            build_gauge_samples(
                count_volumes(tx, VOLUME_SOURCE_TABLES, as_refreshed), ts
            ),
        )
    except (PySparkException, Py4JJavaError) as error:
        if not tx.has(GAUGE_SAMPLES_TABLE):
            raise
        log.warning(
            "The store cannot be read, so the gauges keep their values: %s", error
        )
        previous_values = get_latest_values(tx.read(GAUGE_SAMPLES_TABLE))
        tx.append(
            GAUGE_SAMPLES_TABLE,
            previous_values.select("metric", "value", F.lit(ts).alias("ts")),
        )


def record_gauges_incrementally(tx: Transaction, ts: datetime) -> None:
    """Append a sample of every gauge. The transaction must have been append-only up to this point.

    If the running counts were updated in the store's latest version, only the new rows are counted.
    If another job has committed since, the whole store is recounted.
    """
    if tx.before.progress.get(RUNNING_VOLUMES_TABLE) == tx.before.version:
        combined_counts = count_volumes(
            tx.since(tx.before), VOLUME_SOURCE_TABLES
        ).union(tx.read(RUNNING_VOLUMES_TABLE))
        volumes = combined_counts.agg(
            *(F.sum(volume).alias(volume) for volume in VOLUME_SOURCE_TABLES)
        )
    else:
        volumes = count_volumes(tx, VOLUME_SOURCE_TABLES)
    tx.claim(RUNNING_VOLUMES_TABLE, tx.before.version + 1)
    tx.replace(RUNNING_VOLUMES_TABLE, volumes)
    tx.append(
        GAUGE_SAMPLES_TABLE, build_gauge_samples(tx.read(RUNNING_VOLUMES_TABLE), ts)
    )


def ingestion_history(reports: DataFrame) -> DataFrame:
    """Compute running totals of reports and flagged biomarkers at each tick with new reports."""
    counters = ["ingestions", "red_flags"]
    counts_per_tick = (
        reports.filter(F.col("created_at").isNotNull())
        .groupBy(
            period_start(
                ceil_period(F.col("created_at"), TICK_SECONDS), TICK_SECONDS
            ).alias("ts")
        )
        .agg(
            F.count("*").alias("ingestions"),
            F.sum(F.coalesce("red_flag_count", F.lit(0))).alias("red_flags"),
        )
    )
    totals = with_running_sums(
        counts_per_tick,
        [],
        "ts",
        floor_period(F.col("ts"), 7 * SECONDS_PER_DAY),
        counters,
    )
    return totals.select(
        "ts", *(F.col(f"{name}_so_far").alias(name) for name in counters)
    )


def platform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting patients, analyses, results and the facts a refresh would load."""
    summary_volumes = ["patients", "analyses", "biomarker_results", "warehouse_facts"]
    return count_volumes(
        open_tables(spark, data_dir), summary_volumes, as_refreshed=True
    )


def scrape_store_gauges(
    spark: SparkSession, data_dir: str, ts: datetime = datetime(2026, 3, 1, tzinfo=UTC)
) -> DataFrame:
    """Record and return one sample per gauge at ``ts``, counting fact tables as if refreshed."""
    with trial_store(spark, data_dir).transaction() as tx:
        record_gauges(tx, ts, as_refreshed=True)
    return tx.added(GAUGE_SAMPLES_TABLE)


def ingest_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the ingestion and red-flag counters from stored reports, without resets."""
    return ingestion_history(open_tables(spark, data_dir).read("analysis_reports"))
