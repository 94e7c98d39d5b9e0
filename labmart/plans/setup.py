"""Create, seed and bootstrap a store."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.ingest.analyses import ingest
from labmart.operators.frames import union_all
from labmart.rules.editions import merge_catalog
from labmart.rules.recommendations import add_default_recommendations
from labmart.schemas import OPERATIONAL_TABLES, Table
from labmart.sources import Store, open_tables, trial_store
from labmart.sources.catalog import LAYERS
from labmart.sources.loading import load_tables
from labmart.warehouse.refresh import refresh
from labmart.warehouse.views import build_deficiency_view

log = logging.getLogger(__name__)


def seed(store: Store, catalog: DataFrame, submissions: DataFrame) -> DataFrame:
    """Load rules, default recommendations and analyses in a single transaction.

    Seeded analyses are scored against all thresholds, including inactive ones. Returns the before,
    added and after row counts for each operational table.
    """
    with store.transaction() as tx:
        merge_catalog(tx, catalog)
        add_default_recommendations(tx)
        ingest(tx, submissions, active_only=False)

    def summarize_row_counts(table: Table) -> DataFrame:
        existing_df = tx.before.read(table.name).select(F.lit(False).alias("added"))
        return existing_df.union(tx.added(table.name).select(F.lit(True))).agg(
            F.lit(table.name).alias("table_name"),
            F.count_if(~F.col("added")).alias("rows_before"),
            F.count_if("added").alias("rows_added"),
            F.count("*").alias("rows_after"),
        )

    return union_all(map(summarize_row_counts, OPERATIONAL_TABLES))


def bootstrap(
    store: Store, catalog: DataFrame, submissions: DataFrame, prefix: str = ""
) -> None:
    """Initialize an empty store and build a queryable warehouse.

    Every stage is idempotent, so rerunning is enough to recover from a failure.
    """
    store.serve(prefix)
    with store.transaction() as tx:
        merge_catalog(tx, catalog)
        add_default_recommendations(tx)
    with store.transaction() as tx:
        ingest(tx, submissions)
    with store.transaction() as tx:
        refresh(tx)
    log.info("The store at %s is ready.", store.root)


def create_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the catalog tables for both layers, and return each table's row count.

    Table creation runs both before and after the load to simulate a deployment restart.
    """
    store = trial_store(spark)
    prefix = generate_trial_prefix()
    store.serve(prefix)
    load_tables(store, open_tables(spark, data_dir))
    store.serve(prefix)

    def describe_table(layer: str, table: Table) -> DataFrame:
        df = spark.table(f"{prefix}{layer}.{table.name}")
        return df.agg(
            F.lit(layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(df.columns[0]).alias("key_column"),
            F.count("*").alias("row_count"),
        )

    return union_all(
        describe_table(layer, table)
        for layer, tables in LAYERS.items()
        for table in tables
    )


def seed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store from the rule catalog and submissions; return row counts per operational table."""
    store = trial_store(spark, data_dir)
    return seed(store, store.read("rule_catalog"), store.read("submissions"))


def bootstrap_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty store and its warehouse using only the rule catalog and submissions.

    Returns one row per measured biomarker, read from the committed star schema.
    """
    store = trial_store(spark)
    source_tables = open_tables(spark, data_dir)
    bootstrap(
        store,
        source_tables.read("rule_catalog"),
        source_tables.read("submissions"),
        generate_trial_prefix(),
    )
    snapshot = store.snapshot()
    measurements = snapshot.read("fact_biomarker_measurement")
    biomarkers = snapshot.read("dim_biomarker")
    patient_counts = (
        measurements.groupBy("biomarker_key")
        .agg(F.count_distinct("patient_key").alias("patients"))
        .join(biomarkers, "biomarker_key")
        .select(F.col("name").alias("biomarker"), "patients")
    )
    return (
        build_deficiency_view(measurements, biomarkers)
        .drop("red_flags")
        .join(patient_counts, "biomarker")
    )


def generate_trial_prefix() -> str:
    """Return a unique prefix for a trial store's catalog namespaces."""
    return f"trial_{uuid.uuid4().hex}_"
