"""Full refresh of the star schema from the operational tables."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.operators.frames import union_all
from labmart.operators.integrity import check_keys
from labmart.operators.joins import broadcast_if_small
from labmart.schemas import TABLES, WAREHOUSE_TABLES, Table
from labmart.session import map_concurrently
from labmart.sources import Tables, Transaction, trial_store
from labmart.warehouse import star
from labmart.warehouse.increments import reset_last_key, prune_pending_results

log = logging.getLogger(__name__)

# Tables within a stage are written concurrently. Later stages join against the written output.
BUILD_STAGES = (
    ("dim_date", "dim_patient", "dim_biomarker", "dim_lab"),
    ("fact_analysis",),
    ("fact_biomarker_measurement",),
)


class StarIntegrityError(RuntimeError):
    """The new star schema has duplicate keys or orphaned facts and must not be published."""


def rebuild_tables(tx: Transaction, names: Collection[str]) -> None:
    """Rebuild the named tables. Surrogate keys are reset, so include any dependent fact tables."""

    def rebuild_table(name: str) -> None:
        tx.replace(
            name, star.build_table(tx, name), spread=name in star.PREPARTITIONED_TABLES
        )
        reset_last_key(tx, name)

    for stage in BUILD_STAGES:
        map_concurrently(
            tx.spark, rebuild_table, [name for name in stage if name in names]
        )


def refresh(tx: Transaction) -> dict[str, int]:
    """Rebuild the star schema, validate primary and foreign keys, and return table row counts."""
    rebuild_tables(tx, star.TABLE_BUILDERS)
    prune_pending_results(tx)
    checks = check_keys(tx, WAREHOUSE_TABLES).collect()
    failed_rules = [
        f"{r.table_name}.{r.column_name} ({r.rule})" for r in checks if r.violations
    ]
    if failed_rules:
        raise StarIntegrityError(f"Rules broken: {', '.join(failed_rules)}.")
    row_counts = {
        r.table_name: r.checked
        for r in checks
        if r.column_name == TABLES[r.table_name].key
    }
    log.info("Warehouse rows written: %s", row_counts)
    return row_counts


def summarize_keys(tables: Tables) -> DataFrame:
    """Return the row count, key statistics and number of null lab keys per warehouse table."""

    def summarize_table(table: Table) -> DataFrame:
        is_missing_lab = F.col("lab_key").isNull() if table.links else F.lit(False)
        return tables.read(table.name).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.key).alias("distinct_keys"),
            F.min(table.key).cast("bigint").alias("min_key"),
            F.max(table.key).cast("bigint").alias("max_key"),
            F.count_if(is_missing_lab).alias("rows_without_lab"),
        )

    return union_all(map(summarize_table, WAREHOUSE_TABLES))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the row count and key range of each table.

    The refresh runs twice to expose any rows or keys carried over between runs.
    """
    store = trial_store(spark, data_dir)
    for _ in range(2):
        with store.transaction() as tx:
            refresh(tx)
    store.purge()
    return summarize_keys(store.snapshot())


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``dim_date`` with one row of calendar attributes per test date."""
    return _run_trial_rebuild(spark, data_dir, ["dim_date"]).read("dim_date")


def build_dim_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``dim_lab`` with one row and surrogate key per distinct spelling of a lab name."""
    return _run_trial_rebuild(spark, data_dir, ["dim_lab"]).read("dim_lab")


def build_dim_biomarker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``dim_biomarker`` with one row and surrogate key per threshold, active or not."""
    return _run_trial_rebuild(spark, data_dir, ["dim_biomarker"]).read("dim_biomarker")


def build_dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``dim_patient`` with one row and surrogate key per patient, omitting the exact age."""
    return _run_trial_rebuild(spark, data_dir, ["dim_patient"]).read("dim_patient")


def build_fact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fact_analysis`` and return it joined to the patient and lab dimensions."""
    tables = _run_trial_rebuild(
        spark, data_dir, ["dim_date", "dim_patient", "dim_lab", "fact_analysis"]
    )
    fact = tables.read("fact_analysis")
    keys = fact.columns[:5]
    measures = fact.columns[5:]
    return _with_patient_and_lab(fact, tables).select(
        *keys, "patient_uuid", "lab_name", *measures
    )


def build_fact_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fact_biomarker_measurement`` and return it with its dimensions' natural keys."""
    tables = _run_trial_rebuild(spark, data_dir, star.TABLE_BUILDERS)
    fact = tables.read("fact_biomarker_measurement")
    names = tables.read("dim_biomarker").select(
        "biomarker_key", F.col("name").alias("biomarker")
    )
    keys = ["measurement_key", "analysis_uuid", "date_key"]
    measures = fact.columns[fact.columns.index("value") :]
    return (
        _with_patient_and_lab(fact, tables)
        .join(broadcast_if_small(names), "biomarker_key")
        .select(*keys, "patient_uuid", "biomarker", "lab_name", *measures)
    )


def _run_trial_rebuild(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> Tables:
    store = trial_store(spark, data_dir)
    with store.transaction() as tx:
        rebuild_tables(tx, names)
    return store.snapshot()


def _with_patient_and_lab(fact: DataFrame, tables: Tables) -> DataFrame:
    labs = broadcast_if_small(tables.read("dim_lab"))
    return fact.join(tables.read("dim_patient"), "patient_key").join(
        labs, "lab_key", "left"
    )
