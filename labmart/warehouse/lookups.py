"""Look up measurements by date range, patient or report without a full table scan."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.dates import date_key
from labmart.operators.frames import union_all
from labmart.operators.joins import broadcast_keys_if_small, broadcast_if_small
from labmart.schemas import FACT_MEASUREMENT
from labmart.sources import Tables, open_tables, trial_store
from labmart.sources.loading import load_tables
from labmart.warehouse.refresh import refresh

OUTPUT_COLUMNS = (
    "report_id",
    "patient_id",
    "report_date",
    "lab_name",
    "biomarker",
    "value",
)


def get_measurements_between(
    tables: Tables, start_date: date, end_date: date
) -> DataFrame:
    """Return measurements in an inclusive date range, reading only its monthly partitions."""
    in_date_range = F.col("date_key").between(
        date_key(F.lit(start_date)), date_key(F.lit(end_date))
    )
    dates = tables.read("dim_date").filter(in_date_range)
    partitions = tables.folders_for(FACT_MEASUREMENT.name, dates)
    column_renames = {
        "analysis_uuid": "report_id",
        "patient_uuid": "patient_id",
        "full_date": "report_date",
        "name": "biomarker",
    }
    return (
        tables.read(FACT_MEASUREMENT.name, partitions)
        .filter(in_date_range)
        .join(broadcast_if_small(dates), "date_key")
        .join(broadcast_if_small(tables.read("dim_biomarker")), "biomarker_key")
        .join(broadcast_if_small(tables.read("dim_lab")), "lab_key", "left")
        .join(tables.read("dim_patient"), "patient_key")
        .withColumnsRenamed(column_renames)
        .select(*OUTPUT_COLUMNS)
    )


def get_measurements_for_reports(tables: Tables, report_ids: DataFrame) -> DataFrame:
    """Return measurements for a single-column DataFrame of report ids, using partition pruning."""
    ids = report_ids.toDF("id")
    reports = tables.read(
        "analysis_reports", tables.folders_for("analysis_reports", ids)
    )
    return _lookup_measurements(
        tables, reports.join(broadcast_keys_if_small(ids), "id", "left_semi")
    )


def get_measurements_for_patients(tables: Tables, patient_ids: DataFrame) -> DataFrame:
    """Return measurements for a single-column DataFrame of patient ids.

    Only the result partitions for those patients' reports are read.
    """
    ids = broadcast_keys_if_small(patient_ids.toDF("patient_id"))
    return _lookup_measurements(
        tables, tables.read("analysis_reports").join(ids, "patient_id", "left_semi")
    )


def lookup_measurements(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 1, 1),
    end_date: date = date(2026, 1, 31),
) -> DataFrame:
    """Return measurements for a date range and for the patients and reports with delete requests.

    The store is loaded and its warehouse refreshed first, then each ``lookup`` runs against them.
    """
    store = trial_store(spark)
    source_tables = open_tables(spark, data_dir)
    load_tables(store, source_tables)
    store.run(refresh)
    snapshot = store.snapshot()
    delete_requests = source_tables.read("change_requests").filter("op = 'delete'")

    def get_ids_to_delete(table: str) -> DataFrame:
        return delete_requests.filter(F.col("table_name") == table).select("row_id")

    lookup_results = {
        "period": get_measurements_between(snapshot, start_date, end_date),
        "patient": get_measurements_for_patients(
            snapshot, get_ids_to_delete("patients")
        ),
        "report": get_measurements_for_reports(
            snapshot, get_ids_to_delete("analysis_reports")
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("lookup"), "*")
        for name, df in lookup_results.items()
    )


def _lookup_measurements(tables: Tables, reports: DataFrame) -> DataFrame:
    report_details = reports.selectExpr(
        "id AS report_id", "patient_id", "report_date", "lab_name"
    )
    patients = tables.lookup("patients", report_details.selectExpr("patient_id AS id"))
    known_biomarkers = tables.read("biomarker_thresholds").selectExpr(
        "name AS biomarker"
    )
    return (
        tables.lookup("biomarker_results", report_details.select("report_id"))
        .withColumnRenamed("biomarker_name", "biomarker")
        .join(broadcast_if_small(known_biomarkers), "biomarker", "left_semi")
        .join(
            report_details.join(patients.selectExpr("id AS patient_id"), "patient_id"),
            "report_id",
        )
        .select(*OUTPUT_COLUMNS)
    )
