"""Lightweight imports that each load the lines of a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.functions.identifiers import derive_uuid
from labmart.functions.text_forms import cast_to_field_type
from labmart.imports.lines import (
    has_type_error,
    has_disallowed_value,
    has_missing_required_value,
    filter_parseable_lines,
    text,
    build_typed_columns,
)
from labmart.operators.frames import rows_to_insert, with_defaults
from labmart.schemas import PATIENTS, REPORTS, RESULTS
from labmart.sources import Transaction, trial_store

APPENDED_REPORTS_TABLE = "appended_report_lines"
INSERTED_PATIENTS_TABLE = "inserted_patient_lines"
CONFORMED_RESULTS_TABLE = "conformed_results"
UNCONVERTED_VALUES_TABLE = "unconverted_result_values"

PATIENT_COLUMNS = ("pseudonym", "age", "sex", "segment")
RESULT_COLUMNS = (
    "report_id",
    "biomarker_name",
    "value",
    "unit",
    "is_red_flag",
    "created_at",
)


def append_reports(tx: Transaction, lines: DataFrame) -> None:
    """Append valid report lines, applying defaults to omitted columns and keeping explicit nulls.

    Primary and foreign keys are not checked, so this is intended for a staging store.
    ``appended_report_lines`` maps each row to its source line and makes reruns idempotent.
    """
    typed_df = (
        filter_parseable_lines(
            tx.unseen(APPENDED_REPORTS_TABLE, lines, "line_id", "received_at"),
            [REPORTS],
        )
        .withColumns(build_typed_columns(REPORTS.fields))
        .filter(
            ~has_type_error(REPORTS.fields)
            & ~has_missing_required_value(REPORTS.fields)
        )
        .select(
            "line_id",
            "received_at",
            text(REPORTS["id"]).alias("given_id"),
            *REPORTS.columns
        )
    )
    tx.append(APPENDED_REPORTS_TABLE, typed_df)
    tx.append(REPORTS.name, tx.added(APPENDED_REPORTS_TABLE))


def filter_valid_patient_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a valid pseudonym, age, sex and segment, ignoring other columns."""
    fields = [PATIENTS[column] for column in PATIENT_COLUMNS]
    return (
        filter_parseable_lines(lines, [PATIENTS])
        .withColumns(build_typed_columns(fields))
        .filter(
            ~has_type_error(fields)
            & ~has_missing_required_value(fields)
            & ~has_disallowed_value(fields)
        )
        .select("line_id", "received_at", *PATIENT_COLUMNS)
    )


def insert_new_patients(tx: Transaction, candidates: DataFrame) -> None:
    """Insert the first line for each new pseudonym and record it in ``inserted_patient_lines``."""
    first_lines = rows_to_insert(
        tx.read("patients"), candidates, "pseudonym", ["line_id"]
    )
    tx.append(INSERTED_PATIENTS_TABLE, first_lines)
    row_id = derive_uuid(
        PATIENTS.name, F.unix_micros("received_at"), F.col("pseudonym")
    )
    new_patients = with_defaults(
        tx.added(INSERTED_PATIENTS_TABLE), PATIENTS, row_id, F.col("received_at")
    )
    tx.append("patients", new_patients)


def conform_results(tx: Transaction, lines: DataFrame) -> None:
    """Stage imported result lines as typed rows and record the raw text of each failed cast.

    A value that fails to cast becomes null and is counted in ``bad_values``. Defaults are not
    applied.
    """
    fields = [RESULTS[column] for column in RESULT_COLUMNS]
    failed_values = [
        F.when(F.col(f.name).isNull(), text(f)).alias(f.name) for f in fields
    ]
    typed_df = tx.stage(
        filter_parseable_lines(lines, [RESULTS])
        .withColumns(
            {field.name: cast_to_field_type(field, text(field)) for field in fields}
        )
        .select("line_id", *RESULT_COLUMNS, F.struct(*failed_values).alias("failed"))
    )
    bad_value_count = sum(
        F.col("failed")[name].isNotNull().cast("int") for name in RESULT_COLUMNS
    )
    failures_df = (
        typed_df.select("line_id", "failed.*")
        .unpivot("line_id", None, "column_name", "raw_value")
        .filter(F.col("raw_value").isNotNull())
    )
    conformed_df = typed_df.withColumn("bad_values", bad_value_count).drop("failed")
    tx.write(
        replace={
            CONFORMED_RESULTS_TABLE: conformed_df,
            UNCONVERTED_VALUES_TABLE: failures_df,
        }
    )


def append_reports_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid import lines to a staging copy of the store and return the new reports."""
    with trial_store(spark, data_dir).transaction() as tx:
        append_reports(tx, tx.read("import_rows"))
    return tx.added(APPENDED_REPORTS_TABLE).drop(
        "received_at", "total_biomarkers", "biological_age", "extraction_confidence"
    )


def insert_patients_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only import and return all patients, with the source line of each new one."""
    with trial_store(spark, data_dir).transaction() as tx:
        candidates = filter_valid_patient_lines(tx.read("import_rows"))
        insert_new_patients(tx, tx.stage(candidates))
    line_counts = candidates.groupBy("pseudonym").agg(F.count("*").alias("lines"))
    ignored_count = F.coalesce("lines", F.lit(0)) - F.col("line_id").isNotNull().cast(
        "int"
    )
    return (
        tx.read("patients")
        .join(
            tx.added(INSERTED_PATIENTS_TABLE).select("pseudonym", "line_id"),
            "pseudonym",
            "left",
        )
        .join(line_counts, "pseudonym", "left")
        .select(*PATIENT_COLUMNS, "line_id", ignored_count.alias("lines_ignored"))
    )


def conform_imported_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported result line cast to the store's types, with a count of failed casts."""
    store = trial_store(spark, data_dir)
    with store.transaction() as tx:
        conform_results(tx, tx.read("import_rows"))
    return store.read(CONFORMED_RESULTS_TABLE)
