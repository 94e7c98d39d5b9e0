"""Extract the columns the warehouse needs into staging tables and compute control totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmart.operators.frames import union_all
from labmart.schemas import REPORTS, TABLES
from labmart.session import map_concurrently
from labmart.sources import Database, Tables, Transaction, open_source, trial_store

EXTRACT_COLUMNS = {
    "patients": ["id", "pseudonym", "sex", "age", "segment"],
    "biomarker_thresholds": [
        "name",
        "category",
        "unit",
        "optimal_min",
        "optimal_max",
        "priority",
    ],
    "analysis_reports": [
        column for column in REPORTS.columns if column != "created_at"
    ],
    "biomarker_results": [
        "report_id",
        "biomarker_name",
        "value",
        "optimality_status",
        "is_red_flag",
    ],
}


class SchemaMismatchError(RuntimeError):
    """Raised when a source column is missing or does not match its declared type."""


def extract_to_staging(tx: Transaction, source: Tables | Database) -> None:
    """Overwrite ``staging_<table>`` for each source table of the warehouse."""

    def validate_and_read(table: str) -> DataFrame:
        _validate_schema(table, source.stored_schema(table))
        return source.read(table).select(EXTRACT_COLUMNS[table])

    dfs = map_concurrently(tx.spark, validate_and_read, EXTRACT_COLUMNS)
    tx.write(
        replace={f"staging_{table}": df for table, df in zip(EXTRACT_COLUMNS, dfs)}
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for each column.

    Values are compared as strings, which is lossless for the extracted types.
    """
    value_counts = (
        df.select([F.col(column).cast("string") for column in df.columns])
        .unpivot([], None, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("text").isNull(), F.col("count"))).alias("null_count"),
            F.count("text").alias("distinct_count"),
        )
    )


def extract_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source tables and return per-column control totals to compare with the source.

    ``data_dir`` may also be the ``jdbc:`` URL of a database with an ``oltp`` schema.
    """
    with trial_store(spark).transaction() as tx:
        extract_to_staging(tx, open_source(spark, data_dir))
    return union_all(
        compute_control_totals(tx.read(f"staging_{table}")).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in EXTRACT_COLUMNS
    )


def _validate_schema(table: str, schema: StructType) -> None:
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for column in EXTRACT_COLUMNS[table]:
        expected_type = TABLES[table][column].spark_type
        if actual_types.get(column) != expected_type:
            actual_type = actual_types.get(column, "missing")
            raise SchemaMismatchError(
                f"{table}.{column} should be {expected_type}, but is {actual_type}."
            )
