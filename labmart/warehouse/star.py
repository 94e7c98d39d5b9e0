"""Builders and surrogate key assignment for the four dimension tables and two fact tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmart.functions.dates import calendar_attributes, date_key
from labmart.functions.numbers import is_true
from labmart.functions.scoring import age_band, distance_from_band
from labmart.operators.frames import conform_to_schema
from labmart.operators.joins import broadcast_if_small
from labmart.operators.numbering import assign_surrogate_keys
from labmart.schemas import ABOVE_OPTIMAL, AMOUNT, BELOW_OPTIMAL, OPTIMAL, TABLES
from labmart.sources import Tables, Transaction
from labmart.sources.tables import FILE, ROW_IN_FILE

# Key columns that a measurement inherits from its analysis.
ANALYSIS_KEY_COLUMNS = ["analysis_uuid", "date_key", "patient_key", "lab_key"]

# A report's results are assigned keys in chunks of at most 2 ** CHUNK_BITS rows to avoid task skew.
CHUNK_BITS = 16

# Key assignment already distributes rows evenly. These tables are too large to reshuffle by month.
PREPARTITIONED_TABLES = {"fact_biomarker_measurement"}

# Takes the last assigned surrogate key and returns rows with keys starting after it.
KeyAssigner = Callable[[int], DataFrame]


def dim_date(reports: DataFrame) -> DataFrame:
    """Return distinct report dates, including reports with no patient. Gaps are not filled."""
    day = F.col("full_date")
    days = reports.select(F.col("report_date").alias("full_date")).dropna().distinct()
    return days.withColumns({"date_key": date_key(day), **calendar_attributes(day)})


def dim_lab(reports: DataFrame) -> DataFrame:
    """Return distinct lab names without normalisation, so each spelling is a separate lab."""
    return reports.select("lab_name").dropna().distinct()


def dim_biomarker(thresholds: DataFrame) -> DataFrame:
    """Return every threshold, active or not, with its stored optimal range."""
    return thresholds.select(
        "name", "category", "unit", "optimal_min", "optimal_max", "priority"
    )


def dim_patient(patients: DataFrame) -> DataFrame:
    """Return every patient, with the exact age generalised to a ten-year band."""
    band = age_band(F.col("age")).alias("age_band")
    return patients.select(
        F.col("id").alias("patient_uuid"), "pseudonym", "sex", band, "segment"
    )


def fact_analysis(
    reports: DataFrame, patients: DataFrame, labs: DataFrame
) -> DataFrame:
    """Return the reports whose patient is in the dimension. Totals are copied, not recomputed."""
    return (
        reports.withColumnsRenamed(
            {"id": "analysis_uuid", "patient_id": "patient_uuid"}
        )
        .withColumn("date_key", date_key(F.col("report_date")))
        .join(broadcast_if_small(labs), "lab_name", "left")
        .join(patients, "patient_uuid")
    )


def fact_measurement(
    results: DataFrame, analyses: DataFrame, biomarkers: DataFrame
) -> DataFrame:
    """Return the results that match both a loaded analysis and a biomarker in the dimension.

    The flags use the status stored at ingestion while the gap uses the current optimal range, so
    they can disagree after a range is edited. A gap that overflows its column type is null.
    """
    return _compute_measures(results, biomarkers).join(analyses, "analysis_uuid")


def numbered_measurements(
    results: DataFrame, analyses: DataFrame, biomarkers: DataFrame, after: int = 0
) -> DataFrame:
    """Build ``fact_measurement`` with surrogate keys, joining the ``located`` results only once.

    Each report's results are chunked by source file and row position, and each chunk reserves a key
    range sized to its row count. Rows are then numbered within a chunk, reusing the join's shuffle.
    """
    chunk_id = F.xxhash64(FILE, F.shiftright(ROW_IN_FILE, CHUNK_BITS))
    results = results.withColumns({"piece": chunk_id, "result_hash": result_hash()})
    measurements = _compute_measures(results, biomarkers)
    chunk_cols = ["analysis_uuid", "piece"]
    chunks = (
        measurements.groupBy(chunk_cols)
        .count()
        .join(analyses.select(ANALYSIS_KEY_COLUMNS), chunk_cols[0])
    )
    key_ranges = assign_surrogate_keys(
        chunks, chunk_cols, "last_key", after, size="count"
    )
    row_number = F.row_number().over(
        Window.partitionBy(chunk_cols).orderBy("result_hash")
    )
    surrogate_key = F.col("last_key") - F.col("count") + F.col("place")
    # Apply the window before the join so that the join reuses its sort.
    numbered_df = measurements.withColumn("place", row_number)
    return numbered_df.join(key_ranges, chunk_cols).withColumn(
        "measurement_key", surrogate_key
    )


def result_hash() -> Column:
    return F.xxhash64("id")


# Builder function and input tables for each warehouse table.
TABLE_BUILDERS = {
    "dim_date": (dim_date, ["analysis_reports"]),
    "dim_patient": (dim_patient, ["patients"]),
    "dim_biomarker": (dim_biomarker, ["biomarker_thresholds"]),
    "dim_lab": (dim_lab, ["analysis_reports"]),
    "fact_analysis": (fact_analysis, ["analysis_reports", "dim_patient", "dim_lab"]),
    "fact_biomarker_measurement": (
        fact_measurement,
        ["biomarker_results", "fact_analysis", "dim_biomarker"],
    ),
}

# The column that identifies each table's rows before surrogate keys are assigned.
NATURAL_KEYS = {
    "dim_date": "date_key",
    "dim_patient": "patient_uuid",
    "dim_biomarker": "name",
    "dim_lab": "lab_name",
    "fact_analysis": "analysis_uuid",
    "fact_biomarker_measurement": "id",
}


def build_table(tx: Transaction, name: str) -> DataFrame:
    """Build one warehouse table from its inputs in ``tx``, ready to be written."""
    builder, (source, *other_inputs) = TABLE_BUILDERS[name]
    if builder is fact_measurement:
        return numbered_measurements(tx.located(source), *map(tx.read, other_inputs))
    rows = builder(*map(tx.read, [source, *other_inputs]))
    if builder is fact_analysis:
        # Key assignment reads its input twice. Stage it to shuffle reports and patients only once.
        rows = tx.stage(rows.select(TABLES[name].columns[1:]))
    return with_keys(name, rows)


def with_keys(name: str, rows: DataFrame, after: int = 0) -> DataFrame:
    """Lazily assign surrogate keys starting after ``after`` and conform to the table schema."""
    table = TABLES[name]
    if NATURAL_KEYS[name] != table.key:
        rows = assign_surrogate_keys(rows, [NATURAL_KEYS[name]], table.key, after)
    return conform_to_schema(rows, table)


def is_published(tables: Tables) -> bool:
    return all(map(tables.has, TABLE_BUILDERS))


def read_star(tables: Tables) -> dict[str, DataFrame]:
    """Return the star schema tables by name, deriving them on the fly if not yet published."""
    if is_published(tables):
        return {name: tables.read(name) for name in TABLE_BUILDERS}
    star: dict[str, DataFrame] = {}
    for name, (builder, inputs) in TABLE_BUILDERS.items():
        input_dfs = [
            star[table] if table in star else tables.read(table) for table in inputs
        ]
        star[name] = with_keys(name, builder(*input_dfs))
    return star


def _compute_measures(results: DataFrame, biomarkers: DataFrame) -> DataFrame:
    gap = distance_from_band(F.col("value"), F.col("optimal_min"), F.col("optimal_max"))
    status = F.col("optimality_status")
    measures = {
        "optimality_gap": F.coalesce(gap, F.lit(0)).try_cast(AMOUNT),
        "is_below_optimal": _to_flag(status == BELOW_OPTIMAL),
        "is_above_optimal": _to_flag(status == ABOVE_OPTIMAL),
        "is_optimal": _to_flag(status == OPTIMAL),
        "is_red_flag": _to_flag(F.col("is_red_flag")),
    }
    return (
        results.withColumnsRenamed(
            {"report_id": "analysis_uuid", "biomarker_name": "name"}
        )
        .join(broadcast_if_small(biomarkers.drop("unit")), "name")
        .withColumns(measures)
    )


def _to_flag(condition: Column) -> Column:
    return is_true(condition).cast("smallint")
