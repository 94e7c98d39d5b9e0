"""Column, type and constraint definitions for every table.

Readers, writers, catalog DDL, import parsing and the integrity checks are all derived from here.
"""

from dataclasses import dataclass
from enum import Enum

UUID = "uuid"
AMOUNT = "decimal(12,4)"

BELOW_OPTIMAL = "BELOW_OPTIMAL"
OPTIMAL = "OPTIMAL"
ABOVE_OPTIMAL = "ABOVE_OPTIMAL"
STATUSES = (BELOW_OPTIMAL, OPTIMAL, ABOVE_OPTIMAL)
EITHER_SIDE = "BOTH"

# Referral urgencies, the most urgent first.
URGENCIES = ("URGENT", "HIGH", "MEDIUM")


class GeneratedDefault(Enum):
    """Defaults that are computed for each inserted row."""

    ROW_ID = "a fresh id"
    INSERT_TIME = "the insert time"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Null satisfies every constraint except ``required``."""

    name: str
    type: str
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    between: tuple[int, int] | None = None
    one_of: tuple[str, ...] = ()
    parent: str | None = None
    default: object = None

    @property
    def spark_type(self) -> str:
        return "string" if self.type == UUID else self.type


@dataclass(frozen=True)
class Table:
    """A table schema. In the store's tables the first field is the primary key.

    ``bookkeeping`` fields are internal columns, stored for maintenance jobs and hidden by default.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    bookkeeping: tuple[Field, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]

    @property
    def as_stored(self) -> "Table":
        return Table(self.name, self.comment, self.fields + self.bookkeeping)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def unique_fields(self) -> list[Field]:
        return [field for field in self.fields if field.unique]

    @property
    def links(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.spark_type}" for field in self.fields)


_ID = Field("id", UUID, required=True, unique=True, default=GeneratedDefault.ROW_ID)
_IS_ACTIVE = Field("is_active", "boolean", default=True)
_CREATED_AT = Field("created_at", "timestamp", default=GeneratedDefault.INSERT_TIME)
_UPDATED_AT = Field("updated_at", "timestamp", default=GeneratedDefault.INSERT_TIME)

THRESHOLDS = Table(
    "biomarker_thresholds",
    "The optimal band and the lab range of each biomarker",
    (
        _ID,
        Field("name", "string", required=True, unique=True, max_length=200),
        Field("unit", "string", max_length=50),
        Field("category", "string", max_length=100),
        Field("optimal_min", AMOUNT),
        Field("optimal_max", AMOUNT),
        Field("lab_ref_min", AMOUNT),
        Field("lab_ref_max", AMOUNT),
        Field("priority", "smallint", between=(1, 5), default=3),
        Field("evidence", "string"),
        Field("version", "string", max_length=20, default="1.0"),
        _IS_ACTIVE,
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

RED_FLAGS = Table(
    "red_flag_thresholds",
    "The bounds beyond which a value needs a doctor",
    (
        _ID,
        Field("biomarker_name", "string", required=True, unique=True, max_length=200),
        Field("unit", "string", max_length=50),
        Field("red_flag_low", AMOUNT),
        Field("red_flag_high", AMOUNT),
        Field("urgency", "string", required=True, max_length=20, one_of=URGENCIES),
        Field("message", "string"),
        Field("validated_by", "string", max_length=200),
        Field("validated_at", "date"),
        _IS_ACTIVE,
        _CREATED_AT,
    ),
)

RECOMMENDATIONS = Table(
    "recommendations",
    "Advice for a biomarker outside its band",
    (
        _ID,
        Field("biomarker_id", UUID, required=True, parent="biomarker_thresholds"),
        Field(
            "type",
            "string",
            required=True,
            max_length=20,
            one_of=("cure", "diet", "lifestyle"),
        ),
        Field("description", "string", required=True),
        Field(
            "condition",
            "string",
            max_length=20,
            one_of=(BELOW_OPTIMAL, ABOVE_OPTIMAL, EITHER_SIDE),
        ),
        Field("product_name", "string", max_length=200),
        _IS_ACTIVE,
        _CREATED_AT,
    ),
)

PATIENTS = Table(
    "patients",
    "People, known by a pseudonym only",
    (
        _ID,
        Field("pseudonym", "string", required=True, unique=True, max_length=40),
        Field("age", "smallint", between=(0, 120)),
        Field("sex", "string", max_length=1, one_of=("M", "F")),
        Field("segment", "string", max_length=40),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

REPORTS = Table(
    "analysis_reports",
    "Stored analyses with their scores",
    (
        _ID,
        Field("patient_id", UUID, parent="patients"),
        Field("lab_name", "string", max_length=100),
        Field("report_date", "date", required=True),
        Field("total_biomarkers", "smallint"),
        Field("optimality_score", "decimal(5,2)"),
        Field("biological_age", "decimal(5,2)"),
        Field("has_red_flags", "boolean", default=False),
        Field("red_flag_count", "smallint", default=0),
        Field("extraction_confidence", "decimal(4,3)"),
        _CREATED_AT,
    ),
)

RESULTS = Table(
    "biomarker_results",
    "The measured values of each analysis",
    (
        _ID,
        Field("report_id", UUID, required=True, parent="analysis_reports"),
        Field("biomarker_name", "string", required=True, max_length=200),
        Field("value", AMOUNT),
        Field("unit", "string", max_length=50),
        Field("lab_status", "string", max_length=20),
        Field("optimality_status", "string", max_length=20),
        Field("is_red_flag", "boolean", default=False),
        _CREATED_AT,
    ),
)

DIM_DATE = Table(
    "dim_date",
    "The days on which tests were taken",
    (
        Field("date_key", "int", required=True, unique=True),
        Field("full_date", "date", required=True),
        Field("year", "smallint", required=True),
        Field("quarter", "smallint", required=True),
        Field("month", "smallint", required=True),
        Field("month_name", "string", required=True, max_length=12),
        Field("week", "smallint", required=True),
        Field("day_of_month", "smallint", required=True),
        Field("is_weekend", "boolean", required=True),
    ),
)

DIM_PATIENT = Table(
    "dim_patient",
    "Patients with their age generalised to a decade",
    (
        Field("patient_key", "int", required=True, unique=True),
        Field("patient_uuid", UUID, required=True, unique=True),
        Field("pseudonym", "string", max_length=40),
        Field("sex", "string", max_length=1),
        Field("age_band", "string", max_length=12),
        Field("segment", "string", max_length=40),
    ),
)

DIM_BIOMARKER = Table(
    "dim_biomarker",
    "Biomarkers with their current band",
    (
        Field("biomarker_key", "int", required=True, unique=True),
        Field("name", "string", required=True, unique=True, max_length=200),
        Field("category", "string", max_length=100),
        Field("unit", "string", max_length=50),
        Field("optimal_min", AMOUNT),
        Field("optimal_max", AMOUNT),
        Field("priority", "smallint"),
    ),
)

DIM_LAB = Table(
    "dim_lab",
    "The labs that reports name",
    (
        Field("lab_key", "int", required=True, unique=True),
        Field("lab_name", "string", required=True, unique=True, max_length=100),
    ),
)

FACT_ANALYSIS = Table(
    "fact_analysis",
    "Analyses of known patients",
    (
        Field("analysis_key", "bigint", required=True, unique=True),
        Field("analysis_uuid", UUID, required=True, unique=True),
        Field("date_key", "int", parent="dim_date"),
        Field("patient_key", "int", parent="dim_patient"),
        Field("lab_key", "int", parent="dim_lab"),
        Field("optimality_score", "decimal(5,2)"),
        Field("biological_age", "decimal(5,2)"),
        Field("total_biomarkers", "smallint"),
        Field("red_flag_count", "smallint"),
        Field("has_red_flags", "boolean"),
        Field("extraction_confidence", "decimal(4,3)"),
    ),
)

FACT_MEASUREMENT = Table(
    "fact_biomarker_measurement",
    "Measured values with their distance from the band and flags that can be summed",
    (
        Field("measurement_key", "bigint", required=True, unique=True),
        Field("date_key", "int", parent="dim_date"),
        Field("patient_key", "int", parent="dim_patient"),
        Field("biomarker_key", "int", parent="dim_biomarker"),
        Field("lab_key", "int", parent="dim_lab"),
        Field("analysis_uuid", UUID),
        Field("value", AMOUNT),
        Field("optimality_gap", AMOUNT),
        Field("is_below_optimal", "smallint"),
        Field("is_above_optimal", "smallint"),
        Field("is_optimal", "smallint"),
        Field("is_red_flag", "smallint"),
    ),
    # Identifies each result within an analysis, which keeps merges idempotent.
    bookkeeping=(Field("result_hash", "bigint"),),
)

RULE_CATALOG = Table(
    "rule_catalog",
    "An edition of the rules, one line per biomarker",
    (
        Field("line_no", "bigint", required=True),
        Field("name", "string"),
        Field("unit", "string"),
        Field("category", "string"),
        Field("optimal_min", AMOUNT),
        Field("optimal_max", AMOUNT),
        Field("lab_ref_min", AMOUNT),
        Field("lab_ref_max", AMOUNT),
        Field("priority", "smallint"),
        Field("red_flag_low", AMOUNT),
        Field("red_flag_high", AMOUNT),
    ),
)

SUBMISSIONS = Table(
    "submissions",
    "Raw analyses, delivered at least once: rows with one id are exact copies",
    (
        Field("submission_id", UUID, required=True),
        Field("received_at", "timestamp", required=True),
        Field("patient_ref", "string"),
        Field("age", "smallint"),
        Field("sex", "string"),
        Field("segment", "string"),
        Field("lab_name", "string"),
        Field("report_date", "date"),
        Field("biological_age", "decimal(5,2)"),
        Field("extraction_confidence", "decimal(4,3)"),
        Field("results", f"array<struct<biomarker_name:string,value:{AMOUNT}>>"),
    ),
)

CHANGE_REQUESTS = Table(
    "change_requests",
    "Updates and deletes, delivered at least once: rows with one id are exact copies",
    (
        Field("change_id", "bigint", required=True),
        Field("changed_at", "timestamp", required=True),
        Field("table_name", "string", required=True),
        Field("op", "string", required=True),
        Field("row_id", UUID, required=True),
        Field("set_columns", "array<string>"),
        Field("age", "smallint"),
        Field("sex", "string"),
        Field("segment", "string"),
        Field("optimal_min", AMOUNT),
        Field("optimal_max", AMOUNT),
        Field("is_active", "boolean"),
    ),
)

IMPORT_ROWS = Table(
    "import_rows",
    "Lines of a bulk insert, each a flat JSON object meant for one operational table",
    (
        Field("line_id", "bigint", required=True),
        Field("received_at", "timestamp", required=True),
        Field("table_name", "string"),
        Field("body", "string"),
    ),
)

HTTP_REQUESTS = Table(
    "http_requests",
    "Answered API requests: rows with one id are exact copies",
    (
        Field("request_id", "bigint", required=True),
        Field("ts", "timestamp", required=True),
        Field("method", "string"),
        Field("path", "string"),
        Field("status", "int"),
        Field("duration_s", "double"),
    ),
)

METRIC_SAMPLES = Table(
    "metric_samples",
    "Scraped metric values: rows with one series and time are exact copies",
    (
        Field("metric", "string", required=True),
        Field("instance", "string", required=True),
        Field("method", "string"),
        Field("path", "string"),
        Field("status", "string"),
        Field("le", "string"),
        Field("ts", "timestamp", required=True),
        Field("value", "double"),
    ),
)

REPORT_DOCUMENTS = Table(
    "report_documents",
    "Uploaded lab reports, usually PDFs",
    (
        Field("document_id", "bigint", required=True),
        Field("received_at", "timestamp", required=True),
        Field("patient_ref", "string"),
        Field("content", "binary"),
    ),
)

# Tombstone table recording the table name, id and cause of every deleted row.
DELETED_ROWS = "deleted_rows"

# Auxiliary tables that hold raw input, with the time each row was received.
LANDED_SUBMISSIONS = "landed_submissions"
ACCEPTED_SUBMISSIONS = "accepted_submissions"
REJECTED_SUBMISSIONS = "refused_submissions"
LANDED_DOCUMENTS = "landed_documents"
EXTRACTED_SUBMISSIONS = "extracted_submissions"
REJECTED_DOCUMENTS = "refused_documents"
UNREADABLE_LINES = "unreadable_landing_lines"
REJECTED_IMPORT_ROWS = "refused_import_rows"
RAW_INPUT_TABLES = (
    LANDED_SUBMISSIONS,
    ACCEPTED_SUBMISSIONS,
    REJECTED_SUBMISSIONS,
    LANDED_DOCUMENTS,
    EXTRACTED_SUBMISSIONS,
    REJECTED_DOCUMENTS,
    UNREADABLE_LINES,
    REJECTED_IMPORT_ROWS,
)

# Within a layer, parent tables come before the tables that reference them.
OPERATIONAL_TABLES = (
    THRESHOLDS,
    RED_FLAGS,
    RECOMMENDATIONS,
    PATIENTS,
    REPORTS,
    RESULTS,
)
WAREHOUSE_TABLES = (
    DIM_DATE,
    DIM_PATIENT,
    DIM_BIOMARKER,
    DIM_LAB,
    FACT_ANALYSIS,
    FACT_MEASUREMENT,
)
FEED_TABLES = (
    RULE_CATALOG,
    SUBMISSIONS,
    CHANGE_REQUESTS,
    IMPORT_ROWS,
    HTTP_REQUESTS,
    METRIC_SAMPLES,
    REPORT_DOCUMENTS,
)

TABLES = {
    table.name: table
    for table in (*OPERATIONAL_TABLES, *WAREHOUSE_TABLES, *FEED_TABLES)
}
