"""Parse uploaded lab reports into submissions.

Cells that share a baseline on a page form a line. A two-cell line may hold the lab name or report
date. A line with three or more cells is a result entry: biomarker, value, unit and optional method.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from labmart.functions.identifiers import derive_uuid
from labmart.ingest import pdf_cells
from labmart.operators.joins import broadcast_if_small
from labmart.schemas import AMOUNT, SUBMISSIONS
from labmart.sources import open_tables

# Pickle the PDF reader by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(pdf_cells)

CellReader = Callable[[bytes | None], list[pdf_cells.Cell] | None]

# Labels of the two header lines, and the first column heading of the results table.
LAB_LABEL = "Laboratory:"
DATE_LABEL = "Date:"
TABLE_HEADING = "Test"

# Date formats used by labs, each mapped to the regex that validates it.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "dd/MM/yyyy": r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z",
}

# A number with a decimal point or comma. Digits past the fifth decimal do not affect rounding.
_NUMBER_PATTERN = r"\A(-?)0*([0-9]{1,9})(?:[.,]([0-9]{1,5})[0-9]*)?\z"
_CELLS_SCHEMA = "array<struct<page:int, x:double, y:double, text:string>>"

# Keep batches small: as Python objects, cells use many times more memory than their source files.
DOCUMENT_BATCH_SIZE = 128


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the PDFs in ``folder/<patient_ref>/`` as ``report_documents``, keyed by path hash."""
    files = spark.read.format("binaryFile").load(f"{folder}/*/*.pdf")
    return files.select(
        F.xxhash64("path").alias("document_id"),
        F.col("modificationTime").alias("received_at"),
        F.element_at(F.split("path", "/"), -2).alias("patient_ref"),
        "content",
    )


def derive_submission_id(document_id: Column) -> Column:
    """Derive a document's submission id, which is also its report id."""
    return derive_uuid("report_documents", document_id)


def extract_reports(
    uploads: DataFrame,
    thresholds: DataFrame,
    cell_reader: CellReader = pdf_cells.pdf_cells,
) -> DataFrame:
    """Return each upload's ``document_id``, ``readable`` flag and extracted submission.

    ``extraction_confidence`` is the fraction of these checks that pass: a lab was found, a date was
    found, and for each entry, its value is numeric and its name and unit match a threshold. A
    document with no entries always has confidence 0.
    """
    cells = F.col("cells")
    line_position = F.struct("page", "depth")
    label, raw_value, unit = (F.get(cells, index) for index in range(3))
    is_entry = (F.size(cells) >= 3) & (label != TABLE_HEADING)
    entry = F.struct(
        label.alias("biomarker_name"), _parse_number(raw_value).alias("value")
    )
    known_biomarkers = broadcast_if_small(thresholds.select("name", "unit"))

    def get_header_value(header_label: str) -> Column:
        return F.min_by(
            raw_value,
            F.when((F.size(cells) == 2) & (label == header_label), line_position),
        )

    documents = (
        _extract_lines(uploads, cell_reader)
        .join(
            known_biomarkers,
            is_entry
            & (label == known_biomarkers.name)
            & unit.eqNullSafe(known_biomarkers.unit),
            "left",
        )
        .withColumn(
            "entry", F.when(is_entry, F.struct(line_position, entry.alias("stated")))
        )
        .groupBy("document_id", "received_at", "patient_ref", "readable")
        .agg(
            get_header_value(LAB_LABEL).alias("lab_name"),
            _parse_date(get_header_value(DATE_LABEL)).alias("report_date"),
            F.sort_array(F.collect_list("entry"))["stated"].alias("results"),
            (F.count("entry.stated.value") + F.count("name")).alias(
                "entry_checks_passed"
            ),
        )
    )
    entry_count = F.size("results")
    headers_found = sum(
        F.col(name).isNotNull().cast("int") for name in ("lab_name", "report_date")
    )
    confidence = (headers_found + F.col("entry_checks_passed")) / (2 + 2 * entry_count)
    extracted_df = documents.withColumns(
        {
            "submission_id": derive_submission_id(F.col("document_id")),
            "extraction_confidence": F.when(entry_count > 0, confidence).otherwise(0),
            **dict.fromkeys(("age", "sex", "segment", "biological_age"), F.lit(None)),
        }
    )
    submission_columns = (
        F.col(field.name).cast(field.spark_type) for field in SUBMISSIONS.fields
    )
    return extracted_df.select("document_id", "readable", *submission_columns)


def extract_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab, date, values and extraction confidence of every uploaded report."""
    tables = open_tables(spark, data_dir)
    return extract_reports(
        tables.read("report_documents"), tables.read("biomarker_thresholds")
    )


def _extract_lines(uploads: DataFrame, cell_reader: CellReader) -> DataFrame:
    """Return each line's ``cells``, left to right. A document with no text has one empty line."""
    cells_arrow_type = to_arrow_type(DataType.fromDDL(_CELLS_SCHEMA))
    upload_columns = ["document_id", "received_at", "patient_ref"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENT_BATCH_SIZE):
                chunk = batch.slice(start, DOCUMENT_BATCH_SIZE)
                parsed_cells = pa.array(
                    [cell_reader(file.as_py()) for file in chunk["content"]],
                    cells_arrow_type,
                )
                yield chunk.select(upload_columns).append_column("found", parsed_cells)

    output_schema = uploads.select(
        *upload_columns, F.lit(None).cast(_CELLS_SCHEMA).alias("found")
    ).schema
    cell = F.when(F.col("x").isNotNull(), F.struct("x", F.trim("text").alias("text")))
    return (
        uploads.select(*upload_columns, "content")
        .mapInArrow(parse_batches, output_schema)
        .select(
            *upload_columns,
            F.col("found").isNotNull().alias("readable"),
            F.inline_outer("found"),
        )
        .repartition("document_id")
        # Round the baseline, since relative text moves accumulate floating-point error.
        .groupBy(
            *upload_columns, "readable", "page", F.round(-F.col("y"), 2).alias("depth")
        )
        .agg(F.sort_array(F.collect_list(cell))["text"].alias("cells"))
    )


def _parse_number(text: Column) -> Column:
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.regexp_replace(text, _NUMBER_PATTERN, "$1$2.$3").try_cast(AMOUNT),
    )


def _parse_date(text: Column) -> Column:
    dates = (
        F.when(text.rlike(pattern), F.try_to_date(text, fmt))
        for fmt, pattern in DATE_FORMATS.items()
    )
    return F.coalesce(*dates)
