"""Test shuffles, writes and per-task memory use of large jobs. All data is synthetic."""

import re
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from labmart.ingest.documents import extract_reports
from tests.support import date_at, collect_sorted_rows, settings, make_uuid

EXISTING_ROWS = {
    "biomarker_thresholds": [dict(id=make_uuid(9_000), name="Iron")],
    "patients": [dict(id=make_uuid(n), pseudonym=f"anon_{n}") for n in range(10)],
    "analysis_reports": [
        dict(
            id=make_uuid(100 + n), patient_id=make_uuid(n % 10), report_date=date_at(n)
        )
        for n in range(40)
    ],
    "biomarker_results": [
        dict(
            id=make_uuid(1_000 + n),
            report_id=make_uuid(100 + n % 40),
            biomarker_name="Iron",
            value=n,
        )
        for n in range(800)
    ],
}


class WriteRecorder(list[tuple[str, str]]):
    """The output path and physical plan of each recorded write."""

    def plans(self, directory: str) -> str:
        plans = [plan for path, plan in self if f"/{directory}" in path]
        assert plans
        return "\n".join(plans)

    def shuffles(self, directory: str) -> list[str]:
        return re.findall(r"\bExchange (.*)", self.plans(directory))


@pytest.fixture
def writes(spark) -> Iterator[WriteRecorder]:
    """Record Parquet writes, with size thresholds lowered so the test data counts as large."""
    recorder = WriteRecorder()
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        with stdout_lock, redirect_stdout(StringIO()) as plan:
            writer._df.explain()
        recorder.append((path, plan.getvalue()))
        original_write(writer, path, **options)

    with (
        patch.object(DataFrameWriter, "parquet", record_write),
        patch("labmart.sources.layout.ONE_TASK_BYTES", 100),
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield recorder


def test_extraction_limits_parsed_documents_in_memory(tables_of):
    class TrackedCells(list):
        held = 0

        def __del__(self) -> None:
            type(self).held -= 1

    def parse_with_live_count(content: bytes) -> TrackedCells:
        TrackedCells.held += 1
        return TrackedCells(
            [(0, 0.0, 0.0, "Laboratory:"), (0, 1.0, 0.0, str(TrackedCells.held))]
        )

    uploads = [dict(document_id=n) for n in range(1_000)]
    tables = tables_of(report_documents=uploads)
    input_dfs = map(tables.read, ["report_documents", "biomarker_thresholds"])
    rows = collect_sorted_rows(
        extract_reports(*input_dfs, parse_with_live_count), "document_id", "lab_name"
    )
    assert [document_id for document_id, _ in rows] == list(range(1_000))
    assert max(int(live_count) for _, live_count in rows) < 200
