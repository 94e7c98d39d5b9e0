"""Test lab report ingestion, from raw PDF bytes to the store. All reports are synthetic."""

import zlib
from decimal import Decimal

import pytest
from labmart.ingest.documents import (
    extract_report_documents,
    extract_reports,
    read_uploads,
)
from labmart.ingest.pdf_cells import pdf_cells
from labmart.plans.uploads import ingest_uploaded_documents
from tests.support import (
    timestamp_at,
    get_data_dir,
    date_at,
    collect_sorted_rows,
    make_uuid,
)

IRON_THRESHOLD = dict(
    id=make_uuid(1),
    name="Iron",
    unit="µg/dL",
    optimal_min=1,
    optimal_max=2,
    is_active=True,
)
RED_FLAG = dict(id=make_uuid(2), biomarker_name="Iron", red_flag_high=2, urgency="HIGH")

REPORT_LINES = [
    [b"(Laboratory:)", rb"( North \(Main\) (2))"],
    [b"(Date:)", b"(31/01/2025)"],
    [b"(Test)", b"(Result)", b"(Unit)"],
    [b"<49726f6e>", b"(1,50005)", rb"(\265g/dL)"],
    [b"(Iron)", b"(3)", b"(mg/dL)", b"(bench)"],
    [b"(Zinc)", b"(<0.5)", b"()"],
    [b"(Date:)", b"(2020-01-01)"],
]


def by_matrix(lines: list[list[bytes]]) -> bytes:
    cells = [
        (x, y, cell) for y, line in enumerate(lines) for x, cell in enumerate(line)
    ]
    text_ops = (
        b"1 0 0 1 %d %d Tm %b Tj " % (90 * x, 800 - 14 * y, c)
        for x, y, c in cells[::-1]
    )
    return b"BT /F1 9 Tf " + b"".join(text_ops) + b"ET"


def by_text_object(lines: list[list[bytes]]) -> bytes:
    cells = sorted(
        (x, y, cell) for y, line in enumerate(lines) for x, cell in enumerate(line)
    )
    inline_image = b"BI /W 1 /H 1 ID \x00(ghost) Tj EI "
    text_ops = (
        b"BT %d %d Td [%b -20 ()] TJ ET " % (90 * x, 800 - 14 * y, c)
        for x, y, c in cells
    )
    return inline_image + b"".join(text_ops)


def by_leading(lines: list[list[bytes]]) -> bytes:
    def render_row(cells: list[bytes]) -> bytes:
        next_line_ops = b"%d 0 Td T* " % (-90 * len(cells))
        return b"".join(cell + b" Tj 90 0 Td " for cell in cells) + next_line_ops

    return b"BT 14.1 TL 0 800 Td " + b"".join(map(render_row, lines)) + b"ET"


def build_pdf(*pages: bytes, pack=zlib.compress) -> bytes:
    """Build a PDF whose page objects are stored in reverse page order."""
    page_refs = b" ".join(b"%d 0 R" % (2 + 2 * n) for n in range(len(pages)))
    body = b"%%PDF-1.4\n1 0 obj\n<< /Type /Pages /Kids [%b] >>\nendobj\n" % page_refs
    for n, page in reversed(list(enumerate(pages))):
        stream, stream_filter = (
            (pack(page), b"/Filter /FlateDecode") if pack else (page, b"")
        )
        body += b"%d 0 obj\n<< /Type /Page /Contents %d 0 R >>\nendobj\n" % (
            2 + 2 * n,
            3 + 2 * n,
        )
        body += b"%d 0 obj\n<< /Length %d %b >>\n" % (
            3 + 2 * n,
            len(stream),
            stream_filter,
        )
        body += b"stream\n%b\nendstream\nendobj\n" % stream
    return body + b"%%EOF\n"


REPORT_PDF = build_pdf(by_matrix(REPORT_LINES))

# Arrival time in seconds -> (sender, content). The last two are still retained after one day.
UPLOADS = {
    0: ("ann", REPORT_PDF),
    1: (None, REPORT_PDF),
    2: ("ann", REPORT_PDF[:-9]),
    3: ("ann", None),
    4: ("ann", build_pdf(by_matrix(REPORT_LINES[:3]))),
    5: ("a" * 41, REPORT_PDF),
    6: ("bob", build_pdf(by_matrix([[b"(Date:)", b"(29/02/2025)"], *REPORT_LINES]))),
    86_405: ("ann", build_pdf(by_matrix([REPORT_LINES[1], REPORT_LINES[5]]))),
}
EXPECTED_RECEIPTS = [
    (0, "stored", 2, 1, 50, False),
    (1, "stored", 2, 1, 50, False),
    (2, "unreadable", None, None, None, False),
    (3, "unreadable", None, None, None, False),
    (4, "no_entries", None, None, None, False),
    (5, "invalid", None, None, None, False),
    (6, "invalid", None, None, None, True),
    (86_405, "stored", 0, 0, 0, True),
]
DOCUMENTS = [
    {
        "document_id": n,
        "received_at": timestamp_at(n),
        "patient_ref": sender,
        "content": content,
    }
    for n, (sender, content) in UPLOADS.items()
]


def test_all_pdf_layouts_produce_same_submission(spark, tables_of, tmp_path):
    (tmp_path / "ann").mkdir()
    for layout in (by_matrix, by_text_object, by_leading):
        (tmp_path / "ann" / f"{layout.__name__}.pdf").write_bytes(
            build_pdf(layout(REPORT_LINES), pack=None)
        )
        two_page_pdf = build_pdf(
            layout(REPORT_LINES[:4]), layout(REPORT_LINES[2:3] + REPORT_LINES[4:])
        )
        (tmp_path / "ann" / f"{layout.__name__}_in_two.pdf").write_bytes(two_page_pdf)
    thresholds_df = tables_of(biomarker_thresholds=[IRON_THRESHOLD]).read(
        "biomarker_thresholds"
    )
    extracted_df = extract_reports(read_uploads(spark, str(tmp_path)), thresholds_df)

    expected_header = ("ann", "North (Main) (2)", date_at(30), Decimal("0.625"))
    expected_entries = (["Iron", "Iron", "Zinc"], [Decimal("1.5001"), 3, None])
    header_columns = ("patient_ref", "lab_name", "report_date", "extraction_confidence")
    actual = collect_sorted_rows(
        extracted_df, *header_columns, "results.biomarker_name", "results.value"
    )
    assert actual == [expected_header + expected_entries] * 6


def test_only_plain_in_range_numbers_are_parsed_as_values(spark, folder_of):
    expected_values = {
        b"-0,00005": Decimal("-0.0001"),
        b"0" * 50 + b"7." + b"4" * 50: Decimal("7.4444"),
    }
    expected_values |= dict.fromkeys(
        [b"99999999.99995", b"1" * 12, b"5.", b"+5", b"1e3", b"1,2,3"]
    )
    content = build_pdf(
        by_matrix([[b"(Iron)", b"(%b)" % text, b"()"] for text in expected_values])
    )
    data_dir = folder_of(report_documents=[DOCUMENTS[0] | {"content": content}])
    extracted_df = extract_report_documents(spark, data_dir)
    assert collect_sorted_rows(extracted_df, "results.value") == [
        ([*expected_values.values()],)
    ]


def test_undecodable_page_makes_pdf_unreadable():
    # Deliberately corrupted for the test.
    assert (
        pdf_cells(
            build_pdf(
                by_matrix(REPORT_LINES), pack=lambda page: zlib.compress(page)[:-9]
            )
        )
        is None
    )
    assert pdf_cells(b"GIF89a") is pdf_cells(b"%PDF-1.4\n%%EOF") is None
    assert pdf_cells(build_pdf(b"")) == []


def test_most_sample_uploads_are_stored(spark):
    receipts_df = ingest_uploaded_documents(spark, get_data_dir("sf0.01"))
    outcome_counts = dict(collect_sorted_rows(receipts_df.groupBy("outcome").count()))
    assert outcome_counts.keys() == {"stored", "invalid", "no_entries", "unreadable"}
    assert sum(outcome_counts.values()) == 400 and outcome_counts["stored"] > 340
