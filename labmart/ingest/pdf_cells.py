"""Extract text cells and their page coordinates from a machine-generated PDF.

This is the only extraction step that runs in Python. It supports a flat page list with one plain or
Flate-compressed stream per page, and unrotated text in a WinAnsi font. For scans or more complex
files, pass a custom ``cell_reader`` to ``labmart.ingest.documents.extract_reports``.
"""

import re
import zlib
from collections.abc import Iterator

# (page index, x, y, text), with coordinates measured from the bottom left of the page.
Cell = tuple[int, float, float, str]

_OBJECT_PATTERN = re.compile(
    rb"\b(\d+)\s+\d+\s+obj\b(.*?)(stream\r?\n|endobj)", re.DOTALL
)
_TOKEN_PATTERN = re.compile(
    rb"\((?P<literal>(?:\\.|[^\\()]|\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\))*)\)"
    rb"|<(?P<hex>[0-9A-Fa-f\s]*)>"
    rb"|(?P<number>[-+]?(?:\d+\.?\d*|\.\d+))"
    rb"|BI\s.*?\sID\s.*?\sEI\b|/[^\s()<>\[\]/%]*|%[^\r\n]*"
    rb"|(?P<operator>[A-Za-z*]+)",
    re.DOTALL,
)
_ESCAPE_PATTERN = re.compile(rb"\\([0-7]{1,3}|.)", re.DOTALL)

# Backslash escape sequences. Any other non-octal escaped character is taken literally.
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
}


def pdf_cells(content: bytes | None) -> list[Cell] | None:
    """Return all cells, or None if the content is not a complete PDF or a page fails to parse."""
    if not (
        content and content.startswith(b"%PDF-") and content.rstrip().endswith(b"%%EOF")
    ):
        return None
    try:
        return [
            cell
            for page in enumerate(_iter_page_streams(content))
            for cell in _iter_cells(*page)
        ]
    except (LookupError, TypeError, ValueError, zlib.error):
        return None


def _iter_page_streams(content: bytes) -> Iterator[bytes]:
    objects, offset = {}, 0
    while object_match := _OBJECT_PATTERN.search(content, offset):
        length = (
            0
            if object_match[3] == b"endobj"
            else int(re.search(rb"/Length\s+(\d+)", object_match[2])[1])
        )
        offset = object_match.end() + length
        objects[object_match[1]] = object_match[2], content[object_match.end() : offset]
    page_refs = re.search(
        rb"/Kids\s*\[([^\]]*)", b"".join(header for header, _ in objects.values())
    )[1]
    for page_id in re.findall(rb"(\d+)\s+\d+\s+R", page_refs):
        header, stream = objects[
            re.search(rb"/Contents\s*\[?\s*(\d+)", objects[page_id][0])[1]
        ]
        yield zlib.decompress(stream) if b"/Filter" in header else stream


def _iter_cells(page_index: int, stream: bytes) -> Iterator[Cell]:
    x = y = leading = 0.0
    operands, text = [], b""
    for token in _TOKEN_PATTERN.finditer(stream):
        if token["number"]:
            operands.append(float(token["number"]))
        elif token["literal"]:
            text += _ESCAPE_PATTERN.sub(_unescape, token["literal"])
        elif token["hex"]:
            digits = b"".join(token["hex"].split()).decode()
            text += bytes.fromhex(digits + "0" * (len(digits) % 2))
        elif token["operator"]:
            match token["operator"]:
                case b"BT":
                    x = y = 0.0
                case b"Tm":
                    x, y = operands[-2:]
                case b"Td":
                    x, y = x + operands[-2], y + operands[-1]
                case b"TL":
                    leading = operands[-1]
                case b"T*":
                    y -= leading
                case b"Tj" | b"TJ":
                    yield page_index, x, y, text.decode("cp1252", "replace")
            operands, text = [], b""


def _unescape(escape: re.Match) -> bytes:
    if escape[1][0] in b"01234567":
        return bytes([int(escape[1], 8) % 256])
    return _ESCAPE_SEQUENCES.get(escape[1], escape[1])
