"""Text extraction for simple PDFs: unencrypted, with single-byte Western fonts and no object streams.

Other PDFs are rejected to avoid extracting incorrect text. For such files, pass the decoding job a reader
built on a full PDF library.
"""

import codecs
import re
import zlib

_OBJECT_PATTERN = re.compile(
    rb"(?s)\b(\d{1,10}) \d{1,5} obj\b(.*?)(?:\bstream\r?\n(.*?)endstream\s*)?endobj"
)
_UNSUPPORTED_FEATURE_PATTERN = re.compile(
    rb"/(Encrypt|ObjStm|Type0|Differences|(?!Flate|DCT)\w+Decode)\b"
)
_TOKEN_PATTERN = re.compile(
    rb"(?s)\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*\)|<[0-9A-Fa-f\s]*>|/?[^\s()<>\[\]/]+"
)


def read_pages(content: bytes) -> list[tuple[int, str, list[str]]]:
    """Return each page's number, text and table rows (lines with multiple separately positioned text segments)."""
    if not content.startswith(b"%PDF-") or b"%%EOF" not in content[-1024:]:
        raise ValueError("not a complete PDF")
    objects = {
        int(number): (entries, stream)
        for number, entries, stream in _OBJECT_PATTERN.findall(content)
    }
    if feature := _UNSUPPORTED_FEATURE_PATTERN.search(
        _OBJECT_PATTERN.sub(rb"\2", content)
    ):
        raise NotImplementedError(f"PDF feature {feature[1].decode()}")

    def resolve_refs(entries: bytes, key: bytes) -> list[tuple[bytes, bytes]]:
        match = re.search(rb"/%b\s*(\[[^\]]*\]|\d+ \d+ R)" % key, entries)
        return [
            objects[int(number)]
            for number in re.findall(rb"(\d+) \d+ R", match[1] if match else b"")
        ]

    def collect_pages(entries: bytes) -> list[bytes]:
        if b"/Kids" not in entries:
            return [entries]
        return [
            page
            for child, _ in resolve_refs(entries, b"Kids")
            for page in collect_pages(child)
        ]

    ((catalog, _),) = resolve_refs(content[content.rindex(b"/Root") :], b"Root")
    ((page_tree, _),) = resolve_refs(catalog, b"Pages")
    pages = []
    for number, page in enumerate(collect_pages(page_tree), start=1):
        streams = [
            zlib.decompress(data) if b"/Flate" in entries else data
            for entries, data in resolve_refs(page, b"Contents")
        ]
        lines = _extract_text_lines(b"\n".join(streams))
        table_rows = [" ".join(segments) for segments in lines if len(segments) > 1]
        pages.append((number, "\n".join(map(" ".join, lines)), table_rows))
    return pages


def _extract_text_lines(content_stream: bytes) -> list[list[str]]:
    """Extract text in content stream order. Repositioning starts a new segment, or a new line if y changes."""
    lines: list[list[str]] = []
    operands, current_y, line_y, moved = [], 0.0, None, False
    for token in _TOKEN_PATTERN.findall(content_stream):
        if not token[:1].isalpha() and token not in (b"'", b'"'):
            operands.append(token)
            continue
        if token in (b"BT", b"Tm", b"Td", b"TD"):
            offset = 0.0 if token == b"BT" else float(operands[-1])
            current_y = offset + (current_y if token in (b"Td", b"TD") else 0.0)
            moved = True
        if token in (b"T*", b"'", b'"'):
            line_y = None
        if token in (b"Tj", b"TJ", b"'", b'"'):
            if current_y != line_y:
                lines.append([""])
            elif moved:
                lines[-1].append("")
            lines[-1][-1] += "".join(
                _text(operand) for operand in operands if operand[:1] in b"(<"
            )
            line_y, moved = current_y, False
        operands = []
    return lines


def _text(pdf_string: bytes) -> str:
    if pdf_string.startswith(b"<"):
        return bytes.fromhex(pdf_string[1:-1].decode()).decode("cp1252", "replace")
    escaped = re.sub(rb"(\\[\\nrtbf0-7\n])|\\", rb"\1", pdf_string[1:-1])
    return (
        codecs.decode(escaped, "unicode_escape")
        .encode("latin-1")
        .decode("cp1252", "replace")
    )
