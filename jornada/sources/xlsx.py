"""Extract cell values from an XLSX file as text."""

import io
import re
import zipfile
from xml.etree import ElementTree

# Magic bytes of the OLE compound file format, used by legacy binary (.xls) and encrypted workbooks.
_COMPOUND_FILE_SIGNATURE = bytes.fromhex("d0cf11e0")
_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]+)([0-9]+)")


def read_cells(content: bytes) -> list[tuple[str, int, int, str]]:
    """Return (sheet, row, column, text) for each non-empty cell. Indices are 0-based; formulas use their cached result."""
    if content.startswith(_COMPOUND_FILE_SIGNATURE):
        raise NotImplementedError("binary or encrypted workbook")
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def find_elements(part: str, tag: str) -> list[ElementTree.Element]:
            path = part[1:] if part.startswith("/") else f"xl/{part}"
            return ElementTree.fromstring(archive.read(path)).findall(f".//{{*}}{tag}")

        relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
        parts_by_id = {rel.get("Id"): rel.get("Target") for rel in relationships}
        string_parts = [
            rel.get("Target")
            for rel in relationships
            if rel.get("Type", "").endswith("/sharedStrings")
        ]
        shared_strings = [
            _parse_rich_text(element)
            for part in string_parts
            for element in find_elements(part, "si")
        ]

        cells = []
        for sheet in find_elements("workbook.xml", "sheet"):
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            for cell in find_elements(parts_by_id[rel_id], "c"):
                text = (
                    _parse_rich_text(cell.find("{*}is"))
                    if cell.get("t") == "inlineStr"
                    else cell.findtext("{*}v")
                )
                if text:
                    value = shared_strings[int(text)] if cell.get("t") == "s" else text
                    cells.append(
                        (sheet.get("name"), *_parse_cell_address(cell.get("r")), value)
                    )
        return cells


def _parse_rich_text(element: ElementTree.Element | None) -> str:
    runs = (
        []
        if element is None
        else element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
    return "".join(run.text or "" for run in runs)


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters, row = _CELL_ADDRESS_PATTERN.fullmatch(address).groups()
    return (
        int(row) - 1,
        sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1,
    )
