"""Tests for PDF and workbook decoding. All files, valid and corrupt, are synthetic."""

import io
import os
import zipfile
import zlib

import pytest

from jornada.plans.bulletins.series import bulletin_extraction_log
from jornada.plans.lake.documents import bulletin_pdf_decode, workbook_decode
from jornada.sources import pdf
from tests.odd_tables import make_lake_file
from tests.support import collect_sorted_tuples, write_inputs

TEXT_CONTENT_STREAM = rb"BT 50 700 Td [(Bole)-20(t\355n \(1\))] TJ 0 -12 Td (a (b) \\) Tj T* <4f6b> Tj (fin) ' ET"
TABLE_CONTENT_STREAM = b"".join(
    b"BT 1 0 0 1 %d 500 Tm (%b) Tj ET " % (90 * col_idx, cell)
    for col_idx, cell in enumerate([b"Total nacional", b"9,5", b"50,1", b"72,0"])
)
BULLETIN_PDF = b"\n".join(
    [
        b"%PDF-1.4",
        b"1 0 obj << /Type /Catalog /Pages 2 0 R >> endobj",
        b"2 0 obj << /Type /Pages /Kids [5 0 R 3 0 R] >> endobj",
        b"3 0 obj << /Type /Pages /Kids [4 0 R 8 0 R] >> endobj",
        b"4 0 obj << /Type /Page /Contents [6 0 R] >> endobj",
        b"5 0 obj << /Type /Page /Contents 7 0 R >> endobj",
        b"6 0 obj << /Filter /FlateDecode >> stream\n%b\nendstream endobj"
        % zlib.compress(TABLE_CONTENT_STREAM),
        b"7 0 obj << >> stream\n%b\nendstream endobj" % TEXT_CONTENT_STREAM,
        b"8 0 obj << /Type /Page >> endobj",
        b"trailer << /Root 1 0 R >>\n%%EOF",
    ]
)


def make_workbook() -> bytes:
    parts = {
        "workbook.xml": '<workbook xmlns="m" xmlns:r="r"><sheets><sheet name="Sexo" r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": '<R><Relationship Id="a" Target="/xl/worksheets/one.xml"/>'
        '<Relationship Id="b" Type="r/sharedStrings" Target="strings.xml"/></R>',
        "strings.xml": '<sst xmlns="m"><si><t> Año </t></si><si><r><t>Ene</t></r><r><t> - mar</t></r></si></sst>',
        "worksheets/one.xml": '<worksheet xmlns="m"><row><c r="A1" t="s"><v>0</v></c><c r="B1"/>'
        '<c r="AB12" t="s"><v>1</v></c><c r="C13"><f>1/2</f><v>0.5</v></c>'
        '<c r="D13" t="inlineStr"><is><t>a &amp; b</t></is></c></row></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def write_lake_files(data_dir, lake_folder: str, files: dict[str, bytes]) -> str:
    return write_inputs(
        data_dir,
        lake_files=[
            make_lake_file(i, 1, lake_folder, *file)
            for i, file in enumerate(files.items())
        ],
    )


def test_decodes_bulletins_into_pages_and_extracts_rates(spark, tmp_path, output):
    files = {
        "bol-GEIH-ene2024.pdf": BULLETIN_PDF,
        "cortado.pdf": BULLETIN_PDF[:200],
        "vacío.PDF": b"",
        "notas.txt": b"x",
    }
    pages_df = bulletin_pdf_decode(
        spark, write_lake_files(tmp_path, "dane_boletines", files), output.root
    )
    assert collect_sorted_tuples(pages_df, "pagina", "texto", "filas_tabla") == [
        (1, "Boletín (1)\na (b) \\\nOk\nfin", []),
        (2, "Total nacional 9,5 50,1 72,0", ["Total nacional 9,5 50,1 72,0"]),
        (3, "", []),
    ]
    extracted_df = bulletin_extraction_log(spark, output.path("decoded"))
    assert collect_sorted_tuples(extracted_df, "resultado", "tasa_desocupacion") == [
        ("tabla", 9.5)
    ]
    rejected_df = spark.read.json(output.latest("logs/undecoded_bulletin_pages"))
    assert collect_sorted_tuples(rejected_df, "nombre") == [
        ("cortado.pdf",),
        ("vacío.PDF",),
    ]


@pytest.mark.parametrize("feature", ["Encrypt", "Type0", "ObjStm", "LZWDecode"])
def test_rejects_pdfs_with_unsupported_features(feature):
    with pytest.raises(NotImplementedError, match=feature):
        pdf.read_pages(
            BULLETIN_PDF.replace(b"/Catalog", f"/Catalog /{feature}".encode())
        )


def test_decodes_workbooks_into_cells(spark, tmp_path, output):
    files = {
        "anexo.XLSX": make_workbook(),
        "cortado.xlsx": make_workbook()[:-30],
        "viejo.xls": b"\xd0\xcf",
        "a.csv": b"a\n1",
    }
    cells_df = workbook_decode(
        spark, write_lake_files(tmp_path, "filco", files), output.root
    )
    assert collect_sorted_tuples(cells_df, "sheet", "row_idx", "col_idx", "valor") == [
        ("Sexo", 0, 0, " Año "),
        ("Sexo", 11, 27, "Ene - mar"),
        ("Sexo", 12, 2, "0.5"),
        ("Sexo", 12, 3, "a & b"),
    ]
    rejected_df = spark.read.json(output.latest("logs/undecoded_sheet_cells"))
    assert collect_sorted_tuples(rejected_df, "nombre") == [
        ("cortado.xlsx",),
        ("viejo.xls",),
    ]


def test_extracts_two_cell_table_row():
    two_cell_pdf = BULLETIN_PDF.replace(
        TEXT_CONTENT_STREAM, b"BT 50 700 Td (Total nacional) Tj 90 0 Td (9,5) Tj ET"
    )
    assert pdf.read_pages(two_cell_pdf)[0] == (
        1,
        "Total nacional 9,5",
        ["Total nacional 9,5"],
    )


def test_counts_unsupported_and_corrupt_files_separately(
    spark, tmp_path, output, reports
):
    files = {
        "a.pdf": BULLETIN_PDF.replace(b"/Catalog", b"/Catalog /ObjStm"),
        "b.pdf": BULLETIN_PDF[:200],
        "c.pdf": b"",
    }
    bulletin_pdf_decode(
        spark, write_lake_files(tmp_path, "dane_boletines", files), output.root
    )
    (report,) = reports("bulletin_pages_decode")
    assert (report["files_unsupported"], report["files_corrupt"]) == (1, 2)


def test_workbook_ids_from_directory_tree_increase_with_modification_time(
    spark, tmp_path, output
):
    workbook_dir = tmp_path / "lake_files" / "1" / "filco"
    workbook_dir.mkdir(parents=True)
    for year in range(2023, 2027):
        (workbook_dir / f"anexo_{year}.xlsx").write_bytes(make_workbook())
        os.utime(workbook_dir / f"anexo_{year}.xlsx", (0, (year - 1970) * 366 * 86_400))
    workbooks_df = (
        workbook_decode(spark, str(tmp_path), output.root)
        .select("libro_id", "recibido")
        .distinct()
    )
    assert [
        received_at.year for _, received_at in collect_sorted_tuples(workbooks_df)
    ] == [2023, 2024, 2025, 2026]
