"""Small input tables made up mostly of edge cases. All names, values and corrupt files are synthetic."""

import json
import math
from datetime import datetime
from decimal import Decimal
from itertools import cycle
from pathlib import Path

from jornada.domain import MONTH_NAMES
from tests.support import NAN, FIXED_TIMESTAMP, month, make_rate_row, write_inputs

ENROLMENT_HEADER = (
    "nombre_de_la_ocupaci_n,nivel,n_mero_de_inscritos_2019,n_mero_de_inscritos_2020"
)
ENROLMENT_FIELDS = ENROLMENT_HEADER.split(",")
DEPARTMENTS = [
    {"id_departamento": 1, "codigo_dane": "05", "nombre": "Llano"},
    {
        "id_departamento": 2,
        "codigo_dane": "31",
        "nombre": "Sierra",
        "es_area_metro": False,
    },
    {
        "id_departamento": 3,
        "codigo_dane": "KA",
        "nombre": "Puerto",
        "es_area_metro": True,
    },
]


def write_edge_case_tables(data_dir: Path) -> str:
    return write_inputs(
        data_dir,
        monthly_rates=monthly_rates(),
        external_rates=_make_external_rates(),
        stored_forecasts=_make_stored_forecasts(),
        enrolments=_make_enrolments(),
        api_pages=_make_api_pages(),
        catalog_links=_make_catalog_links(),
        lake_files=lake_files(),
        bulletin_pages=_make_bulletin_pages(),
        sheet_cells=_make_sheet_cells(),
        cities=_make_cities(),
        survey_persons=_make_survey_persons(),
        survey_history=[
            {**row, "carpeta": row["carpeta"].replace("2024", "2022")}
            for row in _make_survey_persons()
        ],
        departments=DEPARTMENTS,
    )


def make_unemployment_rate(index: int) -> float:
    """Return a realistic unemployment rate with seasonality, a gradual trend and deterministic noise."""
    return round(
        11 + 2 * math.sin(math.pi * index / 6) - index / 50 + (index * index % 7) / 10,
        1,
    )


def prose(unemployment_rate: float) -> str:
    formatted_rate = f"{unemployment_rate:.1f}".replace(".", ",")
    return (
        f"La tasa de desocupación del total nacional fue {formatted_rate}%. "
        "La participación se ubicó en 64,0% y la tasa de ocupación fue 58,1%."
    )


def make_page(
    territory_id: int,
    file_name: str,
    page_number: int,
    text: str | None,
    table_rows: list | None = None,
) -> dict:
    return {
        "territorio_id": territory_id,
        "nombre": file_name,
        "pagina": page_number,
        "texto": text,
        "filas_tabla": table_rows,
        "recibido": FIXED_TIMESTAMP,
    }


def make_sheet(
    workbook_id: int, territory_id: int, sheet_name: str, rows: dict[int, list]
) -> list[dict]:
    metadata = {
        "libro_id": workbook_id,
        "territorio_id": territory_id,
        "sheet": sheet_name,
        "recibido": FIXED_TIMESTAMP,
    }
    return [
        {**metadata, "row_idx": row_idx, "col_idx": col_idx, "valor": value}
        for row_idx, values in rows.items()
        for col_idx, value in enumerate(values)
    ]


def make_person(person_id: int, **overrides) -> dict:
    metadata = {
        "carpeta": "2024",
        "archivo": "personas.csv",
        "mes": 1,
        "dpto": "31",
        "recibido": FIXED_TIMESTAMP,
    }
    employed_adult = {"p6040": 30, "condicion": 1, "fex": 1.0}
    return {
        "persona_id": person_id,
        "directorio": person_id // 3,
        **metadata,
        **employed_adult,
        **overrides,
    }


def make_lake_file(
    file_id: int, territory_id: int, folder: str, file_name: str, content: bytes | str
) -> dict:
    return {
        "archivo_id": file_id,
        "territorio_id": territory_id,
        "carpeta": folder,
        "nombre": file_name,
        "modificado": datetime(2026, 3, 8, 2, 30, 59),
        "contenido": content.encode() if isinstance(content, str) else content,
    }


def monthly_rates() -> list[dict]:
    invalid_rates = {0: 99.0, 1: None, 7: NAN, 8: 0.4, 9: 204.0, 20: None, 43: -1.0}
    rows = [
        (
            1,
            month(index, 2022),
            invalid_rates.get(index, make_unemployment_rate(index)),
            55 + index % 5 / 2,
        )
        for index in range(44)
    ]
    rows += [(1, month(8, 2022), value) for value in (None, 12.5, NAN)]
    rows += [(1, month(6, 2022), 77.0), (1, month(30, 2022), 6.0)]
    rows += [(2, month(index, 2022), 9.3, None) for index in range(36)]
    rows += [
        (3, month(0), 5.0, 70.0, 80.01),
        (4, month(0), NAN, None, None),
        (4, month(1), None, 44.99, NAN),
    ]
    rows += [
        (5, month(index, 2009), make_unemployment_rate(index))
        for index in range(140)
        if index % 17 and not 50 < index < 55
    ]
    rows += [
        (6, month(index, 2019), value)
        for index, value in enumerate([5.0, 7.0, 9.0, 25.0, 11.0, 8.345])
    ]
    rows += [
        (7, month(index, 2021), make_unemployment_rate(index))
        for index in range(48)
        if index % 12 != 3
    ]
    return [make_rate_row(row_id, *row) for row_id, row in enumerate(rows)]


def lake_files() -> list[dict]:
    quoted_csv = (
        f'\ufeff{ENROLMENT_HEADER.upper()}\r\n"Guías, ""A""\r\nnuevos",T, 12 ,3.5'
        + '\r\n x ,T,"12,5",1' * 2
    )
    survey_csv = "nota, P6020 ,MES,dpto,p6040,inglabo\n"
    survey_csv += (
        '"a,b",2.0,3,5,28,ns/nr\n,9,13,KA,29,1\n,,2.0,ka,46,10.5\n,1,,31,14,\n'
    )
    files = [
        (1, "sena", "sena_inscritos.csv", quoted_csv),
        (1, "sena", "otro.csv", "a,b,c\n1\n1,2,3,4\n,,\n\n1\n"),
        (1, "dane_boletines", "bol-GEIH-ene2022.pdf", b"x" * 50_000),
        (1, "dane_boletines", "BOL-GEIH-FEB2022.PDF", b"x" * 1_310_720),
        (1, "dane_boletines", "notas.txt", "x"),
        (1, "geih/2024", "Ocupados.CSV", survey_csv),
        (1, "geih/2024", "Vivienda.zip", b"x" * 1280),
        (1, "geih/2025", "anual.csv", "clase\n1\n7\n"),
        (1, "geih/_temp_downloads", "Ocupados.csv", survey_csv),
        (1, "filco", "anexo.xlsx", b""),
        (2, "sena", "sena_inscritos.csv", "nivel,Nombre de la ocupaci n\n,Año\n"),
        (2, "dane_boletines", "bol-GEIH-feb2026.pdf", b"x" * 49_999),
        (2, "geih/2025", "latin.csv", "mes,año\n1,2\n".encode("latin-1")),
        (2, "filco", "solo cabecera.csv", 'Año," Tasa, total "'),
        (3, "sena", "sena_inscritos.csv", ENROLMENT_HEADER.encode("utf-16")),
        (3, "dane_boletines", "bol-GEIH-ene2022.pdf", b"x" * 1023),
        (4, "sena", "sena_inscritos.csv", b""),
        (8, "perdida", "bol-GEIH-ene2022.pdf", "x"),
        (
            9,
            "sena",
            "sena_inscritos.csv",
            f"{ENROLMENT_HEADER}\n" + "a,b,1,2\n" * 4 + "a,,1,2\n",
        ),
    ]
    return [make_lake_file(file_id, *file) for file_id, file in enumerate(files)]


def _make_external_rates() -> list[dict]:
    rates = [
        (1, 2014, 30.0),
        (1, 2022, 10.0),
        (1, 2023, 12.0),
        (1, 2023, 12.0),
        (1, 2024, 12.1),
        (1, 2021, NAN),
    ]
    rates += [(2, 2020, 8.0), (9, 2020, None), (9, 2021, 7.5)]
    return [dict(zip(("territorio_id", "anio", "tasa"), rate)) for rate in rates]


def _make_stored_forecasts() -> list[dict]:
    def make_forecast_run(territory_id, model, run_day, month_offsets, *raw_values):
        values = dict(
            zip(
                ("td_predicha", "td_lower", "td_upper", "mae", "rmse"),
                (v and Decimal(v) for v in raw_values),
            )
        )
        metadata = {
            "territorio_id": territory_id,
            "modelo": model,
            "fecha_generado": datetime(2025, 1, run_day),
        }
        return [
            {**metadata, **values, "fecha": month(index, 2024)}
            for index in month_offsets
        ]

    rows = [
        *make_forecast_run(
            1, "HoltWinters", 1, range(8), "10.01", "9.00", "11.00", "1.0000", "1.5000"
        ),
        *make_forecast_run(
            1,
            "HoltWinters",
            2,
            range(24, 30),
            "25.00",
            "25.00",
            "25.00",
            "0.5000",
            "0.6000",
        ),
        *make_forecast_run(
            1, "experto", 2, [3, 3, 4], "2.99", "12.00", "1.00", "2.0000", "1.0000"
        ),
        *make_forecast_run(
            2, "holtwinters", 1, [0, 1], "9.30", None, "9.30", None, "0.1000"
        ),
        *make_forecast_run(
            2, "holtwinters", 1, [1], "20.00", "9.30", "21.00", "0.1000", None
        ),
        *make_forecast_run(
            99, "HoltWinters", 3, range(6), "8.00", "7.00", "9.00", "0.1000", "0.2000"
        ),
    ]
    return [
        {"prediccion_id": forecast_id, **row} for forecast_id, row in enumerate(rows)
    ]


def _make_enrolments() -> list[dict]:
    rows = [
        (5, "\u00a0ÓPTICA a/b 3d\t", "Técnico", "12.7", "-12.7"),
        (5, "óptica A/B 3D", None, "100", "100"),
        (5, "óptica A/B 3D", None, "100", "100"),
        (5, 'guía "o\'neil",\r\n  (nivel\\a)', "", " 2.5 ", "3.5"),
        (5, "", "Sin dato", "12,5", "n/d"),
        (5, "  ", " x" * 51, "", None),
        (5, None, "Técnico", "1e3", "+200."),
        (5, "largo " * 26, "Técnico", "12\n", ".5"),
        (6, None, None, "7", "-7"),
        (3, "Vigías", "Operativo", "NaN", "3000000000"),
        *(
            (1, f"oficio {letter}", "Operativo", "1", "0")
            for letter in "abcdefghijklmnopq"
        ),
    ]
    columns = ("fila_id", "territorio_id", *ENROLMENT_FIELDS)
    return [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(rows)]


def _make_api_pages() -> list[dict]:
    edge_case_body = json.dumps(
        [
            dict(zip(ENROLMENT_FIELDS, (' a,"b"\r\nñ\\', "", None, "1"))),
            {"extra": {"a": [1]}},
            {},
        ]
    )
    valid_body = '[{"nivel": "x"}]'
    responses = [
        (1, 0, None, None),
        (1, 0, 200, edge_case_body[:-3]),
        (1, 0, 200, edge_case_body),
        (1, 0, 200, "[]"),
    ]
    responses += [
        (1, 50, 502, "[]"),
        (1, 50, 200, valid_body),
        (1, 100, 200, " [ ] "),
        (1, 150, 200, valid_body),
    ]
    responses += [
        (2, 0, 200, valid_body),
        (2, 100, 200, valid_body),
        (3, 0, 200, valid_body),
        (3, 100, 200, valid_body),
    ]
    malformed_bodies = (
        valid_body + " x",
        '{"nivel": "x"}',
        "[null]",
        "[1]",
        "[{'nivel': 'x'}]",
        "null",
        "",
        valid_body + "}",
    )
    responses += [(2, 50, 200, body) for body in malformed_bodies]
    columns = ("respuesta_id", "territorio_id", "desde", "estado", "cuerpo", "recibido")
    return [
        dict(zip(columns, (response_id, *response, FIXED_TIMESTAMP)))
        for response_id, response in enumerate(responses)
    ]


def _make_catalog_links() -> list[dict]:
    link_texts = [
        " Vivienda\t",
        "Vivienda",
        "OCUPADOS año (2,4 MB).Sav",
        "OCUPADOS año [2;4 MB].Sav",
        "Características",
    ]
    link_texts += ["fuerza  de trabajo", "inactivos " + "x" * 90 + ".csv", "", None]
    links = [
        (territory_id, year, text)
        for territory_id, year in ((1, 2024), (1, 2025), (2, 2024))
        for text in link_texts
    ]
    columns = ("enlace_id", "territorio_id", "anio", "texto", "url")
    return [
        dict(zip(columns, (link_id, *link, f"https://example.org/{link_id}")))
        for link_id, link in enumerate(links)
    ]


def _make_bulletin_pages() -> list[dict]:
    table_rows = [
        None,
        "Total nacional 10,0",
        "Cabeceras 9,0 50,0 60,0",
        "TOTAL\u00a0NACIONAL 164,2 8.5 72,0",
    ]
    pages = [
        make_page(
            1,
            f"bol-GEIH-{MONTH_NAMES[index % 12]}{2023 + index // 12}.pdf",
            1,
            prose(make_unemployment_rate(index)),
        )
        for index in range(31)
    ]
    return [
        *pages,
        pages[0],
        make_page(
            1, "BOL-GEIH-ENE2023.PDF", 1, prose(7.7).upper().replace(" ", "\u00a0")
        ),
        make_page(2, "bol-GEIH-ene2024.pdf", 1, prose(8.8)[:27]),
        make_page(2, "bol-GEIH-ene2024.pdf", 2, None),
        make_page(2, "bol-GEIH-ene2024.pdf", 4, prose(8.8)[28:]),
        make_page(2, "bol-GEIH-feb2024.pdf.pdf", 1, prose(40.0) + prose(9.0), []),
        make_page(2, "bol-GEIH-feb2024.pdf.pdf", 3, "", table_rows),
        make_page(
            2, "bol-GEIH-feb2024.pdf.pdf", 5, "", ["Total nacional 20,0 50,0 60,0"]
        ),
        make_page(2, "bol-GEIH-mar2024.pdf", 6, prose(9.0), table_rows),
        make_page(
            2, "bol-GEIH-abr2024.pdf", 1, prose(9.0).replace("fue 9", "fue de 9")
        ),
        make_page(2, "bol-GEIH-may2009.pdf", 1, prose(9.0)),
        make_page(2, "bol-GEIH-set2024.pdf", 1, prose(9.0)),
        make_page(2, "bol-GEIH-oct2024 (1).pdf", 1, prose(9.0)),
        make_page(2, "bol-GEIH-nov2024.pdf.part", 1, prose(9.0)),
        make_page(3, "bol-GEIH-ene2024.pdf", 1, prose(25.0)),
    ]


def _make_sheet_cells() -> list[dict]:
    header_rows = {
        10: ["1999", None, " 2023.0 ", None, "2024p", "", "2024", None, "2030"],
        11: [
            "",
            "Oct - dic",
            "ENE - mar",
            " nov-ene*",
            "Ene - mar",
            "Dic 25 - feb 26",
            "Nov21-Ene22",
            "Prom",
            "Abr",
        ],
    }
    city_rows = {
        12: ["Total nacional", "1", "56.785", "-", "57", "0", " 55.5 ", "1", "1"],
        13: ["Zurabón A.M. ", "1", "nan", "40.1", "40.2", "40.5", "40.2"],
        14: ["Zurabón A.M.", "1", "99", "99"],
        15: ["PEN\u0303A", "1", "56,3", "56.3*", None, "61.3", "61.3"],
        16: ["Sin mapa", "1", "61.3", "", "", "61.3"],
        17: ["nan", "1", "1"],
        18: [None, "1", "1"],
    }
    sex_rows = {
        12: ["Hombres"],
        13: [" Hombres "],
        14: ["Formal", "1", "100.05", "0.04", "7", "-5", "10"],
        15: ["Informal", "1", "200", "50", "8", "5", None],
        16: ["Mujeres"],
        17: [None, "1", "-", "30", "9", "10"],
        18: ["Informal", "1", "20", "40", "11", "10"],
        19: ["MUJERES"],
        20: ["Mujeres", "1", "1", "1", "1", "1", "1"],
        21: ["Formal", "1", "1", "1", "1", "1", "1"],
    }
    return [
        *make_sheet(10, 1, "Prop informalidad", {**header_rows, **city_rows}),
        *make_sheet(10, 1, "Sexo", {**header_rows, **sex_rows}),
        *make_sheet(10, 1, "Índice", {**header_rows, **city_rows}),
        *make_sheet(
            11,
            1,
            "Prop informalidad",
            {**header_rows, 12: ["Total nacional", "1", "2", "3"]},
        ),
        *make_sheet(
            20, 2, "Prop informalidad", {**header_rows, 12: ["Sola", "1", "50", "51"]}
        ),
        *make_sheet(
            30,
            3,
            "Prop informalidad",
            {**header_rows, 12: ["Fija", "", "50.1", "50.1"], 13: ["Otra", "", "60"]},
        ),
    ]


def _make_cities() -> list[dict]:
    location = {
        "latitud": Decimal("4.500000"),
        "longitud": Decimal("-74.250000"),
        "region": "Centro",
    }
    cities = [
        (1, "Total nacional", {}),
        (1, "ZURABON AM", location),
        (1, "Zurabón A.M.", {}),
        (2, "Sin mapa", location),
    ]
    cities += [
        (1, "Peña", {"latitud": Decimal("1.000000")}),
        (3, "Fija", location),
        (3, "Otra", location),
    ]
    return [
        {
            "id_ciudad": city_id,
            "territorio_id": territory_id,
            "ciudad": name,
            **geo_fields,
        }
        for city_id, (territory_id, name, geo_fields) in enumerate(cities)
    ]


def _make_survey_persons() -> list[dict]:
    values_by_column = {
        "carpeta": ["2024", "2025", "2024", "_temp_downloads", "2025"],
        "mes": [1, 2, 12, 12, 1, 0, 13, None, 3],
        "dpto": ["31", "5", "05", "KA", "ka", "", None, "315", "31", "31", "31"],
        "clase": [1, 2, None, 3],
        "p6020": [1, 2, 2, 1, 9, None, 1],
        "p6040": [14, 15, 28, 29, 45, 46, 999, -1, None, 33, 34, 35, 36],
        "p6210": [1, 2, None],
        "rama2d": [10, 10, 10, 20, None, 10, 20, 10],
        "inglabo": [
            *[1e6] * 6,
            0.0,
            -5.0,
            NAN,
            None,
            0.25,
            999_999.5,
            1_000_000.5,
            2e6,
            3e6,
            8e5,
            1e9,
        ],
        "condicion": [1, 1, 2, 1, 3, 1, 1, None, 1, 4, 1, 2, 1, 1, 3, 1, 1, 1, 2],
        "cotiza": [1, 2, 2, None, 1, 2],
        "fex": [*(10.5 + weight for weight in range(20)), 0.0, NAN, None],
    }
    combinations = zip(range(600), *map(cycle, values_by_column.values()))
    rows = [
        make_person(person_id, **dict(zip(values_by_column, row)))
        for person_id, *row in combinations
    ]
    annual_rows = [
        make_person(1000 + index, archivo="anual.csv", mes=None, rama2d=77, inglabo=5.0)
        for index in range(2)
    ]
    return [*rows, *rows[:40], *rows[:3], *annual_rows]
