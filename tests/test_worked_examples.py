"""Test jobs on small datasets against manually calculated expected results."""

import hashlib
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from jornada.catalog import JOBS
from tests.odd_tables import (
    DEPARTMENTS,
    ENROLMENT_FIELDS,
    ENROLMENT_HEADER,
    make_lake_file,
    make_person,
    make_sheet,
)
from tests.support import (
    NAN,
    FIXED_TIMESTAMP,
    month,
    make_rate_row,
    rate_lines,
    collect_sorted_tuples,
    write_inputs,
)

RATES_SHEET = "Prop informalidad"
NATIONAL = "Total nacional"
RATE = "tasa_desocupacion"
JANUARY, FEBRUARY, MARCH = (date(2024, month_num, 1) for month_num in (1, 2, 3))
LAST_FEBRUARY = date(2023, 2, 1)
HEADERS = {10: ["", "2023", "2024"], 11: ["", "Ene - mar", "Ene - mar", "Feb - abr"]}
CITY_ROWS = {
    12: [NATIONAL, "60", "58", "57"],
    13: ["Río A.M.", "50", "40", "44"],
    14: ["Sola", "-", "44", "-"],
}
SEX_ROWS = {
    13: ["Hombres"],
    14: ["", "0", "30"],
    15: ["", "5", "70"],
    16: ["Mujeres"],
    17: ["", "", "150"],
}
CELLS = make_sheet(1, 1, RATES_SHEET, HEADERS | CITY_ROWS) + make_sheet(
    1, 1, "Sexo", HEADERS | SEX_ROWS | {18: ["", "", "150"]}
)
CITIES = [
    {
        "id_ciudad": 7,
        "territorio_id": 1,
        "ciudad": "Río AM",
        "latitud": Decimal(4),
        "longitud": Decimal(-74),
    },
    {"id_ciudad": 8, "territorio_id": 1, "ciudad": "Sola"},
    {"id_ciudad": 9, "territorio_id": 1, "ciudad": NATIONAL},
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_inputs(tmp_path, **tables)
    )


def make_enrolments(*rows: tuple) -> list[dict]:
    return [
        {"fila_id": n, "territorio_id": 1, **dict(zip(ENROLMENT_FIELDS, row))}
        for n, row in enumerate(rows)
    ]


def forecast(
    forecast_id: int,
    month_index: int,
    rate: int,
    model: str = "a",
    year: int = 2025,
    **overrides,
) -> dict:
    metrics = {
        "td_predicha": rate,
        "td_lower": rate - 1,
        "td_upper": rate + 1,
        "mae": 0.5,
        "rmse": 0.75,
        **overrides,
    }
    run_metadata = {
        "territorio_id": 1,
        "modelo": model,
        "fecha_generado": datetime(year, 1, 1),
    }
    return {
        "prediccion_id": forecast_id,
        "fecha": month(month_index),
        **run_metadata,
        **{k: Decimal(v) for k, v in metrics.items()},
    }


def test_labour_rates_are_weighted_over_deduplicated_adults(run):
    adults = [
        make_person(1, fex=6.0, p6020=1),
        make_person(2, fex=2.0, condicion=2, p6020=2),
        make_person(3, fex=2.0, condicion=3),
    ]
    excluded = [
        make_person(4, p6040=14),
        make_person(5, fex=0.0),
        make_person(6, mes=13),
        make_person(7, carpeta="_temp_downloads"),
    ]
    rates_df = run(
        "survey_labour_rates",
        survey_persons=adults * 2 + excluded,
        departments=DEPARTMENTS,
    )
    assert collect_sorted_tuples(rates_df.filter("zona = 'Total'").drop("zona")) == [
        (JANUARY, 2, "Hombre", 1, 6.0, 0.0, 100.0, 100.0),
        (JANUARY, 2, "Mujer", 1, 2.0, 100.0, 0.0, 100.0),
        (JANUARY, 2, "Sin dato", 1, 2.0, None, 0.0, 0.0),
        (JANUARY, 2, "Total", 3, 10.0, 25.0, 60.0, 80.0),
    ]


def test_moving_quarters_aggregate_across_months(run):
    workers = [
        make_person(1, cotiza=2, fex=1.0),
        make_person(2, cotiza=1, fex=3.0, mes=2),
        make_person(3, cotiza=2, condicion=2),
    ]
    quarters_df = run(
        "survey_informality_moving_quarter",
        survey_persons=workers,
        departments=DEPARTMENTS,
    )
    assert collect_sorted_tuples(quarters_df) == [
        (2, FEBRUARY, 2, 2, 25.0),
        (2, MARCH, 1, 1, 0.0),
    ]


def test_national_series_unions_both_tables_and_ignores_missing_months(run):
    history_rows = [
        make_person(1, carpeta="2021", fex=9.0),
        make_person(2, carpeta="2021", condicion=2),
        make_person(3, carpeta="2024"),
    ]
    current_rows = [
        make_person(1, dpto="zz", fex=3.0),
        make_person(2, condicion=2),
        make_person(3, condicion=3),
    ]
    current_rows.append(make_person(4, mes=2, condicion=3))
    series_df = run(
        "survey_national_series",
        survey_history=history_rows * 2,
        survey_persons=current_rows,
    )
    assert collect_sorted_tuples(series_df) == [
        (
            date(2021, 1, 1),
            2,
            10.0,
            90.0,
            100.0,
            None,
            None,
            None,
            None,
            None,
            10.0,
            10.0,
        ),
        (JANUARY, 3, 25.0, 60.0, 80.0, None, 10.0, None, None, None, 17.5, 17.5),
        (FEBRUARY, 1, None, 0.0, 0.0, None, 25.0, 10.0, None, None, 17.5, 17.5),
    ]


def test_income_summary_and_boxplot_statistics(run):
    incomes = [1.0, 2.0, 3.0, 4.0, 100.0, 0.0, -5.0, NAN]
    earners = [
        make_person(n, inglabo=income, p6020=2, rama2d=10)
        for n, income in enumerate(incomes)
    ] * 2
    summary_df = run("income_describe", survey_persons=earners, departments=DEPARTMENTS)
    assert collect_sorted_tuples(
        summary_df, "n", "media", "minimo", "p25", "mediana", "p75", "maximo"
    ) == [(5, 22, 1, 2, 3, 4, 100)]
    assert summary_df.first().desviacion == approx(1902.5**0.5)
    boxplot_stats = collect_sorted_tuples(
        run("income_boxplot"), "n", "q1", "q3", "bigote_inf", "bigote_sup", "atipicos"
    )
    assert boxplot_stats == [(5, 2, 4, 1, 4, 1)]


def test_header_columns_map_to_middle_month_of_quarter(run):
    header_rows = {
        10: ["", "2023.0", "", "2024p"],
        11: ["", "Ene - mar", "Dic 23 - feb 24", "ene-mar", "Promedio"],
    }
    periods_df = run(
        "sheet_header_periods", sheet_cells=make_sheet(1, 1, RATES_SHEET, header_rows)
    )
    assert collect_sorted_tuples(
        periods_df, "col_idx", "anio_cabecera", "fecha", "repetida"
    ) == [
        (1, 2023, LAST_FEBRUARY, False),
        (2, 2023, JANUARY, False),
        (3, 2023, LAST_FEBRUARY, True),
        (4, 2023, None, False),
    ]


def test_latest_year_ranks_only_cities_matched_by_exact_name(run):
    ranking_df = run("informality_latest_year", sheet_cells=CELLS, cities=CITIES)
    assert collect_sorted_tuples(
        ranking_df, "puesto", "id_ciudad", "fecha", "sexo", "tasa_informalidad"
    ) == [
        (None, 9, FEBRUARY, "Hombres", None),
        (None, 9, FEBRUARY, "Mujeres", None),
        (1, 9, FEBRUARY, "Total", 58.0),
        (2, 9, MARCH, "Total", 57.0),
        (3, 8, FEBRUARY, "Total", 44.0),
    ]


def test_city_map_joins_on_normalised_name(run):
    city_map_df = run("informality_city_map", sheet_cells=CELLS, cities=CITIES)
    assert collect_sorted_tuples(
        city_map_df, "ciudad", "fecha", "tasa_informalidad", "id_ciudad", "ubicada"
    ) == [
        ("Río A.M.", MARCH, 44.0, 7, True),
        ("Sola", FEBRUARY, 44.0, 8, False),
    ]


def test_sex_gap_requires_complete_counts(run):
    assert collect_sorted_tuples(run("informality_sex_gap", sheet_cells=CELLS)) == [
        (1, FEBRUARY, 70.0, 50.0, approx(55.0), 20.0)
    ]


def test_trend_view_includes_previous_year_rate(run):
    assert collect_sorted_tuples(
        run("informality_trend_view", sheet_cells=CELLS).drop("territorio_id")
    ) == [
        ("Río A.M.", "Total", 2023, 1, 50.0, None),
        ("Río A.M.", "Total", 2024, 2, 42.0, 50.0),
        ("Sola", "Total", 2024, 1, 44.0, None),
        (NATIONAL, "Hombres", 2024, 1, 70.0, None),
        (NATIONAL, "Mujeres", 2024, 1, 50.0, None),
        (NATIONAL, "Total", 2023, 1, 60.0, None),
        (NATIONAL, "Total", 2024, 2, 57.5, 60.0),
    ]


def test_panorama_view_uses_latest_valid_value_per_indicator(run):
    rate_rows = [
        make_rate_row(1, 1, JANUARY, 9.0, 50.0),
        make_rate_row(2, 1, FEBRUARY, 90.0, 51.0),
        make_rate_row(3, 1, FEBRUARY, 8.0),
    ]
    assert collect_sorted_tuples(
        run("panorama_view", monthly_rates=rate_rows, sheet_cells=CELLS)
    ) == [
        (1, 2023, 0, None, None, None, 60.0),
        (1, 2024, 2, 9.0, 51.0, 64.0, 57.0),
    ]


def test_feature_matrix_keeps_only_complete_rows(run):
    (row,) = run(
        "feature_matrix",
        monthly_rates=rate_lines({1: [6.0 + index for index in range(13)]}),
    ).collect()
    assert (row.fecha, row.lag1, row.lag2, row.lag3, row.lag12) == (
        month(12),
        17,
        16,
        15,
        6,
    )
    assert (row.ma3, row.ma6) == (17, 15.5)
    assert row.mes_dummies == [0] * 11


def test_row_based_and_calendar_yoy_changes_differ_after_gap(run):
    rate_rows = [
        row
        for row in rate_lines({1: [6.0 + index for index in range(14)]})
        if row["fecha"] != month(5)
    ]
    changes_df = run("rates_yoy_change", monthly_rates=rate_rows).filter(
        f"indicador = '{RATE}' and year(fecha) = 2021"
    )
    assert collect_sorted_tuples(
        changes_df, "fecha", "var_filas", "var_calendario"
    ) == [(month(12), None, 12.0), (month(13), 13.0, 12.0)]


def test_moving_averages_skip_missing_values(run):
    features_df = run(
        "rates_lags_and_moving_means",
        monthly_rates=rate_lines({1: [6.0, NAN, 9.0, 10.0]}),
    )
    assert collect_sorted_tuples(
        features_df.filter(f"indicador = '{RATE}'"), "fecha", "lag1", "ma3", "ma6"
    ) == [
        (month(0), None, 6.0, 6.0),
        (month(1), 6.0, 6.0, 6.0),
        (month(2), None, 7.5, 7.5),
        (month(3), 9.0, 9.5, 8.333),
    ]


def test_series_statistics_exclude_out_of_range_rates(run):
    rate_rows = [
        make_rate_row(n, 1, month(12 * n), rate, 70 - rate)
        for n, rate in enumerate([6.0, 8.0, 16.0, 99.0])
    ]
    assert collect_sorted_tuples(run("seasonal_profile", monthly_rates=rate_rows)) == [
        (1, 1, "Ene", 3, 10.0)
    ]
    summary_df = (
        run("rates_describe")
        .filter(f"indicador = '{RATE}'")
        .drop("territorio_id", "indicador")
    )
    assert collect_sorted_tuples(summary_df) == [
        (3, 10.0, approx(28**0.5), 6.0, 7.0, 8.0, 12.0, 16.0, 16.0)
    ]
    bins_df = run("rates_histogram").filter(f"indicador = '{RATE}' and n > 0")
    assert collect_sorted_tuples(bins_df, "bin", "desde", "hasta", "n") == [
        (0, 6.0, 7.0, 1),
        (2, 8.0, 9.0, 1),
        (9, 15.0, 16.0, 1),
    ]
    assert collect_sorted_tuples(
        run("rates_correlation").filter(f"indicador_a = '{RATE}'"), "n", "r"
    ) == [(3, None), (3, -1), (3, 1)]


def test_reports_range_violations_and_series_gaps(run):
    violations_df = run(
        "rates_range_offenders",
        monthly_rates=rate_lines({1: [4.0, None, NAN, 25.0, 26.0]}),
    )
    assert collect_sorted_tuples(
        violations_df, "fila_id", "valor", "lado", "limite"
    ) == [(0, 4.0, "bajo", 5.0), (4, 26.0, "alto", 25.0)]
    assert collect_sorted_tuples(run("series_gap_report")) == [
        (1, month(1), month(2), 2)
    ]


def test_traffic_light_status_changes_above_ten_and_twelve(run):
    external_rows = [
        {"territorio_id": 1, "anio": 2020 + n, "tasa": rate}
        for n, rate in enumerate([10.0, 12.0, 12.1])
    ]
    status_df = run(
        "external_rate_traffic_light",
        external_rates=external_rows * 2,
        monthly_rates=rate_lines({1: [8.0, 9.0]}),
    )
    assert collect_sorted_tuples(status_df, "anio", "semaforo") == [
        (2020, "verde"),
        (2021, "amarillo"),
        (2022, "rojo"),
    ]


def test_occupation_rankings_use_untruncated_names(run):
    footwear_occupation, paper_occupation = (
        f"Operadores de máquinas para fabricar {product}"
        for product in ("calzado", "papel")
    )
    enrolment_rows = make_enrolments(
        (footwear_occupation, "A", "10", "5"),
        (paper_occupation, "B", "30", "n/d"),
        (footwear_occupation, None, "2.5", "14"),
    )
    assert collect_sorted_tuples(
        run("top_enrolment_lines", enrolments=enrolment_rows),
        "puesto",
        "ocupacion",
        "total",
    ) == [
        (1, paper_occupation, 30.0),
        (2, footwear_occupation, 16.5),
        (3, footwear_occupation, 15.0),
    ]
    assert collect_sorted_tuples(run("top_occupations")) == [
        (1, footwear_occupation, 31),
        (2, paper_occupation, 30),
    ]
    assert collect_sorted_tuples(
        run("occupation_year_comparison"), "puesto", "total", "diferencia"
    ) == [(1, 30, -30), (2, 15, -5)]


def test_level_shares_are_computed_per_territory_and_year(run):
    levels_df = run(
        "enrolment_by_level",
        enrolments=make_enrolments(("x", "A", "1", "0"), ("y", None, "3", "")),
    )
    assert collect_sorted_tuples(levels_df.drop("territorio_id")) == [
        ("A", 2019, 1, 1, 25.0),
        ("A", 2020, 1, 0, None),
        ("Sin dato", 2019, 1, 3, 75.0),
        ("Sin dato", 2020, 1, 0, None),
    ]


def test_forecast_runs_are_validated_and_view_uses_latest_run(run):
    forecast_rows = [forecast(n, n, 10) for n in range(1, 7)] + [
        forecast(7, 0, 30, "b", 2026, td_lower=31, mae=2)
    ]
    checks_df = run(
        "forecast_quality_suite",
        stored_forecasts=forecast_rows,
        monthly_rates=rate_lines({1: [9.0]}),
    )
    assert collect_sorted_tuples(checks_df) == [
        (1, 1, "a", 6, *[True] * 8),
        (7, 1, "b", 1, *[False] * 5, True, False, False),
    ]
    assert collect_sorted_tuples(run("history_forecast_view")) == [
        (1, month(0), "historico", 9.0, None, None, None),
        (1, month(0), "prediccion", 30.0, 31.0, 31.0, "b"),
    ]


def test_download_plan_sanitises_filenames_and_skips_duplicate_or_existing_files(run):
    link_texts = ["Ocupados (enero)", "Ocupados (enero)", "Vivienda", "Diccionario"]
    base_link = {"territorio_id": 1, "anio": 2024, "url": "u"}
    links = [
        {**base_link, "enlace_id": n, "texto": text}
        for n, text in enumerate(link_texts)
    ]
    existing_files = [make_lake_file(1, 1, "geih/2024", "Vivienda.zip", "")]
    plan_df = run(
        "catalog_download_plan", catalog_links=links, lake_files=existing_files
    )
    assert collect_sorted_tuples(plan_df, "enlace_id", "nombre_archivo", "accion") == [
        (0, "Ocupados__enero_.zip", "descargar"),
        (1, "Ocupados__enero_.zip", "repetido"),
        (2, "Vivienda.zip", "existe"),
    ]


def test_lake_files_are_inventoried_profiled_validated_and_loaded(run):
    csv_text = f"{ENROLMENT_HEADER}\nx,A,1,\nx,A,1,\n"
    bulletin = make_lake_file(2, 1, "dane_boletines", "a.pdf", "x" * 1536)
    files = [make_lake_file(1, 1, "sena", "sena_inscritos.csv", csv_text), bulletin]
    assert collect_sorted_tuples(
        run("lake_file_inventory", lake_files=files),
        "archivo_id",
        "tamanio",
        "modificado",
        "md5",
    )[1] == ((2, "1.5 KB", "2026-03-08 02:30", hashlib.md5(b"x" * 1536).hexdigest()))
    profile = collect_sorted_tuples(
        run("lake_csv_profile"),
        "posicion",
        "registros",
        "nulos",
        "duplicados",
        "alerta",
    )
    assert profile == [
        (1, 2, 0, 1, False),
        (2, 2, 0, 1, False),
        (3, 2, 0, 1, False),
        (4, 2, 2, 1, True),
    ]
    assert collect_sorted_tuples(
        run("lake_validation_report"), "fuente", "estado", "archivos", "listo_para_f3"
    ) == [
        ("DANE_boletines", "ADVERTENCIA", 1, True),
        ("FILCO", "PENDIENTE", 0, True),
        ("GEIH", "PENDIENTE", 0, True),
        ("SENA", "ADVERTENCIA", 1, True),
    ]
    assert collect_sorted_tuples(run("enrolment_csv_files_load")) == [
        (1, 1, "x", "A", 1.0, None),
        (1, 2, "x", "A", 1.0, None),
    ]


def test_survey_csv_load_parses_scientific_notation(run):
    csv_text = (
        "MES,inglabo,p6040\n1e0,1.5E7,3e1\n2,1e+06,\n3,NaN,12d\n4,1e999,Infinity\n"
    )
    files = [make_lake_file(1, 1, "geih/2024", "a.csv", csv_text)]
    loaded_df = run("survey_csv_files_load", lake_files=files, departments=DEPARTMENTS)
    assert collect_sorted_tuples(loaded_df, "mes", "ingreso_laboral", "grupo_edad") == [
        (1, 15_000_000.0, "29-45"),
        (2, 1_000_000.0, None),
        (3, None, None),
        (4, None, None),
    ]


def test_retried_api_pages_are_deduplicated(run):
    body = json.dumps([dict(zip(ENROLMENT_FIELDS, ("x", "A", "1", "2")))])
    responses = [(0, 500, "error"), (0, 200, body), (0, 200, body), (50, 200, "[]")]
    pages = [
        {
            "respuesta_id": n,
            "territorio_id": 1,
            "desde": offset,
            "estado": status,
            "cuerpo": text,
            "recibido": FIXED_TIMESTAMP,
        }
        for n, (offset, status, text) in enumerate(responses)
    ]
    assert collect_sorted_tuples(
        run("api_pages_landing", api_pages=pages), *ENROLMENT_FIELDS
    ) == [("x", "A", "1", "2")]


def test_holdout_split_rules_differ_on_short_series(run):
    split_df = run("holdout_split", monthly_rates=rate_lines({1: [9.0] * 10}))
    assert collect_sorted_tuples(
        split_df.groupBy("conjunto_80", "conjunto_min6").agg({"posicion": "max"})
    ) == [
        ("test", "test", 10),
        ("train", "test", 8),
        ("train", "train", 4),
    ]


def test_comparison_groups_use_population_stddev(run):
    external_rows = [
        {"territorio_id": 1, "anio": year, "tasa": rate}
        for year, rate in ((2015, 8.0), (2016, 12.0))
    ]
    rate_rows = rate_lines({1: [6.0, 99.0, 7.0]}, year=2024, start=10)
    assert collect_sorted_tuples(
        run(
            "source_comparison_groups",
            external_rates=external_rows * 2,
            monthly_rates=rate_rows,
        )
    ) == [
        (1, "externa", 2, 10.0, 2.0, 8.0, 12.0),
        (1, "serie_2023_2024", 1, 6.0, 0.0, 6.0, 6.0),
        (1, "serie_2025_2026", 1, 7.0, 0.0, 7.0, 7.0),
    ]


def test_boxplot_statistics_are_computed_per_city(run):
    assert collect_sorted_tuples(run("informality_boxplot", sheet_cells=CELLS)) == [
        (1, "Río A.M.", 3, 42.0, 44.0, 47.0, 40.0, 50.0, 0),
        (1, "Sola", 1, 44.0, 44.0, 44.0, 44.0, 44.0, 0),
    ]


def test_constraint_violations_are_counted_before_and_after_loading(run):
    tables = {
        "departments": DEPARTMENTS + DEPARTMENTS[:1],
        "cities": CITIES,
        "sheet_cells": CELLS,
        "stored_forecasts": [forecast(1, 0, 9), forecast(2, 0, 9, "b")],
        "monthly_rates": rate_lines({1: [9.0] * 3}, year=2009, start=10),
        "survey_persons": [
            make_person(1, dpto="5", mes=None),
            make_person(2, dpto="ka", mes=13),
            make_person(3, dpto=None),
        ],
        "enrolments": make_enrolments(("x" * 151, "y" * 100, "1", "1")),
    }
    assert collect_sorted_tuples(
        run("warehouse_constraint_audit", **tables).drop("ok")
    ) == [
        ("ciudad_unica", 3, 0),
        ("codigo_unico", 4, 1),
        ("encuesta_departamento", 3, 1),
        ("encuesta_mes_nulo", 3, 1),
        ("encuesta_mes_rango", 3, 1),
        ("nivel_largo", 1, 0),
        ("ocupacion_largo", 1, 1),
        ("prediccion_unica", 2, 1),
        ("serie_periodo", 3, 2),
    ]
    assert collect_sorted_tuples(run("warehouse_integrity_check").filter("not ok")) == [
        ("fact_informalidad->dim_ciudad", 9, 3, False)
    ]


def test_non_default_survey_year_is_included_only_when_requested(spark, tmp_path):
    files = [make_lake_file(1, 1, "geih/2026", "a.csv", "mes\n1\n")]
    records = [make_person(1, carpeta="2026", inglabo=5.0)]
    input_dir = write_inputs(
        tmp_path, lake_files=files, survey_persons=records, departments=DEPARTMENTS
    )
    for job_name, expected_count in {
        "lake_file_inventory": 1,
        "survey_csv_files_load": 1,
        "income_quantiles_approx": 6,
    }.items():
        assert [
            JOBS[job_name](spark, input_dir, **options).count()
            for options in ({}, {"years": [2026]})
        ] == [0, expected_count]
    report_df = JOBS["lake_validation_report"](spark, input_dir, years=[2026])
    assert collect_sorted_tuples(report_df.filter("fuente = 'GEIH'"), "estado") == [
        ("OK",)
    ]
