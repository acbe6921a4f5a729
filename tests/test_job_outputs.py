"""Tests for the files, logs and metrics that jobs emit in addition to their result."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from jornada.catalog import JOBS
from jornada.operators.columns import SchemaError
from jornada.plans.quality import suites
from tests import published
from tests.support import rate_lines, collect_sorted_tuples, write_inputs


def documents(json_dir: str) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(json_dir).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def records(csv_dir: str) -> list[dict]:
    file_contents = (file.read_bytes().decode() for file in Path(csv_dir).glob("*.csv"))
    return [
        record
        for text in file_contents
        for record in csv.DictReader(text.splitlines(keepends=True))
    ]


@pytest.fixture
def run(spark, odd_dir, output, reports):
    def run_and_get_report(job_name: str, data_dir: str = odd_dir) -> dict:
        JOBS[job_name](spark, data_dir, output.root)
        return reports(job_name)[-1]

    return run_and_get_report


def test_landing_writes_standard_csv_and_logs_failed_downloads(run):
    report = run("api_pages_landing")
    assert ' a,"b"\r\nñ\\' in [
        record["nombre_de_la_ocupaci_n"] for record in records(report["csv"])
    ]
    assert documents(report["log"]) == [{"territorio_id": 2, "fin": 50, "intentos": 8}]


def test_backlog_counts(run):
    assert run("bulletin_backlog") == {"present": 3, "missing": 6 * 50 - 3}


def test_bulletin_rejects_are_logged(run, output):
    report = run("bulletin_series_build")
    assert (report["accepted"], report["rejected"], report["months"]) == (36, 4, 35)
    assert report["period"] == [date(2009, 5, 1), date(2025, 7, 1)]
    log_entries = documents(output.latest("logs/rejected_bulletins"))
    assert all(entry["generado"] for entry in log_entries)
    assert {entry["nombre"]: entry["resultado"] for entry in log_entries} == {
        "bol-GEIH-mar2024.pdf": "sin_datos",
        "bol-GEIH-abr2024.pdf": "sin_datos",
        "bol-GEIH-set2024.pdf": "nombre_invalido",
        "bol-GEIH-oct2024 (1).pdf": "nombre_invalido",
    }


def test_validation_report_nests_summary_alerts_and_profile(spark, run):
    report = {
        entry["territorio_id"]: entry
        for entry in documents(run("lake_validation_report")["reports"])
    }[2]
    enrolment, bulletins, survey, _ = report["fuentes"]
    expected_counts = {
        "total_fuentes": 4,
        "ok": 1,
        "advertencia": 2,
        "parcial": 1,
        "pendiente": 0,
        "error": 0,
    }
    assert report["resumen"] == {**expected_counts, "listo_para_f3": True}
    expected_columns = ["nivel", "nombre de la ocupaci n"]
    assert enrolment["perfil"] == {
        "registros": 1,
        "columnas": expected_columns,
        "nulos": [1, 0],
        "duplicados": 0,
    }
    assert enrolment["alertas"] == [
        "faltan columnas: nombre_de_la_ocupaci_n, n_mero_de_inscritos_2019, n_mero_de_inscritos_2020",
        "más del 20% de campos vacíos en: nivel",
    ]
    assert bulletins["alertas"] == ["PDF de menos de 50000 bytes: 1"]
    assert survey["alertas"] == ["sin archivos en geih/2024"]
    undersized_df = spark.read.parquet(report["inventario"]).filter(
        "territorio_id = 2 and alerta is not null"
    )
    assert collect_sorted_tuples(undersized_df, "nombre", "tamanio", "modificado") == [
        ("bol-GEIH-feb2026.pdf", "48.8 KB", "2026-03-08 02:30")
    ]


def test_unreadable_and_incomplete_csv_files_are_reported(run):
    reasons = [entry["motivo"] for entry in documents(run("lake_csv_profile")["log"])]
    assert sorted(reasons) == ["archivo vacío", "no es UTF-8", "no es UTF-8"]
    assert (
        run("enrolment_csv_files_load").items()
        >= {"files_skipped": 2, "files_lacking_columns": 1}.items()
    )


def test_consolidation_rerun_overwrites_outputs(run, reports, tmp_path, output):
    first_report = run("consolidated_dataset_build")
    assert (
        first_report["series_rows"]
        == first_report["consolidated_rows"]
        == len(records(first_report["csv"]))
    )
    assert reports("series_clean")[0]["repeated_months_removed"] == 5
    assert reports("enrolment_clean")[0]["duplicates_removed"] == 3

    rate_rows = rate_lines({1: published.UNEMPLOYMENT}, **published.FIRST_MONTH)
    run(
        "consolidated_dataset_build",
        write_inputs(tmp_path, monthly_rates=rate_rows, enrolments=[]),
    )
    assert len(records(output.latest("primary/consolidated"))) == 34
    cleaned_records = sorted(
        records(output.latest("intermediate/clean_series")),
        key=lambda record: record["fecha"],
    )
    assert [record["variacion_anual_td"] for record in cleaned_records[11:16]] == [
        "",
        "-0.2",
        "1.0",
        "0.3",
        "0.4",
    ]


def test_metrics_report_does_not_require_forecasts(run, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        monthly_rates=rate_lines({1: published.UNEMPLOYMENT}, **published.FIRST_MONTH),
    )
    (document,) = documents(run("metrics_report", data_dir)["json"])
    assert document.pop("fecha_generado")
    assert document == {
        "territorio_id": 1,
        "datos": {"periodo": "May 2023 – Feb 2026", "observaciones": 34},
        "modelo": {
            "algoritmo": None,
            "mae_pp": None,
            "rmse_pp": None,
            "horizonte_meses": 6,
        },
        "indicadores_actuales": {
            "tasa_desocupacion": 9.2,
            "tasa_ocupacion": 58.0,
            "tgp": 64.0,
        },
    }


@pytest.mark.parametrize(
    "suite",
    ["series_quality_suite", "enrolment_quality_suite", "forecast_quality_suite"],
)
def test_suite_is_skipped_without_input(spark, tmp_path, reports, suite):
    assert JOBS[suite](spark, str(tmp_path)).collect() == []
    assert reports(suite)[0]["status"] == "skipped"


def test_suites_raise_schema_error_listing_missing_or_mistyped_columns(table):
    rates_df = table("monthly_rates", [])
    forecasts_df = table("stored_forecasts", [])
    with pytest.raises(SchemaError, match="fecha, tasa_ocupacion"):
        suites.check_series(rates_df.drop("fecha", "tasa_ocupacion"))
    with pytest.raises(SchemaError, match="fecha is string"):
        suites.check_series(rates_df.withColumn("fecha", rates_df.fecha.cast("string")))
    with pytest.raises(SchemaError, match="td_upper"):
        suites.check_forecasts(forecasts_df.drop("td_upper"), rates_df)


def test_enrolment_columns_are_matched_by_substring(spark, reports):
    enrolments_df = spark.createDataFrame(
        [(1, "Vigías", "A", "-3")],
        ["territorio_id", "Ocupación", "nivel", "inscritos 2019"],
    )
    assert collect_sorted_tuples(
        suites.check_enrolments(enrolments_df), "nulos", "negativos", "estado"
    ) == [(1, 1, "ADVERTENCIA")]
    assert reports("enrolment_quality_suite") == [
        {"has_rows": True, "missing_columns": ["n_mero_de_inscritos_2020"]}
    ]
