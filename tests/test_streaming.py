"""Test that streaming jobs still match the batch result after a mid-batch failure and restart."""

import os
from collections import defaultdict
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from jornada.sources import versions
from jornada.streaming.informality_upsert import InformalityUpsert
from jornada.streaming.lake_alerts import LakeAlerts
from jornada.streaming.latest_indicators import LatestIndicators
from jornada.streaming.model_update import HoltWintersUpdate
from jornada.streaming.monthly_refresh import MonthlyRefresh
from jornada.streaming.survey_load import SurveyLoad
from tests.odd_tables import (
    DEPARTMENTS,
    make_lake_file,
    monthly_rates,
    make_page,
    make_person,
    prose,
    make_sheet,
)
from tests.support import (
    NAN,
    as_arrow,
    month,
    make_rate_row,
    rate_lines,
    run_reference_holt_winters,
    collect_sorted_tuples,
    two_year_start,
    write_inputs,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes an input file and runs the job.

    If ``killed_after`` is set, the job fails right after committing that table and is then restarted.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_commit = versions.commit

    def write_and_run(job, rows, killed_after=None):
        def commit_then_fail(spark, version, snapshot):
            original_commit(spark, version, snapshot)
            if version.startswith(killed_after.path):
                raise OSError("killed")

        pq.write_table(
            as_arrow(job.source, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        if killed_after:
            with mock.patch.object(versions, "commit", commit_then_fail), pytest.raises(
                StreamingQueryException
            ):
                job.catch_up(str(input_dir))
        job.catch_up(str(input_dir))

    return write_and_run


def test_latest_indicators(output, deliver):
    job = LatestIndicators(output)
    deliver(
        job,
        [
            make_rate_row(5, 1, month(3), 9.0),
            make_rate_row(6, 1, month(4), NAN),
            make_rate_row(7, 2, month(0), None),
        ],
    )
    deliver(
        job,
        [make_rate_row(8, 1, month(1), 7.0), make_rate_row(2, 1, month(3), 8.0)],
        killed_after=job.indicators,
    )
    assert job.current().count() == 6
    assert collect_sorted_tuples(
        job.current().filter("indicador = 'tasa_desocupacion'").drop("indicador")
    ) == [
        (1, month(3), 8.0, 3, 1),
        (2, None, None, 0, 1),
    ]


def test_lake_alerts(output, deliver):
    job = LakeAlerts(output)
    deliver(
        job,
        [
            make_lake_file(1, 1, "a", "z.pdf", b"x"),
            make_lake_file(2, 1, "b", "justo.pdf", b"x" * 50_000),
        ],
    )
    deliver(
        job,
        [
            make_lake_file(3, 1, "a", "Y.PDF", b""),
            make_lake_file(4, 1, "a", "z.txt", b"xx"),
        ],
        killed_after=job.alerts,
    )
    deliver(job, [make_lake_file(5, 1, "b", "z.csv", b"x")], killed_after=job.arrivals)
    assert collect_sorted_tuples(job.current()) == [
        (1, "a", 3, 3, ["Y.PDF", "z.pdf"], "ADVERTENCIA"),
        (1, "b", 2, 50_001, [], "OK"),
    ]
    assert collect_sorted_tuples(job.alerts.read(), "archivo_id") == [(1,), (3,)]


def test_running_stream_processes_files_in_micro_batches(output, tmp_path, reports):
    for file_id in range(2):
        write_inputs(
            tmp_path / "inbox" / str(file_id),
            lake_files=[make_lake_file(file_id, 1, "a", "z.txt", b"x")],
        )
    job = LakeAlerts(output)
    query = job.follow(str(tmp_path / "inbox"), every="0 seconds", files_per_batch=1)
    query.processAllAvailable()
    query.stop()
    assert [report["batch"] for report in reports(job.name)] == [0, 1]
    assert collect_sorted_tuples(job.current(), "archivos") == [(2,)]


def test_file_with_old_modification_time_is_processed(output, tmp_path):
    job = LakeAlerts(output)
    for file_id, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        folder = write_inputs(
            tmp_path / "inbox" / str(file_id),
            lake_files=[make_lake_file(file_id, 1, "a", "z.txt", b"x")],
        )
        os.utime(f"{folder}/lake_files.parquet", (mtime, mtime))
        job.catch_up(str(tmp_path / "inbox"))
    assert collect_sorted_tuples(job.current(), "archivos") == [(2,)]


def test_informality_upsert(output, deliver):
    def make_edition(edition_id: int, *rates: str) -> list[dict]:
        rows = {
            10: ["", "2024"],
            11: ["", "Ene - mar", "Feb - abr"],
            12: ["Sola", *rates],
        }
        return make_sheet(edition_id, 1, "Prop informalidad", rows)

    job = InformalityUpsert(output)
    deliver(job, make_edition(2, "52", "-") * 2)
    deliver(
        job,
        make_edition(1, "51", "41") + make_edition(2, "52", "-"),
        killed_after=job.editions,
    )
    assert collect_sorted_tuples(job.current()) == [
        (1, date(2024, 2, 1), "Sola", 52.0, 51.0, 2, 2),
        (1, date(2024, 3, 1), "Sola", 41.0, 41.0, 1, 1),
    ]


def test_survey_load(output, deliver, table):
    job = SurveyLoad(output, table("departments", DEPARTMENTS))
    initial_rows = [
        make_person(1, inglabo=10.0),
        make_person(2, carpeta="2025", mes=12, dpto="5", condicion=2, inglabo=NAN),
    ]
    invalid_rows = [
        make_person(5, mes=None),
        make_person(6, mes=13),
        make_person(7, carpeta="_temp_downloads"),
    ]
    late_rows = [make_person(3, inglabo=5.0), make_person(4, dpto="zz", inglabo=-1.0)]
    deliver(job, initial_rows * 2)
    deliver(job, initial_rows + late_rows + invalid_rows, killed_after=job.persons)
    deliver(job, [make_person(8, mes=0)])
    assert collect_sorted_tuples(job.current()) == [
        (date(2024, 1, 1), None, 1, 1, 0, 0.0),
        (date(2024, 1, 1), 2, 2, 2, 0, 15.0),
        (date(2025, 12, 1), 1, 1, 0, 1, 0.0),
    ]
    assert collect_sorted_tuples(job.persons.read(), "persona_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(job.rejects.read(), "persona_id") == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]


def test_holt_winters_update_matches_row_by_row_reference(output, deliver):
    late_rows = [
        make_rate_row(1000 + offset, 2, month(index, 2025), 9.9)
        for offset, index in enumerate([3, 1, 3, 5, 4, 6])
    ]
    rows = monthly_rates() + late_rows
    accepted_rates = defaultdict(dict)
    skipped_counts = defaultdict(int)
    for row in rows:
        key = row["territorio_id"]
        rate = row["tasa_desocupacion"]
        if (
            rate is not None
            and 5 <= rate <= 25
            and row["fecha"] > max(accepted_rates[key], default=date.min)
        ):
            accepted_rates[key][row["fecha"]] = rate
        else:
            skipped_counts[key] += 1
    expected = []
    for key, rates in sorted(accepted_rates.items()):
        if len(values := list(rates.values())) >= 24:
            final_state = run_reference_holt_winters(
                values, 0.3, 0.05, 0.2, *two_year_start(values)
            )
            level = pytest.approx(final_state.level)
            next_forecast = pytest.approx(final_state.forecasts[0])
            expected.append(
                (
                    key,
                    len(values),
                    skipped_counts[key],
                    max(rates),
                    level,
                    next_forecast,
                )
            )

    job = HoltWintersUpdate(output)
    deliver(job, rows[:15])
    deliver(job, rows[15:150], killed_after=job.models)
    deliver(job, rows[150:])
    assert collect_sorted_tuples(job.current()) == expected


def test_micro_batch_reads_only_affected_partitions(output, table):
    def make_edition(territory_id: int) -> list[dict]:
        return make_sheet(
            territory_id,
            territory_id,
            "Prop informalidad",
            {10: ["", "2024"], 11: ["", "Ene"], 12: ["Sola", "5"]},
        )

    batches_by_job = {
        InformalityUpsert(output): (make_edition(1), make_edition(2)),
        SurveyLoad(output, table("departments", DEPARTMENTS)): (
            [make_person(1)],
            [make_person(2, mes=2)],
        ),
        MonthlyRefresh(output): [
            [make_page(n, f"bol-GEIH-ene202{n}.pdf", 1, prose(9.0))] for n in (1, 2)
        ],
    }
    for job, (first_batch, second_batch) in batches_by_job.items():
        job.apply(job.prepare(table(job.source, first_batch)), 0)
        original_contents = {
            file: file.read_bytes() for file in Path(job.path("")).rglob("*.parquet")
        }
        # Corrupt the existing files so that the second batch fails if it reads any of them.
        for file in original_contents:
            file.write_bytes(b"spoilt")
        job.apply(job.prepare(table(job.source, second_batch)), 1)
        for file, content in original_contents.items():
            file.write_bytes(content)
        assert original_contents and job.current().count() == 2
