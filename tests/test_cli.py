from pathlib import Path

import pytest

from jornada.catalog import JOBS, STREAMS
from jornada.cli import main
from tests.odd_tables import make_lake_file
from tests.support import rate_lines, write_inputs


def test_list_describes_every_job_and_stream(capsys):
    main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == [*JOBS, *STREAMS]


def test_docs_list_every_job_and_stream():
    docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in (*JOBS, *STREAMS) if f"| `{name}` |" not in docs] == []


def test_stream_processes_available_data_and_stops(spark, tmp_path, output, capsys):
    inbox_dir = write_inputs(
        tmp_path / "inbox", lake_files=[make_lake_file(1, 1, "a", "corto.pdf", b"x")]
    )
    for options in ([], ["--compact"]):
        main(
            [
                "stream",
                "lake_alerts_stream",
                "--inbox",
                inbox_dir,
                "--output",
                output.root,
                *options,
            ]
        )
        assert "[corto.pdf]" in capsys.readouterr().out


def test_run_fails_on_missing_data_dir(spark, tmp_path, output):
    with pytest.raises(SystemExit, match="No such folder"):
        main(
            [
                "run",
                "star_schema_load",
                "--data",
                str(tmp_path / "nowhere"),
                "--output",
                output.root,
            ]
        )


def test_run_passes_parameters_to_job(spark, tmp_path, output, capsys):
    batch_dir = write_inputs(
        tmp_path / "delivery", monthly_rates=rate_lines({1: [9.0]}, year=2027)
    )
    main(
        [
            "run",
            "warehouse_incremental_load",
            "--data",
            batch_dir,
            "--output",
            output.root,
            "--set",
            "years=2010,2027",
        ]
    )
    assert "2027-01-01" in capsys.readouterr().out
    main(
        [
            "run",
            "history_forecast_view",
            "--output",
            str(tmp_path / "web"),
            "--set",
            f"warehouse_dir={output.root}",
        ]
    )
    assert "2027-01-01|historico" in capsys.readouterr().out
