"""Run the labour-market jobs and streams, and query or compact what they stored."""

import argparse
import ast
import logging
from collections.abc import Sequence

from jornada.catalog import JOBS, STREAMS, run_job
from jornada.operators.columns import SchemaError
from jornada.plans.forecasting.publishing import PublishingError
from jornada.plans.warehouse.tables import Warehouse
from jornada.reporting import log
from jornada.session import build_session, work_scope
from jornada.sources import filesystem
from jornada.sources.outputs import Output


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, PublishingError, SchemaError) as error:
        raise SystemExit(f"jornada: {error}") from error


def _list_command(_: argparse.Namespace) -> None:
    for name, job in {**JOBS, **STREAMS}.items():
        print(f"{name:34} {job.__doc__.splitlines()[0]}")


def _run_command(arguments: argparse.Namespace) -> None:
    output = _create_output(arguments, arguments.data)
    with work_scope(output.spark):
        df = run_job(
            arguments.job,
            output.spark,
            arguments.data,
            output.root,
            **dict(arguments.options),
        )
        result = getattr(output, arguments.format)(f"results/{arguments.job}", df)
    result.read().show(arguments.show)
    print(f"{result.count} rows in {result.path}")


def _stream(arguments: argparse.Namespace) -> None:
    output = _create_output(arguments, arguments.data, arguments.inbox)
    job = STREAMS[arguments.stream].with_data(
        output, arguments.data, **dict(arguments.options)
    )
    if arguments.compact:
        job.compact()
    if arguments.every:
        job.follow(
            arguments.inbox, arguments.every, arguments.files_per_batch
        ).awaitTermination()
    else:
        job.catch_up(arguments.inbox, arguments.files_per_batch)
        job.current().show(arguments.show)


def _sql_command(arguments: argparse.Namespace) -> None:
    output = _create_output(arguments, arguments.output)
    Warehouse(output).register_views()
    output.spark.sql(arguments.query).show(arguments.show, truncate=False)


def _compact_command(arguments: argparse.Namespace) -> None:
    output = _create_output(arguments, arguments.output)
    tables = Warehouse(output).tables
    output.report(
        "compact",
        **{name: table.compact() for name, table in tables.items() if table.has_rows()},
    )


def _create_output(arguments: argparse.Namespace, *required_dirs: str) -> Output:
    """Build the Spark session, check that the required directories exist and return an ``Output``.

    Jobs skip missing inputs, so without this check a run with a mistyped path would appear to succeed.
    """
    spark = build_session(arguments.master)
    for directory in required_dirs:
        if not filesystem.exists(spark, directory):
            raise FileNotFoundError(f"No such folder: {directory}")
    return Output(spark, arguments.output)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` option. Values that are not Python literals, such as paths, remain strings."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    base_parser = argparse.ArgumentParser(add_help=False)
    base_parser.add_argument(
        "--output",
        required=True,
        help="folder for the warehouse, files and run reports",
    )
    base_parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    base_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[base_parser])
    input_parser.add_argument(
        "--data", default=".", help="folder of input tables; by default the current one"
    )
    input_parser.add_argument(
        "--set",
        dest="options",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as years=2010,2027 or warehouse_dir=OUT; may be repeated",
    )

    parser = argparse.ArgumentParser(prog="jornada", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name every job and stream").set_defaults(
        command=_list_command
    )

    run = commands.add_parser(
        "run", parents=[input_parser], help="run a job and store its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    run.set_defaults(command=_run_command)

    stream = commands.add_parser(
        "stream",
        parents=[input_parser],
        help="process the files that arrive in a folder",
    )
    stream.add_argument("stream", choices=STREAMS, metavar="STREAM")
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and stop",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="most files in one batch; by default all that arrived",
    )
    stream.add_argument(
        "--compact",
        action="store_true",
        help="first merge the versions of the stream's tables",
    )
    stream.set_defaults(command=_stream)

    sql = commands.add_parser(
        "sql", parents=[base_parser], help="query the warehouse tables with Spark SQL"
    )
    sql.add_argument("query")
    sql.set_defaults(command=_sql_command)

    compact = commands.add_parser(
        "compact",
        parents=[base_parser],
        help="merge the versions of each warehouse table",
    )
    compact.set_defaults(command=_compact_command)
    return parser
