"""Run one of the training-text jobs on a data folder, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from jornada.llm import jobs
from jornada.session import build_session, work_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.main_text,
        jobs.warc_round_trip,
        jobs.host_quality,
        jobs.toxicity_scores,
        jobs.near_duplicate_groups,
        jobs.benchmark_leaks,
        jobs.secret_findings,
        jobs.formatted_conversations,
        jobs.packed_pieces,
        jobs.packed_sequences,
        jobs.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="jornada.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the result/ and any files/ that the job writes",
    )
    arguments = parser.parse_args(argv)

    spark, job = build_session(), JOBS[arguments.job]
    options = (
        {"output_dir": f"{arguments.output}/files"}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    with work_scope(spark):
        job(spark, arguments.data, **options).write.parquet(
            f"{arguments.output}/result"
        )


if __name__ == "__main__":
    main()
