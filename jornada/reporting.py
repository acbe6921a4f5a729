"""Logging of summary metrics for job runs."""

import json
import logging
from typing import Any

log = logging.getLogger("jornada")


def as_json(figures: dict[str, Any]) -> str:
    return json.dumps(figures, ensure_ascii=False, default=str)


def report(job: str, level: int = logging.INFO, **figures: Any) -> None:
    """Log a job's metrics. Handlers can read the raw values from the record's ``job`` and ``figures`` attributes."""
    log.log(
        level, "%s %s", job, as_json(figures), extra={"job": job, "figures": figures}
    )


def report_skipped(job: str, missing_input: str) -> None:
    report(job, logging.WARNING, status="skipped", missing_input=missing_input)
