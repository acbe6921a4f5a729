"""Folder layout of the lake and the rules that map raw files to sources."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from jornada.domain import SURVEY_YEARS
from jornada.functions.text import has_extension

ENROLMENT_FOLDER = "sena"
ENROLMENT_FILE = "sena_inscritos.csv"
BULLETIN_FOLDER = "dane_boletines"
INFORMALITY_FOLDER = "filco"
SURVEY_ROOT = "geih"
SURVEY_EXTENSIONS = (".zip", ".csv", ".sav", ".dta")

# A PDF below this size is more likely an error page than a bulletin.
MIN_BULLETIN_BYTES = 50_000


def get_survey_folders(years: Iterable[int]) -> tuple[str, ...]:
    return tuple(f"{SURVEY_ROOT}/{year}" for year in years)


class Source(NamedTuple):
    folders: tuple[str, ...]
    extensions: tuple[str, ...]


def get_sources(survey_years: Iterable[int] = SURVEY_YEARS) -> dict[str, Source]:
    """Return a territory's four sources, with their folders and data file extensions."""
    return {
        "SENA": Source((ENROLMENT_FOLDER,), (".csv",)),
        "DANE_boletines": Source((BULLETIN_FOLDER,), (".pdf",)),
        "GEIH": Source(get_survey_folders(survey_years), SURVEY_EXTENSIONS),
        "FILCO": Source((INFORMALITY_FOLDER,), (".xlsx", ".xls", ".csv")),
    }


def classify_file_source(survey_years: Iterable[int] = SURVEY_YEARS) -> Column:
    """Return a lake file's source name, or null if its folder and extension match no source."""
    return coalesce(
        *(
            when(
                col("carpeta").isin(*source.folders)
                & has_extension(col("nombre"), source.extensions),
                name,
            )
            for name, source in get_sources(survey_years).items()
        )
    )


def is_csv() -> Column:
    return has_extension(col("nombre"), [".csv"])


def is_pdf() -> Column:
    return has_extension(col("nombre"), [".pdf"])


def is_enrolment_file() -> Column:
    return (col("carpeta") == ENROLMENT_FOLDER) & (col("nombre") == ENROLMENT_FILE)


def is_small_bulletin() -> Column:
    return is_pdf() & (col("bytes") < MIN_BULLETIN_BYTES)
