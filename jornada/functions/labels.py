"""Labels for labour survey codes and unemployment levels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, when

from jornada.domain import UNKNOWN

# Questionnaire codes for sex and zone.
SEXES = {1: "Hombre", 2: "Mujer"}
ZONES = {1: "Cabecera", 2: "Resto"}


def code_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, defaulting to 'Sin dato' for null or unmapped codes."""
    return coalesce(
        *(when(code == value, label) for value, label in labels.items()), lit(UNKNOWN)
    )


def age_band(age: Column) -> Column:
    """Return the working-age band, or null if the age is missing or under 15."""
    return (
        when(age.between(15, 28), "15-28")
        .when(age.between(29, 45), "29-45")
        .when(age >= 46, "46-65+")
    )


def department_code(code: Column) -> Column:
    """Restore the leading zero that spreadsheets drop. Unlike ``lpad``, this does not truncate longer codes."""
    return when(length(code) == 1, concat(lit("0"), code)).otherwise(code)


def traffic_light(
    rate: Column, amber_above: float = 10.0, red_above: float = 12.0
) -> Column:
    """Classify an unemployment rate as 'rojo', 'amarillo' or 'verde'. A null rate returns null."""
    return (
        when(rate > red_above, "rojo")
        .when(rate > amber_above, "amarillo")
        .when(rate.isNotNull(), "verde")
    )
