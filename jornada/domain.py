"""Column names and business rules shared across jobs."""

TERRITORY = "territorio_id"
MONTH = "fecha"
LINE_ID = "fila_id"

UNEMPLOYMENT = "tasa_desocupacion"
EMPLOYMENT = "tasa_ocupacion"
PARTICIPATION = "tasa_global_participacion"
INFORMALITY = "tasa_informalidad"

# Plausible range of each monthly rate, in percent. Bounds are inclusive.
RATE_RANGES = {
    UNEMPLOYMENT: (5.0, 25.0),
    EMPLOYMENT: (45.0, 70.0),
    PARTICIPATION: (55.0, 80.0),
}
RATES = tuple(RATE_RANGES)

# Spanish month abbreviations used in file names and sheet headers.
MONTH_NAMES = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)

# Default first and last year of the calendar dimension; a load can override them. Periods are always numbered from
# January of the origin year, so keys remain stable when the calendar is extended.
CALENDAR_YEARS = (2010, 2026)
PERIOD_ORIGIN = 2010

# Labour survey years, each stored in its own directory.
SURVEY_YEARS = (2024, 2025)
SURVEY_HISTORY_YEARS = (2021, 2022, 2023)

# Enrolment column names, as returned by the open-data API.
OCCUPATION = "nombre_de_la_ocupaci_n"
ENROLMENT_COUNTS = {2019: "n_mero_de_inscritos_2019", 2020: "n_mero_de_inscritos_2020"}

# Labels for the population total, the national total and missing or unknown codes.
TOTAL = "Total"
NATIONAL = "Total nacional"
UNKNOWN = "Sin dato"

# Forecast horizon in months, and the maximum holdout errors (percentage points) for accepting a model.
FORECAST_HORIZON = 6
MAE_LIMIT = 1.0
RMSE_LIMIT = 1.5

SIGNIFICANCE_LEVEL = 0.05
