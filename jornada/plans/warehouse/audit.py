"""Count violations of relational constraints in incoming rows and in the warehouse tables."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from jornada.domain import CALENDAR_YEARS, MONTH, OCCUPATION, TERRITORY
from jornada.functions.labels import department_code
from jornada.operators.quality import audit_checks, audit_foreign_key, audit_unique_key
from jornada.plans.microdata.people import has_valid_month
from jornada.plans.warehouse.facts import load_inputs
from jornada.plans.warehouse.tables import Warehouse
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Output

# Maximum occupation and level lengths, in characters, allowed by a relational copy of the warehouse.
MAX_OCCUPATION_LENGTH = 150
MAX_LEVEL_LENGTH = 100

# (fact table, referenced dimension, foreign key columns)
FOREIGN_KEYS = (
    ("fact_mercado_laboral", "dim_periodo", ["id_periodo"]),
    ("fact_mercado_laboral", "dim_departamento", ["id_departamento"]),
    ("fact_demanda_sena", "dim_periodo", ["id_periodo"]),
    ("fact_informalidad", "dim_periodo", ["id_periodo"]),
    ("fact_informalidad", "dim_ciudad", [TERRITORY, "ciudad"]),
)


def audit_warehouse_keys(warehouse: Warehouse) -> DataFrame:
    """Return one audit row per unique key and per foreign key. ``filas`` is also the table's row count."""
    tables = warehouse.tables
    unique_key_audits = [
        audit_unique_key(table.read(), name, table.key)
        for name, table in tables.items()
    ]
    foreign_key_audits = [
        audit_foreign_key(
            tables[fact].read(), f"{fact}->{dimension}", key, tables[dimension].read()
        )
        for fact, dimension, key in FOREIGN_KEYS
    ]
    return _union_audits(unique_key_audits + foreign_key_audits)


def warehouse_constraint_audit(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = CALENDAR_YEARS
) -> DataFrame:
    """Count the incoming rows that would violate a unique key, foreign key, check constraint or length limit."""
    read = partial(read_table, spark, data_dir)
    survey = read("survey_persons")
    departments = read("departments")
    department_codes = survey.select(department_code(col("dpto")).alias("codigo_dane"))
    month_checks = {
        "encuesta_mes_nulo": col("mes").isNull(),
        "encuesta_mes_rango": ~has_valid_month(),
    }
    length_checks = {
        "ocupacion_largo": length(OCCUPATION) > MAX_OCCUPATION_LENGTH,
        "nivel_largo": length("nivel") > MAX_LEVEL_LENGTH,
    }
    return _union_audits(
        [
            audit_unique_key(departments, "codigo_unico", ["codigo_dane"]),
            audit_unique_key(read("cities"), "ciudad_unica", [TERRITORY, "ciudad"]),
            audit_unique_key(
                read("stored_forecasts"), "prediccion_unica", [TERRITORY, MONTH]
            ),
            audit_checks(
                read("monthly_rates"), {"serie_periodo": ~col("anio").between(*years)}
            ),
            audit_foreign_key(
                department_codes, "encuesta_departamento", ["codigo_dane"], departments
            ),
            audit_checks(survey, month_checks),
            audit_checks(read("enrolments"), length_checks),
        ]
    )


def warehouse_integrity_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] = CALENDAR_YEARS,
) -> DataFrame:
    """Load all dimensions and facts, then count each warehouse table's rows and key violations.

    Informality facts keep the workbook's spelling of the city name, so the last rule shows how many of them
    an exact-match join to the city dimension would drop.
    """
    inputs = (
        "departments",
        "cities",
        "enrolments",
        "monthly_rates",
        "survey_persons",
        "sheet_cells",
    )
    return audit_warehouse_keys(
        load_inputs(Warehouse(Output(spark, output_dir), years), data_dir, *inputs)
    )


def _union_audits(audits: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, audits).selectExpr(
        "regla", "filas", "violaciones", "violaciones = 0 as ok"
    )
