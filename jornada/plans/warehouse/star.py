"""Full star schema load and the control totals used to reconcile it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from jornada.domain import CALENDAR_YEARS, MONTH, SURVEY_YEARS, UNEMPLOYMENT
from jornada.plans.warehouse.facts import load_inputs
from jornada.plans.warehouse.tables import SURVEY_SOURCE, Warehouse
from jornada.sources.outputs import Output


def labour_measure() -> Column:
    """Return a labour fact's main measure: income for survey rows, otherwise the monthly unemployment rate."""
    return when(col("fuente") == SURVEY_SOURCE, col("ingreso_laboral")).otherwise(
        col(UNEMPLOYMENT)
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate stored facts by source and period: row count, rows with a department and sum of the main measure."""
    measures = {
        "fact_demanda_sena": col("inscritos"),
        "fact_mercado_laboral": labour_measure(),
    }
    demand_totals, labour_totals = (
        warehouse.tables[name]
        .read()
        .groupBy("fuente", "id_periodo")
        .agg(
            lit(name).alias("tabla"),
            count("*").alias("filas"),
            count("id_departamento").alias("con_departamento"),
            F.sum(measure).cast("double").alias("suma"),
        )
        for name, measure in measures.items()
    )
    return (
        demand_totals.unionByName(labour_totals)
        .join(warehouse.periods(), "id_periodo")
        .withColumnRenamed(MONTH, "fecha_inicio")
        .select(
            "tabla",
            "fuente",
            "id_periodo",
            "fecha_inicio",
            "filas",
            "con_departamento",
            "suma",
        )
    )


def star_schema_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: tuple[int, int] = CALENDAR_YEARS,
    survey_years: tuple[int, ...] = SURVEY_YEARS,
) -> DataFrame:
    """Load calendar, departments, training demand, monthly rates and survey, and return the control totals.

    Each table commits independently and skips existing rows, so an interrupted load can safely be rerun.
    """
    warehouse = Warehouse(Output(spark, output_dir), years, survey_years)
    warehouse.create()
    load_inputs(
        warehouse,
        data_dir,
        "departments",
        "enrolments",
        "monthly_rates",
        "survey_persons",
    )
    return compute_control_totals(warehouse)
