"""Unemployment forecasts per department, based on rates estimated from person-level survey records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jornada.domain import (
    FORECAST_HORIZON,
    MONTH,
    PARTICIPATION,
    SURVEY_YEARS,
    UNEMPLOYMENT,
)
from jornada.functions.numbers import clip
from jornada.models import month_effects
from jornada.models.evaluation import band
from jornada.plans.forecasting.runs import BOUNDED_FORECAST
from jornada.plans.microdata.labour_rates import (
    DEPARTMENT_ID,
    compute_labour_rates,
    compute_labour_totals,
)
from jornada.session import materialize
from jornada.sources.inputs import read_table

MODEL_NAME = "nivel y mes"


def forecast_departments(
    records: DataFrame, departments: DataFrame, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Return each department's monthly rates and a six-month forecast with a 90% prediction interval.

    ``tipo`` is 'historico' or 'prediccion'. One model covers all departments, even those with short series or gaps.
    """
    totals = compute_labour_totals(records, departments, years).filter(
        col(DEPARTMENT_ID).isNotNull()
    )
    rates = materialize(
        compute_labour_rates(totals, DEPARTMENT_ID, MONTH).dropna(subset=[UNEMPLOYMENT])
    )

    # Variance of a proportion in the sampled labour force. The Agresti-Coull adjustment keeps it above zero.
    sample_size = col("personas") * col(PARTICIPATION) / 100
    adjusted_rate = (col(UNEMPLOYMENT) * sample_size + 200) / (sample_size + 4)
    sampling_variance = adjusted_rate * (100 - adjusted_rate) / (sample_size + 4)
    forecasts = (
        month_effects.forecast(
            rates, DEPARTMENT_ID, UNEMPLOYMENT, FORECAST_HORIZON, sampling_variance
        )
        .withColumnRenamed("forecast", "td_predicha")
        .withColumns(band(col("spread")))
        .select(
            DEPARTMENT_ID,
            MONTH,
            lit("prediccion").alias("tipo"),
            *(
                clip(F.round(name, 2), 0.0, 100.0).alias(name)
                for name in BOUNDED_FORECAST
            ),
            lit(MODEL_NAME).alias("modelo"),
        )
    )
    history = rates.select(
        DEPARTMENT_ID, MONTH, lit("historico").alias("tipo"), UNEMPLOYMENT
    )
    return history.unionByName(forecasts, allowMissingColumns=True)


def survey_department_forecast(
    spark: SparkSession, data_dir: str, years: Sequence[int] = SURVEY_YEARS
) -> DataFrame:
    """Estimate weighted monthly unemployment rates per department and forecast six months with prediction intervals."""
    records, departments = (
        read_table(spark, data_dir, name) for name in ("survey_persons", "departments")
    )
    return forecast_departments(records, departments, years)
