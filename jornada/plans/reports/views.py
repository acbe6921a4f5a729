"""Reporting views that a dashboard can plot without further transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, when, year

from jornada.domain import INFORMALITY, MONTH, NATIONAL, RATES, TERRITORY, UNEMPLOYMENT
from jornada.operators.joins import null_safe_join
from jornada.plans.forecasting.runs import RUN, last_generated, one_row_per_month
from jornada.plans.series.monthly import (
    deduplicate_monthly_rates,
    nullify_out_of_range_rates,
)
from jornada.plans.warehouse.holdings import get_table_provider


def build_yearly_overview(
    raw_rates: DataFrame, informality_rates: DataFrame
) -> DataFrame:
    """Return the series' month count and the latest valid value of each rate, per territory and year."""
    rates = nullify_out_of_range_rates(deduplicate_monthly_rates(raw_rates)).withColumn(
        "in_series", lit(True)
    )
    informality = informality_rates.filter(col("ciudad") == NATIONAL).select(
        TERRITORY, MONTH, INFORMALITY
    )
    latest_rates = [
        max_by(rate, when(isnotnull(rate), col(MONTH))).alias(rate)
        for rate in (*RATES, INFORMALITY)
    ]
    return (
        rates.unionByName(informality, allowMissingColumns=True)
        .groupBy(TERRITORY, year(MONTH).alias("anio"))
        .agg(count("in_series").alias("meses"), *latest_rates)
    )


def union_history_and_forecast(
    raw_rates: DataFrame, stored_forecasts: DataFrame
) -> DataFrame:
    """Union each territory's history (``tipo`` 'historico') with its latest stored forecast run ('prediccion')."""
    history = deduplicate_monthly_rates(raw_rates).select(
        TERRITORY,
        MONTH,
        lit("historico").alias("tipo"),
        col(UNEMPLOYMENT).alias("valor"),
    )
    latest_runs = null_safe_join(
        stored_forecasts,
        last_generated(stored_forecasts.select(*RUN), then_by="modelo"),
        RUN,
        "left_semi",
    )
    forecast = one_row_per_month(latest_runs).select(
        TERRITORY,
        MONTH,
        lit("prediccion").alias("tipo"),
        col("td_predicha").cast("double").alias("valor"),
        col("td_lower").cast("double"),
        col("td_upper").cast("double"),
        "modelo",
    )
    return history.filter(col("valor").isNotNull()).unionByName(
        forecast, allowMissingColumns=True
    )


def panorama_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each territory's yearly overview: the latest valid value of each rate, including informality."""
    provider = get_table_provider(spark, data_dir, warehouse_dir)
    return build_yearly_overview(provider.rate_lines(), provider.informality_rates())


def history_forecast_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Combine each territory's unemployment history with its latest forecast run and prediction interval."""
    provider = get_table_provider(spark, data_dir, warehouse_dir)
    return union_history_and_forecast(provider.rate_lines(), provider.forecasts())
