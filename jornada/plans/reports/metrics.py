"""Build and export a JSON metrics document for each territory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    date_format,
    lit,
    max_by,
    struct,
)

from jornada.domain import (
    EMPLOYMENT,
    FORECAST_HORIZON,
    MONTH,
    PARTICIPATION,
    TERRITORY,
    UNEMPLOYMENT,
)
from jornada.plans.forecasting.runs import last_generated
from jornada.plans.series.monthly import deduplicate_monthly_rates
from jornada.plans.warehouse.holdings import get_table_provider
from jornada.sources.outputs import Output
from jornada.sources.schemas import INPUT_SCHEMAS
from jornada.sources.tables import create_empty_df

_INDICATORS = {UNEMPLOYMENT: UNEMPLOYMENT, EMPLOYMENT: EMPLOYMENT, PARTICIPATION: "tgp"}


def build_metrics_documents(
    raw_rates: DataFrame, forecasts: DataFrame | None
) -> DataFrame:
    """Return one nested row per territory: coverage (``datos``), the latest ``modelo`` and ``indicadores_actuales``."""
    if forecasts is None:
        forecasts = create_empty_df(
            raw_rates.sparkSession, INPUT_SCHEMAS["stored_forecasts"]
        )
    period = concat_ws(
        " – ", *(date_format(agg_fn(MONTH), "MMM yyyy") for agg_fn in (F.min, F.max))
    )
    latest_rates = struct(
        *(max_by(rate, MONTH).alias(name) for rate, name in _INDICATORS.items())
    )
    model = struct(
        col("modelo").alias("algoritmo"),
        col("mae").alias("mae_pp"),
        col("rmse").alias("rmse_pp"),
        lit(FORECAST_HORIZON).alias("horizonte_meses"),
    )
    model_metrics = forecasts.select(
        TERRITORY, "fecha_generado", "prediccion_id", "modelo", "mae", "rmse"
    )
    return (
        deduplicate_monthly_rates(raw_rates)
        .groupBy(TERRITORY)
        .agg(
            period.alias("periodo"),
            count("*").alias("observaciones"),
            latest_rates.alias("indicadores_actuales"),
        )
        .join(last_generated(model_metrics, then_by="prediccion_id"), TERRITORY, "left")
        .select(
            TERRITORY,
            current_timestamp().alias("fecha_generado"),
            struct("periodo", "observaciones").alias("datos"),
            model.alias("modelo"),
            "indicadores_actuales",
        )
    )


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write each territory's period, current rates and model errors as JSON, and return the flattened documents."""
    output = Output(spark, output_dir)
    provider = get_table_provider(spark, data_dir, warehouse_dir)
    export = output.json(
        "reports/metrics",
        build_metrics_documents(provider.rate_lines(), provider.forecasts_if_any()),
    )
    output.report("metrics_report", documents=export.count, json=export.path)
    flattened = export.read().select(
        TERRITORY, "datos.*", "indicadores_actuales.*", "modelo.*"
    )
    return flattened.withColumnRenamed("algoritmo", "modelo")
