"""Validate and report on the forecasts stored in the warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from jornada.domain import CALENDAR_YEARS, TERRITORY
from jornada.functions.periods import utc_now, timestamp_ntz_literal
from jornada.plans.forecasting.publishing import (
    forecast_run,
    import_earlier_runs,
    publish_run,
)
from jornada.plans.forecasting.runs import run_accuracy, run_age
from jornada.plans.quality.suites import FORECAST_TESTS, evaluate_forecast_runs
from jornada.plans.reports.metrics import build_metrics_documents
from jornada.plans.series.monthly import build_unemployment_series
from jornada.plans.warehouse.facts import load_inputs
from jornada.plans.warehouse.holdings import WarehouseTableProvider, open_warehouse
from jornada.plans.warehouse.tables import Warehouse
from jornada.session import run_concurrently, materialize
from jornada.sources.outputs import Output


def check_release(
    warehouse: Warehouse, published_at: datetime | None = None
) -> DataFrame:
    """Validate each territory's current run, and write its metrics document and the accuracy of all stored runs.

    The current run is the one generated at ``published_at`` (``nueva``), falling back to the latest, with ties
    broken by ascending ``modelo``. Only warehouse tables are read, and runs that fail a check are not rolled back.
    """
    provider = WarehouseTableProvider(warehouse)
    output = warehouse.output
    rates = provider.rate_lines()
    forecasts = provider.forecasts()
    runs = evaluate_forecast_runs(forecasts, rates).withColumn(
        "nueva", col("fecha_generado").eqNullSafe(timestamp_ntz_literal(published_at))
    )
    selected_run = F.min(
        struct(~col("nueva"), run_age(), "modelo", struct(*runs.columns).alias("run"))
    )["run"]
    current_runs = materialize(
        runs.groupBy(TERRITORY)
        .agg(selected_run.alias("run"), F.sum("filas").alias("filas_territorio"))
        .select("run.*", "filas_territorio")
    )
    result = current_runs.select(
        *(
            TERRITORY,
            "nueva",
            "corrida_id",
            "modelo",
            "filas",
            "filas_territorio",
            "primera_fecha",
        ),
        *(col(name).cast("double") for name in ("td_min", "td_max", "mae", "rmse")),
        *FORECAST_TESTS,
        "ok",
    )
    documents = build_metrics_documents(
        rates, current_runs.withColumnRenamed("corrida_id", "prediccion_id")
    )
    checks, metrics, accuracy = run_concurrently(
        output.spark,
        partial(output.csv, "reports/forecast_checks", result, passed=count_if("ok")),
        partial(output.json, "reports/metrics", documents),
        partial(
            output.csv,
            "reports/forecast_accuracy",
            run_accuracy(forecasts, build_unemployment_series(rates)),
        ),
    )
    output.report(
        "forecast_release_check",
        territories=checks.count,
        passed=checks.figures["passed"],
        runs_scored=accuracy.count,
        checks=checks.path,
        metrics=metrics.path,
        accuracy=accuracy.path,
    )
    return result


def forecast_release_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publish: bool = True,
    years: tuple[int, int] = CALENDAR_YEARS,
) -> DataFrame:
    """Publish new forecasts, then validate and report on each territory's current run in the warehouse.

    Fails if the forecasts cannot be written. If ``publish`` is false, only validates an existing warehouse.
    """
    if not publish:
        return check_release(open_warehouse(spark, output_dir))
    warehouse = Warehouse(Output(spark, output_dir), years)
    now = utc_now()
    load_inputs(warehouse, data_dir, "monthly_rates")
    import_earlier_runs(warehouse, data_dir)
    publish_run(
        warehouse,
        forecast_run(WarehouseTableProvider(warehouse).rate_lines()),
        now,
        required=True,
    )
    return check_release(warehouse, now)
