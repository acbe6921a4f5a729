"""Workflows that consolidate the raw series and enrolments and generate forecasts from the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from jornada.domain import ENROLMENT_COUNTS, MONTH, RATES, TERRITORY, UNEMPLOYMENT
from jornada.models.evaluation import acceptance, band
from jornada.operators.columns import stack
from jornada.operators.series import collect_series, train_on_four_fifths
from jornada.plans.enrolments.cleaning import clean_enrolments, publish_clean_enrolments
from jornada.plans.forecasting import seasonal
from jornada.plans.forecasting.backtests import HOLT_WINTERS
from jornada.plans.forecasting.runs import BOUNDED_FORECAST
from jornada.plans.series.cleaning import clean_series, publish_clean_series
from jornada.session import run_concurrently, materialize
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Output

DATASET_PATH = "primary/consolidated"


def consolidate(series: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Left join the cleaned monthly series to the cleaned enrolment totals on territory and year."""
    counts_by_year = {
        year: {"inscritos": col(f"inscritos_{year}")} for year in ENROLMENT_COUNTS
    }
    totals = (
        stack(enrolments, [TERRITORY], "anio", counts_by_year)
        .groupBy(TERRITORY, "anio")
        .agg(F.sum("inscritos").alias("total_inscritos_sena"))
    )
    return series.join(totals, [TERRITORY, "anio"], "left").select(
        TERRITORY, MONTH, "anio", "trimestre", *RATES, "total_inscritos_sena"
    )


def integrate(output: Output, data_dir: str) -> DataFrame:
    """Clean both sources into ``intermediate/``, consolidate them into ``primary/`` and return that dataset.

    The CSV exports are for users and external tools; data is passed between steps as Parquet.
    """
    spark = output.spark
    cleaned = run_concurrently(
        spark,
        lambda: materialize(clean_series(read_table(spark, data_dir, "monthly_rates"))),
        lambda: materialize(
            clean_enrolments(read_table(spark, data_dir, "enrolments"))
        ),
    )
    consolidated = consolidate(*cleaned)
    series_export, enrolments_export, dataset_export = run_concurrently(
        spark,
        lambda: publish_clean_series(cleaned[0], output),
        lambda: publish_clean_enrolments(cleaned[1], output),
        lambda: output.csv(DATASET_PATH, consolidated),
    )
    output.report(
        "consolidated_dataset_build",
        series_rows=series_export.count,
        enrolment_rows=enrolments_export.count,
        consolidated_rows=dataset_export.count,
        csv=dataset_export.path,
    )
    return consolidated


def consolidated_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the series and the enrolments, and join each year's total enrolment to the monthly series."""
    return integrate(Output(spark, output_dir), data_dir)


def forecast_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Integrate the sources, evaluate each territory's model on a hold-out set, refit, save and forecast six months.

    The prediction interval is the forecast +/- 1.645 standard deviations of the one-step-ahead residuals.
    """
    output = Output(spark, output_dir)
    dataset = integrate(output, data_dir)
    models = (
        seasonal.train_models(
            collect_series(dataset, [TERRITORY], UNEMPLOYMENT), train_on_four_fifths
        )
        .withColumns({name: F.round(name, 4) for name in ("mae", "rmse")})
        .withColumns(acceptance())
    )
    models_export = seasonal.save_models(
        models,
        output,
        mean_mae=avg("mae"),
        mean_rmse=avg("rmse"),
        accepted=expr("count_if(mae_ok and rmse_ok)"),
    )
    forecasts = (
        seasonal.forecast_months(seasonal.load_models(output))
        .withColumns(band(seasonal.band_spreads()["residual"]))
        .select(
            TERRITORY,
            MONTH,
            *(F.round(name, 2).alias(name) for name in BOUNDED_FORECAST),
            *("mae", "rmse", "mae_ok", "rmse_ok", "n_test"),
            lit(HOLT_WINTERS).alias("modelo"),
        )
    )
    forecasts_export = output.csv("forecasts/unemployment", forecasts)
    paths = {
        "dataset": output.path(DATASET_PATH),
        "models": models_export.path,
        "csv": forecasts_export.path,
    }
    output.report("forecast_full_run", **models_export.figures, **paths)
    return forecasts_export.read()
