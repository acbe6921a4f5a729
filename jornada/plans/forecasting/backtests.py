"""Backtesting and out-of-sample evaluation of the forecast models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from jornada.domain import FORECAST_HORIZON, MONTH, TERRITORY, UNEMPLOYMENT
from jornada.functions.periods import months_after
from jornada.models import holt_winters, seasonal_regression
from jornada.models.evaluation import acceptance, array_scores, band
from jornada.operators.columns import stack
from jornada.operators.series import (
    collect_series,
    train_on_four_fifths,
    with_positions,
)
from jornada.plans.forecasting.seasonal import (
    MIN_EVALUATED_LENGTH,
    read_packed_series,
    train_models,
)
from jornada.plans.series.monthly import read_unemployment_series
from jornada.sources.outputs import Output

HOLT_WINTERS = "holt-winters"
REGRESSION = "regresion"


def choose_models(df: DataFrame) -> DataFrame:
    """Select the model with the lower hold-out RMSE per territory, returning each model's scores as a struct.

    Ties go to the regression. Its scores are null unless the training set covers every calendar month.
    """
    train_length = train_on_four_fifths(col("n"))
    train_set = with_positions(df, [TERRITORY]).filter(col("posicion") <= train_length)
    regressions = seasonal_regression.fit(train_set, [TERRITORY], UNEMPLOYMENT).drop(
        "n", "ultima_fecha"
    )
    series = collect_series(df, [TERRITORY], UNEMPLOYMENT).filter(
        col("n") >= MIN_EVALUATED_LENGTH
    )
    test_months, actual = (
        F.slice(name, col("n_train") + 1, col("n_test"))
        for name in ("fechas", "valores")
    )
    regression_scores = array_scores(
        actual, transform(test_months, seasonal_regression.predict)
    )
    best_model = when(
        col("regresion.rmse") <= col("holt_winters.rmse"), REGRESSION
    ).otherwise(HOLT_WINTERS)
    return (
        holt_winters.with_holdout(series, train_length)
        .join(regressions, TERRITORY, "left")
        .select(
            TERRITORY,
            "n_test",
            struct("mae", "rmse").alias("holt_winters"),
            struct(
                *(score.alias(name) for name, score in regression_scores.items())
            ).alias("regresion"),
        )
        .withColumn("modelo_elegido", best_model)
    )


def forecast_model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score Holt-Winters and the seasonal regression on each territory's hold-out set and save the selection."""
    output = Output(spark, output_dir)
    export = output.parquet(
        "models/selection",
        choose_models(read_unemployment_series(spark, data_dir)),
        regression_wins=count_if(col("modelo_elegido") == REGRESSION),
    )
    output.report(
        "forecast_model_selection",
        territories=export.count,
        **export.figures,
        table=export.path
    )
    scores_by_model = {
        name: {metric: col(column)[metric] for metric in ("mae", "rmse")}
        for name, column in {
            HOLT_WINTERS: "holt_winters",
            REGRESSION: "regresion",
        }.items()
    }
    mae_ok, rmse_ok = acceptance().values()
    return stack(export.read(), ["*"], "modelo", scores_by_model).select(
        TERRITORY,
        "modelo",
        "n_test",
        "mae",
        "rmse",
        (col("modelo") == col("modelo_elegido")).alias("elegido"),
        (mae_ok & rmse_ok).alias("aceptado"),
    )


def forecast_rolling_backtest(
    spark: SparkSession, data_dir: str, cuts: int = 4
) -> DataFrame:
    """Refit at cut-offs six months apart and forecast six months from each, alongside a seasonal naive baseline."""
    position = col("n_train") + col("index")
    actual = get("valores", position)
    return (
        read_packed_series(spark, data_dir)
        .withColumn("corte", explode(sequence(lit(1), lit(cuts))))
        .withColumn("n_train", col("n") - FORECAST_HORIZON * col("corte"))
        .filter(col("n_train") >= holt_winters.MIN_LENGTH)
        .withColumn("model", holt_winters.fit(F.slice("valores", 1, col("n_train"))))
        .select(
            "*",
            posexplode(
                holt_winters.forecast(col("model.final"), FORECAST_HORIZON)
            ).alias("index", "td_predicha"),
        )
        .select(
            TERRITORY,
            "corte",
            (col("index") + 1).alias("paso"),
            "n_train",
            get("fechas", position).alias(MONTH),
            actual.alias("td_real"),
            get("valores", position - holt_winters.SEASON).alias("td_ingenua"),
            "td_predicha",
            F.abs(col("td_predicha") - actual).alias("error_abs"),
        )
    )


def forecast_evaluation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast chart data: 'train' months, 'test' months with hold-out predictions, and future forecasts."""
    index = col("index")
    n_train = col("n_train")
    n = col("n")
    return (
        train_models(read_packed_series(spark, data_dir), train_on_four_fifths)
        .filter(col("motivo").isNull())
        .withColumn(
            "predicted",
            concat("prueba", holt_winters.forecast(col("final"), FORECAST_HORIZON)),
        )
        .select(
            "*",
            posexplode(
                concat("fechas", months_after("ultima_fecha", FORECAST_HORIZON))
            ).alias("index", MONTH),
        )
        .withColumns(
            {
                "tramo": when(index < n_train, "train")
                .when(index < n, "test")
                .otherwise("prediccion"),
                "td_real": get("valores", index),
                "td_predicha": get("predicted", index - n_train),
            }
        )
        .withColumns(band(when(index >= n, col("desviacion_residuos"))))
        .select(
            TERRITORY, MONTH, "tramo", "td_real", "td_predicha", "td_lower", "td_upper"
        )
    )
