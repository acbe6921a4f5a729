"""Data quality checks that return counts and flags per territory or run instead of raising on the first failure.

The suites read their input without enforcing a schema, because its columns and types are validated too.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
)

from jornada.domain import (
    ENROLMENT_COUNTS,
    LINE_ID,
    MONTH,
    OCCUPATION,
    RATE_RANGES,
    RATES,
    TERRITORY,
)
from jornada.functions.numbers import (
    is_out_of_range,
    is_plain_decimal,
    parse_decimal,
    percent,
)
from jornada.models.evaluation import acceptance
from jornada.operators.columns import (
    conform_to_schema,
    find_column,
    require_columns,
    require_type,
)
from jornada.operators.joins import null_safe_join
from jornada.operators.quality import (
    count_out_of_order_rows,
    is_missing,
    exceeds_missing_threshold,
)
from jornada.plans.forecasting.runs import BOUNDED_FORECAST, RUN
from jornada.plans.warehouse.holdings import get_table_provider
from jornada.reporting import report, report_skipped
from jornada.sources.inputs import read_raw_input
from jornada.sources.schemas import ENROLMENT_COLUMNS, INPUT_SCHEMAS
from jornada.sources.tables import create_empty_df

MIN_SERIES_ROWS = 12
MIN_FORECAST_ROWS = 6
# Plausible range of a forecast unemployment rate, in percent.
FORECAST_RANGE = (3, 25)
FORECAST_TESTS = (
    "horizonte_ok",
    "rango_ok",
    "banda_ok",
    "futuro_ok",
    "mae_ok",
    "rmse_ok",
    "orden_ok",
)

# Substring used to match each required enrolment column, even if the accents in its name are mis-encoded.
_ENROLMENT_COLUMN_SUBSTRINGS = {
    OCCUPATION: "ocupaci",
    **{name: str(year) for year, name in ENROLMENT_COUNTS.items()},
}


def check_series(raw_rates: DataFrame) -> DataFrame:
    """Count failures (``fallos``) per territory for five rules: length, nulls, ranges, order and unique months."""
    require_columns(raw_rates, [MONTH, *RATES])
    require_type(raw_rates, MONTH, ["date", "timestamp", "timestamp_ntz"])
    counts = raw_rates.groupBy(TERRITORY).agg(
        count("*").alias("registros"),
        greatest(MIN_SERIES_ROWS - count("*"), lit(0)).alias("minimo_registros"),
        sum(count_if(is_missing(raw_rates, rate)) for rate in RATES).alias("sin_nulos"),
        sum(
            count_if(is_out_of_range(col(rate), bounds))
            for rate, bounds in RATE_RANGES.items()
        ).alias("rangos"),
        (count("*") - count_distinct(MONTH)).alias("fechas_unicas"),
    )
    out_of_order = count_out_of_order_rows(
        raw_rates, [TERRITORY], LINE_ID, MONTH
    ).withColumnRenamed("descensos", "fechas_ordenadas")
    return (
        counts.join(out_of_order, TERRITORY)
        .unpivot([TERRITORY, "registros"], None, "regla", "fallos")
        .selectExpr(TERRITORY, "regla", "registros", "fallos", "fallos = 0 as ok")
    )


def check_enrolments(enrolments: DataFrame) -> DataFrame:
    """Count duplicate rows and missing, non-numeric and negative values per territory.

    A missing required column is logged and treated as all null.
    """
    matched_columns = {
        name: find_column(enrolments, substring)
        for name, substring in _ENROLMENT_COLUMN_SUBSTRINGS.items()
    }
    missing = [name for name, column in matched_columns.items() if column is None]
    has_rows = not enrolments.isEmpty()
    level = logging.INFO if has_rows and not missing else logging.WARNING
    report("enrolment_quality_suite", level, has_rows=has_rows, missing_columns=missing)

    renames = {
        column: name
        for name, column in matched_columns.items()
        if column and name not in enrolments.columns
    }
    enrolments = conform_to_schema(
        enrolments.withColumnsRenamed(renames), INPUT_SCHEMAS["enrolments"]
    )

    def count_rows_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    row_count = F.sum("count")
    null_counts = [
        count_rows_where(is_missing(enrolments, name)) for name in ENROLMENT_COLUMNS
    ]
    non_numeric_count = sum(
        count_rows_where((col(name) != "") & ~is_plain_decimal(name))
        for name in ENROLMENT_COUNTS.values()
    )
    negative_count = sum(
        count_rows_where(parse_decimal(name) < 0) for name in ENROLMENT_COUNTS.values()
    )
    return (
        enrolments.groupBy(TERRITORY, *ENROLMENT_COLUMNS)
        .count()
        .groupBy(TERRITORY)
        .agg(
            row_count.alias("registros"),
            (row_count - count("*")).alias("duplicados"),
            sum(null_counts).alias("nulos"),
            percent(greatest(*null_counts), row_count).alias("max_pct_nulos"),
            non_numeric_count.alias("no_numericos"),
            negative_count.alias("negativos"),
            when(
                exceeds_missing_threshold(greatest(*null_counts), row_count),
                "ADVERTENCIA",
            )
            .otherwise("OK")
            .alias("estado"),
            (negative_count == 0).alias("pruebas_ok"),
        )
    )


def check_forecasts(forecasts: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Apply seven checks per run. For a territory with no history, ``futuro_ok`` is null and does not fail the run."""
    return evaluate_forecast_runs(forecasts, raw_rates).select(
        "corrida_id", TERRITORY, "modelo", "filas", *FORECAST_TESTS, "ok"
    )


def evaluate_forecast_runs(forecasts: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Return the ``check_forecasts`` results along with the per-run metrics behind them."""
    require_columns(forecasts, [MONTH, *BOUNDED_FORECAST])
    predicted, lower, upper = map(col, BOUNDED_FORECAST)
    runs = (
        conform_to_schema(forecasts, INPUT_SCHEMAS["stored_forecasts"])
        .groupBy(*RUN)
        .agg(
            F.min("prediccion_id").alias("corrida_id"),
            count("*").alias("filas"),
            (count("*") >= MIN_FORECAST_ROWS).alias("horizonte_ok"),
            (count_if(predicted.between(*FORECAST_RANGE)) == count("*")).alias(
                "rango_ok"
            ),
            (count_if(predicted.between(lower, upper)) == count("*")).alias("banda_ok"),
            F.min(MONTH).alias("primera_fecha"),
            F.min(predicted).alias("td_min"),
            F.max(predicted).alias("td_max"),
            *(min_by(name, "prediccion_id").alias(name) for name in ("mae", "rmse")),
        )
    )
    return (
        null_safe_join(
            runs,
            raw_rates.groupBy(TERRITORY).agg(F.max(MONTH).alias("last_observed")),
            [TERRITORY],
            "left",
        )
        .withColumns(
            {
                "futuro_ok": col("primera_fecha") > col("last_observed"),
                **acceptance(),
                "orden_ok": coalesce(col("mae") <= col("rmse"), lit(False)),
            }
        )
        .withColumn("ok", least(*FORECAST_TESTS))
    )


def series_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on every territory's raw monthly series."""
    return check_series(
        _read_or_skip(spark, data_dir, "monthly_rates", "series_quality_suite")
    )


def enrolment_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on every territory's raw enrolment records."""
    return check_enrolments(
        _read_or_skip(spark, data_dir, "enrolments", "enrolment_quality_suite")
    )


def forecast_quality_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the consistency checks on every stored forecast run before it is published."""
    if warehouse_dir:
        provider = get_table_provider(spark, data_dir, warehouse_dir)
        return check_forecasts(provider.forecasts(), provider.rate_lines())
    input_names = ("stored_forecasts", "monthly_rates")
    return check_forecasts(
        *(
            _read_or_skip(spark, data_dir, name, "forecast_quality_suite")
            for name in input_names
        )
    )


def _read_or_skip(
    spark: SparkSession, data_dir: str, name: str, suite: str
) -> DataFrame:
    """Read a raw input. If it does not exist yet, report its checks as skipped and return an empty DataFrame."""
    df = read_raw_input(spark, data_dir, name)
    if df is None:
        report_skipped(suite, name)
        return create_empty_df(spark, INPUT_SCHEMAS[name])
    return df
