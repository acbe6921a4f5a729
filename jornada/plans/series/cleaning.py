"""Detect and repair data quality issues in the monthly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, quarter, when, year, zeroifnull

from jornada.domain import LINE_ID, MONTH, RATE_RANGES, RATES, TERRITORY, UNEMPLOYMENT
from jornada.functions.numbers import clip, is_out_of_range, nan_to_null
from jornada.operators.columns import stack
from jornada.operators.interpolation import repair_series
from jornada.operators.series import change_over_twelve_rows, gaps
from jornada.sources.inputs import read_table
from jornada.sources.outputs import Export, Output


def clean_series(raw_rates: DataFrame) -> DataFrame:
    """Return one cleaned row per territory and month; ``repetidos`` counts the duplicates dropped for that month."""
    return repair_series(raw_rates, [TERRITORY], LINE_ID, RATE_RANGES).select(
        TERRITORY,
        MONTH,
        year(MONTH).alias("anio"),
        month(MONTH).alias("mes"),
        quarter(MONTH).alias("trimestre"),
        *RATES,
        change_over_twelve_rows(UNEMPLOYMENT, [TERRITORY]).alias("variacion_anual_td"),
        (col("lineas") - 1).alias("repetidos"),
    )


def publish_clean_series(series: DataFrame, output: Output) -> Export:
    duplicate_count = zeroifnull(F.sum("repetidos"))
    export = output.csv(
        "intermediate/clean_series", series, omit=["repetidos"], removed=duplicate_count
    )
    output.report(
        "series_clean",
        rows=export.count,
        repeated_months_removed=export.figures["removed"],
        csv=export.path,
    )
    return export


def series_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Interpolate over out-of-range rates, deduplicate months, and add calendar fields and the year-over-year change.

    Interpolation runs before deduplication, so a duplicated month counts as two positions. The result is written as CSV.
    """
    series = clean_series(read_table(spark, data_dir, "monthly_rates"))
    return publish_clean_series(series, Output(spark, output_dir)).read()


def rates_range_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every out-of-range rate, with the bound it violates and whether it is too low or too high."""
    violations = {
        rate: {
            "valor": when(is_out_of_range(col(rate), bounds), col(rate)),
            "limite": clip(col(rate), *bounds),
        }
        for rate, bounds in RATE_RANGES.items()
    }
    direction = when(col("valor") < col("limite"), "bajo").otherwise("alto")
    return (
        stack(
            read_table(spark, data_dir, "monthly_rates"),
            [LINE_ID, TERRITORY, MONTH],
            "indicador",
            violations,
        )
        .filter(col("valor").isNotNull())
        .select(
            LINE_ID,
            TERRITORY,
            MONTH,
            "indicador",
            "valor",
            direction.alias("lado"),
            "limite",
        )
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the monthly unemployment series, which silently misalign lags and seasonality."""
    observed_rates = read_table(spark, data_dir, "monthly_rates").filter(
        nan_to_null(UNEMPLOYMENT).isNotNull()
    )
    return gaps(observed_rates.select(TERRITORY, MONTH).distinct(), [TERRITORY])
