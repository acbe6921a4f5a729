"""Helpers to reduce raw monthly rates to one row per territory and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jornada.domain import LINE_ID, MONTH, RATE_RANGES, RATES, TERRITORY, UNEMPLOYMENT
from jornada.functions.numbers import null_if_out_of_range, nan_to_null
from jornada.operators.ranking import keep_first_per_key
from jornada.sources.inputs import read_table


def deduplicate_monthly_rates(raw_rates: DataFrame) -> DataFrame:
    """Keep the first record per territory and month. Its three rates are unchanged, except that NaN becomes null."""
    rates = raw_rates.select(
        TERRITORY, MONTH, LINE_ID, *(nan_to_null(rate).alias(rate) for rate in RATES)
    )
    return keep_first_per_key(rates, [TERRITORY, MONTH], [LINE_ID]).drop(LINE_ID)


def nullify_out_of_range_rates(rates: DataFrame) -> DataFrame:
    """Replace out-of-range rates with null."""
    return rates.withColumns(
        {
            rate: null_if_out_of_range(col(rate), bounds)
            for rate, bounds in RATE_RANGES.items()
        }
    )


def unpivot_rates(
    rates: DataFrame, *id_columns: str, keys: Sequence[str] = (TERRITORY,)
) -> DataFrame:
    """Unpivot the three rates to long format: ``indicador`` is the rate's name and ``valor`` its value."""
    return rates.unpivot([*id_columns, *keys, MONTH], list(RATES), "indicador", "valor")


def filter_valid_unemployment(raw_rates: DataFrame) -> DataFrame:
    return raw_rates.filter(col(UNEMPLOYMENT).between(*RATE_RANGES[UNEMPLOYMENT]))


def build_unemployment_series(raw_rates: DataFrame) -> DataFrame:
    """Build the series used for model training: the first valid unemployment rate per territory and month."""
    valid_rates = filter_valid_unemployment(raw_rates).select(
        TERRITORY, MONTH, LINE_ID, UNEMPLOYMENT
    )
    return keep_first_per_key(valid_rates, [TERRITORY, MONTH], [LINE_ID]).drop(LINE_ID)


def read_deduplicated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_monthly_rates(read_table(spark, data_dir, "monthly_rates"))


def read_unemployment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_unemployment_series(read_table(spark, data_dir, "monthly_rates"))
