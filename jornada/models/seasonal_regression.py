"""Log-linear regression with a linear trend and yearly seasonality.

For monthly data, Fourier terms of one to six cycles a year (including the four-month cycle) span the
same space as one effect per calendar month. The least-squares fit then has a closed form: the slope
pools the twelve within-month regressions. Two aggregations fit every series without a solver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    exp,
    log,
    regr_sxx,
    regr_sxy,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from jornada.domain import MONTH
from jornada.functions.periods import month_index


def fit(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Fit each series that covers all twelve calendar months.

    Returns the slope (``pendiente``), twelve intercepts (``interceptos``), ``n`` and last date (``ultima_fecha``).
    """
    time_index = month_index(MONTH)
    log_value = log(value_col)
    monthly_stats = df.groupBy(*keys, F.month(MONTH).alias("month")).agg(
        count(log_value).alias("n"),
        avg(time_index).alias("time"),
        avg(log_value).alias("level"),
        regr_sxy(log_value, time_index).alias("sxy"),
        regr_sxx(log_value, time_index).alias("sxx"),
        F.max(MONTH).alias("ultima_fecha"),
    )
    fits = monthly_stats.groupBy(*keys).agg(
        F.sum("n").cast("int").alias("n"),
        F.max("ultima_fecha").alias("ultima_fecha"),
        try_divide(F.sum("sxy"), F.sum("sxx")).alias("pendiente"),
        sort_array(collect_list(struct("month", "time", "level"))).alias("_centres"),
    )
    intercepts = transform(
        "_centres", lambda means: means["level"] - col("pendiente") * means["time"]
    )
    return (
        fits.filter((size("_centres") == 12) & col("pendiente").isNotNull())
        .withColumn("interceptos", intercepts)
        .drop("_centres")
    )


def predict(month: Column) -> Column:
    """Predict the value for ``month`` from the coefficient columns of ``fit``; return null if they are null."""
    return exp(
        element_at("interceptos", F.month(month))
        + col("pendiente") * month_index(month)
    )
