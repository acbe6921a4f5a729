"""Descriptive statistics per group.

``describe`` and ``boxplot`` work on groups of any size. Their ``_series`` variants need only a single pass
but collect each group's values in memory, so use them only for time series of bounded length.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    rint,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from jornada.operators.joins import null_safe_join
from jornada.operators.quantiles import WEIGHT, exact_quantiles, quantile, value_counts
from jornada.session import materialize

_QUARTILES = {"p25": 0.25, "mediana": 0.5, "p75": 0.75}
_BOXPLOT_QUANTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}
_WHISKER_IQR_MULTIPLIER = 1.5
_DECIMAL_TYPE = "decimal(30,16)"


def moments(value: str, population: bool = False) -> list[Column]:
    """Return aggregate expressions for ``n``, ``media``, ``desviacion``, ``minimo`` and ``maximo``.

    Uses the sample standard deviation unless ``population`` is true.
    """
    stddev = stddev_pop(value) if population else stddev_samp(value)
    return [
        count(value).alias("n"),
        avg(value).alias("media"),
        (stddev * is_non_constant(value).cast("int")).alias("desviacion"),
        F.min(value).alias("minimo"),
        F.max(value).alias("maximo"),
    ]


def is_non_constant(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value.

    Compares min and max because rounding error can give a constant group a nonzero variance.
    """
    return F.min(value) < F.max(value)


def describe(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group, ignoring nulls."""
    counts = materialize(value_counts(rows, keys, value))
    sum_of_squares = F.sum(
        col(WEIGHT) * (col(value) - col("media")) ** 2
    ) * is_non_constant(value).cast("int")
    return (
        null_safe_join(counts, exact_quantiles(counts, keys, value, _QUARTILES), keys)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            F.max("media").alias("media"),
            sqrt(try_divide(sum_of_squares, F.max("n") - 1)).alias("desviacion"),
            F.min(value).alias("minimo"),
            *(F.max(name).alias(name) for name in _QUARTILES),
            F.max(value).alias("maximo"),
        )
    )


def describe_series(
    rows: DataFrame, keys: Sequence[str], value: str, time_col: str
) -> DataFrame:
    """Compute ``describe`` in a single pass for time series, adding the latest value as ``ultimo``."""
    latest = max_by(value, time_col).alias("ultimo")
    return (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys)
        .agg(*moments(value), sort_array(collect_list(value)).alias("_sorted"), latest)
        .withColumns(_quantiles_of_sorted(_QUARTILES))
        .select(
            *keys, "n", "media", "desviacion", "minimo", *_QUARTILES, "maximo", "ultimo"
        )
    )


def boxplot(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute exact quartiles, whiskers (min and max within the 1.5 IQR fences) and the outlier count per group."""
    counts = materialize(value_counts(rows, keys, value))
    inlier = when(_within_fences(col(value)), col(value))
    stats = (
        null_safe_join(
            counts, exact_quantiles(counts, keys, value, _BOXPLOT_QUANTILES), keys
        )
        .groupBy(*keys, "n", *_BOXPLOT_QUANTILES)
        .agg(
            F.min(inlier).alias("_lowest"),
            F.max(inlier).alias("_highest"),
            F.sum(when(inlier.isNull(), col(WEIGHT)).otherwise(0)).alias("atipicos"),
        )
    )
    return stats.select(
        *keys,
        "n",
        *_BOXPLOT_QUANTILES,
        *_whiskers(col("_lowest"), col("_highest")),
        "atipicos",
    )


def boxplot_series(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``boxplot`` in a single pass for time series."""
    stats = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("n"), sort_array(collect_list(value)).alias("_sorted"))
        .withColumns(_quantiles_of_sorted(_BOXPLOT_QUANTILES))
        .withColumn("_inside", F.filter("_sorted", _within_fences))
    )
    whiskers = _whiskers(array_min("_inside"), array_max("_inside"))
    return stats.select(
        *keys,
        "n",
        *_BOXPLOT_QUANTILES,
        *whiskers,
        (col("n") - size("_inside")).alias("atipicos"),
    )


def histogram(
    rows: DataFrame, keys: Sequence[str], value: str, bins: int = 10
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins and the group mean.

    Bins are left-closed, and the last bin also includes its upper edge. A constant group gets a range of 1.
    Values (below 1e14) are binned by their decimal representation, so floating-point error never moves an
    edge value into the lower bin.
    """
    values = rows.filter(col(value).isNotNull()).select(*keys, value)
    padding = when(is_non_constant(value), 0).otherwise(lit("0.5").cast("decimal(1,1)"))
    low = F.min(value).cast(_DECIMAL_TYPE) - padding
    high = F.max(value).cast(_DECIMAL_TYPE) + padding
    ranges = values.groupBy(*keys).agg(
        low.alias("_exact_low"),
        (high - low).alias("_exact_span"),
        low.cast("double").alias("_low"),
        ((high - low).cast("double") / bins).alias("_width"),
    )
    # Decimal arithmetic is slow, so use it only when the floating-point result is close to a bin edge.
    approx_bin = (col(value) - col("_low")) / col("_width")
    exact_bin = call_function(
        "div",
        (col(value).cast(_DECIMAL_TYPE) - col("_exact_low")) * bins,
        "_exact_span",
    )
    bin_index = least(
        when(F.abs(approx_bin - rint(approx_bin)) > 1e-3, floor(approx_bin)).otherwise(
            exact_bin
        ),
        lit(bins - 1),
    )
    bin_counts = (
        null_safe_join(values, ranges, keys)
        .withColumn("_bin", bin_index)
        .groupBy(*keys, "_low", "_width")
        .agg(
            array(*(count_if(col("_bin") == index) for index in range(bins))).alias(
                "_counts"
            ),
            avg(value).alias("media"),
        )
        .select("*", posexplode("_counts").alias("bin", "n"))
    )
    edges = [
        expr("_low + _width * bin").alias("desde"),
        expr("_low + _width * (bin + 1)").alias("hasta"),
    ]
    return bin_counts.select(*keys, "bin", *edges, "n", "media")


def correlation_matrix(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair (``a``, ``b``) over its ``n`` pairwise-complete rows, in one pass."""
    pair_stats = {}
    for a, b in combinations_with_replacement(sorted(columns), 2):
        x = when(col(b).isNotNull(), col(a))
        y = when(col(a).isNotNull(), col(b))
        r = when(
            is_non_constant(x) & is_non_constant(y),
            try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
        )
        pair_stats[a, b] = pair_stats[b, a] = (count(x).alias("n"), r.alias("r"))
    matrix = [
        struct(lit(a).alias("a"), lit(b).alias("b"), *pair_stats[a, b])
        for a, b in product(columns, repeat=2)
    ]
    return (
        rows.groupBy(*keys)
        .agg(array(*matrix).alias("_matrix"))
        .select(*keys, inline("_matrix"))
    )


def _quantiles_of_sorted(quantiles: dict[str, float]) -> dict[str, Column]:
    return {
        name: quantile(q, lambda rank: get("_sorted", rank.cast("int")))
        for name, q in quantiles.items()
    }


def _within_fences(value: Column) -> Column:
    q1, q3 = col("q1"), col("q3")
    # Add a small tolerance so floating-point error does not turn a value exactly on a fence into an outlier.
    margin = _WHISKER_IQR_MULTIPLIER * (q3 - q1) + 1e-13 * (F.abs(q1) + F.abs(q3))
    return value.between(q1 - margin, q3 + margin)


def _whiskers(min_inlier: Column, max_inlier: Column) -> list[Column]:
    return [
        least(min_inlier, "q1").alias("bigote_inf"),
        greatest(max_inlier, "q3").alias("bigote_sup"),
    ]
