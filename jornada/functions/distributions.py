"""Upper-tail probabilities for ANOVA and Tukey's post hoc test."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, java_method, lit, try_divide, when
from pyspark.sql.types import DoubleType

_STEP = 0.005
_NORMAL_GRID = np.arange(-1600, 4401) * _STEP
_RANGE_GRID = np.arange(2801) * _STEP
_SCALE_NODES = 257


def f_upper_tail(f: Column, between_df: Column, within_df: Column) -> Column:
    """Compute P(F > f) using the regularized incomplete beta function from Spark's bundled Commons Math."""
    beta_x = try_divide(between_df * f, between_df * f + within_df)
    lower_tail = java_method(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        beta_x,
        between_df / 2,
        within_df / 2,
    )
    return when(f.isNotNull(), 1 - lower_tail.cast("double"))


def studentised_range_upper_tail(
    q: Column, groups: Column, within_df: Column
) -> Column:
    """Compute P(Q > q) for the studentised range by quadrature, accurate to about 1e-5. Arguments must be non-null."""
    return arrow_udf(_studentized_range_sf, DoubleType())(q, groups, within_df)


def _studentized_range_sf(
    q: pa.Array, groups: pa.Array, within_df: pa.Array
) -> pa.Array:
    """Integrate the normal range's survival function over the distribution of the sample standard deviation."""
    q, groups, within_df = (
        np.asarray(values, dtype=float) for values in (q, groups, within_df)
    )
    normal_cdf = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _NORMAL_GRID])
    min_indices = np.arange(0, len(_NORMAL_GRID) - len(_RANGE_GRID) + 1, 25)
    min_weights = np.exp(-(_NORMAL_GRID[min_indices] ** 2) / 2)
    interval_probs = (
        normal_cdf[np.arange(len(_RANGE_GRID))[:, None] + min_indices]
        - normal_cdf[min_indices]
    )

    tails = np.empty_like(q)
    for k in np.unique(groups):
        range_tail = (
            1 - k * (interval_probs ** (k - 1) @ min_weights) / min_weights.sum()
        )
        for dof in np.unique(within_df[groups == k]):
            log_scale = np.linspace(
                -5 / math.sqrt(dof) - 12 / dof, 5 / math.sqrt(dof), _SCALE_NODES
            )
            weight = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
            mask = (groups == k) & (within_df == dof)
            tails[mask] = (
                np.interp(q[mask, None] * np.exp(log_scale), _RANGE_GRID, range_tail)
                @ weight
                / weight.sum()
            )
    return pa.array(tails.clip(0, 1))
