"""A one-month-ahead regression model pooled across all series, trained with MLlib."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from jornada.domain import MONTH
from jornada.operators.series import (
    lags,
    moving_means,
    train_on_four_fifths,
    with_positions,
)

# ma3 is collinear with lags 1 to 3, so a small ridge penalty keeps the normal equations solvable.
_RIDGE_PENALTY = 1e-4


def build_examples(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build an example for each value from the 13th onwards, with features from earlier values only.

    ``es_train`` flags the first 80% of each series.
    """
    return (
        with_positions(df, keys)
        .select(
            *keys,
            MONTH,
            value_col,
            *lags(value_col, keys, (1, 2, 3, 12)),
            *moving_means(value_col, keys, (3, 6), delay=1),
            (col("posicion") <= train_on_four_fifths(col("n"))).alias("es_train"),
        )
        .filter(col("lag12").isNotNull())
    )


def train(train_df: DataFrame, label_col: str) -> LinearRegressionModel:
    """Fit least squares using the normal equations, which take a single pass regardless of data size."""
    regression = LinearRegression(
        labelCol=label_col, solver="normal", regParam=_RIDGE_PENALTY
    )
    return regression.fit(train_df.select(label_col, _features().alias("features")))


def predict(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column to the output of ``build_examples``."""
    return model.transform(df.withColumn("features", _features())).drop("features")


def _features() -> Column:
    month_indicators = [
        (F.month(MONTH) == month).cast("double") for month in range(2, 13)
    ]
    return array_to_vector(
        array("lag1", "lag2", "lag3", "lag12", "ma3", "ma6", *month_indicators)
    )
